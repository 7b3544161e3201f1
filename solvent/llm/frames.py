"""Small DataFrame helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvent.session import run_folder


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or that with underscores in front until no column of df has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def numbered_rows(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """The same rows, each with its own number, and the name of that column.

    They are written to a new folder under spark.checkpoint.dir first: a row keeps its number however often it is read.
    """
    row, table = free_name(docs, "row"), run_folder(docs.sparkSession, job)
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(table)
    return docs.sparkSession.read.parquet(table), row


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts; sizes the number of groups an operator works in."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def running_start(df: DataFrame, group: list[str], order: list[str], amount: Column, name: str, buckets: int = 1024) -> DataFrame:
    """Add the sum of `amount` over the rows that precede each row within its group.

    Rows follow a fixed pseudorandom order: by a hash of the `order` columns, then by these
    columns. One window per group would put a large group into one task; here a group is cut
    into buckets of the hash, each bucket has its own window, and a bucket's start comes from
    the bucket totals (at most `buckets` rows for each group).
    """
    bucket, total, start, inner = (free_name(df, f"{name}_{x}") for x in ("bucket", "total", "start", "inner"))
    cut = df.withColumn(bucket, F.pmod(F.xxhash64(F.lit(7), *order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*group, bucket)
        .agg(F.sum(amount).alias(total))
        .withColumn(start, F.coalesce(F.sum(total).over(before), F.lit(0)))
        .select(*(F.col(c).alias(f"{inner}_{c}") for c in (*group, bucket)), start)
    )
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.lit(True)
    for c in (*group, bucket):
        same = same & F.col(c).eqNullSafe(F.col(f"{inner}_{c}"))
    return (
        cut.withColumn(inner, F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(starts, same)
        .withColumn(name, F.col(start) + F.col(inner))
        .drop(bucket, start, inner, *(f"{inner}_{c}" for c in (*group, bucket)))
    )
