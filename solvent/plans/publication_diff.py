"""Compare two published runs of a table: rows added, removed and changed.

A run is stored in buckets of its row numbers, with a digest of each bucket. Equal digests mean equal buckets, so
only the others are read and compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "BUCKET_NO"


def publish_run(rows: DataFrame, path: str, key: str = "RCV_SEQ", buckets: int = 64) -> None:
    """Write one run, each row once, to the new folder `path`. Runs to be compared need the same number of buckets."""
    dealt = rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    dealt.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/rows")
    stored = dealt.sparkSession.read.schema(dealt.schema).parquet(f"{path}/rows")
    # Two sums of independent hashes do not depend on the order of rows, and each column's place enters its hash.
    hashes = [F.xxhash64(F.lit(seed), *(F.struct(F.lit(i), F.col(c)) for i, c in enumerate(rows.columns))).cast("decimal(20,0)") for seed in (1, 2)]
    stored.groupBy(BUCKET).agg(F.count("*").alias("N"), *(F.sum(h).alias(f"D{i}") for i, h in enumerate(hashes))).write.parquet(f"{path}/digests")


def compare_runs(spark: SparkSession, old: str, new: str, columns: DataFrame, key: str = "RCV_SEQ", amount: str = "UPRM_AMT") -> DataFrame:
    """One row for each `key` that only one run has or that differs in any column; NULL equals NULL.

    `columns` gives the table's columns, in the order in which CHANGED_COLUMNS names them; its rows are not read. CHANGE is ADDED,
    REMOVED or CHANGED, and CLS_YM the new run's unless the row was removed.
    """
    first, second = (spark.read.parquet(f"{path}/digests").withColumn("DIGEST", F.struct("N", "D0", "D1")) for path in (old, new))
    both = first.select(BUCKET, F.col("DIGEST").alias("WAS")).join(second.select(BUCKET, "DIGEST"), BUCKET, "full")
    changed = [r[0] for r in both.where(~F.col("WAS").eqNullSafe(F.col("DIGEST"))).select(BUCKET).collect()]  # at most the number of buckets
    schema = columns.withColumn(BUCKET, F.lit(0)).schema
    sides = []
    for path, name in ((old, "OLD"), (new, "NEW")):
        rows = spark.read.schema(schema).parquet(f"{path}/rows").where(F.col(BUCKET).isin(changed))
        sides.append(rows.select(F.col(key).alias(key), F.struct(*columns.columns).alias(name)))
    differs = [F.when(~F.col(f"OLD.{c}").eqNullSafe(F.col(f"NEW.{c}")), F.lit(c)) for c in columns.columns]
    joined = sides[0].join(sides[1], key, "full").withColumn("NAMES", F.concat_ws(",", *differs)).where("NAMES != ''")
    change = F.when(F.col("OLD").isNull(), "ADDED").when(F.col("NEW").isNull(), "REMOVED").otherwise("CHANGED")
    return joined.select(
        key, F.when(F.col("NEW").isNull(), F.col("OLD.CLS_YM")).otherwise(F.col("NEW.CLS_YM")).alias("CLS_YM"), change.alias("CHANGE"),
        F.when(change == "CHANGED", F.col("NAMES")).alias("CHANGED_COLUMNS"), F.col(f"OLD.{amount}").alias(f"OLD_{amount}"), F.col(f"NEW.{amount}").alias(f"NEW_{amount}"),
    )
