"""Control totals of each closing month while extract files still arrive.

Two streams read the three tables. One drops rows whose number it has seen, however long ago, and totals the rest; the other
counts every row. Each micro-batch adds its totals under its own number, so one that runs again after a stop
adds the same rows, which count once. The numbers seen are streaming state; on a large book, keep it on disk with Spark's
RocksDB state store (`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solvent.sources.tables import stored_schema, table_path

# Row number and amount of each table.
WATCHED = {"unearned_premium": ("RCV_SEQ", "UPRM_AMT"), "motor_premium": ("RCV_SEQ", "UPRM_AMT"), "claim_reserve": ("RSV_SEQ", "RSV_AMT")}
TOTALS = "BATCH long, TABLE_NAME string, CLS_YM string, ROW_COUNT long, TOTAL_AMT double"


def arriving_rows(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    """Number, month and amount of every row of the three tables, as one stream."""
    streams = []
    for table, (number, amount) in WATCHED.items():
        path = table_path(data_dir, table)
        # Streams take a plain path for a folder; as a pattern it may also name a single file.
        rows = spark.readStream.schema(stored_schema(spark, path, table)).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")
        streams.append(rows.select(F.lit(table).alias("TABLE_NAME"), F.col(number).alias("SEQ"), "CLS_YM", F.col(amount).alias("AMT")))
    return reduce(DataFrame.union, streams)


def total_months(spark: SparkSession, data_dir: str, output_dir: str, files_per_batch: int = 200, until_caught_up: bool = True) -> list[StreamingQuery]:
    """Start both streams; their totals go to `output_dir`, where `month_totals` reads them at any time."""
    out, queries = output_dir.rstrip("/"), []
    rows = arriving_rows(spark, data_dir, files_per_batch)
    for name, stream in (("distinct", rows.dropDuplicates(["TABLE_NAME", "SEQ"])), ("all", rows)):

        def add(batch: DataFrame, number: int, target: str = f"{out}/{name}") -> None:
            sums = batch.groupBy("TABLE_NAME", "CLS_YM").agg(F.count("*").alias("ROW_COUNT"), F.sum("AMT").alias("TOTAL_AMT"))
            sums.select(F.lit(number).cast("long").alias("BATCH"), *sums.columns).coalesce(1).write.mode("append").parquet(target)

        writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{out}/_progress_{name}")
        queries.append((writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")).start())
    return queries


def month_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Distinct rows, repeats and total amount of each table and closing month, from all batches so far."""
    parts = []
    for name in ("distinct", "all"):
        # A batch that ran twice has the same counts both times; its amounts may differ in their last digits.
        once = spark.read.schema(TOTALS).parquet(f"{output_dir.rstrip('/')}/{name}").dropDuplicates(["BATCH", "TABLE_NAME", "CLS_YM"])
        parts.append(once.groupBy("TABLE_NAME", "CLS_YM").agg(F.sum("ROW_COUNT").alias(name), F.sum("TOTAL_AMT").alias(f"{name}_AMT")))
    every = parts[1].join(parts[0], ["TABLE_NAME", "CLS_YM"], "left")
    rows = F.coalesce("distinct", F.lit(0))
    return every.select("TABLE_NAME", "CLS_YM", rows.alias("ROW_COUNT"), (F.col("all") - rows).alias("REPEAT_COUNT"), F.coalesce("distinct_AMT", F.lit(0.0)).alias("TOTAL_AMT"))
