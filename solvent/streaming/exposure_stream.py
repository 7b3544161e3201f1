"""Continuous classification of general premium extracts as files arrive.

Each micro-batch of new files is classified against static lookups and added to the classified table, where
the newest row of a RCV_SEQ wins (see `solvent.plans.upsert`). So repeats across batches count once and late
rows are kept, whatever their load stamp, with no streaming state to grow. The stream's checkpoint records
which files are done; a micro-batch that runs again after a stop adds the same rows under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from solvent.operators import classify
from solvent.plans.upsert import add_load, read_classified
from solvent.sources.tables import InputTables, stored_schema


def classify_exposure_stream(spark: SparkSession, source: str, lookup_dir: str, target: str, checkpoint: str,
                             files_per_batch: int = 200, until_caught_up: bool = True) -> StreamingQuery:
    """Start the stream from the premium table at `source`, a parquet file or a folder where files arrive.

    Accepted alternative column names are resolved as in other reads, and missing columns fail at the start. A
    micro-batch takes at most `files_per_batch` files. With `until_caught_up`, every file present is processed
    and the query stops (a scheduled run); otherwise it keeps watching `source`. Returns the query.
    """
    t = InputTables(spark, lookup_dir)
    lookups = (t["country_group"], t["product_info"], t["reinsurer_alias"], t["reinsurer_grade"])
    schema = stored_schema(spark, source, "unearned_premium")
    # Streams take a plain path for a folder; as a pattern it may also name a single file.
    path = source.rstrip("/")
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")

    def add_batch(batch: DataFrame, number: int) -> None:
        add_load(classify.classify_exposure(batch, *lookups), target, number)

    writer = arriving.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, lookup_dir: str, target: str, checkpoint: str,
                        files_per_batch: int = 200) -> DataFrame:
    """Process every arrived file, then return the classified table."""
    classify_exposure_stream(spark, source, lookup_dir, target, checkpoint, files_per_batch).awaitTermination()
    return read_classified(spark, target)
