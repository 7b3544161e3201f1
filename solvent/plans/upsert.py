"""Incremental loading of classified exposure: add batches, let the newest row of a key win.

Every batch is written once, into its own partition of the target, and no stored row is touched. Reading
takes the row with the newest load stamp for each RCV_SEQ, so corrections replace rows (in another closing month
too), repeats land once, and a batch that is written again after a stop changes nothing. Progress is kept for each input
file, not as one load stamp: a file that arrives later is read whatever stamps it holds. It is appended to `<target>/_progress`, a
hidden folder that Spark skips when reading the table. `compact_classified` writes the current rows to a fresh target.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from solvent.operators import classify
from solvent.operators.rows import drop_copies
from solvent.sources.tables import InputTables

LOAD = "LOAD_NO"
STAMP = "LOAD_TS"
FILE = ["FILE", "CHANGED"]  # a file that is written anew is another file
PROGRESS_SCHEMA = StructType([StructField("FILE", StringType()), StructField("CHANGED", TimestampType()), StructField("LOADED_UNTIL", TimestampType())])
COMPLETE = dt.datetime(9999, 1, 1)
_KINDS = {"RCV_SEQ": LongType(), "ELP_PRM_AMT": DoubleType(), "UPRM_AMT": DoubleType()}
CLASSIFIED_SCHEMA = StructType([StructField(c, _KINDS.get(c, StringType())) for c in classify.CLASSIFIED_COLUMNS])


def add_load(classified: DataFrame, target: str, load: int) -> None:
    """Write a batch of classified rows as load number `load`; of equal load stamps, or without any, the higher number wins."""
    stamp = F.col(STAMP) if STAMP in classified.columns else F.lit(None)
    rows = drop_copies(classified.select(*classify.CLASSIFIED_COLUMNS, stamp.cast("timestamp").alias(STAMP)))
    rows.withColumn(LOAD, F.lit(load).cast("long")).write.mode("append").partitionBy(LOAD).parquet(target)


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """The newest row of each RCV_SEQ at `target`, with its load stamp."""
    columns = [*classify.CLASSIFIED_COLUMNS, STAMP]
    stored = spark.read.schema(StructType([*CLASSIFIED_SCHEMA.fields, StructField(STAMP, TimestampType()), StructField(LOAD, LongType())])).parquet(target)
    newest = stored.groupBy("RCV_SEQ").agg(F.max(F.struct(STAMP, LOAD, *classify.CLASSIFIED_COLUMNS)).alias("row"))
    return newest.select(*(F.col(f"row.{c}").alias(c) for c in columns))


def read_classified(spark: SparkSession, target: str) -> DataFrame:
    """The classified table at `target`: the newest row of each RCV_SEQ."""
    return _stored(spark, target).select(*classify.CLASSIFIED_COLUMNS)


def progress(spark: SparkSession, target: str) -> DataFrame:
    """The load stamp up to which each input file is merged."""
    try:
        stored = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{target.rstrip('/')}/_progress")
    except AnalysisException:
        stored = spark.createDataFrame([], PROGRESS_SCHEMA)
    return stored.groupBy(*FILE).agg(F.max("LOADED_UNTIL").alias("LOADED_UNTIL"))


def record_progress(files: DataFrame, target: str) -> None:
    files.select(*PROGRESS_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/_progress")


def _unmerged(premium: DataFrame, done: DataFrame) -> dict[dt.datetime | None, list[tuple]]:
    """(file, time of change) of the input files that are not merged to their end, by the stamp that they have reached."""
    files = premium.select(F.col("_metadata.file_path").alias("FILE"), F.col("_metadata.file_modification_time").alias("CHANGED")).distinct()
    reached: dict[dt.datetime | None, list[tuple]] = {}
    for r in files.join(done, FILE, "left").where("LOADED_UNTIL IS NULL OR year(LOADED_UNTIL) < 9999").collect():
        reached.setdefault(r["LOADED_UNTIL"], []).append((r["FILE"], r["CHANGED"]))
    return reached


def upsert_classified_exposure(spark: SparkSession, data_dir: str, target: str,
                               batch_span: dt.timedelta | None = None) -> DataFrame:
    """Classify the premium rows of files that arrived since the last run and add them to `target`.

    All new rows make one batch, or one for each `batch_span` of LOAD_TS. A restarted run resumes after the last batch that
    it recorded. Returns the target table, equal to the classification of the whole input: one row per RCV_SEQ, unmapped
    codes kept as '#'.
    """
    t = InputTables(spark, data_dir)
    reached = _unmerged(t["unearned_premium"], progress(spark, target))
    stamp, new = F.col(STAMP), F.lit(False)
    for until, files in reached.items():
        own = F.col("_metadata.file_path").isin([f for f, _ in files])
        new = new | (own if until is None else own & (stamp > F.lit(until)))
    premium, files = t["unearned_premium"].where(new), [f for group in reached.values() for f in group]
    first, last = premium.agg(F.min(stamp), F.max(stamp)).first() if files and batch_span else (None, None)
    low, final = None, not files
    while not final:
        high = first + batch_span if low is None and first else low + batch_span if low else None
        final = high is None or high >= last
        batch = premium if low is None else premium.where(stamp > F.lit(low))
        batch = batch if final else batch.where((stamp <= F.lit(high)) | stamp.isNull())
        classified = classify.classify_exposure(
            batch, t["country_group"], t["product_info"], t["reinsurer_alias"], t["reinsurer_grade"]
        )
        add_load(classified, target, time.time_ns())
        record_progress(spark.createDataFrame([(*f, COMPLETE if final else high) for f in files], PROGRESS_SCHEMA), target)
        low = high
    return read_classified(spark, target)


def compact_classified(spark: SparkSession, target: str, compacted: str) -> DataFrame:
    """Write the current rows of `target` as the first load of the new table `compacted`, progress included."""
    add_load(_stored(spark, target), compacted, 0)
    record_progress(progress(spark, target), compacted)
    return read_classified(spark, compacted)
