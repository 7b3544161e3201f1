"""End-to-end closing run: validate, classify, value, assess treaties, publish."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from solvent.plans.exposure_jobs import classify_exposure_job, classify_motor_exposure_job
from solvent.plans.quality_job import run_quality_report
from solvent.plans.treaty_jobs import treaty_risk_job, treaty_risk_motor_job
from solvent.plans.valuation_job import factor_tables_names, valuation_factor_job
from solvent.plans.writing import read_by_month

PUBLISHED = {
    "quality_report": "quality/quality_report",
    "classified_exposure": "exposure/classified_exposure",
    "exposure_quarantine": "exposure/quarantine",
    "classified_motor_exposure": "motor_exposure/classified_motor_exposure",
    **{name: f"valuation/{name}" for name in factor_tables_names()},
    "valuation_factors": "valuation/valuation_factors",
    "valuation_checks": "valuation/valuation_checks",
    "treaty_risk": "treaty/treaty_risk",
    "treaty_quarantine": "treaty/quarantine",
    "treaty_risk_motor": "treaty_motor/treaty_risk_motor",
    "treaty_motor_quarantine": "treaty_motor/quarantine",
}


BY_MONTH = {"classified_exposure", "exposure_quarantine", "classified_motor_exposure", "valuation_factors", *factor_tables_names()}
_MONTH = StructType([StructField("CLS_YM", StringType())])


def _published(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A published table's rows, to be counted. The declared schema lets tables without rows be read."""
    return read_by_month(spark, path, _MONTH) if name in BY_MONTH else spark.read.schema(_MONTH).parquet(path)


def valuation_run(spark: SparkSession, data_dir: str, output_dir: str, strict: bool = False) -> DataFrame:
    """Run every job of one closing over the inputs in `data_dir`.

    The quality report runs first; with `strict` the run stops there when it has
    findings. Then exposures are classified, factor tables built and treaty risks
    measured, concurrently, each job publishing under `output_dir`. Returns one row per published
    table: OUTPUT, PATH and ROW_COUNT, counted from the stored tables.
    """
    out = output_dir.rstrip("/")
    run_quality_report(spark, data_dir, f"{out}/quality", strict=strict)
    # The five jobs read only the inputs and write to their own folders, so they
    # are submitted together from driver threads and Spark interleaves their
    # stages across the executors. A failure in any of them fails the run.
    jobs = [
        (classify_exposure_job, "exposure"),
        (classify_motor_exposure_job, "motor_exposure"),
        (valuation_factor_job, "valuation"),
        (treaty_risk_job, "treaty"),
        (treaty_risk_motor_job, "treaty_motor"),
    ]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        running = [pool.submit(job, spark, data_dir, f"{out}/{folder}") for job, folder in jobs]
        for future in running:
            future.result()
    counts = [
        _published(spark, name, f"{out}/{path}").groupBy().count().select(
            F.lit(name).alias("OUTPUT"), F.lit(f"{out}/{path}").alias("PATH"), F.col("count").alias("ROW_COUNT")
        )
        for name, path in PUBLISHED.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)
