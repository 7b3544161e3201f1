"""Strict exposure classification: a closing month is published whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.operators import classify, quality
from solvent.operators.rows import drop_copies
from solvent.plans.exposure_jobs import classified_premium
from solvent.plans.quality_job import DataQualityError
from solvent.plans.writing import publish, write_by_month
from solvent.sources.tables import InputTables

COUNTED = {"RRNR_DVCD": "RRNR_UNMAPPED", "CNTR_CATG_CD": "CNTR_CATG_UNMAPPED", "PDGR_CD": "PDGR_UNMAPPED", "BOZ_CD": "BOZ_UNMAPPED"}


def month_checks(classified: DataFrame) -> DataFrame:
    """Rows of each closing month, how many lack each code, and whether the month is accepted."""
    rows = drop_copies(classified.select("RCV_SEQ", "CLS_YM", *COUNTED))
    lacks = {code: F.col(code) == K.UNMAPPED for code in COUNTED}
    counts = rows.groupBy("CLS_YM").agg(
        F.count("*").alias("ROW_COUNT"), *(F.count_if(lacks[code]).alias(name) for code, name in COUNTED.items()),
        F.count_if(F.greatest(*lacks.values())).alias("UNMAPPED_ROWS"),
    )
    return counts.withColumn("ACCEPTED", F.col("UNMAPPED_ROWS") == 0)


def strict_closing_job(spark: SparkSession, data_dir: str, output_dir: str, strict: bool = False) -> DataFrame:
    """Publish the classified rows of every closing month in which each row has all its codes.

    A rejected month has no rows in the published table, not even those of an earlier run; a rerun after a
    repair publishes it. With `strict`, a rejected month or a country listed more than once raises
    DataQualityError before anything is published. Returns one row of counts per month.
    """
    t, out = InputTables(spark, data_dir), output_dir.rstrip("/")
    if strict and not quality.duplicate_keys({"country_group": t["country_group"]}).isEmpty():
        raise DataQualityError("country_group lists a country more than once")
    classified = classified_premium(t)
    checks = month_checks(classified)
    if strict:
        rejected = [r["CLS_YM"] for r in checks.where(~F.col("ACCEPTED")).select("CLS_YM").collect()]
        if rejected:
            raise DataQualityError(f"closing months with unmapped rows: {rejected}")
    checks = publish(checks, f"{out}/month_checks")
    months = {r["CLS_YM"]: r["ACCEPTED"] for r in checks.select("CLS_YM", "ACCEPTED").collect()}
    accepted = classified.where(F.col("CLS_YM").isin([m for m, good in months.items() if good]))
    write_by_month(drop_copies(accepted.select(*classify.CLASSIFIED_COLUMNS)), f"{out}/classified_exposure", list(months))
    return checks
