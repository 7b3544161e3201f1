"""Exposure classification jobs: read extracts, drop repeats, classify, publish.

Tables are partitioned by closing month. A run replaces every month it covers, in the
classified table and in the quarantine, also where a month now has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvent.operators import classify, quality
from solvent.operators.rows import drop_copies
from solvent.plans.writing import closing_months, publish_by_month, write_by_month, write_replacing
from solvent.sources.tables import InputTables

GENERAL_LOOKUPS = ("country_group", "product_info", "reinsurer_alias", "reinsurer_grade")
MOTOR_COLUMNS = ["RCV_SEQ", "CLS_YM", "POLICY_NO", "PDGR_CD", "BSC_CVR_CD", "BOZ_CD", "ELP_PRM_AMT", "UPRM_AMT"]


def _select_months(df: DataFrame, months: list[str] | None) -> DataFrame:
    return df if months is None else df.where(F.col("CLS_YM").isin(*months))


def classified_premium(t: InputTables, months: list[str] | None = None) -> DataFrame:
    """Premium rows (repeats included) with every general code, the raw inputs of
    the checked codes and FAILED_CODES."""
    premium = _select_months(t["unearned_premium"], months)
    classified = classify.classify_exposure(
        premium, t["country_group"], t["product_info"], t["reinsurer_alias"], t["reinsurer_grade"]
    )
    raw = sorted(set(classify.CODE_SOURCES.values()) - set(classify.CLASSIFIED_COLUMNS))
    return classified.select(*classify.CLASSIFIED_COLUMNS, *raw).withColumn("FAILED_CODES", failed_codes())


def failed_codes() -> F.Column:
    """Names of the checked codes that are '#', joined by ','."""
    return F.concat_ws(",", *[F.when(F.col(c) == "#", F.lit(c)) for c in classify.CHECKED_CODES])


def classify_exposure_job(spark: SparkSession, data_dir: str, output_dir: str,
                          months: list[str] | None = None) -> DataFrame:
    """Classify general premium extracts and publish the classified table.

    Reads the extracts and lookups with their declared schemas (failing on missing
    columns), reports lookup keys listed more than once (such keys count as absent
    in the rules), drops repeated rows, quarantines rows with an unmapped code
    together with the failed code names, and writes the remaining rows partitioned
    by closing month. Returns the published table.
    """
    t = InputTables(spark, data_dir)
    out = output_dir.rstrip("/")
    lookups = {name: t[name] for name in GENERAL_LOOKUPS}
    write_replacing(quality.duplicate_keys(lookups), f"{out}/lookup_duplicates")

    # Two passes over the extracts, each filtering right after the map-side
    # lookups and before its copy removal: the quarantine pass shuffles only the
    # few failing rows, and no full intermediate copy of the table is written.
    rows = classified_premium(t, months)
    months = months or closing_months(t["unearned_premium"])
    quarantined = drop_copies(rows.where(F.col("FAILED_CODES") != ""))
    write_by_month(quarantined, f"{out}/quarantine", months)
    passed = drop_copies(rows.where(F.col("FAILED_CODES") == "").select(*classify.CLASSIFIED_COLUMNS))
    return publish_by_month(passed, f"{out}/classified_exposure", months)


def classify_motor_exposure_job(spark: SparkSession, data_dir: str, output_dir: str,
                                months: list[str] | None = None) -> DataFrame:
    """Assign motor lines to motor premium extracts and publish the classified table.

    Reads with declared schemas, reports (PDGR_CD, BSC_CVR_CD) pairs listed more
    than once, drops repeated rows and writes every row partitioned by closing
    month; pairs without a single line take the default line. Returns the table.
    """
    t = InputTables(spark, data_dir)
    out = output_dir.rstrip("/")
    write_replacing(
        quality.duplicate_keys({"motor_line_info": t["motor_line_info"]}), f"{out}/lookup_duplicates"
    )
    premium = _select_months(t["motor_premium"], months)
    lined = classify.line_of_business_motor(premium, t["motor_line_info"])
    rows = drop_copies(lined.select(*MOTOR_COLUMNS))
    return publish_by_month(rows, f"{out}/classified_motor_exposure", months or closing_months(premium))
