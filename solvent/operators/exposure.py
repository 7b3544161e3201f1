"""Premium totals over classified exposure, and the reinsurer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.operators import classify
from solvent.operators.rows import drop_copies
from solvent.sources.tables import require_columns

SUMMARY_CODES = ["CLS_YM", "RRNR_DVCD", "DMFR_DVCD", "P_NP_DVCD", "CNTR_CATG_CD", "PDGR_CD", "BOZ_CD"]


def premium_totals(rows: DataFrame, keys: list[str], amounts: list[str]) -> DataFrame:
    """ROW_COUNT and summed amounts per key.

    Partial aggregation combines rows map-side, so a hot key (one product or
    country holding a large share of rows) costs one row per task in the shuffle.
    """
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ROW_COUNT"), *[F.sum(a).alias(a) for a in amounts]
    )


def exposure_summary(classified: DataFrame) -> DataFrame:
    """Premium totals by closing month and every general reporting code."""
    return premium_totals(classified, SUMMARY_CODES, ["ELP_PRM_AMT", "UPRM_AMT"])


def motor_exposure_summary(classified_motor: DataFrame) -> DataFrame:
    """Premium totals by closing month, motor product group and motor line."""
    return premium_totals(classified_motor, ["CLS_YM", "PDGR_CD", "BOZ_CD"], ["ELP_PRM_AMT", "UPRM_AMT"])


def premium_by_line(premium: DataFrame, product_info: DataFrame) -> DataFrame:
    """Premium totals by closing month, line of business, proportional flag and kind of business.

    RRNR_DVCD is '03' for every row ceded to a reinsurer, else the row's business type, so each row counts
    in exactly one kind. Unmapped codes form groups of their own.
    """
    coded = classify.line_of_business(classify.proportional_flag(premium), product_info)
    kind = F.when(F.col("T02_RN_RINSC_CD").isNotNull(), K.CEDED).otherwise(F.col("RRNR_DVCD"))
    keys = ["CLS_YM", "BOZ_CD", "P_NP_DVCD", "RRNR_DVCD"]
    rows = drop_copies(coded.withColumn("RRNR_DVCD", kind).select("RCV_SEQ", *keys, "ELP_PRM_AMT", "UPRM_AMT"))
    return premium_totals(rows, keys, ["ELP_PRM_AMT", "UPRM_AMT"])


def premium_restatement(general: DataFrame, motor: DataFrame) -> DataFrame:
    """Premium totals of each closing as they stood after every month in which rows were loaded.

    The load month is that of LOAD_TS as stored, whatever the session's time zone. Rows are summed by
    closing and load month first, so the running totals only see a few rows per closing.
    """
    keys, amounts = ["LINE_KIND", "CLS_YM"], ["ELP_PRM_AMT", "UPRM_AMT"]
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("LOAD_TS") / 86400).cast("int"))

    def loads(premium: DataFrame, table: str, kind: str) -> DataFrame:
        month = F.date_format(day, "yyyyMM").alias("LOAD_YM")
        rows = require_columns(premium, table, ("LOAD_TS",)).select("RCV_SEQ", F.lit(kind).alias("LINE_KIND"), "CLS_YM", month, *amounts)
        return premium_totals(drop_copies(rows), [*keys, "LOAD_YM"], amounts)

    so_far = Window.partitionBy(*keys).orderBy("LOAD_YM").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = loads(general, "unearned_premium", K.GENERAL).unionByName(loads(motor, "motor_premium", K.MOTOR))
    return both.select("*", *(F.sum(a).over(so_far).alias(f"TOTAL_{a}") for a in amounts))


def ceded_exposure_by_grade(graded: DataFrame) -> DataFrame:
    """Unearned premium of ceded rows by month, canonical reinsurer and both grades."""
    ceded = graded.where(F.col("T02_RN_RINSC_CD").isNotNull())
    return premium_totals(ceded, ["CLS_YM", "RINSC_CD", "CRD_GRD", "KICS_CRD_GRD"], ["UPRM_AMT"])


def reinsurer_dimension(premium: DataFrame, reinsurer_alias: DataFrame, reinsurer_grade: DataFrame) -> DataFrame:
    """One row per raw reinsurer code in use or in the alias table.

    RINSC_CD is its canonical code (one alias hop), both grades are those of the
    canonical code ('무등급' when unknown), USED marks codes found in premiums.
    """
    used = premium.select("T02_RN_RINSC_CD", F.lit(True).alias("USED"))
    listed = reinsurer_alias.select("T02_RN_RINSC_CD", F.lit(False).alias("USED"))
    codes = (
        used.unionByName(listed)
        .where(F.col("T02_RN_RINSC_CD").isNotNull())
        .groupBy("T02_RN_RINSC_CD").agg(F.max("USED").alias("USED"))
    )
    graded = classify.credit_grades(codes, reinsurer_alias, reinsurer_grade)
    return graded.select("T02_RN_RINSC_CD", "RINSC_CD", "CRD_GRD", "KICS_CRD_GRD", "USED")


def ceded_default_loss(graded_ceded: DataFrame, default_table: DataFrame) -> DataFrame:
    """Expected default loss on the ceded premium reserve, per rate scenario.

    `graded_ceded` holds one row per ceded premium row with its reporting product
    group PDGR_CD, credit grade CRD_GRD and UPRM_AMT; `default_table` is the
    general default adjustment table. Rows are summed by closing, product group and
    grade first (a partial aggregation, so only one row per group meets the rates),
    and each group takes the premium-basis loss rate of its group and grade in
    every scenario of the same closing: DEFAULT_LOSS = UPRM_AMT * LOSS_ADJ_RATE_PRM.
    A group without a rate (a closing without factor tables, a product group without default
    adjustment, or '#') keeps one row with NULL scenario, rate and loss.
    """
    groups = premium_totals(graded_ceded, ["CLS_YM", "PDGR_CD", "CRD_GRD"], ["UPRM_AMT"])
    rates = default_table.select("CLS_YM", "PDGR_CD", "CRD_GRD", "KICS_SCEN_NO", "LOSS_ADJ_RATE_PRM")
    joined = groups.join(rates, ["CLS_YM", "PDGR_CD", "CRD_GRD"], "left")
    return joined.select(
        "CLS_YM", "PDGR_CD", "CRD_GRD", "KICS_SCEN_NO", "ROW_COUNT", "UPRM_AMT", "LOSS_ADJ_RATE_PRM",
        (F.col("UPRM_AMT") * F.col("LOSS_ADJ_RATE_PRM")).alias("DEFAULT_LOSS"),
    )
