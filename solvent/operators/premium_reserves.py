"""Discounted unearned premium and the default loss expected on its ceded part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.operators import classify, valuation
from solvent.operators.development import SEGMENT
from solvent.operators.reserves import on_scenarios
from solvent.operators.valuation import SCENARIO

OWN_SEGMENT = ["LINE_KIND", "SEG_CD"]


def premium_rows(general: DataFrame, motor: DataFrame, product_info: DataFrame, motor_line_info: DataFrame,
                 reinsurer_alias: DataFrame, reinsurer_grade: DataFrame) -> DataFrame:
    """Premium rows of both kinds (repeats included) with segment, credit grade and FAILED_CODES.

    General rows that name a reinsurer are ceded, all others gross; only ceded rows have a grade. FAILED_CODES names the
    codes without which a row can't be valued: the segment, and for gross general rows the business type.
    """
    coded = classify.product_group(classify.business_type(general), product_info)
    coded = classify.credit_grade(coded, reinsurer_alias, reinsurer_grade)
    ceded = F.col("T02_RN_RINSC_CD").isNotNull()

    def valued(rows: DataFrame, kind: str, segment: str, ceded: Column, grade: Column, failed_type: Column) -> DataFrame:
        failed = F.concat_ws(",", F.when(F.col(segment) == K.UNMAPPED, F.lit(segment)), F.when(failed_type, F.lit("RRNR_DVCD")))
        return rows.select("RCV_SEQ", "CLS_YM", F.lit(kind).alias("LINE_KIND"), F.col(segment).alias("SEG_CD"), ceded.alias("CEDED"),
                           grade.alias("CRD_GRD"), "UPRM_AMT", failed.alias("FAILED_CODES"))

    lined = classify.line_of_business_motor(motor, motor_line_info)
    never = F.lit(False)
    return valued(coded, K.GENERAL, "PDGR_CD", ceded, F.when(ceded, F.col("CRD_GRD")), ~ceded & (F.col("RRNR_DVCD") == K.UNMAPPED)).unionByName(
        valued(lined, K.MOTOR, "BOZ_CD", never, F.lit(None).cast("string"), never)
    )


def pattern_closings(groups: DataFrame, patterns: DataFrame) -> DataFrame:
    """The latest closing, not after its own, at which each (closing, segment) in `groups` has a payment pattern: FACTOR_YM."""
    known = patterns.select(F.col("CLS_YM").alias("FACTOR_YM"), *OWN_SEGMENT).distinct()
    wanted = groups.select(*SEGMENT).distinct()
    earlier = wanted.join(known, OWN_SEGMENT).where(F.col("FACTOR_YM") <= F.col("CLS_YM"))
    return earlier.groupBy(*SEGMENT).agg(F.max("FACTOR_YM").alias("FACTOR_YM"))


def net_premiums(rows: DataFrame, patterns: DataFrame, spot_curve: DataFrame, forward_pd: DataFrame) -> DataFrame:
    """Gross and ceded unearned premium of each closing, segment and rate scenario, discounted, with the expected default loss.

    `rows` hold each valued premium row once; `patterns` are pattern rows of all segments. A closing without a usable pattern
    of its own takes the segment's latest earlier one, FACTOR_YM; a segment that never had one keeps its sums only. Months
    that the curve lacks are interpolated.
    """
    usable = patterns.where((F.col("BASIS") == K.PREMIUM_BASIS) & ~F.col("DEGENERATE"))
    curve = valuation.interpolated_curve(spot_curve).select(SCENARIO, "MAT_TERM", "SPOT_RATE")
    groups = rows.groupBy(*SEGMENT, "CEDED", "CRD_GRD").agg(F.sum("UPRM_AMT").alias("UPRM_AMT"))
    placed = on_scenarios(groups.join(pattern_closings(groups, usable), SEGMENT, "left"), spot_curve)
    at = [F.col("CLS_YM").alias("FACTOR_YM"), *OWN_SEGMENT, SCENARIO]
    rates = valuation.default_adjustments(usable, curve, forward_pd).select(*at, "CRD_GRD", "LOSS_ADJ_RATE")
    rated = placed.join(rates, ["FACTOR_YM", *OWN_SEGMENT, SCENARIO, "CRD_GRD"], "left")

    def total(amount: Column, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, amount)), F.lit(0.0))

    ceded = F.col("CEDED")
    lacking = F.max(ceded & F.col("LOSS_ADJ_RATE").isNull()) | F.col("FACTOR_YM").isNull()
    sums = rated.groupBy(*SEGMENT, SCENARIO, "FACTOR_YM").agg(
        total(F.col("UPRM_AMT"), ~ceded).alias("GROSS_UPRM_AMT"), total(F.col("UPRM_AMT"), ceded).alias("CEDED_UPRM_AMT"),
        F.when(~lacking, total(F.col("UPRM_AMT") * F.col("LOSS_ADJ_RATE"), ceded)).alias("DEFAULT_LOSS_AMT"),
    )
    factors = valuation.discount_factors(usable, curve).select(*at, "DISC_FAC")
    out = sums.join(factors, ["FACTOR_YM", *OWN_SEGMENT, SCENARIO], "left")
    gross, net_of = F.col("GROSS_UPRM_AMT") * F.col("DISC_FAC"), F.col("CEDED_UPRM_AMT") * F.col("DISC_FAC")
    return out.select(
        *SEGMENT, SCENARIO, "FACTOR_YM", "GROSS_UPRM_AMT", "CEDED_UPRM_AMT", gross.alias("GROSS_DISC_AMT"), net_of.alias("CEDED_DISC_AMT"),
        "DEFAULT_LOSS_AMT", (gross - net_of + F.col("DEFAULT_LOSS_AMT")).alias("NET_DISC_AMT"),
    )
