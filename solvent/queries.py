"""Named reports over a folder of input tables.

Each function takes a Spark session and the folder holding the input tables as
`<table>.parquet`, runs the operators over the whole tables and returns a
DataFrame with the report's columns. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.operators import classify, development, exposure, outliers, portfolio, reinsurer_groups as groups, treaty, triangle
from solvent.operators.rows import drop_copies
from solvent.plans import closing_run, exposure_jobs, policy_counts as policies, premium_job, quality_job, strict_closing, treaty_jobs, upsert, valuation_job
from solvent.session import run_folder
from solvent.sources.tables import InputTables, table_path
from solvent.streaming import exposure_stream, month_totals


def _tables(spark: SparkSession, data_dir: str) -> InputTables:
    return InputTables(spark, data_dir)


def _premium_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project, then keep one row per RCV_SEQ (rows equal in RCV_SEQ are copies)."""
    return drop_copies(df.select(*columns))


def classified_frame(t: InputTables) -> DataFrame:
    """Every premium row (repeats included) with all general codes."""
    return classify.classify_exposure(
        t["unearned_premium"], t["country_group"], t["product_info"], t["reinsurer_alias"], t["reinsurer_grade"]
    )


# ------------------------------------------------------------------ classification

def business_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct or assumed business type of each general premium row."""
    t = _tables(spark, data_dir)
    return _premium_rows(classify.business_type(t["unearned_premium"]), ["RCV_SEQ", "CLS_YM", "RRNR_DVCD"])


def domestic_foreign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic or foreign flag of each general premium row."""
    t = _tables(spark, data_dir)
    df = classify.domestic_foreign(t["unearned_premium"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "RRNR_DVCD", "DMFR_DVCD"])


def proportional_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportional, non-proportional or not-applicable flag of each premium row."""
    t = _tables(spark, data_dir)
    df = classify.proportional_flag(t["unearned_premium"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "RRNR_DVCD", "P_NP_DVCD"])


def treaty_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treaty group of each general treaty from words in its name."""
    t = _tables(spark, data_dir)
    general = t["treaty_position"].where(F.col("LINE_KIND") == K.GENERAL)
    grouped = classify.treaty_group(general)
    return grouped.groupBy("RRNR_TTY_CD", "TTY_CD_NM").agg(
        F.min("TTY_YR").alias("TTY_YR"), F.first("TTY_CD_GRP").alias("TTY_CD_GRP")
    )


def country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country category of each general premium row."""
    t = _tables(spark, data_dir)
    df = classify.country_category(t["unearned_premium"], t["country_group"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "RRNR_DVCD", "DMFR_DVCD", "CNTR_CATG_CD"])


def product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting product group of each general premium row."""
    t = _tables(spark, data_dir)
    df = classify.product_group(t["unearned_premium"], t["product_info"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "PDC_CD", "PDGR_CD"])


def line_of_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solvency line of business of each general premium row."""
    t = _tables(spark, data_dir)
    df = classify.line_of_business(t["unearned_premium"], t["product_info"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "PDC_CD", "DMFR_DVCD", "BOZ_CD"])


def line_of_business_motor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor line of business of each motor premium row."""
    t = _tables(spark, data_dir)
    df = classify.line_of_business_motor(t["motor_premium"], t["motor_line_info"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "PDGR_CD", "BSC_CVR_CD", "BOZ_CD"])


def reinsurer_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical reinsurer code of each premium row, one alias hop."""
    t = _tables(spark, data_dir)
    df = classify.reinsurer_code(t["unearned_premium"], t["reinsurer_alias"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "T02_RN_RINSC_CD", "RINSC_CD"])


def credit_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit grade of each premium row's canonical reinsurer."""
    t = _tables(spark, data_dir)
    df = classify.credit_grade(t["unearned_premium"], t["reinsurer_alias"], t["reinsurer_grade"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "RINSC_CD", "CRD_GRD"])


def solvency_credit_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solvency-standard credit grade of each premium row's canonical reinsurer."""
    t = _tables(spark, data_dir)
    df = classify.solvency_credit_grade(t["unearned_premium"], t["reinsurer_alias"], t["reinsurer_grade"])
    return _premium_rows(df, ["RCV_SEQ", "CLS_YM", "RINSC_CD", "KICS_CRD_GRD"])


def classified_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every general reporting code of each premium row, in one pass."""
    t = _tables(spark, data_dir)
    return _premium_rows(classified_frame(t), classify.CLASSIFIED_COLUMNS)


# ------------------------------------------------------------------ exposure totals

def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium totals by closing month and every general reporting code."""
    t = _tables(spark, data_dir)
    rows = _premium_rows(classified_frame(t), ["RCV_SEQ", *exposure.SUMMARY_CODES, "ELP_PRM_AMT", "UPRM_AMT"])
    return exposure.exposure_summary(rows)


def motor_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium totals by closing month, motor product group and motor line."""
    t = _tables(spark, data_dir)
    df = classify.line_of_business_motor(t["motor_premium"], t["motor_line_info"])
    rows = _premium_rows(df, ["RCV_SEQ", "CLS_YM", "PDGR_CD", "BOZ_CD", "ELP_PRM_AMT", "UPRM_AMT"])
    return exposure.motor_exposure_summary(rows)


def ceded_exposure_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unearned premium of ceded rows by month, canonical reinsurer and both grades."""
    t = _tables(spark, data_dir)
    ceded = t["unearned_premium"].where(F.col("T02_RN_RINSC_CD").isNotNull())
    graded = classify.credit_grades(ceded, t["reinsurer_alias"], t["reinsurer_grade"])
    rows = _premium_rows(
        graded, ["RCV_SEQ", "CLS_YM", "T02_RN_RINSC_CD", "RINSC_CD", "CRD_GRD", "KICS_CRD_GRD", "UPRM_AMT"]
    )
    return exposure.ceded_exposure_by_grade(rows)


def reinsurer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw reinsurer code in use or aliased, with canonical code and grades."""
    t = _tables(spark, data_dir)
    return exposure.reinsurer_dimension(t["unearned_premium"], t["reinsurer_alias"], t["reinsurer_grade"])


# ------------------------------------------------------------------ development and patterns

def _line_patterns(t: InputTables, line_kind: str) -> DataFrame:
    dev = t["claim_development"].where(F.col("LINE_KIND") == line_kind)
    return development.segment_patterns(dev)


def _segment_name(line_kind: str) -> str:
    return "PDGR_CD" if line_kind == K.GENERAL else "BOZ_CD"


def _payment_pattern(spark: SparkSession, data_dir: str, line_kind: str) -> DataFrame:
    rows = development.pattern_rows(_line_patterns(_tables(spark, data_dir), line_kind))
    return rows.select(
        "CLS_YM", F.col("SEG_CD").alias(_segment_name(line_kind)), "BASIS", "PERIOD", "CF_T", "CF_RATE",
        "DEGENERATE",
    )


def payment_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and premium payment patterns of every general development segment."""
    return _payment_pattern(spark, data_dir, K.GENERAL)


def payment_pattern_motor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and premium payment patterns of every motor development segment."""
    return _payment_pattern(spark, data_dir, K.MOTOR)


def development_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development squares unpivoted to cumulative and incremental amounts."""
    return development.development_long(_tables(spark, data_dir)["claim_development"])


def development_diagonals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future-year diagonal sums of every valid segment, before and after flooring."""
    patterns = development.segment_patterns(_tables(spark, data_dir)["claim_development"])
    return development.diagonal_rows(patterns)


def degenerate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid segments whose payment pattern cannot be formed, with the reason."""
    patterns = development.segment_patterns(_tables(spark, data_dir)["claim_development"])
    return development.degenerate_segments(patterns)


def development_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments whose rows or accident years do not match their horizon."""
    years = development.accident_years(_tables(spark, data_dir)["claim_development"])
    return development.invalid_segments(years)


def development_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims triangles completed from their own paid history, with each accident year's reserve."""
    return triangle.development_completion(_tables(spark, data_dir)["claim_development"])


def reserve_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected reserve of each segment and its standard error."""
    return triangle.reserve_errors(_tables(spark, data_dir)["claim_development"])


# ------------------------------------------------------------------ valuation


def _pattern_rows(t: InputTables, line_kind: str) -> DataFrame:
    return development.pattern_rows(_line_patterns(t, line_kind))


def premium_exposure_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earned and unearned premium by closing, line and proportional flag: direct, assumed and ceded."""
    t = _tables(spark, data_dir)
    return exposure.premium_by_line(t["unearned_premium"], t["product_info"])


def premium_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium totals of each closing month as known after every later month of loads."""
    t = _tables(spark, data_dir)
    return exposure.premium_restatement(t["unearned_premium"], t["motor_premium"])


def sliding_treaty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-scale treaties that also carry non-proportional business, with both premium parts."""
    t = _tables(spark, data_dir)
    return treaty.sliding_treaty_mix(t["treaty_position"], t["commission_terms"], t["unearned_premium"])


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """General and motor premium rows whose earned premium is over 100 times their line's median, or under a hundredth."""
    t, columns = _tables(spark, data_dir), ["RCV_SEQ", "CLS_YM", "POLICY_NO", "BOZ_CD", "ELP_PRM_AMT"]
    general = _premium_rows(classify.line_of_business(t["unearned_premium"], t["product_info"]), columns)
    motor = _premium_rows(classify.line_of_business_motor(t["motor_premium"], t["motor_line_info"]), columns)
    return outliers.premium_outliers(general.withColumn("LINE_KIND", F.lit(K.GENERAL)).union(motor.withColumn("LINE_KIND", F.lit(K.MOTOR))))


# ------------------------------------------------------------------ treaties

def _general_lines(t: InputTables) -> DataFrame:
    return treaty.with_linear_terms(treaty.treaty_lines(t["treaty_position"], K.GENERAL), t["commission_terms"])


def _motor_lines(t: InputTables) -> DataFrame:
    return treaty.treaty_lines(t["treaty_position"], K.MOTOR)


def commission_banded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banded sliding-scale commission rate of each motor treaty line."""
    rated = treaty.commission_banded(_motor_lines(_tables(spark, data_dir)))
    return rated.select("RRNR_TTY_CD", "BOZ_CD", "UY", "LOSS_RATIO", "COMM_RATE")


def commission_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped and floored linear commission rate of each general treaty line."""
    rated = treaty.commission_linear(_general_lines(_tables(spark, data_dir)))
    return rated.select("RRNR_TTY_CD", "BOZ_CD", "TTY_CD_GRP", "TTY_YR", "LOSS_RATIO", "COMM_RATE")


SHOCK_COLUMNS = [
    "OGL_EXP_LOSS_BASE", "OGL_EXP_LOSS_SHOCKED", "OGL_EXP_LOSS_DIFF", "RET_EXP_LOSS_BASE",
    "RET_EXP_LOSS_SHOCKED", "RET_EXP_LOSS_DIFF", "COMM_BASE", "COMM_SHOCKED",
]


def treaty_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and shocked losses and linear commissions of each general treaty line."""
    shocked = treaty.shock(_general_lines(_tables(spark, data_dir)), treaty.linear_rate_of)
    return shocked.select(
        "RRNR_TTY_CD", "BOZ_CD", "TTY_YR", "TTY_CD_GRP", "LOSS_RATIO", "RSK_COEF",
        F.col("CMSN_MULT_RT").alias("SLOPE"), F.col("BSE_LSRT").alias("A"), F.col("CMSN_ADD_RT").alias("B"),
        F.col("TOP_CMSN_RT").alias("MAX"), F.col("LWT_CMSN_RT").alias("MIN"), *SHOCK_COLUMNS,
    )


def treaty_shock_motor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and shocked losses and banded commissions of each motor treaty line."""
    shocked = treaty.shock(_motor_lines(_tables(spark, data_dir)), treaty.banded_rate_of)
    return shocked.select(
        "RRNR_TTY_CD", "BOZ_CD", "UY", F.lit(K.MOTOR_TREATY_GROUP).alias("TTY_CD_GRP"), "LOSS_RATIO", "RSK_COEF",
        *SHOCK_COLUMNS,
    )


def retained_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and retained risk of each general treaty line over the loss-ratio grid."""
    lines = _general_lines(_tables(spark, data_dir))
    risk = treaty.linear_retained_risk(lines, ["TTY_CD_GRP"])
    return risk.select("RRNR_TTY_CD", "BOZ_CD", "TTY_CD_GRP", "OGL_RISK", "RET_RISK", "FLAG")


def retained_risk_motor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and retained risk of each motor treaty line with banded commission."""
    lines = _motor_lines(_tables(spark, data_dir))
    risk = treaty.banded_retained_risk(lines, ["UY"])
    return risk.select("RRNR_TTY_CD", "BOZ_CD", "UY", "OGL_RISK", "RET_RISK", "FLAG")


def retained_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of gross risk that each line of business retains, by distribution and by risk coefficient."""
    t = _tables(spark, data_dir)
    return treaty.retained_rates(t["treaty_position"], t["commission_terms"])


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail risk of all treaties together, gross and after commissions, over joint loss-ratio scenarios."""
    t = _tables(spark, data_dir)
    return portfolio.portfolio_risk(_general_lines(t), _motor_lines(t))


def treaty_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 loss-ratio scenarios of every general treaty line."""
    return treaty.scenarios(_general_lines(_tables(spark, data_dir)), treaty.linear_rate_of)


def treaty_scenarios_motor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 loss-ratio scenarios of every motor treaty line."""
    return treaty.scenarios(_motor_lines(_tables(spark, data_dir)), treaty.banded_rate_of)


# ------------------------------------------------------------------ data quality


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of every data check in one (CHECK_NAME, SUBJECT, DETAIL) table, written to a fresh run folder."""
    return quality_job.run_quality_report(spark, data_dir, run_folder(spark, "quality_report"), strict=False)


# ------------------------------------------------------------------ jobs

def classify_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify premium extracts, quarantine unmapped rows and publish the table by month."""
    return exposure_jobs.classify_exposure_job(spark, data_dir, run_folder(spark, "classify_exposure_job"))


def classify_motor_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign motor lines to motor premium extracts and publish the table by month."""
    return exposure_jobs.classify_motor_exposure_job(
        spark, data_dir, run_folder(spark, "classify_motor_exposure_job")
    )


def classified_exposure_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge premium rows batch by batch of load stamp into the classified table, resumably."""
    target = f"{run_folder(spark, 'classified_exposure_upsert')}/classified_exposure"
    return upsert.upsert_classified_exposure(spark, data_dir, target)


def exposure_stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify premium extract files as a stream, merging each micro-batch by row number."""
    run = run_folder(spark, "exposure_stream_classify")
    return exposure_stream.run_until_caught_up(
        spark, table_path(data_dir, "unearned_premium"), data_dir, f"{run}/classified_exposure", f"{run}/_stream_checkpoint",
    )


def stream_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats and amounts of each closing month, totalled by streams over all three fact tables."""
    run = run_folder(spark, "stream_month_totals")
    for query in month_totals.total_months(spark, data_dir, run):
        query.awaitTermination()
    return month_totals.month_totals(spark, run)


def treaty_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unmapped general treaty lines; publish shock and retained risk per line."""
    return treaty_jobs.treaty_risk_job(spark, data_dir, run_folder(spark, "treaty_risk_job"))


def treaty_risk_motor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine motor lines without bands; publish shock and retained risk per line."""
    return treaty_jobs.treaty_risk_motor_job(spark, data_dir, run_folder(spark, "treaty_risk_motor_job"))


def valuation_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four factor tables and their long form; report invalid segments and curve gaps."""
    return valuation_job.valuation_factor_job(spark, data_dir, run_folder(spark, "valuation_factor_job"))


def premium_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish discounted gross, ceded and net unearned premium; quarantine rows that can't be valued."""
    return premium_job.premium_valuation_job(spark, data_dir, run_folder(spark, "premium_valuation_job"))


def strict_closing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only closing months in which every premium row maps to its codes; one row of counts per month."""
    return strict_closing.strict_closing_job(spark, data_dir, run_folder(spark, "strict_closing_job"))


def valuation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job of a closing (quality, exposure, factors, treaties); one row per published table."""
    return closing_run.valuation_run(spark, data_dir, run_folder(spark, "valuation_run"))
