"""Premium reserve valuation: quarantine, value, publish and report what was valued on an older pattern or none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvent.operators import development, premium_reserves, quality
from solvent.operators.rows import drop_copies
from solvent.plans.writing import closing_months, ensure_checkpoint_dir, publish_by_month, write_by_month, write_replacing
from solvent.sources.tables import InputTables

LOOKUPS = ("product_info", "motor_line_info", "reinsurer_alias", "reinsurer_grade")


def premium_valuation_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish gross, ceded and net discounted unearned premium by closing, segment and rate scenario.

    Rows with an unknown segment or business type go to `quarantine` with the names of the failed codes. `premium_checks` names
    the segments valued on an older closing's payment pattern, and those without any. The closings in the premium
    tables replace their earlier rows, quarantined ones included. Returns the published table.
    """
    ensure_checkpoint_dir(spark)
    t, out = InputTables(spark, data_dir), output_dir.rstrip("/")
    general, motor = t["unearned_premium"], t["motor_premium"]
    closings = closing_months(general.select("CLS_YM").union(motor.select("CLS_YM")))
    rows = premium_reserves.premium_rows(general, motor, *(t[name] for name in LOOKUPS))
    failed = F.col("FAILED_CODES") != ""
    write_by_month(drop_copies(rows.where(failed)), f"{out}/quarantine", closings)
    patterns = development.pattern_rows(development.segment_patterns(t["claim_development"])).checkpoint()
    valued = premium_reserves.net_premiums(drop_copies(rows.where(~failed)), patterns, t["spot_curve"], t["forward_pd"])
    published = publish_by_month(valued, f"{out}/premium_valuation", closings)
    older = F.when(F.col("FACTOR_YM") < F.col("CLS_YM"), F.lit("older_pattern"))
    check = F.when(F.col("FACTOR_YM").isNull(), F.lit("missing_pattern")).otherwise(older)
    found = published.select(check.alias("CHECK_NAME"), F.col("LINE_KIND").alias("SUBJECT"), quality.segment_text().alias("DETAIL"))
    write_replacing(found.where("CHECK_NAME IS NOT NULL").distinct(), f"{out}/premium_checks")
    return published
