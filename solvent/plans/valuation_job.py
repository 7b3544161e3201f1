"""Curve job: discount factors and default loss rates of every segment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.operators import development, quality, valuation
from solvent.plans.writing import closing_months, ensure_checkpoint_dir, publish_by_month, write_replacing
from solvent.sources.tables import InputTables

LONG_COLUMNS = ["CLS_YM", "KICS_SCEN_NO", "LINE_KIND", "SEG_CD", "CRD_GRD", "MEASURE", "VALUE"]


def factor_tables(t: InputTables, patterns: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four wide factor tables, keyed by their published names.

    `patterns` are the pattern rows of every segment (built from the development
    table when not given); each table filters them by line kind. Curve and grade
    grids are small, and every aggregation keys on the segment.
    """
    if patterns is None:
        patterns = development.pattern_rows(development.segment_patterns(t["claim_development"]))
    out = {}
    for kind, suffix in ((K.GENERAL, ""), (K.MOTOR, "_motor")):
        rows = patterns.where(F.col("LINE_KIND") == kind)
        out[f"discount_table{suffix}"] = valuation.discount_table(rows, t["spot_curve"])
        ceded = rows if kind == K.MOTOR else rows.where(F.col("SEG_CD").isin(*K.DEFAULT_ADJUSTMENT_GROUPS))
        out[f"default_adjustment_table{suffix}"] = valuation.default_adjustment_table(
            ceded, t["spot_curve"], t["forward_pd"]
        )
    return out


def long_factors(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per value of the four wide tables (MEASURE, VALUE)."""
    frames = []
    for name, df in tables.items():
        if name.startswith("discount_table"):
            measures = ["DISC_FAC_RSV", "DISC_FAC_PRM"]
            grade = F.lit(None).cast("string")
        else:
            measures = ["LOSS_ADJ_RATE_RSV", "LOSS_ADJ_RATE_PRM"]
            grade = F.col("CRD_GRD")
        entries = F.array(*[F.struct(F.lit(m).alias("MEASURE"), F.col(m).alias("VALUE")) for m in measures])
        frames.append(df.select(
            "CLS_YM", "KICS_SCEN_NO", "LINE_KIND", "SEG_CD", grade.alias("CRD_GRD"), F.inline(entries)
        ))
    return reduce(lambda a, b: a.unionByName(b), frames)


def valuation_factor_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish the four factor tables and their long form; report invalid inputs.

    Reads development, spot and default curves with declared schemas. Segments
    failing the horizon check and curve points valuation needs but lacks are
    written to `valuation_checks`. Factor tables are partitioned by closing month,
    and the closings in the development table replace their earlier rows, segments that have become
    invalid included. Returns the long table.
    """
    ensure_checkpoint_dir(spark)
    t = InputTables(spark, data_dir)
    out = output_dir.rstrip("/")
    dev = t["claim_development"]
    shape = development.invalid_segments(development.accident_years(dev))
    # Pattern rows (a few per segment) are materialised once in the shared
    # checkpoint folder; the gap check and all four tables read them.
    patterns = development.pattern_rows(development.segment_patterns(dev)).checkpoint()
    gaps = quality.curve_gaps(patterns, t["spot_curve"], t["forward_pd"])
    checks = quality.findings(
        "development_shape", F.lit("claim_development"), quality.segment_text(), shape
    ).unionByName(quality.findings("curve_gaps", F.col("CURVE"), F.concat_ws("|", "KEY_1", "KEY_2"), gaps))
    write_replacing(checks, f"{out}/valuation_checks")
    tables = factor_tables(t, patterns)
    closings = closing_months(dev)
    published = {name: publish_by_month(table, f"{out}/{name}", closings) for name, table in tables.items()}
    own = {name: table.where(F.col("CLS_YM").isin(*closings)) for name, table in published.items()}
    return publish_by_month(long_factors(own).select(*LONG_COLUMNS), f"{out}/valuation_factors", closings)


def factor_tables_names() -> list[str]:
    return ["discount_table", "default_adjustment_table", "discount_table_motor", "default_adjustment_table_motor"]
