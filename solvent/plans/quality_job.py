"""One validation run over all inputs, with every check's findings in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from solvent.operators import development, quality
from solvent.plans.writing import publish
from solvent.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from solvent.sources.tables import InputTables, missing_columns

FINDINGS_SCHEMA = StructType([
    StructField("CHECK_NAME", StringType(), True),
    StructField("SUBJECT", StringType(), True),
    StructField("DETAIL", StringType(), True),
])


class DataQualityError(RuntimeError):
    """A strict run found problems in its inputs."""


# Reserves are checked by their valuation job.
OWN_CHECKS = {"claim_reserve"}

# Columns that each check over several tables reads, by table.
_DEVELOPMENT = {"claim_development": REQUIRED_COLUMNS["claim_development"]}
NEEDS: dict[str, dict[str, tuple[str, ...]]] = {
    "unmapped premium rows": {
        "unearned_premium": ("RCV_SEQ", "PDC_CD", "RRNR_DAT_DVCD", "RRNR_CTC_BZ_DVCD", "NTNL_CTRY_CD"),
        "country_group": REQUIRED_COLUMNS["country_group"], "product_info": REQUIRED_COLUMNS["product_info"],
    },
    "unmapped treaty rows": {"treaty_position": ("RRNR_TTY_CD", "TTY_CD_NM", "LINE_KIND")},
    "development checks": _DEVELOPMENT,
    "spot curve gaps": {**_DEVELOPMENT, "spot_curve": ("KICS_SCEN_NO", "MAT_TERM")},
    "default curve gaps": {**_DEVELOPMENT, "forward_pd": ("GRADE", "YEAR")},
    **{f"duplicate keys of {table}": {table: tuple(keys)} for table, keys in quality.LOOKUP_KEYS.items()},
}


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding of every check over the tables in `data_dir`.

    Missing columns are findings themselves. A check that reads one of them is skipped and named, with
    the column, as a skipped_check; all others run.
    """
    t = InputTables(spark, data_dir, strict=False)
    # Only file footers are read here; the rows are metadata, one per missing column or skipped check.
    missing = {table: missing_columns(table, t.raw(table).columns) for table in SCHEMAS if table not in OWN_CHECKS}
    notes = [("missing_column", table, column) for table, columns in missing.items() for column in columns]

    def runs(check: str) -> bool:
        lacking = [f"{table}.{c}" for table, columns in NEEDS[check].items() for c in columns if c in missing.get(table, ())]
        notes.extend(("skipped_check", check, column) for column in lacking)
        return not lacking

    frames = []
    lookups = {name: t[name] for name in quality.LOOKUP_KEYS if runs(f"duplicate keys of {name}")}
    if lookups:
        dup = quality.duplicate_keys(lookups)
        frames.append(quality.findings("duplicate_keys", F.col("TABLE_NAME"), F.col("KEY_VALUE"), dup))
    unmapped = []
    if runs("unmapped premium rows"):
        unmapped.append(quality.unmapped_premium_rows(t["unearned_premium"], t["country_group"], t["product_info"]))
    if runs("unmapped treaty rows"):
        unmapped.append(quality.unmapped_treaty_rows(t["treaty_position"]))
    for rows in unmapped:
        frames.append(quality.findings("unmapped_rows", F.col("TABLE_NAME"), F.concat_ws("|", "ROW_ID", "CODE_NAME"), rows))
    if runs("development checks"):
        dev = t["claim_development"]
        patterns = development.segment_patterns(dev)
        for check, rows in (
            ("development_shape", development.invalid_segments(development.accident_years(dev))),
            ("degenerate_patterns", development.degenerate_segments(patterns)),
        ):
            frames.append(quality.findings(check, F.lit("claim_development"), quality.segment_text(), rows))
        needed = development.pattern_rows(patterns)
        gaps = []
        if runs("spot curve gaps"):
            gaps.append(quality.spot_curve_gaps(needed, t["spot_curve"]))
        if runs("default curve gaps"):
            gaps.append(quality.default_curve_gaps(needed, t["forward_pd"]))
        for rows in gaps:
            frames.append(quality.findings("curve_gaps", F.col("CURVE"), F.concat_ws("|", "KEY_1", "KEY_2"), rows))
    out = spark.createDataFrame(notes, FINDINGS_SCHEMA)
    for frame in frames:
        out = out.unionByName(frame)
    return out


def run_quality_report(spark: SparkSession, data_dir: str, output_dir: str, strict: bool = True) -> DataFrame:
    """Run every check, write the findings table to `output_dir/quality_report`.

    In strict mode the run then fails with DataQualityError when any finding exists.
    Returns the written table.
    """
    path = f"{output_dir.rstrip('/')}/quality_report"
    report = publish(quality_findings(spark, data_dir), path)
    if strict and not report.isEmpty():
        raise DataQualityError(f"quality checks found problems; see {path}")
    return report


__all__ = ["DataQualityError", "quality_findings", "run_quality_report"]
