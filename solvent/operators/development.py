"""Claims development squares: shape checks, diagonals and payment patterns.

A development segment is (CLS_YM, LINE_KIND, SEG_CD): one closing of one product
group (general) or motor line. Its rows are accident years with cumulative paid
amounts BASE_1..BASE_7 by development year, the square already completed.

Plan, for any number of closings and segments:

1. `accident_years`: exact repeats count once; one row per (segment, AY) with the
   number of distinct versions of that row. Partial aggregations, so a segment or
   year repeated many times is reduced map-side before any shuffle.
2. `segment_shape`: per segment, distinct rows and years against the horizon n
   (7 for motor and general groups 25 and 26, else 5), again partially aggregated.
3. `segment_patterns`: only segments with exactly n single-version years go on,
   partitioned by segment for the position window (a = 0 for the latest year).
   Each row unpivots into the cells the pattern reads; grouping by (segment,
   period) and the windows over a segment's periods reuse that partitioning, on
   at most n rows per segment.

Future period k = 1..n-1 collects the increments of the k-th diagonal after the
latest one: S_k = sum over positions a of (C[a, a+k+1] - C[a, a+k]).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.sources.schemas import BASE_COLUMNS
from solvent.sources.tables import require_columns

SEGMENT = ["CLS_YM", "LINE_KIND", "SEG_CD"]
MAX_HORIZON = K.LONG_HORIZON
MAX_PERIODS = MAX_HORIZON - 1


def horizon(line_kind: Column, segment: Column) -> Column:
    """Years of development a segment must have."""
    long = (line_kind == K.MOTOR) | ((line_kind == K.GENERAL) & segment.isin(*K.LONG_HORIZON_GROUPS))
    return F.when(long, F.lit(K.LONG_HORIZON)).otherwise(F.lit(K.SHORT_HORIZON)).cast("int")


def accident_years(development: DataFrame) -> DataFrame:
    """One row per (segment, AY): VERSIONS distinct rows, and the cells of the row.

    Cells are only meaningful where VERSIONS is 1; a year listed with different
    cells makes its segment invalid. Both steps are partial aggregations, so rows
    repeated many times collapse map-side before any shuffle.
    """
    require_columns(development, "claim_development")
    distinct_rows = development.select(*SEGMENT, "AY", *BASE_COLUMNS).distinct()
    return distinct_rows.groupBy(*SEGMENT, "AY").agg(
        F.count(F.lit(1)).alias("VERSIONS"), *[F.first(c).alias(c) for c in BASE_COLUMNS]
    )


def segment_shape(years: DataFrame) -> DataFrame:
    """Per segment: ROW_COUNT (distinct rows), YEAR_COUNT (distinct AY), EXPECTED (n)."""
    return years.groupBy(*SEGMENT).agg(
        F.sum("VERSIONS").cast("long").alias("ROW_COUNT"),
        F.count(F.lit(1)).alias("YEAR_COUNT"),
    ).withColumn("EXPECTED", horizon(F.col("LINE_KIND"), F.col("SEG_CD")))


def _sound_shape() -> Column:
    return (F.col("ROW_COUNT") == F.col("EXPECTED")) & (F.col("YEAR_COUNT") == F.col("EXPECTED"))


def invalid_segments(years: DataFrame) -> DataFrame:
    """Segments whose distinct rows or distinct years differ from the horizon."""
    return segment_shape(years).where(~_sound_shape())


def valid_years(years: DataFrame) -> DataFrame:
    """Accident-year rows of sound segments only, with horizon N and position A.

    Only segments with exactly n single-version years reach the window, so each
    window partition holds at most n rows whatever the input's repeats.
    """
    valid = segment_shape(years).where(_sound_shape()).select(*SEGMENT, F.col("EXPECTED").alias("N"))
    rows = years.join(valid, SEGMENT, "inner").drop("VERSIONS")
    latest_first = Window.partitionBy(*SEGMENT).orderBy(F.col("AY").desc())
    return rows.withColumn("A", (F.row_number().over(latest_first) - 1).cast("int"))


def _cell(d: int) -> Column:
    return F.col(f"BASE_{d}")


def _read_cells(rows: DataFrame) -> DataFrame:
    """One row per cell read: development years d = a+1..n of the year at position a.

    PERIOD k = d - a - 1 (0 for the latest diagonal itself); INC is the increment
    C[a, d] - C[a, d-1] for k >= 1; CELL_NULL marks a NULL cell.
    """
    entries = [
        F.struct(
            F.lit(d).alias("DEV"), _cell(d).isNull().alias("CELL_NULL"),
            (_cell(d) - _cell(d - 1) if d > 1 else F.lit(None).cast("double")).alias("INC"),
        )
        for d in range(1, MAX_HORIZON + 1)
    ]
    cells = rows.select(*SEGMENT, "N", "A", F.inline(F.array(*entries)))
    cells = cells.where((F.col("DEV") >= F.col("A") + 1) & (F.col("DEV") <= F.col("N")))
    return cells.withColumn("PERIOD", (F.col("DEV") - F.col("A") - 1).cast("int"))


def segment_patterns(development: DataFrame) -> DataFrame:
    """One row per valid segment and future PERIOD k = 1..n-1.

    Columns: SEGMENT keys, N, PERIOD, DIAG_SUM (S_k, NULL if a cell read is NULL),
    PAID (max(S_k, 0)), RSV and PRM (claims and premium weights), RSV_REM and
    PRM_REM (weight still to be paid from period k on), NULL_CELL and DEGENERATE
    (a cell read is NULL, or no positive development: weights are then NULL).

    Plan: after the shape check, one partitioning by segment serves the position
    window, the grouping by (segment, period) and the windows over its periods.
    """
    cells = _read_cells(valid_years(accident_years(development)))
    by_period = cells.groupBy(*SEGMENT, "PERIOD").agg(
        F.max("N").alias("N"),
        F.max("CELL_NULL").alias("__ANY_NULL"),
        (F.count(F.lit(1)) - F.count("INC")).alias("__NULL_INC"),
        F.sum("INC").alias("__SUM"),
    )
    segment = Window.partitionBy(*SEGMENT)
    ordered = segment.orderBy("PERIOD")
    diag = F.when(F.col("__NULL_INC") == 0, F.col("__SUM"))
    seg = by_period.select(
        *SEGMENT, "N", "PERIOD",
        F.max("__ANY_NULL").over(segment).alias("NULL_CELL"),
        diag.alias("DIAG_SUM"),
    ).where(F.col("PERIOD") >= 1)
    seg = seg.withColumn("PAID", F.when(F.col("DIAG_SUM").isNotNull(), F.greatest("DIAG_SUM", F.lit(0.0))))
    seg = seg.withColumn("__TOTAL", F.sum("PAID").over(segment))
    seg = seg.withColumn(
        "DEGENERATE", F.col("NULL_CELL") | F.coalesce(F.col("__TOTAL") == 0, F.lit(True))
    )
    seg = seg.withColumn("RSV", F.when(~F.col("DEGENERATE"), F.col("PAID") / F.col("__TOTAL")))
    # Premium basis: A_k = w_1 + ... + w_k + share * w_(k+1) for k < m, A_m = 1.
    running = F.sum("RSV").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_w = F.lead("RSV", 1).over(ordered)
    last = F.col("PERIOD") == F.col("N") - 1
    seg = seg.withColumn(
        "__A", F.when(last, F.lit(1.0)).otherwise(running + F.lit(K.PREMIUM_NEXT_YEAR_SHARE) * next_w)
    )
    seg = seg.withColumn(
        "PRM", F.when(~F.col("DEGENERATE"), F.col("__A") - F.lag("__A", 1, 0.0).over(ordered))
    )
    remaining = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    seg = seg.withColumns({
        "RSV_REM": F.sum("RSV").over(remaining),
        "PRM_REM": F.sum("PRM").over(remaining),
    })
    return seg.drop("__TOTAL", "__A")


def _cash_flow_time(basis: str, k: int | Column) -> float | Column:
    offset = K.CLAIMS_TIME_OFFSET if basis == K.CLAIMS_BASIS else K.PREMIUM_TIME_OFFSET
    return (k - 1) + offset


def pattern_rows(patterns: DataFrame) -> DataFrame:
    """Long payment patterns: one row per segment, BASIS and PERIOD 1..n-1.

    Columns: SEGMENT keys, N, BASIS, PERIOD, CF_T, CF_RATE, REMAINING (weight from
    this period on), MAT_TERM (month of the cash flow, 12 * CF_T rounded half to
    even) and DEGENERATE.
    """
    entries = [
        F.struct(
            F.lit(basis).alias("BASIS"),
            _cash_flow_time(basis, F.col("PERIOD").cast("double")).alias("CF_T"),
            F.col(basis).alias("CF_RATE"),
            F.col(f"{basis}_REM").alias("REMAINING"),
        )
        for basis in (K.CLAIMS_BASIS, K.PREMIUM_BASIS)
    ]
    long = patterns.select(*SEGMENT, "N", "PERIOD", "DEGENERATE", F.inline(F.array(*entries)))
    long = long.select(*SEGMENT, "N", "BASIS", "PERIOD", "CF_T", "CF_RATE", "REMAINING", "DEGENERATE")
    return long.withColumn("MAT_TERM", F.bround(F.col("CF_T") * 12, 0).cast("int"))


def needed_months(max_periods: int = MAX_PERIODS) -> list[int]:
    """Every maturity month a pattern with up to `max_periods` periods can read."""
    months = set()
    for basis in (K.CLAIMS_BASIS, K.PREMIUM_BASIS):
        for k in range(1, max_periods + 1):
            months.add(_half_even_month(_cash_flow_time(basis, k)))
    return sorted(months)


def _half_even_month(t: float) -> int:
    return int(round(12 * t))


def diagonal_rows(patterns: DataFrame) -> DataFrame:
    """One row per valid segment and PERIOD 1..n-1 with DIAG_SUM and PAID."""
    return patterns.select(*SEGMENT, "PERIOD", "DIAG_SUM", "PAID")


def degenerate_segments(patterns: DataFrame) -> DataFrame:
    """Valid segments whose pattern cannot be formed, with REASON."""
    reason = F.when(F.col("NULL_CELL"), F.lit("NULL_CELL")).otherwise(F.lit("NO_DEVELOPMENT"))
    bad = patterns.where(F.col("DEGENERATE") & (F.col("PERIOD") == 1))
    return bad.select(*SEGMENT, reason.alias("REASON"))


def development_long(development: DataFrame) -> DataFrame:
    """One row per single-version (segment, AY) and DEV 1..7 with CUM_AMT and INC_AMT.

    A (segment, AY) listed with different cells is left out entirely.
    """
    years = accident_years(development).where(F.col("VERSIONS") == 1)
    entries = []
    for d in range(1, MAX_HORIZON + 1):
        previous = _cell(d - 1) if d > 1 else F.lit(0.0)
        entries.append(F.struct(
            F.lit(d).alias("DEV"), _cell(d).alias("CUM_AMT"), (_cell(d) - previous).alias("INC_AMT")
        ))
    return years.select(*SEGMENT, "AY", F.inline(F.array(*entries)))
