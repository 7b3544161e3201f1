"""Treaty commissions, shocked expected losses and retained risk.

A treaty line is one (RRNR_TTY_CD, BOZ_CD) of treaty_position: the treaty's totals
(CP ceded premium, GL gross loss, CL ceded loss) and the line's one-year slice (gp
gross premium, cp ceded premium, gl gross loss, cl ceded loss).

Retained risk runs every line over a fixed lognormal grid of 1,000 loss ratios:
X_i = exp(mu + sigma * z_i) with sigma^2 = ln(1 + CV^2), mu = ln(LOSS_RATIO) -
sigma^2 / 2 and z_i the standard normal quantile of i / 1001. Then

    G_i = GL - gl + gp X_i                       gross loss
    N_i = (GL - gl) - (CL - cl) + (gp - cp) X_i  retained loss
    Y_i = (CL - cl + cp X_i) / CP                ceded loss ratio
    O_i = N_i - CP rate(Y_i)                     net outgo after sliding commission

and a risk is the mean excess over the mean: mean_i max(V_i - mean(V), 0).

The grid is one array literal in the plan, exploded where each line already is:
the per-scenario arithmetic is code-generated, and the per-line means and excesses
reuse the line-key partitioning, so the risk measure adds no shuffle and no Python
worker, whatever the number of lines.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.functions.commission import banded_commission_rate, banded_years, linear_commission_rate
from solvent.functions.lookups import single_valued
from solvent.functions.numeric import nan_to_null
from solvent.functions.scenarios import normal_score_array
from solvent.operators import classify
from solvent.operators.classify import treaty_group_of
from solvent.operators.rows import drop_copies
from solvent.sources.tables import require_columns

LINE_KEY = ["RRNR_TTY_CD", "BOZ_CD"]
TERM_COLUMNS = ["CMSN_MULT_RT", "BSE_LSRT", "CMSN_ADD_RT", "TOP_CMSN_RT", "LWT_CMSN_RT"]
RATIO_COLUMNS = ["LOSS_RATIO", "CV", "RSK_COEF"]

RateFn = Callable[[Column], Column]


def treaty_lines(treaty_position: DataFrame, line_kind: str) -> DataFrame:
    """One row per (RRNR_TTY_CD, BOZ_CD) of the given line kind; NaN ratios as NULL.

    Rows equal in the line key are copies, so one is kept. Copies collapse in the
    de-duplication's map-side partial aggregation, so a line delivered many times
    costs one row per task in the shuffle. The distinct lines are then
    hash-partitioned by their key, which the later per-line work keeps.
    """
    require_columns(treaty_position, "treaty_position")
    selected = treaty_position.where(F.col("LINE_KIND") == line_kind)
    # Each line expands to 1,000 scenario rows downstream, far more work than its
    # size suggests; a fixed hash partitioning on the line key keeps adaptive
    # execution from coalescing all lines into one task.
    partitions = int(treaty_position.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = drop_copies(selected).repartition(partitions, *LINE_KEY)
    return lines.withColumns({c: nan_to_null(c) for c in RATIO_COLUMNS})


def terms_lookup(commission_terms: DataFrame) -> DataFrame:
    """One row per (TTY_CD_GRP, TTY_YR); a term the copies disagree on becomes NULL."""
    require_columns(commission_terms, "commission_terms")
    terms = commission_terms.withColumns({c: nan_to_null(c) for c in TERM_COLUMNS})
    return single_valued(terms, ["TTY_CD_GRP", "TTY_YR"], TERM_COLUMNS, prefix="__ct_")


def with_linear_terms(lines: DataFrame, commission_terms: DataFrame) -> DataFrame:
    """Adds TTY_CD_GRP (from the treaty name) and the group's terms for the year.

    The join key includes the treaty group, so lines of different groups in one
    year each read their own terms. Unmapped ('#') lines find no terms.
    """
    grouped = lines.withColumn("TTY_CD_GRP", treaty_group_of(F.col("TTY_CD_NM")))
    grouped = grouped.withColumn(
        "__GROUP_KEY", F.when(F.col("TTY_CD_GRP") != K.UNMAPPED, F.col("TTY_CD_GRP"))
    )
    terms = terms_lookup(commission_terms)
    joined = grouped.join(
        terms,
        (grouped["__GROUP_KEY"] == terms["__ct_TTY_CD_GRP"]) & (grouped["TTY_YR"] == terms["__ct_TTY_YR"]),
        "left",
    )
    joined = joined.drop("__GROUP_KEY", "__ct_TTY_CD_GRP", "__ct_TTY_YR")
    return joined.withColumnsRenamed({f"__ct_{c}": c for c in TERM_COLUMNS})


def linear_rate_of(x: Column) -> Column:
    """The line's linear sliding-scale rate at loss ratio `x` (terms on the row)."""
    return linear_commission_rate(
        x, F.col("CMSN_MULT_RT"), F.col("BSE_LSRT"), F.col("CMSN_ADD_RT"), F.col("TOP_CMSN_RT"),
        F.col("LWT_CMSN_RT"),
    )


def banded_rate_of(x: Column) -> Column:
    """The motor banded rate at loss ratio `x` for the row's underwriting year."""
    return banded_commission_rate(F.col("UY"), x)


def commission_linear(lines_with_terms: DataFrame) -> DataFrame:
    """COMM_RATE of each general line at its loss ratio."""
    return lines_with_terms.withColumn("COMM_RATE", linear_rate_of(F.col("LOSS_RATIO")))


def commission_banded(lines: DataFrame) -> DataFrame:
    """COMM_RATE of each motor line at its loss ratio; NULL for a year without bands."""
    return lines.withColumn("COMM_RATE", banded_rate_of(F.col("LOSS_RATIO")))


def shock(lines: DataFrame, rate_of: RateFn) -> DataFrame:
    """Base (x = LOSS_RATIO) and shocked (x = 1 + RSK_COEF) losses and commissions."""
    gp, cp = F.col("OGL_ELP_PRM_1YR"), F.col("RN_ELP_PRM_1YR")
    base, shocked = F.col("LOSS_RATIO"), F.lit(1.0) + F.col("RSK_COEF")
    out = lines.withColumns({
        "OGL_EXP_LOSS_BASE": gp * base,
        "OGL_EXP_LOSS_SHOCKED": gp * shocked,
        "RET_EXP_LOSS_BASE": (gp - cp) * base,
        "RET_EXP_LOSS_SHOCKED": (gp - cp) * shocked,
        "COMM_BASE": cp * rate_of(base),
        "COMM_SHOCKED": cp * rate_of(shocked),
    })
    return out.withColumns({
        "OGL_EXP_LOSS_DIFF": F.col("OGL_EXP_LOSS_SHOCKED") - F.col("OGL_EXP_LOSS_BASE"),
        "RET_EXP_LOSS_DIFF": F.col("RET_EXP_LOSS_SHOCKED") - F.col("RET_EXP_LOSS_BASE"),
    })


# ------------------------------------------------------------------ loss-ratio grid

def _distribution_usable() -> Column:
    cv, lr = F.col("CV"), F.col("LOSS_RATIO")
    return F.coalesce((cv != 0) & (lr > 0), F.lit(False))


def _grid_parameters() -> dict[str, Column]:
    s2 = F.log(F.lit(1.0) + F.col("CV") * F.col("CV"))
    return {"__MU": F.log(F.col("LOSS_RATIO")) - s2 / 2, "__SIGMA": F.sqrt(s2)}


def _gross(x: Column) -> Column:
    return (F.col("OGL_LOSS_TTY") - F.col("OGL_LOSS_1YR")) + F.col("OGL_ELP_PRM_1YR") * x


def _retained(x: Column) -> Column:
    return (
        (F.col("OGL_LOSS_TTY") - F.col("OGL_LOSS_1YR")) - (F.col("RN_LOSS_TTY") - F.col("RN_LOSS_1YR"))
        + (F.col("OGL_ELP_PRM_1YR") - F.col("RN_ELP_PRM_1YR")) * x
    )


def _ceded_ratio(x: Column) -> Column:
    cp_total = F.col("RN_ELP_PRM_TTY")
    return F.when(
        cp_total != 0, ((F.col("RN_LOSS_TTY") - F.col("RN_LOSS_1YR")) + F.col("RN_ELP_PRM_1YR") * x) / cp_total
    )


def _grid_rows(lines: DataFrame, keep: Column, count: int) -> DataFrame:
    """Lines with one row per grid point: __POS (0-based) and LOSS_RATIO_SCEN.

    Lines failing `keep` stay as one row with NULL grid columns. The explode keeps
    the lines' partitioning, so later per-line steps need no shuffle.
    """
    params = lines.withColumns(_grid_parameters())
    exploded = params.select(
        "*", F.posexplode_outer(F.when(keep, normal_score_array(count))).alias("__POS", "__Z")
    )
    return exploded.withColumn("LOSS_RATIO_SCEN", F.exp(F.col("__MU") + F.col("__SIGMA") * F.col("__Z")))


def _outcomes(rows: DataFrame, rate_of: RateFn) -> DataFrame:
    """Grid rows with __G (gross loss) and __O (net outgo); the ceded ratio is one
    column, so each commission band compares a value instead of re-deriving it."""
    xs = F.col("LOSS_RATIO_SCEN")
    cp_total = F.col("RN_ELP_PRM_TTY")
    with_ratio = rows.withColumn("__Y", _ceded_ratio(xs))
    return with_ratio.withColumns({
        "__G": _gross(xs),
        "__O": F.when(cp_total != 0, _retained(xs) - cp_total * rate_of(F.col("__Y"))),
    })


def retained_risk(lines: DataFrame, rate_of: RateFn, rate_available: Column, carry: list[str],
                  count: int = K.SCENARIO_COUNT, no_rate_risk: float | None = 0.0) -> DataFrame:
    """OGL_RISK, RET_RISK and FLAG per line over the loss-ratio grid.

    Lines whose distribution is undefined (CV 0 or NULL, LOSS_RATIO <= 0 or NULL)
    get 0.0 for both. Otherwise RET_RISK is NULL when gp or CP is 0, and
    `no_rate_risk` when the line has no usable commission rate: 0.0 for linear
    terms that are wholly missing, NULL for a motor year without bands. FLAG marks
    all of these.
    `rate_available` tells whether the line has a usable rate; `carry` names line
    columns to keep in the output besides the line key.

    Plan: two passes over the grid, each exploded in place (lines x 1,000 rows of
    code-generated arithmetic) and reduced by a hash aggregation on the line key.
    The first gives each line's mean gross loss and net outgo, which join back to
    the line rows; the second takes the mean excess over them. Every step reuses
    the line-key partitioning from `treaty_lines`: no shuffle and no sort of
    scenario rows, and the only joins are between line-level tables.
    """
    usable = _distribution_usable()
    zero_premium = (F.col("OGL_ELP_PRM_1YR") == 0) | (F.col("RN_ELP_PRM_TTY") == 0)
    flagged = lines.withColumns({
        "__USABLE": usable, "__ZERO_PREMIUM": zero_premium, "__RATE": rate_available,
    })
    usable_lines = flagged.where(F.col("__USABLE"))
    # Pass 1: each line's mean gross loss and net outgo over the grid.
    first = _outcomes(_grid_rows(usable_lines, F.lit(True), count), rate_of).groupBy(*LINE_KEY).agg(
        F.avg("__G").alias("__GBAR"), F.avg("__O").alias("__OBAR")
    )
    centred = usable_lines.join(first, LINE_KEY, "inner")
    # Pass 2: the mean excess over those means, grid expanded again in place.
    zero = F.lit(0.0)
    risks = _outcomes(_grid_rows(centred, F.lit(True), count), rate_of).groupBy(*LINE_KEY).agg(
        F.avg(F.greatest(F.col("__G") - F.col("__GBAR"), zero)).alias("__OGL"),
        F.avg(F.greatest(F.col("__O") - F.col("__OBAR"), zero)).alias("__RET"),
    )
    joined = flagged.select(*LINE_KEY, *carry, "__USABLE", "__ZERO_PREMIUM", "__RATE").join(
        risks, LINE_KEY, "left"
    )
    usable_c, zero_c, rate_c = F.col("__USABLE"), F.col("__ZERO_PREMIUM"), F.col("__RATE")
    ogl = F.when(usable_c, F.col("__OGL")).otherwise(zero)
    ret = (
        F.when(~usable_c, zero)
        .when(zero_c, F.lit(None).cast("double"))
        .when(~rate_c, F.lit(no_rate_risk).cast("double"))
        .otherwise(F.col("__RET"))
    )
    return joined.select(
        *LINE_KEY, *carry, ogl.alias("OGL_RISK"), ret.alias("RET_RISK"), (~usable_c | zero_c | ~rate_c).alias("FLAG")
    )


def linear_rate_available() -> Column:
    """True when the line's linear terms give a rate at some loss ratio."""
    return linear_rate_of(F.lit(0.0)).isNotNull()


def banded_rate_available() -> Column:
    """True when the line's underwriting year has commission bands."""
    return F.col("UY").isin(*banded_years())


def linear_retained_risk(lines: DataFrame, carry: list[str], count: int = K.SCENARIO_COUNT) -> DataFrame:
    """Retained risk of general lines (terms on the row) under linear sliding commission.

    Lines without any usable term get RET_RISK 0.0, flagged.
    """
    return retained_risk(lines, linear_rate_of, linear_rate_available(), carry, count, no_rate_risk=0.0)


def banded_retained_risk(lines: DataFrame, carry: list[str], count: int = K.SCENARIO_COUNT) -> DataFrame:
    """Retained risk of motor lines under the banded sliding commission of their year.

    Lines whose underwriting year has no bands get RET_RISK NULL, flagged.
    """
    return retained_risk(lines, banded_rate_of, banded_rate_available(), carry, count, no_rate_risk=None)


def scenarios(lines: DataFrame, rate_of: RateFn, count: int = K.SCENARIO_COUNT) -> DataFrame:
    """One row per line and SCEN_NO 1..count for lines with CV > 0 and LOSS_RATIO > 0.

    Columns: line key, SCEN_NO, LOSS_RATIO_SCEN (X_i), GROSS_LOSS (G_i), RET_LOSS (N_i),
    CEDED_LR (Y_i, NULL when CP is 0) and NET_OUTGO (O_i, NULL when CP is 0 or the
    rate is NULL).

    Lines of a treaty often share one distribution. They follow each other, so that their
    loss ratios repeat at a short distance, which file formats compress well.
    """
    eligible = lines.where((F.col("CV") > 0) & (F.col("LOSS_RATIO") > 0))
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = eligible.repartition(partitions, "RRNR_TTY_CD").sortWithinPartitions("LOSS_RATIO", "CV")
    rows = _outcomes(_grid_rows(ordered, F.lit(True), count), rate_of)
    return rows.select(
        *LINE_KEY,
        (F.col("__POS") + 1).cast("int").alias("SCEN_NO"),
        "LOSS_RATIO_SCEN",
        F.col("__G").alias("GROSS_LOSS"),
        _retained(F.col("LOSS_RATIO_SCEN")).alias("RET_LOSS"),
        F.col("__Y").alias("CEDED_LR"),
        F.col("__O").alias("NET_OUTGO"),
    )


def sliding_treaty_mix(treaty_position: DataFrame, commission_terms: DataFrame, premium: DataFrame) -> DataFrame:
    """Sliding-scale treaties with non-proportional premium: counts and earned premium of both parts.

    A general treaty slides if its group has commission terms for its year. Premium rows belong to it by treaty
    code and year, over all closings; direct business counts in neither part.
    """
    treaty = ["RRNR_TTY_CD", "TTY_YR"]
    general = classify.treaty_group(treaty_position.where(F.col("LINE_KIND") == K.GENERAL)).select(*treaty, "TTY_CD_GRP").distinct()
    sliding = general.join(commission_terms, ["TTY_CD_GRP", "TTY_YR"], "left_semi")
    rows = drop_copies(classify.proportional_flag(premium).select("RCV_SEQ", *treaty, "P_NP_DVCD", "ELP_PRM_AMT"))
    parts = []
    for code in (K.PROPORTIONAL, K.NON_PROPORTIONAL):
        own = F.col("P_NP_DVCD") == code
        parts.append(F.count_if(own).alias(f"{code}_ROW_COUNT"))
        parts.append(F.sum(F.when(own, F.col("ELP_PRM_AMT")).otherwise(0.0)).alias(f"{code}_ELP_PRM_AMT"))
    totals = rows.groupBy(*treaty).agg(*parts).where(F.col(f"{K.NON_PROPORTIONAL}_ROW_COUNT") > 0)
    return sliding.join(totals, treaty).select(*treaty, "TTY_CD_GRP", *totals.columns[2:])


def retained_rates(treaty_position: DataFrame, commission_terms: DataFrame) -> DataFrame:
    """Share of gross risk that each line of business retains, by two methods.

    DIST_RATE compares retained with gross risk over the loss-ratio grid, COEF_RATE the shocks of the risk
    coefficient after commissions. Both are ratios of sums over the treaty lines that have the values.
    """
    keys = ["LINE_KIND", "BOZ_CD"]
    general = with_linear_terms(treaty_lines(treaty_position, K.GENERAL), commission_terms)
    motor = treaty_lines(treaty_position, K.MOTOR)
    parts = [treaty_position.select(*keys).distinct()]
    net = F.col("RET_EXP_LOSS_DIFF") - (F.col("COMM_SHOCKED") - F.col("COMM_BASE"))
    for kind, risk, shocked in (
        (K.GENERAL, linear_retained_risk(general, []), shock(general, linear_rate_of)),
        (K.MOTOR, banded_retained_risk(motor, []), shock(motor, banded_rate_of)),
    ):
        line = F.lit(kind).alias("LINE_KIND"), "BOZ_CD"
        parts.append(risk.where(~F.col("FLAG")).select(*line, F.lit(1).alias("DIST"), "OGL_RISK", "RET_RISK"))
        usable = shocked.dropna(subset=["OGL_EXP_LOSS_DIFF", "RET_EXP_LOSS_DIFF", "COMM_BASE", "COMM_SHOCKED"])
        parts.append(usable.select(*line, F.lit(1).alias("COEF"), F.col("OGL_EXP_LOSS_DIFF").alias("OGL_SHOCK"), net.alias("RET_SHOCK")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = every.groupBy(*keys).agg(
        F.count("DIST").alias("DIST_COUNT"), F.count("COEF").alias("COEF_COUNT"),
        *(F.sum(c).alias(c) for c in ("OGL_RISK", "RET_RISK", "OGL_SHOCK", "RET_SHOCK")),
    )
    return sums.select(
        *keys, "DIST_COUNT", "OGL_RISK", "RET_RISK", F.try_divide("RET_RISK", "OGL_RISK").alias("DIST_RATE"),
        "COEF_COUNT", "OGL_SHOCK", "RET_SHOCK", F.try_divide("RET_SHOCK", "OGL_SHOCK").alias("COEF_RATE"),
    )
