"""Classification of premium and treaty rows into solvency reporting codes.

Each operator is a pure `DataFrame -> DataFrame` function that adds (or replaces)
its own code column and keeps every input row. Rules are `when` chains where the
first match wins. Lookups are reduced to one value per key and joined to the fact
rows without shuffling them (see `solvent.functions.lookups`), so a whole
classification is one scan plus broadcast joins.

Operators that depend on another code compute it first when it is absent:
business type before the domestic flag, proportional flag and country category;
the domestic flag before country category and line of business; the canonical
reinsurer before both credit grades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.functions.lookups import left_lookup, single_valued
from solvent.sources.tables import pick_column, require_columns

# Private column names used between steps; dropped before returning.
_MASTER = "__MASTER_PDGR_CD"
_LINE = "__LINE_BOZ_CD"
_CATEGORY = "__CNTR_CATG_CD"
_CANONICAL = "__RINSC_CD"
_GRADE = "__CRD_GRD"
_KICS_GRADE = "__KICS_CRD_GRD"


def _first_match(rules: list[tuple[Column, Column | str]], otherwise: Column | str | None) -> Column:
    expr: Column | None = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if otherwise is None:
        return expr
    return expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))


def _replace(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.withColumn(name, value)


# ---------------------------------------------------------------- business type

def business_type(df: DataFrame) -> DataFrame:
    """RRNR_DVCD from the business data code: '01' direct, '02' assumed, else '#'."""
    require_columns(df, "unearned_premium", ("RRNR_DAT_DVCD",))
    code = F.col("RRNR_DAT_DVCD")
    rules = []
    for target in sorted(set(K.BUSINESS_TYPE_BY_DATA_CODE.values())):
        sources = [s for s, t in K.BUSINESS_TYPE_BY_DATA_CODE.items() if t == target]
        rules.append((code.isin(*sources), target))
    return _replace(df, "RRNR_DVCD", _first_match(rules, K.UNMAPPED))


def _with_business_type(df: DataFrame) -> DataFrame:
    return df if "RRNR_DVCD" in df.columns else business_type(df)


# ---------------------------------------------------------------- domestic flag

def domestic_foreign(df: DataFrame) -> DataFrame:
    """DMFR_DVCD: '02' foreign only for the one-character source value '2'.

    Product 10690 written as assumed business is forced to source '02' first, which
    the '2' test reads as domestic. The source column is RRNR_CTC_BZ_DVCD, or
    RRNR_DMFR_DVCD when only that one exists.
    """
    df = _with_business_type(df)
    require_columns(df, "unearned_premium", ("PDC_CD", "RRNR_CTC_BZ_DVCD"))
    source = F.col(pick_column(df, "unearned_premium", "RRNR_CTC_BZ_DVCD"))
    forced = (F.col("PDC_CD") == K.FORCED_SOURCE_PRODUCT) & (F.col("RRNR_DVCD") == K.ASSUMED)
    flag = _first_match(
        [(forced, K.DOMESTIC_CODE), (source == K.FOREIGN_SOURCE_VALUE, K.FOREIGN_CODE)], K.DOMESTIC_CODE
    )
    return _replace(df, "DMFR_DVCD", flag)


def _with_domestic_flag(df: DataFrame) -> DataFrame:
    return df if "DMFR_DVCD" in df.columns else domestic_foreign(df)


# ---------------------------------------------------------------- proportional flag

def proportional_flag(df: DataFrame) -> DataFrame:
    """P_NP_DVCD: '#' (not applicable) for direct business, 'N' for TN/FN, else 'P'."""
    df = _with_business_type(df)
    require_columns(df, "unearned_premium", ("RN_KND_CD",))
    kind = F.col(pick_column(df, "unearned_premium", "RN_KND_CD"))
    flag = _first_match(
        [(F.col("RRNR_DVCD") == K.DIRECT, K.UNMAPPED), (kind.isin(*K.NON_PROPORTIONAL_KINDS), K.NON_PROPORTIONAL)],
        K.PROPORTIONAL,
    )
    return _replace(df, "P_NP_DVCD", flag)


# ---------------------------------------------------------------- treaty group

def treaty_group_of(name: Column) -> Column:
    """Treaty group from words in the treaty name; first rule wins, else '#'."""
    rules = []
    for words, group in K.TREATY_GROUP_RULES:
        cond: Column | None = None
        for w in words:
            term = name.contains(w)
            cond = term if cond is None else cond | term
        rules.append((cond, group))
    # A NULL name fails every rule and is reported as unmapped.
    return _first_match(rules, K.UNMAPPED)


def treaty_group(df: DataFrame) -> DataFrame:
    """TTY_CD_GRP from TTY_CD_NM by case-sensitive substring rules."""
    require_columns(df, "treaty_position", ("TTY_CD_NM",))
    return _replace(df, "TTY_CD_GRP", treaty_group_of(F.col("TTY_CD_NM")))


# ---------------------------------------------------------------- country category

def country_lookup(country_group: DataFrame) -> DataFrame:
    require_columns(country_group, "country_group", ("CNTR_CD", "CNTR_CATG_CD"))
    return single_valued(country_group, ["CNTR_CD"], ["CNTR_CATG_CD"], prefix="__cg_")


def country_category(df: DataFrame, country_group: DataFrame) -> DataFrame:
    """CNTR_CATG_CD: US/Canada for foreign direct business, domestic for domestic
    rows, US/Canada for product 10900, else the country's category, else '#'.

    A country listed with two categories counts as absent.
    """
    df = _with_domestic_flag(df)
    require_columns(df, "unearned_premium", ("NTNL_CTRY_CD", "PDC_CD"))
    joined = left_lookup(df, country_lookup(country_group), [("NTNL_CTRY_CD", "__cg_CNTR_CD")])
    return _replace(joined, "CNTR_CATG_CD", _country_rule(F.col("__cg_CNTR_CATG_CD"))).drop("__cg_CNTR_CATG_CD")


def _country_rule(looked_up: Column) -> Column:
    foreign_direct = (F.col("DMFR_DVCD") == K.FOREIGN_CODE) & (F.col("RRNR_DVCD") == K.DIRECT)
    return _first_match(
        [
            (foreign_direct, K.US_CANADA_CATEGORY),
            (F.col("DMFR_DVCD") == K.DOMESTIC_CODE, K.DOMESTIC_CATEGORY),
            (F.col("PDC_CD") == K.US_CANADA_PRODUCT, K.US_CANADA_CATEGORY),
            (looked_up.isNotNull(), looked_up),
        ],
        K.UNMAPPED,
    )


# ---------------------------------------------------------------- product group and line

def product_lookup(product_info: DataFrame) -> DataFrame:
    require_columns(product_info, "product_info", ("PDC_CD", "PDGR_CD"))
    return single_valued(product_info, ["PDC_CD"], ["PDGR_CD"], prefix="__pi_")


def _with_master_group(df: DataFrame, product_info: DataFrame) -> DataFrame:
    """Adds the master product group (NULL when absent, NULL or ambiguous)."""
    if _MASTER in df.columns:
        return df
    joined = left_lookup(df, product_lookup(product_info), [("PDC_CD", "__pi_PDC_CD")])
    return joined.withColumnRenamed("__pi_PDGR_CD", _MASTER)


def _product_group_rule(product: Column, master: Column) -> Column:
    rules: list[tuple[Column, Column | str]] = [(product.isin(*ps), g) for ps, g in K.PRODUCT_GROUP_OVERRIDES]
    masters, reported = K.MASTER_GROUPS_REPORTED_AS
    rules.append((master.isin(*masters), reported))
    rules.append((master.isNotNull(), master))
    return _first_match(rules, K.UNMAPPED)


def _line_rule(product: Column, master: Column, domestic: Column) -> Column:
    rules: list[tuple[Column, Column | str]] = [(product.isin(*ps), b) for ps, b in K.LINE_PRODUCT_OVERRIDES_FIRST]
    split_products, domestic_line, other_line = K.LINE_DOMESTIC_SPLIT
    rules.append((product.isin(*split_products) & (domestic == K.DOMESTIC_CODE), domestic_line))
    rules.append((product.isin(*split_products), other_line))
    rules += [(product.isin(*ps), b) for ps, b in K.LINE_PRODUCT_OVERRIDES_AFTER]
    for group, line in K.LINE_BY_MASTER_GROUP.items():
        rules.append((master == group, line))
    return _first_match(rules, K.UNMAPPED)


def product_group(df: DataFrame, product_info: DataFrame) -> DataFrame:
    """PDGR_CD: product overrides, then master groups 30/34 as 29, then the master
    group, else '#'. A product listed with two groups has no master group."""
    require_columns(df, "unearned_premium", ("PDC_CD",))
    df = _with_master_group(df, product_info)
    return _replace(df, "PDGR_CD", _product_group_rule(F.col("PDC_CD"), F.col(_MASTER))).drop(_MASTER)


def line_of_business(df: DataFrame, product_info: DataFrame) -> DataFrame:
    """BOZ_CD of general business from product overrides, the domestic flag and the
    master product group (never the adjusted reporting group), else '#'."""
    df = _with_domestic_flag(df)
    df = _with_master_group(df, product_info)
    return _replace(df, "BOZ_CD", _line_rule(F.col("PDC_CD"), F.col(_MASTER), F.col("DMFR_DVCD"))).drop(_MASTER)


def motor_line_lookup(motor_line_info: DataFrame) -> DataFrame:
    require_columns(motor_line_info, "motor_line_info", ("PDGR_CD", "BSC_CVR_CD", "BOZ_CD"))
    return single_valued(motor_line_info, ["PDGR_CD", "BSC_CVR_CD"], ["BOZ_CD"], prefix="__ml_")


def line_of_business_motor(df: DataFrame, motor_line_info: DataFrame) -> DataFrame:
    """BOZ_CD of motor business from (PDGR_CD, BSC_CVR_CD); 'B007' when no single line."""
    require_columns(df, "motor_premium", ("PDGR_CD", "BSC_CVR_CD"))
    joined = left_lookup(
        df, motor_line_lookup(motor_line_info), [("PDGR_CD", "__ml_PDGR_CD"), ("BSC_CVR_CD", "__ml_BSC_CVR_CD")]
    )
    line = F.coalesce(F.col("__ml_BOZ_CD"), F.lit(K.MOTOR_DEFAULT_LINE))
    return _replace(joined, "BOZ_CD", line).drop("__ml_BOZ_CD")


# ---------------------------------------------------------------- reinsurers

def alias_lookup(reinsurer_alias: DataFrame) -> DataFrame:
    require_columns(reinsurer_alias, "reinsurer_alias", ("T02_RN_RINSC_CD", "RINSC_CD"))
    return single_valued(reinsurer_alias, ["T02_RN_RINSC_CD"], ["RINSC_CD"], prefix="__ra_")


def grade_lookup(reinsurer_grade: DataFrame) -> DataFrame:
    require_columns(reinsurer_grade, "reinsurer_grade", ("RINSC_CD", "CRD_GRD", "KICS_CRD_GRD"))
    return single_valued(reinsurer_grade, ["RINSC_CD"], ["CRD_GRD", "KICS_CRD_GRD"], prefix="__rg_")


def reinsurer_code(df: DataFrame, reinsurer_alias: DataFrame) -> DataFrame:
    """RINSC_CD: the alias table's canonical code, one hop only, else the raw code."""
    require_columns(df, "unearned_premium", ("T02_RN_RINSC_CD",))
    joined = left_lookup(df, alias_lookup(reinsurer_alias), [("T02_RN_RINSC_CD", "__ra_T02_RN_RINSC_CD")])
    canonical = F.coalesce(F.col("__ra_RINSC_CD"), F.col("T02_RN_RINSC_CD"))
    return _replace(joined, "RINSC_CD", canonical).drop("__ra_RINSC_CD")


def _with_grades(df: DataFrame, reinsurer_alias: DataFrame, reinsurer_grade: DataFrame,
                 which: tuple[str, ...]) -> DataFrame:
    if "RINSC_CD" not in df.columns:
        df = reinsurer_code(df, reinsurer_alias)
    joined = left_lookup(df, grade_lookup(reinsurer_grade), [("RINSC_CD", "__rg_RINSC_CD")])
    for name in which:
        joined = _replace(joined, name, F.coalesce(F.col(f"__rg_{name}"), F.lit(K.UNRATED)))
    return joined.drop("__rg_CRD_GRD", "__rg_KICS_CRD_GRD")


def credit_grade(df: DataFrame, reinsurer_alias: DataFrame, reinsurer_grade: DataFrame) -> DataFrame:
    """CRD_GRD of the canonical reinsurer; unrated ('무등급') when unknown or NULL."""
    return _with_grades(df, reinsurer_alias, reinsurer_grade, ("CRD_GRD",))


def solvency_credit_grade(df: DataFrame, reinsurer_alias: DataFrame, reinsurer_grade: DataFrame) -> DataFrame:
    """KICS_CRD_GRD of the canonical reinsurer; unrated ('무등급') when unknown or NULL."""
    return _with_grades(df, reinsurer_alias, reinsurer_grade, ("KICS_CRD_GRD",))


def credit_grades(df: DataFrame, reinsurer_alias: DataFrame, reinsurer_grade: DataFrame) -> DataFrame:
    """Both grades of the canonical reinsurer with one lookup join."""
    return _with_grades(df, reinsurer_alias, reinsurer_grade, ("CRD_GRD", "KICS_CRD_GRD"))


# ---------------------------------------------------------------- all codes at once

CLASSIFIED_COLUMNS = [
    "RCV_SEQ", "CLS_YM", "POLICY_NO", "PDC_CD", "RRNR_DVCD", "DMFR_DVCD", "P_NP_DVCD", "CNTR_CATG_CD",
    "PDGR_CD", "BOZ_CD", "RINSC_CD", "CRD_GRD", "KICS_CRD_GRD", "ELP_PRM_AMT", "UPRM_AMT",
]

# Codes whose '#' is an error (the proportional flag's '#' is a valid result).
CHECKED_CODES = ["RRNR_DVCD", "CNTR_CATG_CD", "PDGR_CD", "BOZ_CD"]
# Input column that each checked code was derived from.
CODE_SOURCES = {
    "RRNR_DVCD": "RRNR_DAT_DVCD",
    "CNTR_CATG_CD": "NTNL_CTRY_CD",
    "PDGR_CD": "PDC_CD",
    "BOZ_CD": "PDC_CD",
}


def checked_codes(df: DataFrame, country_group: DataFrame, product_info: DataFrame) -> DataFrame:
    """The codes whose '#' is an error, and the domestic flag; the product master is joined once."""
    df = _with_master_group(domestic_foreign(business_type(df)), product_info)
    df = df.withColumn("PDGR_CD", _product_group_rule(F.col("PDC_CD"), F.col(_MASTER)))
    df = df.withColumn("BOZ_CD", _line_rule(F.col("PDC_CD"), F.col(_MASTER), F.col("DMFR_DVCD"))).drop(_MASTER)
    return country_category(df, country_group)


def classify_exposure(df: DataFrame, country_group: DataFrame, product_info: DataFrame,
                      reinsurer_alias: DataFrame, reinsurer_grade: DataFrame) -> DataFrame:
    """Every general reporting code of each premium row, in one pass.

    Four lookup joins (country, product, alias, grade), each reduced to one row per
    key; the product master is joined once and feeds both product group and line.
    Input columns pass through; unmapped codes stay '#'.
    """
    df = reinsurer_code(proportional_flag(checked_codes(df, country_group, product_info)), reinsurer_alias)
    return _with_grades(df, reinsurer_alias, reinsurer_grade, ("CRD_GRD", "KICS_CRD_GRD"))


def unmapped_condition() -> Column:
    """True for a classified row with an error '#' in any checked code."""
    cond: Column | None = None
    for code in CHECKED_CODES:
        term = F.col(code) == K.UNMAPPED
        cond = term if cond is None else cond | term
    return cond
