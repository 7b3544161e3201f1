"""Declared schemas of every input table.

Codes, years and closing months are strings because leading zeros matter
(`'01'` is not `'1'`). Amounts, rates and times are doubles; maturity months,
curve years and scenario numbers are integers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, D, I, L, TS = StringType(), DoubleType(), IntegerType(), LongType(), TimestampType()

BASE_COLUMNS = [f"BASE_{d}" for d in range(1, 8)]

SCHEMAS: dict[str, StructType] = {
    "unearned_premium": _schema(
        ("RCV_SEQ", L), ("CLS_YM", S), ("POLICY_NO", S), ("PDC_CD", S), ("RRNR_DAT_DVCD", S),
        ("RRNR_CTC_BZ_DVCD", S), ("RN_KND_CD", S), ("NTNL_CTRY_CD", S), ("T02_RN_RINSC_CD", S),
        ("RRNR_TTY_CD", S), ("TTY_YR", S), ("ARC_INPL_CD", S), ("ELP_PRM_AMT", D), ("UPRM_AMT", D),
        ("LOAD_TS", TS),
    ),
    "motor_premium": _schema(
        ("RCV_SEQ", L), ("CLS_YM", S), ("POLICY_NO", S), ("PDGR_CD", S), ("BSC_CVR_CD", S),
        ("ELP_PRM_AMT", D), ("UPRM_AMT", D), ("LOAD_TS", TS),
    ),
    "treaty_position": _schema(
        ("RRNR_TTY_CD", S), ("CLS_YM", S), ("TTY_YR", S), ("UY", S), ("TTY_CD_NM", S), ("LINE_KIND", S),
        ("BOZ_CD", S), ("OGL_ELP_PRM_TTY", D), ("RN_ELP_PRM_TTY", D), ("OGL_LOSS_TTY", D), ("RN_LOSS_TTY", D),
        ("OGL_ELP_PRM_1YR", D), ("RN_ELP_PRM_1YR", D), ("OGL_LOSS_1YR", D), ("RN_LOSS_1YR", D),
        ("LOSS_RATIO", D), ("CV", D), ("RSK_COEF", D),
    ),
    "product_info": _schema(("PDC_CD", S), ("PDC_NM", S), ("PDGR_CD", S)),
    "motor_line_info": _schema(("PDGR_CD", S), ("BSC_CVR_CD", S), ("BOZ_CD", S)),
    "country_group": _schema(("CNTR_CD", S), ("CNTR_NM", S), ("CNTR_CATG_CD", S)),
    "reinsurer_alias": _schema(("T02_RN_RINSC_CD", S), ("RINSC_CD", S)),
    "reinsurer_grade": _schema(("RINSC_CD", S), ("RINSC_NM", S), ("CRD_GRD", S), ("KICS_CRD_GRD", S)),
    "claim_development": _schema(
        ("CLS_YM", S), ("LINE_KIND", S), ("SEG_CD", S), ("AY", S), *[(c, D) for c in BASE_COLUMNS]
    ),
    "claim_reserve": _schema(
        ("RSV_SEQ", L), ("CLS_YM", S), ("CLM_NO", S), ("LINE_KIND", S), ("SEG_CD", S), ("RRNR_DVCD", S),
        ("T02_RN_RINSC_CD", S), ("RSV_AMT", D),
    ),
    "spot_curve": _schema(("KICS_SCEN_NO", I), ("MAT_TERM", I), ("SPOT_RATE", D)),
    "forward_pd": _schema(("GRADE", S), ("YEAR", I), ("FWD_PD", D)),
    "commission_terms": _schema(
        ("TTY_CD_GRP", S), ("TTY_YR", S), ("CMSN_MULT_RT", D), ("BSE_LSRT", D), ("CMSN_ADD_RT", D),
        ("TOP_CMSN_RT", D), ("LWT_CMSN_RT", D),
    ),
}

# Columns with an accepted alternative name; the first name present wins.
ALTERNATIVE_COLUMNS: dict[str, dict[str, tuple[str, ...]]] = {
    "unearned_premium": {
        "RRNR_CTC_BZ_DVCD": ("RRNR_CTC_BZ_DVCD", "RRNR_DMFR_DVCD"),
        "RN_KND_CD": ("INRI_RN_KND_CD", "RN_KND_CD"),
    },
}

# Columns the jobs read from each table. A table lacking one of these cannot be
# processed; descriptive columns such as names and load stamps may be absent.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "unearned_premium": (
        "RCV_SEQ", "CLS_YM", "POLICY_NO", "PDC_CD", "RRNR_DAT_DVCD", "RRNR_CTC_BZ_DVCD", "RN_KND_CD",
        "NTNL_CTRY_CD", "T02_RN_RINSC_CD", "ELP_PRM_AMT", "UPRM_AMT",
    ),
    "motor_premium": ("RCV_SEQ", "CLS_YM", "POLICY_NO", "PDGR_CD", "BSC_CVR_CD", "ELP_PRM_AMT", "UPRM_AMT"),
    "treaty_position": (
        "RRNR_TTY_CD", "TTY_YR", "UY", "TTY_CD_NM", "LINE_KIND", "BOZ_CD", "OGL_ELP_PRM_TTY",
        "RN_ELP_PRM_TTY", "OGL_LOSS_TTY", "RN_LOSS_TTY", "OGL_ELP_PRM_1YR", "RN_ELP_PRM_1YR",
        "OGL_LOSS_1YR", "RN_LOSS_1YR", "LOSS_RATIO", "CV", "RSK_COEF",
    ),
    "product_info": ("PDC_CD", "PDGR_CD"),
    "motor_line_info": ("PDGR_CD", "BSC_CVR_CD", "BOZ_CD"),
    "country_group": ("CNTR_CD", "CNTR_CATG_CD"),
    "reinsurer_alias": ("T02_RN_RINSC_CD", "RINSC_CD"),
    "reinsurer_grade": ("RINSC_CD", "CRD_GRD", "KICS_CRD_GRD"),
    "claim_development": ("CLS_YM", "LINE_KIND", "SEG_CD", "AY", *BASE_COLUMNS),
    "claim_reserve": ("RSV_SEQ", "CLS_YM", "LINE_KIND", "SEG_CD", "RRNR_DVCD", "T02_RN_RINSC_CD", "RSV_AMT"),
    "spot_curve": ("KICS_SCEN_NO", "MAT_TERM", "SPOT_RATE"),
    "forward_pd": ("GRADE", "YEAR", "FWD_PD"),
    "commission_terms": (
        "TTY_CD_GRP", "TTY_YR", "CMSN_MULT_RT", "BSE_LSRT", "CMSN_ADD_RT", "TOP_CMSN_RT", "LWT_CMSN_RT",
    ),
}
