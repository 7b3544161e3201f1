"""Reference SQL of the reports, for DuckDB over the input tables as views.

Each constant states what one report returns in plain SQL, written separately from
the Spark plans (window functions where the Spark side uses wide rows, explicit
band CASEs, cross joins a data job would avoid). The test suite runs them over the
same tables and compares the rows. Doubles are written as `0.5e0`, since `0.5` is
a decimal in SQL.
"""

from __future__ import annotations

from statistics import NormalDist


def _agreed(value: str) -> str:
    """The value when all rows of the group agree on a non-NULL value, else NULL."""
    return f"CASE WHEN min({value}) = max({value}) AND count({value}) = count(*) THEN min({value}) END"


LOOKUPS = f"""
cg AS (SELECT CNTR_CD, {_agreed('CNTR_CATG_CD')} AS CAT
       FROM country_group WHERE CNTR_CD IS NOT NULL GROUP BY CNTR_CD),
pm AS (SELECT PDC_CD, {_agreed('PDGR_CD')} AS M
       FROM product_info WHERE PDC_CD IS NOT NULL GROUP BY PDC_CD),
ra AS (SELECT T02_RN_RINSC_CD AS RAW, {_agreed('RINSC_CD')} AS CANON
       FROM reinsurer_alias WHERE T02_RN_RINSC_CD IS NOT NULL GROUP BY T02_RN_RINSC_CD),
rg AS (SELECT RINSC_CD AS RC, {_agreed('CRD_GRD')} AS G1, {_agreed('KICS_CRD_GRD')} AS G2
       FROM reinsurer_grade WHERE RINSC_CD IS NOT NULL GROUP BY RINSC_CD)"""

CLASSIFIED_CTE = f"""
up AS (SELECT DISTINCT * FROM unearned_premium),
{LOOKUPS},
c1 AS (SELECT up.*,
         CASE WHEN RRNR_DAT_DVCD = '01' THEN '01' WHEN RRNR_DAT_DVCD IN ('02', '03') THEN '02' ELSE '#' END
           AS RRNR_DVCD
       FROM up),
c2 AS (SELECT c1.*,
         CASE WHEN PDC_CD = '10690' AND RRNR_DVCD = '02' THEN '01'
              WHEN RRNR_CTC_BZ_DVCD = '2' THEN '02' ELSE '01' END AS DMFR_DVCD,
         CASE WHEN RRNR_DVCD = '01' THEN '#' WHEN RN_KND_CD IN ('TN', 'FN') THEN 'N' ELSE 'P' END AS P_NP_DVCD
       FROM c1),
c3 AS (SELECT c2.*, pm.M, cg.CAT, COALESCE(ra.CANON, c2.T02_RN_RINSC_CD) AS RINSC_CD
       FROM c2
       LEFT JOIN pm ON c2.PDC_CD = pm.PDC_CD
       LEFT JOIN cg ON c2.NTNL_CTRY_CD = cg.CNTR_CD
       LEFT JOIN ra ON c2.T02_RN_RINSC_CD = ra.RAW),
classified AS (
  SELECT c3.*,
    CASE WHEN DMFR_DVCD = '02' AND RRNR_DVCD = '01' THEN '미국·캐나다'
         WHEN DMFR_DVCD = '01' THEN '국내'
         WHEN PDC_CD = '10900' THEN '미국·캐나다'
         WHEN CAT IS NOT NULL THEN CAT ELSE '#' END AS CNTR_CATG_CD,
    CASE WHEN PDC_CD IN ('10011', '10013', '10016', '10017', '10580', '10900', '10901') THEN '27'
         WHEN PDC_CD IN ('10902', '10903') THEN '29'
         WHEN PDC_CD = '13804' THEN '26'
         WHEN PDC_CD = '10420' THEN '25'
         WHEN M IN ('30', '34') THEN '29'
         WHEN M IS NOT NULL THEN M ELSE '#' END AS PDGR_CD,
    CASE WHEN PDC_CD IN ('10011', '10012', '10013', '10016', '10017', '10580', '10900', '10901') THEN 'A003'
         WHEN PDC_CD IN ('10902', '10903') AND DMFR_DVCD = '01' THEN 'A009'
         WHEN PDC_CD IN ('10902', '10903') THEN 'A010'
         WHEN PDC_CD = '10607' THEN 'A008'
         WHEN PDC_CD = '13804' THEN 'A006'
         WHEN PDC_CD = '10420' THEN 'A005'
         WHEN M = '23' THEN 'A001' WHEN M = '24' THEN 'A002' WHEN M = '27' THEN 'A003'
         WHEN M = '31' THEN 'A004' WHEN M = '25' THEN 'A005' WHEN M = '26' THEN 'A006'
         WHEN M = '28' THEN 'A007' WHEN M IN ('29', '30') THEN 'A010' WHEN M = '34' THEN 'A011'
         ELSE '#' END AS BOZ_CD,
    COALESCE(rg.G1, '무등급') AS CRD_GRD,
    COALESCE(rg.G2, '무등급') AS KICS_CRD_GRD
  FROM c3 LEFT JOIN rg ON c3.RINSC_CD = rg.RC)"""

CLASSIFIED_COLUMNS = (
    "RCV_SEQ, CLS_YM, POLICY_NO, PDC_CD, RRNR_DVCD, DMFR_DVCD, P_NP_DVCD, CNTR_CATG_CD, PDGR_CD, BOZ_CD, "
    "RINSC_CD, CRD_GRD, KICS_CRD_GRD, ELP_PRM_AMT, UPRM_AMT"
)


def _from_classified(columns: str, where: str = "") -> str:
    return f"WITH {CLASSIFIED_CTE}\nSELECT {columns} FROM classified {where}"


BUSINESS_TYPE_SQL = _from_classified("RCV_SEQ, CLS_YM, RRNR_DVCD")
DOMESTIC_FOREIGN_SQL = _from_classified("RCV_SEQ, CLS_YM, RRNR_DVCD, DMFR_DVCD")
PROPORTIONAL_FLAG_SQL = _from_classified("RCV_SEQ, CLS_YM, RRNR_DVCD, P_NP_DVCD")
COUNTRY_CATEGORY_SQL = _from_classified("RCV_SEQ, CLS_YM, RRNR_DVCD, DMFR_DVCD, CNTR_CATG_CD")
PRODUCT_GROUP_SQL = _from_classified("RCV_SEQ, CLS_YM, PDC_CD, PDGR_CD")
LINE_OF_BUSINESS_SQL = _from_classified("RCV_SEQ, CLS_YM, PDC_CD, DMFR_DVCD, BOZ_CD")
REINSURER_CODE_SQL = _from_classified("RCV_SEQ, CLS_YM, T02_RN_RINSC_CD, RINSC_CD")
CREDIT_GRADE_SQL = _from_classified("RCV_SEQ, CLS_YM, RINSC_CD, CRD_GRD")
SOLVENCY_CREDIT_GRADE_SQL = _from_classified("RCV_SEQ, CLS_YM, RINSC_CD, KICS_CRD_GRD")
CLASSIFIED_EXPOSURE_SQL = _from_classified(CLASSIFIED_COLUMNS)
CLASSIFIED_EXPOSURE_PASSED_SQL = _from_classified(
    CLASSIFIED_COLUMNS,
    "WHERE RRNR_DVCD <> '#' AND CNTR_CATG_CD <> '#' AND PDGR_CD <> '#' AND BOZ_CD <> '#'",
)

EXPOSURE_SUMMARY_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT CLS_YM, RRNR_DVCD, DMFR_DVCD, P_NP_DVCD, CNTR_CATG_CD, PDGR_CD, BOZ_CD,
       count(*) AS ROW_COUNT, sum(ELP_PRM_AMT) AS ELP_PRM_AMT, sum(UPRM_AMT) AS UPRM_AMT
FROM classified GROUP BY CLS_YM, RRNR_DVCD, DMFR_DVCD, P_NP_DVCD, CNTR_CATG_CD, PDGR_CD, BOZ_CD"""

CEDED_EXPOSURE_BY_GRADE_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT CLS_YM, RINSC_CD, CRD_GRD, KICS_CRD_GRD, count(*) AS ROW_COUNT, sum(UPRM_AMT) AS UPRM_AMT
FROM classified WHERE T02_RN_RINSC_CD IS NOT NULL GROUP BY CLS_YM, RINSC_CD, CRD_GRD, KICS_CRD_GRD"""

REINSURER_DIMENSION_SQL = f"""WITH {LOOKUPS},
codes AS (SELECT T02_RN_RINSC_CD AS RAW, bool_or(USED) AS USED FROM (
            SELECT T02_RN_RINSC_CD, true AS USED FROM unearned_premium
            UNION ALL SELECT T02_RN_RINSC_CD, false AS USED FROM reinsurer_alias)
          WHERE T02_RN_RINSC_CD IS NOT NULL GROUP BY T02_RN_RINSC_CD),
canon AS (SELECT codes.RAW, COALESCE(ra.CANON, codes.RAW) AS RINSC_CD, codes.USED
          FROM codes LEFT JOIN ra ON codes.RAW = ra.RAW)
SELECT canon.RAW AS T02_RN_RINSC_CD, canon.RINSC_CD, COALESCE(rg.G1, '무등급') AS CRD_GRD,
       COALESCE(rg.G2, '무등급') AS KICS_CRD_GRD, canon.USED
FROM canon LEFT JOIN rg ON canon.RINSC_CD = rg.RC"""

MOTOR_CTE = f"""
mp AS (SELECT DISTINCT * FROM motor_premium),
ml AS (SELECT PDGR_CD, BSC_CVR_CD, {_agreed('BOZ_CD')} AS L FROM motor_line_info
       WHERE PDGR_CD IS NOT NULL AND BSC_CVR_CD IS NOT NULL GROUP BY PDGR_CD, BSC_CVR_CD),
motor AS (SELECT mp.*, COALESCE(ml.L, 'B007') AS BOZ_CD FROM mp
          LEFT JOIN ml ON mp.PDGR_CD = ml.PDGR_CD AND mp.BSC_CVR_CD = ml.BSC_CVR_CD)"""

LINE_OF_BUSINESS_MOTOR_SQL = f"WITH {MOTOR_CTE}\nSELECT RCV_SEQ, CLS_YM, PDGR_CD, BSC_CVR_CD, BOZ_CD FROM motor"
CLASSIFIED_MOTOR_EXPOSURE_SQL = (
    f"WITH {MOTOR_CTE}\nSELECT RCV_SEQ, CLS_YM, POLICY_NO, PDGR_CD, BSC_CVR_CD, BOZ_CD, ELP_PRM_AMT, UPRM_AMT FROM motor"
)
MOTOR_EXPOSURE_SUMMARY_SQL = f"""WITH {MOTOR_CTE}
SELECT CLS_YM, PDGR_CD, BOZ_CD, count(*) AS ROW_COUNT, sum(ELP_PRM_AMT) AS ELP_PRM_AMT, sum(UPRM_AMT) AS UPRM_AMT
FROM motor GROUP BY CLS_YM, PDGR_CD, BOZ_CD"""


def _treaty_group(name: str) -> str:
    return f"""CASE WHEN strpos({name}, '재물보험') > 0 OR strpos({name}, '패키지') > 0 THEN '재물보험특약'
         WHEN strpos({name}, '배상책임보험') > 0 THEN '배상책임보험특약'
         WHEN strpos({name}, '근재보험') > 0 THEN '근재보험특약'
         WHEN strpos({name}, '해외PST') > 0 THEN '해외PST'
         WHEN strpos({name}, '기술보험') > 0 THEN '기술보험특약'
         ELSE '#' END"""


TREATY_GROUP_SQL = f"""SELECT RRNR_TTY_CD, TTY_CD_NM, min(TTY_YR) AS TTY_YR, min({_treaty_group('TTY_CD_NM')}) AS TTY_CD_GRP
FROM treaty_position WHERE LINE_KIND = '일반' GROUP BY RRNR_TTY_CD, TTY_CD_NM"""

# ------------------------------------------------------------------ development

DEVELOPMENT_CTE = """
d AS (SELECT DISTINCT CLS_YM, LINE_KIND, SEG_CD, AY, BASE_1, BASE_2, BASE_3, BASE_4, BASE_5, BASE_6, BASE_7
      FROM claim_development),
shape AS (SELECT CLS_YM, LINE_KIND, SEG_CD, count(*) AS ROW_COUNT, count(DISTINCT AY) AS YEAR_COUNT,
            CAST(CASE WHEN LINE_KIND = '자동차' OR (LINE_KIND = '일반' AND SEG_CD IN ('25', '26')) THEN 7 ELSE 5 END
                 AS INTEGER) AS N
          FROM d GROUP BY CLS_YM, LINE_KIND, SEG_CD),
v AS (SELECT d.*, s.N,
        row_number() OVER (PARTITION BY d.CLS_YM, d.LINE_KIND, d.SEG_CD ORDER BY d.AY DESC) - 1 AS A
      FROM d JOIN shape s ON d.CLS_YM = s.CLS_YM AND d.LINE_KIND = s.LINE_KIND AND d.SEG_CD = s.SEG_CD
      WHERE s.ROW_COUNT = s.N AND s.YEAR_COUNT = s.N),
cells AS (SELECT CLS_YM, LINE_KIND, SEG_CD, A, N,
            unnest(generate_series(1, 7)) AS DEV,
            unnest([BASE_1, BASE_2, BASE_3, BASE_4, BASE_5, BASE_6, BASE_7]) AS CUM,
            unnest([0e0, BASE_1, BASE_2, BASE_3, BASE_4, BASE_5, BASE_6]) AS PREV
          FROM v),
nulls AS (SELECT CLS_YM, LINE_KIND, SEG_CD, max(N) AS N,
            bool_or(CUM IS NULL AND DEV >= A + 1 AND DEV <= N) AS NULL_CELL
          FROM cells GROUP BY CLS_YM, LINE_KIND, SEG_CD),
diag AS (SELECT CLS_YM, LINE_KIND, SEG_CD, CAST(DEV - A - 1 AS INTEGER) AS PERIOD,
           CASE WHEN bool_or(CUM IS NULL OR PREV IS NULL) THEN NULL ELSE sum(CUM - PREV) END AS DIAG_SUM
         FROM cells WHERE DEV >= A + 2 AND DEV <= N
         GROUP BY CLS_YM, LINE_KIND, SEG_CD, DEV - A - 1),
paid AS (SELECT diag.*, CASE WHEN DIAG_SUM IS NULL THEN NULL ELSE greatest(DIAG_SUM, 0e0) END AS PAID
         FROM diag),
seg AS (SELECT n.CLS_YM, n.LINE_KIND, n.SEG_CD, n.N, n.NULL_CELL, sum(p.PAID) AS TOTAL
        FROM nulls n JOIN paid p ON n.CLS_YM = p.CLS_YM AND n.LINE_KIND = p.LINE_KIND AND n.SEG_CD = p.SEG_CD
        GROUP BY n.CLS_YM, n.LINE_KIND, n.SEG_CD, n.N, n.NULL_CELL),
flags AS (SELECT seg.*, (NULL_CELL OR TOTAL IS NULL OR TOTAL = 0) AS DEGENERATE FROM seg),
rsv AS (SELECT p.CLS_YM, p.LINE_KIND, p.SEG_CD, p.PERIOD, f.N, f.DEGENERATE,
          CASE WHEN f.DEGENERATE THEN NULL ELSE p.PAID / f.TOTAL END AS W
        FROM paid p JOIN flags f ON p.CLS_YM = f.CLS_YM AND p.LINE_KIND = f.LINE_KIND AND p.SEG_CD = f.SEG_CD),
prm_a AS (SELECT rsv.*,
            CASE WHEN PERIOD = N - 1 THEN 1e0
                 ELSE sum(W) OVER (PARTITION BY CLS_YM, LINE_KIND, SEG_CD ORDER BY PERIOD
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                      + 0.2071e0 * lead(W) OVER (PARTITION BY CLS_YM, LINE_KIND, SEG_CD ORDER BY PERIOD) END AS CUM_A
          FROM rsv),
patterns AS (
  SELECT CLS_YM, LINE_KIND, SEG_CD, 'RSV' AS BASIS, PERIOD, PERIOD - 0.5e0 AS CF_T, W AS CF_RATE, DEGENERATE
  FROM rsv
  UNION ALL
  SELECT CLS_YM, LINE_KIND, SEG_CD, 'PRM' AS BASIS, PERIOD, PERIOD - 1 + 0.2929e0 AS CF_T,
         CASE WHEN DEGENERATE THEN NULL
              ELSE CUM_A - COALESCE(lag(CUM_A) OVER (PARTITION BY CLS_YM, LINE_KIND, SEG_CD ORDER BY PERIOD), 0e0)
         END AS CF_RATE, DEGENERATE
  FROM prm_a)"""

PAYMENT_PATTERN_SQL = f"""WITH {DEVELOPMENT_CTE}
SELECT CLS_YM, SEG_CD AS PDGR_CD, BASIS, PERIOD, CF_T, CF_RATE, DEGENERATE FROM patterns WHERE LINE_KIND = '일반'"""

PAYMENT_PATTERN_MOTOR_SQL = f"""WITH {DEVELOPMENT_CTE}
SELECT CLS_YM, SEG_CD AS BOZ_CD, BASIS, PERIOD, CF_T, CF_RATE, DEGENERATE FROM patterns WHERE LINE_KIND = '자동차'"""

DEVELOPMENT_DIAGONALS_SQL = f"""WITH {DEVELOPMENT_CTE}
SELECT CLS_YM, LINE_KIND, SEG_CD, PERIOD, DIAG_SUM, PAID FROM paid"""

DEGENERATE_PATTERNS_SQL = f"""WITH {DEVELOPMENT_CTE}
SELECT CLS_YM, LINE_KIND, SEG_CD, CASE WHEN NULL_CELL THEN 'NULL_CELL' ELSE 'NO_DEVELOPMENT' END AS REASON
FROM flags WHERE DEGENERATE"""

DEVELOPMENT_SHAPE_SQL = f"""WITH {DEVELOPMENT_CTE}
SELECT CLS_YM, LINE_KIND, SEG_CD, ROW_COUNT, YEAR_COUNT, N AS EXPECTED FROM shape
WHERE ROW_COUNT <> N OR YEAR_COUNT <> N"""

DEVELOPMENT_LONG_SQL = """WITH d AS (SELECT DISTINCT CLS_YM, LINE_KIND, SEG_CD, AY, BASE_1, BASE_2, BASE_3, BASE_4, BASE_5,
                           BASE_6, BASE_7 FROM claim_development),
single AS (SELECT CLS_YM, LINE_KIND, SEG_CD, AY FROM d GROUP BY CLS_YM, LINE_KIND, SEG_CD, AY HAVING count(*) = 1)
SELECT d.CLS_YM, d.LINE_KIND, d.SEG_CD, d.AY,
       CAST(unnest(generate_series(1, 7)) AS INTEGER) AS DEV,
       unnest([BASE_1, BASE_2, BASE_3, BASE_4, BASE_5, BASE_6, BASE_7]) AS CUM_AMT,
       unnest([BASE_1 - 0e0, BASE_2 - BASE_1, BASE_3 - BASE_2, BASE_4 - BASE_3, BASE_5 - BASE_4, BASE_6 - BASE_5,
               BASE_7 - BASE_6]) AS INC_AMT
FROM d JOIN single s ON d.CLS_YM = s.CLS_YM AND d.LINE_KIND = s.LINE_KIND AND d.SEG_CD = s.SEG_CD AND d.AY = s.AY"""

# ------------------------------------------------------------------ valuation

VALUATION_CTE = f"""{DEVELOPMENT_CTE},
scen AS (SELECT DISTINCT KICS_SCEN_NO FROM spot_curve),
pts AS (SELECT KICS_SCEN_NO, MAT_TERM, {_agreed('SPOT_RATE')} AS R FROM spot_curve GROUP BY KICS_SCEN_NO, MAT_TERM),
terms AS (
  SELECT p.*, s.KICS_SCEN_NO, pts.R,
         sum(p.CF_RATE) OVER (PARTITION BY p.CLS_YM, p.LINE_KIND, p.SEG_CD, p.BASIS, s.KICS_SCEN_NO ORDER BY p.PERIOD
                              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS REM,
         p.CF_RATE / pow(1 + pts.R, p.CF_T) AS DISC
  FROM patterns p CROSS JOIN scen s
  LEFT JOIN pts ON pts.KICS_SCEN_NO = s.KICS_SCEN_NO AND pts.MAT_TERM = CAST(round(12 * p.CF_T) AS INTEGER)),
grades AS (SELECT DISTINCT GRADE AS CRD_GRD FROM forward_pd WHERE GRADE IS NOT NULL UNION SELECT '무등급'),
pdp AS (SELECT GRADE, YEAR, {_agreed('FWD_PD')} AS PD FROM forward_pd GROUP BY GRADE, YEAR),
loss AS (
  SELECT t.*, g.CRD_GRD, pdp.PD, 0.5e0 * t.REM * pdp.PD * t.DISC AS LOSS
  FROM terms t CROSS JOIN grades g
  LEFT JOIN pdp ON pdp.GRADE = CASE WHEN g.CRD_GRD = '무등급' THEN 'B' ELSE g.CRD_GRD END AND pdp.YEAR = t.PERIOD)"""

def _settled(gap: str, term: str, basis: str | None = None) -> str:
    """NULL on a curve gap, 0.0 for a degenerate pattern, else the sum of `term`,
    over the rows of one basis when `basis` is given."""
    only = "TRUE" if basis is None else f"BASIS = '{basis}'"
    return (
        f"CASE WHEN bool_or(({only}) AND ({gap})) THEN NULL WHEN bool_or(({only}) AND DEGENERATE) THEN 0e0 "
        f"ELSE sum(CASE WHEN {only} THEN {term} END) END"
    )


_DISC_GAP = "R IS NULL"
_LOSS_GAP = "R IS NULL OR PD IS NULL"


def _discount_factor(kind: str, segment: str) -> str:
    return f"""WITH {VALUATION_CTE}
SELECT CLS_YM, SEG_CD AS {segment}, BASIS, KICS_SCEN_NO, {_settled(_DISC_GAP, 'DISC')} AS DISC_FAC, bool_or(DEGENERATE) AS DEGENERATE
FROM terms WHERE LINE_KIND = '{kind}' GROUP BY CLS_YM, SEG_CD, BASIS, KICS_SCEN_NO"""


def _discount_table(kind: str, segment: str) -> str:
    return f"""WITH {VALUATION_CTE}
SELECT CLS_YM, KICS_SCEN_NO, SEG_CD AS {segment}, {_settled(_DISC_GAP, 'DISC', 'RSV')} AS DISC_FAC_RSV,
       {_settled(_DISC_GAP, 'DISC', 'PRM')} AS DISC_FAC_PRM, bool_or(DEGENERATE) AS DEGENERATE
FROM terms WHERE LINE_KIND = '{kind}' GROUP BY CLS_YM, KICS_SCEN_NO, SEG_CD"""


def _default_adjustment(kind: str, segment: str) -> str:
    return f"""WITH {VALUATION_CTE}
SELECT CLS_YM, SEG_CD AS {segment}, BASIS, KICS_SCEN_NO, CRD_GRD, {_settled(_LOSS_GAP, 'LOSS')} AS LOSS_ADJ_RATE,
       bool_or(DEGENERATE) AS DEGENERATE
FROM loss WHERE LINE_KIND = '{kind}' GROUP BY CLS_YM, SEG_CD, BASIS, KICS_SCEN_NO, CRD_GRD"""


def _default_table(kind: str, segment: str, groups: str = "") -> str:
    return f"""WITH {VALUATION_CTE}
SELECT CLS_YM, KICS_SCEN_NO, '03' AS RRNR_DVCD, SEG_CD AS {segment}, CRD_GRD,
       {_settled(_LOSS_GAP, 'LOSS', 'RSV')} AS LOSS_ADJ_RATE_RSV, {_settled(_LOSS_GAP, 'LOSS', 'PRM')} AS LOSS_ADJ_RATE_PRM
FROM loss WHERE LINE_KIND = '{kind}' {groups} GROUP BY CLS_YM, KICS_SCEN_NO, SEG_CD, CRD_GRD"""


DISCOUNT_FACTOR_SQL = _discount_factor("일반", "PDGR_CD")
DISCOUNT_FACTOR_MOTOR_SQL = _discount_factor("자동차", "BOZ_CD")
DISCOUNT_TABLE_SQL = _discount_table("일반", "PDGR_CD")
DISCOUNT_TABLE_MOTOR_SQL = _discount_table("자동차", "BOZ_CD")
DEFAULT_ADJUSTMENT_SQL = _default_adjustment("일반", "PDGR_CD")
DEFAULT_ADJUSTMENT_MOTOR_SQL = _default_adjustment("자동차", "BOZ_CD")
DEFAULT_ADJUSTMENT_TABLE_SQL = _default_table(
    "일반", "PDGR_CD", "AND SEG_CD IN ('23', '24', '25', '26', '27', '28', '29', '31')"
)
DEFAULT_ADJUSTMENT_TABLE_MOTOR_SQL = _default_table("자동차", "BOZ_CD")

VALUATION_FACTORS_SQL = f"""WITH {VALUATION_CTE},
disc AS (SELECT CLS_YM, KICS_SCEN_NO, LINE_KIND, SEG_CD, {_settled(_DISC_GAP, 'DISC', 'RSV')} AS RSV, {_settled(_DISC_GAP, 'DISC', 'PRM')} AS PRM
         FROM terms GROUP BY CLS_YM, KICS_SCEN_NO, LINE_KIND, SEG_CD),
dflt AS (SELECT CLS_YM, KICS_SCEN_NO, LINE_KIND, SEG_CD, CRD_GRD, {_settled(_LOSS_GAP, 'LOSS', 'RSV')} AS RSV,
                {_settled(_LOSS_GAP, 'LOSS', 'PRM')} AS PRM
         FROM loss WHERE LINE_KIND = '자동차' OR SEG_CD IN ('23', '24', '25', '26', '27', '28', '29', '31')
         GROUP BY CLS_YM, KICS_SCEN_NO, LINE_KIND, SEG_CD, CRD_GRD)
SELECT CLS_YM, KICS_SCEN_NO, LINE_KIND, SEG_CD, CAST(NULL AS VARCHAR) AS CRD_GRD, 'DISC_FAC_RSV' AS MEASURE, RSV AS VALUE FROM disc
UNION ALL SELECT CLS_YM, KICS_SCEN_NO, LINE_KIND, SEG_CD, NULL, 'DISC_FAC_PRM', PRM FROM disc
UNION ALL SELECT CLS_YM, KICS_SCEN_NO, LINE_KIND, SEG_CD, CRD_GRD, 'LOSS_ADJ_RATE_RSV', RSV FROM dflt
UNION ALL SELECT CLS_YM, KICS_SCEN_NO, LINE_KIND, SEG_CD, CRD_GRD, 'LOSS_ADJ_RATE_PRM', PRM FROM dflt"""

# ------------------------------------------------------------------ treaties


def _banded(x: str) -> str:
    """Motor sliding-scale commission bands by underwriting year, as written in the terms."""
    return f"""CASE
  WHEN UY = '2020' THEN CASE WHEN {x} <= 0.70e0 THEN 0.24e0 WHEN {x} <= 0.80e0 THEN 0.994e0 - {x}
                             WHEN {x} <= 0.90e0 THEN 0.9945e0 - {x} WHEN {x} <= 0.9955e0 THEN 0.995e0 - {x} ELSE 0e0 END
  WHEN UY IN ('2019', '2018') THEN CASE WHEN {x} <= 0.75e0 THEN 0.24e0 WHEN {x} <= 0.85e0 THEN 0.9945e0 - {x}
                             WHEN {x} <= 0.95e0 THEN 0.995e0 - {x} WHEN {x} <= 0.9955e0 THEN 0.9955e0 - {x} ELSE 0e0 END
  WHEN UY = '2017' THEN CASE WHEN {x} <= 0.75e0 THEN 0.24e0 WHEN {x} <= 0.85e0 THEN 0.9945e0 - {x}
                             WHEN {x} <= 0.95e0 THEN 0.995e0 - {x} WHEN {x} <= 1.05e0 THEN 0.9955e0 - {x}
                             WHEN {x} <= 1.15e0 THEN 0.996e0 - {x} WHEN {x} <= 1.25e0 THEN 1e0 - {x}
                             ELSE (1e0 - {x}) * 0.6e0 + 0.1e0 END
  WHEN UY = '2016' THEN CASE WHEN {x} <= 0.75e0 THEN 0.24e0 WHEN {x} <= 0.90e0 THEN 0.992e0 - {x}
                             WHEN {x} <= 1.10e0 THEN 0.995e0 - {x} WHEN {x} <= 1.25e0 THEN 0.998e0 - {x}
                             WHEN {x} <= 1.45e0 THEN (1e0 - {x}) * 0.9e0 ELSE (1e0 - {x}) * 0.6e0 END
  WHEN UY IN ('2015', '2014') THEN CASE WHEN {x} <= 0.80e0 THEN 0.18e0 WHEN {x} <= 0.90e0 THEN 0.99e0 - {x}
                             WHEN {x} <= 1.05e0 THEN 0.995e0 - {x} WHEN {x} <= 1.30e0 THEN 1e0 - {x} ELSE 0e0 END
END"""


def _linear(x: str, p: str = "") -> str:
    return (
        f"greatest(least({p}CMSN_MULT_RT * ({p}BSE_LSRT - {x}) + {p}CMSN_ADD_RT, {p}TOP_CMSN_RT), {p}LWT_CMSN_RT)"
    )


TREATY_CTE = f"""
motor_lines AS (SELECT DISTINCT * FROM treaty_position WHERE LINE_KIND = '자동차'),
general_raw AS (SELECT DISTINCT * FROM treaty_position WHERE LINE_KIND = '일반'),
ct AS (SELECT TTY_CD_GRP AS G, TTY_YR AS Y, {_agreed('CMSN_MULT_RT')} AS CMSN_MULT_RT, {_agreed('BSE_LSRT')} AS BSE_LSRT,
              {_agreed('CMSN_ADD_RT')} AS CMSN_ADD_RT, {_agreed('TOP_CMSN_RT')} AS TOP_CMSN_RT,
              {_agreed('LWT_CMSN_RT')} AS LWT_CMSN_RT
       FROM commission_terms GROUP BY TTY_CD_GRP, TTY_YR),
grouped AS (SELECT general_raw.*, {_treaty_group('TTY_CD_NM')} AS TTY_CD_GRP FROM general_raw),
general_lines AS (SELECT grouped.*, ct.CMSN_MULT_RT, ct.BSE_LSRT, ct.CMSN_ADD_RT, ct.TOP_CMSN_RT, ct.LWT_CMSN_RT
                  FROM grouped LEFT JOIN ct ON grouped.TTY_CD_GRP <> '#' AND grouped.TTY_CD_GRP = ct.G
                                            AND grouped.TTY_YR = ct.Y)"""

COMMISSION_BANDED_SQL = f"""WITH {TREATY_CTE}
SELECT RRNR_TTY_CD, BOZ_CD, UY, LOSS_RATIO, {_banded('LOSS_RATIO')} AS COMM_RATE FROM motor_lines"""

COMMISSION_LINEAR_SQL = f"""WITH {TREATY_CTE}
SELECT RRNR_TTY_CD, BOZ_CD, TTY_CD_GRP, TTY_YR, LOSS_RATIO, {_linear('LOSS_RATIO')} AS COMM_RATE FROM general_lines"""

_SHOCK = """OGL_ELP_PRM_1YR * LOSS_RATIO AS OGL_EXP_LOSS_BASE,
       OGL_ELP_PRM_1YR * (1 + RSK_COEF) AS OGL_EXP_LOSS_SHOCKED,
       OGL_ELP_PRM_1YR * (1 + RSK_COEF) - OGL_ELP_PRM_1YR * LOSS_RATIO AS OGL_EXP_LOSS_DIFF,
       (OGL_ELP_PRM_1YR - RN_ELP_PRM_1YR) * LOSS_RATIO AS RET_EXP_LOSS_BASE,
       (OGL_ELP_PRM_1YR - RN_ELP_PRM_1YR) * (1 + RSK_COEF) AS RET_EXP_LOSS_SHOCKED,
       (OGL_ELP_PRM_1YR - RN_ELP_PRM_1YR) * (1 + RSK_COEF) - (OGL_ELP_PRM_1YR - RN_ELP_PRM_1YR) * LOSS_RATIO
         AS RET_EXP_LOSS_DIFF"""

TREATY_SHOCK_SQL = f"""WITH {TREATY_CTE}
SELECT RRNR_TTY_CD, BOZ_CD, TTY_YR, TTY_CD_GRP, LOSS_RATIO, RSK_COEF, CMSN_MULT_RT AS SLOPE, BSE_LSRT AS A,
       CMSN_ADD_RT AS B, TOP_CMSN_RT AS MAX, LWT_CMSN_RT AS MIN, {_SHOCK},
       RN_ELP_PRM_1YR * {_linear('LOSS_RATIO')} AS COMM_BASE,
       RN_ELP_PRM_1YR * {_linear('(1 + RSK_COEF)')} AS COMM_SHOCKED
FROM general_lines"""

TREATY_SHOCK_MOTOR_SQL = f"""WITH {TREATY_CTE}
SELECT RRNR_TTY_CD, BOZ_CD, UY, '자동차보험비례특약' AS TTY_CD_GRP, LOSS_RATIO, RSK_COEF, {_SHOCK},
       RN_ELP_PRM_1YR * {_banded('LOSS_RATIO')} AS COMM_BASE,
       RN_ELP_PRM_1YR * {_banded('(1 + RSK_COEF)')} AS COMM_SHOCKED
FROM motor_lines"""


def _grid_values() -> str:
    unit = NormalDist()
    return ", ".join(repr(unit.inv_cdf(i / 1001)) for i in range(1, 1001))


def _scenario_cte(lines: str, rate: str) -> str:
    """Lines crossed with the 1,000-point grid, with gross loss, retained loss,
    ceded ratio and net outgo per point."""
    return f"""grid AS (SELECT unnest([{_grid_values()}]) AS Z, CAST(unnest(generate_series(1, 1000)) AS INTEGER) AS I),
pts AS (SELECT l.*, g.I,
          exp(ln(LOSS_RATIO) - ln(1 + CV * CV) / 2 + sqrt(ln(1 + CV * CV)) * g.Z) AS X
        FROM {lines} l CROSS JOIN grid g WHERE CV <> 0 AND LOSS_RATIO > 0),
sc AS (SELECT pts.*, (OGL_LOSS_TTY - OGL_LOSS_1YR) + OGL_ELP_PRM_1YR * X AS G,
          (OGL_LOSS_TTY - OGL_LOSS_1YR) - (RN_LOSS_TTY - RN_LOSS_1YR) + (OGL_ELP_PRM_1YR - RN_ELP_PRM_1YR) * X AS NL,
          CASE WHEN RN_ELP_PRM_TTY <> 0 THEN ((RN_LOSS_TTY - RN_LOSS_1YR) + RN_ELP_PRM_1YR * X) / RN_ELP_PRM_TTY END AS Y
       FROM pts),
so AS (SELECT sc.*, CASE WHEN RN_ELP_PRM_TTY <> 0 THEN NL - RN_ELP_PRM_TTY * ({rate.replace('@X', 'Y')}) END AS O
       FROM sc)"""


def _risk(lines: str, rate: str, carry: str, no_rate: str, no_rate_risk: str) -> str:
    return f"""WITH {TREATY_CTE},
{_scenario_cte(lines, rate)},
means AS (SELECT RRNR_TTY_CD, BOZ_CD, avg(G) AS GB, avg(O) AS OB FROM so GROUP BY RRNR_TTY_CD, BOZ_CD),
risk AS (SELECT so.RRNR_TTY_CD, so.BOZ_CD, avg(greatest(G - GB, 0e0)) AS OGL, avg(greatest(O - OB, 0e0)) AS RET
         FROM so JOIN means ON so.RRNR_TTY_CD = means.RRNR_TTY_CD AND so.BOZ_CD = means.BOZ_CD
         GROUP BY so.RRNR_TTY_CD, so.BOZ_CD)
SELECT l.RRNR_TTY_CD, l.BOZ_CD, {carry},
       CASE WHEN COALESCE(l.CV <> 0 AND l.LOSS_RATIO > 0, false) THEN risk.OGL ELSE 0e0 END AS OGL_RISK,
       CASE WHEN NOT COALESCE(l.CV <> 0 AND l.LOSS_RATIO > 0, false) THEN 0e0
            WHEN l.OGL_ELP_PRM_1YR = 0 OR l.RN_ELP_PRM_TTY = 0 THEN NULL
            WHEN {no_rate} THEN {no_rate_risk} ELSE risk.RET END AS RET_RISK,
       (NOT COALESCE(l.CV <> 0 AND l.LOSS_RATIO > 0, false) OR l.OGL_ELP_PRM_1YR = 0 OR l.RN_ELP_PRM_TTY = 0
        OR {no_rate}) AS FLAG
FROM {lines} l LEFT JOIN risk ON l.RRNR_TTY_CD = risk.RRNR_TTY_CD AND l.BOZ_CD = risk.BOZ_CD"""


_LINEAR_AT = _linear("@X")
_BANDED_AT = _banded("@X")
_NO_LINEAR = f"({_linear('0e0', 'l.')}) IS NULL"
_NO_BANDS = "l.UY NOT IN ('2020', '2019', '2018', '2017', '2016', '2015', '2014')"

RETAINED_RISK_SQL = _risk("general_lines", _LINEAR_AT, "l.TTY_CD_GRP", _NO_LINEAR, "0e0")
RETAINED_RISK_MOTOR_SQL = _risk("motor_lines", _BANDED_AT, "l.UY", _NO_BANDS, "CAST(NULL AS DOUBLE)")


def _scenarios(lines: str, rate: str) -> str:
    return f"""WITH {TREATY_CTE},
{_scenario_cte(lines, rate)}
SELECT RRNR_TTY_CD, BOZ_CD, I AS SCEN_NO, X AS LOSS_RATIO_SCEN, G AS GROSS_LOSS, NL AS RET_LOSS, Y AS CEDED_LR,
       O AS NET_OUTGO
FROM so WHERE CV > 0"""


TREATY_SCENARIOS_SQL = _scenarios("general_lines", _LINEAR_AT)
TREATY_SCENARIOS_MOTOR_SQL = _scenarios("motor_lines", _BANDED_AT)

# ------------------------------------------------------------------ data quality


def _duplicates(table: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return (
        f"SELECT '{table}' AS TABLE_NAME, {text} AS KEY_VALUE, count(*) AS ROW_COUNT FROM {table} "
        f"GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _duplicates("product_info", ["PDC_CD"]),
    _duplicates("country_group", ["CNTR_CD"]),
    _duplicates("motor_line_info", ["PDGR_CD", "BSC_CVR_CD"]),
    _duplicates("reinsurer_alias", ["T02_RN_RINSC_CD"]),
    _duplicates("reinsurer_grade", ["RINSC_CD"]),
    _duplicates("spot_curve", ["KICS_SCEN_NO", "MAT_TERM"]),
    _duplicates("forward_pd", ["GRADE", "YEAR"]),
    _duplicates("commission_terms", ["TTY_CD_GRP", "TTY_YR"]),
    _duplicates("claim_development", ["CLS_YM", "LINE_KIND", "SEG_CD", "AY"]),
])


def _repeats(table: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"CAST(k.{k} AS VARCHAR)" for k in keys)
    on = " AND ".join(f"k.{k} = v.{k}" for k in keys)
    group = ", ".join(keys)
    return f"""SELECT '{table}' AS TABLE_NAME, {text} AS KEY_VALUE, k.ROW_COUNT, v.VERSIONS = 1 AS SAME_VALUES
FROM (SELECT {group}, count(*) AS ROW_COUNT FROM {table} GROUP BY {group} HAVING count(*) > 1) k
JOIN (SELECT {group}, count(*) AS VERSIONS FROM (SELECT DISTINCT * FROM {table}) GROUP BY {group}) v ON {on}"""


REPEATED_ROWS_SQL = "\nUNION ALL\n".join([
    _repeats("unearned_premium", ["RCV_SEQ"]),
    _repeats("motor_premium", ["RCV_SEQ"]),
    _repeats("treaty_position", ["RRNR_TTY_CD", "BOZ_CD"]),
])

UNMAPPED_ROWS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT 'unearned_premium' AS TABLE_NAME, CAST(RCV_SEQ AS VARCHAR) AS ROW_ID, 'RRNR_DVCD' AS CODE_NAME,
       RRNR_DAT_DVCD AS RAW_VALUE FROM classified WHERE RRNR_DVCD = '#'
UNION ALL SELECT 'unearned_premium', CAST(RCV_SEQ AS VARCHAR), 'CNTR_CATG_CD', NTNL_CTRY_CD FROM classified
  WHERE CNTR_CATG_CD = '#'
UNION ALL SELECT 'unearned_premium', CAST(RCV_SEQ AS VARCHAR), 'PDGR_CD', PDC_CD FROM classified WHERE PDGR_CD = '#'
UNION ALL SELECT 'unearned_premium', CAST(RCV_SEQ AS VARCHAR), 'BOZ_CD', PDC_CD FROM classified WHERE BOZ_CD = '#'
UNION ALL SELECT DISTINCT 'treaty_position', RRNR_TTY_CD, 'TTY_CD_GRP', TTY_CD_NM FROM treaty_position
  WHERE LINE_KIND = '일반' AND {_treaty_group('TTY_CD_NM')} = '#'"""

CURVE_GAPS_SQL = f"""WITH {DEVELOPMENT_CTE},
needed_months AS (SELECT DISTINCT CAST(round(12 * CF_T) AS INTEGER) AS MAT_TERM FROM patterns),
needed_years AS (SELECT DISTINCT PERIOD AS YEAR FROM patterns),
scen AS (SELECT DISTINCT KICS_SCEN_NO FROM spot_curve),
grades AS (SELECT DISTINCT GRADE FROM forward_pd WHERE GRADE IS NOT NULL UNION SELECT 'B')
SELECT 'spot_curve' AS CURVE, CAST(s.KICS_SCEN_NO AS VARCHAR) AS KEY_1, CAST(m.MAT_TERM AS VARCHAR) AS KEY_2
FROM scen s CROSS JOIN needed_months m
WHERE NOT EXISTS (SELECT 1 FROM spot_curve c WHERE c.KICS_SCEN_NO = s.KICS_SCEN_NO AND c.MAT_TERM = m.MAT_TERM)
UNION ALL
SELECT 'forward_pd', g.GRADE, CAST(y.YEAR AS VARCHAR)
FROM grades g CROSS JOIN needed_years y
WHERE NOT EXISTS (SELECT 1 FROM forward_pd f WHERE f.GRADE = g.GRADE AND f.YEAR = y.YEAR)"""

CEDED_DEFAULT_LOSS_SQL = f"""WITH {CLASSIFIED_CTE},
g AS (SELECT CLS_YM, PDGR_CD, CRD_GRD, count(*) AS ROW_COUNT, sum(UPRM_AMT) AS UPRM_AMT
      FROM classified WHERE T02_RN_RINSC_CD IS NOT NULL GROUP BY CLS_YM, PDGR_CD, CRD_GRD),
r AS ({DEFAULT_ADJUSTMENT_TABLE_SQL})
SELECT g.CLS_YM, g.PDGR_CD, g.CRD_GRD, r.KICS_SCEN_NO, g.ROW_COUNT, g.UPRM_AMT, r.LOSS_ADJ_RATE_PRM,
       g.UPRM_AMT * r.LOSS_ADJ_RATE_PRM AS DEFAULT_LOSS
FROM g LEFT JOIN r ON g.CLS_YM = r.CLS_YM AND g.PDGR_CD = r.PDGR_CD AND g.CRD_GRD = r.CRD_GRD"""

PREMIUM_EXPOSURE_BY_LINE_SQL = f"""WITH {CLASSIFIED_CTE},
rows_by_kind AS (SELECT CLS_YM, BOZ_CD, P_NP_DVCD, ELP_PRM_AMT, UPRM_AMT,
                        CASE WHEN T02_RN_RINSC_CD IS NOT NULL THEN '03' ELSE RRNR_DVCD END AS KIND
                 FROM classified)
SELECT CLS_YM, BOZ_CD, P_NP_DVCD, KIND AS RRNR_DVCD, count(*) AS ROW_COUNT, sum(ELP_PRM_AMT) AS ELP_PRM_AMT,
       sum(UPRM_AMT) AS UPRM_AMT
FROM rows_by_kind GROUP BY ALL"""

SLIDING_TREATY_MIX_SQL = f"""WITH {CLASSIFIED_CTE},
named AS (SELECT DISTINCT RRNR_TTY_CD, TTY_YR, {_treaty_group('TTY_CD_NM')} AS TTY_CD_GRP
          FROM treaty_position WHERE LINE_KIND = '일반'),
sliding AS (SELECT * FROM named n WHERE EXISTS (
              SELECT 1 FROM commission_terms c WHERE c.TTY_CD_GRP = n.TTY_CD_GRP AND c.TTY_YR = n.TTY_YR))
SELECT s.RRNR_TTY_CD, s.TTY_YR, s.TTY_CD_GRP,
       count(*) FILTER (c.P_NP_DVCD = 'P') AS P_ROW_COUNT,
       coalesce(sum(c.ELP_PRM_AMT) FILTER (c.P_NP_DVCD = 'P'), 0.0) AS P_ELP_PRM_AMT,
       count(*) FILTER (c.P_NP_DVCD = 'N') AS N_ROW_COUNT,
       sum(c.ELP_PRM_AMT) FILTER (c.P_NP_DVCD = 'N') AS N_ELP_PRM_AMT
FROM sliding s JOIN classified c ON c.RRNR_TTY_CD = s.RRNR_TTY_CD AND c.TTY_YR = s.TTY_YR
GROUP BY ALL HAVING count(*) FILTER (c.P_NP_DVCD = 'N') > 0"""


PREMIUM_RESTATEMENT_SQL = """WITH loads AS (
  SELECT DISTINCT RCV_SEQ, '일반' AS LINE_KIND, CLS_YM, strftime(LOAD_TS, '%Y%m') AS LOAD_YM, ELP_PRM_AMT, UPRM_AMT FROM unearned_premium
  UNION ALL
  SELECT DISTINCT RCV_SEQ, '자동차', CLS_YM, strftime(LOAD_TS, '%Y%m'), ELP_PRM_AMT, UPRM_AMT FROM motor_premium)
SELECT k.LINE_KIND, k.CLS_YM, k.LOAD_YM, count(*) FILTER (l.LOAD_YM = k.LOAD_YM) AS ROW_COUNT,
       sum(l.ELP_PRM_AMT) FILTER (l.LOAD_YM = k.LOAD_YM) AS ELP_PRM_AMT, sum(l.UPRM_AMT) FILTER (l.LOAD_YM = k.LOAD_YM) AS UPRM_AMT,
       sum(l.ELP_PRM_AMT) AS TOTAL_ELP_PRM_AMT, sum(l.UPRM_AMT) AS TOTAL_UPRM_AMT
FROM (SELECT DISTINCT LINE_KIND, CLS_YM, LOAD_YM FROM loads) k
JOIN loads l ON l.LINE_KIND = k.LINE_KIND AND l.CLS_YM = k.CLS_YM AND l.LOAD_YM <= k.LOAD_YM
GROUP BY ALL"""

RETAINED_RISK_RATE_SQL = f"""WITH risk AS (
  SELECT '일반' AS LINE_KIND, BOZ_CD, OGL_RISK, RET_RISK FROM ({RETAINED_RISK_SQL}) WHERE NOT FLAG
  UNION ALL SELECT '자동차', BOZ_CD, OGL_RISK, RET_RISK FROM ({RETAINED_RISK_MOTOR_SQL}) WHERE NOT FLAG),
shocks AS (
  SELECT '일반' AS LINE_KIND, BOZ_CD, OGL_EXP_LOSS_DIFF AS O, RET_EXP_LOSS_DIFF AS R, COMM_BASE AS C0, COMM_SHOCKED AS C1 FROM ({TREATY_SHOCK_SQL})
  UNION ALL SELECT '자동차', BOZ_CD, OGL_EXP_LOSS_DIFF, RET_EXP_LOSS_DIFF, COMM_BASE, COMM_SHOCKED FROM ({TREATY_SHOCK_MOTOR_SQL})),
d AS (SELECT LINE_KIND, BOZ_CD, count(*) AS N, sum(OGL_RISK) AS O, sum(RET_RISK) AS R FROM risk GROUP BY ALL),
c AS (SELECT LINE_KIND, BOZ_CD, count(*) AS N, sum(O) AS O, sum(R - (C1 - C0)) AS R FROM shocks
      WHERE O IS NOT NULL AND R IS NOT NULL AND C0 IS NOT NULL AND C1 IS NOT NULL GROUP BY ALL)
SELECT k.LINE_KIND, k.BOZ_CD, coalesce(d.N, 0) AS DIST_COUNT, d.O AS OGL_RISK, d.R AS RET_RISK, d.R / nullif(d.O, 0) AS DIST_RATE,
       coalesce(c.N, 0) AS COEF_COUNT, c.O AS OGL_SHOCK, c.R AS RET_SHOCK, c.R / nullif(c.O, 0) AS COEF_RATE
FROM (SELECT DISTINCT LINE_KIND, BOZ_CD FROM treaty_position) k
LEFT JOIN d ON d.LINE_KIND = k.LINE_KIND AND d.BOZ_CD = k.BOZ_CD
LEFT JOIN c ON c.LINE_KIND = k.LINE_KIND AND c.BOZ_CD = k.BOZ_CD"""

_RESERVE_FACTORS = f"""
fac AS (SELECT CLS_YM, '일반' AS LINE_KIND, PDGR_CD AS SEG_CD, BASIS, KICS_SCEN_NO, DISC_FAC, DEGENERATE FROM ({DISCOUNT_FACTOR_SQL})
        UNION ALL SELECT CLS_YM, '자동차', BOZ_CD, BASIS, KICS_SCEN_NO, DISC_FAC, DEGENERATE FROM ({DISCOUNT_FACTOR_MOTOR_SQL})),
rsv_rows AS (SELECT DISTINCT * FROM claim_reserve),
scenarios AS (SELECT DISTINCT KICS_SCEN_NO FROM spot_curve)"""

RESERVE_DISCOUNT_BY_LINE_SQL = f"""WITH {_RESERVE_FACTORS},
g AS (SELECT CLS_YM, LINE_KIND, SEG_CD, RRNR_DVCD, sum(RSV_AMT) AS RSV_AMT FROM rsv_rows GROUP BY ALL)
SELECT g.CLS_YM, g.LINE_KIND, g.SEG_CD, g.RRNR_DVCD, s.KICS_SCEN_NO, g.RSV_AMT, f.DISC_FAC, g.RSV_AMT * f.DISC_FAC AS DISC_RSV_AMT, f.DEGENERATE
FROM g CROSS JOIN scenarios s LEFT JOIN fac f ON f.BASIS = 'RSV' AND f.CLS_YM = g.CLS_YM AND f.LINE_KIND = g.LINE_KIND
     AND f.SEG_CD = g.SEG_CD AND f.KICS_SCEN_NO = s.KICS_SCEN_NO"""

# ------------------------------------------------------------------ jobs

RESERVE_VALUATION_SQL = f"""WITH {LOOKUPS}, {_RESERVE_FACTORS},
rates AS (SELECT CLS_YM, '일반' AS LINE_KIND, PDGR_CD AS SEG_CD, KICS_SCEN_NO, CRD_GRD, LOSS_ADJ_RATE_RSV AS RATE FROM ({DEFAULT_ADJUSTMENT_TABLE_SQL})
          UNION ALL SELECT CLS_YM, '자동차', BOZ_CD, KICS_SCEN_NO, CRD_GRD, LOSS_ADJ_RATE_RSV FROM ({DEFAULT_ADJUSTMENT_TABLE_MOTOR_SQL})),
graded AS (SELECT r.*, coalesce(rg.G1, '무등급') AS CRD_GRD FROM rsv_rows r LEFT JOIN ra ON ra.RAW = r.T02_RN_RINSC_CD
           LEFT JOIN rg ON rg.RC = coalesce(ra.CANON, r.T02_RN_RINSC_CD) WHERE r.RRNR_DVCD IN ('01', '02', '03')),
valued AS (SELECT g.CLS_YM, g.LINE_KIND, g.SEG_CD, s.KICS_SCEN_NO,
             coalesce(sum(RSV_AMT) FILTER (RRNR_DVCD <> '03'), 0) AS GROSS, coalesce(sum(RSV_AMT) FILTER (RRNR_DVCD = '03'), 0) AS CEDED,
             CASE WHEN count(*) FILTER (RRNR_DVCD = '03' AND RATE IS NULL) = 0
                  THEN coalesce(sum(RSV_AMT * RATE) FILTER (RRNR_DVCD = '03'), 0) END AS LOSS
           FROM graded g CROSS JOIN scenarios s LEFT JOIN rates t ON t.CLS_YM = g.CLS_YM AND t.LINE_KIND = g.LINE_KIND
                AND t.SEG_CD = g.SEG_CD AND t.CRD_GRD = g.CRD_GRD AND t.KICS_SCEN_NO = s.KICS_SCEN_NO GROUP BY ALL)
SELECT v.CLS_YM, v.LINE_KIND, v.SEG_CD, v.KICS_SCEN_NO, GROSS AS GROSS_RSV_AMT, CEDED AS CEDED_RSV_AMT, GROSS * DISC_FAC AS GROSS_DISC_AMT,
       CEDED * DISC_FAC AS CEDED_DISC_AMT, LOSS AS DEFAULT_LOSS_AMT, GROSS * DISC_FAC - CEDED * DISC_FAC + LOSS AS NET_DISC_AMT, f.DEGENERATE
FROM valued v LEFT JOIN fac f ON f.BASIS = 'RSV' AND f.CLS_YM = v.CLS_YM AND f.LINE_KIND = v.LINE_KIND AND f.SEG_CD = v.SEG_CD
     AND f.KICS_SCEN_NO = v.KICS_SCEN_NO"""

RESERVE_MOVEMENT_SQL = """WITH p AS (SELECT strptime(CLS_YM || '01', '%Y%m%d') AS D, CLM_NO, LINE_KIND, SEG_CD, RRNR_DVCD, sum(RSV_AMT) AS AMT
  FROM (SELECT DISTINCT * FROM claim_reserve) WHERE substr(CLS_YM, 5) IN ('03', '06', '09', '12') GROUP BY ALL),
earlier AS (SELECT * REPLACE (D + INTERVAL 3 MONTH AS D) FROM p WHERE D + INTERVAL 3 MONTH IN (SELECT D FROM p)),
both_ AS (SELECT D, LINE_KIND, SEG_CD, RRNR_DVCD, p.AMT AS N, e.AMT AS B FROM p FULL JOIN earlier e USING (D, CLM_NO, LINE_KIND, SEG_CD, RRNR_DVCD))
SELECT strftime(D, '%Y%m') AS CLS_YM, LINE_KIND, SEG_CD, RRNR_DVCD, coalesce(sum(B), 0) AS OPEN_AMT, coalesce(sum(N) FILTER (B IS NULL), 0) AS NEW_AMT,
  coalesce(sum(B) FILTER (N IS NULL), 0) AS SETTLED_AMT, coalesce(sum(N - B) FILTER (N > B), 0) AS INCREASE_AMT, coalesce(sum(B - N) FILTER (N < B), 0) AS DECREASE_AMT,
  coalesce(sum(N), 0) AS CLOSE_AMT, count(*) FILTER (B IS NULL) AS NEW_COUNT, count(*) FILTER (N IS NULL) AS SETTLED_COUNT FROM both_ GROUP BY ALL"""

STRICT_CLOSING_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT CLS_YM, count(*) AS ROW_COUNT, count(*) FILTER (RRNR_DVCD = '#') AS RRNR_UNMAPPED,
       count(*) FILTER (CNTR_CATG_CD = '#') AS CNTR_CATG_UNMAPPED, count(*) FILTER (PDGR_CD = '#') AS PDGR_UNMAPPED,
       count(*) FILTER (BOZ_CD = '#') AS BOZ_UNMAPPED,
       count(*) FILTER ('#' IN (RRNR_DVCD, CNTR_CATG_CD, PDGR_CD, BOZ_CD)) AS UNMAPPED_ROWS, UNMAPPED_ROWS = 0 AS ACCEPTED
FROM classified GROUP BY CLS_YM"""

TREATY_RISK_JOB_SQL = f"""WITH shock AS ({TREATY_SHOCK_SQL}),
risk AS ({RETAINED_RISK_SQL})
SELECT s.RRNR_TTY_CD, s.BOZ_CD, s.TTY_CD_GRP, s.TTY_YR, s.COMM_BASE, s.COMM_SHOCKED, s.OGL_EXP_LOSS_DIFF,
       s.RET_EXP_LOSS_DIFF, r.OGL_RISK, r.RET_RISK, r.FLAG
FROM shock s JOIN risk r ON s.RRNR_TTY_CD = r.RRNR_TTY_CD AND s.BOZ_CD = r.BOZ_CD
WHERE s.TTY_CD_GRP <> '#'"""

TREATY_RISK_MOTOR_JOB_SQL = f"""WITH shock AS ({TREATY_SHOCK_MOTOR_SQL}),
risk AS ({RETAINED_RISK_MOTOR_SQL})
SELECT s.RRNR_TTY_CD, s.BOZ_CD, s.UY, s.COMM_BASE, s.COMM_SHOCKED, s.OGL_EXP_LOSS_DIFF, s.RET_EXP_LOSS_DIFF,
       r.OGL_RISK, r.RET_RISK, r.FLAG
FROM shock s JOIN risk r ON s.RRNR_TTY_CD = r.RRNR_TTY_CD AND s.BOZ_CD = r.BOZ_CD
WHERE s.UY IN ('2020', '2019', '2018', '2017', '2016', '2015', '2014')"""

# Every check's findings in one table, for inputs that hold every column the jobs read.
QUALITY_REPORT_SQL = f"""SELECT 'duplicate_keys' AS CHECK_NAME, TABLE_NAME AS SUBJECT, KEY_VALUE AS DETAIL
FROM ({DUPLICATE_KEYS_SQL}) d
UNION ALL SELECT 'unmapped_rows', TABLE_NAME, ROW_ID || '|' || CODE_NAME FROM ({UNMAPPED_ROWS_SQL}) u
UNION ALL SELECT 'development_shape', 'claim_development', CLS_YM || '|' || LINE_KIND || '|' || SEG_CD
FROM ({DEVELOPMENT_SHAPE_SQL}) s
UNION ALL SELECT 'degenerate_patterns', 'claim_development', CLS_YM || '|' || LINE_KIND || '|' || SEG_CD
FROM ({DEGENERATE_PATTERNS_SQL}) g
UNION ALL SELECT 'curve_gaps', CURVE, KEY_1 || '|' || KEY_2 FROM ({CURVE_GAPS_SQL}) c"""

# Reports and the reference SQL that states each one's rows.
_LINKS = ", ".join(
    f"sum(CASE WHEN A >= {d} AND BASE_{d} + BASE_{d + 1} IS NOT NULL THEN BASE_{d + 1} END)"
    f" / nullif(sum(CASE WHEN A >= {d} AND BASE_{d} + BASE_{d + 1} IS NOT NULL THEN BASE_{d} END), 0) AS F{d}"
    for d in range(1, 7)
)
_PROJECTED = ", ".join(f"CASE WHEN N > {d} THEN CASE WHEN A >= {d} THEN BASE_{d + 1} ELSE C{d} * F{d} END END AS C{d + 1}" for d in range(1, 7))
DEVELOPMENT_COMPLETION_SQL = f"""WITH {DEVELOPMENT_CTE},
links AS (SELECT CLS_YM, LINE_KIND, SEG_CD, {_LINKS} FROM v GROUP BY CLS_YM, LINE_KIND, SEG_CD),
done AS (SELECT v.CLS_YM, v.LINE_KIND, v.SEG_CD, AY, N, A, BASE_1 AS C1, {_PROJECTED}
         FROM v JOIN links ON v.CLS_YM = links.CLS_YM AND v.LINE_KIND = links.LINE_KIND AND v.SEG_CD = links.SEG_CD)
SELECT CLS_YM, LINE_KIND, SEG_CD, AY, {", ".join(f"C{d} AS BASE_{d}" for d in range(1, 8))},
  [C1, C2, C3, C4, C5, C6, C7][N] - [C1, C2, C3, C4, C5, C6, C7][A + 1] AS RESERVE_AMT FROM done"""

DISCOUNT_INTERPOLATED_SQL = f"""WITH listed AS (SELECT KICS_SCEN_NO AS S, MAT_TERM AS M, {_agreed('SPOT_RATE')} AS R
  FROM spot_curve WHERE MAT_TERM BETWEEN 1 AND 1200 GROUP BY ALL),
present AS (SELECT * FROM listed WHERE R IS NOT NULL),
grid AS (SELECT S, unnest(generate_series(1, 1200)) AS M FROM (SELECT DISTINCT S FROM listed)),
placed AS (SELECT g.S, g.M, b.M AS BM, b.R AS BR, e.M AS EM, e.R AS ER FROM grid g
  ASOF LEFT JOIN present b ON g.S = b.S AND g.M >= b.M ASOF LEFT JOIN present e ON g.S = e.S AND g.M <= e.M),
rates AS (SELECT S, M, CASE WHEN BM = EM OR EM IS NULL THEN BR WHEN BM IS NULL THEN ER
  ELSE BR + (ER - BR) * (M - BM) / (EM - BM) END AS R, BM IS DISTINCT FROM M AS GAP FROM placed)
SELECT S AS KICS_SCEN_NO, CAST(M AS INTEGER) AS MAT_TERM, R AS SPOT_RATE, GAP AS INTERPOLATED, 1 / (1 + R) ** (M / 12e0) AS DISC_FAC FROM rates"""

REINSURER_GROUPS_SQL = """WITH RECURSIVE hop AS (SELECT DISTINCT T02_RN_RINSC_CD AS C, RINSC_CD AS NXT FROM reinsurer_alias
  WHERE T02_RN_RINSC_CD <> RINSC_CD),
path AS (SELECT C, NXT, 1 AS K FROM hop UNION ALL SELECT p.C, h.NXT, K + 1 FROM path p JOIN hop h ON p.NXT = h.C
  WHERE K < 2 * (SELECT count(*) FROM hop)),
far AS (SELECT C, max(K) AS LAST FROM path GROUP BY C),
ends AS (SELECT p.C, CASE WHEN LAST = 2 * (SELECT count(*) FROM hop) THEN min(NXT) FILTER (K > LAST / 2) ELSE max(NXT) FILTER (K = LAST) END AS G,
  LAST = 2 * (SELECT count(*) FROM hop) AS CYC FROM path p JOIN far ON p.C = far.C GROUP BY p.C, LAST),
ceded AS (SELECT CLS_YM, T02_RN_RINSC_CD AS C, UPRM_AMT AS U, 0e0 AS R FROM (SELECT DISTINCT * FROM unearned_premium) WHERE T02_RN_RINSC_CD IS NOT NULL
  UNION ALL SELECT CLS_YM, T02_RN_RINSC_CD, 0e0, RSV_AMT FROM (SELECT DISTINCT * FROM claim_reserve) WHERE RRNR_DVCD = '03'),
sums AS (SELECT CLS_YM, coalesce(G, ceded.C, '#') AS GROUP_CD, bool_or(coalesce(CYC, false)) AS IN_CYCLE, count(DISTINCT ceded.C) AS CODE_COUNT,
  sum(U) AS U, sum(R) AS R FROM ceded LEFT JOIN ends ON ceded.C = ends.C GROUP BY ALL)
SELECT CLS_YM, GROUP_CD, IN_CYCLE, CODE_COUNT, U AS CEDED_UPRM_AMT, R AS CEDED_RSV_AMT, (U + R) / nullif(sum(U + R) OVER (PARTITION BY CLS_YM), 0) AS SHARE FROM sums"""

# The curve is bridged first, so that the factor SQL reads a rate for every month.
_BRIDGED = "spot_curve AS (SELECT KICS_SCEN_NO, MAT_TERM, SPOT_RATE FROM bridged)"
PREMIUM_VALUATION_SQL = f"""WITH bridged AS MATERIALIZED ({DISCOUNT_INTERPOLATED_SQL}),
fac AS MATERIALIZED (WITH {_BRIDGED} SELECT *, '일반' AS LINE_KIND FROM ({DISCOUNT_FACTOR_SQL.replace('AS PDGR_CD', 'AS SEG_CD')})
  UNION ALL SELECT *, '자동차' FROM ({DISCOUNT_FACTOR_MOTOR_SQL.replace('AS BOZ_CD', 'AS SEG_CD')})),
adj AS MATERIALIZED (WITH {_BRIDGED} SELECT * FROM ({DEFAULT_ADJUSTMENT_SQL})),
general AS (SELECT * FROM (WITH {CLASSIFIED_CTE} SELECT * FROM classified)), motor_rows AS (SELECT * FROM (WITH {MOTOR_CTE} SELECT * FROM motor)),
rows_ AS (SELECT CLS_YM, '일반' AS LINE_KIND, PDGR_CD AS SEG_CD, T02_RN_RINSC_CD IS NOT NULL AS CEDED, CRD_GRD, UPRM_AMT AS U FROM general
    WHERE PDGR_CD <> '#' AND (T02_RN_RINSC_CD IS NOT NULL OR RRNR_DVCD <> '#')
  UNION ALL SELECT CLS_YM, '자동차', BOZ_CD, false, NULL, UPRM_AMT FROM motor_rows WHERE BOZ_CD <> '#'),
seg AS (SELECT r.CLS_YM, r.LINE_KIND, r.SEG_CD, max(f.CLS_YM) AS FY FROM (SELECT DISTINCT CLS_YM, LINE_KIND, SEG_CD FROM rows_) r
  LEFT JOIN fac f ON f.LINE_KIND = r.LINE_KIND AND f.SEG_CD = r.SEG_CD AND f.CLS_YM <= r.CLS_YM AND f.BASIS = 'PRM' AND NOT f.DEGENERATE GROUP BY ALL),
sums AS (SELECT r.CLS_YM, r.LINE_KIND, r.SEG_CD, FY, s.KICS_SCEN_NO, coalesce(sum(U) FILTER (NOT CEDED), 0) AS G, coalesce(sum(U) FILTER (CEDED), 0) AS C,
    CASE WHEN any_value(FY) IS NOT NULL AND count(*) FILTER (CEDED AND LOSS_ADJ_RATE IS NULL) = 0 THEN coalesce(sum(U * LOSS_ADJ_RATE) FILTER (CEDED), 0) END AS L
  FROM rows_ r JOIN seg USING (CLS_YM, LINE_KIND, SEG_CD) CROSS JOIN (SELECT DISTINCT KICS_SCEN_NO FROM spot_curve) s
  LEFT JOIN adj a ON CEDED AND a.CLS_YM = FY AND a.PDGR_CD = r.SEG_CD AND a.BASIS = 'PRM' AND a.KICS_SCEN_NO = s.KICS_SCEN_NO AND a.CRD_GRD = r.CRD_GRD GROUP BY ALL)
SELECT s.CLS_YM, s.LINE_KIND, s.SEG_CD, s.KICS_SCEN_NO, FY AS FACTOR_YM, G AS GROSS_UPRM_AMT, C AS CEDED_UPRM_AMT, G * DISC_FAC AS GROSS_DISC_AMT,
  C * DISC_FAC AS CEDED_DISC_AMT, L AS DEFAULT_LOSS_AMT, G * DISC_FAC - C * DISC_FAC + L AS NET_DISC_AMT
FROM sums s LEFT JOIN fac f ON f.CLS_YM = FY AND f.LINE_KIND = s.LINE_KIND AND f.SEG_CD = s.SEG_CD AND f.BASIS = 'PRM' AND f.KICS_SCEN_NO = s.KICS_SCEN_NO"""

PREMIUM_OUTLIERS_SQL = f"""WITH {CLASSIFIED_CTE}, {MOTOR_CTE},
rows_ AS (SELECT '일반' AS LINE_KIND, RCV_SEQ, CLS_YM, POLICY_NO, BOZ_CD, ELP_PRM_AMT FROM classified
  UNION ALL SELECT '자동차', RCV_SEQ, CLS_YM, POLICY_NO, BOZ_CD, ELP_PRM_AMT FROM motor),
mid AS (SELECT LINE_KIND, BOZ_CD, median(ELP_PRM_AMT) AS MEDIAN_AMT FROM rows_ GROUP BY ALL)
SELECT r.*, MEDIAN_AMT, ELP_PRM_AMT / MEDIAN_AMT AS RATIO FROM rows_ r JOIN mid ON r.LINE_KIND = mid.LINE_KIND AND r.BOZ_CD = mid.BOZ_CD
WHERE MEDIAN_AMT > 0 AND (ELP_PRM_AMT > 100 * MEDIAN_AMT OR ELP_PRM_AMT < MEDIAN_AMT / 100)"""

# Exact; the report estimates POLICY_COUNT.
POLICY_COUNTS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT CLS_YM, RRNR_DVCD, CNTR_CATG_CD, BOZ_CD, CAST(count(DISTINCT POLICY_NO) AS DOUBLE) AS POLICY_COUNT
FROM classified GROUP BY CUBE (CLS_YM, RRNR_DVCD, CNTR_CATG_CD, BOZ_CD)"""

STREAM_MONTH_TOTALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS TABLE_NAME, CLS_YM, count(*) AS ROW_COUNT, sum(N - 1)::BIGINT AS REPEAT_COUNT, sum(AMT) AS TOTAL_AMT
FROM (SELECT {key}, CLS_YM, count(*) AS N, any_value({amount}) AS AMT FROM {table} GROUP BY {key}, CLS_YM) GROUP BY CLS_YM"""
    for table, key, amount in (("unearned_premium", "RCV_SEQ", "UPRM_AMT"), ("motor_premium", "RCV_SEQ", "UPRM_AMT"), ("claim_reserve", "RSV_SEQ", "RSV_AMT"))
)

REFERENCE_SQL: dict[str, str] = {
    "business_type": BUSINESS_TYPE_SQL,
    "domestic_foreign": DOMESTIC_FOREIGN_SQL,
    "proportional_flag": PROPORTIONAL_FLAG_SQL,
    "treaty_group": TREATY_GROUP_SQL,
    "country_category": COUNTRY_CATEGORY_SQL,
    "product_group": PRODUCT_GROUP_SQL,
    "line_of_business": LINE_OF_BUSINESS_SQL,
    "line_of_business_motor": LINE_OF_BUSINESS_MOTOR_SQL,
    "reinsurer_code": REINSURER_CODE_SQL,
    "credit_grade": CREDIT_GRADE_SQL,
    "solvency_credit_grade": SOLVENCY_CREDIT_GRADE_SQL,
    "classified_exposure": CLASSIFIED_EXPOSURE_SQL,
    "classify_exposure_job": CLASSIFIED_EXPOSURE_PASSED_SQL,
    "classify_motor_exposure_job": CLASSIFIED_MOTOR_EXPOSURE_SQL,
    "classified_exposure_upsert": CLASSIFIED_EXPOSURE_SQL,
    "exposure_stream_classify": CLASSIFIED_EXPOSURE_SQL,
    "valuation_factor_job": VALUATION_FACTORS_SQL,
    "exposure_summary": EXPOSURE_SUMMARY_SQL,
    "motor_exposure_summary": MOTOR_EXPOSURE_SUMMARY_SQL,
    "ceded_exposure_by_grade": CEDED_EXPOSURE_BY_GRADE_SQL,
    "premium_exposure_by_line": PREMIUM_EXPOSURE_BY_LINE_SQL,
    "sliding_treaty_mix": SLIDING_TREATY_MIX_SQL,
    "premium_restatement": PREMIUM_RESTATEMENT_SQL,
    "retained_risk_rate": RETAINED_RISK_RATE_SQL,
    "premium_valuation_job": PREMIUM_VALUATION_SQL,
    "strict_closing_job": STRICT_CLOSING_SQL,
    "reinsurer_dimension": REINSURER_DIMENSION_SQL,
    "payment_pattern": PAYMENT_PATTERN_SQL,
    "payment_pattern_motor": PAYMENT_PATTERN_MOTOR_SQL,
    "development_long": DEVELOPMENT_LONG_SQL,
    "development_diagonals": DEVELOPMENT_DIAGONALS_SQL,
    "degenerate_patterns": DEGENERATE_PATTERNS_SQL,
    "development_shape": DEVELOPMENT_SHAPE_SQL,
    "commission_banded": COMMISSION_BANDED_SQL,
    "commission_linear": COMMISSION_LINEAR_SQL,
    "treaty_shock": TREATY_SHOCK_SQL,
    "treaty_shock_motor": TREATY_SHOCK_MOTOR_SQL,
    "retained_risk": RETAINED_RISK_SQL,
    "treaty_risk_job": TREATY_RISK_JOB_SQL,
    "treaty_risk_motor_job": TREATY_RISK_MOTOR_JOB_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "retained_risk_motor": RETAINED_RISK_MOTOR_SQL,
    "treaty_scenarios": TREATY_SCENARIOS_SQL,
    "treaty_scenarios_motor": TREATY_SCENARIOS_MOTOR_SQL,
    "development_completion": DEVELOPMENT_COMPLETION_SQL,
    "premium_outliers": PREMIUM_OUTLIERS_SQL,
    "stream_month_totals": STREAM_MONTH_TOTALS_SQL,
}
