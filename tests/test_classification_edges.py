"""Every classification branch, on premium rows built here (made up for the tests)."""

from __future__ import annotations

import pytest

from solvent.functions import codes as K
from solvent.operators import classify
from solvent.sources.schemas import SCHEMAS

PREMIUM_COLUMNS = SCHEMAS["unearned_premium"].fieldNames()


def _premium(spark, rows):
    full = []
    for i, values in enumerate(rows):
        base = {c: None for c in PREMIUM_COLUMNS}
        base.update({"RCV_SEQ": i, "CLS_YM": "202412", "POLICY_NO": f"P{i}", "PDC_CD": "20000",
                     "RRNR_DAT_DVCD": "02", "ELP_PRM_AMT": 1.0, "UPRM_AMT": 1.0})
        base.update(values)
        full.append(tuple(base[c] for c in PREMIUM_COLUMNS))
    return spark.createDataFrame(full, SCHEMAS["unearned_premium"])


@pytest.fixture(scope="module")
def lookups(spark):
    country = spark.createDataFrame(
        [("KR", "Korea", "국내"), ("JP", "Japan", "아시아"), ("JP", "Japan", "기타"), ("DE", "Germany", "유럽")],
        SCHEMAS["country_group"],
    )
    product = spark.createDataFrame(
        [("10012", "p", "29"), ("20034", "p", "34"), ("20023", "p", "23"), ("20099", "p", "28"),
         ("20099", "p", "31"), ("20077", "p", None)],
        SCHEMAS["product_info"],
    )
    alias = spark.createDataFrame([("R1", "R2"), ("R2", "R3")], SCHEMAS["reinsurer_alias"])
    grade = spark.createDataFrame([("R2", "n", "AA", None), ("R9", "n", "B", "5")], SCHEMAS["reinsurer_grade"])
    return country, product, alias, grade


def _codes(spark, lookups, rows, *columns):
    df = classify.classify_exposure(_premium(spark, rows), *lookups)
    return [tuple(r[c] for c in columns) for r in df.orderBy("RCV_SEQ").collect()]


def test_business_type_and_domestic_flag(spark, lookups):
    rows = [
        {"RRNR_DAT_DVCD": "01"}, {"RRNR_DAT_DVCD": "03"}, {"RRNR_DAT_DVCD": "04"}, {"RRNR_DAT_DVCD": None},
        {"RRNR_DAT_DVCD": "1"},
        {"PDC_CD": "10690", "RRNR_DAT_DVCD": "02", "RRNR_CTC_BZ_DVCD": "2"},
        {"RRNR_CTC_BZ_DVCD": "02"}, {"RRNR_CTC_BZ_DVCD": "2 "}, {"RRNR_CTC_BZ_DVCD": "2"},
    ]
    got = _codes(spark, lookups, rows, "RRNR_DVCD", "DMFR_DVCD")
    assert got == [
        ("01", "01"), ("02", "01"), ("#", "01"), ("#", "01"), ("#", "01"),
        ("02", "01"), ("02", "01"), ("02", "01"), ("02", "02"),
    ]


def test_proportional_flag(spark, lookups):
    rows = [
        {"RRNR_DAT_DVCD": "01", "RN_KND_CD": "TN"}, {"RN_KND_CD": "TN"}, {"RN_KND_CD": "FN"},
        {"RN_KND_CD": "ZZ"}, {"RN_KND_CD": "tp"}, {"RN_KND_CD": None}, {"RRNR_DAT_DVCD": "04", "RN_KND_CD": "FN"},
    ]
    assert [c[0] for c in _codes(spark, lookups, rows, "P_NP_DVCD")] == ["#", "N", "N", "P", "P", "P", "N"]


def test_country_category(spark, lookups):
    rows = [
        {"RRNR_DAT_DVCD": "01", "RRNR_CTC_BZ_DVCD": "2", "NTNL_CTRY_CD": "DE"},
        {"RRNR_CTC_BZ_DVCD": "1", "NTNL_CTRY_CD": "ZZ"},
        {"PDC_CD": "10900", "RRNR_CTC_BZ_DVCD": "2", "NTNL_CTRY_CD": "ZZ"},
        {"RRNR_CTC_BZ_DVCD": "2", "NTNL_CTRY_CD": "DE"},
        {"RRNR_CTC_BZ_DVCD": "2", "NTNL_CTRY_CD": "JP"},
        {"RRNR_CTC_BZ_DVCD": "2", "NTNL_CTRY_CD": "kr"},
        {"RRNR_CTC_BZ_DVCD": "2", "NTNL_CTRY_CD": None},
        {"PDC_CD": "10900", "RRNR_CTC_BZ_DVCD": "1", "NTNL_CTRY_CD": "ZZ"},
    ]
    got = [c[0] for c in _codes(spark, lookups, rows, "CNTR_CATG_CD")]
    assert got == [K.US_CANADA_CATEGORY, "국내", K.US_CANADA_CATEGORY, "유럽", "#", "#", "#", "국내"]


def test_product_group_and_line(spark, lookups):
    rows = [
        {"PDC_CD": "10012"}, {"PDC_CD": "20034"}, {"PDC_CD": "20023"}, {"PDC_CD": "20099"},
        {"PDC_CD": "20077"}, {"PDC_CD": "10011"}, {"PDC_CD": "10902", "RRNR_CTC_BZ_DVCD": "1"},
        {"PDC_CD": "10903", "RRNR_CTC_BZ_DVCD": "2"}, {"PDC_CD": "10607"}, {"PDC_CD": "13804"}, {"PDC_CD": "10420"},
    ]
    got = _codes(spark, lookups, rows, "PDGR_CD", "BOZ_CD")
    assert got == [
        ("29", "A003"), ("29", "A011"), ("23", "A001"), ("#", "#"), ("#", "#"), ("27", "A003"),
        ("29", "A009"), ("29", "A010"), ("#", "A008"), ("26", "A006"), ("25", "A005"),
    ]


def test_line_with_missing_domestic_flag(spark, lookups):
    df = _premium(spark, [{"PDC_CD": "10902"}]).withColumn("DMFR_DVCD", classify.F.lit(None).cast("string"))
    assert classify.line_of_business(df, lookups[1]).first()["BOZ_CD"] == "A010"


def test_reinsurer_codes_and_grades(spark, lookups):
    rows = [{"T02_RN_RINSC_CD": "R1"}, {"T02_RN_RINSC_CD": "R9"}, {"T02_RN_RINSC_CD": "R7"}, {}]
    got = _codes(spark, lookups, rows, "RINSC_CD", "CRD_GRD", "KICS_CRD_GRD")
    assert got == [("R2", "AA", K.UNRATED), ("R9", "B", "5"), ("R7", K.UNRATED, K.UNRATED), (None, K.UNRATED, K.UNRATED)]


def test_treaty_groups(spark):
    names = ["기술보험 패키지", " 배상책임보험 QS ", "근재보험", "해외PST 아시아", "기술보험 QS", "화재", None]
    df = spark.createDataFrame([(n,) for n in names], "TTY_CD_NM string")
    got = [r["TTY_CD_GRP"] for r in classify.treaty_group(df).collect()]
    assert got == ["재물보험특약", "배상책임보험특약", "근재보험특약", "해외PST", "기술보험특약", "#", "#"]


def test_motor_line(spark):
    lines = spark.createDataFrame(
        [("41", "01", "B005"), ("41", "06", "B006"), ("41", "06", "B004")], SCHEMAS["motor_line_info"]
    )
    motor = spark.createDataFrame(
        [(1, "202412", "M1", "41", "01", 1.0, 1.0, None), (2, "202412", "M2", "41", "06", 1.0, 1.0, None),
         (3, "202412", "M3", "49", "01", 1.0, 1.0, None), (4, "202412", "M4", "41", None, 1.0, 1.0, None)],
        SCHEMAS["motor_premium"],
    )
    got = [r["BOZ_CD"] for r in classify.line_of_business_motor(motor, lines).orderBy("RCV_SEQ").collect()]
    assert got == ["B005", "B007", "B007", "B007"]


def test_classification_keeps_every_row(spark, lookups):
    rows = [{"PDC_CD": "20099", "T02_RN_RINSC_CD": "R1", "NTNL_CTRY_CD": "JP"}] * 5
    assert classify.classify_exposure(_premium(spark, rows), *lookups).count() == 5
