"""Worked examples with known answers, on small inputs built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.operators import development, treaty
from solvent.sources.schemas import SCHEMAS


def _development(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["claim_development"])


# Group 23 (5 years): diagonals sum to 100, 60, 30 and 10; BASE_6 and BASE_7 empty.
SHORT_SQUARE = [
    ("202012", "일반", "23", "2016", 80.0, 115.0, 140.0, 150.0, 157.0, None, None),
    ("202012", "일반", "23", "2017", 90.0, 130.0, 150.0, 165.0, 170.0, None, None),
    ("202012", "일반", "23", "2018", 95.0, 135.0, 160.0, 175.0, 183.0, None, None),
    ("202012", "일반", "23", "2019", 100.0, 145.0, 175.0, 192.0, 201.0, None, None),
    ("202012", "일반", "23", "2020", 110.0, 160.0, 195.0, 216.0, 226.0, None, None),
]
# Group 25 (7 years): every year the same row; diagonals 210, 150, 100, 60, 30, 10.
LONG_SQUARE = [
    ("202012", "일반", "25", str(2014 + i), 100.0, 160.0, 210.0, 250.0, 280.0, 300.0, 310.0) for i in range(7)
]


@pytest.fixture(scope="module")
def flat_curves(spark):
    spot = spark.createDataFrame([(1, m, 0.03) for m in range(1, 121)], SCHEMAS["spot_curve"])
    pd_rows = [(g, y, 0.02) for g in ("A", "B") for y in range(1, 11)]
    return spot, spark.createDataFrame(pd_rows, SCHEMAS["forward_pd"])


def _weights(spark, rows, basis):
    patterns = development.pattern_rows(development.segment_patterns(_development(spark, rows)))
    got = patterns.where(F.col("BASIS") == basis).orderBy("PERIOD").select("CF_RATE").collect()
    return [r[0] for r in got]


def test_claims_and_premium_weights(spark):
    assert _weights(spark, SHORT_SQUARE, "RSV") == pytest.approx([0.5, 0.3, 0.15, 0.05])
    assert _weights(spark, SHORT_SQUARE, "PRM") == pytest.approx([0.56213, 0.268935, 0.12929, 0.039645], abs=1e-9)
    assert _weights(spark, LONG_SQUARE, "RSV") == pytest.approx(
        [0.375, 0.267857, 0.178571, 0.107143, 0.053571, 0.017857], abs=1e-6
    )
    assert _weights(spark, LONG_SQUARE, "PRM") == pytest.approx(
        [0.430473, 0.249366, 0.163779, 0.096048, 0.046175, 0.014159], abs=1e-6
    )


def test_weights_sum_to_one_and_ignore_scale(spark):
    scaled = [r[:4] + tuple(None if v is None else v * 1000 for v in r[4:]) for r in SHORT_SQUARE]
    for basis in ("RSV", "PRM"):
        base = _weights(spark, SHORT_SQUARE, basis)
        assert sum(base) == pytest.approx(1.0)
        assert _weights(spark, scaled, basis) == pytest.approx(base)


def test_diagonal_sums_keep_sign_before_flooring(spark):
    # Diagonal 1 holds +30 and -10; diagonal 2 holds +10 and -30.
    rows = [
        ("202012", "일반", "27", "2016", 0.0, 0.0, 0.0, 0.0, 0.0, None, None),
        ("202012", "일반", "27", "2017", 0.0, 0.0, 0.0, 0.0, 0.0, None, None),
        ("202012", "일반", "27", "2018", 0.0, 0.0, 0.0, 0.0, 0.0, None, None),
        ("202012", "일반", "27", "2019", 0.0, 0.0, -10.0, -40.0, -40.0, None, None),
        ("202012", "일반", "27", "2020", 0.0, 30.0, 40.0, 40.0, 40.0, None, None),
    ]
    diag = development.diagonal_rows(development.segment_patterns(_development(spark, rows)))
    got = {r["PERIOD"]: (r["DIAG_SUM"], r["PAID"]) for r in diag.collect()}
    assert got[1] == (20.0, 20.0)
    assert got[2] == (-20.0, 0.0)


def test_wrong_shape_is_left_out_and_reported(spark):
    rows = SHORT_SQUARE[1:]
    years = development.accident_years(_development(spark, rows))
    bad = development.invalid_segments(years).collect()
    assert [(r["ROW_COUNT"], r["YEAR_COUNT"], r["EXPECTED"]) for r in bad] == [(4, 4, 5)]
    assert development.segment_patterns(_development(spark, rows)).count() == 0


# ------------------------------------------------------------------ treaties

TREATY_COLUMNS = SCHEMAS["treaty_position"].fieldNames()


def _line(kind, name="재물보험 QS", year="2020", ratio=0.7, cv=0.2, coef=0.2, gp=1000.0, cp=400.0, big_cp=800.0):
    # gp, cp, gl, cl and the treaty totals CP, GL, CL of the documented example.
    values = {
        "RRNR_TTY_CD": f"T{year}{kind}", "CLS_YM": "202412", "TTY_YR": year, "UY": year, "TTY_CD_NM": name,
        "LINE_KIND": kind, "BOZ_CD": "A001" if kind == K.GENERAL else "B001",
        "OGL_ELP_PRM_TTY": 2000.0, "RN_ELP_PRM_TTY": big_cp, "OGL_LOSS_TTY": 1400.0, "RN_LOSS_TTY": 560.0,
        "OGL_ELP_PRM_1YR": gp, "RN_ELP_PRM_1YR": cp, "OGL_LOSS_1YR": 700.0, "RN_LOSS_1YR": 280.0,
        "LOSS_RATIO": ratio, "CV": cv, "RSK_COEF": coef,
    }
    return tuple(values[c] for c in TREATY_COLUMNS)


@pytest.fixture(scope="module")
def terms(spark):
    rows = [("재물보험특약", "2020", 0.5, 0.7, 0.25, 0.35, 0.15), ("재물보험특약", "2021", 0.0, 0.7, 0.25, 0.35, 0.15)]
    return spark.createDataFrame(rows, SCHEMAS["commission_terms"])


def _general(spark, terms, *lines):
    positions = spark.createDataFrame(list(lines), SCHEMAS["treaty_position"])
    return treaty.with_linear_terms(treaty.treaty_lines(positions, K.GENERAL), terms)


def _motor(spark, *lines):
    positions = spark.createDataFrame(list(lines), SCHEMAS["treaty_position"])
    return treaty.treaty_lines(positions, K.MOTOR)


def test_linear_shock_example(spark, terms):
    row = treaty.shock(_general(spark, terms, _line(K.GENERAL)), treaty.linear_rate_of).first()
    assert (row["OGL_EXP_LOSS_BASE"], row["OGL_EXP_LOSS_SHOCKED"], row["OGL_EXP_LOSS_DIFF"]) == pytest.approx(
        (700, 1200, 500)
    )
    assert (row["RET_EXP_LOSS_BASE"], row["RET_EXP_LOSS_SHOCKED"], row["RET_EXP_LOSS_DIFF"]) == pytest.approx(
        (420, 720, 300)
    )
    assert (row["COMM_BASE"], row["COMM_SHOCKED"]) == pytest.approx((100, 60))


@pytest.mark.parametrize("year, shocked", [("2020", 0.0), ("2017", -80.0)])
def test_banded_shock_example(spark, year, shocked):
    row = treaty.shock(_motor(spark, _line(K.MOTOR, year=year)), treaty.banded_rate_of).first()
    assert row["COMM_BASE"] == pytest.approx(96.0)
    assert row["COMM_SHOCKED"] == pytest.approx(shocked)


@pytest.mark.parametrize(
    "year, ratio, rate",
    [
        ("2020", 0.70, 0.24), ("2020", 0.7001, 0.2939), ("2020", 0.9955, -0.0005), ("2020", 0.9956, 0.0),
        ("2017", 1.25, -0.25), ("2017", 1.26, -0.056), ("2016", 1.45, -0.405), ("2015", 0.8, 0.18),
        ("2021", 0.7, None),
        # A missing ratio fails every bound and takes the year's last value.
        ("2020", None, 0.0), ("2014", None, 0.0),
    ],
)
def test_band_edges(spark, year, ratio, rate):
    row = treaty.commission_banded(_motor(spark, _line(K.MOTOR, year=year, ratio=ratio))).first()
    if rate is None:
        assert row["COMM_RATE"] is None
    else:
        assert row["COMM_RATE"] == pytest.approx(rate, abs=1e-12)


def test_linear_rate_skips_missing_terms(spark):
    rows = [
        ("재물보험특약", "2020", None, 0.7, 0.25, 0.35, 0.15),
        ("재물보험특약", "2021", None, None, None, None, None),
    ]
    terms = spark.createDataFrame(rows, SCHEMAS["commission_terms"])
    lines = _general(spark, terms, _line(K.GENERAL, year="2020"), _line(K.GENERAL, year="2021"))
    got = {r["TTY_YR"]: r["COMM_RATE"] for r in treaty.commission_linear(lines).collect()}
    assert got == {"2020": pytest.approx(0.35), "2021": None}


def test_retained_risk_examples(spark, terms):
    lines = _general(
        spark, terms, _line(K.GENERAL), _line(K.GENERAL, year="2021"), _line(K.GENERAL, year="2014")
    )
    got = {
        r["RRNR_TTY_CD"]: r
        for r in treaty.retained_risk(lines, treaty.linear_rate_of, treaty.linear_rate_available(), []).collect()
    }
    assert got[f"T2020{K.GENERAL}"]["OGL_RISK"] == pytest.approx(54.997757, abs=5e-7)
    assert got[f"T2020{K.GENERAL}"]["RET_RISK"] == pytest.approx(43.942324, abs=5e-7)
    # A flat commission (slope 0) leaves 0.6 of the gross risk.
    assert got[f"T2021{K.GENERAL}"]["RET_RISK"] == pytest.approx(32.998654, abs=5e-7)
    # No terms for 2014: gross risk as usual, retained risk 0.0 and flagged.
    assert got[f"T2014{K.GENERAL}"]["OGL_RISK"] == pytest.approx(54.997757, abs=5e-7)
    assert got[f"T2014{K.GENERAL}"]["RET_RISK"] == 0.0 and got[f"T2014{K.GENERAL}"]["FLAG"]
    assert not got[f"T2020{K.GENERAL}"]["FLAG"]


def test_retained_risk_banded_example_and_special_cases(spark):
    lines = _motor(
        spark,
        _line(K.MOTOR),
        _line(K.MOTOR, year="2019", cv=0.0),
        _line(K.MOTOR, year="2018", big_cp=0.0),
        _line(K.MOTOR, year="2021"),
    )
    got = {
        r["UY"]: r
        for r in treaty.banded_retained_risk(lines, ["UY"]).collect()
    }
    assert got["2020"]["OGL_RISK"] == pytest.approx(54.997757, abs=5e-7)
    assert got["2020"]["RET_RISK"] == pytest.approx(36.910297, abs=5e-7)
    assert (got["2019"]["OGL_RISK"], got["2019"]["RET_RISK"], got["2019"]["FLAG"]) == (0.0, 0.0, True)
    assert got["2018"]["RET_RISK"] is None and got["2018"]["FLAG"]
    assert got["2021"]["RET_RISK"] is None and got["2021"]["FLAG"]


def test_scenario_grid_matches_risk(spark, terms):
    lines = _general(spark, terms, _line(K.GENERAL))
    rows = treaty.scenarios(lines, treaty.linear_rate_of).orderBy("SCEN_NO").collect()
    assert len(rows) == 1000
    xs = [r["LOSS_RATIO_SCEN"] for r in rows]
    assert all(a < b for a, b in zip(xs, xs[1:]))
    gross = [r["GROSS_LOSS"] for r in rows]
    mean = sum(gross) / len(gross)
    assert sum(max(g - mean, 0.0) for g in gross) / len(gross) == pytest.approx(54.997757, abs=5e-7)


def test_scenarios_of_equal_distributions_follow_each_other(spark):
    amounts = (2000.0, 800.0, 1400.0, 560.0, 1000.0, 400.0, 700.0, 280.0)
    rows = [
        (f"t{i}", "202412", "2020", "2020", "made-up treaty", K.MOTOR, b, *amounts, 0.5 + i / 100, 0.3, 0.2)
        for b in ("B001", "B002", "B003") for i in range(40)
    ]
    lines = treaty.treaty_lines(spark.createDataFrame(rows, SCHEMAS["treaty_position"]), K.MOTOR)
    ratios = [r[0] for r in treaty.scenarios(lines, treaty.banded_rate_of).where("SCEN_NO = 1").select("LOSS_RATIO_SCEN").collect()]
    assert len(ratios) == 120
    assert sum(a != b for a, b in zip(ratios, ratios[1:])) == 39


def test_ceded_default_loss_sums_before_applying_rates(spark):
    from solvent.operators import exposure

    # Made-up ceded rows and rates: two rows of one group, one group without a rate,
    # and a closing the rate table does not value.
    ceded = spark.createDataFrame(
        [(1, "202012", "23", "A", 100.0), (2, "202012", "23", "A", -40.0), (3, "202012", "30", "A", 50.0),
         (4, "202011", "23", "A", 70.0)],
        "RCV_SEQ long, CLS_YM string, PDGR_CD string, CRD_GRD string, UPRM_AMT double",
    )
    rates = spark.createDataFrame(
        [("202012", 1, "03", "23", "A", 0.1, 0.02), ("202012", 2, "03", "23", "A", 0.1, 0.05)],
        "CLS_YM string, KICS_SCEN_NO int, RRNR_DVCD string, PDGR_CD string, CRD_GRD string, "
        "LOSS_ADJ_RATE_RSV double, LOSS_ADJ_RATE_PRM double",
    )
    got = sorted(
        ((r["PDGR_CD"], r["KICS_SCEN_NO"] or 0, r["ROW_COUNT"], r["UPRM_AMT"], r["DEFAULT_LOSS"])
         for r in exposure.ceded_default_loss(ceded, rates).collect()),
        key=lambda r: (r[3] == 70.0, r[:4]),
    )
    assert got.pop() == ("23", 0, 1, 70.0, None)  # the closing without rates keeps its premium
    assert got[0][:4] == ("23", 1, 2, 60.0) and got[0][4] == pytest.approx(1.2)
    assert got[1][:4] == ("23", 2, 2, 60.0) and got[1][4] == pytest.approx(3.0)
    assert got[2] == ("30", 0, 1, 50.0, None)
    assert len(got) == 3
