"""Reserve movements, valued premiums and joint tail risk on rows worked out by hand or simulated plainly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from solvent.operators import portfolio, premium_reserves, treaty
from solvent.plans.premium_job import premium_valuation_job
from solvent.sources.schemas import SCHEMAS


def test_latest_earlier_pattern_is_taken(spark):
    groups = spark.createDataFrame([("202103", "일반", "23"), ("202107", "일반", "23"), ("202101", "일반", "23"), ("202107", "일반", "24")], "CLS_YM string, LINE_KIND string, SEG_CD string")
    patterns = groups.where("SEG_CD = '23' AND CLS_YM <> '202101'").replace({"202107": "202106"})
    found = {r.CLS_YM: r.FACTOR_YM for r in premium_reserves.pattern_closings(groups, patterns).collect()}
    assert found == {"202103": "202103", "202107": "202106"}


def _lines(spark, kind, rows):
    """(treaty, line, gp, cp, gl, cl, ratio, CV) with totals that are twice the line's amounts."""
    full = [
        (t, "202412", "2020", "2020", "made-up treaty", kind, b, 2 * gp, 2 * cp, 2 * gl, 2 * cl, gp, cp, gl, cl, ratio, cv, 0.2)
        for t, b, gp, cp, gl, cl, ratio, cv in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["treaty_position"])


def test_joint_risk_is_close_to_a_plain_simulation(spark):
    amounts = [(f"t{i}", "B001", 1000.0 + 300 * i, 400.0, 700.0 + 210 * i, 280.0, 0.7, 0.2 + 0.1 * i) for i in range(4)]
    motor = treaty.treaty_lines(_lines(spark, "자동차", [*amounts, ("fixed", "B001", 500.0, 0.0, 350.0, 0.0, 0.7, None)]), "자동차")
    general = treaty.treaty_lines(_lines(spark, "일반", []), "일반")
    terms = spark.createDataFrame([], SCHEMAS["commission_terms"])
    found = {r.LINE_KIND: r for r in portfolio.portfolio_risk(treaty.with_linear_terms(general, terms), motor).collect()}
    assert set(found) == {"자동차", "전체"} and tuple(found["자동차"])[1:] == pytest.approx(tuple(found["전체"])[1:])

    draw, n = np.random.default_rng(5), 400_000
    together, gross, outgo = draw.standard_normal(n), np.full(n, 700.0), np.full(n, 700.0)
    for _, _, gp, cp, gl, cl, ratio, cv in amounts:
        s2 = np.log(1 + cv * cv)
        x = np.exp(np.log(ratio) - s2 / 2 + np.sqrt(s2) * (0.5 * together + 0.75**0.5 * draw.standard_normal(n)))
        g, c = gl + gp * x, cl + cp * x
        y = c / (2 * cp)
        rate = np.select([y <= 0.7, y <= 0.8, y <= 0.9, y <= 0.9955], [0.24, 0.994 - y, 0.9945 - y, 0.995 - y], 0.0)
        gross, outgo = gross + g, outgo + g - c - 2 * cp * rate
    expected = [f(v) for v in (gross, outgo) for f in (np.mean, lambda v: np.quantile(v, 0.995), lambda v: np.maximum(v - v.mean(), 0).mean())]
    assert tuple(found["전체"])[1:] == pytest.approx(expected, rel=0.03)


def test_joint_risk_makes_no_row_for_each_line_and_scenario(spark):
    rows = [(f"t{i}", b, 1000.0, 400.0, 700.0, 280.0, 0.7, 0.3) for i in range(40) for b in ("B001", "B002")]
    motor = treaty.treaty_lines(_lines(spark, "자동차", rows), "자동차")
    general = treaty.with_linear_terms(treaty.treaty_lines(_lines(spark, "일반", []), "일반"), spark.createDataFrame([], SCHEMAS["commission_terms"]))
    plan = portfolio.portfolio_risk(general, motor)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1  # of the kinds of business, after the sums
    assert "sequence(" not in plan
