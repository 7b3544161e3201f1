"""Completed triangles, reserve errors, interpolated curves, alias chains and medians on rows worked out by hand."""

from __future__ import annotations

import random
from statistics import median

import pytest

from solvent.operators import triangle
from solvent.operators.outliers import exact_medians, premium_outliers
from solvent.plans.publication_diff import compare_runs, publish_run
from solvent.sources.schemas import SCHEMAS

PAID = [(110.0,), (100.0, 145.0), (95.0, 135.0, 160.0), (90.0, 130.0, 150.0, 165.0), (80.0, 115.0, 140.0, 150.0, 157.0)]


def _triangle(spark, paid, later=999.0):
    """The latest accident year first; cells after the closing hold a value that must not be read."""
    rows = []
    for a, known in enumerate(paid):
        cells = [*known, *[later] * (len(paid) - len(known)), *[None] * (7 - len(paid))]
        rows.append(("202412", "일반", "23", str(2024 - a), *cells))
    return spark.createDataFrame(rows, SCHEMAS["claim_development"])


def test_triangle_completes_by_link_ratios(spark):
    found = triangle.completed_triangles(_triangle(spark, PAID)).orderBy("A").collect()
    assert found[0].LINK_1 == pytest.approx(525 / 365)
    assert [r.RESERVE_AMT for r in found] == pytest.approx([103.014413, 50.217105, 21.903448, 7.7, 0.0], abs=1e-6)
    assert found[0].BASE_1 == 110.0 and found[0].BASE_6 is None and found[4].BASE_5 == 157.0


def test_error_of_the_reserve(spark):
    row = triangle.reserve_errors(_triangle(spark, PAID)).first()
    assert (row.RESERVE_AMT, row.RESERVE_SE) == pytest.approx((182.834967, 17.481656), abs=1e-5)
    scaled = triangle.reserve_errors(_triangle(spark, [[1000 * x for x in year] for year in PAID])).first()
    assert (scaled.RESERVE_AMT, scaled.RESERVE_SE) == pytest.approx((182834.967, 17481.656), abs=1e-2)


def test_missing_cells_leave_gaps(spark):
    paid = [*PAID[:4], (80.0, 115.0, 140.0, None, 157.0)]
    rows = triangle.completed_triangles(_triangle(spark, paid)).orderBy("A").collect()
    assert rows[0].LINK_3 == pytest.approx(1.1) and rows[0].LINK_4 is None and rows[0].RESERVE_AMT is None
    error = triangle.reserve_errors(_triangle(spark, paid)).first()
    assert error.RESERVE_AMT is None and error.RESERVE_SE is None


def test_medians_are_exact(spark):
    draw = random.Random(1)
    values = {g: [float(draw.randint(-50, 50) if g % 2 else draw.lognormvariate(5, 2)) for _ in range(n)] for g, n in enumerate((1, 2, 5, 1000, 6001, 9000))}
    rows = spark.createDataFrame([(g, x) for g, xs in values.items() for x in xs], "g int, x double")
    assert {r.g: r.MEDIAN_AMT for r in exact_medians(rows, "g", "x").collect()} == {g: median(xs) for g, xs in values.items()}


def test_outliers_are_found_without_sorting_rows_by_line(spark):
    rows = [("a line", i, "202412", f"p{i}", "01" if i % 9 else "02", 10.0 + i % 5) for i in range(900)] + [("a line", 900, "202412", "far", "01", 5000.0)]
    kind = "LINE_KIND string, RCV_SEQ long, CLS_YM string, POLICY_NO string, BOZ_CD string, ELP_PRM_AMT double"
    found = premium_outliers(spark.createDataFrame(rows, kind))
    assert [(r.RCV_SEQ, r.MEDIAN_AMT) for r in found.collect()] == [(900, 12.0)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:  # the same where tables are too large for Spark to choose a broadcast by itself
        assert "SortMergeJoin" not in premium_outliers(spark.createDataFrame(rows, kind))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_comparison_of_runs(spark, tmp_path):
    kind = "RCV_SEQ long, CLS_YM string, UPRM_AMT double"
    old = spark.createDataFrame([(1, "a", 1.0), (2, "a", None), (3, "a", 3.0), (4, None, 4.0)], kind)
    new = spark.createDataFrame([(4, "b", None), (2, "a", None), (3, "a", 3.5), (5, "c", 5.0)], kind)
    publish_run(old, f"{tmp_path}/old")
    publish_run(new.repartition(3), f"{tmp_path}/new")
    found = sorted(tuple(r) for r in compare_runs(spark, f"{tmp_path}/old", f"{tmp_path}/new", old).collect())
    assert found == [
        (1, "a", "REMOVED", None, 1.0, None), (3, "a", "CHANGED", "UPRM_AMT", 3.0, 3.5),
        (4, "b", "CHANGED", "CLS_YM,UPRM_AMT", 4.0, None), (5, "c", "ADDED", None, None, 5.0),
    ]
    swapped = {r.RCV_SEQ: r.CHANGE for r in compare_runs(spark, f"{tmp_path}/new", f"{tmp_path}/old", old).collect()}
    assert swapped == {1: "ADDED", 3: "CHANGED", 4: "CHANGED", 5: "REMOVED"}
    assert compare_runs(spark, f"{tmp_path}/old", f"{tmp_path}/old", old).isEmpty()
