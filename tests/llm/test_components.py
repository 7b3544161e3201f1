"""Connected components of chains, stars, rings and repeated links."""

from __future__ import annotations

from solvent.llm.components import connected_components


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(201, 202), (202, 203), (203, 201), (203, 201), (7, 7), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 120)} | {202: 201, 203: 201}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
