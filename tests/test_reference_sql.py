"""Every report with reference SQL returns the same rows as that SQL.

Run on the smallest scale and on the table set with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from solvent import queries
from solvent.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

# Reports that write tables or run many batches: compared on one table set only.
SLOW = {
    "classify_exposure_job", "classify_motor_exposure_job", "classified_exposure_upsert",
    "exposure_stream_classify", "valuation_factor_job", "treaty_scenarios", "treaty_scenarios_motor",
    "stream_month_totals", "premium_valuation_job", "treaty_risk_job", "treaty_risk_motor_job", "quality_report",
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_on_odd_tables(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    assert_same_rows(getattr(queries, name)(spark, data_dir), data_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - SLOW))
def test_matches_reference_on_smallest_scale(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(getattr(queries, name)(spark, data_dir), data_dir, REFERENCE_SQL[name])
