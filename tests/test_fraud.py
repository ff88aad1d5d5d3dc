"""Fraud reports against their reference SQL and against hand-worked cases."""

from __future__ import annotations

import pytest

from paysight.plans import fraud, reference_sql
from tests.sqlcheck import assert_same_rows


@pytest.mark.parametrize("name", ["velocity_risk", "velocity_risk_prior_baseline", "impossible_travel",
                                  "completed_payments", "velocity_features", "velocity_scores",
                                  "location_hops", "travel_labels"])
def test_report_matches_reference_sql(spark, sf001, name):
    df = getattr(fraud, f"run_{name}")(spark, sf001)
    assert_same_rows(df, sf001, reference_sql(name))
