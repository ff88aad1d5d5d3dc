"""Reports against their reference SQL, over the same tables at sf0.01."""

from __future__ import annotations

import pytest

from paysight.plans import  reference_sql
from tests.sqlcheck import assert_same_rows


MONITORING = ["payment_success_rates", "kyc_compliance_summary", "fraud_flag_outcomes",
              "merchant_category_volume", "top_sender_wallets", "unverified_user_activity",
              "engagement_by_country", "retention_cohorts", "device_change_alerts"]


@pytest.mark.parametrize("name", MONITORING)
def test_monitoring_matches_reference_sql(spark, sf001, name):
    from paysight.plans import monitoring
    df = getattr(monitoring, f"run_{name}")(spark, sf001)
    assert_same_rows(df, sf001, reference_sql(name))
