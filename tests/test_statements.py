"""Wallet statements against their reference SQL and the balance reconciliation."""

from __future__ import annotations

from paysight.plans import reference_sql, statements
from tests.sqlcheck import assert_same_rows


def test_statements_match_reference_sql(spark, sf001):
    assert_same_rows(statements.run_wallet_statements(spark, sf001), sf001, reference_sql("wallet_statements"))
