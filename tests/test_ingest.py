"""Loading, integrity, conformance and layout jobs."""

from __future__ import annotations

import pytest

from paysight.operators import integrity
from paysight.sources.schemas import TRANSACTIONS


def test_rows_that_differ_only_in_the_place_of_a_null_are_not_identical(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, None, "x"), (2, "x", None), (2, "x", None), (3, None, None), (None, "y", "y")],
                                 "id long, a string, b string")
    found = {r.key_value: (r.problem, r.occurrences, r.identical) for r in integrity.primary_key_violations(rows, "t", "id").collect()}
    assert found == {1: ("duplicate", 2, False), 2: ("duplicate", 2, True), None: ("null", 1, None)}
