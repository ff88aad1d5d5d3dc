"""Predicted lapses against the month that followed, which the model hasn't seen."""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from paysight.operators.learning import roc_auc
from paysight.plans import lapses
from paysight.plans.fraud import run_completed_payments
from paysight.sources.tables import open_tables
from tests.conftest import data_root


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_lapses_of_the_next_month(spark, scratch, size):
    path = os.path.join(data_root(), size)
    t = open_tables(spark, path)
    scored = lapses.payment_lapse_model(t, f"{scratch}/model")
    pays = run_completed_payments(spark, path)
    later = pays.filter("transaction_date >= '2024-06-01' and transaction_date < '2024-07-01'").select("user_id").distinct()
    users = pays.filter("transaction_date < '2024-06-01'").select("user_id").distinct()
    truth = users.join(later.withColumn("paid", F.lit(1)), "user_id", "left").select("user_id", F.col("paid").isNull().cast("int").alias("label"))
    both = scored.join(truth, "user_id").cache()
    assert scored.count() == users.count() == both.count()
    assert both.filter("lapse_probability between 0 and 1").count() == both.count()
    mean, share = both.agg(F.avg("lapse_probability"), F.avg("label")).first()
    auc = roc_auc(both, "lapse_probability")
    assert auc >= 0.78 and abs(mean - share) <= 0.05


def test_payments_from_the_cut_on_change_nothing(spark, sf0001, scratch):
    t = open_tables(spark, sf0001)
    before = dataclasses.replace(t, transactions=t.transactions.filter("transaction_date < '2024-06-01'"))
    whole, cut = ({r.user_id: r.lapse_probability for r in lapses.payment_lapse_model(x, f"{scratch}/{k}").collect()}
                  for k, x in enumerate((t, before)))
    assert whole.keys() == cut.keys() and all(abs(whole[u] - cut[u]) < 1e-6 for u in whole)
