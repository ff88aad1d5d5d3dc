"""Learned scores: complete, within [0, 1], and useful on held-out folds."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysight.operators.learning import roc_auc
from paysight.plans import models
from paysight.sources.tables import open_tables


def test_loan_default_probabilities_cover_every_application(spark, sf001, scratch):
    t = open_tables(spark, sf001)
    scored = models.loan_default_model(t, model_path=scratch).cache()
    assert scored.count() == t.loans.count()
    bad = scored.filter(F.col("default_probability").isNull() | (F.col("default_probability") < 0)
                        | (F.col("default_probability") > 1)).count()
    assert bad == 0
    labels = t.loans.select("loan_id", F.when(F.col("loan_status") == "Defaulted", 1)
                            .when(F.col("loan_status") == "Repaid", 0).alias("label")).filter("label IS NOT NULL")
    assert roc_auc(scored.join(labels, "loan_id"), "default_probability") > 0.6


def test_fraud_confirmation_scores_on_held_out_folds(spark, sf001, scratch):
    t = open_tables(spark, sf001)
    scored = models.fraud_confirmation_model(t, model_path=scratch).cache()
    status = F.col("investigation_status")
    outcome = t.fraud_flags.groupBy("transaction_id").agg(
        F.max(F.when(status == "Confirmed_Fraud", 1).otherwise(0)).alias("c"),
        F.max(F.when(status == "Cleared", 1).otherwise(0)).alias("k"))
    labels = outcome.select("transaction_id", F.when(F.col("c") == 1, 1).when(F.col("k") == 1, 0).alias("label"))
    joined = scored.join(labels.filter("label IS NOT NULL"), "transaction_id")
    assert scored.filter(F.col("fraud_probability").isNull()).count() == 0
    assert roc_auc(joined, "fraud_probability") >= 0.65


def test_anomaly_scores_one_per_payment(spark, sf0001):
    t = open_tables(spark, sf0001)
    scores = models.transaction_anomaly_scores(t)
    assert scores.count() == t.transactions.select("transaction_id").distinct().count()
    assert scores.filter((F.col("anomaly_score") < 0) | (F.col("anomaly_score") > 1)).count() == 0
