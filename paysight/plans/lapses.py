"""Which paying users are likely to make no payment in the coming month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.learning import FeatureSpec, later_scores
from paysight.operators.payments import owned_payments
from paysight.session import run_folder
from paysight.sources.tables import Tables, open_tables

HORIZON_DAYS = 30
SPANS = (7, 14, 30, 60)
LAPSE_FEATURES = FeatureSpec(numeric=("log_days_since", "log_age", *(f"log_days_{n}" for n in SPANS), *(f"log_payments_{n}" for n in SPANS)))


def activity_before(days: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """Features and ``label`` of every user at every cut that a payment of theirs precedes.

    ``days`` has ``user_id``, ``date`` and ``payments``. The label is 1 if the user pays nothing in
    the 30 days from the cut on. Features count back from the cut, so all cuts are alike.
    """
    rows = days.select("*", F.explode(F.array(*map(F.lit, cuts))).alias("cut")).withColumn("_back", F.date_diff("cut", "date"))
    past = F.col("_back") > 0

    def within(n: int):
        return past & (F.col("_back") <= n)

    # Every span reaches back no further than the history before the first cut, or early cuts would look less active.
    found = rows.filter(F.col("_back") > -HORIZON_DAYS).groupBy("user_id", "cut").agg(
        F.min(F.when(past, F.col("_back"))).alias("_since"), F.max(F.when(within(SPANS[-1]), F.col("_back"))).alias("_age"),
        F.count_if(~past).alias("_later"),
        *(F.count_if(within(n)).alias(f"_days_{n}") for n in SPANS),
        *(F.coalesce(F.sum(F.when(within(n), F.col("payments"))), F.lit(0)).alias(f"_payments_{n}") for n in SPANS))
    return found.filter("_since is not null").select(
        "user_id", "cut", (F.col("_later") == 0).cast("int").alias("label"),
        F.log1p(F.least("_since", F.lit(SPANS[-1] + 1))).alias("log_days_since"), F.log1p(F.coalesce("_age", F.lit(SPANS[-1] + 1))).alias("log_age"),
        *(F.log1p(f"_{kind}_{n}").alias(f"log_{kind}_{n}") for kind in ("days", "payments") for n in SPANS))


def payment_lapse_model(t: Tables, model_path: str, cut: dt.date = dt.date(2024, 6, 1), past_cuts: int = 3) -> DataFrame:
    """The chance that each user who paid before ``cut`` makes no completed payment in the 30 days from it on.

    The model learns from the same question asked at ``past_cuts`` earlier dates, 30 days
    apart, whose answers were known by the cut. Payments from the cut on are never read.
    """
    pays = owned_payments(t.transactions.filter(F.col("transaction_date") < F.lit(cut).cast("timestamp_ntz")), t.wallets, t.users, "transaction_date")
    days = pays.groupBy("user_id", F.col("transaction_date").cast("date").alias("date")).agg(F.count(F.lit(1)).alias("payments"))
    cuts = [cut - dt.timedelta(days=HORIZON_DAYS * k) for k in range(1, past_cuts + 1)]
    return later_scores(activity_before(days, cuts), activity_before(days, [cut]), "user_id", LAPSE_FEATURES, "lapse_probability", model_path)


def run_payment_lapse_model(spark: SparkSession, path: str) -> DataFrame:
    return payment_lapse_model(open_tables(spark, path), run_folder(spark, "payment_lapse_model"))
