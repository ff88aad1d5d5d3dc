"""Learned risk scores: loan default probability, fraud confirmation probability,
and unsupervised payment anomaly scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.credit import applicant_activity, loan_affordability
from paysight.operators.learning import FeatureSpec, out_of_fold_scores
from paysight.operators.payments import one_per_transaction, owned_payments
from paysight.operators.travel import location_hops
from paysight.operators.velocity import velocity_features
from paysight.rules import CreditRules
from paysight.session import run_folder
from paysight.sources.tables import Tables, open_tables

LOAN_FEATURES = FeatureSpec(
    numeric=("log_loan_amount", "interest_rate", "loan_term_months", "credit_score", "log_monthly_income",
             "log_dti", "log_pti", "log_monthly_payment", "transaction_count_last_90_days"),
    categories=(("employment_status", ("Employed", "Self-Employed", "Unemployed", "Student", "Retired")),),
)

FLAG_TYPES = ("Velocity", "Amount_Anomaly", "Geographic", "Device_Change")
FRAUD_FEATURES = FeatureSpec(
    numeric=("flags", "max_risk_score", "avg_risk_score", *[f"flag_{t}" for t in FLAG_TYPES], "log_amount",
             "hour", "transactions_last_hour", "amount_last_hour", "size_ratio", "gap_hours", "country_changed"),
    categories=(("transaction_type", ("P2P", "Merchant", "Bill_Payment", "Withdrawal", "Deposit")),
                ("device_type", ("Mobile", "Web", "API")),
                ("transaction_status", ("Completed", "Failed", "Pending", "Reversed"))),
)


def loan_default_model(t: Tables, model_path: str | None = None, folds: int = 5) -> DataFrame:
    """Probability of default for every application (Defaulted = 1, Repaid = 0 are the labels).

    Features: the application's own columns, its affordability ratios and
    its bounded-lookback applicant activity; never its status or approval date.
    """
    loans = loan_affordability(t.loans, on_zero="null")
    apps = t.loans.select("loan_id", "user_id", "application_date")
    counts = applicant_activity(apps, t.wallets, t.transactions, CreditRules().lookback_days, bounded=True)
    logs = {"log_loan_amount": "loan_amount", "log_monthly_income": "monthly_income", "log_dti": "dti_ratio_pct",
            "log_pti": "payment_to_income_pct", "log_monthly_payment": "monthly_payment"}
    loans = loans.withColumns({k: F.log1p(F.greatest(F.col(v).cast("double"), F.lit(0.0))) for k, v in logs.items()})
    rows = loans.join(counts.select("loan_id", "transaction_count_last_90_days"), "loan_id", "left").select(
        "loan_id", *[c for c in LOAN_FEATURES.numeric], "employment_status",
        F.when(F.col("loan_status") == "Defaulted", 1).when(F.col("loan_status") == "Repaid", 0).alias("label"))
    scored = out_of_fold_scores(rows, "loan_id", LOAN_FEATURES, "default_probability", folds,
                                model_path=model_path)
    return t.loans.select("loan_id").join(scored, "loan_id", "left").select(
        "loan_id", F.coalesce("default_probability", F.lit(0.0)).cast("double").alias("default_probability"))


def fraud_confirmation_model(t: Tables, model_path: str | None = None, folds: int = 5) -> DataFrame:
    """Probability that a flagged payment is confirmed fraud, for every flagged payment.

    Labels: 1 if some flag of the payment is Confirmed_Fraud, 0 if one is
    Cleared and none confirmed. Features: the flags' types and scores, the
    payment's own columns, its velocity features and its location hop;
    never the investigation status.
    """
    status = F.col("investigation_status")
    flags = t.fraud_flags.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("flags"), F.max("risk_score").alias("max_risk_score"),
        F.avg("risk_score").alias("avg_risk_score"),
        *[F.count(F.when(F.col("flag_type") == ft, 1)).alias(f"flag_{ft}") for ft in FLAG_TYPES],
        F.max(F.when(status == "Confirmed_Fraud", 1).otherwise(0)).alias("_conf"),
        F.max(F.when(status == "Cleared", 1).otherwise(0)).alias("_clear"))
    pays = one_per_transaction(t.transactions)
    owned = owned_payments(t.transactions, t.wallets, t.users, "amount", "transaction_date", "country_code")
    feats = velocity_features(owned).select(
        "transaction_id", "transactions_last_hour", "amount_last_hour",
        F.try_divide(F.col("amount") * F.col("wallet_amount_count"), F.col("wallet_amount_sum")).alias("size_ratio"))
    hops = location_hops(owned).select(
        "transaction_id", (F.col("gap_microseconds") / F.lit(3.6e9)).alias("gap_hours"),
        (F.col("previous_country") != F.col("country_code")).cast("int").alias("country_changed"))
    rows = (flags.join(pays, "transaction_id", "inner")
            .join(feats, "transaction_id", "left").join(hops, "transaction_id", "left")
            .withColumn("hour", F.hour("transaction_date"))
            .withColumn("log_amount", F.log1p(F.abs(F.col("amount").cast("double"))))
            .withColumn("label", F.when(F.col("_conf") == 1, 1).when(F.col("_clear") == 1, 0)))
    return out_of_fold_scores(rows, "transaction_id", FRAUD_FEATURES, "fraud_probability", folds,
                              model_path=model_path)


def transaction_anomaly_scores(t: Tables) -> DataFrame:
    """Unsupervised anomaly of every payment against its wallet's and user's usual behaviour.

    * ``amount_z``: distance of log(1 + |amount|) from the sender wallet's mean
      in standard deviations;
    * ``device_rarity``, ``country_rarity``, ``hour_rarity``: 1 minus the
      share of the user's payments made from that device type, that country
      and that hour of day;
    * ``anomaly_score``: the mean of ``min(amount_z / 4, 1)`` and the three rarities.

    All statistics are grouped aggregates (merged map-side) joined back on
    their keys, so a busy wallet or user costs no more than any other.
    """
    pays = one_per_transaction(t.transactions.select(
        "transaction_id", "sender_wallet_id", "amount", "transaction_date", "device_type", "country_code"))
    owners = t.wallets.select(F.col("wallet_id").alias("sender_wallet_id"), "user_id")
    rows = pays.join(owners, "sender_wallet_id", "left").withColumns({
        "_x": F.log1p(F.abs(F.col("amount").cast("double"))), "_hour": F.hour("transaction_date")})
    wallet = rows.groupBy("sender_wallet_id").agg(F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd"))

    def share(col: str, name: str) -> DataFrame:
        per = rows.groupBy("user_id", col).agg(F.count(F.lit(1)).alias("_n"))
        total = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_t"))
        return per.join(total, "user_id").select("user_id", col, (F.lit(1.0) - F.col("_n") / F.col("_t")).alias(name))

    scored = (rows.join(wallet, "sender_wallet_id", "left")
              .join(share("device_type", "device_rarity"), ["user_id", "device_type"], "left")
              .join(share("country_code", "country_rarity"), ["user_id", "country_code"], "left")
              .join(share("_hour", "hour_rarity"), ["user_id", "_hour"], "left"))
    z = F.when(F.col("_sd") > 0, F.abs(F.col("_x") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    scored = scored.select(
        "transaction_id", F.coalesce(z, F.lit(0.0)).alias("amount_z"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("device_rarity", "country_rarity", "hour_rarity")])
    score = (F.least(F.col("amount_z") / 4, F.lit(1.0)) + F.col("device_rarity") + F.col("country_rarity")
             + F.col("hour_rarity")) / 4
    return scored.withColumn("anomaly_score", score)


def run_loan_default_model(spark: SparkSession, path: str) -> DataFrame:
    return loan_default_model(open_tables(spark, path), run_folder(spark, "loan_default_model"))


def run_fraud_confirmation_model(spark: SparkSession, path: str) -> DataFrame:
    return fraud_confirmation_model(open_tables(spark, path), run_folder(spark, "fraud_confirmation_model"))


def run_transaction_anomaly_scores(spark: SparkSession, path: str) -> DataFrame:
    return transaction_anomaly_scores(open_tables(spark, path))

