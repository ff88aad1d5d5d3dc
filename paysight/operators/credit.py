"""Loan affordability, applicant activity and the loan risk score.

Ratios are carried as exact integer numerators and denominators (amounts in
cents, rates in hundredths of a percent), so thresholds are compared without
forming a quotient and each shown percentage is rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.bands import label_at_least, ladder, points_below
from paysight.functions.exact import WIDE_INT, ratio_exceeds, round_div, scaled
from paysight.operators.payments import one_per_transaction
from paysight.rules import CreditRules


def _parts():
    principal = scaled(F.col("loan_amount"), 2)       # cents
    rate = scaled(F.col("interest_rate"), 2)          # hundredths of a percent
    months = F.col("loan_term_months").cast(WIDE_INT)
    income = scaled(F.col("monthly_income"), 2)       # cents
    # monthly payment = P (1 + r m / 1200) / m = principal (120000 + rate m) / (12e6 m) currency units
    repay = principal * (F.lit(120000) + rate * months)
    return principal, months, income, repay


def loan_affordability(loans: DataFrame, on_zero: str = "null") -> DataFrame:
    """Add debt-to-income, monthly payment and payment-to-income (percentages, rounded once).

    ``pti_numerator / pti_denominator`` is the exact payment-to-income ratio.
    With ``on_zero="null"`` a zero income or term gives NULL; with "fail" it
    fails the job, as a division by zero does.
    """
    principal, months, income, repay = _parts()
    null_on_zero = on_zero == "null"
    return loans.select(
        "*",
        round_div(principal * F.lit(100), income * months, 2, null_on_zero).alias("dti_ratio_pct"),
        round_div(repay, F.lit(12_000_000) * months, 2, null_on_zero).alias("monthly_payment"),
        round_div(repay * F.lit(100), F.lit(120000) * months * income, 2, null_on_zero)
        .alias("payment_to_income_pct"),
        repay.alias("pti_numerator"),
        (F.lit(120000) * months * income).cast(WIDE_INT).alias("pti_denominator"),
    )


def applicant_activity(applications: DataFrame, wallets: DataFrame, tx: DataFrame,
                       lookback_days: int = 90, bounded: bool = False) -> DataFrame:
    """Transactions (any status) each applicant sent from ``lookback_days`` before the application.

    ``applications`` has ``loan_id, user_id, application_date``. With
    ``bounded`` only transactions before the application date count;
    otherwise there is no upper bound. NULL times never count; applicants
    without wallets or transactions get 0.

    Transactions are first counted per (user, day); each application then
    becomes a probe row in its user's day sequence, and running sums give the
    count before the cutoff. No application is paired with every day of its
    user, and one busy user is one short sequence of days.
    """
    sent = one_per_transaction(
        tx.select("transaction_id", "sender_wallet_id", "transaction_date")
        .filter(F.col("sender_wallet_id").isNotNull() & F.col("transaction_date").isNotNull()))
    owners = (wallets.select(F.col("wallet_id").alias("sender_wallet_id"), "user_id")
              .filter(F.col("user_id").isNotNull()))
    per_day = (sent.join(owners, "sender_wallet_id", "inner")
               .groupBy("user_id", F.col("transaction_date").cast("date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    dated = applications.filter(F.col("application_date").isNotNull())
    probes = dated.select("user_id", F.date_sub("application_date", lookback_days).alias("day"),
                          "loan_id", F.lit("from").alias("probe"))
    if bounded:
        probes = probes.unionByName(dated.select("user_id", F.col("application_date").alias("day"),
                                                 "loan_id", F.lit("to").alias("probe")))
    seq = (per_day.select("user_id", "day", "n", F.lit(None).cast("bigint").alias("loan_id"),
                          F.lit(None).cast("string").alias("probe"))
           .unionByName(probes.select("user_id", "day", F.lit(0).cast("bigint").alias("n"),
                                      "loan_id", "probe")))
    # Probes sort before the real rows of their day, so the running sum stops
    # just before midnight of the probe's day.
    order = Window.partitionBy("user_id").orderBy("day", F.col("probe").isNull())
    seq = seq.select("*",
                     F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_before"),
                     F.sum("n").over(order.rowsBetween(Window.unboundedPreceding,
                                                       Window.unboundedFollowing)).alias("_all"))
    hits = seq.filter(F.col("probe").isNotNull())
    if bounded:
        counts = hits.groupBy("loan_id").agg(
            (F.sum(F.when(F.col("probe") == "to", F.col("_before")))
             - F.sum(F.when(F.col("probe") == "from", F.col("_before")))).alias("_count"))
    else:
        counts = hits.select("loan_id", (F.col("_all") - F.col("_before")).alias("_count"))
    out = applications.join(counts, "loan_id", "left")
    return out.select(*applications.columns,
                      F.coalesce(F.col("_count"), F.lit(0)).cast("bigint")
                      .alias("transaction_count_last_90_days"))


def loan_scores(metrics: DataFrame, rules: CreditRules = CreditRules()) -> DataFrame:
    """Add the four factor points, ``default_risk_score`` and ``recommendation``.

    Needs ``credit_score, employment_status, transaction_count_last_90_days``
    and the exact ``pti_numerator / pti_denominator``. First band wins; a
    NULL input scores 0.
    """
    credit = points_below(F.col("credit_score"), rules.credit_bands)
    pti = ladder([(ratio_exceeds(F.col("pti_numerator"), F.col("pti_denominator"), k), p)
                  for k, p in rules.pti_bands]).cast("int")
    employment = ladder([(F.col("employment_status") == F.lit(s), p)
                         for s, p in rules.employment_points]).cast("int")
    activity = ladder([(F.col("transaction_count_last_90_days") < F.lit(rules.low_activity_below),
                        rules.low_activity_points)]).cast("int")
    scored = metrics.select("*", credit.alias("credit_points"), pti.alias("pti_points"),
                            employment.alias("employment_points"), activity.alias("activity_points"))
    total = (F.col("credit_points") + F.col("pti_points") + F.col("employment_points")
             + F.col("activity_points")).cast("int")
    scored = scored.withColumn("default_risk_score", total)
    return scored.withColumn("recommendation",
                             label_at_least(F.col("default_risk_score"), rules.recommendations,
                                            rules.default_recommendation))
