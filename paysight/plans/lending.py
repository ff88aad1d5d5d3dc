"""Lending reports: loan default risk, its back-test and the loan book."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.exact import round_div, scaled
from paysight.functions.timeops import month_start
from paysight.operators.credit import applicant_activity, loan_affordability, loan_scores
from paysight.operators.revenue import INTEREST_DIVISOR, interest_product
from paysight.rules import CreditRules
from paysight.sources.tables import Tables, open_tables

RISK_COLUMNS = ["loan_id", "username", "loan_amount", "credit_score", "dti_ratio_pct",
                "payment_to_income_pct", "employment_status", "transaction_count_last_90_days",
                "default_risk_score", "recommendation", "loan_status"]


def applications_of_known_users(t: Tables) -> DataFrame:
    return t.loans.join(t.users.select("user_id", "username"), "user_id", "inner")


def activity(t: Tables, rules: CreditRules = CreditRules()) -> DataFrame:
    apps = applications_of_known_users(t).select("loan_id", "user_id", "application_date")
    return applicant_activity(apps, t.wallets, t.transactions, rules.lookback_days,
                              bounded=rules.lookback == "bounded")


def scored_loans(t: Tables, rules: CreditRules = CreditRules()) -> DataFrame:
    """Every application of a known user with its ratios, activity, points and recommendation."""
    apps = applications_of_known_users(t)
    counts = activity(t, rules).select("loan_id", "transaction_count_last_90_days")
    metrics = loan_affordability(apps, rules.on_zero).join(counts, "loan_id", "inner")
    return loan_scores(metrics, rules)


def loan_default_risk(t: Tables, rules: CreditRules = CreditRules()) -> DataFrame:
    """Default risk score and recommendation of every application, by score descending."""
    return scored_loans(t, rules).select(*RISK_COLUMNS).orderBy(
        F.col("default_risk_score").desc_nulls_first())


def loan_default_risk_bounded_lookback(t: Tables, rules: CreditRules = CreditRules()) -> DataFrame:
    """Loan default risk counting only transactions in the 90 days before the application."""
    return loan_default_risk(t, replace(rules, lookback="bounded"))


def loan_risk_backtest(risk: DataFrame) -> DataFrame:
    """Default rate among closed loans (Repaid or Defaulted) per recommendation."""
    closed = F.col("loan_status").isin("Repaid", "Defaulted")
    agg = risk.groupBy("recommendation").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"),
        F.count(F.when(closed, 1)).cast("bigint").alias("closed"),
        F.count(F.when(F.col("loan_status") == "Defaulted", 1)).cast("bigint").alias("defaulted"),
        F.sum("default_risk_score").alias("_score_sum"),
    )
    return agg.select(
        "recommendation", "applications", "closed", "defaulted",
        round_div(F.col("defaulted") * F.lit(100), F.col("closed"), 2, null_on_zero=True)
        .cast("decimal(8,2)").alias("default_rate_pct"),
        round_div(F.col("_score_sum"), F.col("applications"), 2).cast("decimal(8,2)").alias("avg_score"))


def loan_portfolio_summary(loans: DataFrame) -> DataFrame:
    """Applications, principal, booked interest, mean rate and mean credit score per month and status."""
    complete = interest_product(loans)
    agg = loans.groupBy(month_start(F.col("application_date")).alias("application_month"), "loan_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"),
        F.sum("loan_amount").cast("decimal(25,2)").alias("total_principal"),
        F.sum(complete).alias("_interest_num"),
        F.sum("interest_rate").alias("_rate_sum"), F.count("interest_rate").alias("_rate_n"),
        F.sum("credit_score").alias("_cs_sum"), F.count("credit_score").alias("_cs_n"),
    )
    return agg.select(
        "application_month", "loan_status", "applications", "total_principal",
        round_div(scaled(F.col("_interest_num"), 4), F.lit(INTEREST_DIVISOR * 10 ** 4), 2)
        .alias("booked_interest"),
        round_div(scaled(F.col("_rate_sum"), 2), F.col("_rate_n") * F.lit(100), 2, null_on_zero=True)
        .cast("decimal(8,2)").alias("avg_interest_rate"),
        round_div(F.col("_cs_sum"), F.col("_cs_n"), 2, null_on_zero=True)
        .cast("decimal(8,2)").alias("avg_credit_score"))


def run_loan_default_risk(spark: SparkSession, path: str) -> DataFrame:
    return loan_default_risk(open_tables(spark, path))


def run_loan_default_risk_bounded_lookback(spark: SparkSession, path: str) -> DataFrame:
    return loan_default_risk_bounded_lookback(open_tables(spark, path))


def run_loan_affordability(spark: SparkSession, path: str) -> DataFrame:
    return loan_affordability(open_tables(spark, path).loans, "null").select(
        "loan_id", "dti_ratio_pct", "monthly_payment", "payment_to_income_pct")


def run_applicant_activity(spark: SparkSession, path: str) -> DataFrame:
    return activity(open_tables(spark, path)).select("loan_id", "user_id", "transaction_count_last_90_days")


def run_loan_risk_backtest(spark: SparkSession, path: str) -> DataFrame:
    return loan_risk_backtest(loan_default_risk(open_tables(spark, path)))


def run_loan_portfolio_summary(spark: SparkSession, path: str) -> DataFrame:
    return loan_portfolio_summary(open_tables(spark, path).loans)
