"""Revenue streams per user: payment fees, loan interest and subscriptions.

Each stage keeps its exact numerator so that the lifetime value can add the
streams unrounded and round only once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions.bands import ladder
from paysight.functions.exact import round_div, scaled
from paysight.functions.timeops import calendar_months, month_component

INTEREST_DIVISOR = 1200  # rate in percent per year, term in months


def as_of_column(as_of: dt.date | None) -> Column:
    return F.lit(as_of) if as_of is not None else F.current_date()


def fee_revenue(payments: DataFrame, rate: Decimal = Decimal("0.015")) -> DataFrame:
    """Per paying user: payments, exact volume, fee at ``rate`` (unrounded) and last payment time."""
    agg = payments.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_transactions"),
        F.sum("amount").cast("decimal(25,2)").alias("total_transaction_volume"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    fee = (F.col("total_transaction_volume") * F.lit(rate)).cast("decimal(28,5)")
    return agg.select("user_id", "total_transactions", "total_transaction_volume",
                      fee.alias("transaction_fee_revenue"), "last_transaction_date")


def interest_product(loans: DataFrame) -> Column:
    """``loan_amount * interest_rate * loan_term_months`` (NULL if any is NULL), exact."""
    return F.col("loan_amount") * F.col("interest_rate") * F.col("loan_term_months").cast("decimal(10,0)")


def loan_interest_revenue(loans: DataFrame, statuses=("Disbursed", "Repaid")) -> DataFrame:
    """Per borrower: count, principal and simple interest of loans in ``statuses``.

    Interest is booked for the whole term: the sum of principal x rate x
    months / 1200, divided once and rounded half away from zero. The exact
    sum ``interest_numerator`` (principal x rate x months) is kept.
    """
    booked = loans.filter(F.col("loan_status").isin(list(statuses)))
    agg = booked.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_loans"),
        F.sum("loan_amount").cast("decimal(25,2)").alias("total_loan_amount"),
        F.sum(interest_product(booked)).alias("interest_numerator"),
    )
    interest = round_div(scaled(F.col("interest_numerator"), 4), F.lit(INTEREST_DIVISOR * 10 ** 4), 2)
    return agg.withColumn("total_interest_revenue", interest)


def months_active(registration: Column, as_of: Column, tenure: str = "component") -> Column:
    """Months of account age: the month field of the age (0-11), or whole months."""
    if tenure == "total":
        return calendar_months(registration, as_of).cast("int")
    return month_component(registration, as_of).cast("int")


def tier_price(tier: Column, prices) -> Column:
    return ladder([(tier == F.lit(name), price) for name, price in prices], 0)


def subscription_revenue(users: DataFrame, as_of: dt.date | None = None,
                         prices=(("Premium", 10), ("Business", 25)),
                         tenure: str = "component") -> DataFrame:
    """Users on paid tiers: tier price times ``months_active``."""
    paid = users.filter(F.col("account_tier").isin([name for name, _ in prices]))
    months = months_active(F.col("registration_date"), as_of_column(as_of), tenure)
    out = paid.select("user_id", "account_tier", months.alias("months_active"))
    revenue = (F.col("months_active") * tier_price(F.col("account_tier"), prices)).cast("decimal(12,2)")
    return out.withColumn("subscription_revenue", revenue)
