"""Payments in US dollars, at the exchange rate in force when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.operators.running import with_running


def valid_quotes(rates: DataFrame) -> DataFrame:
    """Quotes with a currency, a time and a rate above zero; others leave the one before them in force."""
    return rates.filter("currency is not null and quoted_at is not null and usd_rate > 0")


def with_dollars(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_id``, ``usd_rate`` and ``amount_usd`` to payments; each stays one row.

    ``payments`` has ``transaction_id``, ``transaction_date``, ``currency`` and
    ``amount``, and any further columns. The quote is the last valid one of the same currency at or
    before the payment; of quotes with equal times, the one with the largest id.
    Without one the three columns are NULL.

    Payments and quotes are put in one time order, in which every payment takes
    the last quote before it. The few currencies are very busy keys, so the
    order is cut into time slots that hand their last quote on.
    """
    quotes = valid_quotes(rates).select(
        "currency", F.col("quoted_at").alias("transaction_date"), F.lit(0).alias("_kind"), F.col("rate_id").alias("_id"),
        F.struct("rate_id", "usd_rate").alias("_quote"))
    line = payments.withColumns({"_kind": F.lit(1), "_id": F.col("transaction_id")}).unionByName(
        quotes, allowMissingColumns=True)
    found = with_running(line, "currency", "transaction_date", ["_kind", "_id"], latest={"_now": F.col("_quote")})
    quote = F.when(F.col("transaction_date").isNotNull() & F.col("currency").isNotNull(), F.col("_now"))
    return found.filter("_kind = 1").select(
        *payments.columns, quote["rate_id"].alias("rate_id"), quote["usd_rate"].alias("usd_rate"),
        F.round(F.col("amount") * quote["usd_rate"], 2).cast("decimal(38,2)").alias("amount_usd"))
