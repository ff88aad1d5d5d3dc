"""Declared schemas of the payment tables.

Every table is read with one of these schemas and never inferred. Keys are
widened to 64 bits, money is exact ``decimal(15,2)`` and payment times are
zoneless microsecond timestamps (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
SCORE = T.DecimalType(5, 2)

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("kyc_status", T.StringType()),
    T.StructField("account_tier", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

WALLETS = T.StructType([
    T.StructField("wallet_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("wallet_type", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("created_date", T.DateType()),
    T.StructField("last_transaction_date", T.DateType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("sender_wallet_id", T.LongType()),
    T.StructField("receiver_wallet_id", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("transaction_status", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

FRAUD_FLAGS = T.StructType([
    T.StructField("flag_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("flag_type", T.StringType()),
    T.StructField("risk_score", SCORE),
    T.StructField("flagged_date", T.TimestampNTZType()),
    T.StructField("investigation_status", T.StringType()),
])

LOANS = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("loan_amount", MONEY),
    T.StructField("interest_rate", SCORE),
    T.StructField("loan_term_months", T.IntegerType()),
    T.StructField("application_date", T.DateType()),
    T.StructField("approval_date", T.DateType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("monthly_income", MONEY),
    T.StructField("employment_status", T.StringType()),
])

# Raw sign-up and profile-update forms: every profile field arrives as text.
USER_INTAKE = T.StructType([
    T.StructField("intake_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("registration_date", T.StringType()),
    T.StructField("kyc_status", T.StringType()),
    T.StructField("account_tier", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("is_active", T.StringType()),
])

# US dollars for one unit of a currency, from the time of the quote on.
EXCHANGE_RATES = T.StructType([
    T.StructField("rate_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("quoted_at", T.TimestampNTZType()),
    T.StructField("usd_rate", T.DecimalType(18, 8)),
])

# Table name -> (schema, primary key column).
TABLES = {
    "users": (USERS, "user_id"),
    "wallets": (WALLETS, "wallet_id"),
    "wallet_transactions": (TRANSACTIONS, "transaction_id"),
    "fraud_flags": (FRAUD_FLAGS, "flag_id"),
    "loan_applications": (LOANS, "loan_id"),
}

RAW_TABLES = {
    "user_intake": (USER_INTAKE, "intake_id"),
    "exchange_rates": (EXCHANGE_RATES, "rate_id"),
}

# Declared maximum lengths of the text columns (the VARCHAR(n) limits).
VARCHAR_LIMITS = {
    "users": {"username": 100, "email": 150, "phone_number": 20, "country": 50,
              "kyc_status": 20, "account_tier": 20},
    "wallets": {"wallet_type": 20, "currency": 10},
    "wallet_transactions": {"transaction_type": 30, "currency": 10, "transaction_status": 20,
                            "merchant_category": 50, "device_type": 20, "ip_address": 50,
                            "country_code": 5},
    "fraud_flags": {"flag_type": 50, "investigation_status": 20},
    "loan_applications": {"loan_status": 20, "employment_status": 30},
}
