"""Reading the payment tables with their declared schemas.

``read_table`` never infers a schema: it reads with the declared one after
checking that the stored columns exist with the declared types, so a renamed
or retyped column fails the job instead of silently turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.sources.published import publish
from paysight.sources.schemas import RAW_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def check_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Fail when a declared column is missing from ``path`` or has another type.

    Only the file footers are read; the data itself is read later with the
    declared schema.
    """
    stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               validate: bool = True, optional: tuple[str, ...] = ()) -> DataFrame:
    """Read one declared table from ``base/name.fmt`` with its declared schema.

    Columns named in ``optional`` may be missing from the files; the result then lacks them.
    """
    schema = (TABLES.get(name) or RAW_TABLES[name])[0]
    path = table_path(base, name, fmt)
    if optional:
        stored = spark.read.format(fmt).load(path).columns
        schema = T.StructType([f for f in schema.fields if f.name in stored or f.name not in optional])
    if validate and fmt in ("parquet", "orc"):
        check_schema(spark, path, schema, fmt)
    return spark.read.format(fmt).schema(schema).load(path)


@dataclass(frozen=True)
class Tables:
    """The five declared payment tables, as raw DataFrames."""

    users: DataFrame
    wallets: DataFrame
    transactions: DataFrame
    fraud_flags: DataFrame
    loans: DataFrame


def open_tables(spark: SparkSession, base: str, fmt: str = "parquet") -> Tables:
    """Declare and scan the five payment tables stored under ``base``."""
    return Tables(
        users=read_table(spark, base, "users", fmt),
        wallets=read_table(spark, base, "wallets", fmt),
        transactions=read_table(spark, base, "wallet_transactions", fmt),
        fraud_flags=read_table(spark, base, "fraud_flags", fmt),
        loans=read_table(spark, base, "loan_applications", fmt),
    )


def tables_by_name(t: Tables) -> dict[str, DataFrame]:
    """The tables under their declared names."""
    return {"users": t.users, "wallets": t.wallets, "wallet_transactions": t.transactions,
            "fraud_flags": t.fraud_flags, "loan_applications": t.loans}


def load_tables(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Store the five tables under ``out`` without exact repeats; returns what was read and kept of each.

    Rows are repeats when all columns are equal, NULLs included. Partial
    aggregation merges them before the shuffle, so even a row repeated very
    many times stays cheap.
    """
    read = tables_by_name(t)
    kept = tables_by_name(open_tables(spark, publish(
        spark, out, {name: table.dropDuplicates() for name, table in read.items()})))
    parts = []
    for name, table in read.items():
        counts = kept[name].agg(F.count(F.lit(1)).cast("bigint").alias("rows_kept"),
                                F.count_distinct(F.col(TABLES[name][1])).cast("bigint").alias("distinct_keys"))
        parts.append(counts.select(F.lit(name).alias("table_name"),
                                   table.select(F.count(F.lit(1))).scalar().cast("bigint").alias("rows_read"),
                                   "rows_kept", "distinct_keys"))
    return reduce(DataFrame.unionByName, parts)
