"""Running the six core reports as one restartable batch.

The input tables are first copied into the run's folder, so all six reports
read the same rows even when the tables change during the run. Each report is
written aside and kept when the run stops, so a restart with the same folder
only computes what is missing. The reports appear under ``<out>/reports``
together, by one rename, after the last of them is written: a report that
fails on a zero divisor fails the run and leaves none marked complete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.plans.corridors import payment_corridors
from paysight.plans.engagement import engagement_metrics
from paysight.plans.fraud import impossible_travel, velocity_risk
from paysight.plans.lending import loan_default_risk
from paysight.plans.value import customer_lifetime_value
from paysight.rules import SNAPSHOT_DATE, RevenueRules
from paysight.session import run_folder
from paysight.sources.published import exists, latest, move_folder, publish
from paysight.sources.tables import Tables, open_tables, tables_by_name

REPORTS = ("velocity_risk", "impossible_travel", "customer_lifetime_value", "loan_default_risk",
           "engagement_metrics", "payment_corridors")


def build_report(name: str, t: Tables, as_of: dt.date) -> DataFrame:
    if name == "velocity_risk":
        return velocity_risk(t)
    if name == "impossible_travel":
        return impossible_travel(t)
    if name == "customer_lifetime_value":
        return customer_lifetime_value(t, RevenueRules(as_of=as_of))
    if name == "loan_default_risk":
        return loan_default_risk(t)
    if name == "engagement_metrics":
        return engagement_metrics(t)
    if name == "payment_corridors":
        return payment_corridors(t)
    raise KeyError(name)


def run_all_reports(spark: SparkSession, tables_path: str, out: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Write the six reports under ``out/reports`` and return ``(report, row_count)`` from the written data.

    ``out`` names the run: calling again with it finishes a stopped run, and
    returns the counts of a finished one.
    """
    done, staged = f"{out}/reports", f"{out}/staged"
    if not exists(spark, done):
        snapshot = (latest(spark, f"{out}/snapshot")
                    or publish(spark, f"{out}/snapshot", tables_by_name(open_tables(spark, tables_path))))
        tables = open_tables(spark, snapshot)
        for name in REPORTS:
            if not exists(spark, f"{staged}/{name}"):
                attempt = f"{out}/attempts/{name}-{uuid.uuid4().hex}"
                build_report(name, tables, as_of).write.parquet(attempt)
                move_folder(spark, attempt, f"{staged}/{name}")
        move_folder(spark, staged, done)
    counts = [spark.read.parquet(f"{done}/{name}").select(
        F.lit(name).alias("report"), F.count(F.lit(1)).cast("bigint").alias("row_count")) for name in REPORTS]
    return reduce(DataFrame.unionByName, counts)


def run_all_reports_once(spark: SparkSession, path: str) -> DataFrame:
    """Run the batch into a new folder under the session's work folder."""
    return run_all_reports(spark, path, run_folder(spark, "all_reports"))
