"""Jobs that store tables: results appear whole, reruns replace them, stopped runs leave no trace."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from paysight.functions.ranking import SortKey, with_row_number
from paysight.plans import  schedule
from paysight.sources.published import latest, publish
from paysight.sources.tables import SchemaMismatch, load_tables, open_tables, read_table


def test_a_stopped_write_leaves_the_last_version(spark, scratch):
    publish(spark, scratch, {"numbers": spark.range(3)})
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, scratch, {"numbers": spark.range(5), "more": broken})
    assert spark.read.parquet(f"{latest(spark, scratch)}/numbers.parquet").count() == 3
    publish(spark, scratch, {"numbers": spark.range(5)})
    assert spark.read.parquet(f"{latest(spark, scratch)}/numbers.parquet").count() == 5


def test_loaded_tables_have_no_repeats(spark, sf0001, scratch):
    t = open_tables(spark, sf0001)
    counts = {r.table_name: r for r in load_tables(spark, t, scratch).collect()}
    stored = open_tables(spark, latest(spark, scratch))
    assert stored.transactions.count() == counts["wallet_transactions"].rows_kept == t.transactions.distinct().count()
    assert counts["wallet_transactions"].rows_read == t.transactions.count()


def test_zoned_times_are_another_type(spark, sf0001, scratch):
    flags_ = read_table(spark, sf0001, "fraud_flags")
    flags_.withColumn("flagged_date", F.col("flagged_date").cast("timestamp")).write.parquet(f"{scratch}/fraud_flags.parquet")
    with pytest.raises(SchemaMismatch, match="flagged_date"):
        read_table(spark, scratch, "fraud_flags")


def test_reports_appear_together_and_a_restart_goes_on(spark, sf0001, scratch, monkeypatch):
    build, built = schedule.build_report, []

    def failing(name, t, as_of):
        built.append(name)
        if name == "payment_corridors" and len(built) == len(schedule.REPORTS):
            raise ZeroDivisionError("made up for the test")
        return build(name, t, as_of)

    monkeypatch.setattr(schedule, "build_report", failing)
    with pytest.raises(ZeroDivisionError):
        schedule.run_all_reports(spark, sf0001, scratch)
    assert not os.path.exists(f"{scratch}/reports")
    counts = schedule.run_all_reports(spark, "no longer there", scratch)
    assert built[len(schedule.REPORTS):] == ["payment_corridors"]
    assert [r.report for r in counts.collect()] == list(schedule.REPORTS)


def test_row_numbers_do_not_depend_on_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = with_row_number(spark.range(1_000_000).select(F.xxhash64("id").alias("k")), [SortKey("k")], "n")
        assert rows.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first() == (1_000_000, 1, 1_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_row_numbers_read_their_rows_once(spark, scratch):
    def marked(batches):
        for batch in batches:
            open(f"{scratch}/{uuid.uuid4().hex}", "w").close()
            yield batch

    rows = with_row_number(spark.range(0, 90, 1, 1).mapInArrow(marked, "id long"), [SortKey("id", descending=True)], "n")
    assert {tuple(r) for r in rows.collect()} == {(k, 90 - k) for k in range(90)}
    assert len(os.listdir(scratch)) == 1
