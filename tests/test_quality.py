"""Every check catches a planted violation; the report and the gated run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fraudlake.operators import quality
from fraudlake.plans import pipeline
from fraudlake.plans.history import quality_history, quality_history_by_rebuild, store_history
from fraudlake.plans.layers import Layers
from fraudlake.sources.store import TableStore
from fraudlake.sources.tables import read_raw
from tests.rows import edge_raw, raw_frame, raw_row, ts

RUN_TS = "2024-02-01 00:00:00"


def _daily_row(spark, **over):
    base = Layers(edge_raw(spark), RUN_TS).daily.limit(1)
    for k, v in over.items():
        base = base.withColumn(k, F.lit(v).cast(base.schema[k].dataType))
    return base


def test_custom_warehouse_checks_catch_planted_rows(spark):
    assert quality.check_daily_fraud_rate(_daily_row(
        spark, total_transactions=10, fraud_transactions=1, fraud_rate=0.5)).count() == 1
    assert quality.check_daily_fraud_rate(_daily_row(
        spark, total_transactions=10, fraud_transactions=1, fraud_rate=0.105)).count() == 0
    assert quality.check_daily_fraud_rate(_daily_row(
        spark, total_transactions=0, fraud_transactions=1, fraud_rate=0.5)).count() == 0
    assert quality.check_fraud_rate_bound(_daily_row(spark, fraud_rate=1.2)).count() == 1
    assert quality.check_amount_signs(_daily_row(spark, min_amount=Decimal("-1"))).count() == 1
    users = Layers(edge_raw(spark), RUN_TS).users.limit(1).withColumn("fraud_rate", F.lit(0.9))
    assert quality.check_user_fraud_rate(users).count() == 1
    row = quality.check_daily_fraud_rate(_daily_row(
        spark, total_transactions=3, fraud_transactions=2, fraud_rate=0.0)).collect()[0]
    assert row["expected_rate"] == Decimal("0.6667")


def test_row_checks_on_staged_and_raw(spark):
    layers = Layers(edge_raw(spark), RUN_TS)
    assert quality.check_not_null(layers.staged).count() == 0
    bad = raw_frame(spark, [
        raw_row("z1", ts(9, 1), None, "u", "1.00", "GBP", "refund", "x", "m", False, "2.000", "UK"),
        raw_row("z2", ts(9, 2), "dup", "u", "-3.00", "USD", "debit", "x", "m", False, "0.5", "UK"),
        raw_row("z3", ts(9, 3), " dup", "u", "3.00", "USD", "debit", "x", "m", False, "-0.1", "UK"),
    ])
    staged = Layers(bad, RUN_TS).staged
    nulls = {(r["column_name"], r["transaction_id"]) for r in quality.check_not_null(staged).collect()}
    assert nulls == {("transaction_id", None)}
    values = {(r["column_name"], r["value"]) for r in quality.check_accepted_values(staged).collect()}
    assert values == {("currency", "GBP"), ("transaction_type", "refund")}
    ranges = {(r["column_name"], r["source_id"]) for r in quality.check_range(bad).collect()}
    assert ranges == {("risk_score", "z1"), ("amount", "z2"), ("risk_score", "z3")}
    assert [tuple(r) for r in quality.check_unique(bad).collect()] == [("dup", 2)]


def test_report_has_all_rules_and_counts_failures(spark):
    layers = Layers(edge_raw(spark), RUN_TS)
    report = quality.quality_report({n: layers.layer(n) for n in quality.LAYER_ORDER}).collect()
    assert len(report) == 56
    failing = {(r["layer"], r["column_name"], r["rule"]): r["failures"]
               for r in report if r["status"] == "fail"}
    # The edge rows hold a blank id, a blank user and a zero amount (flags
    # false, not NULL) and a lower-case currency that staging upper-cases.
    assert failing == {}


def test_gated_run_stops_at_failing_error_rule(spark, scratch_dir):
    rows = edge_raw(spark).collect()
    # The same source id twice breaks the raw table's uniqueness rule.
    raw = spark.createDataFrame(rows + [rows[0]], edge_raw(spark).schema)
    report, _ = pipeline.run_transform(spark, raw, TableStore(spark, scratch_dir), RUN_TS)
    got = report.collect()
    assert {r["layer"] for r in got} == {"raw", "staged"}
    failed = [(r["layer"], r["rule"], r["status"]) for r in got if r["status"] != "pass"]
    assert failed == [("raw", "unique", "fail")]


def test_gated_run_warns_on_staged_quality(spark, scratch_dir):
    extra = raw_frame(spark, [
        raw_row("q1", ts(9, 1), "tq", "u", "1.00", "GBP", "debit", "x", "m", False, "0.1", "UK")])
    raw = edge_raw(spark).unionByName(extra)
    report, _ = pipeline.run_transform(spark, raw, TableStore(spark, scratch_dir), RUN_TS)
    got = {(r["layer"], r["column_name"], r["rule"]): r for r in report.collect()}
    assert len(got) == 56
    assert got[("staged", "currency", "accepted_values")]["status"] == "warn"
    assert got[("staged", "currency", "accepted_values")]["severity"] == "warn"


def test_history_snapshot_equals_report_on_that_snapshot(spark, small_dir):
    raw = read_raw(spark, small_dir)
    hist = {(r["run_date"], r["layer"]): r for r in quality_history(
        spark, raw, "2026-03-10 00:00:00", "2026-03-12 00:00:00").collect()}
    assert len(hist) == 3 * 7
    day = dt.datetime(2026, 3, 11)
    snap = raw.filter(F.col("created_at") < F.lit(day))
    layers = Layers(snap, day.isoformat(sep=" "))
    report = quality.quality_report({n: layers.layer(n) for n in quality.LAYER_ORDER}).collect()
    for layer in quality.LAYER_ORDER:
        rows = [r for r in report if r["layer"] == layer]
        h = hist[(day.date(), layer)]
        assert h["rules"] == len(rows)
        assert h["passed"] == sum(1 for r in rows if r["status"] == "pass")


def test_additive_history_equals_rebuilding_every_snapshot(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        raw = read_raw(spark, folder)
        fast = quality_history(spark, raw, "2026-03-02 00:00:00", "2026-04-01 00:00:00")
        slow = quality_history_by_rebuild(spark, raw, "2026-03-02 00:00:00", "2026-04-01 00:00:00")
        assert sorted(fast.collect()) == sorted(slow.collect())


def test_additive_history_sees_planted_failures(spark):
    # Made-up rows: a duplicate source id arriving on the second day, and a
    # staged currency outside the accepted set arriving on the third.
    base = edge_raw(spark).withColumn("created_at", F.lit("2024-01-01 12:00:00").cast("timestamp_ntz"))
    dup = base.limit(1).withColumn("created_at", F.lit("2024-01-02 12:00:00").cast("timestamp_ntz"))
    odd = raw_frame(spark, [raw_row("x1", ts(8, 9), "tx9", "user9", "5.00", "GBP", "debit",
                                    "grocery", "m", False, "0.1", "UK",
                                    created=dt.datetime(2024, 1, 3, 12))])
    raw = base.unionByName(dup).unionByName(odd)
    fast = {(r["run_date"].day, r["layer"]): r["passed"] for r in quality_history(
        spark, raw, "2024-01-02 00:00:00", "2024-01-04 00:00:00").collect()}
    slow = {(r["run_date"].day, r["layer"]): r["passed"] for r in quality_history_by_rebuild(
        spark, raw, "2024-01-02 00:00:00", "2024-01-04 00:00:00").collect()}
    assert fast == slow
    assert fast[(2, "raw")] == 3 and fast[(3, "raw")] == 2
    assert fast[(3, "staged")] == 16 and fast[(4, "staged")] == 15


def test_history_keeps_earlier_dates_and_one_report_per_date(spark, scratch_dir):
    def report(day, passed):
        return spark.createDataFrame([(dt.date(2026, 3, day), layer, 5, passed) for layer in ("raw", "daily")], "run_date date, layer string, rules long, passed long")

    path = f"{scratch_dir}/history"
    store_history(report(1, 3), path)
    store_history(report(2, 4).union(report(3, 5)), path)
    stored = store_history(report(2, 1), path)
    assert stored.columns == ["run_date", "layer", "rules", "passed"]
    assert sorted((row.run_date.day, row.layer, row.passed) for row in stored.collect()) == [
        (1, "daily", 3), (1, "raw", 3), (2, "daily", 1), (2, "raw", 1), (3, "daily", 5), (3, "raw", 5)]
