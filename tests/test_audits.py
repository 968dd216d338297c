"""Audits: their laws on the data and their findings on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fraudlake.functions import floor_to_minutes
from fraudlake.operators import audits
from fraudlake.plans.layers import Layers
from fraudlake.plans.replay import replay_extraction_runs
from fraudlake.sources.tables import read_documents, read_raw, table_path
from tests.rows import edge_raw, raw_frame, raw_row, ts

RUN_TS = "2026-04-01 00:00:00"


def test_dedup_and_rejection_laws(spark, small_dir):
    raw = read_raw(spark, small_dir)
    layers = Layers(raw, RUN_TS)
    dropped = audits.dropped_by_dedup(raw, RUN_TS)
    assert raw.count() - dropped.count() == layers.staged.count()
    assert dropped.filter(F.col("winner_timestamp") < F.col("timestamp")).count() == 0
    rejected = audits.rejected_transactions(layers.staged)
    assert layers.staged.count() == layers.normalized.count() + rejected.count()


def test_reconciliation_laws(spark, small_dir):
    layers = Layers(read_raw(spark, small_dir), RUN_TS)
    rows = {r["layer"]: r for r in audits.layer_reconciliation(
        layers.raw, layers.staged, layers.normalized, layers.daily, layers.users).collect()}
    for layer in ("daily", "users"):
        for measure in ("transaction_count", "amount_total", "fraud_count"):
            assert rows[layer][measure] == rows["normalized"][measure]
    assert rows["staged"]["row_count"] <= rows["raw"]["row_count"]


def test_json_blob_errors_on_made_up_blobs(spark):
    def row(sid, loc):
        r = list(raw_row(sid, ts(9, 1), "t" + sid, "u", "1.00", "USD", "debit", "x", "m",
                         False, "0.1", "UK"))
        r[11] = loc
        r[12] = json.dumps({"device_type": "mobile", "os": "iOS", "ip_address": "1.1.1.1"})
        r[13] = json.dumps({"session_id": "s", "user_agent": None})
        return tuple(r)

    raw = raw_frame(spark, [
        row("1", json.dumps({"country": "UK", "city": "c", "latitude": "48.12", "longitude": 2})),
        row("2", json.dumps({"country": None, "city": "c", "latitude": "n/a", "longitude": 2})),
        row("3", "{}"),
        row("4", None),
        row("5", json.dumps({"city": "c", "latitude": None, "longitude": True, "extra": 1})),
    ])
    found = {(r["source_id"], r["problem"]) for r in audits.json_blob_errors(raw).collect()
             if r["column_name"] == "location_json"}
    assert found == {
        ("2", "not_numeric:latitude"),
        ("3", "missing_key:country"), ("3", "missing_key:city"),
        ("3", "missing_key:latitude"), ("3", "missing_key:longitude"),
        ("4", "null_blob"),
        ("5", "missing_key:country"), ("5", "not_numeric:longitude"),
    }


def test_schema_drift_on_made_up_blobs(spark):
    def row(sid, created, device):
        r = list(raw_row(sid, ts(9, 1), "t" + sid, "u", "1.00", "USD", "debit", "x", "m",
                         False, "0.1", "UK", created=created))
        r[12] = json.dumps(device)
        return tuple(r)

    before, after = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 20)
    raw = raw_frame(spark, [
        row("1", before, {"os": "iOS", "ip_address": "x", "legacy": 1}),
        row("2", before, {"os": "iOS", "device_type": "mobile"}),
        row("3", after, {"os": 5, "device_type": "mobile", "browser": "b"}),
        row("4", after, {"os": None, "device_type": "tablet"}),
    ])
    drift = {(r["column_name"], r["json_key"]): (r["change"], r["before_types"], r["after_types"])
             for r in audits.schema_drift(spark, raw, "2026-03-15 00:00:00").collect()}
    assert drift == {
        ("device_info_json", "browser"): ("added", [], ["string"]),
        ("device_info_json", "legacy"): ("removed", ["number"], []),
        ("device_info_json", "ip_address"): ("removed", ["string"], []),
        ("device_info_json", "os"): ("retyped", ["string"], ["null", "number"]),
    }


def test_key_collisions_are_found(spark):
    extra = raw_frame(spark, [
        raw_row("k1", ts(8, 14), "tk1", "user9", "5.00", "RUB", "transfer", "travel", "m",
                False, "0.1", "NULL"),
    ])
    daily = Layers(edge_raw(spark).unionByName(extra), RUN_TS).daily
    got = {(r["country"], r["groups_sharing"]) for r in audits.daily_key_collisions(daily).collect()}
    assert got == {(None, 2), ("NULL", 2)}


def test_freshness_laws(spark, small_dir):
    out = audits.freshness(read_raw(spark, small_dir)).collect()
    for r in out:
        assert 0 <= r["late_rows"] <= r["rows"]
        assert (r["max_lag_seconds"] > 3600) == (r["late_rows"] > 0)


def test_metric_anomalies_flag_a_spike(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 12)]
    values = [100, 102, 98, 101, 99, 100, 103, 97, 500, 100, 100]
    daily = spark.createDataFrame(list(zip(days, values)),
                                  "transaction_date date, total_transactions bigint")
    out = {r["transaction_date"].day: r for r in audits.metric_anomalies(daily).collect()}
    assert out[1]["trailing_mean"] is None and out[1]["is_anomaly"] is False
    assert out[2]["trailing_stddev"] is None and out[2]["z_score"] is None
    assert out[9]["is_anomaly"] is True
    assert sum(r["is_anomaly"] for r in out.values()) == 1


def test_extraction_gap_matches_replay(spark, small_dir):
    docs = read_documents(spark, table_path(small_dir, "txn_documents"))
    gaps = audits.extraction_gap_audit(docs).collect()
    for r in gaps:
        assert r["missed_fraud"] <= r["missed"] <= r["documents"]
    d = docs.select("doc_id", "timestamp").dropDuplicates(["doc_id"]).withColumn(
        "arrival", audits.arrival_time(F.col("doc_id")))
    missed = d.filter(F.col("timestamp").isNull()
                      | (F.col("timestamp") < floor_to_minutes("arrival", 30)))
    loaded = replay_extraction_runs(docs)
    assert sum(r["missed"] for r in gaps) == missed.count()
    never = d.join(loaded, "doc_id", "left_anti")
    assert {r[0] for r in never.select("doc_id").collect()} == {r[0] for r in missed.select("doc_id").collect()}
