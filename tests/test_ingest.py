"""Loading documents, JSON lines and requests; generating documents."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fraudlake.schemas import DOCUMENT_SCHEMA, RAW_SCHEMA
from fraudlake.sources import generate
from fraudlake.sources.ingest import conform_raw, encode_raw, load_audit
from fraudlake.sources.requests import complete_requests
from fraudlake.sources.tables import read_documents, table_path

RUN_TS = "2026-04-01 00:00:00"
T0 = dt.datetime(2026, 3, 5, 10, 0, 0, 123456)


def doc(doc_id, when=T0, tid="TXN1", user="USER1", amount=12.5, currency="USD", risk=0.25,
        fraud=False, location=("USA", "City_1", 1.5, 2.5), merchant="Merchant_1"):
    return (doc_id, when, tid, user, amount, currency, "debit", "grocery", merchant,
            location, ("mobile", "iOS", "10.0.0.1"), fraud, risk, ("SESS1", "agent"))


def test_conform_rounds_and_quarantines(spark):
    # Made-up documents, each with one defect.
    rows = [
        doc("d1", amount=2.675, risk=0.1235),
        doc("d2", when=None),
        doc("d3", amount=1e14),
        doc("d4", currency="X" * 11),
        doc("d5", fraud=None, location=None),
        doc("d6", location=("UK", None, None, 3.0)),
        doc("d7", user="U" * 101),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    out = {r["source_id"]: r for r in conform_raw(encode_raw(docs), RUN_TS).collect()}
    assert out["d1"]["amount"] == Decimal("2.68") and out["d1"]["risk_score"] == Decimal("0.124")
    assert out["d1"]["reasons"] == []
    assert out["d2"]["reasons"] == ["null_timestamp"]
    assert out["d3"]["reasons"] == ["amount_out_of_range"]
    assert out["d4"]["reasons"] == ["too_long:currency"]
    assert out["d7"]["reasons"] == ["too_long:user_id"]
    assert out["d5"]["is_fraud"] is False and out["d5"]["location_json"] is None
    assert json.loads(out["d6"]["location_json"]) == {
        "country": "UK", "city": None, "latitude": None, "longitude": 3.0}
    assert out["d1"]["created_at"] == dt.datetime(2026, 4, 1)


def test_empty_batch_audit_is_all_zero(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    row = load_audit(empty, 0, 0).collect()[0].asDict()
    assert set(row.values()) == {0}


def test_requests_become_documents(spark):
    received = dt.datetime(2026, 3, 3, 12, 0, 0, 250000)
    # Made-up endpoint requests.
    reqs = spark.createDataFrame([
        (1, received, "USER9", 10.0, None, "DEBIT", None, None),
        (2, received, None, 5.0, "USD", None, None, None),
        (3, received, "USER9", None, None, None, None, None),
        (4, received, "USER9", -1.0, None, None, None, None),
        (5, received, " ", 0.0, "usd ", None, "travel", True),
    ], "request_id bigint, received_at timestamp_ntz, user_id string, amount double, "
       "currency string, transaction_type string, merchant_category string, is_fraud boolean")
    docs, rejected = complete_requests(reqs)
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {
        2: "missing_user_id", 3: "missing_amount", 4: "negative_amount"}
    out = {r["request_id"]: r for r in docs.collect()}
    assert sorted(out) == [1, 5]
    one, five = out[1], out[5]
    assert (one["currency"], one["transaction_type"], one["merchant_category"], one["is_fraud"]) \
        == ("USD", "DEBIT", "online", False)
    assert (five["user_id"], five["currency"], five["is_fraud"]) == (" ", "usd ", True)
    for r in out.values():
        assert received - dt.timedelta(hours=1) <= r["timestamp"] <= received
        assert r["transaction_id"].startswith("TXN") and r["transaction_id"][3:].isdigit()
        assert 0 <= r["risk_score"] <= 1 and len(r["doc_id"]) == 24
    again = {r["request_id"]: r for r in complete_requests(reqs)[0].collect()}
    assert again == out


def test_generator_is_reproducible_and_in_domain(spark):
    a = generate.generate_transactions(spark, 2000, 11, "2026-03-10 12:00:00", partitions=3)
    b = generate.generate_transactions(spark, 2000, 11, "2026-03-10 12:00:00", partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(
        F.countDistinct("transaction_id").alias("ids"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud"),
        F.min("amount").alias("lo"),
        F.max(F.when(~F.col("is_fraud"), F.col("amount"))).alias("hi_ok"),
        F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"),
    ).collect()[0]
    assert stats["ids"] == 2000
    assert 0.03 < stats["fraud"] < 0.07
    assert stats["lo"] >= 10 and stats["hi_ok"] <= 1000
    assert stats["t0"] >= dt.datetime(2026, 3, 10, 11) and stats["t1"] <= dt.datetime(2026, 3, 10, 12)
    domains = {r["currency"] for r in a.select("currency").distinct().collect()}
    assert domains == set(generate.CURRENCIES)


@pytest.mark.parametrize("name", ["txn_documents"])
def test_documents_scan_with_declared_schema(spark, small_dir, name):
    docs = read_documents(spark, table_path(small_dir, name))
    assert docs.schema == DOCUMENT_SCHEMA
    assert RAW_SCHEMA.fieldNames()[0] == "source_id"
