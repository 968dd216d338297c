"""Hand-computed expectations on a tiny raw table with odd rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from fraudlake.plans.layers import Layers
from fraudlake.sources.tables import read_raw
from tests.rows import edge_raw

RUN_TS = "2024-02-01 00:00:00"


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(edge_raw(spark), RUN_TS)


def test_staged_keeps_newest_version_per_trimmed_id(layers):
    staged = {r["transaction_id"]: r for r in layers.staged.collect()}
    assert len(staged) == 9
    # a4 beats a3 (same time, greater source id); a6 beats a5 (later time).
    assert staged["tx3"]["amount"] == Decimal("99.99")
    assert staged["tx3"]["risk_score"] == Decimal("1.000")
    assert staged["tx3"]["is_fraud"] is False
    assert staged["tx4"]["amount"] == Decimal("0.00")
    assert staged["tx1"]["currency"] == "USD"
    assert staged["tx1"]["transaction_type"] == "debit"
    assert staged["tx1"]["merchant_category"] == "grocery"
    assert staged["tx1"]["transaction_day_of_week"] == 0
    assert staged["tx2"]["amount"] == Decimal("1000.00")
    assert staged[""]["is_valid_transaction_id"] is False
    assert staged["tx6"]["country"] is None
    assert staged["tx8"]["risk_score"] == Decimal("0.000")


def test_normalized_drops_invalid_after_dedup(layers):
    ids = sorted(r["transaction_id"] for r in layers.normalized.collect())
    # tx4 disappears although its older version was valid.
    assert ids == ["tx1", "tx2", "tx3", "tx6", "tx7", "tx8"]


def test_daily_groups(layers):
    daily = {r["unique_key"]: r for r in layers.daily.collect()}
    assert set(daily) == {
        "2024-01-07-USD-debit-grocery-USA",
        "2024-01-08-EUR-credit-online-UK",
        "2024-01-08-RUB-transfer-travel-NULL",
    }
    usd = daily["2024-01-07-USD-debit-grocery-USA"]
    assert (usd["total_transactions"], usd["unique_users"]) == (2, 2)
    assert usd["total_amount"] == Decimal("199.99")
    assert usd["median_amount"] == pytest.approx(99.995)
    assert usd["fraud_rate"] == 0
    assert usd["avg_risk_score"] == pytest.approx(0.7)
    assert (usd["high_amount_transactions"], usd["medium_amount_transactions"],
            usd["low_amount_transactions"]) == (0, 1, 1)
    assert (usd["high_risk_transactions"], usd["medium_risk_transactions"],
            usd["low_risk_transactions"]) == (1, 1, 0)
    eur = daily["2024-01-08-EUR-credit-online-UK"]
    assert eur["total_amount"] == Decimal("1090.00")
    assert eur["median_amount"] == pytest.approx(60.0)
    assert eur["fraud_rate"] == pytest.approx(1 / 3)
    assert eur["avg_risk_score"] == pytest.approx(0.5)
    rub = daily["2024-01-08-RUB-transfer-travel-NULL"]
    assert rub["country"] is None and rub["fraud_rate"] == 1.0 and rub["avg_risk_score"] == 0.0


def test_user_profiles(layers):
    users = {r["user_id"]: r for r in layers.users.collect()}
    assert set(users) == {"user1", "user2", "user5", "user6"}
    u1 = users["user1"]
    assert u1["customer_lifetime_days"] == 0
    assert (u1["most_used_currency"], u1["most_common_transaction_type"],
            u1["most_common_merchant_category"], u1["most_common_country"],
            u1["most_active_hour"], u1["most_active_day_of_week"]) == (
        "EUR", "credit", "grocery", "UK", 1, 0)
    u5 = users["user5"]
    assert u5["countries_used"] == 0 and u5["most_common_country"] is None


def test_fraud_analysis(layers):
    rows = layers.fraud_analysis.collect()
    kinds = sorted((r["analysis_type"], r["dimension_value"]) for r in rows)
    assert kinds == [
        ("daily_fraud", "2024-01-08"), ("daily_fraud", "2024-01-08"),
        ("high_risk_users", "user2"), ("high_risk_users", "user5"),
    ]
    pct = sorted(r["fraud_amount_percentage"] for r in rows if r["analysis_type"] == "daily_fraud")
    assert pct == pytest.approx([91.743119266, 100.0])


def test_summary_keeps_historical_definitions(layers):
    rows = {(r["summary_type"], r["period"]): r for r in layers.summary.collect()}
    assert len(rows) == 7
    overall = rows[("overall", "all_time")]
    assert overall["days_analyzed"] == 2 and overall["total_transactions"] == 6
    assert overall["total_amount"] == Decimal("1299.99")
    assert overall["total_fraud_amount"] == Decimal("1010.00")
    assert overall["total_users"] == 1
    assert overall["avg_transaction_amount"] == pytest.approx(157.776111, abs=1e-6)
    assert overall["overall_fraud_rate"] == pytest.approx(0.444444, abs=1e-6)
    assert overall["overall_avg_risk_score"] == pytest.approx(0.4)
    assert ("by_country", None) in rows


def test_empty_input_gives_one_summary_row(spark):
    empty = edge_raw(spark).limit(0)
    layers = Layers(empty, RUN_TS)
    rows = layers.summary.collect()
    assert len(rows) == 1
    assert rows[0]["total_users"] == 0 and rows[0]["days_analyzed"] == 0
    assert rows[0]["total_transactions"] is None


def test_daily_laws_hold_on_real_and_odd_rows(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        daily = Layers(read_raw(spark, folder), RUN_TS).daily
        broken = daily.filter(
            (daily.high_amount_transactions + daily.medium_amount_transactions
             + daily.low_amount_transactions != daily.total_transactions)
            | (daily.high_risk_transactions + daily.medium_risk_transactions
               + daily.low_risk_transactions != daily.total_transactions)
            | (daily.fraud_rate != daily.fraud_transactions / daily.total_transactions)
        )
        assert broken.count() == 0
