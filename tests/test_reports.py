"""The report in US dollars and the quality of alert thresholds, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from fraudlake.operators.currency import periodic_fraud_report
from fraudlake.operators.detection import detection_quality

ROWS = "transaction_date date, user_id string, currency string, amount decimal(15,2), is_fraud boolean"
RATES = "rate_id long, rate_date date, currency string, rate decimal(18,8), published_at timestamp_ntz"


def day(number: int, month: int = 3) -> dt.date:
    return dt.date(2026, month, number)


def test_money_is_converted_at_the_rate_of_its_day(spark):
    # 1 March 2026 is a Sunday. Rates and transactions are made up for the test.
    noon = dt.datetime(2026, 3, 2, 12)
    rates = [
        (1, day(2), "EUR", Decimal("1.5"), noon), (2, day(2), "EUR", Decimal("1.1"), noon + dt.timedelta(days=2)),
        (4, day(2), "EUR", Decimal("1.2"), noon + dt.timedelta(days=2)), (3, day(5), "EUR", Decimal("2"), noon),
        (5, day(3), "RUB", Decimal("0.01234567"), noon), (6, day(1), "USD", Decimal("9"), noon),
    ]
    rows = [
        (day(1), "a", "USD", Decimal("10.00"), True), (day(1), "b", "EUR", Decimal("5.00"), True),
        (day(4), "a", "EUR", Decimal("10.00"), True), (day(4), "a", "RUB", Decimal("1.00"), False),
        (day(4), "c", None, Decimal("7.00"), False), (day(4), "c", "GBP", Decimal("7.00"), True),
        (day(5), "a", "EUR", Decimal("0.01"), False), (day(1, 4), "a", "EUR", Decimal("3.00"), False),
    ]
    report = periodic_fraud_report(spark.createDataFrame(rows, ROWS), spark.createDataFrame(rates, RATES)).collect()
    found = {(row.period_type, row.period_start): tuple(row)[2:] for row in report}
    # On 4 March the euro has the rate of 2 March with the greatest id among the last published ones: 1.2.
    assert found == {
        ("day", day(1)): (2, 2, 1.0, 2, Decimal("10.00"), Decimal("10.00"), 100.0, 1),
        ("day", day(4)): (4, 2, 0.5, 2, Decimal("12.01"), Decimal("12.00"), 12 / 12.01234567 * 100, 2),
        ("day", day(5)): (1, 0, 0.0, 0, Decimal("0.02"), Decimal("0.00"), 0.0, 0),
        ("day", day(1, 4)): (1, 0, 0.0, 0, Decimal("6.00"), Decimal("0.00"), 0.0, 0),
        ("week", dt.date(2026, 2, 23)): (2, 2, 1.0, 2, Decimal("10.00"), Decimal("10.00"), 100.0, 1),
        ("week", day(2)): (5, 2, 0.4, 2, Decimal("12.03"), Decimal("12.00"), 12 / 12.03234567 * 100, 2),
        ("week", day(30)): (1, 0, 0.0, 0, Decimal("6.00"), Decimal("0.00"), 0.0, 0),
        ("month", day(1)): (7, 4, 4 / 7, 3, Decimal("22.03"), Decimal("22.00"), 22 / 22.03234567 * 100, 3),
        ("month", day(1, 4)): (1, 0, 0.0, 0, Decimal("6.00"), Decimal("0.00"), 0.0, 0),
    }


def test_a_report_without_rates_or_rows(spark):
    rates = spark.createDataFrame([], RATES)
    rows = spark.createDataFrame([(day(3), "a", "EUR", Decimal("3.00"), True)], ROWS)
    assert {tuple(row)[2:] for row in periodic_fraud_report(rows, rates).collect()} == {(1, 1, 1.0, 1, Decimal("0.00"), Decimal("0.00"), 0.0, 1)}
    assert periodic_fraud_report(rows.limit(0), rates).collect() == []


def scored(spark, rows):
    return spark.createDataFrame([(Decimal(score) / 1000, fraud) for score, fraud in rows], "risk_score decimal(5,3), is_fraud boolean")


def test_every_threshold_equals_a_count_over_all_rows(spark):
    draw = random.Random(2)
    rows = [(draw.randint(0, 40) * 25, draw.random() < 0.3) for _ in range(500)]
    found = detection_quality(scored(spark, rows)).collect()
    assert {row.threshold for row in found} == {Decimal(score) / 1000 for score, _ in rows}
    fraud = sum(label for _, label in rows)
    for row in found:
        flagged = [label for score, label in rows if score >= row.threshold * 1000]
        hits, alarms = sum(flagged), len(flagged) - sum(flagged)
        rates = hits / len(flagged), hits / fraud, alarms / (len(rows) - fraud)
        assert tuple(row)[1:] == (len(flagged), hits, alarms, *rates, rates[1] >= 0.95 and rates[2] < 0.1)


def test_targets_are_met_at_their_bounds_only(spark):
    # 20 frauds and 20 honest rows: 19 frauds above all others are 95 %, and one false alarm is 5 %, two are 10 %.
    rows = [(900, True)] * 19 + [(800, False)] + [(700, False)] + [(100, True)] + [(50, False)] * 18
    assert [row.meets_target for row in sorted(detection_quality(scored(spark, rows)).collect(), reverse=True)] == [True, True, False, False, False]
    honest = detection_quality(scored(spark, [(5, False)])).first()
    assert tuple(honest) == (Decimal("0.005"), 1, 0, 1, 0.0, None, 1.0, False)
    assert detection_quality(scored(spark, [])).collect() == []
