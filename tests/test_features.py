"""Point-in-time features against a loop over every user's transactions."""

from __future__ import annotations

import datetime as dt
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlake.operators.features import transaction_features
from fraudlake.operators.rolling import DAY as DAY_MICROS
from fraudlake.operators.rolling import rolling_counts

SCHEMA = ("transaction_id string, user_id string, transaction_timestamp timestamp_ntz, amount decimal(15,2), "
          "currency string, country string, device_type string, merchant_name string, is_fraud boolean")
DAY = dt.timedelta(days=1)


def transactions() -> list[tuple]:
    """Rows made up for the test: ties, exact 24-hour distances, gaps of days, and missing values."""
    draw, start = random.Random(6), dt.datetime(2026, 3, 1, 20, 0, 0, 250)
    rows = []
    for i in range(260):
        at = start + draw.choice([dt.timedelta(0), DAY, 2 * DAY, dt.timedelta(hours=draw.randint(0, 200)), dt.timedelta(microseconds=draw.randint(0, 10 ** 12))])
        rows.append((f"t{i}", f"u{draw.randint(1, 4)}", at, Decimal(draw.randint(1, 99999)) / 100, draw.choice(["USD", "EUR", None, ""]),
                     draw.choice(["USA", "usa", None]), draw.choice(["mobile", "tablet", None]), f"m{draw.randint(1, 9)}", draw.random() < 0.3))
    return [*rows, ("single", "new", start, Decimal("1.00"), None, None, "x", "y", False)]


def expected(row: tuple, rows: list[tuple]) -> tuple:
    history = [other for other in rows if other[1] == row[1] and other[2] < row[2]]
    same_money = [other[3] for other in history if other[4] == row[4]]
    return (
        *row[:3], len(history), sum(other[2] >= row[2] - DAY for other in history),
        pytest.approx(float(sum(same_money) / len(same_money))) if same_money else None,
        pytest.approx((row[2] - max(other[2] for other in history)).total_seconds(), abs=1e-9) if history else None,
        *(None if row[c] is None else all(other[c] != row[c] for other in history) for c in (5, 6, 7)), row[8],
    )


def test_features_equal_a_loop_over_each_history(spark):
    rows = transactions()
    found = {row[0]: tuple(row) for row in transaction_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for row in rows:
        assert found[row[0]] == expected(row, rows)
    assert transaction_features(spark.createDataFrame([], SCHEMA)).collect() == []


def test_later_rows_change_no_earlier_feature(spark):
    rows, until = transactions(), dt.datetime(2026, 3, 4)
    early = [row for row in rows if row[2] <= until]
    whole, part = (transaction_features(spark.createDataFrame(some, SCHEMA)).collect() for some in (rows, early))
    assert {row for row in whole if row.transaction_timestamp <= until} == set(part)


def test_counts_of_a_span_do_not_slow_down_with_the_rows_it_holds(spark):
    # Every row is within a day of all others: looking at each pair would take minutes.
    rows = spark.range(300_000).select(F.lit("busy").alias("user_id"), (F.col("id") * 1000 + 5).alias("at"))
    began = time.monotonic()
    found = rolling_counts(rows, 1, DAY_MICROS).agg(F.count("held"), F.sum("held"), F.max("held")).first()
    assert tuple(found) == (300_000, 299_999 * 150_000, 299_999)
    assert time.monotonic() - began < 60
