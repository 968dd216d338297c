"""Column expressions against plain Python arithmetic on generated values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlake.functions import (
    ceil_to_minutes,
    day_of_week_sunday0,
    epoch_seconds,
    floor_to_minutes,
    seconds_between,
    strip_spaces,
    whole_days_between,
)

EPOCH = dt.datetime(1970, 1, 1)
times = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1))


def _floor(t: dt.datetime, minutes: int) -> dt.datetime:
    step = dt.timedelta(minutes=minutes)
    return EPOCH + ((t - EPOCH) // step) * step


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(times, times), min_size=1, max_size=200))
def test_time_expressions_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(
        "a", "b",
        epoch_seconds("a").alias("epoch"),
        day_of_week_sunday0("a").alias("dow"),
        whole_days_between("a", "b").alias("days"),
        seconds_between("a", "b").alias("secs"),
        floor_to_minutes("a", 30).alias("floor30"),
        ceil_to_minutes("a", 30).alias("ceil30"),
        floor_to_minutes("a", 60).alias("hour"),
    ).collect()
    for r in rows:
        a, b = r["a"], r["b"]
        delta = a - EPOCH
        exact = Decimal(delta.days * 86400 + delta.seconds) + Decimal(delta.microseconds) / 10**6
        assert r["epoch"] == exact
        assert r["dow"] == a.isoweekday() % 7
        assert r["days"] == (b - a) // dt.timedelta(days=1)
        assert abs(r["secs"] - (b - a).total_seconds()) < 1e-6
        assert r["floor30"] == _floor(a, 30)
        up = _floor(a, 30)
        assert r["ceil30"] == (up if up == a else up + dt.timedelta(minutes=30))
        assert r["hour"] == a.replace(minute=0, second=0, microsecond=0)


def test_trim_removes_spaces_only(spark):
    df = spark.createDataFrame([("  a b  ",), ("\tx\t",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(strip_spaces("s")).collect()]
    assert got == ["a b", "\tx\t", None, ""]


def test_epoch_is_exact_to_the_microsecond(spark):
    t = dt.datetime(2026, 3, 5, 10, 0, 0, 123456)
    got = spark.createDataFrame([(t,)], "t timestamp_ntz").select(
        epoch_seconds("t")).first()[0]
    assert got == Decimal("1772704800.123456")
