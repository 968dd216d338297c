"""Incremental refreshes and replays against brute-force rebuilds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from fraudlake.plans import incremental, replay
from tests.rows import raw_frame, raw_row, ts


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def _timeline(spark):
    """Loads over a few hours: late rows, newer versions, an invalid newer
    version and a version that moves a transaction to another date (made up)."""
    def c(h, m=0):
        return dt.datetime(2024, 1, 8, h, m)

    rows = [
        raw_row("s01", ts(7, 22), "t1", "u1", "10.00", "USD", "debit", "grocery", "m1", False, "0.1", "USA", created=c(0, 10)),
        raw_row("s02", ts(7, 23), "t2", "u2", "20.00", "USD", "debit", "grocery", "m1", True, "0.9", "USA", created=c(0, 20)),
        raw_row("s03", ts(8, 0, 30), "t3", "u1", "30.00", "EUR", "credit", "online", "m2", False, "0.5", "UK", created=c(0, 40)),
        raw_row("s04", ts(8, 1, 10), "t4", "u3", "40.00", "EUR", "credit", "online", "m2", False, "0.2", "UK", created=c(1, 20)),
        # late row for the passed 7 January
        raw_row("s05", ts(7, 12), "t5", "u3", "50.00", "USD", "debit", "grocery", "m1", False, "0.3", "USA", created=c(2, 5)),
        # newer version of t1 that moves it to 8 January
        raw_row("s06", ts(8, 2), "t1", "u1", "11.00", "USD", "debit", "grocery", "m1", False, "0.1", "USA", created=c(2, 30)),
        # newer invalid version of t2 (zero amount) removes it
        raw_row("s07", ts(8, 2, 30), "t2", "u2", "0.00", "USD", "debit", "grocery", "m1", True, "0.9", "USA", created=c(3, 10)),
        raw_row("s08", ts(8, 3), "t6", "u4", "60.00", "RUB", "transfer", "travel", "m3", True, "0.7", None, created=c(3, 15)),
        # an older version arriving late does not win
        raw_row("s09", ts(7, 21), "t3", "u1", "99.00", "EUR", "credit", "online", "m2", False, "0.5", "UK", created=c(4, 0)),
        raw_row("s10", ts(9, 0, 5), "t7", "u5", "70.00", "USD", "debit", "grocery", "m1", False, "0.2", "USA", created=c(4, 30)),
    ]
    return raw_frame(spark, rows)


def test_upsert_adds_new_columns_with_nulls(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B", 9)], "k int, v string, extra int")
    out = {r["k"]: r for r in incremental.upsert(target, updates, ["k"]).collect()}
    assert out[1]["extra"] is None and out[2]["v"] == "B" and out[2]["extra"] == 9


def test_extraction_replay_matches_a_run_by_run_loop(spark):
    # Made-up store ids: the first 8 hex digits are the arrival epoch second.
    def doc(arrival: dt.datetime, event: dt.datetime | None, n: int):
        epoch = int((arrival - dt.datetime(1970, 1, 1)).total_seconds())
        return (f"{epoch:08x}{n:016x}", event)

    base = dt.datetime(2026, 3, 1, 0, 0)

    def m(x):
        return base + dt.timedelta(minutes=x)

    docs = [doc(m(10), m(5), 1), doc(m(29), m(0), 2), doc(m(40), m(5), 3), doc(m(61), m(31), 4),
            doc(m(95), None, 5), doc(m(120), m(119), 6), doc(m(90), m(90), 8), doc(m(125), m(60), 7), doc(m(10), m(5), 1)]
    df = spark.createDataFrame(docs, "doc_id string, timestamp timestamp_ntz")
    got = {r["doc_id"]: r["loaded_by"] for r in replay.replay_extraction_runs(
        df, first_run=m(30).isoformat(sep=" ")).collect()}
    loaded: dict[str, dt.datetime] = {}
    t, last = m(30), m(150)
    while t <= last:
        for doc_id, event in set(docs):
            arrival = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(doc_id[:8], 16))
            if doc_id not in loaded and arrival < t and event is not None \
                    and event >= t - dt.timedelta(minutes=30):
                loaded[doc_id] = t
        t += dt.timedelta(minutes=30)
    assert got == loaded
