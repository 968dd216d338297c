"""Velocity alerts against a loop over every user's times."""

from __future__ import annotations

import datetime as dt
import random

from fraudlake.operators.velocity import velocity_alerts


def test_alerts_equal_a_loop_over_all_times(spark):
    draw, start = random.Random(8), dt.datetime(2026, 3, 1, 22)
    rows = [(f"u{draw.randint(1, 5)}", start + dt.timedelta(minutes=draw.choice([0, 30, 60, 61, draw.randint(0, 4000)]))) for _ in range(400)]
    rows += [("quiet", start), ("same", start), ("same", start), ("same", start)]
    expected = set()
    for user in {user for user, _ in rows}:
        times, before = [at for other, at in rows if other == user], False
        for at in sorted(set(times)):
            held = sum(at - dt.timedelta(hours=1) < other <= at for other in times)
            if held > 2 and not before:
                expected.add((user, at - dt.timedelta(hours=1), at, held))
            before = held > 2
    found = velocity_alerts(spark.createDataFrame(rows, "user_id string, transaction_timestamp timestamp_ntz")).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
