"""The daily and user tables send rows or few partial results, and count exactly."""

from __future__ import annotations

import re
from fraudlake.plans.layers import Layers
from tests.rows import raw_frame, raw_row, ts

RUN_TS = "2024-02-01 00:00:00"


def _grouped_by(df) -> list[set[str]]:
    """The columns that each aggregation of the plan groups by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)]


def test_distinct_merchants_and_users_are_exact(spark):
    # Made-up rows: user k buys 40 times from k + 1 merchants, and 5 times from none.
    rows = [raw_row(f"s{k}-{n}", ts(8, 9, n), f"t{k}-{n}", f"user{k}", "10.00", "USD", "debit", "grocery",
                    f"m{n % (k + 1)}" if n < 40 else None, False, "0.100", "USA") for k in range(6) for n in range(45)]
    layers = Layers(raw_frame(spark, rows), RUN_TS)
    found = {r["user_id"]: (r["total_transactions"], r["unique_merchants"]) for r in layers.users.collect()}
    assert found == {f"user{k}": (45, k + 1) for k in range(6)}
    assert [(r["total_transactions"], r["unique_users"]) for r in layers.daily.collect()] == [(270, 6)]
