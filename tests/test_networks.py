"""Networks of accounts against a search over all users, on rows made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fraudlake.operators.components import connected_components
from fraudlake.operators.networks import linked_accounts

SCHEMA = "user_id string, device_type string, os string, ip_address string, is_fraud boolean"


def expected(rows: list[tuple]) -> set[tuple]:
    devices: dict[tuple, set] = {}
    for user, *device, _ in rows:
        if all(device):
            devices.setdefault(tuple(device), set()).add(user)
    fraud = {user: sum(row[0] == user and row[4] for row in rows) for user, *_ in rows}
    found, seen = set(), set()
    for user in sorted(fraud):
        network, todo = set(), [user]
        while todo:
            at = todo.pop()
            if at not in network:
                network.add(at)
                todo += [other for users in devices.values() if at in users for other in users]
        if len(network) > 1 and user not in seen:
            seen |= network
            victims = sum(fraud[member] > 0 for member in network)
            found |= {(member, min(network), len(network), fraud[member], victims) for member in network}
    return found


def test_networks_equal_a_search_over_all_users(spark):
    draw = random.Random(4)
    rows = [(f"u{draw.randint(1, 70)}", draw.choice(["mobile", "tablet"]), draw.choice(["iOS", "ios"]), f"10.0.0.{draw.randint(1, 45)}", draw.random() < 0.2) for _ in range(110)]
    # A chain of users, a user alone, and devices with missing or empty properties, which link nobody.
    rows += [(f"chain{i + end}", "desktop", "x", f"c{i}", False) for i in range(30) for end in (0, 1)]
    rows += [("alone", "mobile", "iOS", "other", True), ("alone", "mobile", "iOS", "other", False)]
    rows += [(f"n{i}", *device, True) for i in range(4) for device in ((None, "a", "b"), ("", "a", "b"), ("a", "b", None))]
    found = linked_accounts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({row.user_id for row in found})
    assert {tuple(row) for row in found} == expected(rows)
    assert linked_accounts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_device_of_many_users_costs_an_edge_per_user(spark):
    users = spark.range(100_000).select(F.format_string("u%06d", "id").alias("user_id"), *(F.lit("x").alias(c) for c in ("device_type", "os", "ip_address")), (F.col("id") == 5).alias("is_fraud"))
    found = linked_accounts(users).groupBy("network_id", "network_users", "network_fraud_users").count().collect()
    assert [tuple(row) for row in found] == [("u000000", 100_000, 1, 100_000)]


def test_components_take_odd_edges(spark):
    edges = [(1, 2), (2, 1), (2, 3), (3, 3), (7, 7), (None, 1), (4, None), (9, 8)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]
