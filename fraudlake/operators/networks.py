"""Networks of accounts that use the same devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.operators.components import connected_components

DEVICE = ["device_type", "os", "ip_address"]


def linked_accounts(normalized: DataFrame) -> DataFrame:
    """Users that share devices, directly or through other users, with their network's fraud.

    Two users are linked when both have a transaction from one device; a device
    with a missing or empty property links nobody.  Every user of a device is
    linked to its smallest user only, so a device with many users costs one edge
    per user, never pairs of users.  One row per user in a network of two or
    more; a network is named by its smallest user.
    """
    known = F.expr(" and ".join(f"{column} <> ''" for column in DEVICE))
    uses = normalized.filter(known).select("user_id", *DEVICE).distinct()
    smallest = uses.groupBy(*DEVICE).agg(F.min("user_id").alias("dst"))
    edges = uses.join(smallest, DEVICE).select(F.col("user_id").alias("src"), "dst")
    members = connected_components(edges).toDF("user_id", "network_id")

    fraud = normalized.filter("is_fraud").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("fraud_transactions"))
    users = members.join(fraud, "user_id", "left").fillna(0, ["fraud_transactions"]).checkpoint()
    networks = users.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("network_users"),
        F.count_if(F.col("fraud_transactions") > 0).alias("network_fraud_users"),
    )
    return users.join(networks, "network_id").select(
        "user_id", "network_id", "network_users", "fraud_transactions", "network_fraud_users")
