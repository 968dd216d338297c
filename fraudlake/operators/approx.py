"""Approximate daily measures that stay cheap at any scale.

Both use mergeable sketches that aggregate partially on the map side, so each
day's state is a fixed-size sketch instead of its set of values:
HyperLogLog++ for distinct users and a quantile summary for the median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-user estimate.
DISTINCT_RSD = 0.01
# Accuracy of the median summary: the rank error is at most n / accuracy.
MEDIAN_ACCURACY = 10_000


def approx_daily_distinct_users(normalized: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return normalized.groupBy("transaction_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_unique_users")
    )


def approx_daily_median(normalized: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """A value of the day's amounts whose rank is within n / accuracy of the middle."""
    return normalized.groupBy("transaction_date").agg(
        F.percentile_approx("amount", 0.5, accuracy).cast("decimal(15,2)")
        .alias("approx_median_amount")
    )
