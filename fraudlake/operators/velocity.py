"""Alerts on users with many transactions within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.rolling import rolling_counts

HOUR = 3_600_000_000


def velocity_alerts(normalized: DataFrame, threshold: int = 2) -> DataFrame:
    """One row whenever a user's rolling hour starts to hold more than ``threshold`` rows.

    The hour ends at a transaction and includes all rows at that time. A user with
    a large share of all rows is counted day by day, in parallel.
    """
    at = F.unix_micros(F.col("transaction_timestamp").cast("timestamp"))
    counted = rolling_counts(normalized.select("user_id", at.alias("at")), 0, HOUR - 1).withColumnRenamed("held", "transactions")
    counted = counted.withColumn("over", F.col("transactions") > threshold)
    by_day = Window.partitionBy("user_id", "day").orderBy("at")
    # The time before a day's first one lies on an earlier day.
    last = counted.groupBy("user_id", "day").agg(F.max_by("over", "at").alias("last_over"))
    before = last.select("user_id", "day", F.lag("last_over").over(
        Window.partitionBy("user_id").orderBy("day")).alias("before_day"))
    started = counted.withColumn("before", F.lag("over").over(by_day)).join(before, ["user_id", "day"])
    moment = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return started.filter(F.col("over") & ~F.coalesce("before", "before_day", F.lit(False))).select(
        "user_id", moment(F.col("at") - HOUR).alias("window_start"), moment(F.col("at")).alias("window_end"), "transactions")
