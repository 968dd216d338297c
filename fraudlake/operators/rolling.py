"""Counts of each user's rows in a time span that moves with every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def rolling_counts(rows: DataFrame, first: int, last: int) -> DataFrame:
    """For every time ``at`` of each user, ``held``: how many of the user's rows are ``first`` to ``last`` microseconds older.

    Rows are added as they enter the span and taken off as they leave it, so a
    time costs the same however many rows the span holds.  Spans last a day at
    most.  A user may own a large share of all rows, so each ``day`` is counted
    on its own, beginning with what the span still holds from the day before.
    """
    at, n = F.col("at"), F.col("n")
    enters, leaves = at + first, at + last + 1

    def day(moment: Column) -> Column:
        return moment - F.pmod(moment, F.lit(DAY))

    def change(day: Column, at: Column, n: Column, asked: bool = False) -> Column:
        return F.struct(day.alias("day"), at.alias("at"), n.cast("long").alias("n"), F.lit(asked).alias("asked"))

    changes = F.array(
        change(day(at), at, F.lit(0), asked=True),
        change(day(enters), enters, n),
        change(day(leaves), leaves, -n),
        F.when(day(leaves) > day(enters), change(day(leaves), enters, n)),
    )
    times = rows.groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("n"))
    changed = times.select("user_id", F.explode(changes).alias("change")).select("user_id", "change.*").filter("at is not null")
    held = F.sum("n").over(Window.partitionBy("user_id", "day").orderBy("at"))
    return changed.withColumn("held", held).filter("asked").select("user_id", "day", "at", "held")
