"""Point-in-time features: what a user's earlier transactions looked like at each transaction.

A user may own a large share of all rows.  Running totals are therefore taken
within days and added to totals of the days before, and first uses are looked
up by user and time, so that no task needs all rows of one user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions import as_double
from fraudlake.operators.rolling import DAY, rolling_counts

SECOND = 1_000_000
#: Columns whose first use by a user is a feature, with the feature's name.
FIRST_USES = {"country": "new_country", "device_type": "new_device_type", "merchant_name": "new_merchant"}


def _running(rows: DataFrame, keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """For every time ``at`` of each key: the totals of all strictly earlier rows, and the latest of their times.

    Totals must be sums or counts; without earlier rows they are null.
    """
    times = rows.groupBy(*keys, "at").agg(*(c.alias(name) for name, c in totals.items()))
    times = times.withColumn("day", F.floor(F.col("at") / DAY))
    days = times.groupBy(*keys, "day").agg(*(F.sum(name).alias(name) for name in totals), F.max("at").alias("last"))
    earlier_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*keys, "day", *(F.sum(name).over(earlier_days).alias(f"{name}_before") for name in totals), F.max("last").over(earlier_days).alias("last_before"))
    earlier = Window.partitionBy(*keys, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    own_day = times.select(*keys, "day", "at", *(F.sum(name).over(earlier).alias(name) for name in totals), F.max("at").over(earlier).alias("previous"))

    def added(name: str) -> Column:
        today, earlier_total = F.col(name), F.col(f"{name}_before")
        return F.coalesce(today + earlier_total, today, earlier_total).alias(name)

    return own_day.join(before, [*keys, "day"]).select(*keys, "at", *map(added, totals), F.coalesce("previous", "last_before").alias("previous"))


def _first_uses(rows: DataFrame) -> DataFrame:
    """For each user and time, the values that the user had never used before it."""
    uses = F.array(*(F.struct(F.lit(column).alias("kind"), F.col(column).alias("value")) for column in FIRST_USES))
    each = rows.select("user_id", "at", F.explode(uses).alias("use")).filter("use.value is not null")
    first = each.groupBy("user_id", "use").agg(F.min("at").alias("at"))
    return first.groupBy("user_id", "at").agg(F.collect_list("use").alias("first_uses"))


def transaction_features(normalized: DataFrame) -> DataFrame:
    """One row per transaction with features of the same user's strictly earlier transactions.

    Rows at the same instant do not see each other.  ``prior_mean_amount`` counts
    rows in the same currency only (a missing one equals a missing one).  The
    ``new_`` columns tell whether a value is the user's first such; they are NULL
    where the value is.  No column but ``is_fraud`` depends on a label.
    """
    at = F.unix_micros(F.col("transaction_timestamp").cast("timestamp"))
    # In an array, missing currencies equal one another.
    rows = normalized.withColumn("at", at).withColumn("money", F.array("currency"))
    one = F.count(F.lit(1))
    by_user = _running(rows, ["user_id"], {"prior_transactions": one})
    by_currency = _running(rows, ["user_id", "money"], {"prior_amount": F.sum("amount"), "prior_amounts": one})
    by_currency = by_currency.drop("previous")
    last_day = rolling_counts(rows, 1, DAY).select("user_id", "at", F.col("held").alias("prior_24h"))

    found = (
        rows.join(by_user, ["user_id", "at"])
        .join(last_day, ["user_id", "at"])
        .join(by_currency, ["user_id", "money", "at"])
        .join(_first_uses(rows), ["user_id", "at"], "left")
    )

    def first_use(column: str) -> Column:
        use = F.struct(F.lit(column).alias("kind"), F.col(column).alias("value"))
        return F.when(F.col(column).isNotNull(), F.coalesce(F.array_contains("first_uses", use), F.lit(False)))

    return found.select(
        "transaction_id", "user_id", "transaction_timestamp",
        F.coalesce("prior_transactions", F.lit(0)).alias("prior_transactions"),
        "prior_24h",
        (as_double("prior_amount") / F.col("prior_amounts")).alias("prior_mean_amount"),
        ((F.col("at") - F.col("previous")) / SECOND).alias("seconds_since_previous"),
        *(first_use(column).alias(name) for column, name in FIRST_USES.items()),
        "is_fraud",
    )
