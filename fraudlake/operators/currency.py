"""Money in one currency: exchange rates as of a date, and a fraud report in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.marts import fraud_share_percent

#: Period types of the report and how each one's first date follows from a date.
PERIODS = {"day": "transaction_date", "week": "date_trunc('week', transaction_date)", "month": "date_trunc('month', transaction_date)"}
MONEY = ["amount", "fraud_amount"]


def with_rates(days: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate``: US dollars for one unit of the row's ``currency`` on its ``transaction_date``.

    The latest rate date at or before the date counts, and there the rate
    published last (then the greatest id).  US dollars have rate 1; a missing
    currency or one without such a rate has none.  Both tables may only have few
    rows per currency and date, as each currency is put in order of dates.
    """
    latest = rates.groupBy("currency", F.col("rate_date").alias("transaction_date")).agg(
        F.max_by("rate", F.struct("published_at", "rate_id")).alias("published"))
    # In one order of dates, a day's rate is the last one at or before it.
    both = latest.withColumn("is_day", F.lit(0)).unionByName(days.withColumn("is_day", F.lit(1)), allowMissingColumns=True)
    until = Window.partitionBy("currency").orderBy("transaction_date", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    rated = both.withColumn("known", F.last("published", ignorenulls=True).over(until)).filter("is_day = 1")
    rate = F.when(F.col("currency") == "USD", F.lit(1)).when(F.col("currency").isNotNull(), F.col("known"))
    return rated.select(*days.columns, rate.cast("decimal(18,8)").alias("rate"))


def periodic_fraud_report(normalized: DataFrame, rates: DataFrame) -> DataFrame:
    """Transactions and fraud per day, week (from Monday) and month, with money in US dollars.

    Amounts are first added up per day and currency, so only these sums are
    converted.  Transactions that cannot be converted count everywhere but in
    the two amounts; ``unconverted_transactions`` tells how many they are.
    """
    one, fraud = F.count(F.lit(1)), F.col("is_fraud")
    days = normalized.groupBy("transaction_date", "currency").agg(
        one.alias("transactions"), F.count_if(fraud).alias("fraud_transactions"),
        F.sum("amount").cast("decimal(19,2)").alias("amount"),
        F.sum(F.when(fraud, F.col("amount"))).cast("decimal(19,2)").alias("fraud_amount"),
    )
    periods = F.explode(F.array(*(
        F.struct(F.lit(kind).alias("period_type"), F.expr(start).cast("date").alias("period_start")) for kind, start in PERIODS.items())))
    key = ["period_type", "period_start"]
    money = [F.coalesce(F.sum(F.col(c) * F.col("rate")), F.lit(0)).alias(c) for c in MONEY]
    totals = with_rates(days, rates).select("*", periods.alias("period")).select("*", "period.*").groupBy(*key).agg(
        *(F.sum(c).alias(c) for c in ("transactions", "fraud_transactions")), *money,
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("transactions"))), F.lit(0)).alias("unconverted_transactions"),
    )
    victims = normalized.filter(fraud).select("transaction_date", "user_id").distinct()
    victims = victims.select("user_id", periods.alias("period")).select("user_id", "period.*").distinct()
    fraud_users = victims.groupBy(*key).agg(one.alias("fraud_users"))
    usd = {c: F.round(c, 2).cast("decimal(38,2)") for c in MONEY}
    return totals.join(fraud_users, key, "left").select(
        *key, "transactions", "fraud_transactions",
        (F.col("fraud_transactions") / F.col("transactions")).alias("fraud_rate"),
        F.coalesce("fraud_users", F.lit(0)).alias("fraud_users"),
        usd["amount"].alias("total_amount_usd"), usd["fraud_amount"].alias("fraud_amount_usd"),
        fraud_share_percent(F.col("fraud_amount"), F.col("amount")).alias("fraud_amount_percentage"),
        "unconverted_transactions",
    )
