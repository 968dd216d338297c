"""Dashboard queries over the flat transaction table, as stored.

The dashboard reads the raw table directly: no cleaning and no deduplication,
so NULL and case or spacing variants are groups of their own.  Each query is
one scan with column pruning, a partial (map-side) aggregation and, for the
top-k panels, ``TakeOrderedAndProject`` instead of a global sort.  Fraud
percentages here are percents (0 to 100), unlike the warehouse fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions import decimal_lit, floor_to_minutes, timestamp_lit

# Traffic-light thresholds for the fraud percent: yellow from 5, red from 10.
STATUS_YELLOW_FROM = "5"
STATUS_RED_FROM = "10"

DEFAULT_RANGE_START = "2026-03-30 00:00:00"
DEFAULT_RANGE_END = "2026-03-31 00:00:00"


def percent_of(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 x part / whole rounded half-up to ``scale`` places, exactly; 0 when whole is 0."""
    exact = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.coalesce(F.round(exact, scale), F.lit(0)).cast(f"decimal({5 + scale},{scale})")


def fraud_status(percent: Column) -> Column:
    return (
        F.when(percent >= decimal_lit(STATUS_RED_FROM, 7, 2), F.lit("red"))
        .when(percent >= decimal_lit(STATUS_YELLOW_FROM, 7, 2), F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def dashboard_kpis(txns: DataFrame) -> DataFrame:
    """Total count, fraud count, fraud percent with its status, total amount."""
    counts = txns.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        F.coalesce(F.sum("amount"), decimal_lit("0", 25, 2)).cast("decimal(25,2)").alias("total_amount"),
    )
    pct = percent_of(F.col("fraud_count"), F.col("total_count"))
    return counts.select(
        "total_count",
        "fraud_count",
        pct.alias("fraud_percent"),
        "total_amount",
        fraud_status(pct).alias("status"),
    )


def count_over_time(txns: DataFrame, start: str = DEFAULT_RANGE_START,
                    end: str = DEFAULT_RANGE_END) -> DataFrame:
    """Rows per exact event timestamp within [start, end], ascending."""
    return (
        txns.filter(F.col("timestamp").between(timestamp_lit(start), timestamp_lit(end)))
        .groupBy(F.col("timestamp").alias("time"))
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy("time")
    )


def hourly_transaction_counts(txns: DataFrame) -> DataFrame:
    """Transactions, fraud transactions and amount per hour of event time."""
    return (
        txns.filter(F.col("timestamp").isNotNull())
        .groupBy(floor_to_minutes("timestamp", 60).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
            F.coalesce(F.sum("amount"), decimal_lit("0", 25, 2)).cast("decimal(25,2)")
            .alias("total_amount"),
        )
        .orderBy("hour_start")
    )


def count_by_type(txns: DataFrame) -> DataFrame:
    """Rows per transaction type as stored."""
    return txns.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("value"))


def fraud_by_category(txns: DataFrame) -> DataFrame:
    """Fraud-labelled rows per merchant category, largest first, zeros kept."""
    return (
        txns.groupBy("merchant_category")
        .agg(F.count_if(F.col("is_fraud")).cast("int").alias("fraud_count"))
        .orderBy(F.col("fraud_count").desc(), F.col("merchant_category").asc_nulls_last())
    )


def risk_by_category(txns: DataFrame) -> DataFrame:
    """Mean stored risk score and row count per category, highest mean first."""
    return (
        txns.groupBy("merchant_category")
        .agg(
            F.avg(F.col("risk_score").cast("double")).alias("avg_risk_score"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
        .orderBy(F.col("avg_risk_score").desc_nulls_first(), F.col("merchant_category").asc_nulls_last())
    )


RECENT_COLUMNS = [
    "transaction_id", "timestamp", "user_id", "amount", "currency", "transaction_type",
    "merchant_category", "is_fraud", "risk_score",
]


def recent_transactions(txns: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` newest rows (ties: greater source_id first), as stored."""
    return (
        txns.orderBy(F.col("timestamp").desc_nulls_last(), F.col("source_id").desc())
        .limit(limit)
        .select(*RECENT_COLUMNS)
    )


def top_users(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` user ids with the most rows (ties: user id ascending, NULL last)."""
    return (
        txns.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(F.col("transaction_count").desc(), F.col("user_id").asc_nulls_last())
        .limit(k)
    )


# DuckDB statements over the ``txn_raw`` view, by query name.
ORACLES = {
    "dashboard_kpis": """
select count(*) as total_count,
    count(*) filter (where is_fraud) as fraud_count,
    cast(coalesce(round(cast(count(*) filter (where is_fraud) as decimal(20,0)) * 100
        / nullif(count(*), 0), 2), 0) as decimal(7,2)) as fraud_percent,
    cast(coalesce(sum(amount), 0) as decimal(25,2)) as total_amount,
    case when coalesce(round(cast(count(*) filter (where is_fraud) as decimal(20,0)) * 100
        / nullif(count(*), 0), 2), 0) >= 10 then 'red'
         when coalesce(round(cast(count(*) filter (where is_fraud) as decimal(20,0)) * 100
        / nullif(count(*), 0), 2), 0) >= 5 then 'yellow' else 'green' end as status
from txn_raw
""",
    "count_over_time": """
select timestamp as time, count(*) as transactions from txn_raw
where timestamp between timestamp '2026-03-30 00:00:00' and timestamp '2026-03-31 00:00:00'
group by timestamp
""",
    "hourly_transaction_counts": """
select date_trunc('hour', timestamp) as hour_start, count(*) as transactions,
    count(*) filter (where is_fraud) as fraud_transactions,
    cast(coalesce(sum(amount), 0) as decimal(25,2)) as total_amount
from txn_raw where timestamp is not null group by 1
""",
    "count_by_type": """
select transaction_type, count(*) as value from txn_raw group by transaction_type
""",
    "fraud_by_category": """
select merchant_category, cast(count(*) filter (where is_fraud) as integer) as fraud_count
from txn_raw group by merchant_category
""",
    "risk_by_category": """
select merchant_category, avg(cast(risk_score as double)) as avg_risk_score,
    count(*) as transaction_count
from txn_raw group by merchant_category
""",
    "recent_transactions": """
select transaction_id, timestamp, user_id, amount, currency, transaction_type, merchant_category,
    is_fraud, risk_score
from txn_raw order by timestamp desc nulls last, source_id desc limit 50
""",
    "top_users": """
select user_id, count(*) as transaction_count from txn_raw group by user_id
order by transaction_count desc, user_id asc nulls last limit 10
""",
}
