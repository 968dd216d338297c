"""Fraud breakdowns over the normalized layer.

Fraud labels cluster at night and on some devices, and concentrate on some
merchants; these breakdowns show where.  Each is one partial (map-side)
aggregation over a few columns of the normalized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions import as_double, decimal_lit
from fraudlake.operators.marts import fraud_share_percent


def _fraud_measures():
    n = F.count(F.lit(1))
    fraud = F.count_if(F.col("is_fraud"))
    return [
        n.alias("transactions"),
        fraud.alias("fraud_transactions"),
        (as_double(fraud) / as_double(n)).alias("fraud_rate"),
    ]


def fraud_rate_by_hour_and_device(normalized: DataFrame) -> DataFrame:
    """Transactions, fraud transactions and fraud rate (a fraction) per hour
    of day and device type; a NULL device type is a group of its own."""
    return normalized.groupBy("transaction_hour", "device_type").agg(*_fraud_measures())


def merchant_fraud_profile(normalized: DataFrame, min_transactions: int = 1) -> DataFrame:
    """Per merchant: volume, fraud count and rate, total and fraud amount and
    the share of money in fraud, for merchants with at least
    ``min_transactions`` rows."""
    total = F.sum("amount").cast("decimal(25,2)")
    fraud_amount = F.coalesce(F.sum(F.when(F.col("is_fraud"), F.col("amount"))),
                              decimal_lit("0", 25, 2)).cast("decimal(25,2)")
    return (
        normalized.groupBy("merchant_name")
        .agg(*_fraud_measures(), total.alias("total_amount"), fraud_amount.alias("fraud_amount"))
        .filter(F.col("transactions") >= min_transactions)
        .withColumn("fraud_amount_percentage",
                    fraud_share_percent(F.col("fraud_amount"), F.col("total_amount")))
    )
