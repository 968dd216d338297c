"""Normalized (operational) layer: valid staged rows with bands and load stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions import band, decimal_lit, timestamp_lit
from fraudlake.schemas import NORMALIZED_COLUMNS

# Amount bands: 'high' from 1000, 'medium' from 100, else 'low'.
AMOUNT_BANDS = [("1000", "high"), ("100", "medium")]
# Risk bands: 'high_risk' from 0.7, 'medium_risk' from 0.4, else 'low_risk'.
RISK_BANDS = [("0.7", "high_risk"), ("0.4", "medium_risk")]


def amount_category(amount: Column) -> Column:
    return band(amount, [(decimal_lit(v, 15, 2), label) for v, label in AMOUNT_BANDS], "low")


def risk_category(score: Column) -> Column:
    return band(score, [(decimal_lit(v, 5, 3), label) for v, label in RISK_BANDS], "low_risk")


def keep_valid(staged: DataFrame) -> DataFrame:
    """Rows whose three validity flags all hold."""
    return staged.filter(
        F.col("is_valid_transaction_id") & F.col("is_valid_user_id") & F.col("is_valid_amount")
    )


def normalize(staged: DataFrame, loaded_at: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid staged rows with bands, event date and the given load time.

    Extra columns of ``staged`` are dropped unless named in ``carry``.
    """
    return with_bands(keep_valid(staged), loaded_at, carry)


def with_bands(staged: DataFrame, loaded_at: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """All staged rows, valid or not, with the columns of the normalized layer."""
    return staged.select(
        *carry,
        *[c for c in NORMALIZED_COLUMNS if c not in (
            "amount_category", "risk_category", "transaction_date", "loaded_at")],
        amount_category(F.col("amount")).alias("amount_category"),
        risk_category(F.col("risk_score")).alias("risk_category"),
        F.to_date("transaction_timestamp").alias("transaction_date"),
        loaded_at.cast("timestamp_ntz").alias("loaded_at"),
    )


def normalized_transactions(staged: DataFrame, run_ts: str) -> DataFrame:
    """The normalized layer (29 columns): one load time for the whole run."""
    return normalize(staged, timestamp_lit(run_ts))
