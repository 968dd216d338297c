"""Small raw tables built by the tests, with odd rows on purpose."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fraudlake.schemas import RAW_SCHEMA


def ts(day: int, hour: int, minute: int = 0, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute)


def raw_row(source_id, when, tid, user, amount, currency, ttype, category, merchant, fraud,
            risk, country, created=None, city=None, device=None):
    location = None if country == "<null blob>" else json.dumps(
        {"country": country} if city is None else {"country": country, "city": city})
    return (
        source_id, when, tid, user,
        None if amount is None else Decimal(amount),
        currency, ttype, category, merchant, fraud,
        None if risk is None else Decimal(risk),
        location,
        None if device is None else json.dumps(device),
        None,
        created or when + dt.timedelta(minutes=5),
    )


def edge_raw(spark: SparkSession) -> DataFrame:
    """Eleven rows covering thresholds, ties, duplicates and invalid values.

    Made up for the tests: 7 January 2024 is a Sunday; quotes in ids and
    currencies are significant spaces.
    """
    rows = [
        raw_row("a1", ts(7, 23), "tx1", "user1", "100.00", " usd ", "DEBIT", "Grocery", "m1",
                False, "0.400", "USA"),
        raw_row("a2", ts(8, 1), "tx2", "user1", "-1000.00", "EUR", "credit", "online", "m2",
                True, "0.700", "UK"),
        raw_row("a3", ts(7, 10), " tx3 ", "user2", "50.00", "USD", "debit", "grocery", "m1",
                False, "0.100", "USA"),
        raw_row("a4", ts(7, 10), "tx3", "user2", "99.99", "USD", "debit", "grocery", "m3",
                None, "1.500", "USA"),
        raw_row("a5", ts(7, 9), "tx4", "user3", "20.00", "USD", "debit", "grocery", "m1",
                False, "0.100", "USA"),
        raw_row("a6", ts(7, 9, 30), "tx4", "user3", None, "USD", "debit", "grocery", "m1",
                False, "0.100", "USA"),
        raw_row("a7", ts(8, 12), "  ", "user4", "10.00", "USD", "debit", "grocery", "m1",
                False, "0.100", "USA"),
        raw_row("a8", ts(8, 13), "tx5", "", "10.00", "USD", "debit", "grocery", "m1",
                False, "0.100", "USA"),
        raw_row("a9", ts(8, 14), "tx6", "user5", "10.00", "RUB", "transfer", "travel", "m4",
                True, None, "<null blob>"),
        raw_row("b1", ts(8, 15), "tx7", "user6", "30.00", "EUR", "credit", "online", "m2",
                False, "0.800", "UK"),
        raw_row("b2", ts(8, 16), "tx8", "user6", "60.00", "EUR", "credit", "online", "m2",
                False, "-0.200", "UK"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)
