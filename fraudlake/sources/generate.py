"""Reproducible synthetic transaction documents.

Every random draw is a hash of (seed, row key, field name), so a document
depends only on its key and the seed: the output is the same under any
partitioning or retry, unlike ``rand(seed)``.  Documents are generated from a
DataFrame of keys, so generation is a per-row projection that scales with
the number of keys; :func:`generate_transactions` uses ``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions import timestamp_lit
from fraudlake.schemas import DOCUMENT_SCHEMA

# Document domains of the transaction service.
CURRENCIES = ["USD", "EUR", "RUB"]
TRANSACTION_TYPES = ["debit", "credit", "transfer", "withdrawal", "deposit"]
MERCHANT_CATEGORIES = [
    "grocery", "gas_station", "restaurant", "online", "pharmacy", "entertainment", "travel",
]
COUNTRIES = ["USA", "UK", "Germany", "Russia"]
DEVICE_TYPES = ["mobile", "desktop", "tablet"]
OPERATING_SYSTEMS = ["iOS", "Android", "Windows", "macOS"]
USER_AGENT = "Mozilla/5.0..."
MERCHANT_COUNT = 100
CITY_COUNT = 50
FRAUD_SHARE = 0.05
MAX_BACKDATE_SECONDS = 3600

_TWO_POW_53 = float(2 ** 53)


def _hash(seed: int, key: Column, field: str) -> Column:
    return F.xxhash64(F.lit(seed), key, F.lit(field))


def draw_int(seed: int, key: Column, field: str, low: int, high: int) -> Column:
    """Uniform integer in [low, high]."""
    return (F.pmod(_hash(seed, key, field), F.lit(high - low + 1)) + F.lit(low)).cast("bigint")


def draw_unit(seed: int, key: Column, field: str) -> Column:
    """Uniform double in [0, 1)."""
    return F.pmod(_hash(seed, key, field), F.lit(2 ** 53)).cast("double") / F.lit(_TWO_POW_53)


def draw_uniform(seed: int, key: Column, field: str, low: float, high: float) -> Column:
    return F.lit(low) + draw_unit(seed, key, field) * F.lit(high - low)


def draw_choice(seed: int, key: Column, field: str, values: list[str]) -> Column:
    index = draw_int(seed, key, field, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def store_id(arrival: Column, key: Column) -> Column:
    """24 hex digits: arrival epoch seconds (8) then the 64-bit key (16)."""
    seconds = F.timestamp_diff("SECOND", timestamp_lit("1970-01-01 00:00:00"), arrival)
    return F.lower(F.concat(
        F.lpad(F.hex(seconds), 8, "0"),
        F.lpad(F.hex(key.cast("bigint")), 16, "0"),
    ))


def generated_fields(seed: int, key: Column, as_of: Column) -> dict[str, Column]:
    """Every document field drawn from its domain, keyed by field name."""
    is_fraud = draw_unit(seed, key, "is_fraud") < F.lit(FRAUD_SHARE)
    base = draw_uniform(seed, key, "amount", 10.0, 1000.0)
    factor = draw_uniform(seed, key, "fraud_factor", 2.0, 10.0)
    amount = F.round(F.when(is_fraud, base * factor).otherwise(base), 2)
    backdate = draw_int(seed, key, "backdate", 0, MAX_BACKDATE_SECONDS)
    octets = [draw_int(seed, key, f"ip{i}", 1, 255).cast("string") for i in range(4)]
    return {
        "timestamp": F.timestamp_add("SECOND", -backdate, as_of),
        "transaction_id": F.concat(F.lit("TXN"), key.cast("string")),
        "user_id": F.concat(F.lit("USER"), draw_int(seed, key, "user", 1000, 9999).cast("string")),
        "amount": amount,
        "currency": draw_choice(seed, key, "currency", CURRENCIES),
        "transaction_type": draw_choice(seed, key, "transaction_type", TRANSACTION_TYPES),
        "merchant_category": draw_choice(seed, key, "merchant_category", MERCHANT_CATEGORIES),
        "merchant_name": F.concat(
            F.lit("Merchant_"), draw_int(seed, key, "merchant", 1, MERCHANT_COUNT).cast("string")),
        "location": F.struct(
            draw_choice(seed, key, "country", COUNTRIES).alias("country"),
            F.concat(F.lit("City_"), draw_int(seed, key, "city", 1, CITY_COUNT).cast("string"))
            .alias("city"),
            F.round(draw_uniform(seed, key, "latitude", -90.0, 90.0), 6).alias("latitude"),
            F.round(draw_uniform(seed, key, "longitude", -180.0, 180.0), 6).alias("longitude"),
        ),
        "device_info": F.struct(
            draw_choice(seed, key, "device_type", DEVICE_TYPES).alias("device_type"),
            draw_choice(seed, key, "os", OPERATING_SYSTEMS).alias("os"),
            F.concat_ws(".", *octets).alias("ip_address"),
        ),
        "is_fraud": is_fraud,
        "risk_score": F.round(draw_unit(seed, key, "risk"), 3),
        "metadata": F.struct(
            F.concat(F.lit("SESS"), draw_int(seed, key, "session", 10000, 99999).cast("string"))
            .alias("session_id"),
            F.lit(USER_AGENT).alias("user_agent"),
        ),
    }


def documents_from_keys(keys: DataFrame, seed: int, key: str = "key", as_of: str = "as_of",
                        overrides: dict[str, Column] | None = None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """One synthetic document per row of ``keys`` (a unique bigint key and an
    arrival time), in one projection.  The store id encodes the arrival time
    and the key; ``overrides`` replace generated fields and ``keep`` carries
    input columns through."""
    k, t = F.col(key), F.col(as_of)
    fields = generated_fields(seed, k, t)
    fields.update(overrides or {})
    return keys.select(
        *keep,
        store_id(t, k).alias("doc_id"),
        *[fields[f.name].cast(f.dataType).alias(f.name) for f in DOCUMENT_SCHEMA.fields[1:]],
    )


def generate_transactions(spark: SparkSession, n: int, seed: int, as_of: str,
                          partitions: int | None = None) -> DataFrame:
    """``n`` synthetic nested documents stamped up to an hour before ``as_of``.

    Transaction ids derive from the row number, so they never collide.
    """
    keys = spark.range(0, n, numPartitions=partitions).select(
        (F.col("id") + F.lit(100000)).alias("key"), timestamp_lit(as_of).alias("as_of")
    )
    return documents_from_keys(keys, seed)


def scheduled_documents(spark: SparkSession, start: str, end: str, per_run: int, seed: int,
                        hours: int = 2) -> DataFrame:
    """``per_run`` synthetic documents for every run of a schedule, with ``run_at`` and ``item_no``.

    Runs happen every ``hours`` hours after ``start``, up to and including
    ``end``; their documents are stamped up to an hour before.  Store and
    transaction ids name run, seed and item, so that equal calls give equal
    documents and calls with other seeds never share an id.
    """
    if not (0 <= seed < 2 ** 32 and 0 <= per_run < 2 ** 32):
        raise ValueError("seed and per_run must fit into 32 bits")
    first, last = (dt.datetime.fromisoformat(moment) for moment in (start, end))
    runs = max(0, (last - first) // dt.timedelta(hours=hours))
    run, item = F.floor(F.col("id") / F.lit(max(1, per_run))), F.col("id") % F.lit(max(1, per_run)) + 1
    keys = spark.range(runs * per_run).select(
        F.timestamp_add("HOUR", (run + 1) * hours, timestamp_lit(start)).alias("run_at"), item.alias("item_no"))
    seconds = F.timestamp_diff("SECOND", timestamp_lit("1970-01-01 00:00:00"), F.col("run_at"))
    number = F.concat(F.lpad(seconds.cast("string"), 10, "0"), F.lpad(F.lit(str(seed)), 10, "0"), F.lpad(F.col("item_no").cast("string"), 10, "0"))
    docs = documents_from_keys(
        keys.withColumn("key", F.xxhash64("run_at", "item_no")), seed, as_of="run_at",
        overrides={"transaction_id": F.concat(F.lit("TXN"), number)}, keep=("run_at", "item_no"))
    return docs.withColumn("doc_id", store_id(
        F.col("run_at"), F.shiftleft(F.lit(seed).cast("bigint"), 32) + F.col("item_no")))
