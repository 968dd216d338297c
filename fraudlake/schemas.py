"""Declared schemas of the inputs and the column order of every layer.

Schemas are declared, never inferred: a scan with an explicit schema reads
only the named columns and gives a stable type to every field even when a
file or a JSON line lacks it.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION_TYPE = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

DEVICE_TYPE = T.StructType([
    T.StructField("device_type", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("ip_address", T.StringType()),
])

METADATA_TYPE = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

# Fields of a transaction document other than its store id, in stored order.
DOCUMENT_FIELDS = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("location", LOCATION_TYPE),
    T.StructField("device_info", DEVICE_TYPE),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("metadata", METADATA_TYPE),
])

DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType())] + DOCUMENT_FIELDS.fields)

# The nested objects of a document and the keys each one is expected to hold.
DOCUMENT_OBJECTS = {
    "location": [f.name for f in LOCATION_TYPE.fields],
    "device_info": [f.name for f in DEVICE_TYPE.fields],
    "metadata": [f.name for f in METADATA_TYPE.fields],
}

# Raw JSON column for each nested object.
JSON_COLUMNS = {
    "location_json": DOCUMENT_OBJECTS["location"],
    "device_info_json": DOCUMENT_OBJECTS["device_info"],
    "metadata_json": DOCUMENT_OBJECTS["metadata"],
}

RAW_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(15, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("risk_score", T.DecimalType(5, 3)),
    T.StructField("location_json", T.StringType()),
    T.StructField("device_info_json", T.StringType()),
    T.StructField("metadata_json", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Rows a load could not fit into the raw table, with the reasons joined by ';'.
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("source_id", T.StringType()), T.StructField("reason", T.StringType())]
    + [f for f in RAW_SCHEMA.fields if f.name != "source_id"]
)

# Length limits of the raw table's text columns, in characters.
RAW_TEXT_LIMITS = {
    "transaction_id": 100,
    "user_id": 100,
    "currency": 10,
    "transaction_type": 50,
    "merchant_category": 100,
    "merchant_name": 255,
}

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STAGED_COLUMNS = [
    "transaction_id", "user_id", "amount", "currency", "transaction_type",
    "merchant_category", "merchant_name", "country", "city", "latitude", "longitude",
    "device_type", "os", "ip_address", "is_fraud", "risk_score", "transaction_timestamp",
    "session_id", "user_agent", "transaction_epoch", "transaction_hour",
    "transaction_day_of_week", "is_valid_transaction_id", "is_valid_user_id",
    "is_valid_amount",
]

NORMALIZED_COLUMNS = [
    "transaction_id", "user_id", "amount", "currency", "transaction_type",
    "merchant_category", "merchant_name", "country", "city", "latitude", "longitude",
    "device_type", "os", "ip_address", "is_fraud", "risk_score", "transaction_timestamp",
    "transaction_epoch", "transaction_hour", "transaction_day_of_week", "session_id",
    "user_agent", "is_valid_transaction_id", "is_valid_user_id", "is_valid_amount",
    "amount_category", "risk_category", "transaction_date", "loaded_at",
]

DAILY_KEY = ["transaction_date", "currency", "transaction_type", "merchant_category", "country"]

DAILY_COLUMNS = DAILY_KEY + [
    "total_transactions", "unique_users", "unique_merchants", "total_amount", "avg_amount",
    "min_amount", "max_amount", "median_amount", "fraud_transactions", "fraud_amount",
    "fraud_rate", "avg_risk_score", "max_risk_score", "high_amount_transactions",
    "medium_amount_transactions", "low_amount_transactions", "high_risk_transactions",
    "medium_risk_transactions", "low_risk_transactions", "unique_device_types", "unique_os",
    "last_loaded_at", "unique_key",
]

USER_COLUMNS = [
    "user_id", "total_transactions", "first_transaction_date", "last_transaction_date",
    "customer_lifetime_days", "total_spent", "avg_transaction_amount",
    "min_transaction_amount", "max_transaction_amount", "currencies_used",
    "most_used_currency", "transaction_types_used", "most_common_transaction_type",
    "merchant_categories_used", "unique_merchants", "most_common_merchant_category",
    "countries_used", "cities_used", "most_common_country", "fraud_transactions_count",
    "fraud_amount_total", "fraud_rate", "avg_risk_score", "max_risk_score",
    "device_types_used", "os_used", "most_used_device_type", "most_active_hour",
    "most_active_day_of_week", "last_loaded_at",
]

FRAUD_ANALYSIS_COLUMNS = [
    "analysis_type", "dimension_value", "currency", "country", "merchant_category",
    "transaction_type", "total_transactions", "fraud_count", "fraud_amount", "fraud_rate",
    "avg_risk_score", "max_risk_score", "fraud_amount_percentage", "last_loaded_at",
]

SUMMARY_COLUMNS = [
    "summary_type", "period", "days_analyzed", "total_transactions", "total_users",
    "total_amount", "avg_transaction_amount", "total_fraud_transactions",
    "total_fraud_amount", "overall_fraud_rate", "overall_avg_risk_score",
    "overall_max_risk_score",
]

STATS_COLUMNS = [
    "total_transactions", "fraud_transactions", "fraud_rate", "total_amount", "avg_amount",
    "unique_users",
]


# Types of the normalized layer, for creating it empty.
NORMALIZED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(15, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("device_type", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("risk_score", T.DecimalType(5, 3)),
    T.StructField("transaction_timestamp", T.TimestampNTZType()),
    T.StructField("transaction_epoch", T.DecimalType(18, 6)),
    T.StructField("transaction_hour", T.IntegerType()),
    T.StructField("transaction_day_of_week", T.IntegerType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("is_valid_transaction_id", T.BooleanType()),
    T.StructField("is_valid_user_id", T.BooleanType()),
    T.StructField("is_valid_amount", T.BooleanType()),
    T.StructField("amount_category", T.StringType()),
    T.StructField("risk_category", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
