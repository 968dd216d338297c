"""Audits that explain what the layers do to the data.

They report, rather than repair: which raw rows deduplication drops, which
staged rows normalization rejects, which JSON blobs lose information in
staging, how totals reconcile across layers, which daily merge keys collide,
how fresh each load was, which documents a time-filtered extraction misses,
how the JSON schemas drift, and which days' volumes are anomalous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.functions import (
    floor_to_minutes,
    seconds_between,
    strip_spaces,
    timestamp_lit,
)
from fraudlake.functions.jsontext import is_decimal_text, json_text_fields, object_keys
from fraudlake.operators.service import distinct_documents
from fraudlake.operators.staging import latest_per_key
from fraudlake.schemas import DAILY_KEY, JSON_COLUMNS

COORDINATE_KEYS = ("latitude", "longitude")


# -- deduplication and rejection ---------------------------------------------------

def dropped_by_dedup(raw: DataFrame, run_ts: str) -> DataFrame:
    """Every raw row that loses staging's deduplication, with its winner.

    Winners are found with the same ordering as staging; each loser is then
    joined to its winner on the trimmed id, NULL matching NULL.  The winner
    side holds one row per id, so a hot id (all NULL ids, say) is a skewed
    join key on one side only, which adaptive execution splits.
    """
    versions = raw.select(
        "source_id",
        strip_spaces("transaction_id").alias("transaction_id"),
        "timestamp",
        F.coalesce(F.col("timestamp"), timestamp_lit(run_ts)).alias("transaction_timestamp"),
    )
    winners = latest_per_key(versions).select(
        F.col("transaction_id").alias("w_transaction_id"),
        F.col("source_id").alias("winner_source_id"),
        F.col("timestamp").alias("winner_timestamp"),
    )
    joined = versions.join(
        winners, versions["transaction_id"].eqNullSafe(winners["w_transaction_id"]), "inner"
    )
    return joined.filter(F.col("source_id") != F.col("winner_source_id")).select(
        "source_id", "transaction_id", "timestamp", "winner_source_id", "winner_timestamp"
    )


def rejected_transactions(staged: DataFrame) -> DataFrame:
    """Staged rows that normalization drops, with the failed checks in order."""
    reasons = F.filter(
        F.array(
            F.when(~F.col("is_valid_transaction_id"), F.lit("invalid_transaction_id")),
            F.when(~F.col("is_valid_user_id"), F.lit("invalid_user_id")),
            F.when(~F.col("is_valid_amount"), F.lit("invalid_amount")),
        ),
        lambda x: x.isNotNull(),
    )
    return staged.select("transaction_id", "user_id", "amount", reasons.alias("reasons")).filter(
        F.size("reasons") > 0
    )


# -- JSON blobs -----------------------------------------------------------------------

def json_blob_errors(raw: DataFrame) -> DataFrame:
    """Problems in the raw JSON columns that staging turns into NULLs.

    One row per raw row, column and problem: ``null_blob``,
    ``missing_key:K`` for each expected key absent from an object (a key
    holding JSON null is present) and ``not_numeric:K`` for a coordinate whose
    value is present, not null, and not a decimal number.
    """
    per_column: list[Column] = []
    for column, keys in JSON_COLUMNS.items():
        present = F.coalesce(object_keys(column), F.array().cast("array<string>"))
        values = json_text_fields(column, keys)
        problems = [F.when(F.col(column).isNull(), F.lit("null_blob"))]
        for key in keys:
            problems.append(
                F.when(F.col(column).isNotNull() & ~F.array_contains(present, key),
                       F.lit(f"missing_key:{key}"))
            )
        for key in keys:
            if key in COORDINATE_KEYS:
                text = values[key]
                problems.append(
                    F.when(text.isNotNull() & ~is_decimal_text(text), F.lit(f"not_numeric:{key}"))
                )
        found = F.filter(F.array(*problems), lambda x: x.isNotNull())
        per_column.append(F.transform(found, _tag_with_column(column)))
    exploded = raw.select("source_id", F.explode(F.concat(*per_column)).alias("p"))
    return exploded.select("source_id", "p.column_name", "p.problem")


def _tag_with_column(column: str):
    """A one-argument lambda for ``transform`` pairing a problem with its column."""
    def tag(problem: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), problem.alias("problem"))
    return tag


_VARIANT_TYPES = [
    ("VOID", "null"),
    ("STRING", "string"),
    ("BOOLEAN", "boolean"),
    ("OBJECT", "object"),
    ("ARRAY", "array"),
]


def json_type_name(variant_schema: Column) -> Column:
    """The JSON type of a value from its variant schema text."""
    expr = None
    for prefix, name in _VARIANT_TYPES:
        cond = variant_schema.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("number"))


def json_key_types(spark: SparkSession, raw: DataFrame, side: Column) -> DataFrame:
    """(side, column_name, json_key, json_type) for every top-level key of every blob."""
    parts = []
    for column in JSON_COLUMNS:
        blobs = raw.select(side.alias("side"), F.col(column).alias("blob")).filter(
            F.col("blob").isNotNull()
        )
        exploded = spark.sql(
            "SELECT b.side, e.key AS json_key, schema_of_variant(e.value) AS variant_type "
            "FROM {blobs} b, LATERAL variant_explode(try_parse_json(b.blob)) e "
            "WHERE e.key IS NOT NULL",
            blobs=blobs,
        )
        parts.append(exploded.withColumn("column_name", F.lit(column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("side", "column_name", "json_key",
                      json_type_name(F.col("variant_type")).alias("json_type"))


def schema_drift(spark: SparkSession, raw: DataFrame, cutoff: str) -> DataFrame:
    """Keys added, removed or retyped in the JSON columns across a load cutoff.

    Types are collected per (column, key) on each side of the cutoff with
    ``collect_set``, which aggregates map-side; the per-key type sets are tiny.
    """
    side = F.when(F.col("created_at") < timestamp_lit(cutoff), F.lit("before")).otherwise(
        F.lit("after"))
    typed = json_key_types(spark, raw, side)
    sets = typed.groupBy("column_name", "json_key").agg(
        F.sort_array(F.collect_set(F.when(F.col("side") == "before", F.col("json_type"))))
        .alias("before_types"),
        F.sort_array(F.collect_set(F.when(F.col("side") == "after", F.col("json_type"))))
        .alias("after_types"),
    )
    change = (
        F.when(F.size("before_types") == 0, F.lit("added"))
        .when(F.size("after_types") == 0, F.lit("removed"))
        .otherwise(F.lit("retyped"))
    )
    return sets.filter(F.col("before_types") != F.col("after_types")).select(
        "column_name", "json_key", change.alias("change"), "before_types", "after_types"
    )


# -- reconciliation and keys ----------------------------------------------------------

def _layer_row(df: DataFrame, layer: str, transactions: Column, amount: Column,
               fraud: Column) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        transactions.cast("bigint").alias("transaction_count"),
        amount.cast("decimal(35,2)").alias("amount_total"),
        fraud.cast("bigint").alias("fraud_count"),
    ).select(F.lit(layer).alias("layer"), "*")


def layer_reconciliation(raw: DataFrame, staged: DataFrame, normalized: DataFrame,
                         daily: DataFrame, users: DataFrame) -> DataFrame:
    """Row, transaction, amount and fraud totals of every layer, one row each."""
    rows = F.count(F.lit(1))
    parts = [
        _layer_row(raw, "raw", rows, F.sum("amount"), F.count_if(F.col("is_fraud"))),
        _layer_row(staged, "staged", rows, F.sum("amount"), F.count_if(F.col("is_fraud"))),
        _layer_row(normalized, "normalized", rows, F.sum("amount"), F.count_if(F.col("is_fraud"))),
        _layer_row(daily, "daily", F.sum("total_transactions"), F.sum("total_amount"),
                   F.sum("fraud_transactions")),
        _layer_row(users, "users", F.sum("total_transactions"), F.sum("total_spent"),
                   F.sum("fraud_transactions_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_key_collisions(daily: DataFrame) -> DataFrame:
    """Daily groups whose text merge key equals another group's key."""
    sharing = F.count(F.lit(1)).over(Window.partitionBy("unique_key"))
    return (
        daily.select(*DAILY_KEY, "unique_key", sharing.alias("groups_sharing"))
        .filter(F.col("groups_sharing") >= 2)
    )


# -- load timing ----------------------------------------------------------------------

def freshness(raw: DataFrame, sla_seconds: float = 3600.0) -> DataFrame:
    """Per load (distinct ``created_at``): rows, worst lag, rows over the target."""
    lag = seconds_between("timestamp", "created_at")
    return (
        raw.select(F.col("created_at").alias("loaded_at"), lag.alias("lag"))
        .groupBy("loaded_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("lag").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > F.lit(float(sla_seconds))).alias("late_rows"),
        )
        .withColumn("late_share", F.col("late_rows").cast("double") / F.col("rows"))
    )


def arrival_time(doc_id: Column) -> Column:
    """Insertion time encoded in a store id: epoch seconds in the first 8 hex digits."""
    seconds = F.conv(F.substring(doc_id, 1, 8), 16, 10).cast("bigint")
    return F.timestamp_add("SECOND", seconds, timestamp_lit("1970-01-01 00:00:00"))


def extraction_gap_audit(docs: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Per arrival date, documents a time-filtered extraction would never load.

    A document arriving in a half-hour window is extracted only if its event
    time is at or after the window start; backdated documents are missed.
    """
    d = distinct_documents(docs, ["timestamp", "is_fraud"])
    arrival = arrival_time(F.col("doc_id"))
    missed = F.col("timestamp").isNull() | (F.col("timestamp") < floor_to_minutes(arrival, window_minutes))
    flagged = d.select(F.to_date(arrival).alias("arrival_date"), missed.alias("missed"), "is_fraud")
    return (
        flagged.groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(F.col("missed")).alias("missed"),
            F.count_if(F.col("missed") & F.coalesce(F.col("is_fraud"), F.lit(False))).alias("missed_fraud"),
        )
        .withColumn("missed_share", F.col("missed").cast("double") / F.col("documents"))
    )


# -- anomalies ------------------------------------------------------------------------

def metric_anomalies(daily: DataFrame, lookback_days: int = 7, z: float = 3.0) -> DataFrame:
    """Days whose transaction count is more than ``z`` trailing deviations off.

    The series has one row per date, so the trailing window runs over a
    calendar-bounded number of rows whatever the data volume.
    """
    per_day = daily.groupBy("transaction_date").agg(
        F.sum("total_transactions").cast("bigint").alias("value")
    )
    day_no = F.datediff(F.col("transaction_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-lookback_days, -1)
    trailing = per_day.select(
        "transaction_date",
        "value",
        F.avg(F.col("value").cast("double")).over(w).alias("trailing_mean"),
        F.stddev_samp(F.col("value").cast("double")).over(w).alias("trailing_stddev"),
    )
    score = F.when(
        F.col("trailing_stddev").isNotNull() & (F.col("trailing_stddev") != 0),
        (F.col("value") - F.col("trailing_mean")) / F.col("trailing_stddev"),
    )
    return trailing.withColumn("z_score", score).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > F.lit(float(z)), F.lit(False))
    )


def _blob_errors_sql() -> str:
    parts = []
    for column, keys in JSON_COLUMNS.items():
        parts.append(f"select source_id, '{column}' as column_name, 'null_blob' as problem "
                     f"from txn_raw where {column} is null")
        for key in keys:
            parts.append(f"select source_id, '{column}', 'missing_key:{key}' from txn_raw "
                         f"where {column} is not null "
                         f"and not list_contains(coalesce(json_keys({column}), []), '{key}')")
        for key in keys:
            if key in COORDINATE_KEYS:
                text = f"json_extract_string({column}, '$.{key}')"
                parts.append(f"select source_id, '{column}', 'not_numeric:{key}' from txn_raw "
                             f"where {text} is not null and try_cast({text} as decimal(38,10)) is null")
    return "\nunion all\n".join(parts)


ORACLES = {
    "json_blob_errors": _blob_errors_sql(),
    "freshness": """
select created_at as loaded_at, count(*) as rows,
    max(date_diff('microsecond', timestamp, created_at) / 1e6) as max_lag_seconds,
    count(*) filter (where date_diff('microsecond', timestamp, created_at) > 3600000000) as late_rows,
    cast(count(*) filter (where date_diff('microsecond', timestamp, created_at) > 3600000000)
        as double) / count(*) as late_share
from txn_raw group by created_at
""",
    "extraction_gap_audit": """
select cast(arrival as date) as arrival_date, count(*) as documents,
    count(*) filter (where missed) as missed,
    count(*) filter (where missed and coalesce(is_fraud, false)) as missed_fraud,
    cast(count(*) filter (where missed) as double) / count(*) as missed_share
from (
    select *, coalesce(timestamp < time_bucket(interval 30 minute, arrival), true) as missed
    from (
        select distinct on (doc_id) doc_id, timestamp, is_fraud,
            make_timestamp(cast(('0x' || substr(doc_id, 1, 8)) as bigint) * 1000000) as arrival
        from txn_documents
    )
)
group by 1
""",
    "dropped_by_dedup": """
select source_id, transaction_id, timestamp, winner_source_id, winner_timestamp
from (
    select source_id, trim(transaction_id, ' ') as transaction_id, timestamp,
        first_value(source_id) over w as winner_source_id,
        first_value(timestamp) over w as winner_timestamp
    from txn_raw
    window w as (partition by trim(transaction_id, ' ')
                 order by coalesce(timestamp, timestamp '{run_ts}') desc, source_id desc)
)
where source_id <> winner_source_id
""",
}
