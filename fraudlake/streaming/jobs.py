"""Structured Streaming jobs over arriving documents and raw loads.

Sources are file streams over a folder (or glob) of Parquet files read with a
declared schema; every new file is new input.  Sinks are ``foreachBatch``
functions that write one committed folder per micro-batch id, so a replayed
micro-batch rewrites its own folder instead of adding rows twice, and the
streaming checkpoint records which files were consumed, so a restart resumes
where the last committed micro-batch ended.  Queries run with the
``availableNow`` trigger: they process everything present and stop, which is
how a scheduled incremental job runs; with a processing-time trigger the same
code runs continuously.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fraudlake.operators.dashboard import percent_of
from fraudlake.operators.marts import fraud_analysis, transaction_summary
from fraudlake.plans.incremental import refresh_affected
from fraudlake.schemas import RAW_SCHEMA, STATS_COLUMNS
from fraudlake.sources.ingest import load_documents, new_rows
from fraudlake.sources.store import AppendOnlyTable, TableStore


def file_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_time() -> str:
    """The start time of a micro-batch, naive UTC with microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def stream_batch(checkpoint: str, batch_id: int) -> str:
    """A batch's key in a table that several streams may append to, as each counts its batches from 0."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_key(batch_id)}"


# -- documents into the raw table --------------------------------------------------------

def stream_ingest_documents(documents: DataFrame, raw: AppendOnlyTable,
                            quarantine: AppendOnlyTable, checkpoint: str) -> StreamingQuery:
    """Load each micro-batch of documents into the raw table with the batch
    load's rules; ``created_at`` is the micro-batch start time."""
    def load(batch: DataFrame, batch_id: int) -> None:
        load_documents(batch, raw, quarantine, batch_time(), stream_batch(checkpoint, batch_id))

    return _run(documents, load, checkpoint, "ingest_documents")


# -- raw loads into the warehouse and marts ----------------------------------------------

def stream_refresh_marts(raw_loads: DataFrame, raw: AppendOnlyTable, store: TableStore,
                         checkpoint: str) -> StreamingQuery:
    """Keep normalized, daily, user and mart tables equal to full rebuilds.

    Each micro-batch is appended to the raw table, then the late-data-safe
    refresh recomputes only the dates and users the batch touches, and both
    marts are rebuilt from the (small) warehouse tables.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        run_ts = batch_time()
        appended = raw.append(batch.select(*RAW_SCHEMA.fieldNames()), stream_batch(checkpoint, batch_id))
        tables = refresh_affected(store, appended, run_ts, [run_ts])
        store.write(fraud_analysis(tables["daily"], tables["users"]), "fraud_analysis")
        store.write(transaction_summary(tables["daily"], tables["users"]), "summary")

    return _run(raw_loads, refresh, checkpoint, "refresh_marts")


# -- windowed dashboard counters -----------------------------------------------------------

WINDOW_KPI_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("fraud_count", T.LongType()),
    T.StructField("total_amount", T.DecimalType(25, 2)),
    T.StructField("batch", T.StringType()),
])


def window_counts(raw_stream: DataFrame, window: str = "1 hour", lateness: str = "1 hour"
                  ) -> DataFrame:
    """Count, fraud count and amount per tumbling event-time window.

    Watermarks need a zoned timestamp, so the naive UTC event time is cast to
    one (the session zone is UTC) and back for output.  State for windows
    older than the watermark is dropped, which bounds the state store.
    """
    events = raw_stream.select(
        F.col("timestamp").cast("timestamp").alias("event_time"), "is_fraud", "amount"
    ).filter(F.col("event_time").isNotNull())
    return (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            F.count_if(F.col("is_fraud")).alias("fraud_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("total_amount"),
        )
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "total_count", "fraud_count", "total_amount",
        )
    )


def stream_window_kpis(raw_stream: DataFrame, sink: AppendOnlyTable, checkpoint: str,
                       window: str = "1 hour", lateness: str = "1 hour") -> StreamingQuery:
    """Write every micro-batch's updated windows; the latest row per window wins.

    Update mode emits open windows too, so the final windows are present when
    the stream stops rather than waiting for a watermark that never passes.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        sink.append(batch.withColumn("batch", F.lit(key)), key)

    query = (
        window_counts(raw_stream, window, lateness).writeStream.queryName("window_kpis")
        .outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_windows(sink: AppendOnlyTable) -> DataFrame:
    """The newest value of every window, with its fraud percent."""
    rows = sink.read()
    latest = rows.groupBy("window_start").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["window_start", "batch"]).select(
        "window_start", "window_end", "total_count", "fraud_count",
        percent_of(F.col("fraud_count"), F.col("total_count")).alias("fraud_percent"),
        "total_amount",
    )


# -- running service statistics --------------------------------------------------------------

SEEN_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("amount", T.DoubleType()),
])
SEEN_USERS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType())])
STATS_DELTA_SCHEMA = T.StructType([
    T.StructField("documents", T.LongType()),
    T.StructField("fraud", T.LongType()),
    T.StructField("amount_sum", T.DecimalType(38, 8)),
    T.StructField("amount_count", T.LongType()),
    T.StructField("new_users", T.LongType()),
])


class RunningStats:
    """Exact running statistics over a document stream.

    State lives in three append-only tables: documents seen (by ``doc_id``),
    users seen, and one row of additive deltas per micro-batch.  A batch
    counts only documents and users not seen before, so a document exported
    again adds nothing, and every table is written per batch id, so a replayed
    batch replaces its own rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.docs = AppendOnlyTable(spark, f"{root}/seen_documents", SEEN_DOCS_SCHEMA)
        self.users = AppendOnlyTable(spark, f"{root}/seen_users", SEEN_USERS_SCHEMA)
        self.deltas = AppendOnlyTable(spark, f"{root}/deltas", STATS_DELTA_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        # Only seen ids inside the batch's id range can match (ids start with
        # the arrival time), so the anti join reads just those.
        fresh = new_rows(batch.select(*SEEN_DOCS_SCHEMA.fieldNames()),
                         self.docs.read(exclude_batch=key), "doc_id")
        fresh = self.docs.append(fresh, key)
        new_users = fresh.select("user_id").filter(F.col("user_id").isNotNull()).distinct().join(
            self.users.read(exclude_batch=key), "user_id", "left_anti")
        new_users = self.users.append(new_users, key)
        delta = fresh.agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(F.col("is_fraud")).alias("fraud"),
            F.sum(F.col("amount").cast("decimal(30,8)")).cast("decimal(38,8)").alias("amount_sum"),
            F.count("amount").alias("amount_count"),
        ).withColumn("new_users", F.lit(new_users.count()).cast("bigint"))
        self.deltas.append(delta, key)

    def current(self) -> DataFrame:
        """The statistics over everything seen so far, as the service reports them."""
        totals = self.deltas.read().agg(
            F.coalesce(F.sum("documents"), F.lit(0)).cast("bigint").alias("total_transactions"),
            F.coalesce(F.sum("fraud"), F.lit(0)).cast("bigint").alias("fraud_transactions"),
            F.sum("amount_sum").alias("_sum"),
            F.coalesce(F.sum("amount_count"), F.lit(0)).alias("_n"),
            F.coalesce(F.sum("new_users"), F.lit(0)).cast("bigint").alias("unique_users"),
        )
        rate = F.try_divide(F.col("fraud_transactions").cast("decimal(20,0)") * F.lit(100),
                            F.col("total_transactions").cast("decimal(20,0)"))
        return totals.select(
            "total_transactions", "fraud_transactions",
            F.coalesce(F.round(rate, 2), F.lit(0)).cast("double").alias("fraud_rate"),
            F.coalesce(F.round(F.col("_sum"), 2), F.lit(0)).cast("double").alias("total_amount"),
            F.coalesce(F.round(F.try_divide(F.col("_sum"), F.col("_n")), 2), F.lit(0))
            .cast("double").alias("avg_amount"),
            "unique_users",
        ).select(*STATS_COLUMNS)


def stream_transaction_stats(documents: DataFrame, state: RunningStats, checkpoint: str
                             ) -> StreamingQuery:
    return _run(documents, state.update, checkpoint, "transaction_stats")


# DuckDB statement over ``txn_raw`` giving the windows of one micro-batch that
# holds every row (nothing is late then), used to cross-check the plan.
WINDOW_KPIS_ONE_BATCH_SQL = """
select date_trunc('hour', timestamp) as window_start,
    date_trunc('hour', timestamp) + interval 1 hour as window_end,
    count(*) as total_count,
    count(*) filter (where is_fraud) as fraud_count,
    cast(coalesce(round(cast(count(*) filter (where is_fraud) as decimal(20,0)) * 100
        / count(*), 2), 0) as decimal(7,2)) as fraud_percent,
    cast(coalesce(sum(amount), 0) as decimal(25,2)) as total_amount
from txn_raw where timestamp is not null group by 1
"""
