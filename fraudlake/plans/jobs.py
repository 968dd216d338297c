"""Job functions: each reads a data folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, reads only what it needs, and returns a lazy
DataFrame (or one read back from a table the job has just published).  Jobs
that publish tables write them under a fresh folder inside the session's
shared checkpoint folder (see :mod:`fraudlake.session`).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake import DEFAULT_RUN_TS
from fraudlake.operators import (
    approx,
    audits,
    breakdowns,
    currency,
    dashboard,
    detection,
    features,
    marts,
    networks,
    quality,
    scoring,
    service,
)
from fraudlake.operators.velocity import velocity_alerts
from fraudlake.plans import history as history_plan
from fraudlake.plans import incremental, ingest, pipeline, replay
from fraudlake.plans.layers import DEFAULT_PUBLISHED, Layers
from fraudlake.schemas import DOCUMENT_SCHEMA, RAW_SCHEMA
from fraudlake.session import configure, named_workspace, new_workspace
from fraudlake.sources import generate, relational
from fraudlake.sources.store import AppendOnlyTable, TableStore
from fraudlake.sources.tables import read_documents, read_raw, read_table, table_path
from fraudlake.streaming import jobs as streams

SCHEMA_DRIFT_CUTOFF = "2026-03-15 00:00:00"
GENERATOR_SEED = 42


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, job))


def _layers(spark: SparkSession, data_dir: str, job: str | None = None,
            run_ts: str = DEFAULT_RUN_TS, publish=DEFAULT_PUBLISHED) -> Layers:
    """Layers over the data folder's raw table.

    A job publishes the tables its result is defined to store, plus the
    layers that more than one later step reads (written once, read many
    times); a layer with a single consumer stays part of the consumer's plan.
    """
    configure(spark)
    store = _store(spark, job) if job else None
    return Layers(read_raw(spark, data_dir), run_ts, store, publish=publish)


# -- layers ---------------------------------------------------------------------

def build_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged layer over ``txn_raw``, published for later layers."""
    return _layers(spark, data_dir, "build_staged", publish=frozenset({"staged"})).staged


def build_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized layer, written partitioned by ``transaction_date``."""
    return _layers(spark, data_dir, "build_normalized", publish=frozenset({"normalized"})).normalized


def build_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily warehouse table, written partitioned by ``transaction_date``."""
    return _layers(spark, data_dir, "build_daily", publish=frozenset({"daily"})).daily


def build_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """User warehouse table keyed by ``user_id``."""
    return _layers(spark, data_dir, "build_user_profiles", publish=frozenset({"users"})).users


# -- marts ----------------------------------------------------------------------

def fraud_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud mart, replacing the stored mart whole."""
    layers = _layers(spark, data_dir, "fraud_analysis",
                     publish=frozenset({"normalized", "fraud_analysis"}))
    return layers.fraud_analysis


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary mart with its historical definitions, stored whole."""
    return _layers(spark, data_dir, "transaction_summary", publish=frozenset({"summary"})).summary


def fraud_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily segments with fraud and their fraud share of money."""
    return marts.fraud_segments(_layers(spark, data_dir).daily)


def high_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users above the fraud-rate or maximum-risk threshold."""
    return marts.high_risk_users(_layers(spark, data_dir).users)


def summary_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary mart with weighted means and the true user count."""
    layers = _layers(spark, data_dir, "summary_weighted", publish=frozenset({"normalized"}))
    return marts.summary_weighted(layers.daily, layers.users)


# -- dashboard, over the flat raw table as stored ----------------------------------------

def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counters: count, fraud count and percent with status, amount."""
    configure(spark)
    return dashboard.dashboard_kpis(read_raw(spark, data_dir))


def count_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact event timestamp in the day before 2026-03-31."""
    configure(spark)
    return dashboard.count_over_time(read_raw(spark, data_dir))


def hourly_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, fraud and amount per hour of event time."""
    configure(spark)
    return dashboard.hourly_transaction_counts(read_raw(spark, data_dir))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored transaction type."""
    configure(spark)
    return dashboard.count_by_type(read_raw(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows per stored merchant category, largest first."""
    configure(spark)
    return dashboard.fraud_by_category(read_raw(spark, data_dir))


def risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored risk score per merchant category, highest first."""
    configure(spark)
    return dashboard.risk_by_category(read_raw(spark, data_dir))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest flat rows."""
    configure(spark)
    return dashboard.recent_transactions(read_raw(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 user ids with the most rows."""
    configure(spark)
    return dashboard.top_users(read_raw(spark, data_dir))


# -- service, over the document collection -----------------------------------------------

def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_documents(spark, table_path(data_dir, "txn_documents"))


def api_transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's overall statistics, exact."""
    return service.transaction_stats(_documents(spark, data_dir))


def approx_stats_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's statistics with an estimated distinct-user count."""
    return service.transaction_stats_approx(_documents(spark, data_dir))


def api_recent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 newest documents without their store id."""
    return service.recent_documents(_documents(spark, data_dir))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents breaking the record rules, with every reason."""
    return service.document_violations(_documents(spark, data_dir))


def extraction_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, documents a half-hourly time-filtered extraction misses."""
    return audits.extraction_gap_audit(_documents(spark, data_dir))


# -- audits over the raw table and the layers --------------------------------------------

def dropped_by_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that lose staging's deduplication, with their winners."""
    configure(spark)
    return audits.dropped_by_dedup(read_raw(spark, data_dir), DEFAULT_RUN_TS)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows that normalization drops, with reasons."""
    return audits.rejected_transactions(_layers(spark, data_dir).staged)


def json_blob_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing blobs, missing keys and non-numeric coordinates in raw JSON."""
    configure(spark)
    return audits.json_blob_errors(read_raw(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON keys added, removed or retyped across the 2026-03-15 load cutoff."""
    configure(spark)
    return audits.schema_drift(spark, read_raw(spark, data_dir), SCHEMA_DRIFT_CUTOFF)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw load, event-to-load lag and rows over the one-hour target."""
    configure(spark)
    return audits.freshness(read_raw(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every layer, to reconcile them."""
    layers = _layers(spark, data_dir, "layer_reconciliation",
                     publish=frozenset({"staged", "normalized"}))
    return audits.layer_reconciliation(
        layers.raw, layers.staged, layers.normalized, layers.daily, layers.users
    )


def daily_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily groups sharing a text merge key."""
    return audits.daily_key_collisions(_layers(spark, data_dir).daily)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose transaction count is far from its trailing 7-day mean."""
    return audits.metric_anomalies(_layers(spark, data_dir).daily)


# -- checks -----------------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with a NULL in a required column."""
    return quality.check_not_null(_layers(spark, data_dir).staged)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed transaction ids repeated in the raw table."""
    configure(spark)
    return quality.check_unique(read_raw(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged currencies and types outside the accepted sets."""
    return quality.check_accepted_values(_layers(spark, data_dir).staged)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw negative amounts and out-of-range risk scores."""
    configure(spark)
    return quality.check_range(read_raw(spark, data_dir))


def check_amount_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily groups with a negative amount measure."""
    return quality.check_amount_signs(_layers(spark, data_dir).daily)


def check_fraud_rate_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily groups with a fraud rate above one."""
    return quality.check_fraud_rate_bound(_layers(spark, data_dir).daily)


def check_daily_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily groups whose stored fraud rate disagrees with their counts."""
    return quality.check_daily_fraud_rate(_layers(spark, data_dir).daily)


def check_user_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored fraud rate disagrees with their counts."""
    return quality.check_user_fraud_rate(_layers(spark, data_dir).users)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 56 rules over every layer, without stopping."""
    layers = _layers(spark, data_dir, "quality_report",
                     publish=frozenset({"staged", "normalized", "daily", "users"}))
    return quality.quality_report({name: layers.layer(name) for name in quality.LAYER_ORDER})


def user_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than two transactions in a rolling hour, from the hour that crossed it."""
    return velocity_alerts(_layers(spark, data_dir).normalized)


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each user's earlier transactions, stored for training and scoring."""
    store = _store(spark, "transaction_features")
    normalized = _layers(spark, data_dir, "transaction_features", publish=frozenset({"normalized"})).normalized
    return store.write(features.transaction_features(normalized), "transaction_features")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks of users linked through shared devices, with their fraud."""
    layers = _layers(spark, data_dir, "linked_accounts", publish=frozenset({"normalized"}))
    return networks.linked_accounts(layers.normalized)


def periodic_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud per day, week and month, with all money in US dollars."""
    normalized = _layers(spark, data_dir, "periodic_fraud_report", publish=frozenset({"normalized"})).normalized
    return currency.periodic_fraud_report(normalized, read_table(spark, data_dir, "fx_rates"))


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every threshold of the risk score detects and falsely flags."""
    return detection.detection_quality(_layers(spark, data_dir).normalized)


# -- ingestion ----------------------------------------------------------------------------

def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new documents into the raw table; returns the appended rows."""
    configure(spark)
    root = new_workspace(spark, "ingest_documents")
    docs = read_documents(spark, table_path(data_dir, "txn_documents"))
    return ingest.ingest_documents(spark, docs, root, data_dir, DEFAULT_RUN_TS).appended


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered, quarantined, inserted and skipped counts of one document load."""
    configure(spark)
    root = new_workspace(spark, "load_audit")
    docs = read_documents(spark, table_path(data_dir, "txn_documents"))
    return ingest.ingest_documents(spark, docs, root, data_dir, DEFAULT_RUN_TS).audit


def read_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed documents of the JSON-lines export; bad lines are quarantined."""
    configure(spark)
    root = new_workspace(spark, "read_document_lines")
    docs, _ = ingest.parse_and_quarantine(spark, read_table(spark, data_dir, "doc_lines"), root)
    return docs


def ingest_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON-lines export into the raw table; returns the appended rows."""
    configure(spark)
    root = new_workspace(spark, "ingest_document_lines")
    export = read_table(spark, data_dir, "doc_lines")
    return ingest.ingest_document_lines(spark, export, root, data_dir, DEFAULT_RUN_TS).appended


def create_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents created from endpoint requests, appended to the collection."""
    configure(spark)
    root = new_workspace(spark, "create_from_requests")
    created, _, _ = ingest.create_documents(
        spark, read_table(spark, data_dir, "txn_requests"), root, data_dir)
    return created


def populate_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """A month of two-hourly generated documents, appended to the document collection."""
    configure(spark)
    created, _ = ingest.populate_collection(
        spark, new_workspace(spark, "populate_collection"), data_dir, "2026-03-01 00:00:00", "2026-03-31 00:00:00")
    return created


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic documents as the collection holds distinct ids,
    stamped up to an hour before its newest document."""
    configure(spark)
    docs = read_documents(spark, table_path(data_dir, "txn_documents"))
    shape = docs.agg(F.countDistinct("doc_id").alias("n"), F.max("timestamp").alias("t")).first()
    as_of = str(shape["t"] or DEFAULT_RUN_TS)
    return generate.generate_transactions(spark, int(shape["n"]), GENERATOR_SEED, as_of)


# -- incremental refreshes ------------------------------------------------------------------

# The stored tables are built from raw rows created before the cutoff, with
# the cutoff as their run time; the refresh then runs at the default run time.
REFRESH_CUTOFF = "2026-03-20 00:00:00"


def _stored_before_cutoff(spark: SparkSession, data_dir: str, job: str):
    configure(spark)
    store = _store(spark, job)
    raw = read_raw(spark, data_dir)
    before = Layers(raw.filter(F.col("created_at") < F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")),
                    REFRESH_CUTOFF, store)
    return store, raw, before


def refresh_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table after the historical high-water merge refresh."""
    store, raw, before = _stored_before_cutoff(spark, data_dir, "refresh_daily_incremental")
    stored = before.daily
    normalized = Layers(raw, DEFAULT_RUN_TS).normalized
    return store.write(incremental.refresh_daily_merge(stored, normalized), "daily",
                       ["transaction_date"])


def _normalized_with_loads(raw: DataFrame) -> DataFrame:
    return incremental.normalized_with_load_times(
        raw, DEFAULT_RUN_TS, [REFRESH_CUTOFF, DEFAULT_RUN_TS])


def changed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored profile a load makes stale."""
    store, raw, before = _stored_before_cutoff(spark, data_dir, "changed_users")
    return incremental.changed_users(before.users, _normalized_with_loads(raw))


def refresh_users_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after the historical changed-user merge refresh."""
    store, raw, before = _stored_before_cutoff(spark, data_dir, "refresh_users_incremental")
    refreshed = incremental.refresh_users_merge(before.users, _normalized_with_loads(raw))
    return store.write(refreshed, "users")


def refresh_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table after the late-data-safe refresh (users refreshed too)."""
    configure(spark)
    store = _store(spark, "refresh_affected")
    raw = read_raw(spark, data_dir)
    cutoff = F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")
    before = raw.filter(F.col("created_at") < cutoff)
    incremental.refresh_affected(store, before, REFRESH_CUTOFF, [REFRESH_CUTOFF])
    tables = incremental.refresh_affected(
        store, raw.filter(F.col("created_at") >= cutoff), DEFAULT_RUN_TS,
        [REFRESH_CUTOFF, DEFAULT_RUN_TS])
    return tables["daily"]


def replay_hourly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table after the hourly merge ran at every hour of the loads."""
    configure(spark)
    store = _store(spark, "replay_hourly_merge")
    return store.write(replay.replay_daily_merges(read_raw(spark, data_dir)), "daily",
                       ["transaction_date"])


def stale_daily_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily groups the hourly merge leaves missing, orphaned or stale."""
    configure(spark)
    store = _store(spark, "stale_daily_groups")
    raw = read_raw(spark, data_dir)
    stored = store.write(replay.replay_daily_merges(raw), "replayed_daily", ["transaction_date"])
    return replay.stale_daily_groups(stored, Layers(raw, DEFAULT_RUN_TS, store).daily)


def replay_extraction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which half-hourly extraction run first loaded each document."""
    return replay.replay_extraction_runs(_documents(spark, data_dir))


# -- streaming ---------------------------------------------------------------------------

def _table_stream(spark: SparkSession, data_dir: str, name: str):
    """A file stream over one input dataset of the data folder."""
    schema = DOCUMENT_SCHEMA if name == "txn_documents" else RAW_SCHEMA
    return streams.file_stream(spark, f"{table_path(data_dir, name)}*", schema, base_path=data_dir)


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows appended by continuously ingesting the document stream."""
    configure(spark)
    root = new_workspace(spark, "stream_ingest_documents")
    raw = ingest.raw_table(spark, root, data_dir)
    streams.stream_ingest_documents(
        _table_stream(spark, data_dir, "txn_documents"), raw,
        ingest.quarantine_table(spark, root), f"{root}/_checkpoint")
    return raw.read_appended()


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud mart kept current while raw loads stream in."""
    configure(spark)
    root = new_workspace(spark, "stream_refresh_marts")
    store = TableStore(spark, f"{root}/tables")
    raw = ingest.raw_table(spark, root, None)
    streams.stream_refresh_marts(_table_stream(spark, data_dir, "txn_raw"), raw, store,
                                 f"{root}/_checkpoint")
    return store.read("fraud_analysis")


def stream_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time dashboard counters over the streaming raw table."""
    configure(spark)
    root = new_workspace(spark, "stream_window_kpis")
    sink = AppendOnlyTable(spark, f"{root}/windows", streams.WINDOW_KPI_SCHEMA)
    streams.stream_window_kpis(_table_stream(spark, data_dir, "txn_raw"), sink,
                               f"{root}/_checkpoint")
    return streams.latest_windows(sink)


def stream_transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service statistics kept current over the document stream."""
    configure(spark)
    root = new_workspace(spark, "stream_transaction_stats")
    state = streams.RunningStats(spark, root)
    streams.stream_transaction_stats(_table_stream(spark, data_dir, "txn_documents"), state,
                                     f"{root}/_checkpoint")
    return state.current()


# -- approximate measures, history and the gated runs -----------------------------------------

def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day."""
    return approx.approx_daily_distinct_users(_layers(spark, data_dir).normalized)


def approx_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median amount per day."""
    return approx.approx_daily_median(_layers(spark, data_dir).normalized)


# Daily quality snapshots over the month of loads.
HISTORY_FIRST = "2026-03-02 00:00:00"
HISTORY_LAST = "2026-04-01 00:00:00"


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule pass rate per daily snapshot and layer, added to the stored history of these tables."""
    configure(spark)
    history = history_plan.quality_history(spark, read_raw(spark, data_dir), HISTORY_FIRST, HISTORY_LAST)
    stored = history_plan.store_history(history, named_workspace(spark, "quality_history", data_dir))
    # The month's runs, cut from the table that the next call changes.
    return stored.filter(F.col("run_date").between(HISTORY_FIRST[:10], HISTORY_LAST[:10])).checkpoint()


def run_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check every layer in order, stopping at a failing error rule."""
    configure(spark)
    report, _ = pipeline.run_transform(spark, read_raw(spark, data_dir),
                                       _store(spark, "run_transform"), DEFAULT_RUN_TS)
    return report


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents to marts: load, rebuild and check every layer, publish the marts."""
    configure(spark)
    root = new_workspace(spark, "end_to_end_refresh")
    docs = read_documents(spark, table_path(data_dir, "txn_documents"))
    return pipeline.end_to_end_refresh(spark, docs, root, data_dir, DEFAULT_RUN_TS)


# -- model and relational export ----------------------------------------------------------------

def fraud_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned fraud probabilities for transactions dated from the split date on."""
    configure(spark)
    root = new_workspace(spark, "fraud_scoring_model")
    normalized = Layers(read_raw(spark, data_dir), DEFAULT_RUN_TS,
                        TableStore(spark, root)).normalized
    model = scoring.train(normalized)
    model.write().overwrite().save(f"{root}/model")
    return scoring.score(PipelineModel.load(f"{root}/model"), normalized)


def export_marts_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both marts written to a relational store and read back; returns the fraud mart as stored.

    The store here is an embedded database inside this Spark process, in the
    job's folder; pass a server URL to :func:`relational.roundtrip` to publish
    to a shared database.
    """
    layers = _layers(spark, data_dir, "export_marts_relational")
    url = f"jdbc:derby:{new_workspace(spark, 'export_marts_relational')}/marts;create=true"
    relational.roundtrip(layers.summary, url, "TRANSACTION_SUMMARY", split_by="total_transactions")
    return relational.roundtrip(layers.fraud_analysis, url, "FRAUD_ANALYSIS", split_by="total_transactions")


# -- fraud breakdowns -----------------------------------------------------------------------

def fraud_rate_by_hour_and_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud share of normalized transactions per hour of day and device type."""
    return breakdowns.fraud_rate_by_hour_and_device(_layers(spark, data_dir).normalized)


def merchant_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: volume, fraud count and rate, and share of money in fraud."""
    return breakdowns.merchant_fraud_profile(_layers(spark, data_dir).normalized)
