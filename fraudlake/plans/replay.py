"""Replays of scheduled runs, computed in one pass instead of run by run.

A schedule of runs (hourly merges, half-hourly extractions) is a sequence of
states, but each state is determined by which raw rows are visible at that
run.  Rather than executing hundreds of jobs in order, these functions derive
for every row the runs it affects and express the final state with joins,
aggregations and small calendar-bounded windows; the result equals applying
the runs one after another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions import ceil_to_minutes, floor_to_minutes, timestamp_lit
from fraudlake.operators.audits import arrival_time
from fraudlake.operators.daily import daily_transactions
from fraudlake.operators.normalize import normalize
from fraudlake.operators.service import distinct_documents
from fraudlake.operators.staging import staged_versions
from fraudlake.schemas import DAILY_COLUMNS, DAILY_KEY

MERGE_FIRST_RUN = "2026-03-01 01:00:00"
EXTRACT_FIRST_RUN = "2026-03-01 00:30:00"


def _ceil(value: dt.datetime, minutes: int) -> dt.datetime:
    step = dt.timedelta(minutes=minutes)
    floor = dt.datetime.min + ((value - dt.datetime.min) // step) * step
    return floor if floor == value else floor + step


def last_run_time(df: DataFrame, column: str, minutes: int, first_run: str) -> str:
    """The first grid time at or after the column's maximum (a scalar)."""
    latest = df.agg(F.max(column).alias("m")).first()["m"]
    first = dt.datetime.fromisoformat(first_run)
    if latest is None:
        return first_run
    return max(_ceil(latest, minutes), first).isoformat(sep=" ")


def version_segments(versions: DataFrame, visible: Column) -> DataFrame:
    """Staged winners and the runs they are live in: [start, end) per version.

    ``versions`` are cleaned raw rows (with ``source_id``); ``visible`` gives
    the first run (a time or an index) that sees a row.  Per transaction the
    best row of each run comes from a partial aggregation, so the window that
    finds where the winner changes sees at most one row per run for a
    transaction, however many raw rows it has (a hot id included).
    """
    versions = versions.withColumn("start", visible).filter(F.col("start").isNotNull())
    best = versions.groupBy("transaction_id", "start").agg(
        F.max(F.struct("transaction_timestamp", "source_id")).alias("best"))
    by_tid = Window.partitionBy("transaction_id").orderBy("start")
    best = best.withColumn(
        "prev", F.max("best").over(by_tid.rowsBetween(Window.unboundedPreceding, -1)))
    changes = best.filter(F.col("prev").isNull() | (F.col("best") > F.col("prev")))
    segments = changes.select(
        F.col("best.source_id").alias("source_id"),
        "start",
        F.lead("start").over(by_tid).alias("end"),
    )
    return versions.drop("start").join(segments, "source_id")


def winner_segments(raw: DataFrame, first_run: str, minutes: int, run_ts: str) -> DataFrame:
    """Winner segments over a grid of runs; a row is seen by the first run at
    or after its ``created_at``.  NULL and blank ids are left out: they never
    reach the normalized layer."""
    versions = staged_versions(raw, run_ts, carry=("created_at",)).filter(
        F.col("is_valid_transaction_id"))
    visible = F.greatest(timestamp_lit(first_run), ceil_to_minutes("created_at", minutes))
    return version_segments(versions, visible)


def replay_daily_merges(raw: DataFrame, first_run: str = MERGE_FIRST_RUN,
                        minutes: int = 60) -> DataFrame:
    """The daily table after the hourly merge has run at every run time.

    Each run rebuilds the normalized layer from the rows visible to it and
    upserts the groups dated at or after the stored latest date.  Because the
    stored latest date only grows, the runs that rewrite date d form a
    prefix, ending at the first run where a version dated after d appears.
    A group keeps the values of the last such run in which it had rows.
    """
    last_run = last_run_time(raw, "created_at", minutes, first_run)
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    segments = winner_segments(raw, first_run, minutes, last_run)
    rows = normalize(segments, F.lit(None).cast("timestamp_ntz"), carry=("start", "end"))

    # Last run that rewrites each date (calendar-bounded: one row per date).
    later = Window.orderBy(F.col("transaction_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_date = rows.groupBy("transaction_date").agg(F.min("start").alias("first_start"))
    last_write = per_date.select(
        "transaction_date",
        F.coalesce(F.min("first_start").over(later), timestamp_lit(last_run)).alias("last_write"),
    )
    rows = rows.join(last_write, "transaction_date")
    last_live = F.least(F.coalesce(F.col("end") - step, timestamp_lit(last_run)),
                        F.col("last_write"))
    rows = rows.withColumn("last_live", F.when(F.col("start") <= F.col("last_write"), last_live))

    # Run that last wrote each group, then the group's rows at that run.
    written = rows.groupBy(*DAILY_KEY).agg(F.max("last_live").alias("written_at")).filter(
        F.col("written_at").isNotNull()).select(
        *[F.col(k).alias(f"_w_{k}") for k in DAILY_KEY], "written_at")
    match = None
    for k in DAILY_KEY:
        c = rows[k].eqNullSafe(written[f"_w_{k}"])
        match = c if match is None else match & c
    live = rows.join(written, match).filter(
        (F.col("start") <= F.col("written_at"))
        & (F.col("end").isNull() | (F.col("end") > F.col("written_at")))
    ).withColumn("loaded_at", F.col("written_at"))
    return daily_transactions(live).select(*DAILY_COLUMNS)


STALE_MEASURES = ["total_transactions", "total_amount", "fraud_transactions"]


def stale_daily_groups(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Groups where a stored daily table differs from a full rebuild.

    'missing' (only rebuilt), 'orphan' (only stored) or 'stale' (both, with a
    different count, amount or fraud count); NULL keys match NULL.
    """
    s = stored.select(*DAILY_KEY, *[F.col(m).alias(f"stored_{m}") for m in STALE_MEASURES],
                      F.lit(True).alias("_in_stored"))
    r = rebuilt.select(*[F.col(k).alias(f"_r_{k}") for k in DAILY_KEY],
                       *[F.col(m).alias(f"rebuilt_{m}") for m in STALE_MEASURES],
                       F.lit(True).alias("_in_rebuilt"))
    cond = None
    for k in DAILY_KEY:
        c = s[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = s.join(r, cond, "full_outer")
    differs = None
    for m in STALE_MEASURES:
        c = ~F.col(f"stored_{m}").eqNullSafe(F.col(f"rebuilt_{m}"))
        differs = c if differs is None else differs | c
    status = (
        F.when(F.col("_in_stored").isNull(), F.lit("missing"))
        .when(F.col("_in_rebuilt").isNull(), F.lit("orphan"))
        .when(differs, F.lit("stale"))
    )
    keys = [F.when(F.col("_in_stored").isNull(), F.col(f"_r_{k}")).otherwise(F.col(k)).alias(k)
            for k in DAILY_KEY]
    return joined.select(
        *keys, status.alias("status"),
        "stored_total_transactions", "rebuilt_total_transactions",
        "stored_total_amount", "rebuilt_total_amount",
        "stored_fraud_transactions", "rebuilt_fraud_transactions",
    ).filter(F.col("status").isNotNull())


def replay_extraction_runs(docs: DataFrame, first_run: str = EXTRACT_FIRST_RUN,
                           minutes: int = 30) -> DataFrame:
    """Which extraction run first loaded each document; unloaded ones are absent.

    The run at T takes documents that arrived before T with an event time at or
    after T minus one interval.  For a document the earliest candidate run is
    the first one after its arrival; every later run demands a later event time,
    so if that run does not take it no run ever will.
    """
    d = distinct_documents(docs, ["timestamp"]).withColumn("arrival", arrival_time(F.col("doc_id")))
    window = F.expr(f"INTERVAL {minutes} MINUTES")
    loaded_by = F.greatest(timestamp_lit(first_run), floor_to_minutes("arrival", minutes) + window)
    return (
        d.withColumn("loaded_by", loaded_by)
        .filter(F.col("timestamp") >= F.col("loaded_by") - window)
        .select("doc_id", "timestamp", "arrival", "loaded_by")
    )


# DuckDB statement over ``txn_documents`` for the half-hourly extraction replay.
EXTRACTION_REPLAY_SQL = """
with docs as (
    select distinct on (doc_id) doc_id, timestamp,
        make_timestamp(cast(('0x' || substr(doc_id, 1, 8)) as bigint) * 1000000) as arrival
    from txn_documents
),
runs as (
    select *, greatest(timestamp '2026-03-01 00:30:00',
        time_bucket(interval 30 minute, arrival) + interval 30 minute) as loaded_by
    from docs
)
select doc_id, timestamp, arrival, loaded_by from runs
where timestamp >= loaded_by - interval 30 minute
"""
