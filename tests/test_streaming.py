"""Streams over inputs split into several files equal their batch versions."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlake.operators import service
from fraudlake.schemas import DOCUMENT_SCHEMA, RAW_SCHEMA
from fraudlake.sources.store import AppendOnlyTable
from fraudlake.sources.tables import read_documents, read_raw, table_path
from fraudlake.streaming import jobs as streams


def _split_files(df, order_col: str, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` files in ``order_col`` order, one per arrival step."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:03d}"))


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_stream_stats_counts_each_document_once(spark, small_dir, scratch_dir):
    docs = read_documents(spark, table_path(small_dir, "txn_documents"))
    src = os.path.join(scratch_dir, "exports")
    _split_files(docs, "doc_id", src, 3)
    # An overlapping export repeats some documents in a later file.
    docs.orderBy("doc_id").limit(50).coalesce(1).write.parquet(os.path.join(src, "part999"))
    stream = streams.file_stream(spark, f"{src}/*", DOCUMENT_SCHEMA, max_files_per_trigger=1)
    state = streams.RunningStats(spark, os.path.join(scratch_dir, "state"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    streams.stream_transaction_stats(stream, state, checkpoint)
    expected = service.transaction_stats(docs).collect()
    assert state.current().collect() == expected
    # Replaying the last micro-batch by hand leaves the statistics unchanged.
    last = sorted(state.deltas.batch_ids())[-1]
    state.update(spark.read.schema(DOCUMENT_SCHEMA).parquet(os.path.join(src, "part999")),
                 int(last))
    assert state.current().collect() == expected


def test_window_counts_match_batch_counts_without_late_rows(spark, small_dir, scratch_dir):
    raw = read_raw(spark, small_dir)
    src = os.path.join(scratch_dir, "loads")
    _split_files(raw, "created_at", src, 4)
    stream = streams.file_stream(spark, f"{src}/*", RAW_SCHEMA, max_files_per_trigger=1)
    sink = AppendOnlyTable(spark, os.path.join(scratch_dir, "windows"), streams.WINDOW_KPI_SCHEMA)
    streams.stream_window_kpis(stream, sink, os.path.join(scratch_dir, "checkpoint"))
    got = {r["window_start"]: r for r in streams.latest_windows(sink).collect()}
    hourly = raw.groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("f"))
    full = {r["h"]: r for r in hourly.collect()}
    assert set(got) <= set(full)
    for start, row in got.items():
        assert row["total_count"] <= full[start]["n"]
        assert row["fraud_count"] <= full[start]["f"]
    # Most windows hold no late rows and are exact; the last windows are emitted.
    exact = sum(1 for s, r in got.items() if r["total_count"] == full[s]["n"])
    assert exact >= 0.9 * len(full)
    assert max(got) == max(full)
