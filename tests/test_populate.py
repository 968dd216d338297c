"""Scheduled generation into the document collection: what is stored, once."""

from __future__ import annotations

import datetime as dt

import pytest
from fraudlake.sources.generate import scheduled_documents

START, END = "2026-03-01 01:00:00", "2026-03-02 02:30:00"


def test_documents_follow_the_schedule_and_the_domains(spark):
    rows = scheduled_documents(spark, "2026-03-01 00:00:00", "2026-03-31 00:00:00", 200, 3).collect()
    assert len(rows) == 360 * 200 and {row.item_no for row in rows} == set(range(1, 201))
    epoch = dt.datetime(1970, 1, 1)
    for row in rows[::97]:
        assert int(row.doc_id[:8], 16) == (row.run_at - epoch).total_seconds() and len(row.doc_id) == 24
        assert dt.timedelta(0) <= row.run_at - row.timestamp <= dt.timedelta(hours=1)
        assert row.transaction_id.startswith("TXN") and row.transaction_id[3:].isdigit()
        assert None not in row and 10 <= row.amount <= (10_000 if row.is_fraud else 1000) and 0 <= row.risk_score <= 1
    assert abs(sum(row.is_fraud for row in rows) / len(rows) - 0.05) < 0.005


def test_empty_spans_and_bad_seeds(spark):
    assert scheduled_documents(spark, START, START, 5, 0).count() == 0
    assert scheduled_documents(spark, START, END, 0, 0).count() == 0
    with pytest.raises(ValueError, match="32 bits"):
        scheduled_documents(spark, START, END, 1, 2 ** 32)
