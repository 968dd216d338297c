"""Bank-transaction and fraud analytics as Spark DataFrame jobs.

The package turns nested transaction documents into a cleaned, deduplicated
operational table, daily and per-user warehouse aggregates, fraud and summary
marts, dashboard metrics and data-quality reports.  Every transformation is a
plain function from DataFrames to a DataFrame so that Catalyst can plan the
whole chain; I/O lives at the edges (``sources`` and ``plans``).

Layout:

- ``functions``  column expressions shared by the operators (text, numbers,
  time, JSON).
- ``operators``  DataFrame-to-DataFrame transformations: staging, the
  normalized layer, warehouse aggregates, marts, dashboard and service
  queries, audits and data-quality checks.
- ``sources``    reading and writing: document scans, JSON-lines exports,
  idempotent loads into the raw table, versioned table storage, JDBC export
  and bulk document generation.
- ``plans``      multi-step jobs: building and publishing every layer, the
  gated transform run, incremental refreshes and replays, and the job
  functions that read a data folder and return a result.
- ``streaming``  Structured Streaming versions of ingestion, mart refresh and
  windowed dashboard counters.
"""

DEFAULT_RUN_TS = "2026-04-01 00:00:00"
