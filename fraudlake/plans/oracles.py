"""DuckDB SQL that states what some queries return, for cross-checking.

Each statement runs over views named after the input tables (``txn_raw``,
``txn_documents``, ...) and lives beside the operator that computes the same
result; this module gathers them by query name.
"""

from __future__ import annotations

from fraudlake import DEFAULT_RUN_TS


def oracle_queries() -> dict[str, str]:
    from fraudlake.operators import audits, dashboard, quality, service
    from fraudlake.plans.replay import EXTRACTION_REPLAY_SQL
    from fraudlake.streaming.jobs import WINDOW_KPIS_ONE_BATCH_SQL

    found = {
        name: sql.replace("{run_ts}", DEFAULT_RUN_TS)
        for module in (dashboard, service, audits, quality)
        for name, sql in module.ORACLES.items()
    }
    found["stream_transaction_stats"] = found["api_transaction_stats"]
    found["stream_window_kpis"] = WINDOW_KPIS_ONE_BATCH_SQL
    found["replay_extraction_runs"] = EXTRACTION_REPLAY_SQL
    return found
