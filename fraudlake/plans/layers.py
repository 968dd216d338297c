"""Build every layer from the raw table, materializing each one once.

``Layers`` chains staged -> normalized -> daily and users -> marts.  With a
:class:`~fraudlake.sources.store.TableStore` each layer is written once and
later layers read the written copy: the normalized table feeds both warehouse
aggregations, so storing it avoids scanning and deduplicating the raw table
twice, and cuts the lineage the marts depend on.  Without a store the layers
stay lazy and Catalyst plans the chain as one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from fraudlake import DEFAULT_RUN_TS
from fraudlake.operators.daily import daily_transactions
from fraudlake.operators.marts import (
    DEFAULT_FRAUD_THRESHOLD,
    DEFAULT_RISK_THRESHOLD,
    fraud_analysis,
    transaction_summary,
)
from fraudlake.operators.normalize import normalized_transactions
from fraudlake.operators.staging import staged_transactions
from fraudlake.operators.users import user_profiles
from fraudlake.sources.store import TableStore

# Names of the stored layers and how each is partitioned.
LAYER_PARTITIONS = {
    "staged": None,
    "normalized": ["transaction_date"],
    "daily": ["transaction_date"],
    "users": None,
    "fraud_analysis": None,
    "summary": None,
}


# Layers written by default: the normalized layer feeds both warehouse
# aggregations and the warehouse tables feed the marts.  The staged layer is
# as large as the raw table and has a single consumer, so it stays a lazy
# view unless asked for.
DEFAULT_PUBLISHED = frozenset({"normalized", "daily", "users", "fraud_analysis", "summary"})
ALL_LAYERS = frozenset(LAYER_PARTITIONS)


class Layers:
    """Lazily built layers over one raw table and one run time."""

    def __init__(
        self,
        raw: DataFrame,
        run_ts: str = DEFAULT_RUN_TS,
        store: TableStore | None = None,
        fraud_threshold: float = DEFAULT_FRAUD_THRESHOLD,
        risk_threshold: float = DEFAULT_RISK_THRESHOLD,
        publish: frozenset[str] = DEFAULT_PUBLISHED,
    ):
        self.raw = raw
        self.run_ts = run_ts
        self.store = store
        self.fraud_threshold = fraud_threshold
        self.risk_threshold = risk_threshold
        self.publish = publish

    def _publish(self, df: DataFrame, name: str) -> DataFrame:
        if self.store is None or name not in self.publish:
            return df
        return self.store.write(df, name, LAYER_PARTITIONS.get(name))

    @cached_property
    def staged(self) -> DataFrame:
        return self._publish(staged_transactions(self.raw, self.run_ts), "staged")

    @cached_property
    def normalized(self) -> DataFrame:
        return self._publish(normalized_transactions(self.staged, self.run_ts), "normalized")

    @cached_property
    def daily(self) -> DataFrame:
        return self._publish(daily_transactions(self.normalized), "daily")

    @cached_property
    def users(self) -> DataFrame:
        return self._publish(user_profiles(self.normalized), "users")

    @cached_property
    def fraud_analysis(self) -> DataFrame:
        mart = fraud_analysis(self.daily, self.users, self.fraud_threshold, self.risk_threshold)
        return self._publish(mart, "fraud_analysis")

    @cached_property
    def summary(self) -> DataFrame:
        return self._publish(transaction_summary(self.daily, self.users), "summary")

    def layer(self, name: str) -> DataFrame:
        if name == "raw":
            return self.raw
        return getattr(self, name)
