"""Incremental maintenance of the warehouse tables.

Two families:

* The historical merges.  ``refresh_daily_merge`` recomputes the daily groups
  dated at or after the stored table's latest date and upserts them;
  ``refresh_users_merge`` recomputes every user owning a row loaded after the
  stored table's latest load time.  Neither deletes anything, so late rows
  for passed dates and newer versions that move a transaction leave stale or
  orphaned rows behind.  The high-water mark is resolved to a literal first,
  so the filter prunes date partitions at the scan.
* ``refresh_affected``, the late-data-safe refresh.  A table keeps the winning
  version of every transaction, with which a new load's rows compete; the
  daily partitions of every date that gained or lost a row are rebuilt
  (emptied dates are dropped) and every user that gained or lost a row is
  recomputed.  The result equals a full rebuild.

Upserts match keys null-safely (a NULL country is a value of its own) and
union by name with missing columns allowed, so a column present only in the
new rows is added with NULL on the kept rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlake.functions import timestamp_lit
from fraudlake.operators.daily import daily_transactions
from fraudlake.operators.normalize import keep_valid, normalize, with_bands
from fraudlake.operators.staging import latest_per_key, staged_versions
from fraudlake.operators.users import user_profiles
from fraudlake.schemas import DAILY_KEY, NORMALIZED_COLUMNS, NORMALIZED_SCHEMA
from fraudlake.sources.parts import DatedTables
from fraudlake.sources.store import TableStore


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matching rows, insert new ones, keep the rest; never delete."""
    kept = target.join(updates.select(*keys), null_safe_match(target, updates.select(*keys), keys),
                       "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def loaded_at_by_cutoffs(created_at: Column, cutoffs: list[str]) -> Column:
    """Load time of a raw row: the first refresh time strictly after its creation.

    ``cutoffs`` are the refresh run times in ascending order; rows created at
    or after the last one are stamped with the last.
    """
    expr = None
    for t in cutoffs[:-1]:
        cond = created_at < timestamp_lit(t)
        expr = F.when(cond, timestamp_lit(t)) if expr is None else expr.when(cond, timestamp_lit(t))
    last = timestamp_lit(cutoffs[-1])
    return last if expr is None else expr.otherwise(last)


def normalized_with_load_times(raw: DataFrame, run_ts: str, cutoffs: list[str]) -> DataFrame:
    """Normalized rows whose ``loaded_at`` comes from their winning raw row."""
    winners = latest_per_key(staged_versions(raw, run_ts, carry=("created_at",)))
    return normalize(winners, loaded_at_by_cutoffs(F.col("created_at"), cutoffs))


# -- historical merges ------------------------------------------------------------------

def high_water_date(stored_daily: DataFrame):
    return stored_daily.agg(F.max("transaction_date").alias("h")).first()["h"]


def refresh_daily_merge(stored_daily: DataFrame, normalized: DataFrame) -> DataFrame:
    """Recompute dates from the stored high-water date onward and upsert them.

    An empty stored table is a first run and builds everything.
    """
    high = high_water_date(stored_daily)
    recent = normalized if high is None else normalized.filter(
        F.col("transaction_date") >= F.lit(high))
    return upsert(stored_daily, daily_transactions(recent), DAILY_KEY)


def changed_users(stored_users: DataFrame, normalized: DataFrame) -> DataFrame:
    """Users owning a normalized row loaded after the stored latest load time."""
    latest = stored_users.agg(F.max("last_loaded_at").alias("t")).first()["t"]
    fresh = normalized if latest is None else normalized.filter(F.col("loaded_at") > F.lit(latest))
    return fresh.select("user_id").distinct()


def refresh_users_merge(stored_users: DataFrame, normalized: DataFrame) -> DataFrame:
    """Recompute the whole history of each changed user and upsert by user_id."""
    changed = changed_users(stored_users, normalized)
    history = normalized.join(changed, "user_id", "left_semi")
    return upsert(stored_users, user_profiles(history), ["user_id"])


# -- late-data-safe refresh ----------------------------------------------------------------

#: The winning version of every transaction, valid or not: an invalid one still beats older ones that arrive later.
WINNERS_SCHEMA = T.StructType([*NORMALIZED_SCHEMA.fields, T.StructField("source_id", T.StringType())])


def winning_versions(raw: DataFrame, run_ts: str, cutoffs: list[str]) -> DataFrame:
    """The newest version of each transaction among ``raw``.

    NULL and blank ids are left out: their staged row is always invalid, so they
    never reach the normalized layer.
    """
    versions = staged_versions(raw, run_ts, carry=("created_at",)).filter("is_valid_transaction_id")
    return with_bands(latest_per_key(versions), loaded_at_by_cutoffs(F.col("created_at"), cutoffs), ("source_id",))


def warehouse_tables(store: TableStore) -> DatedTables:
    """The stored winning versions, daily and user tables, as one state."""
    empty = store.spark.createDataFrame([], NORMALIZED_SCHEMA)
    return DatedTables(store, {
        "winners": WINNERS_SCHEMA,
        "daily": daily_transactions(empty).schema,
        "users": user_profiles(empty).schema,
    })


def valid_winners(tables: DatedTables) -> DataFrame:
    """The normalized layer that the stored winning versions make up."""
    return keep_valid(tables.read("winners")).select(*NORMALIZED_COLUMNS)


def refresh_affected(store: TableStore, new_raw: DataFrame, run_ts: str, cutoffs: list[str]) -> dict[str, DataFrame]:
    """Refresh the stored normalized, daily and user tables for one new load.

    The load's rows compete with the stored winning versions of their
    transactions, so no earlier raw row is read.  Every date that gained or lost
    a winner is rebuilt; a date left without rows goes; other dates are not
    touched.  Users: every user that gained or lost a row is recomputed from all
    of the user's rows, and users left without rows vanish.

    The tables become current together at the end. A refresh that stops earlier
    leaves them as they were, so it can simply run again; so can a whole one, as
    rows that were loaded before win nothing.
    """
    tables = warehouse_tables(store)
    new = winning_versions(new_raw, run_ts, cutoffs)
    if not tables.places:
        # A first load touches everything: build every table directly.
        tables.put(new, "winners")
        normalized = valid_winners(tables)
        tables.put(daily_transactions(normalized), "daily")
        tables.put(user_profiles(normalized), "users")
    else:
        before, version = tables.read("winners"), F.struct("transaction_timestamp", "source_id")
        new = new.checkpoint()
        # Of the stored winners only the few columns that decide are read.
        stored = before.join(new.select("transaction_id"), "transaction_id", "left_semi").select(
            "transaction_id", F.col("transaction_date").alias("old_date"), F.col("user_id").alias("old_user"), version.alias("old_version"))
        won = new.join(stored, "transaction_id", "left").filter(
            F.col("old_version").isNull() | (version > F.col("old_version"))).checkpoint()
        changed = won.select("transaction_date", "user_id").union(won.select("old_date", "old_user")).distinct().checkpoint()

        # Affected dates are bounded by the calendar, so they are resolved to a
        # literal list and prune the date partitions at the scan.
        dates = [r["transaction_date"] for r in changed.select("transaction_date").dropna().distinct().collect()]
        in_dates = F.col("transaction_date").isin(dates)
        kept = before.filter(in_dates).join(won.select("transaction_id"), "transaction_id", "left_anti")
        tables.put(kept.unionByName(won.select(*before.columns)), "winners", dates)
        normalized = valid_winners(tables)
        tables.put(daily_transactions(normalized.filter(in_dates)), "daily", dates)

        users = changed.select("user_id").dropna().distinct()
        recomputed = user_profiles(normalized.join(users, "user_id", "left_semi"))
        tables.put(tables.read("users").join(users, "user_id", "left_anti").unionByName(recomputed), "users")
    tables.publish()
    return {"normalized": valid_winners(tables), "daily": tables.read("daily"), "users": tables.read("users")}
