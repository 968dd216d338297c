"""Data-rule pass rates over a month of daily snapshots.

Snapshot D holds the raw rows created before D, and every rule of the quality
report is evaluated on the layers built from it.

:func:`quality_history` does this in work proportional to the rows, not to
rows times snapshots.  A raw row joins every snapshot from the first one
after its creation; a staged winner is live over an interval of snapshots
(until a newer version of its transaction arrives).  Every rule is either a
row predicate, counted with +1/-1 events at the ends of those intervals, or a
predicate on a group's aggregates (daily groups, users, mart rows, summary
rows), whose state changes only at the snapshots where one of its rows
appears or leaves.  Per group and snapshot the aggregates are additive
counters (partial aggregation before the shuffle), a window over at most one
row per snapshot turns them into the group's state, and the failures per
snapshot are running sums of the changes in each group's verdict.

:func:`quality_history_by_rebuild` repeats each raw row for the snapshots
that contain it and builds every layer once with the snapshot as an extra
grouping key: simpler, and exact even when event times are missing (then a
row's date depends on the snapshot's run time), but its work grows with
snapshots x rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.operators.daily import daily_transactions
from fraudlake.operators.marts import fraud_analysis, transaction_summary
from fraudlake.operators.normalize import normalize
from fraudlake.operators.quality import LAYER_ORDER, all_rules, evaluate_layer, rules_for
from fraudlake.operators.staging import latest_per_key, staged_versions
from fraudlake.operators.users import user_profiles
from fraudlake.plans.replay import version_segments
from fraudlake.schemas import DAILY_KEY, STAGED_COLUMNS

PASS_TARGET = 0.95
SNAPSHOT = "snapshot"


def snapshot_times(first: str, last: str) -> list[dt.datetime]:
    """Midnights from ``first`` to ``last`` inclusive."""
    start, end = dt.date.fromisoformat(first[:10]), dt.date.fromisoformat(last[:10])
    return [dt.datetime.combine(start + dt.timedelta(days=i), dt.time())
            for i in range((end - start).days + 1)]


def snapshot_layers(spark: SparkSession, raw: DataFrame, times: list[dt.datetime]
                    ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(snapshots, every layer of every snapshot keyed by the ``snapshot`` column)."""
    snapshots = spark.createDataFrame([(t,) for t in times], f"{SNAPSHOT} timestamp_ntz")
    stamps = F.array(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in times])
    # Each row joins the snapshots taken after it was created.
    in_snapshots = raw.withColumn(
        SNAPSHOT, F.explode(F.filter(stamps, lambda d: F.col("created_at") < d)))
    by = (SNAPSHOT,)
    versions = staged_versions(in_snapshots, F.col(SNAPSHOT), carry=by)
    staged = latest_per_key(versions, by=by).select(*by, *STAGED_COLUMNS)
    normalized = normalize(staged, F.col(SNAPSHOT), carry=by)
    daily = daily_transactions(normalized, by=by)
    users = user_profiles(normalized, by=by)
    layers = {
        "raw": in_snapshots,
        "staged": staged,
        "normalized": normalized,
        "daily": daily,
        "users": users,
        "fraud_analysis": fraud_analysis(daily, users, by=by),
        "summary": transaction_summary(daily, users, by=by, scopes=snapshots),
    }
    return snapshots, layers


def rule_grid(snapshots: DataFrame) -> DataFrame:
    """Every (snapshot, rule) pair, from a per-snapshot array of the rules."""
    rules = F.array(*[
        F.struct(F.lit(r.layer).alias("layer"), F.lit(r.column).cast("string").alias("column_name"),
                 F.lit(r.rule).alias("rule"))
        for r in all_rules()
    ])
    return snapshots.select(SNAPSHOT, F.explode(rules).alias("r")).select(SNAPSHOT, "r.*")


def quality_history_by_rebuild(spark: SparkSession, raw: DataFrame, first: str, last: str
                               ) -> DataFrame:
    """Rules, passed rules and pass rate per snapshot, rebuilding every layer of
    every snapshot (work grows with snapshots x rows).  Used where event times
    can be missing, and as the plain definition the additive form must match."""
    snapshots, layers = snapshot_layers(spark, raw, snapshot_times(first, last))
    failures = reduce(DataFrame.unionByName, [
        evaluate_layer(layers[name], rules_for(name), by=[SNAPSHOT]) for name in LAYER_ORDER
    ])
    keys = [SNAPSHOT, "layer", "column_name", "rule"]
    grid = rule_grid(snapshots)
    cond = reduce(lambda a, b: a & b, [grid[k].eqNullSafe(failures[k]) for k in keys])
    report = grid.join(failures, cond, "left").select(
        grid[SNAPSHOT], grid["layer"], F.coalesce(failures["failures"], F.lit(0)).alias("failures"))
    per_layer = report.groupBy(SNAPSHOT, "layer").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("failures") == 0).alias("passed"),
    )
    return per_layer.select(
        F.to_date(SNAPSHOT).alias("run_date"),
        "layer", "rules", "passed",
        (F.col("passed") / F.col("rules")).alias("pass_rate"),
        (F.col("passed") / F.col("rules") >= F.lit(PASS_TARGET)).alias("meets_target"),
    )


# -- additive evaluation ------------------------------------------------------------------

IDX = "idx"


def snapshot_index(created_at: Column, times: list[dt.datetime]) -> Column:
    """Index of the first snapshot containing a row created at ``created_at``
    (the number of snapshots taken at or before it); ``len(times)`` if none."""
    stamps = F.array(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in times])
    return F.size(F.filter(stamps, lambda d: d <= created_at))


def _events(rows: DataFrame, value_cols: list[str], keys: list[str]) -> DataFrame:
    """+value at each interval's start and -value at its end (when it has one)."""
    ends = F.array(
        F.struct(F.col("start").alias(IDX), F.lit(1).alias("sign")),
        F.struct(F.col("end").alias(IDX), F.lit(-1).alias("sign")),
    )
    return rows.select(*keys, *value_cols, F.explode(ends).alias("e")).filter(
        F.col("e." + IDX).isNotNull()
    ).select(*keys, F.col("e." + IDX).alias(IDX),
             *[(F.col(c) * F.col("e.sign")).alias(c) for c in value_cols])


def _row_rule_changes(rows: DataFrame, rules: list[tuple[int, Column]]) -> DataFrame:
    """(idx, rule_id, change) for row predicates over intervals of rows."""
    flagged = rows.select("start", "end", *[
        F.coalesce(pred, F.lit(False)).cast("long").alias(f"r{rid}") for rid, pred in rules])
    cols = [f"r{rid}" for rid, _ in rules]
    per_idx = _events(flagged, cols, []).groupBy(IDX).agg(*[F.sum(c).alias(c) for c in cols])
    return _unpivot_changes(per_idx, [rid for rid, _ in rules])


def _unpivot_changes(per_idx: DataFrame, rule_ids: list[int]) -> DataFrame:
    return per_idx.select(IDX, F.explode(F.array(*[
        F.struct(F.lit(rid).alias("rule_id"), F.col(f"r{rid}").alias("change")) for rid in rule_ids
    ])).alias("x")).select(IDX, "x.rule_id", "x.change")


def _keyed_rule_changes(rows: DataFrame, keys: list[str], counters: dict[str, Column],
                        state: dict[str, Column], exists: Column,
                        rules: list[tuple[int, Column]]) -> DataFrame:
    """(idx, rule_id, change) for predicates on per-key aggregates.

    ``counters`` are additive per-row values; ``state`` derives the columns
    the rule predicates read from the running counters; a key's verdict can
    only change at the snapshots where it has events, so per key the window
    runs over at most one row per snapshot.
    """
    valued = rows.select(*keys, "start", "end", *[c.alias(n) for n, c in counters.items()])
    names = list(counters)
    per_key = _events(valued, names, keys).groupBy(*keys, IDX).agg(
        *[F.sum(n).alias(n) for n in names])
    running = Window.partitionBy(*keys).orderBy(IDX).rowsBetween(Window.unboundedPreceding, 0)
    current = per_key.select(*keys, IDX, *[F.sum(n).over(running).alias(n) for n in names])
    current = current.select(*keys, IDX, *names, *[c.alias(n) for n, c in state.items()])
    verdicts = current.select(*keys, IDX, *[
        (exists & F.coalesce(pred, F.lit(False))).cast("long").alias(f"v{rid}")
        for rid, pred in rules])
    by_key = Window.partitionBy(*keys).orderBy(IDX)
    changes = verdicts.select(IDX, *[
        (F.col(f"v{rid}") - F.coalesce(F.lag(f"v{rid}").over(by_key), F.lit(0))).alias(f"r{rid}")
        for rid, _ in rules])
    per_idx = changes.groupBy(IDX).agg(*[F.sum(f"r{rid}").alias(f"r{rid}") for rid, _ in rules])
    return _unpivot_changes(per_idx, [rid for rid, _ in rules])


def _rule_ids(layer: str, kinds: tuple[str, ...] | None = None) -> list[tuple[int, object]]:
    return [(i, r) for i, r in enumerate(all_rules())
            if r.layer == layer and (kinds is None or r.rule in kinds)]


def _count_if(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def store_history(history: DataFrame, path: str) -> DataFrame:
    """Add reports to the history table at ``path`` and return all of it.

    Each run date is a partition: reports of a date that the table has replace
    it, and all other dates stay.
    """
    rows = history.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    rows.partitionBy("run_date").parquet(path)
    return history.sparkSession.read.schema(history.schema).parquet(path).select(*history.columns)


def quality_history(spark: SparkSession, raw: DataFrame, first: str, last: str) -> DataFrame:
    """Rules, passed rules and pass rate per snapshot date and layer, in work
    proportional to the rows (see the module notes).

    Falls back to :func:`quality_history_by_rebuild` when some event time is
    missing, because such a row's date then changes with the snapshot.
    """
    if raw.filter(F.col("timestamp").isNull()).limit(1).count() > 0:
        return quality_history_by_rebuild(spark, raw, first, last)
    times = snapshot_times(first, last)
    n = len(times)
    rules = all_rules()
    changes: list[DataFrame] = []

    # Raw rows never leave: an interval from the first snapshot onward.
    raw_rows = raw.withColumn("start", snapshot_index(F.col("created_at"), times)).filter(
        F.col("start") < n).withColumn("end", F.lit(None).cast("int"))
    changes.append(_row_rule_changes(raw_rows, [
        (i, r.violation()) for i, r in _rule_ids("raw", ("not_null",))]))
    # A source id fails uniqueness from the snapshot holding its second row on.
    per_id = raw_rows.filter(F.col("source_id").isNotNull()).groupBy("source_id", "start").agg(
        F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("source_id").orderBy("start").rowsBetween(
        Window.unboundedPreceding, 0)
    seen = per_id.withColumn("total", F.sum("n").over(upto)).withColumn(
        "before", F.col("total") - F.col("n"))
    dup_from = seen.filter((F.col("total") >= 2) & (F.col("before") < 2)).select(
        F.col("start").alias(IDX))
    for rid, _ in _rule_ids("raw", ("unique",)):
        changes.append(dup_from.groupBy(IDX).agg(F.count(F.lit(1)).alias("change")).select(
            IDX, F.lit(rid).alias("rule_id"), "change"))

    # Staged and normalized rows: winner intervals over the snapshots.  The
    # fallback time for a missing event time never applies (checked above).
    versions = staged_versions(raw, last, carry=("created_at",))
    staged = version_segments(versions, snapshot_index(F.col("created_at"), times)).filter(
        F.col("start") < n)
    normalized = normalize(staged, F.lit(None).cast("timestamp_ntz"), carry=("start", "end"))
    for layer, rows in (("staged", staged), ("normalized", normalized)):
        changes.append(_row_rule_changes(rows, [
            (i, r.violation()) for i, r in _rule_ids(layer) if r.rule != "unique"]))
        # One row per transaction id by construction: uniqueness never fails.

    # Daily groups: additive counters give every measure a rule reads.
    amount = F.col("amount")
    daily_counters = {
        "cnt": F.lit(1).cast("long"),
        "fraud": _count_if(F.col("is_fraud")),
        "amount_sum": amount.cast("decimal(25,2)"),
        "amount_n": _count_if(amount.isNotNull()),
        "amount_neg": _count_if(amount < 0),
        "amount_nonneg": _count_if(amount >= 0),
    }
    zero = F.lit(0).cast("decimal(15,2)")
    minus = F.lit(-1).cast("decimal(15,2)")
    daily_state = {
        "total_transactions": F.col("cnt"),
        "fraud_transactions": F.col("fraud"),
        "total_amount": F.when(F.col("amount_n") > 0, F.col("amount_sum")),
        "avg_amount": F.when(F.col("amount_n") > 0,
                             F.try_divide(F.col("amount_sum").cast("double"), F.col("cnt"))),
        "fraud_rate": F.try_divide(F.col("fraud").cast("double"), F.col("cnt")),
        # Only the signs of the extremes are read by the rules.
        "min_amount": F.when(F.col("amount_neg") > 0, minus).when(F.col("amount_n") > 0, zero),
        "max_amount": F.when((F.col("amount_n") > 0) & (F.col("amount_nonneg") == 0), minus)
        .when(F.col("amount_n") > 0, zero),
    }
    changes.append(_keyed_rule_changes(
        normalized, DAILY_KEY, daily_counters, daily_state, F.col("cnt") > 0,
        [(i, r.violation()) for i, r in _rule_ids("daily")]))

    user_counters = {
        "cnt": F.lit(1).cast("long"),
        "fraud": _count_if(F.col("is_fraud")),
        "risky": _count_if(F.col("risk_score") > F.lit("0.8").cast("decimal(10,6)")),
    }
    user_state = {
        "total_transactions": F.col("cnt"),
        "fraud_transactions_count": F.col("fraud"),
        "fraud_rate": F.try_divide(F.col("fraud").cast("double"), F.col("cnt")),
    }
    changes.append(_keyed_rule_changes(
        normalized, ["user_id"], user_counters, user_state, F.col("cnt") > 0,
        [(i, r.violation()) for i, r in _rule_ids("users") if r.rule != "unique"]))
    # One row per user by construction: uniqueness never fails.

    # Fraud mart rows: daily groups with fraud, and users over a threshold.
    mart_rules = [(i, r.violation()) for i, r in _rule_ids("fraud_analysis")]
    mart_state = {
        "analysis_type": F.lit("daily_fraud"),
        "fraud_count": F.col("fraud"),
        "fraud_rate": F.try_divide(F.col("fraud").cast("double"), F.col("cnt")),
    }
    changes.append(_keyed_rule_changes(
        normalized, DAILY_KEY, {"cnt": daily_counters["cnt"], "fraud": daily_counters["fraud"]},
        mart_state, (F.col("cnt") > 0) & (F.col("fraud") > 0), mart_rules))
    risky_user = (F.col("cnt") > 0) & (
        (F.try_divide(F.col("fraud").cast("double"), F.col("cnt")) > F.lit(0.7)) | (F.col("risky") > 0))
    changes.append(_keyed_rule_changes(
        normalized, ["user_id"], user_counters,
        {**mart_state, "analysis_type": F.lit("high_risk_users")}, risky_user, mart_rules))

    # Summary rows: the overall row (its total is NULL with no daily rows),
    # then one row per currency and per country present.
    summary_rules = [(i, r) for i, r in _rule_ids("summary")]
    summary_state = {"summary_type": F.lit("by"), "total_transactions": F.col("cnt")}
    for key in ("currency", "country"):
        changes.append(_keyed_rule_changes(
            normalized, [key], {"cnt": F.lit(1).cast("long")}, summary_state, F.col("cnt") > 0,
            [(i, r.violation()) for i, r in summary_rules]))
    overall = normalized.select("start", "end").withColumn("_one", F.lit(1).cast("long"))
    live_rows = _events(overall, ["_one"], []).groupBy(IDX).agg(F.sum("_one").alias("change"))

    snapshots = spark.createDataFrame([(i, t) for i, t in enumerate(times)],
                                      f"{IDX} int, {SNAPSHOT} timestamp_ntz")
    upto_idx = Window.orderBy(IDX).rowsBetween(Window.unboundedPreceding, 0)
    live = snapshots.join(live_rows, IDX, "left").select(
        IDX, F.sum(F.coalesce(F.col("change"), F.lit(0))).over(upto_idx).alias("live"))
    overall_state = live.select(IDX, F.lit("overall").alias("summary_type"),
                                F.when(F.col("live") > 0, F.col("live")).alias("total_transactions"))
    for rid, rule in summary_rules:
        flag = F.coalesce(rule.violation(), F.lit(False)).cast("long")
        changes.append(overall_state.select(IDX, F.lit(rid).alias("rule_id"),
                                            (flag - F.coalesce(F.lag(flag).over(
                                                Window.orderBy(IDX)), F.lit(0))).alias("change")))

    all_changes = reduce(DataFrame.unionByName, [
        c.select(F.col(IDX).cast("int").alias(IDX), F.col("rule_id").cast("int").alias("rule_id"),
                 F.col("change").cast("long").alias("change")) for c in changes])
    per_rule = all_changes.groupBy(IDX, "rule_id").agg(F.sum("change").alias("change"))
    grid = snapshots.select(IDX, SNAPSHOT, F.explode(F.array(*[
        F.struct(F.lit(i).alias("rule_id"), F.lit(r.layer).alias("layer")) for i, r in enumerate(rules)
    ])).alias("r")).select(IDX, SNAPSHOT, "r.rule_id", "r.layer")
    by_rule = Window.partitionBy("rule_id").orderBy(IDX).rowsBetween(Window.unboundedPreceding, 0)
    failures = grid.join(per_rule, [IDX, "rule_id"], "left").select(
        SNAPSHOT, "layer",
        F.sum(F.coalesce(F.col("change"), F.lit(0))).over(by_rule).alias("failures"))
    per_layer = failures.groupBy(SNAPSHOT, "layer").agg(
        F.count(F.lit(1)).alias("rules"), F.count_if(F.col("failures") == 0).alias("passed"))
    return per_layer.select(
        F.to_date(SNAPSHOT).alias("run_date"),
        "layer", "rules", "passed",
        (F.col("passed") / F.col("rules")).alias("pass_rate"),
        (F.col("passed") / F.col("rules") >= F.lit(PASS_TARGET)).alias("meets_target"),
    )
