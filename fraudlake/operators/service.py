"""Service queries over the raw document collection.

Exports overlap, so one document can be stored several times; copies share a
``doc_id`` and are identical.  The statistics therefore deduplicate on
``doc_id`` first: ``dropDuplicates`` is a hash aggregation with a map-side
partial step, and column pruning means only the columns a query needs are
shuffled.  Fraud rates here are percents, as the service reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.schemas import DOCUMENT_FIELDS, DOCUMENT_OBJECTS, STATS_COLUMNS

RECENT_LIMIT_MIN = 1
RECENT_LIMIT_MAX = 100


def distinct_documents(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``doc_id`` (copies are identical), keeping ``columns``."""
    keep = ["doc_id"] + [c for c in (columns or docs.columns) if c != "doc_id"]
    return docs.select(*keep).dropDuplicates(["doc_id"])


def _exact_amount(c: str = "amount") -> Column:
    """A double amount as the decimal of its shortest text, for exact sums."""
    return F.col(c).cast("decimal(30,8)")


def _stats(docs: DataFrame, unique_users: Column) -> DataFrame:
    d = distinct_documents(docs, ["is_fraud", "amount", "user_id"])
    agg = d.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
        F.sum(_exact_amount()).alias("_sum"),
        F.count("amount").alias("_n"),
        unique_users.alias("unique_users"),
    )
    rate = F.try_divide(
        F.col("fraud_transactions").cast("decimal(20,0)") * F.lit(100),
        F.col("total_transactions").cast("decimal(20,0)"),
    )
    return agg.select(
        "total_transactions",
        "fraud_transactions",
        F.coalesce(F.round(rate, 2), F.lit(0)).cast("double").alias("fraud_rate"),
        F.coalesce(F.round(F.col("_sum"), 2), F.lit(0)).cast("double").alias("total_amount"),
        F.coalesce(F.round(F.try_divide(F.col("_sum"), F.col("_n")), 2), F.lit(0))
        .cast("double").alias("avg_amount"),
        F.col("unique_users").cast("bigint").alias("unique_users"),
    ).select(*STATS_COLUMNS)


def transaction_stats(docs: DataFrame) -> DataFrame:
    """Count, fraud count and percent, total and mean amount, distinct users.

    Uncleaned input: negative amounts count as they are and user ids are
    compared as stored.  All values are 0 for an empty collection.
    """
    return _stats(docs, F.countDistinct("user_id"))


def transaction_stats_approx(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``transaction_stats`` with a HyperLogLog++ distinct-user estimate.

    Everything but ``unique_users`` stays exact; the estimate's relative
    standard deviation is ``rsd``, and the sketch merges map-side so no
    shuffle of user ids is needed.
    """
    return _stats(docs, F.approx_count_distinct("user_id", rsd))


def recent_documents(docs: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest documents without their store id.

    Ties on time go to the greater ``doc_id``; NULL times rank last.  A
    ``dense_rank`` filter lets Spark keep only the top keys of each map task
    (``WindowGroupLimit``) before the single final ranking, so copies never
    force a full deduplication of the collection.
    """
    if not RECENT_LIMIT_MIN <= limit <= RECENT_LIMIT_MAX:
        raise ValueError(f"limit must be within {RECENT_LIMIT_MIN}..{RECENT_LIMIT_MAX}")
    order = [F.col("timestamp").desc_nulls_last(), F.col("doc_id").desc()]
    ranked = docs.withColumn("_rank", F.dense_rank().over(Window.orderBy(*order)))
    top = ranked.filter(F.col("_rank") <= limit).dropDuplicates(["doc_id"])
    return top.orderBy(*order).select(*[f.name for f in DOCUMENT_FIELDS.fields])


def document_violations(docs: DataFrame) -> DataFrame:
    """Documents breaking the service's record rules, with every reason.

    Reasons, in order: ``missing:F`` per NULL top-level field, ``missing:S.F``
    per NULL field of a present object, ``amount_negative`` and
    ``risk_out_of_range``.  Empty text counts as present.
    """
    checks: list[Column] = []
    for field in DOCUMENT_FIELDS.fieldNames():
        checks.append(F.when(F.col(field).isNull(), F.lit(f"missing:{field}")))
    for obj, keys in DOCUMENT_OBJECTS.items():
        for key in keys:
            checks.append(
                F.when(F.col(obj).isNotNull() & F.col(f"{obj}.{key}").isNull(),
                       F.lit(f"missing:{obj}.{key}"))
            )
    checks.append(F.when(F.col("amount") < 0, F.lit("amount_negative")))
    checks.append(F.when((F.col("risk_score") < 0) | (F.col("risk_score") > 1),
                         F.lit("risk_out_of_range")))
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        distinct_documents(docs)
        .select("doc_id", reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


_STATS_SQL = """
select count(*) as total_transactions,
    count(*) filter (where is_fraud) as fraud_transactions,
    cast(coalesce(round(cast(count(*) filter (where is_fraud) as decimal(20,0)) * 100
        / nullif(count(*), 0), 2), 0) as double) as fraud_rate,
    cast(coalesce(round(sum(cast(amount as decimal(30,8))), 2), 0) as double) as total_amount,
    cast(coalesce(round(sum(cast(amount as decimal(30,8))) / nullif(count(amount), 0), 2), 0)
        as double) as avg_amount,
    count(distinct user_id) as unique_users
from (select distinct on (doc_id) * from txn_documents)
"""

def _violations_sql() -> str:
    checks = [f"case when {f} is null then 'missing:{f}' end" for f in DOCUMENT_FIELDS.fieldNames()]
    for obj, keys in DOCUMENT_OBJECTS.items():
        checks += [f"case when {obj} is not null and {obj}.{k} is null then 'missing:{obj}.{k}' end"
                   for k in keys]
    checks.append("case when amount < 0 then 'amount_negative' end")
    checks.append("case when risk_score < 0 or risk_score > 1 then 'risk_out_of_range' end")
    return f"""
select doc_id, reasons from (
    select doc_id, list_filter([{", ".join(checks)}], lambda x: x is not null) as reasons
    from (select distinct on (doc_id) * from txn_documents)
) where len(reasons) > 0
"""


# DuckDB statements over the ``txn_documents`` view, by query name.
ORACLES = {
    "validate_documents": _violations_sql(),
    "api_transaction_stats": _STATS_SQL,
    "api_recent_documents": """
select timestamp, transaction_id, user_id, amount, currency, transaction_type, merchant_category,
    merchant_name, location, device_info, is_fraud, risk_score, metadata
from (select distinct on (doc_id) * from txn_documents)
order by timestamp desc nulls last, doc_id desc limit 10
""",
}
