"""Idempotent loading of transaction documents into the raw table.

A load is one plan: scan the documents with their declared schema, keep those
at or after ``since`` (pushed into the Parquet scan), encode the nested
objects as JSON text, conform values to the raw table's types, split off the
rows that do not fit (the quarantine, each with a reason), collapse repeated
documents and keep only source ids the raw table does not hold yet
(``left_anti`` join), then append.  Running the same load again appends
nothing, and no row passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions import timestamp_lit
from fraudlake.operators.repeats import split_repeated
from fraudlake.schemas import QUARANTINE_SCHEMA, RAW_SCHEMA, RAW_TEXT_LIMITS
from fraudlake.sources.store import AppendOnlyTable

RAW_COLUMNS = RAW_SCHEMA.fieldNames()


def extract_since(docs: DataFrame, since: str | None = None) -> DataFrame:
    """Documents with ``timestamp >= since``; all of them when ``since`` is None.

    With ``since`` set a NULL timestamp never passes.  The filter is on a bare
    column, so Spark pushes it into the Parquet scan.
    """
    if since is None:
        return docs
    return docs.filter(F.col("timestamp") >= timestamp_lit(since))


def object_json(c: str) -> Column:
    """A nested object as JSON text with every field; NULL fields as JSON null.

    A NULL object stays NULL.
    """
    return F.when(F.col(c).isNotNull(), F.to_json(F.col(c), {"ignoreNullFields": "false"}))


def encode_raw(docs: DataFrame) -> DataFrame:
    """Documents as raw-table rows before type conforming (doubles kept)."""
    return docs.select(
        F.col("doc_id").alias("source_id"),
        "timestamp", "transaction_id", "user_id", "amount", "currency", "transaction_type",
        "merchant_category", "merchant_name", "is_fraud", "risk_score",
        object_json("location").alias("location_json"),
        object_json("device_info").alias("device_info_json"),
        object_json("metadata").alias("metadata_json"),
    )


def _rounded_decimal(c: str, scale: int, precision: int) -> tuple[Column, Column]:
    """(value, misfit): the double rounded half away from zero from its shortest
    decimal text, and whether a non-NULL value fails to fit decimal(precision, scale)."""
    exact = F.col(c).try_cast("decimal(38,20)")
    fitted = F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
    return fitted, F.col(c).isNotNull() & fitted.isNull()


def conform_raw(encoded: DataFrame, run_ts: str) -> DataFrame:
    """Cast to the raw schema, default the label, stamp ``created_at``, and give
    every row the list of reasons it does not fit (empty when it fits)."""
    amount, amount_bad = _rounded_decimal("amount", 2, 15)
    risk, risk_bad = _rounded_decimal("risk_score", 3, 5)
    reasons = [
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")),
        F.when(amount_bad, F.lit("amount_out_of_range")),
        F.when(risk_bad, F.lit("risk_score_out_of_range")),
    ] + [
        F.when(F.length(c) > limit, F.lit(f"too_long:{c}")) for c, limit in RAW_TEXT_LIMITS.items()
    ]
    return encoded.select(
        "source_id", "timestamp", "transaction_id", "user_id",
        amount.alias("amount"),
        "currency", "transaction_type", "merchant_category", "merchant_name",
        F.coalesce(F.col("is_fraud"), F.lit(False)).alias("is_fraud"),
        risk.alias("risk_score"),
        "location_json", "device_info_json", "metadata_json",
        timestamp_lit(run_ts).alias("created_at"),
        F.filter(F.array(*reasons), lambda x: x.isNotNull()).alias("reasons"),
        F.col("is_fraud").alias("_offered_fraud"),
    )


def split_misfits(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that fit the raw schema, quarantined rows with their reasons)."""
    fits = conformed.filter(F.size("reasons") == 0).select(*RAW_COLUMNS)
    misfits = conformed.filter(F.size("reasons") > 0).select(
        "source_id", F.array_join("reasons", ";").alias("reason"), *[
            c for c in RAW_COLUMNS if c != "source_id"]).select(*QUARANTINE_SCHEMA.fieldNames())
    return fits, misfits


def key_range_filter(batch: DataFrame, key: str) -> Column | None:
    """A filter keeping only keys within the batch's smallest and largest key.

    Store ids begin with their arrival time, so a batch covers a narrow id
    range; on a table appended in arrival order the range filter is pushed
    into the Parquet scan and row-group statistics skip everything else.
    Returns None for an empty batch.
    """
    bounds = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return None
    return F.col(key).between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))


def new_rows(batch: DataFrame, target: DataFrame, key: str = "source_id") -> DataFrame:
    """Batch rows whose key the target lacks; repeats inside the batch collapse.

    Only target keys inside the batch's key range can match, so the anti join
    reads just those.
    """
    in_range = key_range_filter(batch, key)
    if in_range is None:
        return batch.dropDuplicates([key])
    return batch.dropDuplicates([key]).join(target.select(key).filter(in_range), key, "left_anti")


AUDIT_SCHEMA = "offered bigint, offered_fraud bigint, quarantined bigint, inserted bigint, skipped bigint"


@dataclass
class LoadResult:
    appended: DataFrame
    quarantined: DataFrame
    audit: DataFrame


def load_audit(docs: DataFrame, quarantined: int, inserted: int) -> DataFrame:
    """offered, offered_fraud, quarantined, inserted, skipped for one load.

    ``docs`` are the offered documents, of which one column is read; the two
    counts come from the stored misfits and the appended batch.
    """
    return docs.agg(
        F.count(F.lit(1)).alias("offered"), F.count_if(F.col("is_fraud")).alias("offered_fraud"),
    ).select(
        "offered", "offered_fraud",
        F.lit(quarantined).cast("bigint").alias("quarantined"),
        F.lit(inserted).cast("bigint").alias("inserted"),
        (F.col("offered") - F.lit(quarantined) - F.lit(inserted)).cast("bigint").alias("skipped"),
    )


def load_documents(docs: DataFrame, raw: AppendOnlyTable, quarantine: AppendOnlyTable | None,
                   run_ts: str, batch_id: str, since: str | None = None) -> LoadResult:
    """Load documents into the raw table; returns appended rows, misfits and the audit row.

    The anti join reads the raw table without ``batch_id`` itself, so a
    replay of the same batch id rewrites the same rows instead of losing them.
    """
    offered = extract_since(docs, since)
    # Rows that fit and misfits are written in a pass each: nothing of the batch is kept in memory.
    fits, misfits = split_misfits(conform_raw(encode_raw(offered), run_ts))
    in_range = key_range_filter(offered.select(F.col("doc_id").alias("source_id")), "source_id")
    stored = raw.read(exclude_batch=batch_id).select("source_id").filter(F.lit(False) if in_range is None else in_range)
    # Documents whose id occurs once in the batch and the table together are new; only the others are compared.
    single, several = split_repeated(fits, F.col("source_id"), stored)
    fresh = single.unionAll(several.dropDuplicates(["source_id"]).join(stored, "source_id", "left_anti"))
    appended = raw.append(fresh, batch_id)
    stored_misfits = quarantine.append(misfits, batch_id) if quarantine is not None else misfits
    audit = load_audit(offered, stored_misfits.count(), appended.count()).collect()
    return LoadResult(appended, stored_misfits, docs.sparkSession.createDataFrame(audit, AUDIT_SCHEMA))
