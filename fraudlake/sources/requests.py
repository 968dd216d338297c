"""Create-endpoint requests turned into stored documents.

A request is rejected when ``user_id`` is NULL or ``amount`` is NULL or
negative; everything else is accepted as sent (blank ids, long values and
unknown currencies included).  Each accepted request, retries included,
becomes one new document: the sent fields, the endpoint's defaults for absent
optional ones, and generated values for the rest, drawn from hashes of the
request id so a rerun produces the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.sources.generate import documents_from_keys

# Defaults of the create endpoint for absent optional fields.
REQUEST_DEFAULTS = {
    "currency": "USD",
    "transaction_type": "debit",
    "merchant_category": "online",
    "is_fraud": False,
}
DEFAULT_SEED = 7


def reject_reason():
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(F.col("amount") < 0, F.lit("negative_amount"))
    )


def complete_requests(requests: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(created documents with ``request_id``, rejected requests with a reason)."""
    flagged = requests.withColumn("_reason", reject_reason())
    rejected = flagged.filter(F.col("_reason").isNotNull()).select(
        "request_id", F.col("_reason").alias("reason")
    )
    accepted = flagged.filter(F.col("_reason").isNull())
    sent = {"user_id": F.col("user_id"), "amount": F.col("amount")}
    sent.update({c: F.coalesce(F.col(c), F.lit(v)) for c, v in REQUEST_DEFAULTS.items()})
    docs = documents_from_keys(accepted, seed, key="request_id", as_of="received_at",
                               overrides=sent, keep=("request_id",))
    return docs, rejected
