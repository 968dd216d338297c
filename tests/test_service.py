"""Service statistics, recent documents, approximations, model and export."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fraudlake.operators import approx, scoring, service
from fraudlake.plans.layers import Layers
from fraudlake.schemas import DOCUMENT_SCHEMA
from fraudlake.sources.tables import read_documents, read_raw, table_path

RUN_TS = "2026-04-01 00:00:00"


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stats_on_empty_collection_are_zero(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    row = service.transaction_stats(empty).collect()[0]
    assert all(v == 0 for v in row.asDict().values())


def test_recent_documents_skip_copies_and_check_limit(spark, small_dir):
    docs = read_documents(spark, table_path(small_dir, "txn_documents"))
    doubled = docs.unionByName(docs)
    got = service.recent_documents(doubled, limit=25).collect()
    assert len(got) == 25 and len({tuple(r) for r in got}) == 25
    with pytest.raises(ValueError):
        service.recent_documents(docs, limit=101)


def test_approximate_stats_within_bounds(spark, mid_dir):
    docs = read_documents(spark, table_path(mid_dir, "txn_documents"))
    exact = service.transaction_stats(docs).collect()[0]
    est = service.transaction_stats_approx(docs).collect()[0]
    assert abs(est["unique_users"] - exact["unique_users"]) <= 0.05 * exact["unique_users"]
    assert est["total_amount"] == exact["total_amount"]


def test_approximate_daily_measures_within_bounds(spark, mid_dir):
    normalized = Layers(read_raw(spark, mid_dir), RUN_TS).normalized
    exact_users = {r[0]: r[1] for r in normalized.groupBy("transaction_date").agg(
        F.countDistinct("user_id")).collect()}
    for r in approx.approx_daily_distinct_users(normalized).collect():
        exact = exact_users[r["transaction_date"]]
        assert abs(r["approx_unique_users"] - exact) <= 0.1 * exact
    amounts = {}
    for r in normalized.select("transaction_date", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    medians = approx.approx_daily_median(normalized).collect()
    assert {r["transaction_date"] for r in medians} == set(amounts)
    for r in medians:
        values = sorted(amounts[r["transaction_date"]])
        n = len(values)
        positions = [p for p, v in enumerate(values) if v == r["approx_median_amount"]]
        assert any(abs(p - (n - 1) / 2) <= 0.01 * n + 1 for p in positions)


def test_fraud_model_holds_out_later_rows(spark, mid_dir):
    normalized = Layers(read_raw(spark, mid_dir), RUN_TS).normalized
    model = scoring.train(normalized)
    scored = scoring.score(model, normalized)
    labelled = scored.join(normalized.select("transaction_id", "is_fraud"), "transaction_id")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="label").evaluate(
        labelled.withColumn("label", F.col("is_fraud").cast("double")))
    assert auc >= 0.80
    train_share = normalized.filter(F.col("transaction_date") < F.lit(scoring.SPLIT_DATE)).agg(
        F.avg(F.col("is_fraud").cast("double"))).first()[0]
    mean_p = scored.agg(F.avg("fraud_probability")).first()[0]
    assert abs(mean_p - train_share) <= 0.02
    again = scoring.score(scoring.train(normalized), normalized)
    a = dict(scored.collect())
    b = dict(again.collect())
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], abs_tol=1e-9) for k in a)
    assert scored.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)
                         ).count() == 0
