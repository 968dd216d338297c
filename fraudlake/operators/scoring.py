"""A learned fraud probability in place of the random risk score.

A logistic regression (Spark ML, trained with distributed L-BFGS) learns the
fraud label from each transaction's own fields: the log amount and a flag for
amounts of 1000 or more, the hour of day, the weekday and the device type.
Training uses rows dated before a split date and scoring only later rows,
whose labels the model never sees.  Logistic regression is calibrated on its
training rows (mean prediction equals the training fraud share), which keeps
the mean score near the base rate.  The fitted pipeline is saved so that
later batches can be scored without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_DATE = "2026-03-22"
CATEGORICAL = ["transaction_hour", "transaction_day_of_week", "device_type"]


def features(normalized: DataFrame) -> DataFrame:
    """Model inputs from a row's own fields (never the label or load time)."""
    amount = F.col("amount").cast("double")
    return normalized.select(
        "transaction_id",
        "transaction_date",
        F.col("is_fraud").cast("double").alias("label"),
        F.log1p(amount).alias("log_amount"),
        (amount >= 1000).cast("double").alias("large_amount"),
        F.col("transaction_hour").cast("string").alias("transaction_hour"),
        F.col("transaction_day_of_week").cast("string").alias("transaction_day_of_week"),
        F.coalesce(F.col("device_type"), F.lit("unknown")).alias("device_type"),
    )


def fraud_pipeline(max_iter: int = 100, reg: float = 0.0) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["log_amount", "large_amount"] + [f"{c}_vec" for c in CATEGORICAL],
        outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                               regParam=reg, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train(normalized: DataFrame, split_date: str = SPLIT_DATE) -> PipelineModel:
    rows = features(normalized).filter(F.col("transaction_date") < F.lit(split_date).cast("date"))
    return fraud_pipeline().fit(rows)


def score(model: PipelineModel, normalized: DataFrame, split_date: str = SPLIT_DATE) -> DataFrame:
    """transaction_id and fraud_probability for rows dated at or after the split."""
    rows = features(normalized).filter(F.col("transaction_date") >= F.lit(split_date).cast("date"))
    scored = model.transform(rows)
    return scored.select(
        "transaction_id",
        F.get(vector_to_array("probability"), 1).alias("fraud_probability"),
    )
