"""How well the risk score detects labelled fraud, at every possible alert threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Share of fraud to detect at least, and share of honest transactions to flag at most.
LEAST_RECALL, MOST_FALSE_ALARMS = 0.95, 0.10


def detection_quality(normalized: DataFrame) -> DataFrame:
    """One row per risk score taken as threshold: what it flags, and whether that meets both targets.

    Rows are counted once per score.  Scores have three places from 0 to 1, so at
    most 1,001 rows are left to be added up from the highest score down.
    """
    scores = normalized.groupBy("risk_score").agg(
        F.count_if(F.col("is_fraud")).alias("fraud"), F.count_if(~F.col("is_fraud")).alias("honest"))
    flagged = Window.orderBy(F.desc("risk_score")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    counted = scores.select(
        F.col("risk_score").alias("threshold"),
        F.sum("fraud").over(flagged).alias("true_positives"), F.sum("honest").over(flagged).alias("false_positives"),
        F.sum("fraud").over(everything).alias("fraud"), F.sum("honest").over(everything).alias("honest"),
    )
    rates = {
        "precision": F.try_divide("true_positives", F.col("true_positives") + F.col("false_positives")),
        "recall": F.try_divide("true_positives", "fraud"),
        "false_positive_rate": F.try_divide("false_positives", "honest"),
    }
    meets = (F.col("recall") >= LEAST_RECALL) & (F.col("false_positive_rate") < MOST_FALSE_ALARMS)
    return counted.select(
        "threshold", (F.col("true_positives") + F.col("false_positives")).alias("flagged"),
        "true_positives", "false_positives", *(rate.alias(name) for name, rate in rates.items()),
    ).withColumn("meets_target", F.coalesce(meets, F.lit(False)))
