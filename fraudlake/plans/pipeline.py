"""The gated transform run and the end-to-end batch cycle.

``run_transform`` builds the layers in order (staged; normalized; daily and
users; both marts), writes each stage before checking it, evaluates that
stage's rules, and stops before the next stage when an error rule fails.  The
rule report of a stage is a handful of rows, the only thing collected to the
driver.  A rerun rebuilds from raw and writes new table versions, so a run
stopped part way is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators.quality import all_rules, evaluate_layer, with_status
from fraudlake.plans.ingest import ingest_documents, raw_table
from fraudlake.plans.layers import ALL_LAYERS, Layers
from fraudlake.sources.store import TableStore

# Stages in build order and the layers each one writes.  The raw table's own
# rules are checked with the first stage.
STAGES = [
    ("staged", ["raw", "staged"]),
    ("normalized", ["normalized"]),
    ("warehouse", ["daily", "users"]),
    ("marts", ["fraud_analysis", "summary"]),
]

REPORT_COLUMNS = ["layer", "column_name", "rule", "failures", "severity", "status"]


def stage_report(layers: Layers, names: list[str]) -> DataFrame:
    parts = []
    for name in names:
        rules = [r for r in all_rules() if r.layer == name]
        severity = F.create_map(*[
            x for r in rules for x in (F.lit(f"{r.column}|{r.rule}"), F.lit(r.severity))
        ])
        report = evaluate_layer(layers.layer(name), rules).withColumn(
            "severity",
            severity[F.concat_ws("|", F.coalesce(F.col("column_name"), F.lit("None")), F.col("rule"))],
        )
        parts.append(report)
    report = reduce(DataFrame.unionByName, parts)
    return with_status(report.withColumn("failures", F.col("failures").cast("bigint")),
                       severities=True).select(*REPORT_COLUMNS)


REPORT_SCHEMA = (
    "layer string, column_name string, rule string, failures bigint, severity string, status string"
)


def run_transform(spark: SparkSession, raw: DataFrame, store: TableStore, run_ts: str
                  ) -> tuple[DataFrame, Layers]:
    """Build, write and check every stage in order; returns the rule report.

    A stage's report has one row per rule (a few dozen at most), so it is
    collected to decide whether the next stage may run; the whole report is
    stored once at the end.
    """
    layers = Layers(raw, run_ts, store, publish=ALL_LAYERS)
    evaluated: list = []
    for _, names in STAGES:
        for name in names:
            layers.layer(name)  # builds and writes the layer
        rows = stage_report(layers, names).collect()
        evaluated += rows
        if any(r["status"] == "fail" for r in rows):
            break
    report = spark.createDataFrame([tuple(r) for r in evaluated], REPORT_SCHEMA)
    return store.write(report, "rule_report"), layers


def end_to_end_refresh(spark: SparkSession, docs: DataFrame, root: str, data_dir: str,
                       run_ts: str) -> DataFrame:
    """Load new documents into the raw table, run the gated transform over the
    combined raw table, and publish both marts; returns the fraud mart."""
    ingest_documents(spark, docs, root, data_dir, run_ts)
    raw = raw_table(spark, root, data_dir).read()
    store = TableStore(spark, f"{root}/warehouse")
    report, layers = run_transform(spark, raw, store, run_ts)
    failed = report.filter(F.col("status") == "fail").count()
    if failed:
        raise RuntimeError(f"{failed} error rules failed; the marts were not replaced")
    return layers.fraud_analysis
