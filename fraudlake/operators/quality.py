"""Data-quality rules and checks over every layer.

A rule is a row predicate that marks violations (not-null, accepted values,
inclusive ranges and the four custom warehouse rules) or a uniqueness rule.
All predicate rules of one layer are counted in a single aggregation with
``count_if`` per rule, so checking a layer costs one scan; each uniqueness
rule is one ``groupBy``.  NULL passes accepted-values and range rules.
The ``check_*`` functions return the violating rows themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions import decimal_lit, strip_spaces
from fraudlake.schemas import DAILY_KEY

ACCEPTED_CURRENCIES = ["USD", "EUR", "RUB"]
ACCEPTED_TYPES = ["debit", "credit", "transfer", "withdrawal", "deposit"]
ACCEPTED_ANALYSIS_TYPES = ["daily_fraud", "high_risk_users"]
DEFAULT_TOLERANCE = 0.01

LAYER_ORDER = ["raw", "staged", "normalized", "daily", "users", "fraud_analysis", "summary"]


@dataclass(frozen=True)
class Rule:
    layer: str
    column: str | None
    rule: str
    severity: str = "error"
    low: str | None = None
    high: str | None = None
    values: tuple[str, ...] = ()

    def violation(self) -> Column | None:
        """Row predicate marking a violation; None for uniqueness rules."""
        if self.rule == "not_null":
            return F.col(self.column).isNull()
        if self.rule == "accepted_values":
            return F.coalesce(~F.col(self.column).isin(*self.values), F.lit(False))
        if self.rule == "range":
            c = F.col(self.column)
            bad = F.lit(False)
            if self.low is not None:
                bad = bad | (c < F.lit(self.low).cast("decimal(20,6)"))
            if self.high is not None:
                bad = bad | (c > F.lit(self.high).cast("decimal(20,6)"))
            return F.coalesce(bad, F.lit(False))
        if self.rule in CUSTOM_RULES:
            return CUSTOM_RULES[self.rule]()
        return None


def _not_null(layer: str, cols: list[str], severity: str = "error") -> list[Rule]:
    return [Rule(layer, c, "not_null", severity) for c in cols]


def amount_signs_violation() -> Column:
    zero = decimal_lit("0", 25, 2)
    return F.coalesce(
        (F.col("total_amount") < zero) | (F.col("avg_amount") < 0)
        | (F.col("min_amount") < zero) | (F.col("max_amount") < zero),
        F.lit(False),
    )


def fraud_rate_bound_violation() -> Column:
    return F.coalesce(F.col("fraud_rate") > 1, F.lit(False))


def expected_rate(fraud: str, total: str) -> Column:
    """fraud / total rounded half-up to 4 places, as decimal(10,4)."""
    exact = F.try_divide(F.col(fraud).cast("decimal(20,0)"), F.col(total).cast("decimal(20,0)"))
    return F.round(exact, 4).cast("decimal(10,4)")


def _rate_mismatch(fraud: str, total: str, tolerance: float) -> Column:
    diff = F.abs(F.col("fraud_rate") - expected_rate(fraud, total).cast("double"))
    return F.coalesce((F.col(total) > 0) & (diff > F.lit(float(tolerance))), F.lit(False))


CUSTOM_RULES = {
    "amount_signs": amount_signs_violation,
    "fraud_rate_bound": fraud_rate_bound_violation,
    "daily_fraud_rate": lambda: _rate_mismatch("fraud_transactions", "total_transactions",
                                               DEFAULT_TOLERANCE),
    "user_fraud_rate": lambda: _rate_mismatch("fraud_transactions_count", "total_transactions",
                                              DEFAULT_TOLERANCE),
}


def all_rules() -> list[Rule]:
    """The 52 generic rules and the 4 custom warehouse rules."""
    rules: list[Rule] = []
    rules += _not_null("raw", ["source_id", "timestamp"])
    rules.append(Rule("raw", "source_id", "unique"))
    rules += _not_null("staged", [
        "transaction_id", "user_id", "amount", "currency", "transaction_type", "is_fraud",
        "risk_score", "transaction_timestamp", "is_valid_transaction_id", "is_valid_user_id",
        "is_valid_amount"], severity="warn")
    rules.append(Rule("staged", "transaction_id", "unique"))
    rules.append(Rule("staged", "currency", "accepted_values", "warn",
                      values=tuple(ACCEPTED_CURRENCIES)))
    rules.append(Rule("staged", "transaction_type", "accepted_values", "warn",
                      values=tuple(ACCEPTED_TYPES)))
    rules.append(Rule("staged", "amount", "range", low="0"))
    rules.append(Rule("staged", "risk_score", "range", low="0", high="1"))
    rules += _not_null("normalized", [
        "transaction_id", "user_id", "amount", "is_fraud", "risk_score", "transaction_date"])
    rules.append(Rule("normalized", "transaction_id", "unique"))
    rules.append(Rule("normalized", "amount", "range", low="0"))
    rules.append(Rule("normalized", "risk_score", "range", low="0", high="1"))
    rules += _not_null("daily", [
        "transaction_date", "total_transactions", "fraud_transactions", "fraud_rate",
        "total_amount"])
    rules.append(Rule("daily", "total_transactions", "range", low="0"))
    rules.append(Rule("daily", "fraud_transactions", "range", low="0"))
    rules.append(Rule("daily", "total_amount", "range", low="0"))
    rules.append(Rule("daily", "fraud_rate", "range", low="0", high="1"))
    rules += _not_null("users", ["user_id", "total_transactions", "fraud_rate"])
    rules.append(Rule("users", "user_id", "unique"))
    rules.append(Rule("users", "total_transactions", "range", low="0"))
    rules.append(Rule("users", "fraud_rate", "range", low="0", high="1"))
    rules += _not_null("fraud_analysis", ["analysis_type", "fraud_count", "fraud_rate"])
    rules.append(Rule("fraud_analysis", "analysis_type", "accepted_values",
                      values=tuple(ACCEPTED_ANALYSIS_TYPES)))
    rules.append(Rule("fraud_analysis", "fraud_count", "range", low="0"))
    rules.append(Rule("fraud_analysis", "fraud_rate", "range", low="0", high="1"))
    rules += _not_null("summary", ["summary_type", "total_transactions"])
    rules.append(Rule("summary", "total_transactions", "range", low="0"))
    rules.append(Rule("daily", None, "amount_signs"))
    rules.append(Rule("daily", None, "fraud_rate_bound"))
    rules.append(Rule("daily", None, "daily_fraud_rate"))
    rules.append(Rule("users", None, "user_fraud_rate"))
    return rules


def evaluate_layer(df: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """Failures of ``rules`` over one layer: layer, column_name, rule, failures.

    Predicate rules share one aggregation; ``by`` adds grouping columns (for
    evaluating many snapshots of a layer in one pass).
    """
    by = by or []
    parts: list[DataFrame] = []
    predicate_rules = [r for r in rules if r.rule != "unique"]
    if predicate_rules:
        counts = [F.count_if(r.violation()).alias(f"r{i}") for i, r in enumerate(predicate_rules)]
        agg = df.groupBy(*by).agg(*counts) if by else df.agg(*counts)
        stacked = F.explode(F.array(*[
            F.struct(
                F.lit(r.layer).alias("layer"),
                F.lit(r.column).cast("string").alias("column_name"),
                F.lit(r.rule).alias("rule"),
                F.col(f"r{i}").alias("failures"),
            )
            for i, r in enumerate(predicate_rules)
        ]))
        parts.append(agg.select(*by, stacked.alias("x")).select(*by, "x.*"))
    for r in rules:
        if r.rule != "unique":
            continue
        dup = (
            df.filter(F.col(r.column).isNotNull())
            .groupBy(*by, r.column).count()
            .filter(F.col("count") > 1)
        )
        failures = dup.groupBy(*by).agg(F.count(F.lit(1)).alias("failures")) if by else \
            dup.agg(F.count(F.lit(1)).alias("failures"))
        parts.append(failures.select(
            *by,
            F.lit(r.layer).alias("layer"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.rule).alias("rule"),
            "failures",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_status(report: DataFrame, severities: bool = False) -> DataFrame:
    """Add ``status``: 'pass' at 0 failures, else 'fail' (or 'warn' by severity)."""
    failing = F.when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")) \
        if severities else F.lit("fail")
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(failing)
    )


def rules_for(layer: str) -> list[Rule]:
    return [r for r in all_rules() if r.layer == layer]


def quality_report(layers: dict[str, DataFrame]) -> DataFrame:
    """Evaluate every rule on every given layer without stopping."""
    parts = [evaluate_layer(layers[name], rules_for(name)) for name in LAYER_ORDER if name in layers]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_status(out.withColumn("failures", F.col("failures").cast("bigint"))).select(
        "layer", "column_name", "rule", "failures", "status"
    )


# -- violating rows -------------------------------------------------------------------

STAGED_NOT_NULL = [r.column for r in all_rules() if r.layer == "staged" and r.rule == "not_null"]


def check_not_null(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per checked column and staged row where that column is NULL."""
    columns = columns or STAGED_NOT_NULL
    names = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return staged.select(F.explode(names).alias("column_name"), "transaction_id")


def check_unique(raw: DataFrame) -> DataFrame:
    """Trimmed transaction ids carried by more than one raw row, with counts."""
    return (
        raw.select(strip_spaces("transaction_id").alias("transaction_id"))
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(staged: DataFrame) -> DataFrame:
    """Staged rows whose currency or type lies outside the accepted set."""
    checks = [("currency", ACCEPTED_CURRENCIES), ("transaction_type", ACCEPTED_TYPES)]
    bad = F.filter(
        F.array(*[
            F.when(~F.col(c).isin(*values),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, values in checks
        ]),
        lambda x: x.isNotNull(),
    )
    return staged.select("transaction_id", F.explode(bad).alias("b")).select(
        "b.column_name", "transaction_id", "b.value"
    )


def check_range(raw: DataFrame) -> DataFrame:
    """Raw rows with a negative amount or a risk score outside [0, 1]."""
    bad = F.filter(
        F.array(
            F.when(F.col("amount") < 0, F.struct(
                F.lit("amount").alias("column_name"),
                F.col("amount").cast("decimal(15,3)").alias("value"))),
            F.when((F.col("risk_score") < 0) | (F.col("risk_score") > 1), F.struct(
                F.lit("risk_score").alias("column_name"),
                F.col("risk_score").cast("decimal(15,3)").alias("value"))),
        ),
        lambda x: x.isNotNull(),
    )
    return raw.select("source_id", F.explode(bad).alias("b")).select(
        "b.column_name", "source_id", "b.value"
    )


def check_amount_signs(daily: DataFrame) -> DataFrame:
    return daily.filter(amount_signs_violation()).select(
        *DAILY_KEY, "total_amount", "avg_amount", "min_amount", "max_amount"
    )


def check_fraud_rate_bound(daily: DataFrame) -> DataFrame:
    return daily.filter(fraud_rate_bound_violation()).select(*DAILY_KEY, "fraud_rate")


def check_daily_fraud_rate(daily: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    return daily.filter(_rate_mismatch("fraud_transactions", "total_transactions", tolerance)).select(
        *DAILY_KEY, "total_transactions", "fraud_transactions", "fraud_rate",
        expected_rate("fraud_transactions", "total_transactions").alias("expected_rate"),
    )


def check_user_fraud_rate(users: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    return users.filter(
        _rate_mismatch("fraud_transactions_count", "total_transactions", tolerance)
    ).select(
        "user_id", "total_transactions", "fraud_transactions_count", "fraud_rate",
        expected_rate("fraud_transactions_count", "total_transactions").alias("expected_rate"),
    )


ORACLES = {
    "check_unique": """
select trim(transaction_id, ' ') as transaction_id, count(*) as occurrences from txn_raw
where transaction_id is not null group by 1 having count(*) > 1
""",
    "check_range": """
select 'amount' as column_name, source_id, cast(amount as decimal(15,3)) as value
from txn_raw where amount < 0
union all
select 'risk_score', source_id, cast(risk_score as decimal(15,3)) from txn_raw
where risk_score < 0 or risk_score > 1
""",
}
