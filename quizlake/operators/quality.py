"""Quality gate for live answers: named rules, drop on failure, failure counts.

A rule that evaluates to null fails. The gate is a plain filter, so it runs
unchanged on a batch DataFrame or on a streaming one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules applied to live answers before they reach the metrics.
LIVE_ANSWER_RULES: dict[str, str] = {
    "valid_is_correct": "is_correct IN (0, 1)",
    "valid_question_id": "question_id IS NOT NULL",
    "valid_answered_at": "answered_at IS NOT NULL",
}


def rule_passes(rule: str) -> Column:
    """True only when the rule holds; null counts as failing."""
    return F.coalesce(F.expr(rule), F.lit(False))


def passes_all(rules: Mapping[str, str]) -> Column:
    return reduce(lambda a, b: a & b, [rule_passes(r) for r in rules.values()])


def expect_or_drop(df: DataFrame, rules: Mapping[str, str] = LIVE_ANSWER_RULES) -> DataFrame:
    """Rows passing every rule, columns unchanged."""
    return df.where(passes_all(rules))


def rule_failure_metrics(rules: Mapping[str, str] = LIVE_ANSWER_RULES) -> list[Column]:
    """Aggregates counting failures per rule and the rows kept (for ``observe``)."""
    metrics = [F.count(F.when(~rule_passes(r), 1)).alias(name) for name, r in rules.items()]
    metrics.append(F.count(F.when(passes_all(rules), 1)).alias("kept"))
    return metrics


def quality_rule_counts(df: DataFrame, rules: Mapping[str, str] = LIVE_ANSWER_RULES) -> DataFrame:
    """One row per rule: rows failing it and rows kept overall, in one pass."""
    counts = df.agg(*rule_failure_metrics(rules))
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {stack}) AS (rule, failed)"),
                         F.col("kept").cast("bigint").alias("kept")) \
                 .select("rule", F.col("failed").cast("bigint").alias("failed"), "kept")
