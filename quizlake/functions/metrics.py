"""Exact percentage and outcome expressions shared by every accuracy report.

Percentages are computed with integer arithmetic so that Spark and any other
engine agree to the last digit: floating-point ``100.0 * avg`` can land a hair
below an exact half and round the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pct_half_up_1dp(correct: str, total: str) -> Column:
    """``100 * correct / total`` rounded half up to one decimal, as double.

    Computed as ``floor((2000 c + n) / (2 n)) / 10`` with integer division;
    null when ``n`` is 0 or null, or ``c`` is null.
    """
    c, n = _q(correct), _q(total)
    return F.expr(
        f"CASE WHEN {n} > 0 AND {c} IS NOT NULL "
        f"THEN CAST((2000 * {c} + {n}) div (2 * {n}) AS DOUBLE) / 10 END")


def pct_half_even_whole(correct: str, total: str) -> Column:
    """``100 * correct / total`` rounded to a whole number, exact halves to even.

    ``1 of 8`` gives 12 and ``3 of 8`` gives 38. Null when ``total`` is 0.
    """
    c, n = _q(correct), _q(total)
    q = f"((100 * {c}) div {n})"
    r = f"((100 * {c}) % {n})"
    return F.expr(
        f"CASE WHEN {n} > 0 AND {c} IS NOT NULL THEN CAST({q} + CASE "
        f"WHEN 2 * {r} > {n} THEN 1 WHEN 2 * {r} = {n} THEN {q} % 2 ELSE 0 END AS INT) END")


def outcome_bool(c: Column) -> Column:
    """Integer outcome to boolean: 0 is false, any other value true, null null."""
    return c != F.lit(0)


def outcome_int(c: Column) -> Column:
    """Boolean outcome to integer: 1, 0 or null."""
    return c.cast("int")


def count_true(c: Column) -> Column:
    """Aggregate: rows where a boolean outcome is true; null if all are null."""
    return F.sum(c.cast("int")).cast("bigint")


def count_true_or_zero(c: Column) -> Column:
    """Aggregate: rows where a boolean outcome is true; 0 if none."""
    return F.count(F.when(c, 1)).cast("bigint")


def count_answered(c: Column) -> Column:
    """Aggregate: rows whose outcome is not null."""
    return F.count(c).cast("bigint")
