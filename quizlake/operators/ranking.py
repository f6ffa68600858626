"""Gapless 1-based positions over a total order.

Two forms:

* ``rank_small`` numbers an aggregated report keyed by a low-cardinality
  dimension (domain, region, source). Its input is already a handful of
  rows, so one task numbering them is cheaper than any distributed scheme.
* ``with_position`` numbers a result that grows with the data (per question,
  per learner). It sorts with a range-partitioned shuffle, materialises the
  sorted rows once, counts rows per partition (one number per partition),
  and adds each partition's offset through a broadcast of those counts. No
  step ever holds more than one partition of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Positions 1..n in ``order`` for a small aggregated report."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Positions 1..n in ``order`` for a result of any size.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is repeatable.
    """
    columns = df.columns
    tagged = cut_lineage(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    tagged = tagged.select(*columns,
                           F.shiftright("_row_id", _LOCAL_BITS).alias("_part"),
                           (F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
                           .alias("_local"))
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: bounded by the partition count, never by the data.
    offsets = per_part.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_rows")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .select(*columns, (F.col("_offset") + F.col("_local") + 1).cast("int").alias(name)))
