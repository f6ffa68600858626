"""Clustered table layout and the report of how rows sit in files.

Rows are range-partitioned on the clustering keys plus a unique tie-break
column and sorted inside each partition, so every written file covers a
slice of the key order and file statistics let readers skip files. The
tie-break splits a key holding a large share of rows (a load-test learner,
say) over several files instead of one oversized task; adjacent files may
then share that key at their boundary, which keeps them ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered(df: DataFrame, keys: Sequence[str], tie_break: Sequence[str] = (),
              partitions: int | None = None) -> DataFrame:
    """Range-partition by ``keys`` (+ ``tie_break``) and sort rows within partitions."""
    order = [F.col(c).asc_nulls_first() for c in [*keys, *tie_break]]
    parted = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return parted.sortWithinPartitions(*order)


def file_layout(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per data file: path, rows, and the min and max key pair (nulls first)."""
    key = F.struct(*[F.col(c) for c in keys])
    per_file = (table.select(F.col("_metadata.file_path").alias("file"), key.alias("_k"))
                .groupBy("file")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("_k").alias("_lo"),
                     F.max("_k").alias("_hi")))
    cols = [F.col(f"_lo.{c}").alias(f"min_{c}") for c in keys]
    cols += [F.col(f"_hi.{c}").alias(f"max_{c}") for c in keys]
    return per_file.select("file", "rows", *cols)
