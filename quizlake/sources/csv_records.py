"""Records of CSV files, read in blocks by several tasks.

A quoted field may hold line breaks, so a block of a file can start in the middle of a
record. Quotes inside quotes are doubled; a block therefore starts inside quotes exactly
if the blocks before it hold an odd number of them. Every block parses the records that
lie in it whole. Of a record that reaches over blocks each gives its part, and the parts
are put together afterwards.

Records come as rows of source_file, table_name, line and fields: a map from the names in
the file's header to the values. Line 0 is the header itself, with null values. A value
that is empty and not quoted is null.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlake.session import cut_lineage

RECORDS = "source_file string, table_name string, line long, fields map<string,string>"
#: Types tried for a column, in this order, with the form that a value must have.
INFERRED_TYPES = {
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "timestamp": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$",
}


def file_lines(reader, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files with the block that each starts in: file, block, text.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Blocks are as large as
    ``spark.sql.files.maxPartitionBytes`` says; a block's lines stay together and in order.
    """
    return reader.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))


def blocks_inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The blocks that start inside a quoted field: a few at most, as Spark itself plans a task for each block."""
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    odd = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return {(r.file, r.block) for r in odd.withColumn("inside", F.sum("odd").over(before) % 2).where("inside = 1").collect()}


def split_records(lines: DataFrame) -> DataFrame:
    """Parsed records of ``lines``: file, block, line within the block (0 only for a file's first record) and values."""
    inside = blocks_inside_quotes(lines)

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("line", pa.int64()),
                            ("values", pa.list_(pa.string())), ("part", pa.string())])
        csv.field_size_limit(sys.maxsize)
        place, waiting, quoted, line = None, [], False, 0

        def parsed(texts: list[str]) -> Iterator[tuple]:
            """Rows of whole records."""
            nonlocal line
            for values in csv.reader([t + "\n" for t in texts], strict=True, quoting=csv.QUOTE_NOTNULL):
                if values:
                    yield (*place, line, values, None)
                    line += 1

        def rest() -> Iterator[tuple]:
            """The start of a record that the block leaves open, or a part from its middle."""
            if waiting:
                yield (*place, -1 if line < 0 else line, None, "\n".join(waiting))

        for batch in batches:
            files, blocks, texts = (batch.column(i).to_pylist() for i in range(3))
            counts = pc.count_substring(batch.column(2), '"').to_numpy(zero_copy_only=False)
            starts = [0, *[i for i in range(1, len(files)) if blocks[i] != blocks[i - 1] or files[i] != files[i - 1]], len(files)]
            rows = []
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if place != (files[start], blocks[start]):
                    rows += rest()
                    place, waiting = (files[start], blocks[start]), []
                    quoted = place in inside
                    line = -1 if quoted else 0 if place[1] == 0 else 1
                closed = np.flatnonzero((np.cumsum(counts[start:end]) + quoted) % 2 == 0)
                quoted = bool((counts[start:end].sum() + quoted) % 2)
                if not len(closed):
                    waiting += texts[start:end]
                    continue
                if line < 0:  # the end of a record from an earlier block
                    rows.append((*place, -2, None, "\n".join(waiting + texts[start:start + closed[0] + 1])))
                    line, start, waiting, closed = 1, start + closed[0] + 1, [], closed - closed[0] - 1
                    closed = closed[1:]
                whole = start + (closed[-1] + 1 if len(closed) else 0)
                if whole > start:
                    rows += parsed(waiting + texts[start:whole])
                    waiting = []
                waiting += texts[whole:end]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)
        rows = list(rest()) if place else []
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)

    found = cut_lineage(lines.mapInArrow(run, "file string, block long, line long, values array<string>, part string"))
    # A part with line 0 or more starts a record, -1 comes from its middle and -2 ends it.
    parts = found.where("part IS NOT NULL")
    order = Window.partitionBy("file").orderBy("block", "line")
    joined = (parts.withColumn("record", F.count(F.when(F.col("line") >= 0, 1)).over(order))
              .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "line", "part"))).alias("parts"))
              .select("file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["line"].alias("line"),
                      F.array_join(F.transform("parts", lambda p: p["part"]), "\n").alias("text")))

    def parse(batches: Iterator) -> Iterator:
        import pyarrow as pa

        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            values = [next(csv.reader(io.StringIO(t, newline=""), strict=True, quoting=csv.QUOTE_NOTNULL))
                      for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(values, pa.list_(pa.string()))],
                                             names=["file", "block", "line", "values"])

    return found.where("part IS NULL").drop("part").unionByName(
        joined.mapInArrow(parse, "file string, block long, line long, values array<string>"))


def file_records(lines: DataFrame, source_file: Column, table_name: Column) -> DataFrame:
    """Records of the CSV files that ``lines`` come from; the columns given are made from ``file``.

    A record with another number of fields than its header fails the load.
    """
    records = cut_lineage(split_records(lines))
    first = records.where("line = 0").select("file", F.transform("values", lambda v: F.ltrim(v, F.lit("\ufeff"))).alias("names"))
    fit = F.when(F.size("values") == F.size("names"), F.col("values")).otherwise(F.raise_error(F.concat(
        F.col("file"), F.lit(": a record has "), F.size("values"), F.lit(" fields, its header "), F.size("names"))))
    blank = F.transform("names", lambda n: F.lit(None).cast("string"))
    return records.join(first, "file").select(
        source_file.alias("source_file"), table_name.alias("table_name"), "line",
        F.map_from_arrays("names", F.when(F.col("line") == 0, blank).otherwise(fit)).alias("fields"))


def text_parser():
    """The function that parses batches of source_file, table_name and content, for workers.

    A content is decoded bit by bit from where it lies in its batch, so a large file needs no further copies.
    """
    def parse(batches: Iterator) -> Iterator:
        import pyarrow as pa

        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            contents = batch.column(2)
            for i, (path, table) in enumerate(zip(*[batch.column(c).to_pylist() for c in range(2)])):
                text = io.TextIOWrapper(io.BufferedReader(pa.BufferReader(contents[i].as_buffer()), 1 << 20), "utf-8-sig", newline="")
                records = csv.reader(text, strict=True)
                header, rows = next(records, []), []
                rows.append((path, table, 0, [(name, None) for name in header]))
                for line, record in enumerate((r for r in records if r), 1):
                    if len(record) != len(header):
                        raise ValueError(f"{path}: record {line} has {len(record)} fields, its header {len(header)}")
                    rows.append((path, table, line, [(n, v or None) for n, v in zip(header, record)]))
                    if len(rows) == 4096:
                        yield record_batch(rows)
                        rows = []
                yield record_batch(rows)

    def record_batch(rows):
        import pyarrow as pa
        schema = pa.schema([("source_file", pa.string()), ("table_name", pa.string()), ("line", pa.int64()),
                            ("fields", pa.map_(pa.string(), pa.string()))])
        return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    return parse


def text_records(files: DataFrame) -> DataFrame:
    """Records of CSV texts that are already rows: source_file, table_name and content.

    An empty field is null, quoted or not.
    """
    return files.select("source_file", "table_name", "content").mapInArrow(text_parser(), RECORDS)


def inferred_types(records: DataFrame) -> DataFrame:
    """The narrowest type that fits all values of each column: table_name, column_name, data_type.

    int, bigint, double and timestamp are tried in this order; a column without values, or with others, is
    a string. Each task settles which types fit its own records, and only those answers are combined.
    """
    return (records.select("table_name", F.explode("fields").alias("column_name", "value"))
            .withColumn("value", F.nullif("value", F.lit("")))
            .groupBy("table_name", "column_name").agg(
                F.count("value").alias("values"),
                *[F.bool_and(F.col("value").isNull() | (F.col("value").rlike(form) & F.expr(f"try_cast(value AS {kind}) IS NOT NULL")))
                  .alias(kind) for kind, form in INFERRED_TYPES.items()])
            .select("table_name", "column_name", F.when(F.col("values") == 0, "string").otherwise(F.coalesce(
                *[F.when(F.col(kind), kind) for kind in INFERRED_TYPES], F.lit("string"))).alias("data_type")))
