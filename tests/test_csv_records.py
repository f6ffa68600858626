"""CSV files read in blocks, types inferred from text, and loads that stop halfway. All contents are made up."""

from __future__ import annotations

import csv
import io
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quizlake.plans import pipeline, stages
from quizlake.sources.catalog import Lakehouse
from quizlake.sources.csv_records import file_lines, file_records, inferred_types, text_parser, text_records


@pytest.fixture
def small_blocks(spark):
    """A session that splits files into blocks of a few hundred bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def made_up_file(rng: random.Random, rows: int, end: str) -> tuple[str, list[list]]:
    """A CSV text and its records: quoted line breaks, quotes and empty strings, and missing values."""
    pieces = ["a", ",", '"', "\n", "\r\n", "é", " ", "x" * 40, '""', "\n\n\n"]
    records = [["id", "text", "last"]]
    for i in range(rows):
        records.append([str(i), "".join(rng.choices(pieces, k=rng.randrange(12))), rng.choice([None, "z"])])
    if rows:
        records[rng.randrange(rows) + 1][1] = "long\n" * 300  # reaches over several blocks
    text = io.StringIO(newline="")
    csv.writer(text, quoting=csv.QUOTE_NOTNULL, lineterminator=end).writerows(records)
    return text.getvalue(), records


@pytest.mark.parametrize("size", [150, 1000, 1 << 20])
def test_blocks_give_the_records_of_whole_files(spark, tmp_path, small_blocks, size):
    rng, expected = random.Random(size), {}
    for n, end in ((0, "\n"), (1, "\n"), (150, "\n"), (150, "\r\n")):
        name = f"f {len(expected)}.csv"
        text, records = made_up_file(rng, n, end)
        (tmp_path / name).write_bytes((b"\xef\xbb\xbf" if n == 1 else b"") + text.removesuffix(end).encode())
        expected[name] = sorted(map(str, [[None] * 3, *records[1:]]))
    small_blocks(size)
    lines = file_lines(spark.read, str(tmp_path))
    tasks = lines.select("file", "block").distinct().count()
    found = file_records(lines, F.url_decode(F.element_at(F.split("file", "/"), -1)), F.lit("t")).collect()
    assert tasks > 4 or size == 1 << 20
    assert {n: sorted(str([r.fields[c] for c in ("id", "text", "last")]) for r in found if r.source_file == n)
            for n in expected} == expected


def test_a_record_that_does_not_fit_its_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,t\n1\n")
    with pytest.raises(Exception, match="a record has 1 fields, its header 2"):
        file_records(file_lines(spark.read, str(tmp_path)), F.col("file"), F.lit("t")).collect()


def test_narrowest_types(spark):
    text = ("i,big,d,time,day,word,none,mixed,padded,quoted\n"
            "1,3000000000,1.5,2026-01-02 03:04:05,2026-01-02,a,,1,5,\"1,5\"\n"
            "-2,7,3e4,2026-01-02T03:04,2026-02-03,12:30,,x, 5,\"7\"\n,,,,,,,,,\n")
    records = text_records(spark.createDataFrame([("f", "t", text)], "source_file string, table_name string, content string"))
    assert {r.column_name: r.data_type for r in inferred_types(records.repartition(3)).collect()} == {
        "i": "int", "big": "bigint", "d": "double", "time": "timestamp", "day": "timestamp", "word": "string", "none": "string",
        "mixed": "string", "padded": "string", "quoted": "string"}


def test_raw_tables_start_with_the_first_file(spark, tmp_path):
    files = [("/l/b.csv", "bronze_x", "later,n\n1,2\n"), ("/l/a.csv", "bronze_x", 'n,"a ""b""",t,e\n1,"x\ny",2026-01-01 00:00:00,\n'),
             ("/l/c.csv", "bronze_y", "only\n")]
    schema = "source_file string, table_name string, content string"
    spark.createDataFrame(files, schema).write.parquet(f"{tmp_path}/landing_files.parquet")
    assert sorted(tuple(r) for r in pipeline.bootstrap_table(spark, str(tmp_path)).collect()) == [
        ("bronze_x", 'a "b"', "string", 2, 0), ("bronze_x", "e", "string", 4, 0), ("bronze_x", "n", "int", 1, 0),
        ("bronze_x", "t", "timestamp", 3, 0), ("bronze_y", "only", "string", 1, 0)]


def test_a_load_that_stops_loads_nothing_twice(spark, monkeypatch):
    lh = Lakehouse.for_run(spark, "atomic")
    landed = spark.createDataFrame([(1, "/l/a.csv"), (2, "/l/a.csv")], "n bigint, source_file string")
    more = landed.unionByName(spark.createDataFrame([(3, "/l/b.csv")], landed.schema))
    stages.bronze_load(lh, {"bronze_t": landed})

    def stop(*_):
        raise KeyboardInterrupt

    for place in ("quizlake.sources.catalog.rename", "quizlake.sources.catalog.Lakehouse.append"):  # before and after the commit
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(place, stop)
            stages.bronze_load(lh, {"bronze_t": more})
    assert lh.read("bronze_t").count() == 3 and lh.read("load_history").count() == 1
    report = stages.bronze_load(lh, {"bronze_t": more}).first()
    assert (report.files_added, report.rows_added) == (0, 0)
    assert sorted(r.n for r in lh.read("bronze_t").collect()) == [1, 2, 3]
    assert sorted(r.source_file for r in lh.read("load_history").collect()) == ["/l/a.csv", "/l/b.csv"]


def test_a_large_text_is_parsed_without_copies_of_it():
    text = "\ufeffid,note\r\n" + '1,"café, ""open""\nlate"\r\n' * 400_000  # made up for the test
    batch = pa.record_batch([["f"], ["t"], [text]], ["source_file", "table_name", "content"])
    tracemalloc.start()
    try:
        lines = last = 0
        for records in text_parser()(iter([batch])):
            lines, last = lines + records.num_rows, records.slice(records.num_rows - 1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lines == 400_001 and last.to_pylist()[0]["fields"] == [("id", "1"), ("note", 'café, "open"\nlate')]
    assert peak < len(text)
