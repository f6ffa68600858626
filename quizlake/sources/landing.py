"""The landing area: CSV drops, incremental loads and load reports.

A file's identity is its path. A raw table receives the rows of landed files
whose path is not yet recorded for it in the load history, so a rerun adds
nothing and a renamed copy of a loaded file loads again (cleaning removes its
repeated rows later).

Landed content is a DataFrame of parsed rows carrying ``source_file``. It
comes either from ``read_landing`` (CSV files on any Hadoop-compatible path)
or from a table that already holds parsed rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.sources.csv_records import RECORDS, file_lines, file_records
from quizlake.sources.files import list_files

# Landing sub-folder and file pattern of each raw table.
LANDING_LAYOUT = {
    "bronze_users": ("users", "users_*.csv"),
    "bronze_questions": ("questions", "questions_full_*.csv"),
    "bronze_attempts": ("attempts", "attempts_*.csv"),
    "bronze_access_control": ("access", "access_control*.csv"),
}


# ------------------------------------------------------------- incremental

def loaded_files(history: DataFrame, table_name: str) -> DataFrame:
    """Paths already loaded into ``table_name``."""
    return (history.where(F.col("table_name") == F.lit(table_name))
                   .select("source_file").distinct())


def new_file_rows(landed: DataFrame, history: DataFrame, table_name: str) -> DataFrame:
    """Landed rows of files not loaded before, repeats kept (anti-join on the path)."""
    return landed.join(loaded_files(history, table_name), "source_file", "left_anti") \
                 .select(*landed.columns)


def force_reload(landed: DataFrame, files: Iterable[str]) -> DataFrame:
    """Rows of the chosen files, whether or not they were loaded before."""
    return landed.where(F.col("source_file").isin(list(files)))


def record_loads(new_rows: DataFrame, table_name: str, loaded_at) -> DataFrame:
    """Load-history rows for the files in ``new_rows``."""
    return (new_rows.select("source_file").distinct()
            .select("source_file", F.lit(table_name).alias("table_name"),
                    F.lit(loaded_at).cast("timestamp").alias("loaded_at")))


def load_report(landed: Mapping[str, DataFrame], history: DataFrame) -> DataFrame:
    """Per raw table: files and rows a load would add, and the landed rows in total.

    Rows are counted per file first (a few rows per file reach the join with
    the history), then summed per table.
    """
    parts = []
    for table_name, rows in landed.items():
        per_file = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
        seen = loaded_files(history, table_name).withColumn("_seen", F.lit(True))
        part = (per_file.join(seen, "source_file", "left")
                .agg(F.count(F.when(F.col("_seen").isNull(), 1)).alias("files_added"),
                     F.coalesce(F.sum(F.when(F.col("_seen").isNull(), F.col("_rows"))),
                                F.lit(0)).alias("rows_added"),
                     F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_total"))
                .select(F.lit(table_name).alias("table_name"),
                        F.col("files_added").cast("bigint"), F.col("rows_added").cast("bigint"),
                        F.col("rows_total").cast("bigint")))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------- file schemas

def first_file_columns(landed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns present in a kind's first landed file (smallest path), in file order.

    Parsed rows do not carry the header, so a column counts as present in the
    file when at least one of its rows has a value for it.
    """
    first = landed.agg(F.min("source_file").alias("_first"))
    in_first = landed.join(first, F.col("source_file") == F.col("_first"), "left_semi")
    seen = in_first.agg(*[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', {i + 1}, `{c}`" for i, c in enumerate(columns))
    return (seen.select(F.expr(f"stack({len(columns)}, {stack}) AS (column_name, ordinal, present)"))
                .where(F.col("present") == 1).drop("present"))


# --------------------------------------------------------------- CSV files

def decode_path(path: Column) -> Column:
    """A file path as stored on disk: percent escapes decoded, ``+`` kept as is."""
    return F.url_decode(F.regexp_replace(path, "[+]", "%2B"))


def _without_file_scheme(path: str) -> str:
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def relocate(path: Column, physical_root: str | None, logical_root: str | None) -> Column:
    """A file path re-rooted from ``physical_root`` to ``logical_root``.

    Landed files are identified by their path under the landing root, so a
    landing folder can move between storage locations without reloading.
    """
    path = decode_path(path)
    if physical_root is None or logical_root is None:
        return path
    physical = _without_file_scheme(physical_root)
    local = F.regexp_replace(path, "^file:/+", "/")
    return F.concat(F.lit(logical_root.rstrip("/")), F.substring(local, len(physical) + 1, 1 << 30))


def typed_columns(records: DataFrame, columns: Sequence[str], types: Mapping[str, str]) -> DataFrame:
    """The records' ``columns`` and source_file; text that doesn't fit a column's type fails the job."""
    return records.where("line > 0").select(
        *[F.col("fields")[c].cast(types.get(c, "string")).alias(c) for c in columns], "source_file")


def read_landing(spark: SparkSession, paths: Sequence[str], types: Mapping[str, str],
                 physical_root: str | None = None, logical_root: str | None = None) -> DataFrame:
    """Parse landed CSV files whose headers may differ, matching columns by name.

    Values are cast to ``types`` strictly, so text that does not fit an existing type fails the
    load; columns unknown to ``types`` stay text. Missing columns are null. ``source_file`` is
    the file path, re-rooted from ``physical_root`` to ``logical_root`` when both are given.
    """
    files = list_files(spark, paths)
    if not files:
        raise FileNotFoundError(f"no landed files under {list(paths)}")
    records = file_records(file_lines(spark.read, files), relocate(F.col("file"), physical_root, logical_root), F.lit(""))
    named = {r[0] for r in records.where("line = 0").select(F.explode(F.map_keys("fields"))).distinct().collect()}
    return typed_columns(records, [*[c for c in types if c in named], *sorted(named - types.keys())], types)


def new_landed_files(spark: SparkSession, paths: Sequence[str], history: DataFrame, table_name: str,
                     physical_root: str | None = None,
                     logical_root: str | None = None) -> list[tuple[str, str]]:
    """(file, recorded path) of landed files not yet loaded into ``table_name``.

    Found before reading any data: the file listing is metadata, matched
    against the load history by the same path the load records, so a run
    reads only new files.
    """
    listed = list_files(spark, paths)
    if not listed:
        return []
    names = spark.createDataFrame([(f,) for f in listed], "_file string")
    named = names.select("_file", relocate(F.col("_file"), physical_root, logical_root)
                         .alias("source_file"))
    fresh = named.join(loaded_files(history, table_name), "source_file", "left_anti")
    return sorted((r._file, r.source_file) for r in fresh.collect())


def folder_records(spark: SparkSession, root: str, done: DataFrame | None = None) -> DataFrame:
    """Records of the CSV files under a landing root, of all raw tables.

    Files that ``done`` (source_file, table_name) lists are left out before anything is read.
    """
    listed = [(f, table) for table, (folder, pattern) in LANDING_LAYOUT.items()
              for f in list_files(spark, [f"{root}/{folder}/{pattern}"])]
    if not listed:
        raise FileNotFoundError(f"no landed files under {root}")
    files = spark.createDataFrame(listed, "file string, table_name string").withColumn("source_file", decode_path(F.col("file")))
    if done is not None:
        files = files.join(done, ["source_file", "table_name"], "left_anti")
    new = [r.file for r in files.select("file").collect()]
    if not new:
        return spark.createDataFrame([], RECORDS)
    parent = F.element_at(F.split("file", "/"), -2)
    table = F.coalesce(*[F.when(parent == folder, table) for table, (folder, _) in LANDING_LAYOUT.items()])
    return file_records(file_lines(spark.read, new), decode_path(F.col("file")), table)
