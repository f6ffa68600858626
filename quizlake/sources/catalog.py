"""A namespace of Parquet tables and SQL views in the session catalog.

One database per environment, with its files under one root folder on
shared storage. Tables are external Parquet tables whose data lives in a
versioned folder:

* ``replace`` writes a complete new version folder first and then points the
  table at it, so a reader sees either the old rows or the new ones, never a
  half-written table, and a table can be rebuilt from a query that reads it.
  Old version folders stay for readers still holding them.
* ``append`` adds files to the current version (for append-only tables such
  as live answers).
* ``load`` adds rows together with a record of where they came from, as a
  folder that counts from the moment it gets its final name. This takes a file
  system that renames folders in one step, as HDFS and local disks do.
* ``view`` registers SQL text, so a view is re-resolved on every read and
  sees rows appended to its tables since it was created.

Governance settings (policy rows, tags) are tables of their own in the same
namespace, so rebuilding a governed table keeps them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.session import new_work_dir
from quizlake.sources.files import fingerprint, list_folders, rename


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Types that hold every value of a narrower one.
WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


class Lakehouse:
    """Parquet tables and views of one database under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)} "
                  f"LOCATION {_sql_string(self.root + '/' + database + '.db')}")

    @classmethod
    def for_run(cls, spark: SparkSession, label: str = "quiz") -> "Lakehouse":
        """A fresh namespace under the shared work folder, for one run."""
        suffix = uuid.uuid4().hex[:10]
        return cls(spark, new_work_dir(spark, label), f"{label}_{suffix}")

    # ---------------------------------------------------------------- names
    def name(self, table: str) -> str:
        return f"{_ident(self.database)}.{_ident(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def tables(self) -> set[str]:
        """Names of the tables, views left out."""
        return {t.name for t in self.spark.catalog.listTables(_ident(self.database)) if t.tableType != "VIEW" and not t.isTemporary}

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name(table))
        return df.select(*columns) if columns is not None else df

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise ValueError(f"table {table} has no location")

    def _new_version(self, table: str) -> str:
        return f"{self.root}/tables/{table}/v-{uuid.uuid4().hex[:12]}"

    def _point(self, table: str, path: str) -> None:
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_sql_string(path)}")
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet OPTIONS (recursiveFileLookup 'true') "
                           f"LOCATION {_sql_string(path)}")

    # --------------------------------------------------------------- writes
    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Rebuild ``table`` from ``df`` through a staged version; returns the new table."""
        path = self._new_version(table)
        df.write.mode("errorifexists").parquet(path)
        self._point(table, path)
        return self.read(table)

    def ensure(self, table: str, schema: str) -> bool:
        """Create ``table`` empty with ``schema`` (DDL string) if absent. True if created."""
        if self.exists(table):
            return False
        path = self._new_version(table)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        self._point(table, path)
        return True

    def _conformed(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` with the table's columns, matched by name.

        A column that ``df`` lacks is null. A type may widen to the table's without loss (an ``int``
        into a ``bigint`` column); any other difference is an error.
        """
        target = self.read(table).schema
        given = dict(df.dtypes)
        for name, kind in ((f.name, f.dataType.simpleString()) for f in target.fields if f.name in given):
            if given[name] != kind and kind not in WIDER_TYPES.get(given[name], ()) and given[name] != "void":
                raise TypeError(f"{table}.{name} is {kind}, the rows to append have {given[name]}")
        return df.select(*[(F.col(f"`{f.name}`") if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in target.fields])

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to an existing table, columns matched by name.

        A type that doesn't fit fails the append and leaves the table as it was. Tables written by a
        streaming file sink list their files in the sink's log; append to those only through the stream.
        """
        self._conformed(df, table).write.mode("append").parquet(self.location(table))
        self.spark.catalog.refreshTable(self.name(table))

    def load(self, df: DataFrame, table: str, record: DataFrame) -> None:
        """Append ``df`` like :meth:`append`, and keep ``record`` beside the rows: both count, or neither.

        They are written to a hidden folder of the table, whose renaming is the commit. What a
        stopped load leaves behind stays hidden.
        """
        location, name = self.location(table), f"load-{time.time_ns():020d}"
        self._conformed(df, table).write.parquet(f"{location}/_{name}/rows")
        record.write.parquet(f"{location}/_{name}/_record")
        rename(self.spark, f"{location}/_{name}", f"{location}/{name}")
        self.spark.catalog.refreshTable(self.name(table))

    def last_load(self, table: str) -> tuple[DataFrame, DataFrame] | None:
        """Rows and record of the table's latest :meth:`load` since its last rebuild."""
        loads = list_folders(self.spark, f"{self.location(table)}/load-*")
        return (self.spark.read.parquet(f"{loads[-1]}/rows"), self.spark.read.parquet(f"{loads[-1]}/_record")) if loads else None

    def derive(self, table: str, build: Callable[[], DataFrame], inputs: Sequence[str]) -> bool:
        """Rebuild ``table`` if it is absent or files under ``inputs`` changed since it was built. True if rebuilt."""
        state = fingerprint(self.spark, inputs)
        if self.exists(table):
            row = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('built_from')").first()
            if row and row.value == state:
                return False
        self.replace(build(), table)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('built_from' = '{state}')")
        return True

    def add_columns(self, table: str, columns: Sequence[tuple[str, str]]) -> None:
        """Add new nullable columns (name, SQL type) to a table's schema."""
        if columns:
            cols = ", ".join(f"{_ident(c)} {t}" for c, t in columns)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")

    def attach(self, table: str, path: str, fmt: str = "parquet") -> DataFrame:
        """Register existing data at ``path`` as an external table (read in place).

        Nothing is copied; reads see files added at ``path`` later. Attached
        tables are for reading: the namespace never writes to them.
        """
        if not self.exists(table):
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING {fmt} LOCATION {_sql_string(path)}")
        return self.read(table)

    def view(self, name: str, sql: str) -> DataFrame:
        """Register (or replace) a view from SQL text over this namespace's tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS {sql}")
        return self.read(name)
