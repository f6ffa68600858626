"""File listings and renames in any file system that Spark reads. Only metadata is touched."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own classes."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    found, fs = hadoop_path(spark, path)
    return bool(fs.getFileStatus(found).isDirectory())


def matching(spark: SparkSession, patterns: Sequence[str]) -> list:
    """The status of every file and folder that a pattern (globs allowed) matches."""
    found = []
    for pattern in patterns:
        path, fs = hadoop_path(spark, pattern)
        found += fs.globStatus(path) or []
    return found


def list_files(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Files matching ``patterns``, in order of their paths."""
    return sorted({status.getPath().toString() for status in matching(spark, patterns) if status.isFile()})


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern``, in order of their paths."""
    return sorted(status.getPath().toString() for status in matching(spark, [pattern]) if status.isDirectory())


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of names, sizes and times of the files at ``paths`` and directly under them; it changes when they do."""
    found = matching(spark, [*paths, *[f"{p}/*" for p in paths]])
    states = sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in found if s.isFile())
    return hashlib.sha256("\n".join(states).encode()).hexdigest()


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a folder; a failure leaves it where it was."""
    source, fs = hadoop_path(spark, old)
    if not fs.rename(source, hadoop_path(spark, new)[0]):
        raise OSError(f"cannot rename {old} to {new}")
