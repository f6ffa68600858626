"""Makes this package importable where tasks run."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import quizlake

_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Send the package's sources to all workers, once per application, as ``--py-files`` would."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(quizlake.__file__)))
        folder = tempfile.TemporaryDirectory()  # on the driver, which serves the archive until the application ends
        context.addPyFile(shutil.make_archive(f"{folder.name}/quizlake", "zip", root, "quizlake"))
        _shipped[context.applicationId] = folder
