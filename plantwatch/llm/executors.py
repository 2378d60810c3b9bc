"""Sends this package to executors on which it isn't installed."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Add the package to the session's Python files, once per Spark application."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    archive = os.path.join(tempfile.mkdtemp(), f"{os.path.basename(_PACKAGE)}.zip")
    with zipfile.ZipFile(archive, "w") as target:
        for folder, _, names in os.walk(_PACKAGE):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    target.write(path, os.path.relpath(path, os.path.dirname(_PACKAGE)))
    context.addPyFile(archive)
    _sent.add(context.applicationId)
