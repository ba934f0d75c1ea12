"""Distribute this package to executors so Python tasks can import it without installing it there."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_PACKAGE = __name__.partition(".")[0]
_lock = threading.Lock()
_shipped_contexts: set[SparkContext] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application. Called before any Python stage is planned."""
    with _lock:
        if spark.sparkContext not in _shipped_contexts:
            # Spark serves files from this folder to every executor, including those that start later.
            zip_path = Path(SparkFiles.getRootDirectory(), f"{_PACKAGE}-tasks.zip")
            with zipfile.ZipFile(zip_path, "w") as archive:
                for name, source in _iter_module_sources(
                    resources.files(_PACKAGE), _PACKAGE
                ):
                    archive.writestr(zipfile.ZipInfo(name), source)
            spark.sparkContext.addPyFile(str(zip_path))
            _shipped_contexts.add(spark.sparkContext)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
