"""Whole new versions of a table that take the old one's place in one step.

A new version is written to a folder of its own below the table's. An empty file named
after that folder then publishes it. Readers take the newest published version, or the table's own folder
while there is none. So a run that stops at any point leaves the old table readable and
whole, and a query that is reading it goes on undisturbed. Old versions stay until
someone deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_FOLDER, _PUBLISHED = "_versions", ".published"


def _store(spark: SparkSession, path: str):
    """Hadoop's path and file system of the folder that holds a table's versions."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{_FOLDER}")
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all published versions of the table at ``path``, the current one last."""
    folder, store = _store(spark, path)
    if not store.exists(folder):
        return []
    names = [status.getPath().getName() for status in store.listStatus(folder)]
    return sorted(n.removesuffix(_PUBLISHED) for n in names if n.endswith(_PUBLISHED))


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's current files."""
    versions = published_versions(spark, path)
    return f"{path.rstrip('/')}/{_FOLDER}/{versions[-1]}" if versions else path.rstrip("/")


def publish_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Calls ``write`` with a new folder and makes that folder the table's current one; returns the version's name.

    One writer at a time may work on a table; if two publish at once, the later one fails.
    """
    number = 1 + max((int(v.split("-")[0]) for v in published_versions(spark, path)), default=0)
    name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    folder, store = _store(spark, path)
    write(f"{path.rstrip('/')}/{_FOLDER}/{name}")
    if any(v.startswith(f"{number:08d}-") for v in published_versions(spark, path)):
        raise RuntimeError(f"another run has published version {number} of {path}; run this one again")
    store.mkdirs(folder)
    store.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name + _PUBLISHED), False).close()
    return name
