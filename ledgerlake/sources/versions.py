"""Versioned folders: a write becomes visible only once it is complete.

Every run writes a new version folder under a fixed root and marks it complete
last. Readers take the newest complete version, so a run that fails or is
stopped leaves the previous one in use. Old versions stay until the lake's own
retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def _fs_and_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version(root: str) -> str:
    """Path of a version folder that sorts after all earlier ones."""
    return f"{root.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, version: str) -> None:
    fs, marker = _fs_and_path(spark, f"{version}/{COMPLETE_MARKER}")
    fs.create(marker, False).close()


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all complete versions under ``root``, oldest first."""
    fs, folder = _fs_and_path(spark, root)
    if not fs.exists(folder):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
    versions = [f"{root.rstrip('/')}/{name}" for name in names]
    return [version for version in versions if fs.exists(_fs_and_path(spark, f"{version}/{COMPLETE_MARKER}")[1])]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version under ``root``, or None when there is none."""
    return next(reversed(complete_versions(spark, root)), None)
