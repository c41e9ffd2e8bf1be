"""Stored results that are replaced as a whole.

Every write goes to a folder of its own, which counts from the moment that its marker
exists.  Readers get the newest folder with a marker.  So a job that stops at any moment leaves
the earlier version in place, and one that reads while another writes is not disturbed.
Earlier versions stay until someone removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from clickwise.session import new_run_id

# Spark passes over files with a leading underscore.
MARKER = "_PUBLISHED"


def _folder(spark: SparkSession, path: str):
    """The file system of ``path`` and its path object."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    files, folder = _folder(spark, path)
    return files.exists(folder)


def _started(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions, complete or not, oldest first."""
    files, folder = _folder(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of ``path``, oldest first."""
    return [f"{path}/{name}" for name in _started(spark, path) if exists(spark, f"{path}/{name}/{MARKER}")]


def newest(spark: SparkSession, path: str) -> str | None:
    """The version of ``path`` that readers get, if there is one."""
    return next(reversed(versions(spark, path)), None)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Make what ``write`` puts into an empty folder the newest version of ``path``; returns the folder."""
    number = max((int(name.split("-")[0]) for name in _started(spark, path)), default=0) + 1
    version = f"{path}/{number:06d}-{new_run_id()}"
    write(version)
    files, marker = _folder(spark, f"{version}/{MARKER}")
    files.create(marker).close()
    return version
