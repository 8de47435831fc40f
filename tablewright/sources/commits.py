"""Marks that a stored folder is complete, whatever the session's settings.

Spark's own success file is missing after dynamic partition overwrites, and a
setting turns it off altogether. This mark is written after the data; Spark
skips files whose names begin with an underscore.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARK = "_COMMITTED"


def _file(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{MARK}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete."""
    fs, path = _file(spark, folder)
    fs.create(path, True).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True once the folder has been marked."""
    fs, path = _file(spark, folder)
    return fs.exists(path)


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The complete folders whose path matches a glob pattern."""
    fs, path = _file(spark, pattern)
    return [str(found.getPath().getParent()) for found in fs.globStatus(path) or []]
