"""Small file-system helpers through Hadoop's FileSystem, so any cluster URI works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible file below it."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing one that exists."""
    fs, jpath = _fs_path(spark, path)
    fs.create(jpath, True).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging, scratch)."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(jpath))
