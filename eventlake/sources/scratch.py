"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import fresh_folder
from eventlake.sources.storage import delete_own


def _remove(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:  # None once the session has been stopped
        delete_own(spark, path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own in shared storage; it goes when the program ends."""
    path = fresh_folder(spark, name)
    atexit.register(_remove, spark, path)
    return path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once as Parquet and read back.

    Later steps read files that every executor sees, so a lost executor costs no
    recomputation, and joins know the table's size.
    """
    spark = rows.sparkSession
    path = new_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
