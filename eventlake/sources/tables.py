"""Readers with declared schemas.

Landed pages may be Parquet or JSON lines; both are read with the declared page schema.
The event table is read with its declared schema, so a folder without data files reads
as zero rows, and only a missing path counts as an absent table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from eventlake.schema import ARCHIVE, CURSOR, LABELS, PAGE, REQUEST, TABLE, TABLE_COLUMNS
from eventlake.sources import storage


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed feed pages with the declared page schema (never inferred)."""
    reader = spark.read.schema(PAGE)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(fmt).load(path)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, must_exist: bool = False) -> DataFrame:
    """The stored event table, columns in stored order.

    A missing path reads as an empty table unless `must_exist`; a folder without data
    files reads as zero rows; any other read error propagates.
    """
    if not storage.exists(spark, path):
        if must_exist:
            raise FileNotFoundError(path)
        return _empty(spark, TABLE)
    if not storage.has_data_files(spark, path):
        return _empty(spark, TABLE)
    return spark.read.schema(TABLE).parquet(path).select(*TABLE_COLUMNS)


def read_cursors(spark: SparkSession, path: str) -> DataFrame:
    """The append-only cursor log; a missing log is empty, other errors propagate."""
    if not storage.exists(spark, path):
        return _empty(spark, CURSOR)
    try:
        return spark.read.schema(CURSOR).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return _empty(spark, CURSOR)
        raise


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST).parquet(path)


def requests_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    """A request list from names in order; ranks start at 1."""
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], REQUEST)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE).parquet(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(path)


def distinct_archive(archive: DataFrame) -> DataFrame:
    """Archive rows with identical copies once.

    Rows that share an id are copies of one event, so deduplicating on the id alone is
    exact and shuffles only the row once, without comparing the long payload text.
    """
    return archive.drop("payload").dropDuplicates(["id"])

