"""A stored daily summary of the event table, brought up to date by changed dates only.

The summary lies beside the table, partitioned by date. Each of its rows carries a digest of
the names of the table files that its date was computed from. Every write of the table gives
a date new files, so the dates whose digest differs are those that changed since, whatever
run changed them and wherever a run stopped.
"""

from __future__ import annotations

import re
from datetime import date
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.ingest import INGEST_ORGS_SQL
from eventlake.plans.table import EventStore
from eventlake.sources import storage

SUMMARY = "org string, type string, events bigint, users bigint, repositories bigint, made_from bigint, date date"

DAILY_SUMMARY_SQL = f"""
SELECT org, date, type, count(DISTINCT id) AS events, count(DISTINCT "user") AS users,
       count(DISTINCT repository) AS repositories
FROM ({INGEST_ORGS_SQL}) GROUP BY org, date, type
"""


def _path(store: EventStore) -> str:
    return f"{store.root.rstrip('/')}/daily_summary"


def _stored(spark: SparkSession, store: EventStore) -> DataFrame:
    if not storage.exists(spark, _path(store)):
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(_path(store))


def summarize(table: DataFrame) -> DataFrame:
    """Distinct events, users and repositories per organization, stored date and type."""
    return table.groupBy("org", "date", "type").agg(
        F.countDistinct("id").alias("events"), F.countDistinct("user").alias("users"), F.countDistinct("repository").alias("repositories")
    )


def read_summary(spark: SparkSession, store: EventStore) -> DataFrame:
    return _stored(spark, store).where("events > 0").select("org", "date", "type", "events", "users", "repositories")


def changed_dates(spark: SparkSession, store: EventStore) -> dict:
    """Dates whose table files are not those that the summary was computed from, with the
    digest of their present files (None where none is left). Only file names are listed; the
    calendar bounds the dates."""
    current: dict = {}
    for file in store.read(spark).inputFiles():
        if dated := re.search(r"/date=(\d{4}-\d\d-\d\d)/([^/]+)$", file):
            day = date.fromisoformat(dated[1])
            current[day] = current.get(day, 0) ^ int.from_bytes(blake2b(dated[2].encode(), digest_size=8).digest(), "big", signed=True)
    before = dict(_stored(spark, store).select("date", "made_from").distinct().collect())
    return {day: current.get(day) for day in sorted(current.keys() | before.keys()) if current.get(day) != before.get(day)}


def rewrite(spark: SparkSession, store: EventStore, changed: dict) -> None:
    """Compute the summary of the given dates afresh. A date that has lost all its rows keeps
    one row without events, which `read_summary` leaves out."""
    digests = spark.createDataFrame(list(changed.items()), "date date, made_from bigint")
    table = store.read(spark).where(F.col("date").isin(list(changed)))
    rows = digests.join(summarize(table), "date", "left").fillna(0, ["events", "users", "repositories"])
    rows = rows.select("org", "type", "events", "users", "repositories", "made_from", "date").hint("rebalance", "date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(_path(store))


def refresh(spark: SparkSession, store: EventStore) -> list:
    """Recompute the summary of the dates that changed since the last refresh; returns them."""
    changed = changed_dates(spark, store)
    if changed:
        rewrite(spark, store, changed)
    return list(changed)
