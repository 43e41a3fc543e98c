"""Declared schemas. Nothing is inferred: landed pages, the event table and the cursor
log are always read with these, so an empty folder still has the right columns."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("repo", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("actor", T.StructType([T.StructField("login", T.StringType())])),
        T.StructField("created_at", T.StringType()),
    ]
)

# One landed page of an organization's feed. The event payload is not declared, so the
# scan never reads it.
PAGE = T.StructType(
    [
        T.StructField("feed_org", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("events", T.ArrayType(EVENT)),
    ]
)

# The stored event table, partitioned by `date`.
TABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("repository", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("user", T.StringType()),
        T.StructField("org", T.StringType()),
    ]
)
TABLE_COLUMNS = [f.name for f in TABLE.fields]

# Append-only cursor log: the first event id each poll of a requested feed read.
CURSOR = T.StructType(
    [
        T.StructField("feed_org", T.StringType()),
        T.StructField("latest_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
    ]
)

REQUEST = T.StructType(
    [T.StructField("org_rank", T.LongType()), T.StructField("feed_org", T.StringType())]
)

ARCHIVE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("org_login", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("actor_login", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)
