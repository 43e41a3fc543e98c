"""Cursors: the last saved id of each feed, the fallback to the table's highest id, and
the next cursor a poll leaves behind.

Cursors are keyed by the requested name exactly as spelled; stored rows are keyed by the
organization label. A saved cursor wins over the table's highest id even when lower.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.events import org_alias


def latest_cursors(log: DataFrame) -> DataFrame:
    """Per exact feed name, the log row with the highest poll_id (copies are identical)."""
    return log.groupBy("feed_org").agg(
        F.max_by("latest_id", "poll_id").alias("latest_id"),
        F.max("poll_id").alias("poll_id"),
    )


def latest_event_ids(table: DataFrame) -> DataFrame:
    """Highest stored id per organization label: ordered by id, not by event time."""
    return table.groupBy("org").agg(F.max("id").alias("latest_id"))


def resolve(
    requests: DataFrame,
    log: DataFrame,
    table: DataFrame | None,
    aliases: Mapping[str, str] | None = None,
    fallback_only: bool = False,
) -> DataFrame:
    """Starting cursor of each request: saved, else the label's highest stored id, else none.

    With `table` None (no stored table) saved cursors are ignored and every request
    starts without a cursor. The table is scanned for (org, id) only and only for the
    requested labels; with `fallback_only`, only for labels of requests without a saved
    cursor (highest_id is then null where a saved cursor exists).
    """
    req = requests.select("org_rank", "feed_org", org_alias("feed_org", aliases).alias("org"))
    if table is None:
        return req.select(
            "org_rank",
            "feed_org",
            "org",
            F.lit(None).cast("bigint").alias("saved_id"),
            F.lit(None).cast("bigint").alias("highest_id"),
            F.lit(None).cast("bigint").alias("cursor_id"),
            F.lit("none").alias("source"),
        )
    saved = latest_cursors(log.join(req.select("feed_org").distinct(), "feed_org", "left_semi")).select(
        "feed_org", F.col("latest_id").alias("saved_id")
    )
    # The request list is small, so the labels to look up are collected and pushed to
    # the scan as an IN filter; with none left the scan is skipped.
    wanted = req.join(saved, "feed_org", "left_anti") if fallback_only else req
    labels = sorted(r[0] for r in wanted.select("org").distinct().collect())
    highest = latest_event_ids(table.select("org", "id").where(F.col("org").isin(labels) if labels else F.lit(False))).select(
        "org", F.col("latest_id").alias("highest_id")
    )
    out = req.join(saved, "feed_org", "left").join(highest, "org", "left")
    return out.select(
        "org_rank",
        "feed_org",
        "org",
        "saved_id",
        "highest_id",
        F.coalesce("saved_id", "highest_id").alias("cursor_id"),
        F.when(F.col("saved_id").isNotNull(), "saved").when(F.col("highest_id").isNotNull(), "table").otherwise("none").alias("source"),
    )


def advance(polls: DataFrame) -> DataFrame:
    """Next cursor per request and poll: the poll's first valid event in feed order,
    which may be lower than an earlier cursor. Polls with no valid event give no row."""
    return polls.where(F.col("first_id").isNotNull()).select(
        "org_rank", F.col("request_name").alias("feed_org"), "poll_id", F.col("first_id").alias("latest_id")
    )


def new_log_rows(polls: DataFrame) -> DataFrame:
    """Cursor-log rows one run appends: one per requested name and poll with a valid event."""
    return advance(polls).select("feed_org", "latest_id", "poll_id").dropDuplicates(["feed_org", "poll_id"])


def regressions(log: DataFrame) -> DataFrame:
    """Saved cursors lower than the same name's preceding log row."""
    w = Window.partitionBy("feed_org").orderBy("poll_id")
    rows = log.dropDuplicates(["feed_org", "poll_id"]).select(
        "feed_org",
        "poll_id",
        "latest_id",
        F.lag("poll_id").over(w).alias("prev_poll_id"),
        F.lag("latest_id").over(w).alias("prev_latest_id"),
    )
    return rows.where(F.col("latest_id") < F.col("prev_latest_id"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

CURSOR_READ_SQL = """
SELECT feed_org, arg_max(latest_id, poll_id) AS latest_id, max(poll_id) AS poll_id FROM feed_cursors GROUP BY feed_org
"""

CURSOR_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT feed_org, poll_id, latest_id FROM feed_cursors),
l AS (SELECT *, lag(poll_id) OVER w AS prev_poll_id, lag(latest_id) OVER w AS prev_latest_id
      FROM d WINDOW w AS (PARTITION BY feed_org ORDER BY poll_id))
SELECT feed_org, poll_id, latest_id, prev_poll_id, prev_latest_id FROM l WHERE latest_id < prev_latest_id
"""

CURSOR_RESOLVE_SQL = """
WITH r AS (SELECT org_rank, feed_org, CASE WHEN feed_org = 'facebook' THEN 'meta' ELSE feed_org END AS org FROM feed_requests),
s AS (SELECT feed_org, arg_max(latest_id, poll_id) AS saved_id FROM feed_cursors GROUP BY 1),
h AS (SELECT org, max(id) AS highest_id FROM org_events GROUP BY 1)
SELECT r.org_rank, r.feed_org, r.org, s.saved_id, h.highest_id, coalesce(s.saved_id, h.highest_id) AS cursor_id,
       CASE WHEN s.saved_id IS NOT NULL THEN 'saved' WHEN h.highest_id IS NOT NULL THEN 'table' ELSE 'none' END AS source
FROM r LEFT JOIN s USING (feed_org) LEFT JOIN h ON h.org = r.org
"""

LATEST_EVENT_ID_SQL = "SELECT org, max(id) AS latest_id FROM org_events GROUP BY org"
