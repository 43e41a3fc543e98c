"""Running statistics over the landed page stream.

Each function returns a streaming DataFrame plus the output mode and key columns its
result is read back with (see sinks.read_result). None of them sets a watermark: late
events still count in the windows they fall in, and de-duplication state keeps every key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators import feed
from eventlake.operators.feed import LANDED_EVENTS_SQL

# Session gap: more than 30 minutes starts a new session. Instants carry milliseconds,
# so a window gap of 30 minutes plus 1 ms keeps a gap of exactly 30 minutes inside.
SESSION_GAP = "1800001 milliseconds"


@dataclass
class StreamSpec:
    frame: DataFrame
    mode: str  # "update" or "complete"
    keys: list[str]


def _valid(pages: DataFrame) -> DataFrame:
    return feed.valid_events(feed.flatten_pages(pages))


def hourly_counts(pages: DataFrame) -> StreamSpec:
    """Distinct ids per lower-cased feed and UTC hour of event time."""
    ev = _valid(pages).select(F.lower("feed_org").alias("feed"), F.col("event_id").alias("id"), "createdAt")
    counts = ev.dropDuplicates(["feed", "id"]).groupBy("feed", F.window("createdAt", "1 hour")).agg(F.count(F.lit(1)).alias("events"))
    return StreamSpec(counts.select("feed", F.col("window.start").alias("window_start"), "events"), "update", ["feed", "window_start"])


def sliding_counts(pages: DataFrame) -> StreamSpec:
    """Distinct ids per one-hour window sliding every 15 minutes, all feeds."""
    ev = _valid(pages).select(F.col("event_id").alias("id"), "createdAt")
    counts = ev.dropDuplicates(["id"]).groupBy(F.window("createdAt", "1 hour", "15 minutes")).agg(F.count(F.lit(1)).alias("events"))
    return StreamSpec(
        counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events"),
        "update",
        ["window_start"],
    )


def dedup_first_seen(pages: DataFrame) -> StreamSpec:
    """Each id once, from its first landed copy by fetch time, poll, page and position."""
    ev = _valid(pages)
    first = ev.groupBy(F.col("event_id").alias("id")).agg(
        F.min_by(
            F.struct("feed_org", "poll_id", "page", "pos", "fetched_at"),
            F.struct("fetched_at", "poll_id", "page", "pos"),
        ).alias("f")
    )
    return StreamSpec(first.select("id", "f.feed_org", "f.poll_id", "f.page", "f.pos", "f.fetched_at"), "update", ["id"])


def feed_page_stats(pages: DataFrame) -> StreamSpec:
    """Per lower-cased feed: distinct pages, valid occurrences on them, last fetch."""
    # Events are counted before copies are dropped, so the state holds no event lists.
    per_page = pages.select(
        "poll_id", "page", F.lower("feed_org").alias("feed"), "fetched_at", F.size(F.filter("events", feed.valid_element)).alias("n_valid")
    ).dropDuplicates(["poll_id", "page"])
    stats = per_page.groupBy("feed").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.col("n_valid"), F.lit(0))).cast("long").alias("events"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return StreamSpec(stats, "update", ["feed"])


def feed_distinct_ids(pages: DataFrame) -> StreamSpec:
    """Per lower-cased feed: distinct valid ids."""
    ev = _valid(pages).select(F.lower("feed_org").alias("feed"), F.col("event_id").alias("id"))
    counts = ev.dropDuplicates(["feed", "id"]).groupBy("feed").agg(F.count(F.lit(1)).alias("distinct_ids"))
    return StreamSpec(counts, "update", ["feed"])


def latest_cursor(pages: DataFrame) -> StreamSpec:
    """Per lower-cased feed: the latest poll with a valid event and that poll's first id."""
    ev = _valid(pages).select(F.lower("feed_org").alias("feed"), "poll_id", "page", "pos", F.col("event_id").alias("id"))
    best = ev.groupBy("feed").agg(
        F.max_by(F.struct("poll_id", "id"), F.struct(F.col("poll_id"), -F.col("page"), -F.col("pos"))).alias("c")
    )
    return StreamSpec(best.select("feed", F.col("c.poll_id").alias("poll_id"), F.col("c.id").alias("latest_id")), "update", ["feed"])


def actor_sessions(pages: DataFrame) -> StreamSpec:
    """Session windows per actor login over event time; each (login, id) counted once."""
    ev = _valid(pages).where(F.col("actor_login").isNotNull()).select("actor_login", F.col("event_id").alias("id"), "createdAt")
    sessions = ev.dropDuplicates(["actor_login", "id"]).groupBy("actor_login", F.session_window("createdAt", SESSION_GAP)).agg(
        F.count(F.lit(1)).alias("events"), F.max("createdAt").alias("session_end")
    )
    return StreamSpec(
        sessions.select("actor_login", F.col("session_window.start").alias("session_start"), "session_end", "events"),
        "complete",
        ["actor_login", "session_start"],
    )


def landing_times(archive: DataFrame, pages: DataFrame) -> StreamSpec:
    """Per event id, from both streams: its organization and creation as archived, and when a
    feed first landed it. Either side may come first, however late the other is."""
    archived = archive.where("org_login is not null").select("id", "org_login", "created_at")
    landed = _valid(pages).select(F.col("event_id").alias("id"), "fetched_at")
    both = archived.unionByName(landed, allowMissingColumns=True)
    times = both.groupBy("id").agg(F.max("org_login").alias("org_login"), F.min("created_at").alias("created_at"), F.min("fetched_at").alias("landed_at"))
    return StreamSpec(times, "update", ["id"])


def unlanded(times: DataFrame, newest_fetch, hours: int = 24) -> DataFrame:
    """Archived events that no feed landed within `hours`, of those due at the newest fetch."""
    late = times.where("created_at is not null").withColumn("deadline", F.col("created_at") + F.expr(f"INTERVAL {hours} HOURS"))
    late = late.where((F.col("deadline") < F.lit(newest_fetch)) & (F.col("landed_at").isNull() | (F.col("landed_at") > F.col("deadline"))))
    return late.select("id", "org_login", "created_at", "deadline")


def poll_times(pages: DataFrame) -> StreamSpec:
    """Per lower-cased feed and poll its first and last fetch."""
    polls = pages.groupBy(F.lower("feed_org").alias("feed"), "poll_id").agg(F.min("fetched_at").alias("at"), F.max("fetched_at").alias("last_fetch"))
    return StreamSpec(polls, "update", ["feed", "poll_id"])


def silences(polls: DataFrame, times: float = 1.5) -> DataFrame:
    """Polls after which their feed stayed silent for more than `times` its usual interval, the
    mean one up to then. A feed that is still silent at the newest fetch of all has no
    resumed_at. Computed from one row per poll, so it can be read at any time while the
    stream runs."""
    newest = polls.agg(F.max("last_fetch")).first()[0]
    order = Window.partitionBy("feed").orderBy("at", "poll_id")
    known = polls.withColumns({"before": F.row_number().over(order) - 1, "first": F.min("at").over(order), "next": F.lead("at").over(order)}).where("before > 0")
    micros = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier)
    usual = micros("at", "first") / F.col("before")
    silent = known.where(micros(F.coalesce("next", F.lit(newest)), "at") > times * usual)
    return silent.select("feed", F.col("poll_id").alias("last_poll"), F.col("at").alias("silent_since"), (usual / 1_000_000).alias("usual_seconds"), F.col("next").alias("resumed_at"))


# --- reference SQL (DuckDB) -------------------------------------------------------------
# The final result of each stream over all landed pages.

STREAM_HOURLY_COUNTS_SQL = LANDED_EVENTS_SQL + """
SELECT feed, window_start, count(*) AS events FROM (
  SELECT lower(feed_org) AS feed, event_id, time_bucket(INTERVAL 1 HOUR, min(instant)) AS window_start FROM valid GROUP BY 1, 2)
GROUP BY feed, window_start
"""

STREAM_ACTOR_SESSIONS_SQL = LANDED_EVENTS_SQL + """
, e AS (SELECT actor_login, event_id, min(instant) AS t FROM valid WHERE actor_login IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY actor_login ORDER BY t)),
s AS (SELECT *, sum(new) OVER (PARTITION BY actor_login ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor_login, min(t) AS session_start, max(t) AS session_end, count(*) AS events FROM s GROUP BY actor_login, sid
"""

STREAM_DEDUP_FIRST_SEEN_SQL = LANDED_EVENTS_SQL + """
SELECT event_id AS id, arg_min(feed_org, k) AS feed_org, arg_min(poll_id, k) AS poll_id, arg_min(page, k) AS page,
       arg_min(pos, k) AS pos, arg_min(fetched_at, k) AS fetched_at
FROM (SELECT *, (fetched_at, poll_id, page, pos) AS k FROM valid) GROUP BY event_id
"""

STREAM_FEED_STATS_SQL = LANDED_EVENTS_SQL + """
, p AS (SELECT lower(feed_org) AS feed, count(*) AS pages, max(fetched_at) AS last_fetch FROM pages GROUP BY 1),
e AS (SELECT lower(feed_org) AS feed, count(*) AS events, count(DISTINCT event_id) AS distinct_ids FROM valid GROUP BY 1)
SELECT p.feed, p.pages, coalesce(e.events, 0) AS events, coalesce(e.distinct_ids, 0) AS distinct_ids, p.last_fetch
FROM p LEFT JOIN e USING (feed)
"""

STREAM_LATEST_CURSOR_SQL = LANDED_EVENTS_SQL + """
SELECT lower(feed_org) AS feed, max(poll_id) AS poll_id, arg_max(event_id, (poll_id, -page, -pos)) AS latest_id
FROM valid GROUP BY 1
"""

STREAM_SLIDING_COUNTS_SQL = LANDED_EVENTS_SQL + """
, ids AS (SELECT event_id, min(date_trunc('millisecond', instant)) AS t FROM valid GROUP BY 1),
w AS (SELECT event_id, time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL 15 MINUTE * k AS window_start
      FROM ids, range(0, 4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events FROM w GROUP BY 1
"""

UNLANDED_EVENTS_SQL = LANDED_EVENTS_SQL + """
, a AS (SELECT DISTINCT id, org_login, created_at, created_at + INTERVAL 24 HOUR AS deadline FROM event_archive WHERE org_login IS NOT NULL)
SELECT * FROM a WHERE deadline < (SELECT max(fetched_at) FROM feed_pages)
  AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.event_id = a.id AND v.fetched_at <= a.deadline)
"""

FEED_SILENCE_SQL = """
WITH p AS (SELECT lower(feed_org) AS feed, poll_id, min(fetched_at) AS t FROM feed_pages GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER w - 1 AS n, first_value(t) OVER w AS t1, lead(t) OVER w AS next
      FROM p WINDOW w AS (PARTITION BY feed ORDER BY t, poll_id)),
u AS (SELECT *, (epoch_us(t) - epoch_us(t1)) / n AS usual FROM o WHERE n > 0)
SELECT feed, poll_id AS last_poll, t AS silent_since, usual / 1000000 AS usual_seconds, next AS resumed_at
FROM u WHERE epoch_us(coalesce(next, (SELECT max(fetched_at) FROM feed_pages))) - epoch_us(t) > 1.5 * usual
"""
