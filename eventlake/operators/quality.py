"""Data-quality reports over landed pages and the stored table.

They explain what the ingest sees: replayed page rows, events repeated within a poll
because pages shifted, events listed by two feeds, late arrivals, re-reads between
polls, renamed repositories, requests without landed pages, and stored rows that break
the table's own rules.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.events import ascii_lower, event_instant, org_alias, utc_date
from eventlake.operators import feed
from eventlake.operators.feed import LANDED_EVENTS_SQL
from eventlake.schema import TABLE_COLUMNS


def _valid(pages: DataFrame) -> DataFrame:
    return feed.valid_events(feed.scan_full(pages))


def page_replays(pages: DataFrame) -> DataFrame:
    """(poll_id, page) keys landed in more than one page row."""
    return (
        pages.groupBy("poll_id", "page")
        .agg(F.first("feed_org").alias("feed_org"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def pagination_drift(pages: DataFrame) -> DataFrame:
    """Ids read more than once within one poll, with the pages holding them."""
    return (
        _valid(pages)
        .groupBy("poll_id", F.col("event_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("page").alias("first_page"), F.max("page").alias("last_page"))
        .where(F.col("copies") > 1)
    )


def cross_feed_events(pages: DataFrame) -> DataFrame:
    """Ids listed by two or more feeds (feed names lower-cased)."""
    per_id = (
        _valid(pages)
        .select(F.col("event_id").alias("id"), F.lower("feed_org").alias("feed"))
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_feeds"), F.array_sort(F.collect_list("feed")).alias("feeds"))
    )
    return per_id.where(F.col("n_feeds") >= 2)


def late_events(pages: DataFrame) -> DataFrame:
    """Ids first seen by a poll although created before the previous poll of that feed."""
    polls = pages.groupBy(F.lower("feed_org").alias("feed"), "poll_id").agg(F.min("fetched_at").alias("fetched_at"))
    w = Window.partitionBy("feed").orderBy("poll_id")
    prev = polls.select("feed", "poll_id", F.lag("fetched_at").over(w).alias("prev_fetched_at"))
    first = (
        _valid(pages)
        .withColumn("exact", event_instant("created_at", digits=6))
        .groupBy(F.col("event_id").alias("id"))
        .agg(
            F.min_by(
                F.struct("poll_id", F.lower("feed_org").alias("feed"), "createdAt", "exact"),
                F.struct("poll_id", "page", "pos"),
            ).alias("f")
        )
        .select("id", "f.poll_id", "f.feed", F.col("f.createdAt").alias("created_at"), F.col("f.exact").alias("exact"))
    )
    # The instant is compared at full precision and reported truncated to milliseconds.
    return (
        first.join(prev, ["feed", "poll_id"])
        .where(F.col("exact") < F.col("prev_fetched_at"))
        .select("id", "feed", "poll_id", "created_at", "prev_fetched_at")
    )


def feed_health(pages: DataFrame) -> DataFrame:
    """Per feed: polls, pages, replays, empty pages, valid and invalid events, ids, fetch range."""
    raw = pages.groupBy(F.lower("feed_org").alias("feed")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    summary = feed.page_summary(pages).groupBy(F.lower("feed_org").alias("feed")).agg(
        F.countDistinct("poll_id").alias("polls"),
        F.count(F.lit(1)).alias("pages"),
        F.sum((F.col("n_events") == 0).cast("long")).alias("empty_pages"),
        F.sum("n_valid").cast("long").alias("events"),
        F.sum(F.col("n_events") - F.col("n_valid")).cast("long").alias("invalid"),
    )
    ids = _valid(pages).groupBy(F.lower("feed_org").alias("feed")).agg(F.countDistinct("event_id").alias("distinct_ids"))
    out = raw.join(summary, "feed").join(ids, "feed", "left")
    return out.select(
        "feed",
        "polls",
        "pages",
        (F.col("rows") - F.col("pages")).alias("replayed"),
        "empty_pages",
        "events",
        "invalid",
        F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
        "first_fetch",
        "last_fetch",
    )


def reread_ratio(pages: DataFrame) -> DataFrame:
    """Share of each feed's valid occurrences whose id an earlier poll of the feed held."""
    per_poll = (
        _valid(pages)
        .groupBy(F.lower("feed_org").alias("feed"), F.col("event_id").alias("id"), "poll_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = per_poll.groupBy("feed", "id").agg(F.sum("n").alias("total"), F.min_by("n", "poll_id").alias("first"))
    per_feed = per_id.groupBy("feed").agg(
        F.sum("total").alias("occurrences"), F.sum(F.col("total") - F.col("first")).alias("rereads")
    )
    feeds = pages.select(F.lower("feed_org").alias("feed")).distinct()
    out = feeds.join(per_feed, "feed", "left")
    occ = F.coalesce("occurrences", F.lit(0)).cast("long")
    return out.select(
        "feed",
        occ.alias("occurrences"),
        F.coalesce("rereads", F.lit(0)).cast("long").alias("rereads"),
        F.when(occ > 0, F.coalesce("rereads", F.lit(0)) / occ).alias("ratio"),
    )


def repo_renames(pages: DataFrame) -> DataFrame:
    """Ids whose landed copies carry two or more repository names."""
    per_id = _valid(pages).groupBy(F.col("event_id").alias("id")).agg(
        F.array_sort(F.collect_set("repo_name")).alias("names"),
        F.min_by("repo_name", F.struct("poll_id", "page", "pos")).alias("first_name"),
        F.max_by("repo_name", F.struct("poll_id", -F.col("page"), -F.col("pos"))).alias("last_name"),
    )
    return per_id.where(F.size("names") >= 2)


def request_coverage(
    requests: DataFrame, pages: DataFrame, log: DataFrame, table: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Per request: landed spellings, polls, whether a cursor is saved, stored rows."""
    req = requests.select("org_rank", "feed_org", ascii_lower("feed_org").alias("key"), org_alias("feed_org", aliases).alias("org"))
    landed = (
        pages.select(F.col("feed_org").alias("spelling"), "poll_id", ascii_lower("feed_org").alias("key"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("spelling")).alias("spellings"), F.countDistinct("poll_id").alias("polls"))
    )
    cursors = log.select("feed_org").distinct().withColumn("has_cursor", F.lit(True))
    stored = table.groupBy("org").agg(F.count(F.lit(1)).alias("stored_rows"))
    out = req.join(landed, "key", "left").join(cursors, "feed_org", "left").join(stored, "org", "left")
    return out.select(
        "org_rank",
        "feed_org",
        F.coalesce("spellings", F.array().cast("array<string>")).alias("spellings"),
        F.coalesce("polls", F.lit(0)).cast("long").alias("polls"),
        F.coalesce("has_cursor", F.lit(False)).alias("has_cursor"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
    )


def stored_duplicate_ids(table: DataFrame) -> DataFrame:
    """Ids stored more than once, how many distinct rows they have and under which labels."""
    # Repeated ids are found with a count per id (combined map-side); only their rows are
    # compared in full, so the whole table is never shuffled on all seven columns.
    counts = table.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    rows = table.select(*TABLE_COLUMNS).join(counts.select("id"), "id", "left_semi")
    per_id = rows.groupBy("id").agg(F.array_sort(F.collect_set("org")).alias("orgs"))
    distinct_rows = rows.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_distinct"))
    return counts.join(distinct_rows, "id").join(per_id, "id").select("id", "n_rows", "n_distinct", "orgs")


def date_partition_mismatch(table: DataFrame) -> DataFrame:
    """Stored rows whose date is not the UTC day of their event time."""
    return table.select("id", "org", "createdAt", "date", utc_date("createdAt").alias("utc_date")).where(
        F.col("date") != F.col("utc_date")
    )


def ingest_latency(pages: DataFrame, accuracy: int = 1_000_000) -> DataFrame:
    """Per feed: ids, and percentiles of the delay from an event's creation to the first
    fetch of a page holding it, in seconds (percentile sketch of the given accuracy)."""
    first = (
        _valid(pages)
        .withColumn("exact", event_instant("created_at", digits=6))
        .groupBy(F.lower("feed_org").alias("feed"), F.col("event_id").alias("id"))
        .agg(F.min("fetched_at").alias("first_fetch"), F.min_by("exact", "fetched_at").alias("created"))
    )
    delay = (F.unix_micros("first_fetch") - F.unix_micros("created")) / F.lit(1_000_000.0)
    stats = first.groupBy("feed").agg(
        F.count(F.lit(1)).alias("ids"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return stats.select("feed", "ids", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def quarantine_summary(pages: DataFrame) -> DataFrame:
    """Set-aside events per lower-cased feed, failing check and UTC fetch day: events,
    distinct pages holding them, and the fetch time range. Tracks landing quality."""
    bad = feed.quarantine(feed.scan_full(pages), carry=("fetched_at",))
    return bad.groupBy(F.lower("feed_org").alias("feed"), "reason", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("poll_id", "page").alias("pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def archive_gaps(archive: DataFrame, requests: DataFrame, table: DataFrame, pages: DataFrame) -> DataFrame:
    """Archived events of requested organizations that `table` lacks: id, org_login,
    created_at, and `landed`, whether the id is among the valid landed events of any feed."""
    wanted = requests.select(ascii_lower("feed_org").alias("key")).distinct()
    events = archive.select("id", "org_login", "created_at", ascii_lower("org_login").alias("key")).join(wanted, "key", "left_semi")
    missing = events.dropDuplicates(["id"]).join(table.select("id"), "id", "left_anti")
    landed = feed.valid_events(feed.flatten_pages(pages)).select(F.col("event_id").alias("id")).distinct().withColumn("seen", F.lit(True))
    return missing.join(landed, "id", "left").select("id", "org_login", "created_at", F.coalesce("seen", F.lit(False)).alias("landed"))


def latency_trend(pages: DataFrame) -> DataFrame:
    """Per lower-cased feed and UTC day, how long events took from creation to their first
    landing: ids first landed that day and the 50th, 90th and 99th percentile in seconds.

    Percentiles are actual delays, found by rank: counts by whole second tell in which second
    each one lies, counts by exact delay are only made within it. So no feed's day is sorted
    in one task."""
    events = feed.valid_events(feed.flatten_pages(pages)).groupBy(F.lower("feed_org").alias("feed"), "event_id")
    first = events.agg(F.min(F.struct("fetched_at", "poll_id", "page", "pos", "createdAt")).alias("f"))
    delay = (F.unix_micros("f.fetched_at") - F.unix_micros("f.createdAt")) / F.lit(1_000_000.0)
    rows = first.select("feed", utc_date("f.fetched_at").alias("day"), delay.alias("delay"))
    day = Window.partitionBy("feed", "day")
    until = F.sum("n").over(day.orderBy("second"))
    seconds = rows.groupBy("feed", "day", F.floor("delay").alias("second")).agg(F.count(F.lit(1)).alias("n")).withColumns({"ids": F.sum("n").over(day), "before": until - F.col("n")})
    percents = F.explode(F.array(*map(F.lit, (50, 90, 99)))).alias("percent")
    sought = seconds.select("*", percents).withColumn("rank", F.ceil(F.col("ids") * F.col("percent") / 100) - F.col("before")).where(F.col("rank").between(1, F.col("n")))
    # The second follows from the delay, so it isn't shuffled along with every id.
    within = F.expr("r.feed = s.feed AND r.day = s.day AND floor(r.delay) = s.second")
    exact = rows.alias("r").join(sought.alias("s"), within).groupBy("s.feed", "s.day", "ids", "percent", "rank", "delay").agg(F.count(F.lit(1)).alias("n"))
    reached = exact.withColumn("until", F.sum("n").over(Window.partitionBy("feed", "day", "percent").orderBy("delay"))).where(F.col("until") >= F.col("rank"))
    return reached.groupBy("feed", "day", "ids").agg(*[F.min(F.when(F.col("percent") == p, F.col("delay"))).alias(f"p{p}") for p in (50, 90, 99)])


FEED_LATENCY_TREND_SQL = (
    LANDED_EVENTS_SQL
    + """, first AS (
  SELECT lower(feed_org) AS feed, fetched_at,
         (epoch_us(fetched_at) - epoch_us(instant)) / 1000000.0 AS delay
  FROM valid QUALIFY row_number() OVER (PARTITION BY lower(feed_org), event_id ORDER BY fetched_at, poll_id, page, pos) = 1
), ranked AS (
  SELECT feed, CAST(fetched_at AS DATE) AS day, delay,
         row_number() OVER (PARTITION BY feed, CAST(fetched_at AS DATE) ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY feed, CAST(fetched_at AS DATE)) AS n
  FROM first
)
SELECT feed, day, count(*) AS ids, max(delay) FILTER (place = (n * 50 + 99) // 100) AS p50,
       max(delay) FILTER (place = (n * 90 + 99) // 100) AS p90, max(delay) FILTER (place = (n * 99 + 99) // 100) AS p99
FROM ranked GROUP BY feed, day
"""
)


def cursor_staleness(requests: DataFrame, pages: DataFrame, log: DataFrame) -> DataFrame:
    """Per request: the poll that wrote its saved cursor, landed polls after it, and the
    latest landed poll, to spot feeds whose landed pages have not been ingested."""
    saved = log.groupBy("feed_org").agg(F.max("poll_id").alias("cursor_poll"))
    polls = pages.select(ascii_lower("feed_org").alias("key"), "poll_id").distinct()
    req = requests.select("org_rank", "feed_org", ascii_lower("feed_org").alias("key")).join(saved, "feed_org", "left")
    joined = req.join(polls, "key", "left")
    return joined.groupBy("org_rank", "feed_org", "cursor_poll").agg(
        F.count("poll_id").alias("landed_polls"),
        F.count(F.when(F.col("cursor_poll").isNull() | (F.col("poll_id") > F.col("cursor_poll")), F.col("poll_id"))).alias("polls_after_cursor"),
        F.max("poll_id").alias("latest_poll"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------
# Statements of what the reports return, over tables registered under their names.

PAGE_REPLAYS_SQL = """
SELECT poll_id, page, any_value(feed_org) AS feed_org, count(*) AS copies
FROM feed_pages GROUP BY poll_id, page HAVING count(*) > 1
"""

PAGINATION_DRIFT_SQL = LANDED_EVENTS_SQL + """
SELECT poll_id, event_id AS id, count(*) AS copies, min(page) AS first_page, max(page) AS last_page
FROM valid GROUP BY poll_id, event_id HAVING count(*) > 1
"""

CROSS_FEED_EVENTS_SQL = LANDED_EVENTS_SQL + """
SELECT event_id AS id, count(DISTINCT lower(feed_org)) AS n_feeds, list_sort(list_distinct(list(lower(feed_org)))) AS feeds
FROM valid GROUP BY event_id HAVING count(DISTINCT lower(feed_org)) >= 2
"""

LATE_EVENTS_SQL = LANDED_EVENTS_SQL + """
, polls AS (
  SELECT lower(feed_org) AS feed, poll_id, min(fetched_at) AS fetched_at FROM pages GROUP BY 1, 2
), prev AS (
  SELECT feed, poll_id, lag(fetched_at) OVER (PARTITION BY feed ORDER BY poll_id) AS prev_fetched_at FROM polls
), first_seen AS (
  SELECT event_id AS id, arg_min(lower(feed_org), (poll_id, page, pos)) AS feed, min(poll_id) AS poll_id,
         arg_min(instant, (poll_id, page, pos)) AS created_at
  FROM valid GROUP BY event_id
)
SELECT f.id, f.feed, f.poll_id, f.created_at, p.prev_fetched_at
FROM first_seen f JOIN prev p USING (feed, poll_id) WHERE f.created_at < p.prev_fetched_at
"""

FEED_HEALTH_SQL = LANDED_EVENTS_SQL + """
, raw_rows AS (
  SELECT lower(feed_org) AS feed, count(*) AS n_rows, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM feed_pages GROUP BY 1
), page_rows AS (
  SELECT lower(feed_org) AS feed, count(DISTINCT poll_id) AS polls, count(*) AS pages,
         count(*) FILTER (WHERE events IS NULL OR len(events) = 0) AS empty_pages
  FROM pages GROUP BY 1
), ev AS (
  SELECT lower(feed_org) AS feed,
         count(*) FILTER (WHERE event_id IS NOT NULL AND type IS NOT NULL AND instant IS NOT NULL) AS events,
         count(*) FILTER (WHERE NOT (event_id IS NOT NULL AND type IS NOT NULL AND instant IS NOT NULL)) AS invalid,
         count(DISTINCT event_id) FILTER (WHERE event_id IS NOT NULL AND type IS NOT NULL AND instant IS NOT NULL) AS distinct_ids
  FROM conformed GROUP BY 1
)
SELECT r.feed, p.polls, p.pages, r.n_rows - p.pages AS replayed, p.empty_pages,
       coalesce(e.events, 0) AS events, coalesce(e.invalid, 0) AS invalid, coalesce(e.distinct_ids, 0) AS distinct_ids,
       r.first_fetch, r.last_fetch
FROM raw_rows r JOIN page_rows p USING (feed) LEFT JOIN ev e USING (feed)
"""

REREAD_RATIO_SQL = LANDED_EVENTS_SQL + """
, occ AS (
  SELECT lower(feed_org) AS feed, event_id, poll_id,
         min(poll_id) OVER (PARTITION BY lower(feed_org), event_id) AS first_poll
  FROM valid
), per_feed AS (
  SELECT feed, count(*) AS occurrences, count(*) FILTER (WHERE poll_id > first_poll) AS rereads FROM occ GROUP BY feed
), feeds AS (SELECT DISTINCT lower(feed_org) AS feed FROM feed_pages)
SELECT f.feed, coalesce(p.occurrences, 0) AS occurrences, coalesce(p.rereads, 0) AS rereads,
       CASE WHEN coalesce(p.occurrences, 0) > 0 THEN p.rereads / p.occurrences END AS ratio
FROM feeds f LEFT JOIN per_feed p USING (feed)
"""

REPO_RENAMES_SQL = LANDED_EVENTS_SQL + """
SELECT event_id AS id, list_sort(list_distinct(list(repo_name))) AS names,
       arg_min_null(repo_name, (poll_id, page, pos)) AS first_name,
       arg_max_null(repo_name, (poll_id, -page, -pos)) AS last_name
FROM valid GROUP BY event_id HAVING count(DISTINCT repo_name) >= 2
"""

REQUEST_COVERAGE_SQL = """
SELECT r.org_rank, r.feed_org,
       coalesce((SELECT list_sort(list_distinct(list(p.feed_org))) FROM feed_pages p WHERE lower(p.feed_org) = lower(r.feed_org)), []) AS spellings,
       (SELECT count(DISTINCT p.poll_id) FROM feed_pages p WHERE lower(p.feed_org) = lower(r.feed_org)) AS polls,
       EXISTS (SELECT 1 FROM feed_cursors c WHERE c.feed_org = r.feed_org) AS has_cursor,
       (SELECT count(*) FROM org_events e WHERE e.org = CASE WHEN r.feed_org = 'facebook' THEN 'meta' ELSE r.feed_org END) AS stored_rows
FROM feed_requests r
"""

STORED_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM org_events d WHERE d.id = o.id)) AS n_distinct,
       list_sort(list_distinct(list(org))) AS orgs
FROM org_events o GROUP BY id HAVING count(*) >= 2
"""

DATE_PARTITION_MISMATCH_SQL = """
SELECT id, org, "createdAt", date, CAST("createdAt" AS DATE) AS utc_date
FROM org_events WHERE date <> CAST("createdAt" AS DATE)
"""

INGEST_LATENCY_SQL = LANDED_EVENTS_SQL + """
, first AS (
  SELECT lower(feed_org) AS feed, event_id, min(fetched_at) AS first_fetch, arg_min(instant, fetched_at) AS created
  FROM valid GROUP BY 1, 2
), d AS (
  SELECT feed, (epoch_us(first_fetch) - epoch_us(created)) / 1e6 AS delay,
         row_number() OVER (PARTITION BY feed ORDER BY (epoch_us(first_fetch) - epoch_us(created))) AS rk,
         count(*) OVER (PARTITION BY feed) AS n
  FROM first
)
SELECT feed, any_value(n) AS ids,
       max(delay) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       max(delay) FILTER (WHERE rk = ceil(0.9 * n)) AS p90,
       max(delay) FILTER (WHERE rk = ceil(0.99 * n)) AS p99
FROM d GROUP BY feed
"""

QUARANTINE_SUMMARY_SQL = LANDED_EVENTS_SQL + """
, bad AS (
  SELECT lower(feed_org) AS feed, poll_id, page, fetched_at,
         CASE WHEN event_id IS NULL THEN 'id' WHEN type IS NULL THEN 'type' ELSE 'created_at' END AS reason
  FROM conformed WHERE event_id IS NULL OR type IS NULL OR instant IS NULL
)
SELECT feed, reason, CAST(fetched_at AS DATE) AS day, count(*) AS events, count(DISTINCT (poll_id, page)) AS pages,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM bad GROUP BY feed, reason, CAST(fetched_at AS DATE)
"""

CURSOR_STALENESS_SQL = """
WITH saved AS (SELECT feed_org, max(poll_id) AS cursor_poll FROM feed_cursors GROUP BY 1),
polls AS (SELECT DISTINCT lower(feed_org) AS key, poll_id FROM feed_pages)
SELECT r.org_rank, r.feed_org, s.cursor_poll, count(p.poll_id) AS landed_polls,
       count(p.poll_id) FILTER (WHERE s.cursor_poll IS NULL OR p.poll_id > s.cursor_poll) AS polls_after_cursor,
       max(p.poll_id) AS latest_poll
FROM feed_requests r LEFT JOIN saved s USING (feed_org) LEFT JOIN polls p ON p.key = lower(r.feed_org)
GROUP BY r.org_rank, r.feed_org, s.cursor_poll
"""
