"""Landed feed pages: flatten, validate, project, label, and cut off at the cursor.

A feed is read newest first, page by page; each poll of a feed lands as page rows
holding up to 100 events. An incremental read keeps whole pages of a poll up to and
including the first page whose last valid event id is at or below the cursor.

The cut-off is decided on page-level rows (one per page, about 100 times fewer than
events): page summaries come from array functions over each page's list, the cursor
before each poll from a window over that request's polls. Only the kept pages are then
exploded into events, so the event-level data is never sorted or shuffled by the cut-off.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.events import ascii_lower, event_id, event_instant, event_type_name, org_alias, utc_date
from eventlake.sources.scratch import stored

PAGE_SIZE = 100  # events per feed page, as the live feed serves them

RAW_COLUMNS = ["feed_org", "poll_id", "page", "pos", "fetched_at", "id", "type", "repo_name", "actor_login", "created_at"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page. A page row landed twice is an identical copy, so the
    (poll_id, page) key identifies it and the events list is never compared.

    The few repeated keys are found from the key columns and written first, each with the
    place of the copy to keep. Their size is then known, so Spark can broadcast them and the
    events are read once and not shuffled. Rows without a place (from other sources than
    Parquet files) are read a second time for the repeated pages.
    """
    key = ["poll_id", "page"]
    try:
        placed = pages.withColumn("place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        repeated = stored(pages.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key), "repeated-pages")
        copies = pages.join(repeated, key, "left_semi").dropDuplicates(key)
        return pages.join(repeated, key, "left_anti").unionByName(copies)
    repeated = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("kept")).where("n > 1").drop("n")
    marked = placed.join(stored(repeated, "repeated-pages"), key, "left")
    return marked.where(F.col("kept").isNull() | (F.col("place") == F.col("kept"))).select(*pages.columns)


def flatten_pages(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per landed event with its raw fields as strings; a null list gives no rows."""
    exploded = pages.select(*carry, "feed_org", "poll_id", "page", "fetched_at", F.posexplode("events").alias("pos", "e"))
    return exploded.select(
        *carry,
        "feed_org",
        "poll_id",
        "page",
        "pos",
        "fetched_at",
        F.col("e.id").alias("id"),
        F.col("e.type").alias("type"),
        F.col("e.repo.name").alias("repo_name"),
        F.col("e.actor.login").alias("actor_login"),
        F.col("e.created_at").alias("created_at"),
    )


def scan_full(pages: DataFrame) -> DataFrame:
    """Every landed event of every feed, page copies once, in feed order columns."""
    return flatten_pages(distinct_pages(pages))


def failure_reason(raw_id: Column, raw_type: Column, raw_created_at: Column) -> Column:
    """First failing validation check: 'id', 'type' or 'created_at'; null when valid."""
    return (
        F.when(event_id(raw_id).isNull(), F.lit("id"))
        .when(raw_type.isNull(), F.lit("type"))
        .when(event_instant(raw_created_at).isNull(), F.lit("created_at"))
    )


def conform(events: DataFrame) -> DataFrame:
    """Typed id and time next to the raw fields, and whether the event may be stored."""
    return events.select(
        "*",
        event_id("id").alias("event_id"),
        event_instant("created_at").alias("createdAt"),
    ).withColumn("valid", F.col("event_id").isNotNull() & F.col("type").isNotNull() & F.col("createdAt").isNotNull())


def conform_report(conformed: DataFrame) -> DataFrame:
    """The typed view of each landed event and its validity flag."""
    return conformed.select(
        "poll_id",
        "page",
        "pos",
        F.col("event_id").alias("id"),
        "type",
        "createdAt",
        F.col("repo_name").alias("repository"),
        F.col("actor_login").alias("user"),
        "valid",
    )


def quarantine(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Landed events that fail validation, with the first failing check and raw values."""
    reason = failure_reason(F.col("id"), F.col("type"), F.col("created_at"))
    return (
        events.select(*carry, "poll_id", "page", "pos", "feed_org", reason.alias("reason"), "id", "type", "created_at")
        .where(F.col("reason").isNotNull())
        .select(
            *carry,
            "poll_id",
            "page",
            "pos",
            "feed_org",
            "reason",
            F.col("id").alias("raw_id"),
            F.col("type").alias("raw_type"),
            F.col("created_at").alias("raw_created_at"),
        )
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Conformed events that pass validation."""
    return conform(events).where("valid")


def project(valid: DataFrame, keep: tuple[str, ...] = ("poll_id", "page", "pos")) -> DataFrame:
    """Stored fields of valid conformed events, with the given context columns first."""
    return valid.select(
        *keep,
        F.col("event_id").alias("id"),
        F.col("repo_name").alias("repository"),
        event_type_name("type").alias("type"),
        F.col("createdAt"),
        utc_date("createdAt").alias("date"),
        F.col("actor_login").alias("user"),
    )


def requests_with_labels(requests: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Requests with the lower-cased feed key they match and the stored label they use."""
    return requests.select(
        "org_rank",
        F.col("feed_org").alias("request_name"),
        ascii_lower("feed_org").alias("feed_key"),
        org_alias("feed_org", aliases).alias("org"),
    )


def match_requests(df: DataFrame, labelled_requests: DataFrame) -> DataFrame:
    """Rows of requested feeds, matched ignoring ASCII case; a row matched by two
    requests appears under both. The request list is small; Spark broadcasts it when
    its measured size is under the broadcast threshold."""
    return df.withColumn("feed_key", ascii_lower("feed_org")).join(labelled_requests, "feed_key")


def tag(valid: DataFrame, requests: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Valid events of each requested feed with the request's rank and stored label."""
    return match_requests(valid, requests_with_labels(requests, aliases))


# --- page-level summaries ---------------------------------------------------------------


def valid_element(e: Column) -> Column:
    """Validity of one element of a page's events list."""
    return event_id(e["id"]).isNotNull() & e["type"].isNotNull() & event_instant(e["created_at"]).isNotNull()


def page_summary(pages: DataFrame, list_ids: bool = False) -> DataFrame:
    """One row per distinct page: event count, valid count, first, last and lowest valid
    id, and the page's invalid events (usually none) with their positions. With `list_ids`
    also `valid`, the positions and ids of its valid events.

    Computed with array functions on each landed row, then reduced to one row per
    (poll_id, page): only these small rows are shuffled, never the events lists.
    """
    indexed = F.transform("events", lambda e, i: F.struct(i.alias("pos"), e.alias("e")))
    valid_ids = F.transform(F.filter("events", valid_element), lambda e: event_id(e["id"]))
    invalid = F.transform(
        F.filter(indexed, lambda x: ~valid_element(x["e"])),
        lambda x: F.struct(
            x["pos"].alias("pos"),
            x["e"]["id"].alias("id"),
            x["e"]["type"].alias("type"),
            x["e"]["created_at"].alias("created_at"),
        ),
    )
    valid = F.transform(F.filter(indexed, lambda x: valid_element(x["e"])), lambda x: F.struct(x["pos"].alias("pos"), event_id(x["e"]["id"]).alias("id")))
    listed = [valid.alias("valid")] if list_ids else []
    rows = pages.select(
        "feed_org", "poll_id", "page", "fetched_at", F.coalesce(F.size("events"), F.lit(0)).alias("n_events"), valid_ids.alias("ids"), invalid.alias("invalid"), *listed
    ).select(
        "feed_org",
        "poll_id",
        "page",
        "fetched_at",
        F.col("n_events").cast("int").alias("n_events"),
        F.coalesce(F.size("ids"), F.lit(0)).cast("int").alias("n_valid"),
        F.try_element_at("ids", F.lit(1)).alias("first_id"),
        F.try_element_at("ids", F.lit(-1)).alias("last_id"),
        F.array_min("ids").alias("min_id"),
        F.coalesce("invalid", F.array().cast("array<struct<pos:int,id:string,type:string,created_at:string>>")).alias("invalid"),
        *(["valid"] if list_ids else []),
    )
    return rows.dropDuplicates(["poll_id", "page"])


def page_stats(pages: DataFrame) -> DataFrame:
    """Per page: events in the list, valid events, and the last valid id the cut-off tests."""
    return page_summary(pages).select("poll_id", "page", "feed_org", "n_events", "n_valid", "last_id")


# --- cut-off ----------------------------------------------------------------------------


def poll_cutoffs(
    pages: DataFrame,
    requests: DataFrame,
    start_cursors: DataFrame | None,
    aliases: Mapping[str, str] | None = None,
    summary: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Page- and poll-level cut-off of every requested feed.

    `start_cursors` holds (org_rank, cursor_id): the cursor each request starts with, or
    None when every request starts without one. Polls are taken in poll_id order; the
    cursor before a poll is the first valid id of the request's latest earlier poll that
    held a valid event, else the starting cursor.

    Returns (request_pages, polls): request_pages has one row per request and landed
    page with `kept`; polls has one row per request and landed poll with org_rank,
    request_name, org, poll_id, cursor_id, first_id, stop_page, pages.
    """
    labelled = requests_with_labels(requests, aliases)
    req_pages = match_requests(page_summary(pages) if summary is None else summary, labelled)
    polls = req_pages.groupBy("org_rank", "request_name", "org", "feed_key", "poll_id").agg(
        F.min_by(F.col("first_id"), F.when(F.col("n_valid") > 0, F.col("page"))).alias("first_id"),
        F.count(F.lit(1)).cast("int").alias("pages"),
    )
    if start_cursors is None:
        polls = polls.withColumn("start_id", F.lit(None).cast("bigint"))
    else:
        polls = polls.join(start_cursors.select("org_rank", F.col("cursor_id").alias("start_id")), "org_rank", "left")
    earlier = Window.partitionBy("org_rank").orderBy("poll_id").rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.withColumn(
        "cursor_id", F.coalesce(F.last("first_id", ignorenulls=True).over(earlier), F.col("start_id"))
    ).drop("start_id")
    stops = (
        req_pages.join(polls.select("org_rank", "poll_id", "cursor_id"), ["org_rank", "poll_id"])
        .where((F.col("n_valid") > 0) & (F.col("last_id") <= F.col("cursor_id")))
        .groupBy("org_rank", "poll_id")
        .agg(F.min("page").alias("stop_page"))
    )
    polls = polls.join(stops, ["org_rank", "poll_id"], "left")
    return flag_kept(req_pages, polls), polls


def flag_kept(request_pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Request pages with their poll's cursor and stop page, and whether they are kept."""
    cut = polls.select("org_rank", "poll_id", "cursor_id", "stop_page")
    return request_pages.join(cut, ["org_rank", "poll_id"]).withColumn(
        "kept", F.col("stop_page").isNull() | (F.col("page") <= F.col("stop_page"))
    )


def kept_pages(pages: DataFrame, polls: DataFrame, distinct: bool = True) -> DataFrame:
    """Page rows on or before their poll's stop page, once per matching request.

    Pages are joined to the poll-level stop pages and filtered before they are exploded.
    With `distinct` False, landed copies of a page are kept (for consumers that collapse
    identical rows anyway), which avoids shuffling and sorting the events lists.
    """
    stops = polls.select("org_rank", "request_name", "org", "feed_key", "poll_id", "stop_page")
    return (
        (distinct_pages(pages) if distinct else pages)
        .withColumn("feed_key", ascii_lower("feed_org"))
        .join(stops, ["feed_key", "poll_id"])
        .where(F.col("stop_page").isNull() | (F.col("page") <= F.col("stop_page")))
    )


def kept_events(pages: DataFrame, polls: DataFrame, distinct: bool = True) -> DataFrame:
    """Conformed events (valid or not) on kept pages, one row per request and occurrence
    (with `distinct` False, once per landed copy of the page)."""
    return conform(flatten_pages(kept_pages(pages, polls, distinct), carry=("org_rank", "request_name", "org")))


def kept_invalid(request_pages: DataFrame) -> DataFrame:
    """Invalid events on kept pages, from the page summaries, in quarantine layout."""
    pages = request_pages.where("kept").dropDuplicates(["poll_id", "page"])
    bad = pages.select("poll_id", "page", "feed_org", F.explode("invalid").alias("x")).select(
        "poll_id", "page", F.col("x.pos").alias("pos"), "feed_org", F.col("x.id").alias("id"), F.col("x.type").alias("type"), F.col("x.created_at").alias("created_at")
    )
    return quarantine(bad)


# --- reference SQL (DuckDB) -------------------------------------------------------------
# A statement of what the landed-event queries return, in DuckDB SQL over tables
# registered under their names. Tests compare the Spark jobs with it.

INSTANT_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
  THEN try_strptime(substr({c}, 1, 19) || replace(regexp_extract({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
       + to_milliseconds(CAST(rpad(substr(regexp_extract({c}, '\\.([0-9]{{1,9}})', 1), 1, 3), 3, '0') AS INTEGER)) END"""

LANDED_EVENTS_SQL = (
    """WITH pages AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, page) AS rn FROM feed_pages) WHERE rn = 1
), raw AS (
  SELECT feed_org, poll_id, page, fetched_at, generate_subscripts(events, 1) - 1 AS pos, unnest(events) AS e FROM pages
), landed AS (
  SELECT feed_org, poll_id, page, CAST(pos AS INTEGER) AS pos, fetched_at, e.id AS id, e.type AS type,
         e.repo.name AS repo_name, e.actor.login AS actor_login, e.created_at AS created_at
  FROM raw
), conformed AS (
  SELECT *, CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN CAST(id AS BIGINT) END AS event_id,
         """
    + INSTANT_SQL.format(c="created_at").replace("{{", "{").replace("}}", "}")
    + """ AS instant
  FROM landed
), valid AS (
  SELECT * FROM conformed WHERE event_id IS NOT NULL AND type IS NOT NULL AND instant IS NOT NULL
)
"""
)

TYPE_NAME_SQL = "upper(regexp_replace(CASE WHEN suffix({c}, 'Event') THEN left({c}, length({c}) - 5) ELSE {c} END, '([a-z])([A-Z])', '\\1_\\2', 'g'))"

FEED_SCAN_FULL_SQL = LANDED_EVENTS_SQL + """
SELECT feed_org, poll_id, page, pos, fetched_at, id, type, repo_name, actor_login, created_at FROM landed
"""

EVENT_QUARANTINE_SQL = LANDED_EVENTS_SQL + """
SELECT poll_id, page, pos, feed_org,
       CASE WHEN event_id IS NULL THEN 'id' WHEN type IS NULL THEN 'type' ELSE 'created_at' END AS reason,
       id AS raw_id, type AS raw_type, created_at AS raw_created_at
FROM conformed WHERE event_id IS NULL OR type IS NULL OR instant IS NULL
"""

EVENT_PROJECT_SQL = LANDED_EVENTS_SQL + """
SELECT poll_id, page, pos, event_id AS id, repo_name AS repository, """ + TYPE_NAME_SQL.format(c="type") + """ AS type,
       instant AS "createdAt", CAST(instant AS DATE) AS date, actor_login AS "user"
FROM valid
"""

ORG_TAG_SQL = LANDED_EVENTS_SQL + """
SELECT r.org_rank, v.poll_id, v.page, v.pos, v.event_id AS id,
       CASE WHEN r.feed_org = 'facebook' THEN 'meta' ELSE r.feed_org END AS org
FROM valid v JOIN feed_requests r ON lower(v.feed_org) = lower(r.feed_org)
"""

PAGE_STATS_SQL = LANDED_EVENTS_SQL + """
SELECT p.poll_id, p.page, p.feed_org, CAST(coalesce(len(p.events), 0) AS INTEGER) AS n_events,
       CAST(count(v.event_id) AS INTEGER) AS n_valid, arg_max(v.event_id, v.pos) AS last_id
FROM pages p LEFT JOIN valid v ON v.poll_id = p.poll_id AND v.page = p.page
GROUP BY p.poll_id, p.page, p.feed_org, p.events
"""

EVENT_TYPE_NAME_SQL = LANDED_EVENTS_SQL + """
SELECT DISTINCT type, """ + TYPE_NAME_SQL.format(c="type") + """ AS type_name FROM landed WHERE type IS NOT NULL
"""

EVENT_TIMESTAMP_SQL = LANDED_EVENTS_SQL + """
SELECT DISTINCT created_at, instant AS "createdAt" FROM conformed WHERE created_at IS NOT NULL
"""

EVENT_DATE_SQL = LANDED_EVENTS_SQL + """
SELECT DISTINCT created_at, CAST(instant AS DATE) AS date,
       CAST(timezone('America/Los_Angeles', instant) AS DATE) AS date_local
FROM conformed WHERE instant IS NOT NULL
"""

EVENTS_CONFORM_SQL = LANDED_EVENTS_SQL + """
SELECT poll_id, page, pos, event_id AS id, type, instant AS "createdAt", repo_name AS repository, actor_login AS "user",
       event_id IS NOT NULL AND type IS NOT NULL AND instant IS NOT NULL AS valid
FROM conformed
"""
