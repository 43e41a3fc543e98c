"""Ingest runs: landed pages of requested feeds into the stored table, one job for all.

One run, for every request at once:
  resolve starting cursors -> page cut-off per poll -> explode kept pages -> validate
  (invalid events set aside) -> project and label -> one row per id -> create the table
  or upsert into it -> append the new cursors.

A run saves its starting cursors before its first write and appends the cursor log after
the table write. A run stopped in between is simply repeated: it starts from the saved
cursors, so the same batch is upserted again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import cursors as cur
from eventlake.operators import feed
from eventlake.operators.feed import LANDED_EVENTS_SQL, TYPE_NAME_SQL
from eventlake.operators.merge import dedup_batch
from eventlake.plans import table as tbl
from eventlake.schema import TABLE_COLUMNS
from eventlake.session import materialize
from eventlake.sources.tables import requests_frame

DEFAULT_ORG = "Microsoft"  # organization ingested when a run names none


@dataclass
class Batch:
    """Everything one run derives before writing. What reads the pages' events is derived
    when it is asked for."""

    starts: DataFrame  # starting cursor per request
    request_pages: DataFrame  # page-level cut-off per request
    polls: DataFrame  # poll-level cut-off per request
    pages: DataFrame  # landed pages

    @cached_property
    def rows(self) -> DataFrame:
        """Kept valid events, projected and labelled, each occurrence once."""
        return self._kept_rows(distinct=True)

    @cached_property
    def batch(self) -> DataFrame:
        """One row per id. Landed copies of a page give identical candidate rows, which this
        reduction collapses, so the copies need not be found first."""
        return dedup_batch(self._kept_rows(distinct=False))

    @cached_property
    def invalid(self) -> DataFrame:
        """Invalid events on kept pages."""
        return feed.kept_invalid(self.request_pages)

    def _kept_rows(self, distinct: bool) -> DataFrame:
        valid = feed.kept_events(self.pages, self.polls, distinct).where("valid")
        return feed.project(valid, keep=("org_rank", "poll_id", "page", "pos", "org")).select("org_rank", "poll_id", "page", "pos", *TABLE_COLUMNS)


def plan_batch(
    pages: DataFrame,
    requests: DataFrame,
    log: DataFrame,
    table: DataFrame | None,
    aliases: Mapping[str, str] | None = None,
    stable=None,
    saved_starts: DataFrame | None = None,
    list_ids: bool = False,
) -> Batch:
    """Derive the batch of one incremental run without writing anything.

    `table` None means no stored table: saved cursors are ignored and each request's
    first landed poll is read whole. `stable`, when given, materializes the page
    summaries and poll cut-offs (small: one row per page and per poll), so the landed
    pages are scanned once for the cut-off and once for the kept events. `saved_starts`
    (feed_org, cursor_id) are the cursors that stopped runs began with; they hold for
    their requests whatever those runs have written since. With `list_ids`, each request
    page lists its valid events (see `feed.page_summary`).
    """
    starts = cur.resolve(requests, log, table, aliases, fallback_only=True)
    if saved_starts is not None:
        saved = saved_starts.select("feed_org", F.col("cursor_id").alias("begun_at"), F.lit(True).alias("begun"))
        starts = starts.join(saved, "feed_org", "left").withColumn("cursor_id", F.when(F.col("begun"), F.col("begun_at")).otherwise(F.col("cursor_id"))).drop("begun", "begun_at")
    summary = feed.page_summary(pages, list_ids)
    if stable is not None:
        summary = stable(summary)
    req_pages, polls = feed.poll_cutoffs(pages, requests, starts.select("org_rank", "cursor_id"), aliases, summary=summary)
    if stable is not None:
        polls = stable(polls)
        # Re-derive the kept flags from the materialized polls rather than the cut-off plan.
        req_pages = feed.flag_kept(feed.match_requests(summary, feed.requests_with_labels(requests, aliases)), polls)
    return Batch(starts, req_pages, polls, pages)


def plan_full_batch(
    pages: DataFrame, requests: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Every valid landed event of the requested feeds, no cut-off, before dedup; events of
    a page landed twice come twice, which the reduction to one row per id collapses."""
    valid = feed.tag(feed.valid_events(feed.flatten_pages(pages)), requests, aliases)
    rows = feed.project(valid, keep=("org_rank", "poll_id", "page", "pos", "org"))
    return rows.select("org_rank", "poll_id", "page", "pos", *TABLE_COLUMNS)


def _stable(spark: SparkSession, df: DataFrame) -> DataFrame:
    # The batch feeds several actions (date list, staging write); a reliable checkpoint
    # in the shared checkpoint folder keeps lost executors from recomputing the scan.
    return materialize(df)


def ingest(
    spark: SparkSession,
    pages: DataFrame,
    requests: DataFrame,
    store: tbl.EventStore,
    aliases: Mapping[str, str] | None = None,
    require_new: bool = False,
) -> Batch:
    """Ingest all requests in one run. Fails without writing if the cursor log or the
    table cannot be read; with `require_new` fails if the table already exists."""
    tbl.recover(spark, store)
    exists = store.exists(spark)
    if require_new and exists:
        raise tbl.TableExistsError(store.table)
    log = store.read_cursor_log(spark)
    table = store.read(spark) if exists else None
    stopped = tbl.stopped_runs(spark, store)
    # Of several stopped runs for one feed, the earliest began with the lowest cursor or none.
    begun = reduce(DataFrame.unionAll, stopped.values()).groupBy("feed_org").agg(F.min_by("cursor_id", F.coalesce("cursor_id", F.lit(-1))).alias("cursor_id")) if stopped else None
    plan = plan_batch(pages, requests, log, table, aliases, lambda df: _stable(spark, df), begun)
    batch = _stable(spark, plan.batch)
    new_cursors = cur.new_log_rows(plan.polls)
    if stopped:  # they may have appended their cursors
        new_cursors = new_cursors.join(log, ["feed_org", "latest_id", "poll_id"], "left_anti")
    new_cursors = _stable(spark, new_cursors)
    run = tbl.begin_run(spark, store, plan.starts)
    if exists:
        tbl.upsert(spark, store, batch)
    else:
        tbl.create(spark, store, batch)
    tbl.set_aside(spark, store, plan.invalid)
    tbl.append_cursors(spark, store, new_cursors)
    tbl.finish_run(spark, run, stopped)
    plan.batch = batch
    return plan


def ingest_org(
    spark: SparkSession,
    pages: DataFrame,
    store: tbl.EventStore,
    name: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> Batch:
    """Ingest one organization, Microsoft when none is named."""
    return ingest(spark, pages, requests_frame(spark, [name or DEFAULT_ORG]), store, aliases)


def first_load(
    spark: SparkSession,
    pages: DataFrame,
    requests: DataFrame,
    store: tbl.EventStore,
    aliases: Mapping[str, str] | None = None,
) -> Batch:
    """First run: create the table and the cursor log; fails if the table exists."""
    return ingest(spark, pages, requests, store, aliases, require_new=True)


def archive_batch(archive: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Archive rows of organizations projected to the stored schema, one row per id."""
    from eventlake.functions.events import event_type_name, org_alias, utc_date
    from eventlake.sources.tables import distinct_archive

    rows = distinct_archive(archive.where(F.col("org_login").isNotNull()))
    created = F.timestamp_millis(F.unix_millis("created_at"))
    return rows.select(
        "id",
        F.col("repo_name").alias("repository"),
        event_type_name("type").alias("type"),
        created.alias("createdAt"),
        utc_date(created).alias("date"),
        F.col("actor_login").alias("user"),
        org_alias("org_login", aliases).alias("org"),
    )


def backfill(spark: SparkSession, archive: DataFrame, store: tbl.EventStore, aliases: Mapping[str, str] | None = None) -> list:
    """Upsert every organization's archived events into the table; no cursor is touched."""
    batch = _stable(spark, archive_batch(archive, aliases))
    return tbl.upsert(spark, store, batch)


# --- reference SQL (DuckDB) -------------------------------------------------------------
# What an incremental run computes, stated in DuckDB SQL over the input tables: requests,
# starting cursors, page- and poll-level cut-off, kept events, one row per id, and the
# table after the upsert. The pieces are joined into one statement per query below.

_REQUESTS_SQL = """
, req AS (
  SELECT org_rank, feed_org AS name, lower(feed_org) AS key,
         CASE WHEN feed_org = 'facebook' THEN 'meta' ELSE feed_org END AS org
  FROM feed_requests
)"""

_MICROSOFT_SQL = """
, req AS (SELECT CAST(1 AS BIGINT) AS org_rank, 'Microsoft' AS name, 'microsoft' AS key, 'Microsoft' AS org)"""

_SAVED_START_SQL = """
, saved AS (SELECT feed_org AS name, arg_max(latest_id, poll_id) AS saved_id FROM feed_cursors GROUP BY 1)
, highest AS (SELECT org, max(id) AS highest_id FROM org_events GROUP BY 1)
, start AS (
  SELECT r.org_rank, coalesce(s.saved_id, h.highest_id) AS start_id
  FROM req r LEFT JOIN saved s USING (name) LEFT JOIN highest h ON h.org = r.org
)"""

_NO_START_SQL = """
, start AS (SELECT org_rank, CAST(NULL AS BIGINT) AS start_id FROM req)"""

_CUTOFF_SQL = """
, page_ids AS (
  SELECT p.poll_id, p.page, p.feed_org, count(v.event_id) AS n_valid,
         arg_max(v.event_id, v.pos) AS last_id, arg_min(v.event_id, v.pos) AS first_id, min(v.event_id) AS min_id
  FROM pages p LEFT JOIN valid v ON v.poll_id = p.poll_id AND v.page = p.page
  GROUP BY p.poll_id, p.page, p.feed_org
), rp AS (
  SELECT r.org_rank, r.name, r.org, pi.* FROM page_ids pi JOIN req r ON lower(pi.feed_org) = r.key
), polls AS (
  SELECT org_rank, any_value(name) AS name, poll_id, count(*) AS pages,
         arg_min(first_id, page) FILTER (WHERE n_valid > 0) AS first_id
  FROM rp GROUP BY org_rank, poll_id
), pc AS (
  SELECT p.*, coalesce(last_value(p.first_id IGNORE NULLS) OVER (
           PARTITION BY p.org_rank ORDER BY p.poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s.start_id) AS cursor_id
  FROM polls p LEFT JOIN start s USING (org_rank)
), stops AS (
  SELECT rp.org_rank, rp.poll_id, min(rp.page) AS stop_page
  FROM rp JOIN pc USING (org_rank, poll_id)
  WHERE rp.n_valid > 0 AND rp.last_id <= pc.cursor_id GROUP BY 1, 2
), kept AS (
  SELECT r.org_rank, r.org, v.*
  FROM valid v JOIN req r ON lower(v.feed_org) = r.key
  LEFT JOIN stops s ON s.org_rank = r.org_rank AND s.poll_id = v.poll_id
  WHERE s.stop_page IS NULL OR v.page <= s.stop_page
)"""

_NO_CUTOFF_SQL = """
, kept AS (
  SELECT r.org_rank, r.org, v.* FROM valid v JOIN req r ON lower(v.feed_org) = r.key
)"""

_BATCH_SQL = (
    """
, rows AS (
  SELECT org_rank, poll_id, page, pos, event_id AS id, repo_name AS repository,
         """
    + TYPE_NAME_SQL.format(c="type")
    + """ AS type,
         instant AS "createdAt", CAST(instant AS DATE) AS date, actor_login AS "user", org
  FROM kept
), batch AS (
  SELECT id, arg_max_null(repository, k) AS repository, arg_max_null(type, k) AS type, arg_max_null("createdAt", k) AS "createdAt",
         arg_max_null(date, k) AS date, arg_max_null("user", k) AS "user", arg_max_null(org, k) AS org
  FROM (SELECT *, (poll_id, org_rank, -page, -pos) AS k FROM rows) GROUP BY id
)"""
)

_UPSERTED_SQL = """
SELECT * FROM org_events WHERE id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT id, repository, type, "createdAt", date, "user", org FROM batch
"""

INGEST_ORGS_SQL = LANDED_EVENTS_SQL + _REQUESTS_SQL + _SAVED_START_SQL + _CUTOFF_SQL + _BATCH_SQL + _UPSERTED_SQL
INGEST_ORG_SQL = LANDED_EVENTS_SQL + _MICROSOFT_SQL + _SAVED_START_SQL + _CUTOFF_SQL + _BATCH_SQL + _UPSERTED_SQL
FIRST_LOAD_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _NO_START_SQL + _CUTOFF_SQL + _BATCH_SQL
    + """SELECT id, repository, type, "createdAt", date, "user", org FROM batch"""
)
FEED_SCAN_INCREMENTAL_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _SAVED_START_SQL + _CUTOFF_SQL
    + "SELECT org_rank, poll_id, page, pos, event_id AS id FROM kept"
)
FETCH_TOTALS_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _SAVED_START_SQL + _CUTOFF_SQL
    + """
SELECT r.org_rank, r.name AS feed_org, count(k.event_id) AS n_events, count(DISTINCT k.poll_id) AS n_polls
FROM req r LEFT JOIN kept k USING (org_rank) GROUP BY r.org_rank, r.name"""
)
BATCH_DEDUP_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _SAVED_START_SQL + _CUTOFF_SQL + _BATCH_SQL
    + """
SELECT id, arg_max(org_rank, k) AS org_rank, arg_max(poll_id, k) AS poll_id, arg_max(page, k) AS page,
       arg_max(pos, k) AS pos, count(*) AS n_copies
FROM (SELECT *, (poll_id, org_rank, -page, -pos) AS k FROM rows) GROUP BY id"""
)
BATCH_PREVIEW_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _SAVED_START_SQL + _CUTOFF_SQL + _BATCH_SQL
    + """
SELECT org_rank, poll_id, page, pos, id, repository, type, "createdAt", date, "user", org
FROM rows ORDER BY org_rank, poll_id, page, pos LIMIT 20"""
)
CUTOFF_STATS_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _SAVED_START_SQL + _CUTOFF_SQL
    + """
SELECT pc.org_rank, pc.poll_id, pc.cursor_id, CAST(pc.pages AS INTEGER) AS pages, s.stop_page,
       CAST((SELECT count(*) FROM rp WHERE rp.org_rank = pc.org_rank AND rp.poll_id = pc.poll_id
             AND (s.stop_page IS NULL OR rp.page <= s.stop_page)) AS INTEGER) AS kept_pages,
       (SELECT count(*) FROM kept k WHERE k.org_rank = pc.org_rank AND k.poll_id = pc.poll_id) AS kept_events
FROM pc LEFT JOIN stops s USING (org_rank, poll_id)"""
)
FEED_GAPS_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _SAVED_START_SQL + _CUTOFF_SQL
    + """
SELECT pc.org_rank, pc.name AS feed_org, pc.poll_id, pc.cursor_id,
       (SELECT min(min_id) FROM rp WHERE rp.org_rank = pc.org_rank AND rp.poll_id = pc.poll_id) AS oldest_id,
       (SELECT sum(n_valid) FROM rp WHERE rp.org_rank = pc.org_rank AND rp.poll_id = pc.poll_id) AS events
FROM pc LEFT JOIN stops s USING (org_rank, poll_id)
WHERE pc.cursor_id IS NOT NULL AND s.stop_page IS NULL"""
)
CURSOR_ADVANCE_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _NO_START_SQL + _CUTOFF_SQL
    + "SELECT org_rank, name AS feed_org, poll_id, first_id AS latest_id FROM polls WHERE first_id IS NOT NULL"
)
CURSOR_WRITE_SQL = (
    LANDED_EVENTS_SQL + _REQUESTS_SQL + _NO_START_SQL + _CUTOFF_SQL
    + """
SELECT feed_org, latest_id, poll_id FROM feed_cursors
UNION ALL
SELECT DISTINCT name AS feed_org, first_id AS latest_id, poll_id FROM polls WHERE first_id IS NOT NULL"""
)
_FULL_BATCH_SQL = LANDED_EVENTS_SQL + _REQUESTS_SQL + _NO_CUTOFF_SQL + _BATCH_SQL
TABLE_UPSERT_SQL = _FULL_BATCH_SQL + _UPSERTED_SQL
MERGE_MATCHED_SQL = _FULL_BATCH_SQL + """
SELECT id, repository, type, "createdAt", date, "user", org FROM batch WHERE id IN (SELECT id FROM org_events)"""
MERGE_NOT_MATCHED_SQL = _FULL_BATCH_SQL + """
SELECT id, repository, type, "createdAt", date, "user", org FROM batch WHERE id NOT IN (SELECT id FROM org_events)"""
AFFECTED_DATES_SQL = _FULL_BATCH_SQL + """
, after AS (""" + _UPSERTED_SQL + """)
, dates AS (SELECT date FROM batch UNION SELECT date FROM org_events WHERE id IN (SELECT id FROM batch))
SELECT d.date,
       (SELECT count(*) FROM batch b WHERE b.date = d.date) AS n_batch,
       (SELECT count(*) FROM org_events o WHERE o.date = d.date AND o.id IN (SELECT id FROM batch)) AS n_replaced,
       (SELECT count(*) FROM after a WHERE a.date = d.date) AS n_after
FROM dates d"""
PARTITION_MOVES_SQL = _FULL_BATCH_SQL + """
SELECT DISTINCT o.id, o.date AS old_date, b.date AS new_date FROM org_events o JOIN batch b USING (id) WHERE o.date <> b.date"""
UPSERT_CHANGES_SQL = _FULL_BATCH_SQL + """
, cmp AS (
  SELECT b.id, o.id IS NOT NULL AS stored,
         bool_or(o.id IS NOT NULL AND b.repository IS DISTINCT FROM o.repository) AS repository,
         bool_or(o.id IS NOT NULL AND b.type IS DISTINCT FROM o.type) AS type,
         bool_or(o.id IS NOT NULL AND b."createdAt" IS DISTINCT FROM o."createdAt") AS "createdAt",
         bool_or(o.id IS NOT NULL AND b.date IS DISTINCT FROM o.date) AS date,
         bool_or(o.id IS NOT NULL AND b."user" IS DISTINCT FROM o."user") AS "user",
         bool_or(o.id IS NOT NULL AND b.org IS DISTINCT FROM o.org) AS org
  FROM batch b LEFT JOIN org_events o USING (id) GROUP BY b.id, o.id IS NOT NULL
), named AS (
  SELECT id, stored, list_sort(list_filter([
    CASE WHEN "createdAt" THEN 'createdAt' END, CASE WHEN date THEN 'date' END, CASE WHEN org THEN 'org' END,
    CASE WHEN repository THEN 'repository' END, CASE WHEN type THEN 'type' END, CASE WHEN "user" THEN 'user' END], lambda x: x IS NOT NULL)) AS changed
  FROM cmp
)
SELECT id, CASE WHEN NOT stored THEN 'insert' WHEN len(changed) = 0 THEN 'unchanged' ELSE 'update' END AS action,
       CASE WHEN NOT stored THEN [] ELSE changed END AS changed
FROM named"""
ARCHIVE_BACKFILL_SQL = """
WITH batch AS (
  SELECT DISTINCT id, repo_name AS repository, """ + TYPE_NAME_SQL.format(c="type") + """ AS type,
         date_trunc('millisecond', created_at) AS "createdAt", CAST(created_at AS DATE) AS date, actor_login AS "user",
         CASE WHEN org_login = 'facebook' THEN 'meta' ELSE org_login END AS org
  FROM event_archive WHERE org_login IS NOT NULL
)""" + _UPSERTED_SQL
