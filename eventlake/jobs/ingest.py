"""Jobs of the ingest path: landed pages, cut-off, cursors, batch and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.events import event_format_line, event_instant, event_type_name, local_date, org_alias, utc_date
from eventlake.jobs.inputs import Inputs
from eventlake.operators import cursors as cur
from eventlake.operators import feed, merge, quality
from eventlake.plans import ingest as ing
from eventlake.plans import repair, summary
from eventlake.plans import table as tbl
from eventlake.schema import TABLE_COLUMNS
from eventlake.session import fresh_folder, materialize
from eventlake.sources.tables import read_cursors

LOCAL_ZONE = "America/Los_Angeles"  # second zone shown next to the UTC day
PREVIEW_ROWS = 20  # rows shown before a merge, as DataFrame.show() does by default
FILTER_ORG = "facebook"  # organization whose stored rows org_filter returns
DATE_RANGE = ("2024-03-10", "2024-03-16")  # inclusive range read by date_range_scan


# --- landed pages -----------------------------------------------------------------------


def feed_scan_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed event of every feed, one row per event, raw fields as landed."""
    return feed.scan_full(Inputs(spark, data_dir).pages())


def events_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events with typed id and time, and whether they meet the stored schema."""
    return feed.conform_report(feed.conform(feed.scan_full(Inputs(spark, data_dir).pages())))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid landed events with their first failing check, written to a quarantine
    folder and read back."""
    inputs = Inputs(spark, data_dir)
    store = tbl.EventStore(fresh_folder(spark, "quarantine"))
    tbl.set_aside(spark, store, feed.quarantine(feed.scan_full(inputs.pages())))
    return spark.read.parquet(store.quarantine)


def event_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed events projected to the stored fields, keyed by poll, page, position."""
    return feed.project(feed.valid_events(feed.scan_full(Inputs(spark, data_dir).pages())))


def org_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of requested feeds with the request's stored organization label."""
    inputs = Inputs(spark, data_dir)
    tagged = feed.tag(feed.valid_events(feed.scan_full(inputs.pages())), inputs.requests())
    return tagged.select("org_rank", "poll_id", "page", "pos", F.col("event_id").alias("id"), "org")


def org_alias_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested names and the labels they are stored under."""
    requests = Inputs(spark, data_dir).requests().select("feed_org").distinct()
    return requests.select("feed_org", org_alias("feed_org").alias("org"))


def _landed_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return feed.scan_full(Inputs(spark, data_dir).pages()).select(field).where(F.col(field).isNotNull()).distinct()


def event_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed type name and its stored constant name."""
    return _landed_field(spark, data_dir, "type").select("type", event_type_name("type").alias("type_name"))


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed creation-time text and its instant, truncated to milliseconds."""
    return _landed_field(spark, data_dir, "created_at").select("created_at", event_instant("created_at").alias("createdAt"))


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parseable creation-time text with its UTC day and Los Angeles day."""
    times = _landed_field(spark, data_dir, "created_at").select("created_at", event_instant("created_at").alias("ts"))
    return times.where(F.col("ts").isNotNull()).select(
        "created_at", utc_date("ts").alias("date"), local_date("ts", LOCAL_ZONE).alias("date_local")
    )


def event_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event rendered as one labelled text line."""
    return Inputs(spark, data_dir).table().select("id", event_format_line().alias("line"))


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed page: events, valid events and the last valid id the cut-off tests."""
    return feed.page_stats(Inputs(spark, data_dir).pages())


# --- incremental read -------------------------------------------------------------------


def _plan(inputs: Inputs, list_ids: bool = False) -> ing.Batch:
    return ing.plan_batch(inputs.pages(), inputs.requests(), inputs.cursors(), inputs.table(), stable=materialize, list_ids=list_ids)


def feed_scan_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events each request keeps under the page cut-off at its cursors. Pages list their
    valid ids when they are summarized, so the events are read once."""
    kept = _plan(Inputs(spark, data_dir), list_ids=True).request_pages.where("kept")
    return kept.select("org_rank", "poll_id", "page", F.inline("valid"))


def fetch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and polls the incremental run reads per request, zero included."""
    inputs = Inputs(spark, data_dir)
    kept = _plan(inputs).request_pages.where("kept and n_valid > 0")
    totals = kept.groupBy("org_rank").agg(F.sum("n_valid").cast("long").alias("n_events"), F.countDistinct("poll_id").alias("n_polls"))
    return inputs.requests().join(totals, "org_rank", "left").select(
        "org_rank",
        "feed_org",
        F.coalesce("n_events", F.lit(0)).alias("n_events"),
        F.coalesce("n_polls", F.lit(0)).alias("n_polls"),
    )


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rows of the incremental batch in request and feed order, before dedup."""
    rows = _plan(Inputs(spark, data_dir)).rows
    return rows.orderBy("org_rank", "poll_id", "page", "pos").limit(PREVIEW_ROWS)


def batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which occurrence of each id the incremental batch keeps, with its copy count."""
    return merge.dedup_report(_plan(Inputs(spark, data_dir)).rows)


def cutoff_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep the cut-off read each request's polls."""
    plan = _plan(Inputs(spark, data_dir))
    kept = plan.request_pages.groupBy("org_rank", "poll_id").agg(
        F.sum(F.col("kept").cast("int")).cast("int").alias("kept_pages"),
        F.sum(F.when(F.col("kept"), F.col("n_valid")).otherwise(0)).cast("bigint").alias("kept_events"),
    )
    return plan.polls.join(kept, ["org_rank", "poll_id"]).select(
        "org_rank", "poll_id", "cursor_id", "pages", F.col("stop_page").cast("int").alias("stop_page"), "kept_pages", "kept_events"
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that never reached their cursor and were kept whole."""
    plan = _plan(Inputs(spark, data_dir))
    per_poll = plan.request_pages.groupBy("org_rank", "poll_id").agg(
        F.min("min_id").alias("oldest_id"), F.sum("n_valid").cast("bigint").alias("events")
    )
    gaps = plan.polls.where(F.col("cursor_id").isNotNull() & F.col("stop_page").isNull())
    return gaps.join(per_poll, ["org_rank", "poll_id"]).select(
        "org_rank", F.col("request_name").alias("feed_org"), "poll_id", "cursor_id", "oldest_id", "events"
    )


# --- cursors ----------------------------------------------------------------------------


def cursor_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed name's last saved cursor."""
    return cur.latest_cursors(Inputs(spark, data_dir).cursors())


def cursor_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting cursor of each request: saved, else highest stored id, else none."""
    inputs = Inputs(spark, data_dir)
    return cur.resolve(inputs.requests(), inputs.cursors(), inputs.table())


def cursor_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next cursor per request and landed poll: the poll's first valid event id."""
    inputs = Inputs(spark, data_dir)
    _, polls = feed.poll_cutoffs(inputs.pages(), inputs.requests(), None)
    return cur.advance(polls)


def cursor_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved cursors that moved backwards from one poll to the next."""
    return cur.regressions(Inputs(spark, data_dir).cursors())


def latest_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest stored id per organization label."""
    return cur.latest_event_ids(Inputs(spark, data_dir).table())


# --- upsert of the whole landed batch ---------------------------------------------------


def _full_batch(inputs: Inputs) -> DataFrame:
    return merge.dedup_batch(ing.plan_full_batch(inputs.pages(), inputs.requests()))


def merge_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows whose id is already stored."""
    inputs = Inputs(spark, data_dir)
    return merge.matched(_full_batch(inputs), inputs.table())


def merge_not_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows whose id is not stored."""
    inputs = Inputs(spark, data_dir)
    return merge.not_matched(_full_batch(inputs), inputs.table())


def affected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date partitions the upsert rewrites, with row counts before and after."""
    inputs = Inputs(spark, data_dir)
    return merge.affected_dates(inputs.table(), _full_batch(inputs))


def partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows the upsert moves to another date."""
    inputs = Inputs(spark, data_dir)
    return merge.partition_moves(inputs.table(), _full_batch(inputs))


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch id: insert, update with changed columns, or unchanged."""
    inputs = Inputs(spark, data_dir)
    return merge.upsert_changes(inputs.table(), _full_batch(inputs))


def table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every valid landed event of the requested feeds into a copy of the table,
    rewriting only touched dates, and read the table back."""
    inputs = Inputs(spark, data_dir)
    store = inputs.seeded_store("upsert", with_cursors=False)
    batch = ing._stable(spark, _full_batch(inputs))
    tbl.upsert(spark, store, batch)
    return store.read(spark)


# --- ingest runs ------------------------------------------------------------------------


def ingest_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental run over all requests against a copy of the stored table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.seeded_store("ingest")
    ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    return store.read(spark)


def cursor_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor log after an ingest run: old rows plus one per request and poll."""
    inputs = Inputs(spark, data_dir)
    store = inputs.seeded_store("ingest")
    ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    return read_cursors(spark, store.cursors)


def ingest_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """An incremental run for the default organization against a copy of the table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.seeded_store("ingest-org")
    ing.ingest_org(spark, inputs.pages(), store)
    return store.read(spark)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run into an empty store: the new table, one row per id."""
    inputs = Inputs(spark, data_dir)
    store = tbl.EventStore(fresh_folder(spark, "first-load"))
    ing.first_load(spark, inputs.pages(), inputs.requests(), store)
    return store.read(spark)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every organization's archived events into a copy of the table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.seeded_store("backfill", with_cursors=False)
    ing.backfill(spark, inputs.archive(), store)
    return store.read(spark)


def archive_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events of requested organizations that an ingest run did not store, and
    whether any feed landed them."""
    inputs = Inputs(spark, data_dir)
    table = ingest_orgs(spark, data_dir)
    return quality.archive_gaps(inputs.archive(), inputs.requests(), table, inputs.pages())


# --- stored table -----------------------------------------------------------------------


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with its declared schema, columns in stored order."""
    return Inputs(spark, data_dir).table()


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows written as a new date-partitioned table and read back."""
    inputs = Inputs(spark, data_dir)
    store = inputs.seeded_store("create", with_cursors=False)
    return store.read(spark)


def date_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of a date range, reading only the partitions in range."""
    return tbl.in_dates(Inputs(spark, data_dir).table(), *DATE_RANGE)


def table_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the table rewritten to hold each id once."""
    store = Inputs(spark, data_dir).seeded_store("dedupe", with_cursors=False)
    tbl.dedupe(spark, store)
    return store.read(spark)


def table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the table with current repository names and right dates, each row once."""
    inputs = Inputs(spark, data_dir)
    store = inputs.seeded_store("repair", with_cursors=False)
    repair.repair(spark, store, inputs.pages())
    return store.read(spark)


def org_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of one organization by exact equality with its stored label."""
    table = Inputs(spark, data_dir).table()
    return table.where(F.col("org") == org_alias(F.lit(FILTER_ORG))).select(*TABLE_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------------------

ORG_ALIAS_SQL = """
SELECT DISTINCT feed_org, CASE WHEN feed_org = 'facebook' THEN 'meta' ELSE feed_org END AS org FROM feed_requests
"""

ORG_FILTER_SQL = """SELECT id, repository, type, "createdAt", date, "user", org FROM org_events WHERE org = 'meta'"""

TABLE_SCAN_SQL = """SELECT id, repository, type, "createdAt", date, "user", org FROM org_events"""

DATE_RANGE_SCAN_SQL = (
    """SELECT id, repository, type, "createdAt", date, "user", org FROM org_events """
    """WHERE date BETWEEN DATE '2024-03-10' AND DATE '2024-03-16'"""
)

EVENT_FORMAT_SQL = """
SELECT id, 'Id: ' || id || ', Repo: ' || coalesce(repository, 'null') || ', Type: ' || coalesce(type, 'null')
       || ', Date: ' || strftime("createdAt", '%a %b %d %H:%M:%S UTC %Y') || ', User: ' || coalesce("user", 'null') AS line
FROM org_events
"""


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored table by day, run the ingest, and bring the stored summary up to
    date by recomputing the changed dates only."""
    inputs = Inputs(spark, data_dir)
    store = inputs.seeded_store("daily-summary")
    summary.refresh(spark, store)
    ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    summary.refresh(spark, store)
    return summary.read_summary(spark, store)
