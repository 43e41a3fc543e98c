"""Repair the stored table: current repository names, right date partitions, no repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.events import utc_date
from eventlake.operators import feed
from eventlake.operators.feed import LANDED_EVENTS_SQL
from eventlake.plans import table as tbl
from eventlake.schema import TABLE_COLUMNS
from eventlake.sources.scratch import stored


def successors(table: DataFrame, pages: DataFrame) -> DataFrame:
    """Renamed repositories: name and the name that followed it.

    A name is followed by the newest one that any event which ever carried it was seen with,
    if the name itself was not seen in that poll or later. Stored rows count as seen before
    every poll. Only events with two names or more can tell of a rename, and they are few.
    """
    landed = feed.valid_events(feed.flatten_pages(pages)).select(F.col("event_id").alias("id"), F.col("repo_name").alias("name"), F.struct("poll_id", (-F.col("page")).alias("page"), (-F.col("pos")).alias("pos")).alias("seen"))
    kept = table.select("id", F.col("repository").alias("name"), F.struct(F.lit(-1).cast("bigint").alias("poll_id"), F.lit(0).alias("page"), F.lit(0).alias("pos")).alias("seen"))
    sightings = landed.unionByName(kept).where("name is not null")
    events = sightings.groupBy("id").agg(F.collect_set("name").alias("names"), F.max(F.struct("seen", "name")).alias("newest")).where(F.size("names") > 1)
    following = events.select(F.explode("names").alias("name"), "newest").groupBy("name").agg(F.max("newest").alias("newest"))
    last = sightings.groupBy("name").agg(F.max("seen.poll_id").alias("last_poll"))
    renamed = following.join(last, "name").where((F.col("newest.name") != F.col("name")) & (F.col("last_poll") < F.col("newest.seen.poll_id")))
    return renamed.select("name", F.col("newest.name").alias("current"))


def current_names(renames: DataFrame) -> DataFrame:
    """Each renamed repository with the name at the end of its chain of successors. Successors
    were seen in ever later polls, so chains end; each step doubles how far they are followed."""
    names = stored(renames, "names")
    while True:
        further = names.select(F.col("name").alias("current"), F.col("current").alias("further"))
        followed = names.join(further, "current", "left")
        if followed.where("further is not null").isEmpty():
            return names
        names = stored(followed.select("name", F.coalesce("further", "current").alias("current")), "names")


def repair(spark: SparkSession, store: tbl.EventStore, pages: DataFrame) -> list:
    """Repair the table and return the rewritten dates: those that lose, gain or change a row.

    Rows that are equal after the repair are stored once. A repaired table stays as it is.
    """
    tbl.recover(spark, store)
    table = store.read(spark)
    names = current_names(successors(table, pages))

    def repaired(rows: DataFrame) -> DataFrame:
        named = rows.join(names.withColumnRenamed("name", "repository"), "repository", "left")
        return named.withColumns({"stored_date": F.col("date"), "date": utc_date("createdAt"), "renamed": F.col("current").isNotNull(), "repository": F.coalesce("current", "repository")})

    rows = repaired(table)
    moved = rows.where("renamed or date != stored_date").select(F.explode(F.array("date", "stored_date")).alias("date"))
    # Equal rows share an id, so only rows of repeated ids are compared whole.
    ids = table.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    repeated = rows.join(ids, "id", "left_semi").groupBy(*TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("date")
    dates = sorted(r[0] for r in moved.union(repeated).distinct().collect())
    tbl.rewrite_dates(spark, store, dates, repaired(table.where(F.col("date").isin(dates))).select(*TABLE_COLUMNS).distinct())
    return dates


TABLE_REPAIR_SQL = "WITH RECURSIVE" + LANDED_EVENTS_SQL.removeprefix("WITH") + """
, s AS (
  SELECT event_id AS id, repo_name AS name, poll_id, page, pos FROM valid WHERE repo_name IS NOT NULL
  UNION ALL SELECT id, repository, -1, 0, 0 FROM org_events WHERE repository IS NOT NULL
), newest AS (
  SELECT c.name, arg_max(s.name, (s.poll_id, -s.page, -s.pos)) AS next, max(s.poll_id) AS poll_id
  FROM (SELECT DISTINCT name, id FROM s) c JOIN s USING (id) GROUP BY c.name
), followed AS (
  SELECT n.name, n.next FROM newest n WHERE n.next <> n.name AND n.poll_id > (SELECT max(s.poll_id) FROM s WHERE s.name = n.name)
), chain AS (
  SELECT name, next FROM followed UNION ALL SELECT c.name, f.next FROM chain c JOIN followed f ON c.next = f.name
), ends AS (SELECT * FROM chain WHERE next NOT IN (SELECT name FROM followed))
SELECT DISTINCT o.id, coalesce(e.next, o.repository) AS repository, o.type, o."createdAt", CAST(o."createdAt" AS DATE) AS date, o."user", o.org
FROM org_events o LEFT JOIN ends e ON e.name = o.repository
"""
