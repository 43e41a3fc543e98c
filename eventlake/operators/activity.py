"""Activity analytics over the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_N = 5  # entries per organization in the top repositories and top users reports


def org_daily_activity(table: DataFrame) -> DataFrame:
    """Per organization and stored date: distinct events, users and repositories."""
    return table.groupBy("org", "date").agg(
        F.countDistinct("id").alias("events"),
        F.countDistinct("user").alias("users"),
        F.countDistinct("repository").alias("repositories"),
    )


def activity_cube(table: DataFrame) -> DataFrame:
    """Distinct events, users and repositories for every combination of organization, type and
    stored date and all their subtotals; a column that a subtotal leaves out is null.

    Values that repeat within a combination are dropped by the first of the two aggregations
    of a distinct count, before the totals of few groups are made.
    """
    return table.cube("org", "type", "date").agg(
        F.countDistinct("id").alias("events"), F.countDistinct("user").alias("users"), F.countDistinct("repository").alias("repositories")
    )


def type_mix(table: DataFrame) -> DataFrame:
    """Share of each event type among an organization's distinct events."""
    triples = table.select("org", "type", "id").distinct()
    per_type = triples.groupBy("org", "type").agg(F.count(F.lit(1)).alias("events"))
    per_org = triples.select("org", "id").distinct().groupBy("org").agg(F.count(F.lit(1)).alias("total"))
    return per_type.join(per_org, "org").select("org", "type", "events", (F.col("events") / F.col("total")).alias("share"))


def _top(table: DataFrame, column: str, n: int) -> DataFrame:
    counts = (
        table.where(F.col(column).isNotNull())
        .select("org", column, "id")
        .distinct()
        .groupBy("org", column)
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("org").orderBy(F.desc("events"), F.asc(column))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("org", F.col("rank").cast("int"), column, "events")


def top_repositories(table: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n repositories with most distinct events per organization."""
    return _top(table, "repository", n)


def top_actors(table: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n users with most distinct events per organization."""
    return _top(table, "user", n)


def distinct_actors(table: DataFrame) -> DataFrame:
    """Distinct users and distinct events per organization."""
    return table.groupBy("org").agg(F.countDistinct("user").alias("users"), F.countDistinct("id").alias("events"))


def actor_cross_org(table: DataFrame) -> DataFrame:
    """Users active in two or more stored organizations: per (user, org), the user's
    distinct events there, the organizations the user is active in, and the share of the
    organization's distinct events that are the user's."""
    triples = table.where(F.col("user").isNotNull()).select("user", "org", "id").distinct()
    per_pair = triples.groupBy("user", "org").agg(F.count(F.lit(1)).alias("events"))
    spread = per_pair.groupBy("user").agg(F.count(F.lit(1)).alias("orgs")).where(F.col("orgs") >= 2)
    totals = table.select("org", "id").distinct().groupBy("org").agg(F.count(F.lit(1)).alias("total"))
    return (
        per_pair.join(spread, "user")
        .join(totals, "org")
        .select("user", "org", "events", "orgs", (F.col("events") / F.col("total")).alias("share"))
    )


def org_repo_churn(table: DataFrame) -> DataFrame:
    """Per stored organization and week (Monday of the stored date): repositories active
    that week, repositories first seen that week, and repositories last seen that week."""
    weeks = (
        table.where(F.col("repository").isNotNull())
        .select("org", "repository", F.date_sub("date", F.weekday("date")).alias("week"))
        .distinct()
    )
    span = weeks.groupBy("org", "repository").agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    flagged = weeks.join(span, ["org", "repository"])
    return flagged.groupBy("org", "week").agg(
        F.count(F.lit(1)).alias("active_repos"),
        F.sum((F.col("week") == F.col("first_week")).cast("long")).alias("new_repos"),
        F.sum((F.col("week") == F.col("last_week")).cast("long")).alias("last_seen_repos"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------

ACTIVITY_CUBE_SQL = """
SELECT org, type, date, count(DISTINCT id) AS events, count(DISTINCT "user") AS users, count(DISTINCT repository) AS repositories
FROM org_events GROUP BY CUBE (org, type, date)
"""

ORG_DAILY_ACTIVITY_SQL = """
SELECT org, date, count(DISTINCT id) AS events, count(DISTINCT "user") AS users, count(DISTINCT repository) AS repositories
FROM org_events GROUP BY org, date
"""

TYPE_MIX_SQL = """
WITH t AS (SELECT DISTINCT org, type, id FROM org_events),
per_org AS (SELECT org, count(DISTINCT id) AS total FROM t GROUP BY org)
SELECT org, type, count(*) AS events, count(*) / any_value(total) AS share
FROM t JOIN per_org USING (org) GROUP BY org, type
"""

TOP_REPOSITORIES_SQL = """
WITH c AS (SELECT org, repository, count(DISTINCT id) AS events FROM org_events WHERE repository IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY org ORDER BY events DESC, repository COLLATE "binary" ASC) AS rank FROM c)
SELECT org, CAST(rank AS INTEGER) AS rank, repository, events FROM r WHERE rank <= 5
"""

TOP_ACTORS_SQL = """
WITH c AS (SELECT org, "user", count(DISTINCT id) AS events FROM org_events WHERE "user" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY org ORDER BY events DESC, "user" COLLATE "binary" ASC) AS rank FROM c)
SELECT org, CAST(rank AS INTEGER) AS rank, "user", events FROM r WHERE rank <= 5
"""

DISTINCT_ACTORS_SQL = """
SELECT org, count(DISTINCT "user") AS users, count(DISTINCT id) AS events FROM org_events GROUP BY org
"""

ACTOR_CROSS_ORG_SQL = """
WITH t AS (SELECT DISTINCT "user", org, id FROM org_events WHERE "user" IS NOT NULL),
p AS (SELECT "user", org, count(*) AS events FROM t GROUP BY 1, 2),
s AS (SELECT "user", count(*) AS orgs FROM p GROUP BY 1 HAVING count(*) >= 2),
tot AS (SELECT org, count(DISTINCT id) AS total FROM org_events GROUP BY 1)
SELECT p."user", p.org, p.events, s.orgs, p.events / tot.total AS share
FROM p JOIN s USING ("user") JOIN tot USING (org)
"""

ORG_REPO_CHURN_SQL = """
WITH w AS (SELECT DISTINCT org, repository, CAST(date_trunc('week', date) AS DATE) AS week FROM org_events WHERE repository IS NOT NULL),
s AS (SELECT org, repository, min(week) AS first_week, max(week) AS last_week FROM w GROUP BY 1, 2)
SELECT org, week, count(*) AS active_repos, count(*) FILTER (WHERE week = first_week) AS new_repos,
       count(*) FILTER (WHERE week = last_week) AS last_seen_repos
FROM w JOIN s USING (org, repository) GROUP BY org, week
"""
