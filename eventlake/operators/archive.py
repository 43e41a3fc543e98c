"""Analytics over the flat event archive (identical rows counted once).

Per-account work that needs event order (sessions) is split by UTC day first, so one
very active account is sorted in many tasks, not one; sessions crossing midnight are
stitched on the much smaller per-day session rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.events import utc_date, utc_hour
from eventlake.operators.feed import PAGE_SIZE
from eventlake.sources.tables import distinct_archive

SESSION_GAP_MICROS = 30 * 60 * 1_000_000  # a gap longer than 30 minutes starts a new session
ANOMALY_WINDOW_DAYS = 7  # days before a day that form its baseline
ANOMALY_SIGMAS = 3.0  # standard deviations above the baseline mean that flag a day
APPROX_RSD = 0.01  # relative standard deviation of the distinct-count sketch
TOP_REPOSITORIES = 10


def _actors(archive: DataFrame) -> DataFrame:
    return distinct_archive(archive).where(F.col("actor_login").isNotNull())


def paginate(archive: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Each organization's events as newest-first pages of `size`, as its feed shows them.

    The rank of an event in its organization's feed is its rank within its UTC hour plus
    the number of the organization's events in later hours. Ranking within (organization,
    hour) sorts a very large organization in many tasks; the offsets come from a window
    over the small per-hour counts.
    """
    rows = distinct_archive(archive.where(F.col("org_login").isNotNull())).select(
        "org_login", "id", "created_at", F.floor(F.unix_micros("created_at") / F.lit(3_600_000_000)).alias("hour")
    )
    counts = rows.groupBy("org_login", "hour").agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy("org_login").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("org_login", "hour", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("offset"))
    within = Window.partitionBy("org_login", "hour").orderBy(F.desc("created_at"), F.desc("id"))
    ranked = rows.withColumn("local", F.row_number().over(within) - 1).join(offsets, ["org_login", "hour"])
    n = F.col("local") + F.col("offset")
    return ranked.select(
        "org_login",
        "id",
        "created_at",
        F.floor(n / size).cast("int").alias("page"),
        F.pmod(n, F.lit(size)).cast("int").alias("pos"),
    )


def actor_activity_span(archive: DataFrame) -> DataFrame:
    """Per account: first and last event, events, organizations and active UTC days."""
    return _actors(archive).groupBy("actor_login").agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("org_login").alias("orgs"),
        F.countDistinct(utc_date("created_at")).alias("active_days"),
    )


def activity_heatmap(archive: DataFrame) -> DataFrame:
    """Events and distinct accounts per UTC weekday (1 = Monday) and hour."""
    rows = distinct_archive(archive)
    return (
        rows.select(
            (F.weekday(utc_date("created_at")) + 1).cast("int").alias("weekday"),
            utc_hour("created_at").alias("hour"),
            "actor_login",
        )
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("actor_login").alias("actors"))
    )


def _monday(day):
    return F.date_sub(day, F.weekday(day))


def cohort_retention(archive: DataFrame) -> DataFrame:
    """Weekly retention by the week of each account's first event (weeks start Monday, UTC)."""
    weeks = _actors(archive).select("actor_login", _monday(utc_date("created_at")).alias("week")).distinct()
    cohorts = weeks.groupBy("actor_login").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("actors"))
    # One scalar: the Monday of the archive's last week.
    last_week = weeks.agg(F.max("week")).first()[0]
    grid = sizes.select(
        "cohort_week",
        "actors",
        F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))).alias("week_offset"),
    )
    active = (
        weeks.join(cohorts, "actor_login")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    out = grid.join(active, ["cohort_week", "week_offset"], "left")
    act = F.coalesce("active", F.lit(0)).cast("long")
    return out.select(
        "cohort_week",
        F.col("week_offset").cast("int"),
        "actors",
        act.alias("active"),
        (act / F.col("actors")).alias("share"),
    )


def daily_org_counts(archive: DataFrame, until=None) -> DataFrame:
    """Events per organization and UTC day, every day from its first to last event day
    (or to `until`, a date, when given), zero on days without events."""
    rows = distinct_archive(archive.where(F.col("org_login").isNotNull()))
    counts = rows.groupBy("org_login", utc_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    last = F.max("day") if until is None else F.lit(until)
    spans = counts.groupBy("org_login").agg(F.min("day").alias("d0"), last.alias("d1"))
    days = spans.select("org_login", F.explode(F.sequence("d0", "d1")).alias("day"))
    return days.join(counts, ["org_login", "day"], "left").select(
        "org_login", "day", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def volume_anomalies(archive: DataFrame, days: int = ANOMALY_WINDOW_DAYS, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Organization-days whose count exceeds mean + sigmas x std of the days before."""
    daily = daily_org_counts(archive)
    w = Window.partitionBy("org_login").orderBy("day").rowsBetween(-days, -1)
    stats = daily.select(
        "org_login",
        "day",
        "events",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg("events").over(w).alias("mean_7d"),
        F.stddev_pop("events").over(w).alias("std_7d"),
    )
    flagged = stats.where((F.col("n") == days) & (F.col("events") > F.col("mean_7d") + sigmas * F.col("std_7d")))
    return flagged.select("org_login", "day", "events", "mean_7d", "std_7d")


def sessions(events: DataFrame, key: str, time_col: str, count_col: str | None = None) -> DataFrame:
    """Gap-based sessions per key: a gap of more than 30 minutes starts a new session.

    Sessions are first built within each UTC day, so a hot key is sorted in many tasks;
    day sessions are then chained across midnight on the per-day session rows.
    Returns key, session_start, session_end, events.
    """
    micros = F.unix_micros(F.col(time_col))
    rows = events.select(F.col(key).alias("k"), F.col(time_col).alias("t"), micros.alias("us"), utc_date(time_col).alias("day"))
    in_day = Window.partitionBy("k", "day").orderBy("us")
    starts = rows.withColumn("gap", F.col("us") - F.lag("us").over(in_day)).withColumn(
        "new", F.when(F.col("gap").isNull() | (F.col("gap") > SESSION_GAP_MICROS), 1).otherwise(0)
    )
    local = (
        starts.withColumn("sid", F.sum("new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("k", "day", "sid")
        .agg(F.min("t").alias("s"), F.max("t").alias("e"), F.min("us").alias("s_us"), F.max("us").alias("e_us"), F.count(F.lit(1)).alias("n"))
    )
    across = Window.partitionBy("k").orderBy("s_us")
    chained = local.withColumn(
        "new", F.when(F.col("s_us") - F.lag("e_us").over(across) <= SESSION_GAP_MICROS, 0).otherwise(1)
    ).withColumn("gid", F.sum("new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    out = chained.groupBy("k", "gid").agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").alias("events"))
    return out.select(F.col("k").alias(key), "session_start", "session_end", F.col("events").cast("long"))


def actor_sessions(archive: DataFrame) -> DataFrame:
    """Sessions of each account's archived events."""
    return sessions(_actors(archive), "actor_login", "created_at")


def approx_distinct_actors(archive: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Sketch estimate of distinct accounts per organization and UTC day."""
    rows = archive.where(F.col("org_login").isNotNull() & F.col("actor_login").isNotNull())
    return rows.groupBy("org_login", utc_date("created_at").alias("day")).agg(
        F.approx_count_distinct("actor_login", rsd).cast("double").alias("actors")
    )


def approx_top_repositories(archive: DataFrame, n: int = TOP_REPOSITORIES) -> DataFrame:
    """The n repositories with most events.

    Counts are exact: a grouped count combines map-side, so only one partial row per
    repository and task is shuffled, and a top-n over the counts needs no global sort.
    """
    counts = distinct_archive(archive).groupBy("repo_name").agg(F.count(F.lit(1)).cast("double").alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc("repo_name")).limit(n)
    w = Window.orderBy(F.desc("events"), F.asc("repo_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "repo_name", "events")


# --- reference SQL (DuckDB) -------------------------------------------------------------

DISTINCT_ARCHIVE_SQL = "WITH a AS (SELECT DISTINCT id, type, actor_login, repo_name, org_login, created_at FROM event_archive)"

FEED_PAGINATE_SQL = DISTINCT_ARCHIVE_SQL + """
, n AS (SELECT org_login, id, created_at, row_number() OVER (PARTITION BY org_login ORDER BY created_at DESC, id DESC) - 1 AS n
        FROM a WHERE org_login IS NOT NULL)
SELECT org_login, id, created_at, CAST(n // 100 AS INTEGER) AS page, CAST(n % 100 AS INTEGER) AS pos FROM n
"""

ACTOR_ACTIVITY_SPAN_SQL = DISTINCT_ARCHIVE_SQL + """
SELECT actor_login, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS events,
       count(DISTINCT org_login) AS orgs, count(DISTINCT CAST(created_at AS DATE)) AS active_days
FROM a WHERE actor_login IS NOT NULL GROUP BY actor_login
"""

ACTIVITY_HEATMAP_SQL = DISTINCT_ARCHIVE_SQL + """
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       count(*) AS events, count(DISTINCT actor_login) AS actors
FROM a GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = DISTINCT_ARCHIVE_SQL + """
, w AS (SELECT DISTINCT actor_login, CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week FROM a WHERE actor_login IS NOT NULL),
c AS (SELECT actor_login, min(week) AS cohort_week FROM w GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS actors FROM c GROUP BY 1),
last AS (SELECT max(CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE)) AS last_week FROM a),
grid AS (SELECT s.cohort_week, s.actors, k.week_offset
         FROM sizes s, last l, LATERAL (SELECT unnest(range(0, CAST((l.last_week - s.cohort_week) / 7 AS INTEGER) + 1)) AS week_offset) k),
act AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active
        FROM w JOIN c USING (actor_login) GROUP BY 1, 2)
SELECT g.cohort_week, CAST(g.week_offset AS INTEGER) AS week_offset, g.actors, coalesce(act.active, 0) AS active,
       coalesce(act.active, 0) / g.actors AS share
FROM grid g LEFT JOIN act USING (cohort_week, week_offset)
"""

VOLUME_ANOMALIES_SQL = DISTINCT_ARCHIVE_SQL + """
, c AS (SELECT org_login, CAST(created_at AS DATE) AS day, count(*) AS events FROM a WHERE org_login IS NOT NULL GROUP BY 1, 2),
span AS (SELECT org_login, min(day) AS d0, max(day) AS d1 FROM c GROUP BY 1),
days AS (SELECT org_login, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (SELECT d.org_login, d.day, coalesce(c.events, 0) AS events FROM days d LEFT JOIN c USING (org_login, day)),
s AS (SELECT *, count(*) OVER w AS n, avg(events) OVER w AS mean_7d, stddev_pop(events) OVER w AS std_7d
      FROM filled WINDOW w AS (PARTITION BY org_login ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT org_login, day, events, mean_7d, std_7d FROM s WHERE n = 7 AND events > mean_7d + 3 * std_7d
"""

ACTOR_SESSIONS_SQL = DISTINCT_ARCHIVE_SQL + """
, g AS (SELECT actor_login, created_at,
               CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
        FROM a WHERE actor_login IS NOT NULL WINDOW w AS (PARTITION BY actor_login ORDER BY created_at)),
s AS (SELECT *, sum(new) OVER (PARTITION BY actor_login ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor_login, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events
FROM s GROUP BY actor_login, sid
"""

TOP_REPOSITORIES_EXACT_SQL = DISTINCT_ARCHIVE_SQL + """
, c AS (SELECT repo_name, count(*) AS events FROM a GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, repo_name) AS INTEGER) AS rank, repo_name, CAST(events AS DOUBLE) AS events
FROM c ORDER BY events DESC, repo_name LIMIT 10
"""
