"""What the events tell about repositories over time: commits, people and past states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.events import utc_date
from eventlake.operators import feed
from eventlake.operators.feed import LANDED_EVENTS_SQL, TYPE_NAME_SQL
from eventlake.sources.tables import distinct_archive

PUSH = "PushEvent"
RELEASE = "ReleaseEvent"
_PAYLOAD = "array<struct<ref: string, commits: array<struct<sha: string, message: string>>, end: bigint>>"


def _payload() -> Column:
    """The push's payload, null unless it is one JSON value and nothing else.

    The parser stops at the end of a value, whatever follows. So the payload is parsed as the
    first of two elements, the second of which holds the event's id.
    """
    both = F.concat(F.lit("["), "payload", F.lit(',{"end":'), F.col("id").cast("string"), F.lit("}]"))
    parsed = F.from_json(both, _PAYLOAD, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["end"] == F.col("id")), F.get(parsed, F.lit(0)))


def first_pushes(archive: DataFrame) -> DataFrame:
    """One row per repository and commit: message, branch, pusher, push_id, pushed_at and place
    (in the push) of its first push there, by time, id and place, and its number of pushes.
    Payloads that are no valid JSON and commits without a sha give nothing. Identical rows
    neither change the first push nor count twice, so payloads are never shuffled. Commits are
    only grouped by push to count pushes, which the plan leaves out where that number is unused."""
    pushed = archive.where(F.col("type") == PUSH).select("repo_name", "id", "actor_login", "created_at", _payload().alias("p"))
    commits = pushed.select("repo_name", "id", "actor_login", "created_at", "p.ref", F.posexplode("p.commits").alias("place", "c")).where("c.sha is not null")
    values = F.struct(F.col("created_at").alias("pushed_at"), F.col("id").alias("push_id"), "place", F.col("c.message").alias("message"), F.regexp_replace("ref", "^refs/heads/", "").alias("branch"), F.col("actor_login").alias("pusher"))
    first = commits.groupBy("repo_name", F.col("c.sha").alias("sha")).agg(F.min(values).alias("v"), F.count_distinct("id").alias("pushes"))
    return first.select("repo_name", "sha", "v.message", "v.branch", "v.pusher", "v.push_id", "v.pushed_at", "v.place", "pushes")


def commit_log(archive: DataFrame) -> DataFrame:
    """The commits of all repositories with their first push and number of pushes."""
    return first_pushes(archive).drop("place")


def release_notes(archive: DataFrame) -> DataFrame:
    """Per release its commits since the release before: their number, distinct pushers in
    order, and messages by time, push and place.

    A commit goes into its repository's next release. That is looked for day by day, so a
    repository with very many commits is sorted in many tasks. Each day's events are followed
    by the first release of a later day, for the commits after the day's last release; it is
    found from the days alone, so messages are shuffled once to get there.
    """
    day = utc_date("created_at").alias("day")
    releases = distinct_archive(archive.where(F.col("type") == RELEASE)).select("repo_name", day, F.col("created_at").alias("at"), "id")
    commits = first_pushes(archive).select("repo_name", utc_date("pushed_at").alias("day"), F.col("pushed_at").alias("at"), F.struct("pusher", "message", "push_id", "place").alias("commit"))
    first_release = F.min(F.when(F.col("type") == RELEASE, F.struct(F.col("created_at").alias("at"), "id"))).alias("release")
    days = archive.where(F.col("type").isin(PUSH, RELEASE)).groupBy("repo_name", day).agg(first_release).dropna(subset=["repo_name", "day"])
    later_days = Window.partitionBy("repo_name").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    following = days.withColumn("release", F.last("release", ignorenulls=True).over(later_days)).where("release is not null").select("repo_name", "day", "release.*")
    # Latest first. At one time, commits come before releases and releases go by id.
    later = Window.partitionBy("repo_name", "day").orderBy(F.desc("at"), F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
    both = commits.unionByName(releases.unionByName(following), allowMissingColumns=True)
    placed = both.withColumn("release_id", F.last("id", ignorenulls=True).over(later)).where("commit is not null")
    listed = placed.where("release_id is not null").groupBy("release_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.array_sort(F.collect_set("commit.pusher")).alias("contributors"),
        F.array_sort(F.collect_list(F.when(F.col("commit.message").isNotNull(), F.struct("at", "commit.push_id", "commit.place", "commit.message")))).alias("notes"),
    )
    nothing = F.array().cast("array<string>")
    return releases.withColumnRenamed("id", "release_id").join(listed, "release_id", "left").select(
        "release_id", "repo_name", F.col("at").alias("released_at"), F.coalesce("commits", F.lit(0)).cast("long").alias("commits"),
        F.coalesce("contributors", nothing).alias("contributors"), F.coalesce(F.col("notes.message"), nothing).alias("notes"),
    )


def state_as_of(archive: DataFrame, pages: DataFrame, hours: int = 24) -> DataFrame:
    """Each archived event with the repository and user that the feeds showed for it `hours`
    after it happened: those of its newest occurrence fetched until then, null without one.

    Both sides meet by event id, so no repository or organization is gathered in one task.
    """
    events = archive.groupBy("id").agg((F.min("created_at") + F.expr(f"INTERVAL {hours} HOURS")).alias("as_of"))
    landed = feed.valid_events(feed.flatten_pages(pages)).select(F.col("event_id").alias("id"), "fetched_at", "poll_id", "page", "pos", F.col("repo_name").alias("repository"), F.col("actor_login").alias("user"))
    seen = events.join(landed, (events.id == landed.id) & (landed.fetched_at <= events.as_of), "left").drop(landed.id)
    newest = F.struct("poll_id", -F.col("page"), -F.col("pos"))
    state = F.max_by(F.struct(F.col("poll_id").alias("from_poll"), "repository", "user"), newest).alias("s")
    return seen.groupBy("id", "as_of").agg(state).select("id", "as_of", "s.*")


def bus_factor(archive: DataFrame, labels: DataFrame) -> DataFrame:
    """Per repository its pushes by people, the people, the fewest of them that made half of
    the pushes, and the largest share of one. Accounts labelled as bots are left out."""
    bots = labels.where("is_bot").select("actor_login")
    pushed = archive.where((F.col("type") == PUSH) & F.col("actor_login").isNotNull()).select("id", "repo_name", "actor_login")
    people = pushed.dropDuplicates(["id"]).join(bots, "actor_login", "left_anti").groupBy("repo_name", "actor_login").agg(F.count(F.lit(1)).alias("n"))
    repo = Window.partitionBy("repo_name")
    most_first = repo.orderBy(F.desc("n"), "actor_login")
    ranked = people.withColumns({"pushes": F.sum("n").over(repo), "place": F.row_number().over(most_first), "so_far": F.sum("n").over(most_first.rowsBetween(Window.unboundedPreceding, 0))})
    return ranked.groupBy("repo_name").agg(
        F.first("pushes").alias("pushes"),
        F.count(F.lit(1)).alias("people"),
        F.min(F.when(F.col("so_far") * 2 >= F.col("pushes"), F.col("place"))).cast("long").alias("bus_factor"),
        (F.max("n") / F.first("pushes")).alias("top_share"),
    )


def event_history(pages: DataFrame) -> DataFrame:
    """Versions of every valid landed event: a new one starts at each poll where repository,
    type, time or user differ from the poll before that held the event. A version is
    current from its poll's fetch time until the next version's.

    Landed events are dealt out by id at once, which serves both the grouping by poll and the
    comparison of polls. Grouping first would shuffle nearly as many rows twice, since an
    event seldom comes twice in one poll."""
    state = ["repository", "type", "createdAt", "user"]
    rows = feed.project(feed.valid_events(feed.flatten_pages(pages)), keep=("poll_id", "page", "pos", "fetched_at"))
    seen = rows.repartition("id").groupBy("id", "poll_id").agg(F.min_by(F.struct(*state, "fetched_at"), F.struct("page", "pos")).alias("v")).select("id", "poll_id", F.struct(*[f"v.{c}" for c in state]).alias("state"), "v.fetched_at")
    order = Window.partitionBy("id").orderBy("poll_id")
    changes = seen.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("id", F.row_number().over(order).alias("version"), "state.*", F.col("poll_id").alias("from_poll"), F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


REPO_BUS_FACTOR_SQL = """
WITH n AS (
  SELECT repo_name, actor_login, count(DISTINCT id) AS n FROM event_archive
  WHERE type = 'PushEvent' AND actor_login IS NOT NULL AND actor_login NOT IN (SELECT actor_login FROM actor_labels WHERE is_bot)
  GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY repo_name) AS pushes,
         sum(n) OVER (PARTITION BY repo_name ORDER BY n DESC, actor_login ROWS UNBOUNDED PRECEDING) - n AS before FROM n
)
SELECT repo_name, CAST(any_value(pushes) AS BIGINT) AS pushes, count(*) AS people,
       count(*) FILTER (before * 2 < pushes) AS bus_factor, max(n) / any_value(pushes) AS top_share
FROM r GROUP BY repo_name
"""

RELEASE_NOTES_SQL = """
WITH p AS (
  SELECT DISTINCT repo_name, id, actor_login, created_at, json_extract(payload, '$.commits[*]') AS commits
  FROM event_archive WHERE type = 'PushEvent' AND json_valid(payload)
), c AS (
  SELECT repo_name, id, actor_login, created_at, unnest(commits) AS c, generate_subscripts(commits, 1) AS place FROM p
), f AS (
  SELECT repo_name, actor_login AS pusher, created_at AS pushed_at, id AS push_id, place, c->>'$.message' AS message
  FROM c WHERE c->>'$.sha' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_name, c->>'$.sha' ORDER BY created_at, id, place) = 1
), r AS (
  SELECT DISTINCT id, repo_name, created_at FROM event_archive WHERE type = 'ReleaseEvent'
), placed AS (
  SELECT f.*, (SELECT arg_min(r.id, (r.created_at, r.id)) FROM r WHERE r.repo_name = f.repo_name AND r.created_at >= f.pushed_at) AS release_id FROM f
)
SELECT r.id AS release_id, r.repo_name, r.created_at AS released_at, count(p.push_id) AS commits,
       coalesce(list_sort(list(DISTINCT p.pusher) FILTER (p.pusher IS NOT NULL)), []) AS contributors,
       coalesce(list(p.message ORDER BY p.pushed_at, p.push_id, p.place) FILTER (p.message IS NOT NULL), []) AS notes
FROM r LEFT JOIN placed p ON p.release_id = r.id GROUP BY ALL
"""

STATE_AS_OF_SQL = (
    LANDED_EVENTS_SQL
    + """, a AS (SELECT DISTINCT id, created_at + INTERVAL 24 HOUR AS as_of FROM event_archive)
SELECT a.id, a.as_of, arg_max_null(v.poll_id, (v.poll_id, -v.page, -v.pos)) AS from_poll,
       arg_max_null(v.repo_name, (v.poll_id, -v.page, -v.pos)) AS repository, arg_max_null(v.actor_login, (v.poll_id, -v.page, -v.pos)) AS "user"
FROM a LEFT JOIN valid v ON v.event_id = a.id AND v.fetched_at <= a.as_of GROUP BY a.id, a.as_of
"""
)

EVENT_HISTORY_SQL = (
    LANDED_EVENTS_SQL
    + """, seen AS (
  SELECT event_id AS id, poll_id, fetched_at, repo_name AS repository, """
    + TYPE_NAME_SQL.format(c="type")
    + """ AS type, instant AS "createdAt", actor_login AS "user"
  FROM valid QUALIFY row_number() OVER (PARTITION BY event_id, poll_id ORDER BY page, pos) = 1
), marked AS (
  SELECT *, row(repository, type, "createdAt", "user") IS DISTINCT FROM
         lag(row(repository, type, "createdAt", "user")) OVER (PARTITION BY id ORDER BY poll_id) AS changed FROM seen
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, repository, type, "createdAt", "user", poll_id AS from_poll,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM marked WHERE changed WINDOW w AS (PARTITION BY id ORDER BY poll_id)
"""
)
