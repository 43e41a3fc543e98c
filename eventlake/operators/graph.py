"""Graph analytics on the bipartite account-repository activity graph.

Both algorithms iterate joins and aggregations over the distinct (account, repository)
edge list, which is far smaller than the events. Each iteration's result is cut from
its lineage with one reliable checkpoint in the session's checkpoint folder, so plans stay
small and a lost executor recomputes one iteration, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize, shuffle_partitions
from eventlake.sources.scratch import stored

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-7  # stop when no score moves by more than this, relative
MAX_ITERATIONS = 200
CHECK_EVERY = 5  # PageRank iterations between convergence tests
EDGES_PER_PARTITION = 200_000
LABEL_PARTS = 32  # tasks that share the repositories of one component in a join


def activity_edges(archive: DataFrame) -> DataFrame:
    """Distinct (actor, repo) pairs with an event; rows without an actor are skipped."""
    return archive.where(F.col("actor_login").isNotNull()).select(
        F.col("actor_login").alias("actor"), F.col("repo_name").alias("repo")
    ).distinct()


def _edges(archive: DataFrame, partitions: int | None) -> tuple[DataFrame, int, int]:
    """The materialized edge list, its size, and the partitions to iterate with: those given,
    else one for every EDGES_PER_PARTITION edges, as each round costs a task per partition."""
    edges = materialize(activity_edges(archive))
    count = edges.count()
    partitions = partitions or 1 + count // EDGES_PER_PARTITION
    return edges.coalesce(partitions), count, partitions


def _join_by_label(labels: DataFrame, found: DataFrame) -> DataFrame:
    """Left join of at most one row per label to the labelled repositories. One component may
    hold nearly all repositories, so each label's are dealt to LABEL_PARTS parts."""
    part = F.pmod(F.xxhash64("repo"), F.lit(LABEL_PARTS)).cast("int")
    copies = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1))))
    return labels.withColumn("part", part).join(copies, ["label", "part"], "left").drop("part")


def repo_components(archive: DataFrame, max_iterations: int = MAX_ITERATIONS, partitions: int | None = None) -> DataFrame:
    """Connected components of repositories linked through shared accounts.

    Min-label propagation with pointer jumping: every repository starts labelled with its
    own name. Each round an account takes the smallest label of its repositories, each
    repository the smallest label of its accounts, and then the label of its label (a
    label is itself a repository of the same component, with a name no larger). The
    jump halves label chains, so long paths need a logarithmic number of rounds rather
    than one per hop. When a round changes nothing, every component carries its smallest
    repository name (code-point order). `partitions` sets the shuffle
    partitions of the rounds; by default they follow the number of edges.
    """
    edges, _, partitions = _edges(archive, partitions)
    with shuffle_partitions(archive.sparkSession, partitions):
        labels = edges.select("repo").distinct().select("repo", F.col("repo").alias("label"))
        for _ in range(max_iterations):
            of_actors = edges.join(labels, "repo").groupBy("actor").agg(F.min("label").alias("label"))
            spread = edges.join(of_actors, "actor").groupBy("repo").agg(F.min("label").alias("label"))
            spread = materialize(spread.join(labels.select("repo", F.col("label").alias("before")), "repo"))
            labels = spread.select("repo", "label")
            if spread.where("label <> before").isEmpty():
                break
            # Only labels that are not their own label's end lead further.
            jumps = labels.select(F.col("repo").alias("label"), F.col("label").alias("jump")).where("jump <> label")
            jumps = jumps.join(labels.select("label").distinct(), "label")
            labels = _join_by_label(labels, jumps).select("repo", F.coalesce("jump", "label").alias("label"))
        else:
            raise RuntimeError("connected components did not converge")
    sizes = labels.groupBy("label").agg(F.count("*").alias("repos"))
    return _join_by_label(labels, sizes).select(F.col("repo").alias("repo_name"), F.col("label").alias("component"), "repos")


def pagerank(
    archive: DataFrame,
    damping: float = DAMPING,
    tol: float = PAGERANK_TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    partitions: int | None = None,
) -> DataFrame:
    """PageRank of accounts and repositories on the undirected bipartite graph.

    s(v) = (1 - d) / n + d * sum over neighbours u of s(u) / deg(u). Every node has an
    edge, so no rank leaks and the scores sum to 1.

    Solved by Gauss-Seidel sweeps over the two sides: repositories are scored from the
    current account scores, then accounts from the new repository scores. The fixed point
    is the same as that of plain power iteration, but the error shrinks by about d^2 per
    sweep, and the oscillation between the two sides that slows power iteration on a
    bipartite graph does not arise. Only account scores carry over to the next sweep.
    Sweeps stop when none of them moves by more than `tol`, relative. `partitions`
    sets the shuffle partitions of the sweeps; by default they follow the number of edges.

    Nodes are numbered, and the edges are kept twice, dealt out by account and by repository.
    So a sweep shuffles only numbers and sums, neither names nor the edges themselves.
    """
    pairs, edges, partitions = _edges(archive, partitions)
    with shuffle_partitions(archive.sparkSession, partitions):
        nodes = {
            "actor": stored(pairs.groupBy("actor").agg(F.count("repo").alias("degree")).withColumn("node", F.monotonically_increasing_id()), "accounts"),
            "repo": stored(pairs.groupBy("repo").agg(F.count("*").alias("degree")).withColumn("node", F.monotonically_increasing_id()), "repositories"),
        }
        base = (1.0 - damping) / max(nodes["actor"].count() + nodes["repo"].count(), 1)
        named = {side: nodes[side].select(side, F.struct("node", "degree").alias(f"{side}_node")) for side in nodes}
        numbered = stored(pairs.join(named["actor"], "actor").join(named["repo"], "repo", "left").select("actor_node", "repo_node"), "edges")

        def dealt(giver: str, taker: str) -> DataFrame:
            ends = numbered.select(F.col(f"{giver}_node.node").alias(giver), F.col(f"{giver}_node.degree").alias("degree"), F.col(f"{taker}_node.node").alias(taker))
            return ends.repartition(partitions, giver).persist()

        by_actor, by_repo = dealt("actor", "repo"), dealt("repo", "actor")

        def pass_on(scores: DataFrame, ends: DataFrame, giver: str, taker: str) -> DataFrame:
            score = F.lit(base) + F.lit(damping) * F.sum(F.col("score") / F.col("degree"))
            return ends.join(scores, giver).groupBy(taker).agg(score.alias("score"))

        # Start from degree / total degree, the undamped walk's stationary distribution on an
        # undirected graph; it is close to the damped fixed point and saves sweeps.
        actors = nodes["actor"].where("degree > 0").select(F.col("node").alias("actor"), (F.col("degree") / F.lit(2.0 * max(edges, 1))).alias("score"))
        try:
            for sweep in range(1, max_iterations + 1):
                before = actors
                actors = materialize(pass_on(pass_on(before, by_actor, "actor", "repo"), by_repo, "repo", "actor"))
                if sweep % CHECK_EVERY == 0:
                    moved = actors.join(before.select("actor", F.col("score").alias("old")), "actor")
                    if (moved.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0] or 0.0) < tol:
                        break
            else:
                raise RuntimeError("PageRank did not converge")
            repos = materialize(pass_on(actors, by_actor, "actor", "repo"))
        finally:
            by_actor.unpersist()
            by_repo.unpersist()

    def result(scores: DataFrame, side: str) -> DataFrame:
        names = nodes[side].select(F.col("node").alias("number"), F.col(side).alias("node"))
        found = scores.withColumnRenamed(side, "number").join(names, "number", "left")
        return found.select(F.lit(side).alias("kind"), "node", "score")

    return result(actors, "actor").unionByName(result(repos, "repo"))


def repos_used_together(archive: DataFrame, labels: DataFrame, least: int = 5) -> DataFrame:
    """Pairs of repositories in which at least `least` of the same people work: their number,
    its share of either repository's people, and how far it exceeds chance (lift). Accounts
    labelled as bots are left out.

    A repository with fewer people can't be in a pair, so it is dropped before people's
    repositories are paired. Each pair is added up where it arises before it is shuffled, as
    two numbers, given to the repositories in the order of their names.
    """
    bots = labels.where("is_bot").select("actor_login")
    works = archive.where("actor_login is not null").select("actor_login", "repo_name").distinct().join(bots, "actor_login", "left_anti")
    works = stored(works, "people")
    everyone = works.select("actor_login").distinct().count()
    sizes = works.groupBy("repo_name").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least)
    sizes = stored(sizes.orderBy("repo_name").withColumn("number", F.monotonically_increasing_id()), "repositories")
    busy = works.join(sizes, "repo_name").select("actor_login", "number")
    pairs = busy.withColumnRenamed("number", "a").join(busy.withColumnRenamed("number", "b"), "actor_login").where("a < b")
    people = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= least)
    for side in ("a", "b"):
        people = people.join(sizes.select(F.col("number").alias(side), F.col("repo_name").alias(f"repo_{side}"), F.col("size").alias(f"size_{side}")), side)
    return people.select(
        "repo_a", "repo_b", "people", (F.col("people") / F.col("size_a")).alias("share_a"), (F.col("people") / F.col("size_b")).alias("share_b"),
        (F.col("people") * F.lit(float(everyone)) / (F.col("size_a") * F.col("size_b"))).alias("lift"),
    )


REPOS_USED_TOGETHER_SQL = """
WITH w AS (SELECT DISTINCT actor_login, repo_name FROM event_archive
           WHERE actor_login IS NOT NULL AND actor_login NOT IN (SELECT actor_login FROM actor_labels WHERE is_bot)),
n AS (SELECT repo_name, count(*) AS size FROM w GROUP BY 1),
p AS (SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS people
      FROM w a JOIN w b ON a.actor_login = b.actor_login AND a.repo_name < b.repo_name GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT repo_a, repo_b, people, people / a.size AS share_a, people / b.size AS share_b,
       people * (SELECT count(DISTINCT actor_login) FROM w) / (a.size * b.size) AS lift
FROM p JOIN n a ON a.repo_name = repo_a JOIN n b ON b.repo_name = repo_b
"""


def repo_triangles(pairs: DataFrame) -> DataFrame:
    """How closely the partners of each repository work together, for pairs (repo_a, repo_b)
    in which each pair occurs once: repo_name, partners, triangles (pairs of its partners that
    are partners too) and clustering (their share of all pairs of its partners; null for one).

    High clustering marks a project of several repositories, low clustering one that links
    projects. Every pair points to its repository with more partners, and only pairs that
    point away from the same repository are put together. With n pairs no repository has more
    than sqrt(2 n) of those, so a hub that everyone uses does not pair all its partners.
    """
    pairs = stored(pairs.select("repo_a", "repo_b"), "pairs")
    both = pairs.unionAll(pairs.select("repo_b", "repo_a")).toDF("repo_name", "partner")
    # Repositories are numbered by their partners, so that pairs are put together as numbers.
    partners = both.groupBy("repo_name").agg(F.count("*").alias("partners")).orderBy("partners", "repo_name")
    partners = stored(partners.withColumn("number", F.monotonically_increasing_id()), "partners")
    ends = pairs
    for side in ("a", "b"):
        ends = ends.join(partners.select(F.col("repo_name").alias(f"repo_{side}"), F.col("number").alias(side)), f"repo_{side}")
    pointed = stored(ends.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")), "pointed")
    wedges = pointed.withColumnRenamed("high", "mid").join(pointed, "low").where("mid < high")
    closed = wedges.join(pointed.withColumnRenamed("low", "mid"), ["mid", "high"], "left_semi")
    corners = closed.select(F.explode(F.array("low", "mid", "high")).alias("number"))
    found = partners.join(corners.groupBy("number").agg(F.count("*").alias("triangles")), "number", "left")
    found = found.select("repo_name", "partners", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
    possible = F.col("partners") * (F.col("partners") - 1) / 2
    return found.withColumn("clustering", F.when(F.col("partners") > 1, F.col("triangles") / possible))


REPO_TRIANGLES_SQL = f"""
WITH pairs AS ({REPOS_USED_TOGETHER_SQL}),
e AS (SELECT repo_a AS repo_name, repo_b AS partner FROM pairs UNION ALL SELECT repo_b, repo_a FROM pairs),
t AS (SELECT x.repo_name, count(*) AS triangles FROM e x JOIN e y ON x.repo_name = y.repo_name AND x.partner < y.partner
      JOIN e z ON z.repo_name = x.partner AND z.partner = y.partner GROUP BY 1)
SELECT repo_name, count(*) AS partners, coalesce(any_value(triangles), 0) AS triangles,
       CASE WHEN count(*) > 1 THEN coalesce(any_value(triangles), 0) / (count(*) * (count(*) - 1) / 2) END AS clustering
FROM e LEFT JOIN t USING (repo_name) GROUP BY 1
"""
