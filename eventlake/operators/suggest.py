"""Suggest repositories to accounts, learned from where accounts have been active.

An account mostly goes on to other repositories of the owners that it already works for, and
there to the popular ones. So the owners' repositories are ranked by their number of accounts,
and each account is offered the best of each owner that it does not know yet; the most popular
repositories of all fill the list.

An account that knows k repositories of an owner finds its ten best new ones among the first
k + 10, so it is joined with exactly those ranks. The work grows with the number of
(account, repository) pairs, and nothing is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.graph import activity_edges
from eventlake.session import materialize

SUGGESTIONS = 10
BLOCKS = 256  # tasks that can share the ranking of equally popular repositories
PARTS = 16  # tasks that can share the accounts that look up one rank


def _scopes() -> Column:
    """A repository counts among those of its owner ("owner/") and among all ("")."""
    return F.explode(F.array(F.lit(""), F.concat(F.substring_index("repo", "/", 1), F.lit("/")))).alias("scope")


def ranked_repositories(pairs: DataFrame) -> DataFrame:
    """scope, rank (from 1, by falling number of accounts), repo and accounts."""
    repos = pairs.groupBy("repo").agg(F.count("*").alias("accounts"))
    scoped = repos.select("repo", "accounts", _scopes()).withColumn("block", F.pmod(F.xxhash64("repo"), F.lit(BLOCKS)))
    block = ["scope", "accounts", "block"]
    earlier = Window.partitionBy("scope").orderBy(F.desc("accounts"), "block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = scoped.groupBy(*block).agg(F.count("*").alias("repos"))
    bases = sizes.select(*block, F.coalesce(F.sum("repos").over(earlier), F.lit(0)).alias("base"))
    rank = F.col("base") + F.row_number().over(Window.partitionBy(*block).orderBy("repo"))
    return scoped.join(bases, block).select("scope", rank.alias("rank"), "repo", "accounts")


def repo_suggestions(archive: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """`most` repositories for every account in which it has no event, best first: actor_login,
    rank, repo_name and score. Only accounts that know nearly all repositories get fewer.

    The score's whole part is the number of repositories that the account knows of the same
    owner, and its fraction grows with the repository's number of accounts.
    """
    pairs = materialize(activity_edges(archive))
    known = pairs.select("actor", _scopes()).groupBy("actor", "scope").agg(F.count("*").alias("known"))
    ranks = F.explode(F.sequence(F.lit(1).cast("long"), F.col("known") + F.lit(most))).alias("rank")
    part = F.pmod(F.xxhash64("actor"), F.lit(PARTS)).cast("int").alias("part")
    wanted = known.select("actor", "scope", F.when(F.col("scope") == "", 0).otherwise(F.col("known")).alias("of_owner"), part, ranks)
    offers = ranked_repositories(pairs).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    score = F.max(F.col("of_owner") + F.col("accounts") / (F.col("accounts") + 1)).alias("score")
    new = wanted.join(offers, ["scope", "rank", "part"]).join(pairs, ["actor", "repo"], "left_anti").groupBy("actor", "repo").agg(score)
    best = F.row_number().over(Window.partitionBy("actor").orderBy(F.desc("score"), "repo"))
    top = new.withColumn("rank", best).where(F.col("rank") <= most)
    return top.select(F.col("actor").alias("actor_login"), "rank", F.col("repo").alias("repo_name"), "score")
