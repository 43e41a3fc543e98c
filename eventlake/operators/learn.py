"""Models over per-account activity profiles: bot scoring, clustering, and a daily
volume forecast per organization.

Profiles are aggregates per account over its archived events (never its login text),
built with grouped aggregations, so a very active account is combined map-side. Models
are Spark ML estimators that train and score on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.events import utc_date, utc_hour
from eventlake.operators.archive import daily_org_counts
from eventlake.session import materialize, shuffle_partitions
from eventlake.sources.tables import distinct_archive

# Event types of the public activity API that get their own share in a profile; other
# names are counted together.
PROFILE_TYPES = [
    "PushEvent",
    "IssueCommentEvent",
    "PullRequestEvent",
    "WatchEvent",
    "CreateEvent",
    "IssuesEvent",
    "DeleteEvent",
    "PullRequestReviewEvent",
    "ForkEvent",
    "PullRequestReviewCommentEvent",
    "ReleaseEvent",
    "CommitCommentEvent",
    "GollumEvent",
    "MemberEvent",
    "PublicEvent",
]
HOLDOUT_FRACTION = 0.2  # share of labelled accounts kept out of training for evaluation
SEED = 7
CLUSTERS = 6
EVENTS_PER_PARTITION = 250_000  # archived events that one task of the profiles holds at a time
FORECAST_DAYS = 7
FORECAST_WEEKS = 8  # weeks of history that a forecast rests on


def activity_profiles(archive: DataFrame) -> DataFrame:
    """One row per account: volume, breadth, timing and type-mix features."""
    rows = distinct_archive(archive).where(F.col("actor_login").isNotNull())
    us = F.unix_micros("created_at")
    rows = rows.select(
        "actor_login",
        "repo_name",
        "org_login",
        "type",
        "created_at",
        us.alias("us"),
        utc_date("created_at").alias("day"),
        utc_hour("created_at").alias("hour"),
    )
    # Gaps between consecutive events of an account within one UTC day: the window is
    # split by day so one busy account is sorted in many tasks.
    w = Window.partitionBy("actor_login", "day").orderBy("us")
    timed = rows.drop("repo_name", "created_at").withColumns(
        {"log_gap": F.log1p((F.col("us") - F.lag("us").over(w)) / F.lit(1e6)), "opens_day": (F.row_number().over(w) == 1) & F.col("day").isNotNull()}
    )
    shares = [F.avg((F.col("type") == t).cast("double")).alias(f"share_{t}") for t in PROFILE_TYPES]
    base = timed.groupBy("actor_login").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("opens_day").alias("days"),
        F.expr("bit_count(coalesce(bit_or(shiftleft(1, hour)), 0))").alias("hours"),
        F.avg(F.col("org_login").isNull().cast("double")).alias("share_personal"),
        F.avg(((F.col("hour") < 6)).cast("double")).alias("share_night"),
        F.avg((F.weekday("day") >= 5).cast("double")).alias("share_weekend"),
        F.stddev_pop("hour").alias("hour_std"),
        F.avg("log_gap").alias("gap_mean"),
        F.stddev_pop("log_gap").alias("gap_std"),
        F.count("log_gap").alias("n_gaps"),
        *shares,
    )
    # Distinct values are counted apart, as their tables hold every value of every account
    # and would repeat all the averages with each.
    breadth = rows.groupBy("actor_login").agg(
        F.countDistinct("repo_name").alias("repos"), F.countDistinct("org_login").alias("orgs"), F.countDistinct("type").alias("types")
    )
    prof = base.join(breadth, "actor_login")
    return prof.select(
        "actor_login",
        F.log1p("events").alias("log_events"),
        F.log1p("repos").alias("log_repos"),
        F.log1p("orgs").alias("log_orgs"),
        (F.col("repos") / F.col("events")).alias("repos_per_event"),
        (F.col("orgs") / F.col("events")).alias("orgs_per_event"),
        F.col("types").cast("double").alias("types"),
        (F.col("events") / F.col("days")).alias("events_per_day"),
        F.col("hours").cast("double").alias("hours"),
        "share_personal",
        "share_night",
        "share_weekend",
        F.coalesce("hour_std", F.lit(0.0)).alias("hour_std"),
        F.coalesce("gap_mean", F.lit(0.0)).alias("gap_mean"),
        F.coalesce("gap_std", F.lit(0.0)).alias("gap_std"),
        (F.coalesce("n_gaps", F.lit(0)) / F.col("events")).alias("gap_share"),
        *[F.col(f"share_{t}") for t in PROFILE_TYPES],
    )


def stored_profiles(archive: DataFrame) -> DataFrame:
    """The materialized activity profiles. Their shuffles get more partitions than the session's
    once the archive is large, so that the memory of a task does not grow with it."""
    spark, needed = archive.sparkSession, 1 + archive.count() // EVENTS_PER_PARTITION
    with shuffle_partitions(spark, max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))):
        return materialize(activity_profiles(archive))


def feature_columns(profiles: DataFrame) -> list[str]:
    return [c for c in profiles.columns if c != "actor_login"]


def split_labels(labels: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Deterministic random split of labelled accounts into (train, holdout) by a hash."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "actor_login"), F.lit(1000)) / 1000.0
    marked = labels.withColumn("holdout", bucket < fraction)
    return marked.where(~F.col("holdout")).drop("holdout"), marked.where("holdout").drop("holdout")


def train_bot_model(profiles: DataFrame, train_labels: DataFrame):
    """Random forest on the profiles of labelled accounts, classes weighted equally."""
    data = profiles.join(train_labels.select("actor_login", F.col("is_bot").cast("double").alias("label")), "actor_login")
    share = data.agg(F.avg("label")).first()[0] or 0.5
    share = min(max(share, 1e-6), 1 - 1e-6)
    data = data.withColumn("weight", F.when(F.col("label") == 1.0, 0.5 / share).otherwise(0.5 / (1 - share)))
    assembler = VectorAssembler(inputCols=feature_columns(profiles), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", weightCol="weight", numTrees=200, maxDepth=6, seed=SEED, minInstancesPerNode=2
    )
    return Pipeline(stages=[assembler, forest]).fit(data)


def score_bots(model, profiles: DataFrame) -> DataFrame:
    """bot_score = the forest's probability of automation; is_bot when at least 0.5."""
    scored = model.transform(profiles).select("actor_login", vector_to_array("probability")[1].alias("bot_score"))
    return scored.select("actor_login", "bot_score", (F.col("bot_score") >= 0.5).alias("is_bot"))


def bot_classifier(archive: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every archived account, training on all but a held-out fifth of the labels."""
    profiles = stored_profiles(archive)
    train, _ = split_labels(labels)
    return score_bots(train_bot_model(profiles, train), profiles)


def balanced_accuracy(scored: DataFrame, labels: DataFrame) -> float:
    """Mean of recall on automation labels and recall on human labels."""
    joined = scored.join(labels.select("actor_login", F.col("is_bot").alias("truth")), "actor_login")
    row = joined.agg(
        F.avg(F.when(F.col("truth"), F.col("is_bot").cast("double"))).alias("tpr"),
        F.avg(F.when(~F.col("truth"), (~F.col("is_bot")).cast("double"))).alias("tnr"),
    ).first()
    return ((row["tpr"] or 0.0) + (row["tnr"] or 0.0)) / 2


def actor_clusters(archive: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """k-means on standardized activity profiles: actor_login, cluster, distance to centre."""
    profiles = stored_profiles(archive)
    assembler = VectorAssembler(inputCols=feature_columns(profiles), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    out = model.transform(profiles)
    centers = model.stages[-1].clusterCenters()
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    vec = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vec, F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return out.select("actor_login", F.col("cluster").cast("int"), dist.alias("distance"))


def volume_forecast(archive: DataFrame, horizon: int = FORECAST_DAYS, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Daily event forecast per organization for the `horizon` days after the archive ends.

    The forecast is the organization's mean over its last `weeks` weeks (zero-filled days
    included) plus the weekday's usual difference from it. That difference counts only as
    far as weekdays differ by more than their own scatter explains, so an organization
    without a weekly pattern gets its mean. level_7d is the mean of the last 7 days.
    """
    # One scalar: the last UTC day of the archive; every organization's series runs to it.
    end = archive.agg(F.max(utc_date("created_at"))).first()[0]
    recent = daily_org_counts(archive, until=end).where(F.col("day") > F.date_sub(F.lit(end), 7 * weeks))
    weekdays = recent.groupBy("org_login", F.weekday("day").alias("weekday")).agg(
        F.avg("events").alias("usual"), (F.var_samp("events") / F.count("*")).alias("scatter")
    )
    pattern = weekdays.groupBy("org_login").agg(F.expr("greatest(0D, 1 - try_divide(avg(scatter), var_samp(usual)))").alias("weight"))
    last_week = F.when(F.col("day") > F.date_sub(F.lit(end), 7), F.col("events"))
    levels = recent.groupBy("org_login").agg(F.avg("events").alias("level"), F.avg(last_week).alias("level_7d"))
    future = levels.join(pattern, "org_login").withColumn("day", F.explode(F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon))))
    out = future.withColumn("weekday", F.weekday("day")).join(weekdays, ["org_login", "weekday"], "left")
    seasonal = F.coalesce(F.col("weight") * (F.col("usual") - F.col("level")), F.lit(0.0))
    return out.select("org_login", "day", (F.col("level") + seasonal).alias("forecast"), "level_7d")
