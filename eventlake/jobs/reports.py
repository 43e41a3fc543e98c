"""Report jobs: data quality of landed pages and the stored table, activity analytics
over the stored table and the archive, graph analytics and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.inputs import Inputs
from eventlake.operators import activity, archive, graph, learn, pushes, quality, suggest, trends


# --- landed pages -----------------------------------------------------------------------


def page_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page keys landed more than once."""
    return quality.page_replays(Inputs(spark, data_dir).pages())


def pagination_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events read twice within one poll because pages shifted."""
    return quality.pagination_drift(Inputs(spark, data_dir).pages())


def cross_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events listed by more than one organization's feed."""
    return quality.cross_feed_events(Inputs(spark, data_dir).pages())


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events first seen after a later poll had already run: late arrivals."""
    return quality.late_events(Inputs(spark, data_dir).pages())


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed summary of landed pages and events."""
    return quality.feed_health(Inputs(spark, data_dir).pages())


def reread_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feed's polls re-read events of earlier polls."""
    return quality.reread_ratio(Inputs(spark, data_dir).pages())


def repo_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose repository name differs between landed copies."""
    return quality.repo_renames(Inputs(spark, data_dir).pages())


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the delay from event creation to first landing, per feed."""
    return quality.ingest_latency(Inputs(spark, data_dir).pages())


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request checked against landed pages, saved cursors and stored rows."""
    inputs = Inputs(spark, data_dir)
    return quality.request_coverage(inputs.requests(), inputs.pages(), inputs.cursors(), inputs.table())


def archive_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived event as the feeds showed it one day after it happened."""
    inputs = Inputs(spark, data_dir)
    return pushes.state_as_of(inputs.archive(), inputs.pages())


def contributor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, watchers that became forkers and contributors within 30 days."""
    return trends.contributor_funnel(Inputs(spark, data_dir).archive())


def volume_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting levels of each organization's daily event volume."""
    return trends.volume_levels(Inputs(spark, data_dir).archive())


def repos_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of repositories that at least five of the same people work in."""
    inputs = Inputs(spark, data_dir)
    return graph.repos_used_together(inputs.archive(), inputs.labels())


def repo_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the repositories that share people with a repository work together."""
    return graph.repo_triangles(repos_used_together(spark, data_dir))


def release_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every release with the commits and contributors since the release before."""
    return pushes.release_notes(Inputs(spark, data_dir).archive())


# --- stored table -----------------------------------------------------------------------


def stored_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once and how their copies differ."""
    return quality.stored_duplicate_ids(Inputs(spark, data_dir).table())


def date_partition_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose date is not the UTC day of their time."""
    return quality.date_partition_mismatch(Inputs(spark, data_dir).table())


def org_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, users and repositories per stored organization."""
    return activity.org_daily_activity(Inputs(spark, data_dir).table())


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity by organization, type and date, with every subtotal."""
    return activity.activity_cube(Inputs(spark, data_dir).table())


def type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each event type per stored organization."""
    return activity.type_mix(Inputs(spark, data_dir).table())


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most active repositories per stored organization."""
    return activity.top_repositories(Inputs(spark, data_dir).table())


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most active users per stored organization."""
    return activity.top_actors(Inputs(spark, data_dir).table())


def distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and events per stored organization."""
    return activity.distinct_actors(Inputs(spark, data_dir).table())


# --- archive ----------------------------------------------------------------------------


def feed_paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organization's archived events as newest-first pages of 100."""
    return archive.paginate(Inputs(spark, data_dir).archive())


def actor_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last activity, events, organizations and active days per account."""
    return archive.actor_activity_span(Inputs(spark, data_dir).archive())


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events by UTC weekday and hour."""
    return archive.activity_heatmap(Inputs(spark, data_dir).archive())


def actor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of accounts by the week of their first event."""
    return archive.cohort_retention(Inputs(spark, data_dir).archive())


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization-days far above the seven days before."""
    return archive.volume_anomalies(Inputs(spark, data_dir).archive())


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each account's archived events, split by gaps over 30 minutes."""
    return archive.actor_sessions(Inputs(spark, data_dir).archive())


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct accounts per organization and day."""
    return archive.approx_distinct_actors(Inputs(spark, data_dir).archive())


def approx_top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active repositories of the archive."""
    return archive.approx_top_repositories(Inputs(spark, data_dir).archive())


def repo_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories grouped into components linked by shared accounts."""
    return graph.repo_components(Inputs(spark, data_dir).archive())


def actor_repo_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts and repositories on their activity graph."""
    return graph.pagerank(Inputs(spark, data_dir).archive())


def actor_bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automation score of every archived account, learned from hand labels."""
    inputs = Inputs(spark, data_dir)
    return learn.bot_classifier(inputs.archive(), inputs.labels())


def actor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts clustered by activity profile."""
    return learn.actor_clusters(Inputs(spark, data_dir).archive())


def event_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event forecast per organization for the week after the archive ends."""
    return learn.volume_forecast(Inputs(spark, data_dir).archive())


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-aside landed events per feed, failing check and fetch day."""
    return quality.quarantine_summary(Inputs(spark, data_dir).pages())


def cursor_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed polls each request's saved cursor trails."""
    inputs = Inputs(spark, data_dir)
    return quality.cursor_staleness(inputs.requests(), inputs.pages(), inputs.cursors())


def actor_cross_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in several stored organizations and their share of each."""
    return activity.actor_cross_org(Inputs(spark, data_dir).table())


def org_repo_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active, new and last-seen repositories per stored organization."""
    return activity.org_repo_churn(Inputs(spark, data_dir).table())


def feed_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the delay from creation to first landing, per feed and day."""
    return quality.latency_trend(Inputs(spark, data_dir).pages())


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state in which each event was landed, with the time it was current."""
    return pushes.event_history(Inputs(spark, data_dir).pages())


def commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository from archived pushes, with their first push."""
    return pushes.commit_log(Inputs(spark, data_dir).archive())


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few people made half of each repository's pushes."""
    inputs = Inputs(spark, data_dir)
    return pushes.bus_factor(inputs.archive(), inputs.labels())


def repo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten repositories for every account that it is likely to work in next."""
    return suggest.repo_suggestions(Inputs(spark, data_dir).archive())
