"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import re

import pytest

from eventlake.jobs import ingest as ij
from eventlake.jobs import reports as rj
from eventlake.operators import feed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_fields(plan, key):
    return [m.strip() for m in re.findall(key + r": (\[[^\]]*\]|struct<[^ ]*)", plan)]


def test_org_filter_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(ij.org_filter(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(org,meta)" in plan


def test_latest_event_id_reads_two_columns(spark, data_root):
    plan = _plan(ij.latest_event_id(spark, f"{data_root}/sf0.001"))
    assert _scan_fields(plan, "ReadSchema") == ["struct<id:bigint,org:string>"]


def test_an_ingest_run_never_looks_for_repeated_pages(spark, data_root, monkeypatch):
    def unused(*_):
        raise AssertionError("the batch collapses copies by id")

    monkeypatch.setattr(feed, "distinct_pages", unused)
    for job in (ij.ingest_orgs, ij.cutoff_stats, ij.feed_gaps, ij.fetch_totals, ij.feed_scan_incremental):
        assert job(spark, f"{data_root}/odd").count() > 0


def test_landed_events_are_scanned_once(spark, data_root):
    plan = _plan(ij.feed_scan_full(spark, f"{data_root}/odd"))
    assert sum("events:" in schema for schema in _scan_fields(plan, "ReadSchema")) == 1


def test_payload_is_never_read(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in [ij.feed_scan_full(spark, d), ij.page_stats(spark, d), rj.actor_activity_span(spark, d), rj.feed_paginate(spark, d)]:
        plan = _plan(df)
        assert "payload" not in "".join(_scan_fields(plan, "ReadSchema"))


@pytest.mark.parametrize(
    "job",
    [ij.feed_scan_incremental, ij.batch_dedup, ij.upsert_changes, ij.affected_dates, rj.feed_health, rj.late_events, rj.actor_sessions, rj.volume_anomalies, rj.org_daily_activity],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation_in_plans(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
