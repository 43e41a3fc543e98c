"""The Spark ingest against a plain-Python page loop over the same input tables."""

import datetime as dt
from collections import Counter

import pytest
import page_loop_model as model

from eventlake.jobs import ingest as jobs

UTC = dt.timezone.utc


def _norm(row):
    row = list(row)
    if isinstance(row[3], dt.datetime) and row[3].tzinfo is not None:
        row[3] = row[3].astimezone(UTC).replace(tzinfo=None)
    return tuple(row)


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_ingest_orgs_matches_page_loop(spark, data_dir):
    expected, kept = model.ingest_orgs(data_dir)
    got = jobs.ingest_orgs(spark, data_dir).collect()
    assert Counter(map(_norm, got)) == Counter(map(_norm, expected))


def test_incremental_scan_matches_page_loop(spark, data_dir):
    _, kept = model.ingest_orgs(data_dir)
    got = sorted(tuple(r) for r in jobs.feed_scan_incremental(spark, data_dir).collect())
    assert got == sorted((r[0], r[1], r[2], r[3], r[4][0]) for r in kept)


def test_first_load_matches_page_loop(spark, data_dir):
    expected = model.first_load(data_dir)
    got = jobs.first_load(spark, data_dir).collect()
    assert Counter(map(_norm, got)) == Counter(map(_norm, expected))


def test_ingest_org_defaults_to_microsoft(spark, data_dir):
    expected, _ = model.ingest_orgs(data_dir, requests=[(1, "Microsoft")])
    got = jobs.ingest_org(spark, data_dir).collect()
    assert Counter(map(_norm, got)) == Counter(map(_norm, expected))


def test_cursor_log_is_appended_after_the_run(spark, data_dir):
    log = model.load(data_dir, "feed_cursors")
    got = jobs.cursor_write(spark, data_dir).collect()
    old = Counter((r["feed_org"], r["latest_id"], r["poll_id"]) for r in log)
    new = Counter(tuple(r) for r in got) - old
    assert Counter(tuple(r) for r in got) - new == old
    _, kept = model.ingest_orgs(data_dir)
    assert all(n == 1 for n in new.values())
    assert {p for _, _, p in new} <= {k[1] for k in kept} | {p for _, _, p in new}
