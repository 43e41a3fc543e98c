"""Ingest runs on hand-made landed pages (JSON lines), one rule per case."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql.utils import AnalysisException

from eventlake.plans import ingest as ing
from eventlake.plans import table as tbl
from eventlake.sources.tables import read_cursors, read_pages, requests_frame

# Made-up events for the tests: ids, logins and repositories are invented.


def _event(i, day=1, hour=0, repo="repo-1", login="user-4", type_="PushEvent"):
    return {
        "id": str(i),
        "type": type_,
        "repo": {"name": repo},
        "actor": {"login": login},
        "created_at": f"2024-01-{day:02d}T{hour:02d}:00:00Z",
        "payload": {"ignored": True},
    }


def _land(folder, pages):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"pages-{len(os.listdir(folder))}.json")
    with open(path, "w") as f:
        for feed_org, poll_id, page, events in pages:
            f.write(json.dumps({"feed_org": feed_org, "poll_id": poll_id, "page": page, "events": events}) + "\n")
    return path


def _rows(spark, store):
    return sorted((r.id, r.repository, r.type, r.date.isoformat(), r.user, r.org) for r in store.read(spark).collect())


def _cursors(spark, store):
    return sorted((r.feed_org, r.latest_id, r.poll_id) for r in read_cursors(spark, store.cursors).collect())


def test_reference_page_first_load(spark, scratch):
    landing = os.path.join(scratch, "landing")
    e2 = _event(26734333844, type_="PushEvent", repo="facebook/repo-2")
    e2["actor"] = {"login": None}
    e2["created_at"] = "2024-01-01T23:59:59.999999Z"
    _land(landing, [("facebook", 1, 0, [_event(26734333845, day=2, hour=3, repo="facebook/repo-1", type_="PullRequestEvent"), e2])])
    store = tbl.EventStore(os.path.join(scratch, "root"))
    ing.first_load(spark, read_pages(spark, landing, fmt="json"), requests_frame(spark, ["facebook"]), store)
    assert _rows(spark, store) == [
        (26734333844, "facebook/repo-2", "PUSH", "2024-01-01", None, "meta"),
        (26734333845, "facebook/repo-1", "PULL_REQUEST", "2024-01-02", "user-4", "meta"),
    ]
    created = {r.id: r.createdAt for r in store.read(spark).collect()}
    assert created[26734333844] == dt.datetime(2024, 1, 1, 23, 59, 59, 999000)
    assert _cursors(spark, store) == [("facebook", 26734333845, 1)]
    with pytest.raises(tbl.TableExistsError):
        ing.first_load(spark, read_pages(spark, landing, fmt="json"), requests_frame(spark, ["facebook"]), store)


def test_labels_keep_the_requested_spelling(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, [("microsoft", 1, 0, [_event(5)]), ("Facebook", 2, 0, [_event(6)])])
    store = tbl.EventStore(os.path.join(scratch, "root"))
    ing.ingest(spark, read_pages(spark, landing, fmt="json"), requests_frame(spark, ["Microsoft", "Facebook"]), store)
    assert [(r[0], r[5]) for r in _rows(spark, store)] == [(5, "Microsoft"), (6, "Facebook")]
    assert _cursors(spark, store) == [("Facebook", 6, 2), ("Microsoft", 5, 1)]


def test_default_organization_is_microsoft(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, [("MICROSOFT", 1, 0, [_event(5)]), ("google", 2, 0, [_event(6)])])
    store = tbl.EventStore(os.path.join(scratch, "root"))
    ing.ingest_org(spark, read_pages(spark, landing, fmt="json"), store)
    assert [(r[0], r[5]) for r in _rows(spark, store)] == [(5, "Microsoft")]


def test_same_id_on_two_pages_and_in_two_feeds(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(
        landing,
        [
            ("a", 1, 0, [_event(9, repo="first"), _event(8)]),
            ("a", 1, 1, [_event(8, repo="shifted"), _event(7)]),
            ("b", 2, 0, [_event(7, repo="from-b")]),
        ],
    )
    store = tbl.EventStore(os.path.join(scratch, "root"))
    ing.ingest(spark, read_pages(spark, landing, fmt="json"), requests_frame(spark, ["a", "b"]), store)
    rows = {r[0]: (r[1], r[5]) for r in _rows(spark, store)}
    assert rows == {9: ("first", "a"), 8: ("repo-1", "a"), 7: ("from-b", "b")}
    assert _cursors(spark, store) == [("a", 9, 1), ("b", 7, 2)]


def test_empty_first_load_then_a_normal_poll(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, [("acme", 1, 0, [])])
    store = tbl.EventStore(os.path.join(scratch, "root"))
    ing.ingest(spark, read_pages(spark, landing, fmt="json"), requests_frame(spark, ["acme"]), store)
    assert _rows(spark, store) == [] and _cursors(spark, store) == []
    _land(landing, [("acme", 2, 0, [_event(3), _event(2)]), ("acme", 2, 1, [_event(1)])])
    ing.ingest(spark, read_pages(spark, landing, fmt="json"), requests_frame(spark, ["acme"]), store)
    assert [r[0] for r in _rows(spark, store)] == [1, 2, 3]
    assert _cursors(spark, store) == [("acme", 3, 2)]


def test_second_run_resumes_from_saved_cursor(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, [("acme", 1, 0, [_event(5, repo="old"), _event(4)]), ("acme", 1, 1, [_event(3)])])
    store = tbl.EventStore(os.path.join(scratch, "root"))
    def pages():
        return read_pages(spark, landing, fmt="json")

    ing.ingest(spark, pages(), requests_frame(spark, ["acme"]), store)
    # Next poll re-reads id 5 with a new repository name; its first page holds the cursor.
    _land(landing, [("acme", 2, 0, [_event(7), _event(6), _event(5, repo="renamed")]), ("acme", 2, 1, [_event(4, repo="never")])])
    ing.ingest(spark, pages(), requests_frame(spark, ["acme"]), store)
    rows = {r[0]: r[1] for r in _rows(spark, store)}
    assert rows[5] == "renamed" and rows[4] == "repo-1" and rows[7] == "repo-1"
    assert _cursors(spark, store) == [("acme", 5, 1), ("acme", 5, 1), ("acme", 7, 2)]


def test_corrupt_cursor_log_fails_the_run_without_writing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(landing, [("acme", 1, 0, [_event(5)])])
    store = tbl.EventStore(os.path.join(scratch, "root"))
    ing.ingest(spark, read_pages(spark, landing, fmt="json"), requests_frame(spark, ["acme"]), store)
    before = _rows(spark, store)
    # Deliberately corrupt file in the cursor log, made up for this test.
    with open(os.path.join(store.cursors, "part-corrupt.parquet"), "w") as f:
        f.write("not parquet")
    _land(landing, [("acme", 2, 0, [_event(6)])])
    with pytest.raises(Exception):
        ing.ingest(spark, read_pages(spark, landing, fmt="json"), requests_frame(spark, ["acme"]), store)
    assert _rows(spark, store) == before


def test_malformed_landed_json_fails_the_read(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "bad.json"), "w") as f:
        f.write('{"feed_org": "acme", "poll_id": "not a number", "page": 0, "events": []}\n')
    with pytest.raises(Exception):
        read_pages(spark, landing, fmt="json").collect()


def test_missing_cursor_log_reads_empty(spark, scratch):
    assert read_cursors(spark, os.path.join(scratch, "none")).count() == 0
    with pytest.raises(AnalysisException):
        spark.read.parquet(os.path.join(scratch, "none")).count()
