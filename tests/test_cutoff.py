"""Page cut-off on hand-made feeds: which ids a poll reads and the cursor it leaves."""

import pytest
from pyspark.sql import functions as F

from eventlake.operators import cursors as cur
from eventlake.operators import feed
from eventlake.schema import PAGE


def _event(i):
    return {"id": None if i is None else str(i), "type": "PushEvent", "repo": {"name": "acme/r"}, "actor": {"login": "u"}, "created_at": "2024-03-01T00:00:00Z"}


def _pages(spark, polls):
    rows = []
    for poll_id, pages in polls.items():
        for n, ids in enumerate(pages):
            rows.append(("acme", poll_id, n, None, [_event(i) for i in ids]))
    return spark.createDataFrame(rows, PAGE)


def _read(spark, polls, cursor):
    pages = _pages(spark, polls)
    requests = spark.createDataFrame([(1, "acme")], "org_rank long, feed_org string")
    start = spark.createDataFrame([(1, cursor)], "org_rank long, cursor_id long")
    _, poll_rows = feed.poll_cutoffs(pages, requests, start)
    kept = feed.kept_events(pages, poll_rows).where("valid").orderBy("poll_id", "page", "pos")
    ids = [r.event_id for r in kept.select("event_id").collect()]
    nxt = [r.latest_id for r in cur.advance(poll_rows).orderBy("poll_id").collect()]
    return ids, nxt


CASES = [
    ("stop page kept whole", [[9, 8, 7], [6, 5, 4], [3, 2, 1]], 5, [9, 8, 7, 6, 5, 4], 9),
    ("equality stops", [[9, 8, 7], [6, 5, 4]], 7, [9, 8, 7], 9),
    ("last is not lowest", [[9, 2, 8], [7, 6, 5], [4]], 5, [9, 2, 8, 7, 6, 5], 9),
    ("first page always read", [[9, 8, 7], [6, 5, 4]], 9, [9, 8, 7], 9),
    ("feed ends before cursor", [[9, 8, 7], [6]], 1, [9, 8, 7, 6], 9),
    ("cursor is first id, not highest", [[8, 9, 7], [6]], 20, [8, 9, 7], 8),
    ("no cursor reads all", [[9, 8, 7], [6]], None, [9, 8, 7, 6], 9),
    ("empty page neither fails nor stops", [[9, 8, 7], [], [6, 5, 4], [3]], 5, [9, 8, 7, 6, 5, 4], 9),
    ("page without valid events never stops", [[9, 8, 7], [None], [6, 5, 4], [3]], 5, [9, 8, 7, 6, 5, 4], 9),
]


@pytest.mark.parametrize("name,pages,cursor,ids,nxt", CASES, ids=[c[0] for c in CASES])
def test_single_poll(spark, name, pages, cursor, ids, nxt):
    got_ids, got_next = _read(spark, {1: pages}, cursor)
    assert got_ids == ids
    assert got_next == [nxt]


def test_empty_feed_reads_nothing_and_keeps_cursor(spark):
    got_ids, got_next = _read(spark, {1: [[]]}, 5)
    assert got_ids == [] and got_next == []


def test_cursor_passes_from_poll_to_poll(spark):
    # Poll 2 stops at the first id of poll 1 (12), not at the starting cursor.
    polls = {1: [[12, 11], [10, 3]], 2: [[14, 13], [12, 11], [10, 9]]}
    got_ids, got_next = _read(spark, polls, 3)
    assert got_ids == [12, 11, 10, 3, 14, 13, 12, 11]
    assert got_next == [12, 14]


def test_two_spellings_match_one_request(spark):
    pages = spark.createDataFrame(
        [("Acme", 1, 0, None, [_event(5)]), ("acme", 2, 0, None, [_event(6)]), ("other", 3, 0, None, [_event(7)])], PAGE
    )
    requests = spark.createDataFrame([(1, "ACME")], "org_rank long, feed_org string")
    _, polls = feed.poll_cutoffs(pages, requests, None)
    kept = feed.kept_events(pages, polls).where("valid")
    assert sorted(r.event_id for r in kept.collect()) == [5, 6]
    assert {r.org for r in kept.collect()} == {"ACME"}


def test_repeated_page_rows_count_once(spark):
    row = ("acme", 1, 0, None, [_event(5), _event(4)])
    pages = spark.createDataFrame([row, row], PAGE)
    assert feed.scan_full(pages).count() == 2
    assert feed.page_stats(pages).select("n_events", "n_valid", "last_id").first() == (2, 2, 4)


def test_null_events_list_is_an_empty_page(spark):
    pages = spark.createDataFrame([("acme", 1, 0, None, None)], PAGE)
    assert feed.scan_full(pages).count() == 0
    assert feed.page_stats(pages).select("n_events", "n_valid", "last_id").first() == (0, 0, None)


def test_quarantine_reports_first_failing_check(spark):
    # Deliberately broken events, made up for this test.
    events = [
        {"id": "x1", "type": None, "repo": None, "actor": None, "created_at": None},
        {"id": "7", "type": None, "repo": None, "actor": None, "created_at": "bad"},
        {"id": "8", "type": "PushEvent", "repo": None, "actor": None, "created_at": "2024-03-01 00:00:00Z"},
        {"id": "9", "type": "PushEvent", "repo": None, "actor": None, "created_at": "2024-03-01T00:00:00Z"},
    ]
    pages = spark.createDataFrame([("acme", 1, 0, None, events)], PAGE)
    rows = feed.quarantine(feed.scan_full(pages)).orderBy("pos").collect()
    assert [(r.pos, r.reason, r.raw_id) for r in rows] == [(0, "id", "x1"), (1, "type", "7"), (2, "created_at", "8")]
    conformed = feed.conform_report(feed.conform(feed.scan_full(pages))).orderBy("pos")
    assert [r.valid for r in conformed.collect()] == [False, False, False, True]
    assert conformed.where(F.col("pos") == 3).first()["user"] is None
