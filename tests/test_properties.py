"""Property tests on random small feeds and tables, against plain-Python loops."""

import datetime as dt
import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlake.operators import cursors as cur
from eventlake.operators import feed
from eventlake.plans import table as tbl
from eventlake.schema import PAGE, TABLE

ids = st.one_of(st.integers(min_value=1, max_value=40), st.none())
pages_st = st.lists(st.lists(ids, max_size=4), min_size=1, max_size=4)
polls_st = st.lists(pages_st, min_size=1, max_size=3)
cursor_st = st.one_of(st.none(), st.integers(min_value=0, max_value=45))

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _event(i):
    # None stands for an event with a malformed id, made up for the test.
    return {"id": "x" if i is None else str(i), "type": "PushEvent", "repo": None, "actor": None, "created_at": "2024-03-01T00:00:00Z"}


def _loop(polls, cursor):
    kept, nexts = [], []
    for poll_id, pages in enumerate(polls, start=1):
        first = None
        for n, page in enumerate(pages):
            valid = [i for i in page if i is not None]
            for pos, i in enumerate(page):
                if i is not None:
                    kept.append((poll_id, n, pos, i))
                    first = i if first is None else first
            if valid and cursor is not None and valid[-1] <= cursor:
                break
        if first is not None:
            cursor = first
            nexts.append((poll_id, first))
    return kept, nexts


@SLOW
@given(polls=polls_st, cursor=cursor_st)
def test_cutoff_equals_page_loop(spark, polls, cursor):
    rows = [("acme", poll_id, n, None, [_event(i) for i in page]) for poll_id, pages in enumerate(polls, start=1) for n, page in enumerate(pages)]
    pages = spark.createDataFrame(rows, PAGE)
    requests = spark.createDataFrame([(1, "acme")], "org_rank long, feed_org string")
    start = spark.createDataFrame([(1, cursor)], "org_rank long, cursor_id long")
    _, poll_rows = feed.poll_cutoffs(pages, requests, start)
    got = sorted((r.poll_id, r.page, r.pos, r.event_id) for r in feed.kept_events(pages, poll_rows).where("valid").collect())
    got_next = sorted((r.poll_id, r.latest_id) for r in cur.advance(poll_rows).collect())
    kept, nexts = _loop(polls, cursor)
    assert got == sorted(kept)
    assert got_next == nexts


table_rows = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 4), st.sampled_from(["a", "b"])), max_size=10)
batch_rows = st.dictionaries(st.integers(1, 12), st.tuples(st.integers(1, 4), st.sampled_from(["a", "c", None])), max_size=6)


def _row(i, day, user):
    t = dt.datetime(2024, 1, day, 12, 0)
    return (i, "r", "PUSH", t, t.date(), user, "acme")


@SLOW
@given(stored=table_rows, batch=batch_rows)
def test_upsert_equals_anti_join_plus_union(spark, stored, batch):
    store = tbl.EventStore(tempfile.mkdtemp(prefix="upsert-prop-"))
    before = [_row(i, d, u) for i, d, u in stored]
    tbl.create(spark, store, spark.createDataFrame(before, TABLE))
    rows = [_row(i, d, u) for i, (d, u) in batch.items()]
    tbl.upsert(spark, store, spark.createDataFrame(rows, TABLE))
    expected = Counter([r for r in before if r[0] not in batch] + rows)
    assert Counter(tuple(r) for r in store.read(spark).collect()) == expected
    tbl.upsert(spark, store, spark.createDataFrame(rows, TABLE))
    assert Counter(tuple(r) for r in store.read(spark).collect()) == expected
    dates_on_disk = {d[5:] for d in os.listdir(store.table) if d.startswith("date=")}
    with_rows = {r[4].isoformat() for r in expected}
    assert with_rows <= dates_on_disk
