"""Repair of the stored table: rename chains, dates, repeated rows, and a second repair."""

import datetime as dt
from collections import Counter

from eventlake.plans import repair
from eventlake.plans import table as tbl
from eventlake.schema import PAGE, TABLE


def _row(i, repo, day, date=None, org="o"):
    at = dt.datetime(2024, 1, day, 12)
    return (i, repo, "PUSH", at, dt.date(2024, 1, date or day), "u", org)


def _page(poll, *events):
    landed = [(str(i), "PushEvent", (repo,), ("u",), "2024-01-01T00:00:00Z") for i, repo in events]
    return ("o", poll, 0, dt.datetime(2024, 2, poll), landed)


def test_repair_follows_renames_and_moves_dates(spark, scratch):
    store = tbl.EventStore(scratch)
    stored = [_row(1, "o/a", 1), _row(2, "o/a", 1), _row(2, "o/a", 1), _row(3, "o/b", 2, date=1), _row(4, "o/x", 3), _row(5, None, 4), _row(6, "o/a", 5), _row(6, "o/c", 5), _row(7, "o/e", 6, org="p")]
    tbl.create(spark, store, spark.createDataFrame(stored, TABLE))
    # a became b in poll 2 and c in poll 4; x shows up again after its event was seen as y.
    pages = spark.createDataFrame([_page(1, (1, "o/a"), (4, "o/x")), _page(2, (1, "o/b"), (4, "o/y")), _page(3, (8, "o/b"), (9, "o/x")), _page(4, (8, "o/c"), (9, None))], PAGE)
    assert [d.day for d in repair.repair(spark, store, pages)] == [1, 2, 5]
    expected = [_row(1, "o/c", 1), _row(2, "o/c", 1), _row(3, "o/c", 2), _row(4, "o/x", 3), _row(5, None, 4), _row(6, "o/c", 5), _row(7, "o/e", 6, org="p")]
    assert Counter(tuple(r) for r in store.read(spark).collect()) == Counter(expected)
    assert repair.repair(spark, store, pages) == []
