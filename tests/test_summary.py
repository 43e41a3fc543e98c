"""The stored daily summary follows the table, whatever dates a run changes."""

from collections import Counter
from datetime import date, datetime

import pytest
from sql_compare import assert_same

from eventlake.jobs import ingest as ij
from eventlake.plans import summary
from eventlake.plans import table as tbl
from eventlake.schema import TABLE, TABLE_COLUMNS


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_refreshed_summary_matches_reference_sql(spark, data_root, sf):
    assert_same(ij.daily_summary_refresh(spark, f"{data_root}/{sf}"), f"{data_root}/{sf}", summary.DAILY_SUMMARY_SQL)


def _rows(spark, *events):
    made = [dict(id=i, repository=f"o/r{i}", type="PUSH", createdAt=datetime(2024, 3, day), date=date(2024, 3, day), user=None, org=org) for i, day, org in events]
    return spark.createDataFrame(made, TABLE).select(*TABLE_COLUMNS)


def test_only_changed_dates_are_rewritten(spark, scratch):
    store = tbl.EventStore(scratch)
    tbl.create(spark, store, _rows(spark, (1, 1, "a"), (2, 2, "a"), (3, 3, "a")))
    assert summary.refresh(spark, store) == [date(2024, 3, d) for d in (1, 2, 3)]
    assert summary.refresh(spark, store) == []
    tbl.upsert(spark, store, _rows(spark, (2, 3, "b")))  # the only event of the 2nd moves to the 3rd
    assert summary.refresh(spark, store) == [date(2024, 3, 2), date(2024, 3, 3)]
    assert summary.refresh(spark, store) == []
    got = Counter(tuple(r) for r in summary.read_summary(spark, store).collect())
    assert got == Counter(tuple(r) for r in summary.summarize(store.read(spark)).collect())
    assert {(r[0], r[1].day) for r in got} == {("a", 1), ("a", 3), ("b", 3)}


def test_refresh_completes_one_that_stopped_half_way(spark, scratch):
    store = tbl.EventStore(scratch)
    tbl.create(spark, store, _rows(spark, (1, 1, "a"), (2, 2, "a")))
    summary.refresh(spark, store)
    tbl.upsert(spark, store, _rows(spark, (1, 1, "b"), (2, 2, "b")))
    changed = summary.changed_dates(spark, store)
    first = date(2024, 3, 1)
    summary.rewrite(spark, store, {first: changed[first]})
    assert summary.refresh(spark, store) == [date(2024, 3, 2)]
    assert {r.org for r in summary.read_summary(spark, store).collect()} == {"b"}
