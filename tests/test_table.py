"""The stored table: create, scan, upsert by id with partition rewrite, dedupe, recovery."""

import datetime as dt
import os
from collections import Counter

import pytest

from eventlake.plans import table as tbl
from eventlake.schema import TABLE
from eventlake.sources.tables import read_table



def _row(i, day, org="acme", user="u", repo="acme/r"):
    t = dt.datetime(2024, 1, day, 12, 0)
    return (i, repo, "PUSH", t, t.date(), user, org)


def _df(spark, rows):
    return spark.createDataFrame(rows, TABLE)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _dates_on_disk(store):
    return sorted(d for d in os.listdir(store.table) if d.startswith("date="))


def _files_in(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_create_then_scan_round_trip(spark, scratch):
    store = tbl.EventStore(scratch)
    rows = [_row(1, 1), _row(1, 1), _row(2, 2, user=None)]
    tbl.create(spark, store, _df(spark, rows))
    assert _rows(store.read(spark)) == Counter(rows)
    assert store.read(spark).columns == [f.name for f in TABLE.fields]
    assert _dates_on_disk(store) == ["date=2024-01-01", "date=2024-01-02"]
    with pytest.raises(tbl.TableExistsError):
        tbl.create(spark, store, _df(spark, rows))


def test_row_stays_in_its_stored_date_partition(spark, scratch):
    store = tbl.EventStore(scratch)
    t = dt.datetime(2024, 1, 2, 3, 0)
    tbl.create(spark, store, _df(spark, [(1, "r", "PUSH", t, dt.date(2024, 1, 1), "u", "acme")]))
    assert _dates_on_disk(store) == ["date=2024-01-01"]


def test_missing_and_empty_tables(spark, scratch):
    assert read_table(spark, os.path.join(scratch, "absent")).count() == 0
    os.makedirs(os.path.join(scratch, "empty"))
    empty = read_table(spark, os.path.join(scratch, "empty"))
    assert empty.count() == 0 and empty.schema == TABLE


def test_upsert_moves_row_and_empties_old_date(spark, scratch):
    store = tbl.EventStore(scratch)
    tbl.create(spark, store, _df(spark, [_row(1, 1), _row(2, 3)]))
    untouched = _files_in(os.path.join(store.table, "date=2024-01-03"))
    dates = tbl.upsert(spark, store, _df(spark, [_row(1, 2)]))
    assert [d.isoformat() for d in dates] == ["2024-01-01", "2024-01-02"]
    assert _rows(store.read(spark)) == Counter([_row(1, 2), _row(2, 3)])
    assert _files_in(os.path.join(store.table, "date=2024-01-03")) == untouched


def test_batch_wins_with_nulls_and_replaces_every_copy(spark, scratch):
    store = tbl.EventStore(scratch)
    tbl.create(spark, store, _df(spark, [_row(1, 1, org="a"), _row(1, 1, org="b"), _row(2, 1)]))
    tbl.upsert(spark, store, _df(spark, [_row(1, 1, org="c", user=None)]))
    assert _rows(store.read(spark)) == Counter([_row(1, 1, org="c", user=None), _row(2, 1)])


def test_upsert_is_idempotent_and_empty_batch_changes_nothing(spark, scratch):
    store = tbl.EventStore(scratch)
    tbl.create(spark, store, _df(spark, [_row(1, 1), _row(2, 2)]))
    batch = _df(spark, [_row(2, 3), _row(3, 1)])
    tbl.upsert(spark, store, batch)
    once = _rows(store.read(spark))
    tbl.upsert(spark, store, batch)
    assert _rows(store.read(spark)) == once
    assert tbl.upsert(spark, store, _df(spark, [])) == []
    assert _rows(store.read(spark)) == once


def test_uncommitted_staging_is_applied_by_the_next_run(spark, scratch):
    store = tbl.EventStore(scratch)
    tbl.create(spark, store, _df(spark, [_row(1, 1), _row(2, 2)]))
    # Stage a rewrite of 2024-01-01 as an interrupted run would leave it: complete, uncommitted.
    stage = f"{store.staging}/interrupted"
    _df(spark, [_row(1, 2)]).write.partitionBy("date").parquet(f"{stage}/data")
    spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),)], "date date").write.parquet(f"{stage}/_dates")
    _df(spark, [_row(1, 2), _row(2, 2)]).where("id = 2").write.mode("append").parquet(f"{stage}/data/date=2024-01-02")
    assert tbl.recover(spark, store) == 1
    assert _rows(store.read(spark)) == Counter([_row(1, 2), _row(2, 2)])
    assert tbl.recover(spark, store) == 0


def test_dedupe_keeps_one_row_per_id_and_rewrites_only_repeated_dates(spark, scratch):
    store = tbl.EventStore(scratch)
    tbl.create(spark, store, _df(spark, [_row(1, 1), _row(1, 1), _row(2, 2, org="a"), _row(2, 2, org="b"), _row(3, 3)]))
    untouched = _files_in(os.path.join(store.table, "date=2024-01-03"))
    tbl.dedupe(spark, store)
    rows = store.read(spark).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3]
    assert {tuple(r) for r in rows} <= {_row(1, 1), _row(2, 2, org="a"), _row(2, 2, org="b"), _row(3, 3)}
    assert _files_in(os.path.join(store.table, "date=2024-01-03")) == untouched


def test_id_ranges_leave_out_the_widest_gaps(spark):
    def ranges(ids, most):
        return tbl.id_ranges(spark.createDataFrame([(i,) for i in ids], "id long"), most)

    assert ranges([], 3) == []
    assert ranges([7, 7], 3) == [(7, 7)]
    ids = [5, 900_000, *range(10**12, 10**12 + 50), 2 * 10**12]
    assert ranges(ids, 3) == [(5, 900_000), (10**12, 10**12 + 49), (2 * 10**12, 2 * 10**12)]
    assert ranges(ids, 1) == [(5, 2 * 10**12)]


def test_rows_are_shuffled_once_for_an_upsert(spark, scratch, monkeypatch):
    store, plans = tbl.EventStore(scratch), []
    real = tbl._write

    def write(rows, path, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        real(rows, path, *args, **kwargs)

    monkeypatch.setattr(tbl, "_write", write)
    tbl.create(spark, store, _df(spark, [_row(1, 1), _row(2, 2)]))
    tbl.upsert(spark, store, _df(spark, [_row(2, 3), _row(3, 1)]))
    dealt = [plan.count("REBALANCE_PARTITIONS") for plan in plans]
    assert dealt == [1, 1, 0] and "Exchange" not in plans[2]  # create; stage, copy


def test_date_range_reads_only_partitions_in_range(spark, scratch):
    store = tbl.EventStore(scratch)
    tbl.create(spark, store, _df(spark, [_row(1, 1), _row(2, 2), _row(3, 3)]))
    df = store.read_dates(spark, "2024-01-02", "2024-01-03")
    assert sorted(r.id for r in df.collect()) == [2, 3]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-02" in plan.replace("19724", "2024-01-02")
