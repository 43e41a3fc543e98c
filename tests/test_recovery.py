"""A run stopped at any step and then rerun leaves the same table and cursor log as an
uninterrupted run."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventlake.jobs.inputs import Inputs
from eventlake.plans import ingest as ing
from eventlake.plans import table as tbl
from eventlake.sources.tables import read_cursors


class Stop(RuntimeError):
    pass


def _state(spark, store):
    table = Counter(tuple(r) for r in store.read(spark).collect())
    log = Counter(tuple(r) for r in read_cursors(spark, store.cursors).collect())
    quarantine = Counter(tuple(r) for r in spark.read.parquet(store.quarantine).collect())
    return table, log, quarantine


@pytest.fixture(scope="module")
def uninterrupted(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/odd")
    store = inputs.seeded_store("uninterrupted")
    ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    return _state(spark, store)


def _stop_in(monkeypatch, module, name, after=False):
    real = getattr(module, name)

    def stopped(*args, **kwargs):
        if after:
            real(*args, **kwargs)
        raise Stop(name)

    monkeypatch.setattr(module, name, stopped)


@pytest.mark.parametrize(
    "module,name,after",
    [
        (tbl, "_commit", False),  # staging written, nothing committed
        (tbl, "_commit", True),  # committed, staging not retired
        (tbl, "append_cursors", False),  # table written, cursors not appended
    ],
    ids=["before-commit", "after-commit", "before-cursors"],
)
def test_rerun_after_stop(spark, data_root, uninterrupted, monkeypatch, module, name, after):
    inputs = Inputs(spark, f"{data_root}/odd")
    store = inputs.seeded_store("interrupted")
    with monkeypatch.context() as m:
        _stop_in(m, module, name, after)
        with pytest.raises(Stop):
            ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    assert _state(spark, store) == uninterrupted


def test_stop_between_overwrite_and_emptying_dates(spark, data_root, uninterrupted, monkeypatch):
    inputs = Inputs(spark, f"{data_root}/odd")
    store = inputs.seeded_store("half-commit")
    real_touch = tbl.storage.touch

    def crash_on_marker(spark_, path):
        if path.endswith("_COMMITTED"):
            raise Stop("before commit marker")
        real_touch(spark_, path)

    with monkeypatch.context() as m:
        m.setattr(tbl.storage, "touch", crash_on_marker)
        with pytest.raises(Stop):
            ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    assert _state(spark, store) == uninterrupted


@pytest.mark.parametrize("name,after", [("create", False), ("create", True), ("set_aside", False), ("append_cursors", False), ("finish_run", False)])
def test_first_load_rerun_after_stop(spark, data_root, monkeypatch, name, after):
    inputs = Inputs(spark, f"{data_root}/odd")
    whole, stopped = (inputs.seeded_store("first", with_table=False, with_cursors=False) for _ in range(2))
    ing.ingest(spark, inputs.pages(), inputs.requests(), whole)
    with monkeypatch.context() as m:
        _stop_in(m, tbl, name, after)
        with pytest.raises(Stop):
            ing.ingest(spark, inputs.pages(), inputs.requests(), stopped)
    ing.ingest(spark, inputs.pages(), inputs.requests(), stopped)
    assert _state(spark, stopped) == _state(spark, whole)


def test_first_load_stopped_inside_the_table_write(spark, data_root, monkeypatch):
    inputs = Inputs(spark, f"{data_root}/odd")
    whole, stopped = (inputs.seeded_store("first", with_table=False, with_cursors=False) for _ in range(2))
    ing.ingest(spark, inputs.pages(), inputs.requests(), whole)
    real = tbl._layout
    with monkeypatch.context() as m:  # half of the rows reach the table before the stop
        m.setattr(tbl, "_layout", lambda rows: real(rows.where("id % 2 = 0")))
        _stop_in(m, tbl.storage, "delete_own")
        with pytest.raises(Stop):
            ing.ingest(spark, inputs.pages(), inputs.requests(), stopped)
    assert stopped.read(spark).count() > 0 and not stopped.exists(spark)
    ing.ingest(spark, inputs.pages(), inputs.requests(), stopped)
    assert _state(spark, stopped) == _state(spark, whole)


def test_a_run_for_other_feeds_leaves_a_stopped_run_to_be_made_up_for(spark, data_root, monkeypatch):
    inputs = Inputs(spark, f"{data_root}/odd")
    names = [r.feed_org for r in inputs.requests().orderBy("org_rank").collect()]
    first, second = (inputs.requests().where(F.col("feed_org").isin(part)) for part in (names[::2], names[1::2]))
    whole, stopped = (inputs.seeded_store("two-runs") for _ in range(2))
    ing.ingest(spark, inputs.pages(), second, whole)
    ing.ingest(spark, inputs.pages(), first, whole)
    with monkeypatch.context() as m:  # cursors are saved, so a plain rerun would read nothing
        _stop_in(m, tbl, "finish_run")
        with pytest.raises(Stop):
            ing.ingest(spark, inputs.pages(), first, stopped)
    ing.ingest(spark, inputs.pages(), second, stopped)
    (left,) = tbl.stopped_runs(spark, stopped).values()
    assert {r.feed_org for r in left.collect()} == set(names[::2])
    half = first.where(F.col("feed_org") == names[0])
    ing.ingest(spark, inputs.pages(), half, stopped)
    (left,) = tbl.stopped_runs(spark, stopped).values()
    assert {r.feed_org for r in left.collect()} == set(names[::2]) - {names[0]}
    ing.ingest(spark, inputs.pages(), first, stopped)
    assert tbl.stopped_runs(spark, stopped) == {}
    table, log, quarantine = _state(spark, stopped)
    assert set(log) == set(_state(spark, whole)[1]) and quarantine == _state(spark, whole)[2]
    assert table == _state(spark, whole)[0]


def test_unreadable_table_leaves_the_store_as_it_was(spark, data_root, scratch):
    inputs = Inputs(spark, f"{data_root}/odd")
    store = tbl.EventStore(scratch)
    ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    quarantined = spark.read.parquet(store.quarantine).count()
    cursors = read_cursors(spark, store.cursors).count()
    file = next(f for f in Path(store.table).rglob("part-*.parquet"))
    file.write_bytes(b"deliberately corrupted for this test")
    with pytest.raises(Exception, match="(?i)parquet|corrupt|file"):
        ing.ingest(spark, inputs.pages(), inputs.requests(), store)
    assert spark.read.parquet(store.quarantine).count() == quarantined
    assert read_cursors(spark, store.cursors).count() == cursors
