"""The stored event table: a Parquet dataset partitioned by `date`, under a root URI.

Layout under the root:
    org_events/   the table, one folder per date value
    cursors/      the append-only cursor log
    _runs/        the starting cursors of ingest runs that have not finished
    quarantine/   landed events set aside by validation
    daily_summary/  a summary by date, see plans/summary.py
    _staging/     one folder per upsert, holding the rewritten partitions
    _creating     marks a table whose first write has not finished

A new table is written in one go; a marker beside it tells that it is not complete yet, and
as long as the marker stands there is no table, so a rerun writes it again.

An upsert rewrites only the date partitions it touches. It first stages the new content
of those partitions with their date list (the list written last marks the staging as
complete), then copies the staged files into the table with dynamic partition overwrite and
empties the touched dates that end up without rows. Rows are shuffled once, when they are
staged: the copy keeps their layout. A run that finds a complete, uncommitted staging left
by an interrupted run applies it before doing anything else, so a rerun after a stop at any
step leaves the same table. One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schema import TABLE, TABLE_COLUMNS
from eventlake.sources import storage
from eventlake.sources.tables import read_cursors, read_table

_DATES_FILE = "_dates"
_FINISHED = "_FINISHED"
_COMMITTED = "_COMMITTED"

# Bloom filters let a lookup of single ids skip row groups whose id range holds them.
_ID_FILTERS = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
ID_RANGES = 20  # ranges of ids that a lookup pushes to the table's scan
_CELLS = 1_000


class TableExistsError(RuntimeError):
    pass


def in_dates(table: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose stored date lies in [start, end]."""
    return table.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


@dataclass(frozen=True)
class EventStore:
    """Paths of one stored event table and its side tables."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root.rstrip('/')}/org_events"

    @property
    def cursors(self) -> str:
        return f"{self.root.rstrip('/')}/cursors"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/_staging"

    @property
    def runs(self) -> str:
        return f"{self.root.rstrip('/')}/_runs"

    @property
    def creating(self) -> str:
        return f"{self.root.rstrip('/')}/_creating"

    def exists(self, spark: SparkSession) -> bool:
        return storage.exists(spark, self.table) and not storage.exists(spark, self.creating)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.table)

    def read_dates(self, spark: SparkSession, start: str, end: str) -> DataFrame:
        """Rows whose stored date lies in [start, end]; only those partitions are listed
        and read (the filter is on the partition column)."""
        return in_dates(read_table(spark, self.table), start, end)

    def read_cursor_log(self, spark: SparkSession) -> DataFrame:
        return read_cursors(spark, self.cursors)


def _layout(df: DataFrame) -> DataFrame:
    # REBALANCE lets adaptive execution split a date holding a large share of the rows
    # over several tasks and merge small dates, instead of one task per date.
    return df.select(*TABLE_COLUMNS).hint("rebalance", "date")


def create(spark: SparkSession, store: EventStore, rows: DataFrame) -> None:
    """Write rows as a new table, one folder per date value; fail if the table exists."""
    if store.exists(spark):
        raise TableExistsError(store.table)
    storage.touch(spark, store.creating)
    _write(_layout(rows), store.table, replace="static")
    storage.delete_own(spark, store.creating)


def _write(laid_out: DataFrame, path: str, replace: str = "dynamic", filters: bool = True) -> None:
    """Write rows by date as they are dealt out, in place of the same dates (`dynamic`) or of
    all that the path holds (`static`). Without `filters` single ids are found slowly."""
    writer = laid_out.write.mode("overwrite").options(**(_ID_FILTERS if filters else {}))
    writer.option("partitionOverwriteMode", replace).partitionBy("date").parquet(path)


def _starts(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema("feed_org string, cursor_id bigint").parquet(f"{run}/starts")


def stopped_runs(spark: SparkSession, store: EventStore) -> dict[str, DataFrame]:
    """Runs that saved their starting cursors and stopped before their end: folder -> the
    starting cursors (feed_org, cursor_id) of requests that no later run has finished."""
    found = {}
    for run in storage.list_children(spark, store.runs):
        if storage.exists(spark, f"{run}/starts/_SUCCESS") and not storage.exists(spark, f"{run}/{_FINISHED}"):
            found[run] = _starts(spark, run)
            if storage.exists(spark, f"{run}/done"):
                found[run] = found[run].join(spark.read.schema("feed_org string").parquet(f"{run}/done"), "feed_org", "left_anti")
    return found


def begin_run(spark: SparkSession, store: EventStore, starts: DataFrame) -> str:
    """Save the starting cursors (feed_org, cursor_id), so that a rerun reads the same pages."""
    run = f"{store.runs}/{uuid.uuid4().hex}"
    starts.select("feed_org", "cursor_id").hint("rebalance").write.parquet(f"{run}/starts")
    return run


def finish_run(spark: SparkSession, run: str, stopped: dict[str, DataFrame]) -> None:
    """Retire a run, and of stopped runs the requests that it has made up for."""
    own = _starts(spark, run).select("feed_org")
    for other, left in stopped.items():
        if left.join(own, "feed_org", "left_anti").isEmpty():
            storage.touch(spark, f"{other}/{_FINISHED}")
        elif not (made_up := left.join(own, "feed_org", "left_semi").select("feed_org")).isEmpty():
            made_up.hint("rebalance").write.mode("append").parquet(f"{other}/done")
    storage.delete_own(spark, run)


def append_cursors(spark: SparkSession, store: EventStore, rows: DataFrame) -> None:
    """Append cursor rows; existing log rows are never rewritten."""
    # REBALANCE (not coalesce) keeps the upstream work parallel and lets adaptive
    # execution merge the few output rows into few files.
    rows.select("feed_org", "latest_id", "poll_id").hint("rebalance").write.mode("append").parquet(store.cursors)


def set_aside(spark: SparkSession, store: EventStore, invalid: DataFrame) -> None:
    """Append invalid landed events with their reason to the quarantine folder.

    An occurrence is keyed by (poll_id, page, pos); keys already set aside are skipped,
    so a rerun appends nothing twice. Invalid events are rare, so the key lookup reads a
    small table.
    """
    keys = ["poll_id", "page", "pos"]
    rows = invalid.dropDuplicates(keys)
    if storage.has_data_files(spark, store.quarantine):
        done = spark.read.parquet(store.quarantine).select(*keys)
        rows = rows.join(done, keys, "left_anti")
    rows.hint("rebalance").write.mode("append").parquet(store.quarantine)


def _commit(spark: SparkSession, store: EventStore, stage: str) -> None:
    dates = [r[0] for r in spark.read.schema("date date").parquet(f"{stage}/{_DATES_FILE}").collect()]
    staged = read_table(spark, f"{stage}/data")
    _write(staged, store.table)
    with_rows = {r[0] for r in staged.select("date").distinct().collect()}
    empty = spark.createDataFrame([], TABLE).drop("date")
    for day in sorted(set(dates) - with_rows):
        # Dynamic overwrite leaves a partition without new rows untouched; a date whose
        # rows all moved elsewhere is emptied explicitly.
        empty.write.mode("overwrite").parquet(f"{store.table}/date={day.isoformat()}")
    storage.touch(spark, f"{stage}/{_COMMITTED}")


def recover(spark: SparkSession, store: EventStore) -> int:
    """Apply complete stagings that an interrupted run left uncommitted; returns how many."""
    applied = 0
    for stage in storage.list_children(spark, store.staging):
        complete = storage.exists(spark, f"{stage}/{_DATES_FILE}/_SUCCESS")
        committed = storage.exists(spark, f"{stage}/{_COMMITTED}")
        if complete and not committed:
            _commit(spark, store, stage)
            applied += 1
    return applied


def rewrite_dates(spark: SparkSession, store: EventStore, dates: list, new_rows: DataFrame) -> None:
    """Replace the content of the given date partitions with `new_rows` (staged first)."""
    if not dates:
        return
    stage = f"{store.staging}/{uuid.uuid4().hex}"
    _write(_layout(new_rows), f"{stage}/data", filters=False)  # read once, and whole
    spark.createDataFrame([(d,) for d in dates], "date date").repartition(1).write.parquet(f"{stage}/{_DATES_FILE}")
    _commit(spark, store, stage)
    storage.delete_own(spark, stage)


def id_ranges(ids: DataFrame, most: int = ID_RANGES) -> list[tuple[int, int]]:
    """At most `most` ranges that hold all values of the column `id`, without its widest gaps.

    A batch is mostly new ids and a few old ones of late events. Its ranges, pushed to the
    scan, let the table's row groups in between be skipped.
    """
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return []
    cell = F.expr(f"(id - {low}) div {(high - low) // _CELLS + 1}")
    cells = sorted(tuple(r) for r in ids.groupBy(cell.alias("cell")).agg(F.min("id").alias("low"), F.max("id").alias("high")).select("low", "high").collect())
    gaps = sorted(range(1, len(cells)), key=lambda i: cells[i - 1][1] - cells[i][0])[: most - 1]
    cuts = [0, *sorted(gaps), len(cells)]
    return [(cells[a][0], cells[b - 1][1]) for a, b in zip(cuts, cuts[1:])]


def in_ranges(ranges: list[tuple[int, int]]) -> Column:
    """Whether `id` lies in one of the ranges."""
    tests = [F.col("id") == low if low == high else F.col("id").between(low, high) for low, high in ranges]
    return reduce(Column.__or__, tests, F.lit(False))


def upsert(spark: SparkSession, store: EventStore, batch: DataFrame) -> list:
    """Upsert a batch holding one row per id; returns the rewritten dates.

    Touched dates are the batch's dates plus the stored dates of ids in the batch (an id
    may move between dates). Only those partitions are read and rewritten. The date list
    is bounded by the calendar, so it is collected to the driver.
    """
    recover(spark, store)
    if not store.exists(spark):
        create(spark, store, batch)
        return [r[0] for r in batch.select("date").distinct().collect()]
    target = store.read(spark)
    batch_ids = batch.select("id")
    ranges = id_ranges(batch_ids)
    if not ranges:
        return []
    candidates = target.select("id", "date").where(in_ranges(ranges))
    stored_dates = candidates.join(batch_ids, "id", "left_semi").select("date")
    dates = sorted(r[0] for r in batch.select("date").union(stored_dates).distinct().collect())
    if not dates:
        return []
    touched = target.where(F.col("date").isin(dates))
    new_rows = touched.join(batch_ids, "id", "left_anti").select(*TABLE_COLUMNS).unionByName(batch.select(*TABLE_COLUMNS))
    rewrite_dates(spark, store, dates, new_rows)
    return dates


def dedupe(spark: SparkSession, store: EventStore) -> list:
    """Rewrite the table so that each id is held once; only dates holding a repeated id
    are rewritten. Where copies differ, the one with the greatest values is kept."""
    recover(spark, store)
    table = store.read(spark)
    repeated = table.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    dup_rows = table.join(repeated, "id", "left_semi")
    dates = sorted(r[0] for r in dup_rows.select("date").distinct().collect())
    if not dates:
        return []
    survivors = dup_rows.groupBy("id").agg(F.max(F.struct(*TABLE_COLUMNS[1:])).alias("r")).select(
        "id", *[F.col(f"r.{c}").alias(c) for c in TABLE_COLUMNS[1:]]
    )
    others = table.where(F.col("date").isin(dates)).join(repeated, "id", "left_anti")
    rewrite_dates(spark, store, dates, others.select(*TABLE_COLUMNS).unionByName(survivors))
    return dates
