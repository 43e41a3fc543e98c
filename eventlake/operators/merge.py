"""Upsert by event id: one row per id in the batch, matched and unmatched rows, the
date partitions an upsert touches, and what it changes.

The batch always wins: a batch row replaces every stored row of its id in all seven
columns, nulls included, and may move the id to another date or organization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.schema import TABLE_COLUMNS


def _freshness() -> Column:
    # Highest poll, then latest request, then earliest page and position.
    return F.struct(F.col("poll_id"), F.col("org_rank"), -F.col("page"), -F.col("pos"))


def dedup_batch(batch: DataFrame) -> DataFrame:
    """One stored row per id, from its freshest, latest-requested, earliest-placed copy.

    A hash aggregate with map-side partial aggregation: copies of one id are combined
    before the shuffle, so an id read by many polls costs one row per task.
    """
    kept = batch.groupBy("id").agg(F.max_by(F.struct(*TABLE_COLUMNS[1:]), _freshness()).alias("row"))
    return kept.select("id", *[F.col(f"row.{c}").alias(c) for c in TABLE_COLUMNS[1:]])


def dedup_report(batch: DataFrame) -> DataFrame:
    """Which occurrence of each id the dedup keeps, and how many there were."""
    kept = batch.groupBy("id").agg(
        F.max_by(F.struct("org_rank", "poll_id", "page", "pos"), _freshness()).alias("k"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return kept.select("id", "k.org_rank", "k.poll_id", "k.page", "k.pos", "n_copies")


def stored_ids(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct stored ids that are in the batch.

    The table's ids are semi-joined to the batch's, which Spark broadcasts when the batch
    is small, so the table is not shuffled; the result is no larger than the batch.
    """
    return target.select("id").join(batch.select("id"), "id", "left_semi").distinct()


def matched(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows whose id is stored: they replace the stored versions."""
    return batch.join(stored_ids(batch, target), "id", "left_semi").select(*TABLE_COLUMNS)


def not_matched(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows whose id is not stored: they are inserted."""
    return batch.join(stored_ids(batch, target), "id", "left_anti").select(*TABLE_COLUMNS)


def replaced_keys(target: DataFrame, batch: DataFrame) -> DataFrame:
    """(id, date) of stored rows whose id is in the batch; reads only those two columns."""
    return target.select("id", "date").join(batch.select("id"), "id", "left_semi")


def affected_dates(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Date partitions an upsert rewrites, with batch rows, replaced rows and rows after."""
    n_batch = batch.groupBy("date").agg(F.count(F.lit(1)).alias("n_batch"))
    n_replaced = replaced_keys(target, batch).groupBy("date").agg(F.count(F.lit(1)).alias("n_replaced"))
    dates = n_batch.join(n_replaced, "date", "full_outer")
    kept = target.select("id", "date").join(batch.select("id"), "id", "left_anti").join(dates.select("date"), "date", "left_semi")
    n_kept = kept.groupBy("date").agg(F.count(F.lit(1)).alias("n_kept"))
    out = dates.join(n_kept, "date", "left")
    return out.select(
        "date",
        F.coalesce("n_batch", F.lit(0)).alias("n_batch"),
        F.coalesce("n_replaced", F.lit(0)).alias("n_replaced"),
        (F.coalesce("n_batch", F.lit(0)) + F.coalesce("n_kept", F.lit(0))).alias("n_after"),
    )


def partition_moves(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored (id, date) pairs that the upsert moves to the batch row's other date."""
    stored = replaced_keys(target, batch).distinct()
    return (
        stored.join(batch.select("id", F.col("date").alias("new_date")), "id")
        .where(F.col("date") != F.col("new_date"))
        .select("id", F.col("date").alias("old_date"), "new_date")
    )


def upsert_changes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch id: insert, update with the names of changed columns, or unchanged."""
    compared = [c for c in TABLE_COLUMNS if c != "id"]
    # Only stored rows of batch ids take part (semi-join first, as in stored_ids).
    stored = target.join(batch.select("id"), "id", "left_semi").select(
        "id", F.lit(True).alias("s_present"), *[F.col(c).alias(f"s_{c}") for c in compared]
    )
    joined = batch.select(*TABLE_COLUMNS).join(stored, "id", "left")
    diff_flags = [
        F.max(F.when(F.col("s_present").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(1)).otherwise(F.lit(0))).alias(c)
        for c in compared
    ]
    per_id = joined.groupBy("id").agg(F.max(F.col("s_present").isNotNull().cast("int")).alias("stored"), *diff_flags)
    changed = F.array_sort(
        F.filter(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in compared]), lambda x: x.isNotNull())
    )
    return per_id.select(
        "id",
        F.when(F.col("stored") == 0, "insert").when(F.size(changed) == 0, "unchanged").otherwise("update").alias("action"),
        F.when(F.col("stored") == 0, F.array().cast("array<string>")).otherwise(changed).alias("changed"),
    )
