"""Running totals over large groups, and keys that tell repeated rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BLOCK = 20_000


def block_count(rows: int) -> int:
    """Blocks of about ROWS_PER_BLOCK rows each."""
    return max(1, -(-rows // ROWS_PER_BLOCK))


def shuffled(seed: int, *keys: str) -> Column:
    """A seeded pseudo-random fraction in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") / F.lit(float(1 << 53))


def running_total(rows: DataFrame, group: str, block: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the group's earlier rows by (block, order).

    Each block is summed first and the block sums are accumulated, so a group with a
    third of all rows is still spread over its blocks; no task sorts a whole group.
    """
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, block).agg(F.sum(value).alias("in_block"))
    bases = sums.select(group, block, F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("base"))
    total = F.col("base") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return rows.join(bases, [group, block]).withColumn(name, total).drop("base")


def numbered(documents: DataFrame, **measures: Column) -> DataFrame:
    """One row per document row: `row` (all its columns), `id_key`, `source_key` (text,
    never null), `copy` (1, 2 and so on among rows that repeat both) and the measures.

    The three keys name a row, so a plan made from a few columns can be joined back to
    whole documents. Without `row` in the result, no text is shuffled.
    """
    own = Window.partitionBy("id_key", "source_key").orderBy("text_key")
    return documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.xxhash64("text").alias("text_key"),
        *[column.alias(name) for name, column in measures.items()],
    ).withColumn("copy", F.row_number().over(own)).drop("text_key")
