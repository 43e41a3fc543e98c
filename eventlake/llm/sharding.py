"""Cut documents into shards that all have the mixture of the whole.

Rows are shuffled within their source and ranked; the rank divided by the source's size is
a fraction that runs from 0 to 1 in every source. Sorted by that fraction, the sources
interleave in proportion, and any stretch of the order has about the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.placement import block_count, numbered, running_total, shuffled
from eventlake.sources.scratch import stored

SHARDS = 16
SEED = 29


def plan_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED, **measures) -> DataFrame:
    """Shard and slot of every document row: id_key, source_key, copy (the row's keys),
    the measures, shard (0 to shards - 1) and slot (from 0, without gaps in a shard).

    Shard sizes differ by one row at most. Null ids, texts and sources are rows like
    others, with null sources as one source; repeated rows each get their own place; no
    rows give no rows. Reruns give the same plan.
    """
    rows = stored(numbered(documents, **measures).drop("row"), "shard-rows")
    total = rows.count()
    blocks = block_count(total)
    rows = rows.withColumns({"turn": shuffled(seed, "id_key", "source_key", "copy"), "one": F.lit(1).cast("long"), "all": F.lit(0)})
    rows = rows.withColumn("block", F.floor(F.col("turn") * blocks))
    sizes = rows.groupBy("source_key").agg(F.count("*").alias("source_rows")).withColumn("offset", shuffled(seed, "source_key"))
    ranked = running_total(rows, "source_key", "block", ["turn", "id_key", "copy"], "one", "rank").join(sizes, "source_key")
    # The offset keeps sources of a few rows from all meeting at the same fraction.
    ranked = ranked.withColumn("fraction", (F.col("rank") + F.col("offset")) / F.col("source_rows")).drop("rank", "offset", "source_rows")
    ranked = ranked.withColumn("block", F.floor(F.col("fraction") * blocks))
    placed = running_total(ranked, "all", "block", ["fraction", "source_key", "turn", "id_key", "copy"], "one", "position")
    shard = F.expr(f"(position * {shards}) div {max(total, 1)}").cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / F.lit(shards)).cast("long")
    placed = placed.withColumn("shard", shard).withColumn("slot", F.col("position") - first)
    return placed.select("id_key", "source_key", "copy", *measures, "shard", "slot")


def shard_documents(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The documents with shard and slot, each partition holding a stretch of one shard in
    slot order. Input columns of those two names are replaced. See `plan_shards`."""
    plan = plan_shards(documents, shards, seed)
    placed = numbered(documents).join(plan, ["id_key", "source_key", "copy"]).select("row", "shard", "slot")
    stretch = F.floor(F.col("slot") / 5_000)
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("shard", "slot")]
    return placed.repartition("shard", stretch).sortWithinPartitions("shard", "slot").select(*kept, "shard", "slot")


def document_shards(spark, sf_dir: str) -> DataFrame:
    """Place all documents in 16 shards with row counts at most one apart: doc_id, size
    (bytes of the text plus 1), text_crc32 (a null text counts as no bytes), law, shard,
    slot and grown_shard (null: adding a shard moves rows between all shards)."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    plan = plan_shards(documents, doc_id=F.col("doc_id"), size=(F.octet_length(text) + 1).cast("long"), text_crc32=F.crc32(F.encode(text, "UTF-8")))
    return plan.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
