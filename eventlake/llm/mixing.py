"""Mix sources to target weights along a curriculum.

Every source has a schedule: its weight at points of training progress, from 0 to 1, with
straight lines between them. The integral of the schedule is the source's share of the
mix. A source is read as a stream that repeats its shuffled documents; the word at which
a document comes up in the stream is the cumulative demand at which it is due, and
inverting the schedule's integral gives the training progress where that demand is met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.placement import WORD, block_count, numbered, running_total, shuffled
from eventlake.sources.scratch import stored

MOST_REPEATS = 3
SEED = 17

# Progress at which the integral of the schedule reaches `due` (a share of the whole).
# On a segment the integral is w0*x + slope*x*x/2, solved for x without cancellation.
_PROGRESS = """
aggregate(segments, struct(due * weight as rest, cast(null as double) as at),
  (a, s) -> if(a.at is null and a.rest <= s.area,
    struct(a.rest as rest, s.start + coalesce(try_divide(2 * a.rest, s.low + sqrt(greatest(s.low * s.low + 2 * s.slope * a.rest, 0D))), 0D) as at),
    struct(a.rest - s.area as rest, a.at as at)),
  a -> least(coalesce(a.at, 1D), 1D))
"""
_SEGMENTS = """
transform(sequence(1, size(knots) - 1), i -> struct(
  knots[i - 1].progress as start, knots[i - 1].weight as low,
  coalesce(try_divide(knots[i].weight - knots[i - 1].weight, knots[i].progress - knots[i - 1].progress), 0D) as slope,
  (knots[i].progress - knots[i - 1].progress) * (knots[i - 1].weight + knots[i].weight) / 2 as area))
"""


def cycling_schedules(documents: DataFrame) -> DataFrame:
    """Schedules for a table's sources: in code point order, null last, they weigh 1, 2, 3
    and again 1, 2, 3. Weight 3 fades during training, 1 grows, and 2 stays level; each
    schedule's integral is its weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    mean = ((F.row_number().over(order) - 1) % 3 + 1).cast("double")
    tilt = (F.lit(2.0) - mean) / 2
    knots = F.array(
        F.struct(F.lit(0.0).alias("progress"), (mean * (1 - tilt)).alias("weight")),
        F.struct(F.lit(1.0).alias("progress"), (mean * (1 + tilt)).alias("weight")),
    )
    return documents.select("source").distinct().select("source", knots.alias("knots"))


def source_targets(sizes: DataFrame, schedules: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Per source its size, target and schedule segments.

    All sizes together are shared by weight; a source takes at most `most` times its
    size, and the rest goes to the others by weight. Sources fill up in the order of
    limit to weight, so the level that the others reach follows from running sums. The
    two tables hold one row per source. A source without a schedule gets nothing.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")
    weights = schedules.select(key, F.expr(_SEGMENTS).alias("segments")).withColumn("weight", F.expr("aggregate(segments, 0D, (a, s) -> a + s.area)"))
    rows = sizes.join(weights, "source_key", "left").withColumns({"weight": F.coalesce("weight", F.lit(0.0)), "most": F.col("source_size") * F.lit(float(most))})
    rows = rows.withColumn("full_at", F.when(F.col("weight") > 0, F.expr("try_divide(most, weight)")).otherwise(F.lit(float("inf"))))
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", "source_key")
    filled = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumns({"demand": F.sum("source_size").over(everything) - filled, "open_weight": open_weight})
    rows = rows.withColumn("level", F.expr("try_divide(demand, open_weight)"))
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_key", "level"))).over(everything)["level"]
    target = F.when(F.col("weight") > 0, F.least("most", F.col("weight") * reached)).otherwise(F.lit(0.0))
    return rows.withColumn("target", target).select("source_key", "source_size", "target", "weight", "segments")


def plan_mix(documents: DataFrame, schedules: DataFrame, most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How often and when each document is trained on, one row per document row.

    Columns: doc_id, id_key, source_key, copy (the row's keys), size (words), source_size,
    target, taken (words, repeats counted) and positions (training progress of each time
    the document is taken; empty when it is not). Documents are taken whole: those that
    fit into the target in stream order, and one more that closes the gap best. A null
    text has size 0; null sources form one source; repeated rows count as rows of their own; no rows give
    no rows. Reruns give the same plan.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(numbered(documents, size=words, doc_id=F.col("doc_id")).drop("row"), "mix-sizes")
    rows = rows.withColumn("turn", shuffled(seed, "id_key", "source_key", "copy"))
    rows = rows.withColumn("block", F.floor(F.col("turn") * block_count(rows.count())))
    targets = source_targets(rows.groupBy("source_key").agg(F.sum("size").alias("source_size")), schedules, most)
    rows = running_total(rows, "source_key", "block", ["turn", "id_key", "copy"], "size", "before").join(targets, "source_key")
    # Whole passes over the source, then documents while they fit into what is left.
    passes = F.coalesce(F.floor(F.expr("try_divide(target, source_size)")), F.lit(0))
    rows = rows.withColumn("passes", passes).withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
    rows = rows.withColumn("fits", F.col("before") + F.col("size") <= F.col("left"))
    rows = stored(rows.drop("block", "turn"), "mix-order")
    rows = rows.join(_closing(rows), ["id_key", "source_key", "copy"], "left")
    times = F.when(F.col("target") > 0, F.col("passes") + (F.col("fits") | F.col("closes").isNotNull()).cast("int")).otherwise(0)
    due = "transform(sequence(0, int(times) - 1), k -> (k * source_size + before + size / 2) / target)"
    positions = F.expr(f"if(times > 0, transform({due}, due -> {_PROGRESS}), array())")
    taken = (F.col("times") * F.col("size")).alias("taken")
    return rows.withColumn("times", times).select("doc_id", "id_key", "source_key", "copy", "size", "source_size", "target", taken, positions.alias("positions"))


def _closing(rows: DataFrame) -> DataFrame:
    """Per source the one further document whose size comes nearest to the words that the
    fitting ones leave open, if taking it brings the source nearer to its target."""
    end = F.coalesce(F.max(F.when(F.col("fits"), F.col("before") + F.col("size"))), F.lit(0))
    open_words = rows.groupBy("source_key").agg((F.first("left") - end).alias("open"))
    # Of each size the first document will do, and a source has far fewer sizes than documents.
    further = rows.where(~F.col("fits")).groupBy("source_key", "size").agg(F.min(F.struct("id_key", "copy")).alias("first"))
    further = further.join(open_words, "source_key").withColumn("miss", F.abs(F.col("size") - F.col("open"))).where(F.col("miss") < F.col("open"))
    found = further.groupBy("source_key").agg(F.min(F.struct("miss", "first")).alias("nearest"))
    return found.select("source_key", "nearest.first.id_key", "nearest.first.copy", F.lit(True).alias("closes"))


def mix(documents: DataFrame, schedules: DataFrame, most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """The documents in training order: each as often as its source's target asks, sorted
    by position over all partitions, with the input's columns. See `plan_mix` for nulls,
    repeated rows and empty tables."""
    plan = plan_mix(documents, schedules, most, seed).where(F.size("positions") > 0)
    plan = plan.select("id_key", "source_key", "copy", "positions")
    taken = numbered(documents).join(plan, ["id_key", "source_key", "copy"])
    return taken.select("row", F.explode("positions").alias("position")).orderBy("position").select("row.*")


def document_mix(spark, sf_dir: str) -> DataFrame:
    """Mix all documents by cycling weights: doc_id, size, source_size, target, taken, and
    first_position, by which the rows are sorted (documents not taken come last)."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    plan = plan_mix(documents, cycling_schedules(documents))
    first = F.try_element_at("positions", F.lit(1)).alias("first_position")
    return plan.select("doc_id", "size", "source_size", "target", "taken", first).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
