"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Copies of a text count as one text. The texts go down trees of chosen paths: each node
samples one shingle of every set, the least under a random order, and texts that share it
stay together. Two sets of similarity s stay together with probability s at each step,
others soon part. Where few texts are left, all pairs are compared. A text goes down more
trees if a partner at the least similarity may have been missed in the first ones.

Comparisons in the trees use MinHash sketches and only gather likely groups. Within these,
exact similarities of the whole sets decide, in blocks that are spread over tasks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from eventlake.llm.batches import map_batches, plain_words, runs, texts
from eventlake.llm.components import connected
from eventlake.sources.scratch import stored

SIMILARITY = 0.8
RECALL = 0.99
WORDS = 5
DEPTH = 6
LOWER_STEPS = [(1, 2), (3, 4, 5)]  # those after the first, as they are taken together
TREES_AT_ONCE = 6
TREES = 18  # enough for RECALL even where every leaf is DEPTH steps down
SKETCH = 128  # at least DEPTH values for each tree
SLACK = 0.1  # about three standard errors of a sketch's estimate
LEAF = 200
BLOCK = 400

_MIX = np.uint32(0x9E3779B1)
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, SKETCH, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def shingles(words: list[bytes]) -> np.ndarray:
    """Distinct 32-bit hashes of all runs of five words; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint32)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    width = min(WORDS, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint32)
    for k in range(width):
        mixed = (mixed ^ mixed >> np.uint32(15)) * _MIX + hashes[k : k + len(mixed)]
    mixed = (mixed ^ mixed >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    return np.unique(mixed ^ mixed >> np.uint32(13))


def sketch(members: np.ndarray) -> np.ndarray:
    """The least value of the set under each of SKETCH random orders."""
    least = np.full(SKETCH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(members), 4096):
        values = members[start : start + 4096] * _FACTORS
        values ^= values >> np.uint32(15)
        least = np.minimum(least, (values * _MIX).min(axis=1))
    return least.view(np.int32)


def sketch_texts(documents: DataFrame) -> DataFrame:
    """doc_id, text_id (64-bit hash of the words; null if there is none) and sketch."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketches = [], []
            for text in texts(batch):
                words = plain_words(text)
                digest = hashlib.blake2b(b" ".join(words), digest_size=8).digest()
                ids.append(int.from_bytes(digest, "little", signed=True) if words else None)
                sketches.append(sketch(shingles(words)))
            values = np.concatenate(sketches) if sketches else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * SKETCH), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.int64()), lists], names=["doc_id", "text_id", "sketch"])

    schema = documents.select("doc_id").schema.add("text_id", "long").add("sketch", ArrayType(IntegerType()))
    return map_batches(documents.select("doc_id", "text"), summarize, schema)


def _cut(together: DataFrame, sketches: DataFrame) -> list[DataFrame]:
    """Leaves (leaf, text_id) for the texts of large nodes (node, text_id, size, first), which
    went the same way in every step, so that no pair in a node is left out.

    A node is cut into blocks. Its first text is in each of them and ties together all texts
    like it. Every text unlike the first one also meets all others, block by block.
    """
    blocks = F.ceil(F.col("size") / LEAF)
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    together = together.select("node", "text_id", "size", "first", F.pmod(F.xxhash64("text_id"), blocks).alias("block"))
    firsts = together.where("text_id = first").withColumn("block", F.explode(every))
    leaf = F.xxhash64("node", "block").alias("leaf")
    leaves = [together.where("text_id != first").select(leaf, "text_id"), firsts.select(leaf, "text_id")]

    patterns = firsts.join(sketches, "text_id").select("node", "block", F.col("sketch").alias("pattern"))
    same = F.aggregate(F.zip_with("sketch", "pattern", lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, b: a + b)
    unlike = together.join(sketches, "text_id").join(patterns, ["node", "block"]).where(same < (SIMILARITY - SLACK) * SKETCH)
    unlike = stored(unlike.select("node", "text_id", "size"), "unlike")
    if not unlike.isEmpty():
        parts = unlike.groupBy("node", "size").agg(F.ceil(F.count("*") / LEAF).alias("parts")).withColumn("block", F.explode(every)).drop("size")
        pair = F.xxhash64("node", "block", "part").alias("leaf")
        others = together.join(parts, ["node", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        own = unlike.withColumn("block", F.explode(every)).join(parts, ["node", "block"]).withColumn("part", F.pmod(F.xxhash64("text_id", "node"), "parts"))
        leaves += [others.select(pair, "text_id"), own.select(pair, "text_id")]
    return leaves


def _descend(paths: DataFrame, trees: range) -> tuple[list[DataFrame], DataFrame]:
    """Send texts (text_id, sketch) down some trees.

    Returns the leaves with more than one text (leaf, text_id) and, for every text that
    went below the first level, how much that raises the logarithm of its odds to miss a
    partner (text_id, odds).
    """
    steps = [F.slice("sketch", tree * DEPTH + 1, DEPTH) for tree in trees]
    live = paths.select("text_id", F.posexplode(F.array(*steps)).alias("tree", "path"))
    live = live.withColumn("node", F.xxhash64(F.col("tree") + trees.start, F.col("path")[0]))
    sizes = live.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    live = stored(live.join(sizes, "node"), "paths")
    leaves = [live.where(F.col("size") <= LEAF).select(F.col("node").alias("leaf"), "text_id")]

    live, deeper = live.where(F.col("size") > LEAF), []
    for steps in LOWER_STEPS:
        # Several steps are taken at once; a text stops at its first small node.
        nodes = [F.col("node")]
        for step in steps:
            nodes.append(F.xxhash64(nodes[-1], F.col("path")[step]))
        live = live.select("text_id", "tree", "path", F.posexplode(F.array(*nodes[1:])).alias("step", "node")).withColumn("step", F.col("step") + steps[0])
        sizes = live.groupBy("node").agg(F.count("*").alias("size"), F.min("text_id").alias("first"))
        ends = live.join(sizes, "node").where((F.col("size") <= LEAF) | (F.col("step") == steps[-1]))
        ends = ends.groupBy("text_id", "tree").agg(F.min(F.struct("step", "node", "size", "first", "path")).alias("end"))
        ends = stored(ends.select("text_id", "tree", "end.*"), "paths")
        leaves.append(ends.where(F.col("size").between(2, LEAF)).select(F.col("node").alias("leaf"), "text_id"))
        deeper.append(ends.where(F.col("size") <= LEAF))
        live = ends.where(F.col("size") > LEAF)
        if live.isEmpty():
            break
    else:
        leaves += _cut(live, paths)
        deeper.append(live)
    below = deeper[0]
    for more in deeper[1:]:
        below = below.unionAll(more)
    odds = F.array(*[F.lit(math.log(1 - SIMILARITY**depth) - math.log(1 - SIMILARITY)) for depth in range(1, DEPTH + 1)])
    return leaves, below.groupBy("text_id").agg(F.sum(odds[F.col("step")]).alias("odds"))


def _likely(leaves: DataFrame, sketches: DataFrame) -> DataFrame:
    """Edges (a, b) that tie together the texts of each leaf whose sketches are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in runs(batches, "leaf"):
            ids = leaf.column("text_id").to_numpy()
            values = leaf.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
            alike = np.array([(values == own).mean(axis=1) >= SIMILARITY - SLACK for own in values])
            first = ids[_groups(alike)]
            tied = first != ids
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(first[tied])], names=["a", "b"])

    rows = leaves.join(sketches, "text_id").select("leaf", "text_id", "sketch")
    return map_batches(rows.repartition("leaf").sortWithinPartitions("leaf"), compare, "a bigint, b bigint")


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it is connected to."""
    group = np.full(len(linked), -1)
    for row in range(len(linked)):
        if group[row] < 0:
            reached = np.zeros(len(linked), bool)
            edge = np.array([row])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            group[reached] = row
    return group


def similar(sets: list[np.ndarray], least: float = SIMILARITY) -> np.ndarray:
    """Which pairs of sets have at least the given Jaccard similarity, exactly."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[member] > 1
    owner, member = owner[shared], (np.cumsum(counts > 1) - 1)[member[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    for start in range(0, int(member[-1]) + 1 if len(member) else 0, 4096):
        low, high = np.searchsorted(member, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[low:high], member[low:high] - start] = 1
        common += part @ part.T
    both = sizes[:, None] + sizes[None, :] - common
    linked = common >= least * both - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _link(groups: DataFrame, documents: DataFrame) -> DataFrame:
    """text_id, first (a text that it is connected to, or itself) and links, for texts
    (doc_id, text_id, copies, component, size): exact comparisons within each component.

    A component is cut into blocks; a task compares two of them, so that its memory is
    bounded. Only counts and one tie per text come out.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("text_id"), blocks)
    rows = documents.select("doc_id", "text").join(groups, "doc_id").dropDuplicates(["text_id"])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(plain_words(text)).tobytes() for text in texts(batch)]
            kept = ["text_id", "copies", "component", "own", "blocks"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sets, pa.binary())], names=[*kept, "members"])

    rows = rows.select("text_id", "copies", "component", own.alias("own"), blocks.alias("blocks"), "text")
    rows = map_batches(rows, to_sets, "text_id bigint, copies bigint, component bigint, own bigint, blocks bigint, members binary")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("pair")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "pair"):
            ids, copies, block = (table.column(c).to_numpy() for c in ("text_id", "copies", "own"))
            linked = similar([np.frombuffer(m, np.uint32) for m in table.column("members").to_pylist()])
            if block.min() != block.max():  # pairs within a block are compared elsewhere
                linked &= block[:, None] != block[None, :]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[_groups(linked)]), pa.array(linked @ copies)], names=["text_id", "first", "links"])

    rows = rows.select(pair, "text_id", "copies", "own", "members").repartition("pair").sortWithinPartitions("pair")
    return map_batches(rows, compare, "text_id bigint, first bigint, links bigint")


def join_similar(documents: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links of every row.

    n_links counts the other documents with a similarity of at least 0.8, copies included;
    class_id is the lowest doc_id among all documents that such links connect. Letter case
    and punctuation don't count. Texts under five words are alike only if all their words
    are. Null, empty and wordless texts have no links and, as all texts without any, their
    own doc_id as class. Rows that repeat an id count as copies; a null id can't be a class
    id if the class has others.
    """
    rows = stored(sketch_texts(documents), "sketches")
    unique = rows.where(F.col("text_id").isNotNull()).groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
    unique = stored(unique, "texts")
    sketches = unique.select("text_id", "sketch")
    leaves, below = _descend(sketches, range(TREES_AT_ONCE))
    # Trees so far with every leaf on the first level, and what deeper leaves add.
    unsure = below.where(F.col("odds") + TREES_AT_ONCE * math.log(1 - SIMILARITY) > math.log(1 - RECALL)).select("text_id")
    unsure = stored(sketches.join(unsure, "text_id"), "unsure")
    if not unsure.isEmpty():
        leaves += _descend(unsure, range(TREES_AT_ONCE, TREES))[0]
    together = leaves[0]
    for leaf in leaves[1:]:
        together = together.unionAll(leaf)
    likely = connected(_likely(together, sketches))
    sizes = likely.groupBy("component").agg(F.count("*").alias("size"))
    groups = likely.join(sizes, "component").select(F.col("node").alias("text_id"), "component", "size")
    links = stored(_link(groups.join(unique.select("text_id", "doc_id", "copies"), "text_id"), documents), "links")
    classes = connected(links.select(F.col("text_id").alias("a"), F.col("first").alias("b")))
    counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    texts_ = unique.select("text_id", "copies", F.col("doc_id").alias("lowest")).join(counts, "text_id", "left").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    texts_ = texts_.withColumn("component", F.coalesce("component", "text_id"))
    lowest = texts_.groupBy("component").agg(F.min("lowest").alias("class_id"))
    texts_ = texts_.join(lowest, "component").select("text_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    placed = rows.select("doc_id", "text_id").join(texts_, "text_id", "left")
    return placed.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the lowest doc_id,
    once. Rows with a null doc_id are kept."""
    others = stored(join_similar(documents).where("class_id != doc_id").select("doc_id").distinct(), "near-copies")
    kept = documents.join(others, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionAll(kept.where("doc_id is null"))


def similar_documents(spark, sf_dir: str) -> DataFrame:
    """Join all documents with each other."""
    return join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
