"""Near copies by SimHash fingerprints.

A text's shingles vote on each of 64 bits, so texts that share most shingles get fingerprints
that differ in few bits. Fingerprints with at most three different bits are linked. Cut into
six blocks, two such fingerprints agree in three blocks at least, so those that agree in any
three blocks are brought together and their Hamming distance decides.

Where thousands agree in the same three blocks, the bits outside of these are cut into six
blocks and matched again. At most 2^16 different fingerprints can then meet in one place, so
no group of near copies, whatever its size, is gathered whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.batches import map_batches, texts
from eventlake.llm.components import connected
from eventlake.sources.scratch import stored

WORDS = 3
SEED = 42
DISTANCE = 3
BLOCKS = 6
CROWD = 1_000  # fingerprints in one place before it is divided further
PIECE = 1 << 20

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_WHITE_SPACE = re.compile(rb"\s")


def _word_lists(data: bytes) -> Iterator[list[bytes]]:
    """The words in turn, about PIECE bytes at a time; each list starts with the last words
    of the one before, so that together they hold every shingle once."""
    start, before = 0, []
    while start < len(data):
        cut = _WHITE_SPACE.search(data, min(start + PIECE, len(data)))
        end = cut.start() if cut else len(data)
        words = before + data[start:end].split()
        yield words
        start, before = end + 1, words[1 - WORDS :]


def fingerprint(text: str) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included; 0 without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for words in _word_lists(text.encode().lower()):
        if len(words) < WORDS:
            continue
        ends = np.cumsum([len(word) + 1 for word in words])
        starts = [0, *ends[:-WORDS].tolist()]
        joined = b" ".join(words)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[WORDS - 1 :] - 1).tolist(), strict=True)]
        columns = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(column, minlength=256) @ _BITS_OF_BYTE for column in columns.T])
        total += len(hashes)
    if not total and words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed integer) of every row."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text) for text in texts(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], names=["doc_id", "fingerprint"])

    return map_batches(documents.select("doc_id", "text"), summarize, documents.select("doc_id").schema.add("fingerprint", "long"))


def _masks(bits: list[int]) -> list[int]:
    """For each choice of BLOCKS - DISTANCE blocks of the given bits, a mask of these blocks."""
    blocks = [sum(1 << bit for bit in part.tolist()) for part in np.array_split(bits, BLOCKS)]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS - DISTANCE)]


def _signed(masks: list[int]) -> Column:
    return F.array(*[F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in masks])


def ties(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all distinct fingerprints which are linked directly or in a chain,
    one for each fingerprint but the first of every chain."""
    left, edge, found = np.unique(members.view(np.uint64)), [], []
    while len(left):
        if not edge:
            edge, left = [left[0]], left[1:]
        own = edge.pop()
        near = np.bitwise_count(left ^ own) <= DISTANCE
        if near.any():
            new, left = left[near], left[~near]
            found.append((np.full(len(new), own), new))
            edge.extend(new)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
    return a, b


def link(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct values of `fingerprint` as all links would."""
    place = ["mask", "shared"]
    first = _masks(list(range(64)))
    second = [[mask | more for more in _masks([bit for bit in range(64) if not mask >> bit & 1])] for mask in first]
    placed = fingerprints.select("fingerprint", F.posexplode(_signed(first)).alias("choice", "mask"))
    placed = placed.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
    crowds = stored(placed.groupBy(*place).agg(F.count("*").alias("size")).where(F.col("size") > CROWD).select(*place), "crowds")
    finer = F.explode(F.get(F.array(*map(_signed, second)), F.col("choice"))).alias("mask")
    divided = placed.join(crowds, place, "left_semi").select("fingerprint", finer)
    divided = divided.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
    together = placed.join(crowds, place, "left_anti").select("fingerprint", *place).unionAll(divided)
    groups = together.groupBy(*place).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ties(members.values.to_numpy()) for members in batch.column("members")]
            a, b = (np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return map_batches(groups.select("members"), compare, "a bigint, b bigint")


def group_near_copies(documents: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row.

    component_id is the lowest doc_id that links reach, the row's own included. Only A-Z are
    lower-cased; words are separated by ASCII white space. A text under three words is one
    shingle. Null, empty and wordless texts have the fingerprint zero and are alike. Repeated
    rows and ids stay as they are; a component without any doc_id has a null component_id.
    """
    rows = stored(fingerprint_texts(documents), "fingerprints")
    unique = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "distinct-fingerprints")
    parts = connected(link(unique)).withColumnRenamed("node", "fingerprint")
    unique = unique.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = unique.groupBy("component").agg(F.min("lowest").alias("component_id"))
    placed = rows.join(unique.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")
    return placed.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are linked."""
    return group_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
