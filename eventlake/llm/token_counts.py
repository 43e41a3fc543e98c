"""Exact token counts of byte-level byte-pair encodings, without producing token ids.

A word starts as one symbol per byte. Its symbols form a linked list and its adjacent pairs
a heap by merge rank; the lowest-ranked pair is merged until none is left. Each merge
removes one symbol, so the count is the word's bytes minus its merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.batches import BYTE_CHARACTERS, Memo, map_batches, texts

# Unicode white space, as in the tokenizer's patterns (Python's \s has four more).
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token of the word pattern spans white space followed by text, other than one leading
# blank, so a text can be cut here first and each piece be looked up whole.
_PIECE = regex.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# The byte-level word pattern of the vocabulary's tokenizer.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PairMerger:
    """Counts tokens by the merges of a tokenizer file in the `tokenizers` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = {character: byte for byte, character in BYTE_CHARACTERS.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(a.translate(to_byte), b.translate(to_byte)): rank for rank, (a, b) in enumerate(pairs)}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = Memo(self.count_word)
        self.pieces = Memo(lambda piece: sum(map(self.words.__getitem__, _WORD.findall(piece))))

    def count_word(self, word: str) -> int:
        symbols = list(word.encode().decode("latin-1"))
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks = self.ranks
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        end = count
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = left + right, None
            count -= 1
            after[i] = k = after[j]
            if k != end:
                before[k] = i
                if (pair := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[pair], i, *pair))
            if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[pair], h, *pair))
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token, as by default."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.pieces.__getitem__, _PIECE.findall(part))) for part in parts)


@functools.lru_cache(maxsize=1)
def _merger(path: str) -> PairMerger:
    """One merger for all tasks of a worker process, so that it keeps the words it knows."""
    return PairMerger(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) of every
    row. A null text is empty and has no tokens; null and repeated ids stay as they are.
    `tokenizer` is the path of the tokenizer's file on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(tokenizer)
        for batch in batches:
            counts = pa.array([merger.count(text) for text in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = documents.select("doc_id", size, "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    counts = map_batches(rows, count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark, sf_dir: str) -> DataFrame:
    """Token counts of all documents by the byte-level 50k vocabulary in TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
