"""Language identification by rank-order profiles.

A language's profile ranks its most frequent character n-grams (one to three letters, with
word ends). A document's own ranking is compared with each profile: every n-gram counts
how far out of place it is, and the language with the least distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.batches import map_batches, texts

UNKNOWN = "und"
RANKS = 300
SAMPLE = 5_000
_GAP = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter, or a gap if it is no letter."""
    lowered = ((c, chr(c).lower()) for c in range(0x110000) if chr(c).isalpha())
    table = np.full(0x110000, _GAP, np.int64)
    for code, lower in lowered:
        table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text in code order, and their counts. An n-gram is the
    number that its letters' code points make, 21 bits each."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    letters = np.concatenate([[_GAP], letters, [_GAP]])
    gap = letters == _GAP
    kept = ~gap
    kept[1:] |= ~gap[:-1]  # of several gaps, the first
    letters = letters[kept]
    if len(letters) and letters[0] != _GAP:
        letters = np.concatenate([[_GAP], letters])
    gap = letters == _GAP
    pairs = letters[:-1] << 21 | letters[1:]
    triples = (pairs[:-1] << 21 | letters[2:])[~gap[1:-1]]
    return np.unique(np.concatenate([letters[~gap], pairs, triples]), return_counts=True)


def ranking(text: str, ranks: int = RANKS) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties in code order."""
    grams, counts = ngrams(text)
    if counts.max(initial=0) < 1 << 16:  # 16-bit numbers sort faster
        counts = counts.astype(np.uint16)
    order = np.argsort(np.iinfo(counts.dtype).max - counts, kind="stable")
    return grams[order[:ranks]]


def learn_profiles(labelled: DataFrame, ranks: int = RANKS, sample: int = SAMPLE) -> DataFrame:
    """Profiles (lang, gram, rank from 0) from rows with doc_id, text and lang.

    About `sample` documents per language are read, chosen by a hash of their id; whole
    texts count. Rows with a null text or language teach nothing.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    shares = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = rows.join(F.broadcast(shares), "lang").where(chance < F.col("share"))  # a row per language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
                by_lang.setdefault(lang, []).append(ngrams(text))
            for lang, found in by_lang.items():
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "count"])

    counts = map_batches(chosen.select("lang", "text"), count, "lang string, gram bigint, count bigint")
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return totals.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < ranks).select("lang", "gram", "rank")


class Profiles:
    """Profiles as one table: a row per language, a column per n-gram, ranks as values."""

    def __init__(self, rows: list[tuple[str, int, int]], ranks: int = RANKS):
        self.ranks = ranks
        self.langs = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.table = np.full((len(self.langs), len(self.grams) + 1), -1)
        for lang, gram, rank in rows:
            self.table[self.langs.index(lang), np.searchsorted(self.grams, gram)] = rank

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and 1 minus its share of the largest possible distance."""
        own = ranking(text, self.ranks)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[np.append(self.grams, -1)[at] != own] = len(self.grams)
        places = self.table[:, at]
        away = np.where(places < 0, self.ranks, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(away.argmin())
        return self.langs[best], 1.0 - float(away[best]) / (self.ranks * len(own))


def identify(documents: DataFrame, profiles: DataFrame, ranks: int = RANKS) -> DataFrame:
    """The input's doc_id, held_out and other columns but text, with lang_pred and score.

    Only the text decides. A null text, one without letters, and every text if there are
    no profiles get `und` with score 0. Equal distances go to the first language by code
    point. The profiles (`ranks` rows per language) are sent to all tasks.
    """
    known = Profiles([tuple(r) for r in profiles.select("lang", "gram", "rank").collect()], ranks)
    kept = [c for c in documents.columns if c not in ("text", "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.predict(text) for text in texts(batch)]
            columns = [*map(batch.column, kept), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    schema = documents.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return map_batches(documents.select(*kept, "text"), predict, schema)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predict every document's language: doc_id, held_out, lang_pred, score. Documents
    whose id hashes to 2 modulo 4 are held out of learning."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", "lang")
    return identify(rows.drop("lang"), learn_profiles(rows.where(~F.col("held_out"))))
