"""Score documents by masked pseudo-likelihood.

A small network, trained in numpy, predicts every character from the two on each side of
it. A text's score is the sum of the log-probabilities that it gives to its characters.

The network is trained on the counts of all windows of five characters in the corpus, which
Spark sums up. The windows are dealt to shards of a fixed size, so there are more of them in
a larger corpus. In each round every shard trains a copy of the weights on all its windows,
and the copies are averaged.

The alphabet grows with the corpus: every character found has a symbol of its own, so digits
and the letters of rare scripts are told apart. Characters beyond its bound, and those that
the corpus lacks, are hashed into buckets. Workers score each distinct window of a few texts
once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.batches import TEXTS_AT_ONCE, map_batches
from eventlake.sources.scratch import stored

BITS = 12  # five symbols fit into 64 bits
SYMBOLS = 1 << BITS  # text edge, buckets, and the characters of the alphabet
EDGE = 0
BUCKETS = 64
FIRST = 1 + BUCKETS  # the commonest character's symbol
HIDDEN = 48
SHARD = 100_000  # distinct windows of a shard
ROUNDS = 5
BATCH = 2048
LEAST_STEPS = 60  # of a shard in a round, where a small corpus has few windows
PARTS = 64  # in which the copies of the weights are averaged
RATE = 0.01
SEED = 7


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _chunks(batch: pa.RecordBatch) -> Iterator[list[str]]:
    for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
        yield [text or "" for text in batch.column("text").slice(start, TEXTS_AT_ONCE).to_pylist()]


def learn_alphabet(documents: DataFrame) -> str:
    """The characters of all texts, lower-cased, most frequent first. Only a corpus with more
    than SYMBOLS - FIRST of them leaves its rarest to the buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                counts = np.bincount(_codes("".join(chunk).lower()))
                found = counts.nonzero()[0]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found], pa.int64())], names=["code", "count"])

    counts = map_batches(documents.select("text"), count, "code bigint, count bigint")
    most = counts.groupBy("code").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "code").limit(SYMBOLS - FIRST)
    return "".join(chr(row["code"]) for row in most.collect())


@functools.lru_cache(maxsize=1)
def _symbol_of(alphabet: str) -> np.ndarray:
    table = (1 + np.arange(0x110000) * 0x9E3779B1 % 0xFFFFFFFB % BUCKETS).astype(np.int16)
    for i, character in enumerate(alphabet):
        for form in {character, character.upper()}:
            if len(form) == 1:
                table[ord(form)] = i + FIRST
    return table


def windows(text: str, alphabet: str) -> np.ndarray:
    """One number per character: its symbol in the lowest bits, above it those of the two
    characters before and the two after."""
    symbols = np.pad(_symbol_of(alphabet)[_codes(text)], 2, constant_values=EDGE).astype(np.int64)
    n = len(symbols) - 4
    number = symbols[:n]
    for neighbour in (symbols[1 : n + 1], symbols[3 : n + 3], symbols[4:], symbols[2 : n + 2]):
        number = number << BITS | neighbour
    return number


def count_windows(documents: DataFrame, alphabet: str) -> DataFrame:
    """window and count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, 2_000) for b in batches for start in range(0, b.num_rows, 2_000)):
            parts = [windows(text, alphabet) for chunk in _chunks(batch) for text in chunk]
            found, counts = np.unique(np.concatenate([np.empty(0, np.int64), *parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts, pa.int64())], names=["window", "count"])

    return map_batches(documents.select("text"), count, "window bigint, count bigint").groupBy("window").agg(F.sum("count").alias("count"))


class Network:
    """Neighbour embeddings, summed, through tanh to a softmax over the symbols."""

    def __init__(self, weights: list[np.ndarray] | None = None, symbols: int = SYMBOLS):
        rng = np.random.default_rng(SEED)
        shapes = [*[(symbols, HIDDEN)] * 4, (HIDDEN,), (HIDDEN, symbols), (symbols,)]
        self.weights = weights or [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]

    @property
    def symbols(self) -> int:
        return len(self.weights[-1])

    @staticmethod
    def neighbours(contexts: np.ndarray) -> list[np.ndarray]:
        return [contexts >> BITS * k & SYMBOLS - 1 for k in (3, 2, 1, 0)]

    def forward(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the log-probability of every symbol in each context."""
        *embed, bias, out, out_bias = self.weights
        hidden = np.tanh(sum(own[part] for own, part in zip(embed, self.neighbours(contexts), strict=True)) + bias)
        logits = hidden @ out + out_bias
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def train(self, found: np.ndarray, counts: np.ndarray, seed: int) -> None:
        """Adam steps in batches over all windows, weighted by their counts. Windows above the
        mean count come several times with a part of it, so that no batch hangs on a few."""
        rng = np.random.default_rng(seed)
        times = -(-counts * len(counts) // counts.sum())
        found, shares = np.repeat(found, times), np.repeat(counts / times, times).astype(np.float32)
        passes = -(-LEAST_STEPS * BATCH // len(found))
        order = np.concatenate([rng.permutation(len(found)) for _ in range(passes)])
        means = [np.zeros_like(w) for w in self.weights]
        squares = [np.zeros_like(w) for w in self.weights]
        for step, start in enumerate(range(0, len(order), BATCH), 1):
            drawn = order[start : start + BATCH]
            contexts, targets = found[drawn] >> BITS, found[drawn] & SYMBOLS - 1
            hidden, logs = self.forward(contexts)
            error = np.exp(logs)
            error[np.arange(len(drawn)), targets] -= 1
            error *= (shares[drawn] / shares[drawn].sum())[:, None]
            back = error @ self.weights[-2].T * (1 - hidden * hidden)
            embed = [_sums(part, back, len(own)) for own, part in zip(self.weights, self.neighbours(contexts))]
            for w, m, v, g in zip(self.weights, means, squares, [*embed, back.sum(0), hidden.T @ error, error.sum(0)], strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def score(self, found: np.ndarray) -> np.ndarray:
        """The log-probability of the middle character of each window."""
        at_once = max(1, 4_000_000 // self.symbols)
        parts = [np.empty(0, np.float32)]
        for part in (found[start : start + at_once] for start in range(0, len(found), at_once)):
            contexts, place = np.unique(part >> BITS, return_inverse=True)
            parts.append(self.forward(contexts)[1][place, part & SYMBOLS - 1])
        return np.concatenate(parts)


def _sums(symbols: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` symbols the sum of its rows."""
    order = np.argsort(symbols, kind="stable")
    own, starts = np.unique(symbols[order], return_index=True)
    sums = np.zeros((size, rows.shape[1]), np.float32)
    sums[own] = np.add.reduceat(rows[order], starts)
    return sums


def _average(copies: pa.Table) -> pa.Table:
    """One part of the weights, averaged over the shards' copies by their windows' counts."""
    copies = copies.sort_by([("total", "ascending"), ("weights", "ascending")])
    mean = np.average([np.frombuffer(w, np.float32) for w in copies.column("weights").to_pylist()], axis=0, weights=copies.column("total").to_numpy())
    return pa.table({"part": copies.column("part")[:1], "weights": [mean.astype(np.float32).tobytes()]})


def train_network(counted: DataFrame, rounds: int = ROUNDS, shard_size: int = SHARD) -> Network:
    """Train on all windows (window, count). Only one set of weights comes to the driver."""
    counted = stored(counted.select("window", "count"), "windows")
    size, last = counted.agg(F.count("*"), F.max(F.col("window").bitwiseAND(SYMBOLS - 1))).first()
    shards = max(1, -(-size // shard_size))
    shard = F.pmod(F.xxhash64("window"), F.lit(shards)).cast("int")
    dealt = counted.withColumn("shard", shard).repartitionByRange(shards, "shard")
    network = Network(symbols=max(last or 0, FIRST) + 1)
    for turn in range(rounds):
        weights = network.weights

        def train(key, table):
            table = table.sort_by("window")
            own = Network([w.copy() for w in weights])
            counts = table.column("count").to_numpy()
            own.train(table.column("window").to_numpy(), counts, SEED + turn * shards + key[0].as_py())
            parts = np.array_split(np.concatenate([w.ravel() for w in own.weights]), PARTS)
            return pa.table({"part": range(PARTS), "total": [int(counts.sum())] * PARTS, "weights": [part.tobytes() for part in parts]})

        copies = dealt.groupBy("shard").applyInArrow(train, "part bigint, total bigint, weights binary")
        parts = copies.groupBy("part").applyInArrow(_average, "part bigint, weights binary").orderBy("part").collect()
        if not parts:
            break
        mean = np.concatenate([np.frombuffer(p["weights"], np.float32) for p in parts])
        cuts = np.cumsum([w.size for w in weights])[:-1]
        network = Network([part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(mean, cuts), weights, strict=True)])
    return network


def score(documents: DataFrame, network: Network, alphabet: str) -> DataFrame:
    """doc_id, n_tokens (characters), log_likelihood (their sum) and mean_log_likelihood of
    every row. A null or empty text has no tokens, a sum of 0 and a null mean; null and
    repeated ids stay as they are."""
    alphabet = alphabet[: network.symbols - FIRST]  # the rest goes to the buckets

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = [], []
            for chunk in _chunks(batch):
                parts = [windows(text, alphabet) for text in chunk]
                found, place = np.unique(np.concatenate(parts), return_inverse=True)
                logs = network.score(found)[place]
                ends = np.cumsum([len(part) for part in parts])
                sums += [float(own.sum(dtype=np.float64)) for own in np.split(logs, ends[:-1])]
                sizes += map(len, parts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())], names=["doc_id", "n_tokens", "log_likelihood"])

    schema = documents.select("doc_id").schema.add("n_tokens", "long").add("log_likelihood", "double")
    scored = map_batches(documents.select("doc_id", "text"), add_up, schema)
    return scored.withColumn("mean_log_likelihood", F.expr("try_divide(log_likelihood, n_tokens)"))


def document_likelihood(spark, sf_dir: str) -> DataFrame:
    """Train on all documents and score each of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    alphabet = learn_alphabet(documents)
    return score(documents, train_network(count_windows(documents, alphabet)), alphabet)
