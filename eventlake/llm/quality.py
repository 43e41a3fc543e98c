"""Quality rules by distribution divergence.

A clean text uses letters, blanks, signs and the commonest words about as its language does.
Each document's character-class and common-word histograms are compared with references
learned from all documents of a language, by Jensen-Shannon distance (0 to 1). Texts too
short for a stable histogram are not judged by it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.batches import map_batches, texts

CLASSES = ["continuation", "space", "symbol", "lower", "upper", "digit", "point", "other", "beyond_ascii"]
COMMON_WORDS = 50
WORDS_HELD = 200_000  # words that a task counts before it passes the counts on


def _class_of_byte() -> np.ndarray:
    table = np.full(256, CLASSES.index("other"), np.uint8)
    groups = {"space": b" \t\n\v\f\r", "symbol": b"#*$%&|<>", "digit": b"0123456789", "point": b".,;:!?'\"()-"}
    groups |= {"lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)), "continuation": bytes(range(128, 192)), "beyond_ascii": bytes(range(192, 256))}
    for name, members in groups.items():
        table[list(members)] = CLASSES.index(name)
    return table


_CLASS = _class_of_byte()


@dataclass(frozen=True)
class Limits:
    """When a document is rejected: fewest words, largest share of repeated words, and the
    largest distances, each with the fewest words for which it counts."""

    min_words: int = 50
    repeated_percent: int = 50
    class_distance: float = 0.3
    class_words: int = 50
    word_distance: float = 0.44
    word_words: int = 80  # the histograms of shorter clean texts stray over the limit by chance


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of histograms along the last axis, with logarithms to base 2."""
    p, q = (x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-300) for x in (p, q))
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0.0).sum(axis=-1) for x in np.broadcast_arrays(p, q)]
    return np.sqrt(np.clip(sum(parts) / 2, 0.0, 1.0))


class Text:
    """Counts of one text; words are runs of anything but ASCII white space."""

    def __init__(self, text: str):
        data = text.encode()
        self.words = data.split()
        self.classes = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=len(CLASSES))
        self.lines = data.split(b"\n")

    def base(self) -> tuple[int, int, int, int, int]:
        """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
        characters = int(self.classes.sum() - self.classes[0] - self.classes[1])
        lines = [line for line in self.lines if line and not line.isspace()]
        return len(self.words), characters, int(self.classes[2]), len(lines) - len(set(lines)), self._repeated()

    def _repeated(self) -> int:
        """Words in windows of three that occur more than once."""
        n = len(self.words)
        if n < 4:
            return 0
        number = {word: i for i, word in enumerate(dict.fromkeys(self.words))}
        ids = np.fromiter(map(number.__getitem__, self.words), np.int64, n)
        pairs = ids[:-2] * len(number) + ids[1:-1]
        if len(number) > 2_000_000:  # three numbers would not fit into 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, at, counts = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
        repeated = counts[at] > 1
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift : n - 2 + shift] |= repeated
        return int(covered.sum())


def learn_references(documents: DataFrame, common: int = COMMON_WORDS) -> DataFrame:
    """References from all documents: rows of lang, kind, key and count.

    `class` rows count characters by class, `word` rows the language's commonest words,
    `words` all its words. All counts are exact, however the table is partitioned: tasks pass
    on the words they hold whenever these are many. A null language is a language of its own.
    """

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()], strict=True)], names=["lang", "kind", "key", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        classes: dict[str, np.ndarray] = {}
        totals: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
                data = text.encode()
                found = data.split()
                own = words.setdefault(lang or "", Counter())
                own.update(found)
                totals[lang or ""] += len(found)
                classes[lang or ""] = classes.get(lang or "", 0) + np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=len(CLASSES))
                if len(own) > WORDS_HELD:
                    yield table([(lang or "", "word", word.decode(), n) for word, n in own.items()])
                    own.clear()
        rows = [(lang, "words", "", n) for lang, n in totals.items()]
        rows += [(lang, "class", name, int(n)) for lang, counts in classes.items() for name, n in zip(CLASSES, counts, strict=True)]
        yield table(rows)
        for lang, counts in words.items():
            yield table([(lang, "word", word.decode(), n) for word, n in counts.items()])

    counts = map_batches(documents.select("lang", "text"), count, "lang string, kind string, key string, count bigint")
    order = Window.partitionBy("lang", "kind").orderBy(F.desc("count"), "key")
    return counts.groupBy("lang", "kind", "key").agg(F.sum("count").alias("count")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= common).drop("place")


class References:
    """References as arrays, a row per language."""

    def __init__(self, rows: list[tuple[str, str, str, int]]):
        self.langs = sorted({lang for lang, kind, _, n in rows if kind == "words" and n})
        self.classes = np.array([[sum(n for g, kind, key, n in rows if (g, kind, key) == (lang, "class", name)) for name in CLASSES[1:]] for lang in self.langs], float)
        self.common = [{key.encode(): n for g, kind, key, n in rows if (g, kind) == (lang, "word")} for lang in self.langs]
        self.totals = [sum(n for g, kind, _, n in rows if (g, kind) == (lang, "words")) for lang in self.langs]
        self.shares = [np.array([*c.values(), total - sum(c.values())], float) for c, total in zip(self.common, self.totals, strict=True)]

    def distances(self, text: Text) -> tuple[float, float]:
        """Distance by character classes to the nearest reference, and by common words to that
        whose words cover most of the text (of several, the farthest)."""
        if not self.langs or not text.words:
            return 0.0, 0.0
        counts = Counter(text.words)
        own = ([counts.get(word, 0) for word in common] for common in self.common)
        by_word = ((sum(c), float(distance(np.array([*c, len(text.words) - sum(c)], float), share))) for c, share in zip(own, self.shares, strict=True))
        return float(distance(text.classes[1:].astype(float), self.classes).min()), max(by_word)[1]


def _judge(text: str, references: References, limits: Limits) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, and
    the two distances."""
    own = Text(text)
    base = own.base()
    n, repeated = base[0], base[4]
    by_class, by_word = references.distances(own)
    failed = n < limits.min_words or 100 * repeated > limits.repeated_percent * n
    strange = n >= limits.class_words and by_class > limits.class_distance or n >= limits.word_words and by_word > limits.word_distance
    return *base, failed, not failed and not strange, by_class, by_word


COLUMNS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, class_distance double, word_distance double"


def judge_quality(documents: DataFrame, references: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """doc_id with the counts, verdicts and distances of every row, whole texts counted.

    A null text has no words and fails for being short. Null and repeated ids stay as they
    are. References (a few rows per language) are sent to all tasks; without any, only the
    base rules decide.
    """
    known = References([tuple(r) for r in references.select("lang", "kind", "key", "count").collect()])
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {COLUMNS}"
    names = ["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))]
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(_judge(text, known, limits) for text in texts(batch)), strict=True) if batch.num_rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)

    return map_batches(documents.select("doc_id", "text"), judge, schema)


def keep_good(documents: DataFrame, references: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows that pass, with all their columns; nothing is shuffled."""
    known = References([tuple(r) for r in references.select("lang", "kind", "key", "count").collect()])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_judge(text, known, limits)[6] for text in texts(batch)], pa.bool_()))

    return map_batches(documents, keep, documents.schema)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Judge all documents against references learned from the same table."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_quality(documents, learn_references(documents))
