"""Group the spelling variants of words: words that differ by one letter.

The words of at least three occurrences are indexed by an FM-index: they are written one after
another with a delimiter after each, and every pattern that occurs in this text is an interval
of its suffixes in sorted order. One step puts a letter in front of the pattern.

Where two words differ by one letter, they agree in half of their letters on the left or on
the right. So one search matches the right half exactly and goes on to the left with one
letter replaced or left out; the other does the same in an index of the mirrored words. Spark
brings together words of about the same length that share two letters on that side, so an
index never holds the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.batches import map_batches, runs, texts
from eventlake.sources.scratch import stored

LETTER = r"[A-Za-zÀ-ÿ]"
SHORTEST = 5  # letters of a word; at least 4, so that either half has two
LEAST = 3  # occurrences of a word
TIMES = 2  # how many times as frequent as a variant its form must be
WORDS_HELD = 200_000  # words that a task counts before it passes the counts on
INDEXED = 10_000  # words of an index, unless more belong together


def count_words(documents: DataFrame) -> DataFrame:
    """word and n: every word of at least SHORTEST letters and LEAST occurrences in all texts.

    Words are runs of Latin letters; only A-Z are lower-cased. Null texts have none.
    """
    word = re.compile(f"{LETTER}{{{SHORTEST},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in texts(batch):
                found.update(word.findall(text.encode().lower().decode()))
                if len(found) > WORDS_HELD:
                    yield counts()
                    found.clear()
        yield counts()

    rows = map_batches(documents.select("text"), count, "word string, n bigint")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


class Index:
    """An FM-index of distinct words in sorted order, each followed by a delimiter."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet, self.text = np.unique(letters, return_inverse=True)
        ends = np.flatnonzero(self.text == 0)
        self.starts = np.r_[0, ends[:-1] + 1]
        self.lengths = ends - self.starts
        self.size = len(self.text)
        before = self.text[self._sorted_suffixes() - 1]
        self.steps = np.sort(before * self.size + np.arange(self.size))

    def _sorted_suffixes(self) -> np.ndarray:
        """Starts of the text's suffixes in sorted order; the text goes on from its beginning.
        Suffixes are sorted by 1, 2, 4 and so on letters."""
        place, width = self.text, 1
        while True:
            both = place * (self.size + 1) + np.roll(place, -width)
            order = np.argsort(both, kind="stable")
            place = np.empty(self.size, np.int64)
            place[order] = np.r_[0, np.cumsum(np.diff(both[order]) != 0)]
            if place[order[-1]] == self.size - 1:
                return order
            width *= 2

    def step(self, letter, end: np.ndarray) -> np.ndarray:
        """An end of a pattern's interval after `letter` is put in front of the pattern."""
        return np.searchsorted(self.steps, letter * self.size + end)

    def variants(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, other) by number: `other` is a given word with one letter of its left
        half replaced or left out."""
        word, low = words, np.zeros(len(words), np.int64)
        high, changed = low + len(self.starts), np.zeros(len(words), bool)
        letters = np.arange(1, len(self.alphabet))
        pairs = [(words[:0], words[:0])]
        done = 0  # letters matched so far, from the right
        while len(word):
            whole = self.lengths[word] == done
            first, last = (self.step(0, end[whole & changed]) for end in (low, high))
            pairs.append((word[whole & changed][last > first], first[last > first]))
            word, low, high, changed = (column[~whole] for column in (word, low, high, changed))
            at = self.starts[word] + self.lengths[word] - 1 - done
            own = self.text[at]
            free = ~changed & (done >= self.lengths[word] // 2)
            # Of equal letters in a row, leaving out the first is enough.
            skip = free & ((at == self.starts[word]) | (self.text[at - 1] != own))
            number, letter = np.repeat(np.flatnonzero(free), len(letters)), np.tile(letters, int(free.sum()))
            other = letter != own[number]
            number, letter = number[other], letter[other]
            columns = [
                (word, self.step(own, low), self.step(own, high), changed),
                (word[skip], low[skip], high[skip], changed[skip] | True),
                (word[number], self.step(letter, low[number]), self.step(letter, high[number]), changed[number] | True),
            ]
            word, low, high, changed = (np.concatenate(column) for column in zip(*columns, strict=True))
            found = high > low
            word, low, high, changed = (column[found] for column in (word, low, high, changed))
            done += 1
        word, other = (np.concatenate(side) for side in zip(*pairs, strict=True))
        return word, other


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by `place` in tables of at least INDEXED rows, none of which parts a place."""
    held, size = [], 0
    for table in runs(batches, "place"):
        held.append(table)
        size += len(table)
        if size >= INDEXED:
            yield pa.concat_tables(held)
            held, size = [], 0
    if held:
        yield pa.concat_tables(held)


def near_words(words: DataFrame) -> DataFrame:
    """word, other and n (of other) for all pairs of words that differ by exactly one inserted,
    deleted or replaced letter, in both directions; a pair may come more than once.

    `words` has distinct words of at least SHORTEST letters, with n.
    """
    length = F.char_length("word")
    sides = F.array(*[F.struct(F.lit(mirrored).alias("mirrored"), text.alias("text")) for mirrored, text in ((False, F.col("word")), (True, F.reverse("word")))])
    rows = words.select("n", length.alias("length"), F.explode(sides).alias("side")).select("n", "length", "side.*")
    # A word is searched among those of its own length and those that are shorter by one.
    rows = rows.withColumn("searched", F.explode(F.array(F.lit(True), F.lit(False))))
    longer = F.when(F.col("searched"), F.col("length")).otherwise(F.col("length") + 1)
    place = F.xxhash64("mirrored", longer, F.substring("text", -2, 2))
    rows = rows.select(place.alias("place"), "mirrored", "text", "n", "searched")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches):
            mirrored = table.column("mirrored").to_numpy()
            for side in (False, True):
                own = table.filter(pa.array(mirrored == side))
                if not len(own):
                    continue
                found = own.column("text").to_pylist()
                counts = dict(zip(found, own.column("n").to_pylist(), strict=True))
                distinct = sorted(counts)
                number = {text: i for i, text in enumerate(distinct)}
                searched = own.filter(own.column("searched")).column("text").to_pylist()
                word, other = Index(distinct).variants(np.array(sorted(map(number.__getitem__, searched)), np.int64))
                word, other = np.r_[word, other], np.r_[other, word]
                texts_ = np.array([text[::-1] if side else text for text in distinct], object)
                n = np.array([counts[text] for text in distinct], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(texts_[word], pa.string()), pa.array(texts_[other], pa.string()), pa.array(n[other])], names=["word", "other", "n"])

    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(rows.repartition(parts, "place").sortWithinPartitions("place"), search, "word string, other string, n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms (word, form) lead in the end. Each form is at least TIMES
    as frequent as its word, so the ways are short; every step doubles their length."""
    ways, before = stored(forms.select("word", F.col("form").alias("root")), "roots"), None
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        state = ways.agg(F.bit_xor(F.xxhash64("word", "root"))).first()
        if state == before:
            return ways
        before = state


def group_variants(documents: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word (see `count_words`).

    n_near counts the words that differ by one letter. A word's form is the most frequent of
    these, the first in code-point order among equals, if it occurs at least twice as often as
    the word; else null, as form_n, its occurrences. root is where forms lead in the end, the
    word itself if it has none.
    """
    words = stored(count_words(documents), "words")
    near = near_words(words).groupBy("word", "other").agg(F.first("n").alias("n"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "other")).alias("best"))
    found = words.join(best, "word", "left")
    enough = -F.col("best.n") >= TIMES * F.col("n")
    found = stored(found.select(
        "word", F.when(enough, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.n")).alias("form_n"),
    ), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
