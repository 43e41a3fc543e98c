"""Find benchmark items in documents, edits included.

An item of m characters may differ in k of them. Cut into k + 1 pieces, at least one piece
survives unchanged wherever the item occurs, so exact hits of pieces (one Aho-Corasick pass
per text) lead to every occurrence. The text around a hit is then compared with the whole
item by Myers' bit-parallel edit distance. Letter case, punctuation and spacing don't count.

Items under 40 characters, where an edit changes the meaning, must occur word for word. Some
of them are phrases that clean texts use as well: those that more than one in a thousand
documents contain are left out, and a count over all documents tells which.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.batches import map_batches, plain_words, texts

ERROR_PERCENT = 7
SHORT = 40  # items with fewer plain characters allow no edits
COMMON_SHARE = 0.001
COMMON_LEAST = 10  # an item in so few documents is never common
BLOCK_CHARACTERS = 1_000_000
# Characters of scripts that put no blanks between words, where a word may begin anywhere.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str) -> str:
    """Lower-case letters and digits with single blanks between words."""
    return b" ".join(plain_words(text)).decode()


def least_distance(masks: dict[str, int], length: int, text: str) -> int:
    """The least edit distance between a pattern and any part of the text.

    Bit i of `masks[c]` is set where the pattern has character c at i. Each step moves one
    column of the distance matrix, kept as bits of its rising and falling steps.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    rising, falling, score = full, 0, length
    least = length
    for character in text:
        equal = masks.get(character, 0)
        across = (((equal & rising) + rising) ^ rising) | equal | falling
        up = falling | (full & ~(across | rising))
        down = rising & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            least = min(least, score)
        up, down = (up << 1) & full, (down << 1) & full
        rising, falling = down | (full & ~(across | up)), up & across
    return least


def _inside_word(text: str, at: int) -> bool:
    """Whether the characters before and at a place belong to one word."""
    return 0 < at < len(text) and " " not in text[at - 1 : at + 1] and not _UNSPACED.search(text[at - 1 : at + 1])


class Matcher:
    """Finds items in texts. Items with under `short` plain characters match word for word;
    empty ones and those in `left_out` never do."""

    def __init__(self, items: list[str], percent: int = ERROR_PERCENT, short: int = SHORT, left_out: frozenset[int] = frozenset()):
        self.items = [plain(item) for item in items]
        self.budgets = [len(item) * percent // 100 if len(item) >= short else 0 for item in self.items]
        self.short = {i for i, item in enumerate(self.items) if 0 < len(item) < short}
        self.masks: dict[int, dict[str, int]] = {}
        pieces = defaultdict(list)
        for i, (item, budget) in enumerate(zip(self.items, self.budgets, strict=True)):
            if item and i not in left_out:
                cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
                for start, end in zip(cuts, cuts[1:]):
                    pieces[item[start:end]].append((i, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()
        self.empty = not pieces

    def _masks(self, i: int) -> dict[str, int]:
        if i not in self.masks:
            masks: dict[str, int] = defaultdict(int)
            for k, character in enumerate(self.items[i]):
                masks[character] |= 1 << k
            self.masks[i] = dict(masks)
        return self.masks[i]

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item number, edit distance) of every item within its error budget."""
        text = plain(text)
        if self.empty or not text:
            return []
        starts = defaultdict(set)
        for end, places in self.pieces.iter(text):
            for i, piece_end in places:
                starts[i].add(end + 1 - piece_end)
        found = []
        for i, places in starts.items():
            length, budget = len(self.items[i]), self.budgets[i]
            if i in self.short:
                if not all(_inside_word(text, start) or _inside_word(text, start + length) for start in places):
                    found.append((i, 0))
                continue
            least, begin, last = length, None, None
            for start in [*sorted(places), None]:
                # Hits whose windows overlap are compared in one go.
                if begin is not None and (start is None or start > last + length):
                    window = text[max(0, begin - budget) : last + length + budget]
                    least = min(least, least_distance(self._masks(i), length, window))
                    begin = None
                begin, last = start if begin is None else begin, start
            if least <= budget:
                found.append((i, least))
        return found


def _blocks(benchmark: DataFrame, most: int = BLOCK_CHARACTERS) -> Iterator[list[tuple]]:
    """The benchmark's (item_id, text) rows in blocks of bounded size, for one pass over the
    documents each."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        if block and size + len(text or "") > most:
            yield block
            block, size = [], 0
        block.append((item_id, text or ""))
        size += len(text or "")
    yield block


def _common(documents: DataFrame, block: list[tuple]) -> frozenset[int]:
    """Numbers of the block's short items that too many documents contain. Without short items
    no document is read."""
    shorts = {i: text for i, (_, text) in enumerate(block) if 0 < len(plain(text)) < SHORT}
    if not shorts:
        return frozenset()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, found = Matcher(list(shorts.values())), Counter()
        for batch in batches:
            found[-1] += batch.num_rows
            found.update(i for text in texts(batch) for i, _ in matcher.find(text))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["item", "n"])

    counts = map_batches(documents.select("text"), count, "item bigint, n bigint").groupBy("item").agg(F.sum("n").alias("n"))
    most = dict(tuple(r) for r in counts.collect())
    limit = max(COMMON_LEAST, COMMON_SHARE * most.pop(-1, 0))
    numbers = list(shorts)
    return frozenset(numbers[i] for i, n in most.items() if n > limit)


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = ERROR_PERCENT) -> DataFrame:
    """doc_id, item_id and distance (edits) for every document and item that it contains.

    Whole texts are searched. Null and empty texts and items match nothing, nor do short items
    that are common; rows that repeat an id are matched on their own; null ids are returned
    as null.
    """
    schema = documents.select("doc_id").schema.add("item_id", benchmark.schema["item_id"].dataType).add("distance", "integer")
    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type

    def leaks_of(block: list[tuple]) -> DataFrame:
        common = _common(documents, block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher([text for _, text in block], percent, left_out=common)
            for batch in batches:
                found = [(row, *match) for row, text in enumerate(texts(batch)) for match in matcher.find(text)]
                ids = batch.column("doc_id").take(pa.array([row for row, _, _ in found], pa.int64()))
                items = pa.array([block[i][0] for _, i, _ in found], item_type)
                yield pa.RecordBatch.from_arrays([ids, items, pa.array([d for _, _, d in found], pa.int32())], names=schema.names)

        return map_batches(documents.select("doc_id", "text"), find, schema)

    first, *others = map(leaks_of, _blocks(benchmark))
    for other in others:
        first = first.unionAll(other)
    return first


def drop_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = ERROR_PERCENT) -> DataFrame:
    """The rows that contain no benchmark item, with all their columns; nothing is shuffled."""
    whole = documents
    for block in _blocks(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], block=block, common=_common(whole, block)) -> Iterator[pa.RecordBatch]:
            matcher = Matcher([text for _, text in block], percent, left_out=common)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(text) for text in texts(batch)], pa.bool_()))

        documents = map_batches(documents, keep, documents.schema)
    return documents


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Search all documents for all benchmark items."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
