"""Helpers for functions that map Arrow batches of documents."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

import eventlake

TEXTS_AT_ONCE = 256


def _byte_characters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable Latin-1 stands for itself, and
    the other bytes are the characters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()


@lru_cache
def _share_library(context) -> None:
    """Send this package to the executors, where it need not be installed."""
    package = Path(eventlake.__file__).parent
    folder = os.path.realpath(tempfile.mkdtemp(prefix="eventlake-"))
    context.addPyFile(shutil.make_archive(f"{folder}/eventlake", "zip", package.parent, package.name))


def map_batches(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """`mapInArrow` with a function that uses this package."""
    _share_library(rows.sparkSession.sparkContext)
    return rows.mapInArrow(function, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The batch's texts, a null as an empty text; a few at a time become Python strings."""
    for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
        for text in batch.column(column).slice(start, TEXTS_AT_ONCE).to_pylist():
            yield text or ""


_BLANKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """The text's lower-case words; all ASCII signs separate words."""
    return text.lower().encode().translate(_BLANKS).split()


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches that are sorted by an integer key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and end > start and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


class Memo(dict):
    """Remembers `compute(key)` for short keys; starts anew when `most` are held."""

    def __init__(self, compute, most: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value
