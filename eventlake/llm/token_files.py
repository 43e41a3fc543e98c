"""Token ids of documents as flat binary files, for training jobs that map them to memory.

A folder holds, for every part, three files of little-endian integers: `.tokens` (the ids
of all its documents, 16 bits wide if the vocabulary allows, else 32), `.offsets` (64 bits:
where each document starts in the part, and the part's end) and `.documents` (64-bit
document ids, the lowest integer for null). Parts follow each other in document order. A
part's base, the tokens in all parts before it, is the prefix sum in the manifest.
"""

from __future__ import annotations

import functools
import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.batches import BYTE_CHARACTERS, Memo, map_batches, texts
from eventlake.sources.scratch import new_folder, stored

END_ID = 1
NO_ID = np.iinfo(np.int64).min
MANIFEST = "part bigint, name string, width int, n_documents bigint, n_tokens bigint"
# Latin letters, digits and signs that composition leaves as they are.
_PLAIN = regex.compile(r"[!-~¡-ɏ]+")
# The word pattern of the lower-case vocabulary's tokenizer.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path there; local files are mapped."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(use_mmap=True), "/" + folder.removeprefix("file:").lstrip("/")
    # Spark's names of the S3 file system are unknown here.
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


class Encoder:
    """Encodes texts with a lower-casing tokenizer that drops white space, piece by piece.

    Such a tokenizer never joins text across white space, so a text's ids are those of its
    pieces in a row, and pieces seen before need no new encoding. New pieces of plain
    Latin script, which no normalization but lower case changes, are cut into words here
    and only the words go to the tokenizer's model; all others go through the tokenizer.
    """

    def __init__(self, path: str, end_id: int = END_ID):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.end = self._flat([end_id])
        self.words = Memo(lambda word: self._flat([t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))]), most=300_000)
        self.pieces = Memo(self._encode_piece, most=2_000_000)

    def _flat(self, ids: list[int]) -> bytes:
        flat = array(self.code, ids)
        if sys.byteorder == "big":
            flat.byteswap()
        return flat.tobytes()

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if _PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.words.__getitem__, _WORD.findall(text.lower())))
        return self._flat(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The text's ids and the end id, as flat integers of `kind`."""
        data = text.encode()
        if b"<|" not in data:  # special strings are matched before letters are lowered
            data = data.lower()
        return b"".join(map(self.pieces.__getitem__, data.split())) + self.end


@functools.lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a worker process, so that it keeps the pieces it knows."""
    return Encoder(path, end_id)


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents' token ids to `folder`, in ascending doc_id order, null first.

    Returns the manifest: part, name, width (bytes per id), n_documents, n_tokens and base.
    Every attempt at a part writes files of its own and the manifest names those of the
    attempt that Spark accepted, so lost or repeated tasks do no harm. A null text is
    empty; rows that repeat an id follow each other; no rows give no parts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer, end_id), TaskContext.get()
        files, root = _files(folder)
        files.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        tokens = documents = 0
        with (
            files.open_output_stream(f"{root}/{name}.tokens") as ids,
            files.open_output_stream(f"{root}/{name}.offsets") as offsets,
            files.open_output_stream(f"{root}/{name}.documents") as keys,
        ):
            offsets.write(np.int64(0).tobytes())
            for batch in batches:
                lengths = []
                for text in texts(batch):
                    encoded = encoder.encode(text)
                    ids.write(encoded)
                    lengths.append(len(encoded) // encoder.kind.itemsize)
                ends = tokens + np.cumsum(lengths, dtype="<i8")
                offsets.write(ends.tobytes())
                keys.write(batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                tokens, documents = int(ends[-1]) if lengths else tokens, documents + len(lengths)
        if documents:
            row = {"part": task.partitionId(), "name": name, "width": encoder.kind.itemsize, "n_documents": documents, "n_tokens": tokens}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int64()), ("name", pa.string()), ("width", pa.int32()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    rows = documents.select("doc_id", F.xxhash64("text").alias("tie"), "text")
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    manifest = stored(map_batches(ordered, write, MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """What the files hold, one row per document: doc_id, start (tokens in all documents
    before it), n_tokens and ids_crc32 (of the ids as 32-bit little-endian integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            name = f"{root}/{part['name']}"
            with files.open_input_file(f"{name}.offsets") as file:
                offsets = np.frombuffer(file.read_buffer(), "<i8")
            with files.open_input_file(f"{name}.documents") as file:
                keys = np.frombuffer(file.read_buffer(), "<i8")
            with files.open_input_file(f"{name}.tokens") as file:
                kind, lengths = np.dtype(f"<u{part['width']}"), np.diff(offsets)
                sums = [zlib.crc32(np.frombuffer(file.read_buffer(int(n) * kind.itemsize), kind).astype("<u4")) for n in lengths]
            columns = [pa.array(keys, mask=keys == NO_ID), pa.array(part["base"] + offsets[:-1]), pa.array(lengths), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 2, "part")
    return map_batches(parts, read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Write all documents' ids by the lower-case 49k vocabulary in TOKENIZER_DIR to new
    files in shared storage, and read each document's place and checksum back from them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "tokens")
    manifest = write_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_tokens(manifest, folder)
