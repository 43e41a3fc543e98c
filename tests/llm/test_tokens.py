"""Token counts and token files against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlake.llm import token_counts, token_files

# Made-up texts around special strings, runs of white space and characters beyond Latin.
TEXTS = ["", "a  b\n \nc", "x<|endoftext|>y  <|endoftext|> z", "don't I'LL 'S", "é é ΣΑΣ İ", "\x85a\xa0　b\x1cc", "漢字😀１２", "ab" * 900, "ÀB,c.d|e"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(documents, data_root, spark):
    own = [(i, t) for i, t in enumerate(TEXTS)] + [(50, None)]
    real = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").limit(60).collect()
    return documents(own + [(100 + r.doc_id, r.text) for r in real])


def test_counts_equal_the_library(documents, data_root, spark):
    frame, library = _texts(documents, data_root, spark), Tokenizer.from_file(_path("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in frame.collect()}
    for r in token_counts.count_tokens(frame, _path("byte_bpe_50k.json")).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 1024)


def test_files_read_back_what_the_library_encodes(documents, data_root, spark, scratch):
    frame, library = _texts(documents, data_root, spark), Tokenizer.from_file(_path("word_bpe_49k.json"))
    manifest = token_files.write_tokens(frame, _path("word_bpe_49k.json"), scratch)
    found = {r.doc_id: tuple(r)[1:] for r in token_files.read_tokens(manifest, scratch).collect()}
    start = 0
    for r in sorted(frame.collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[r.doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("which", ["odd", "empty"])
def test_odd_and_no_rows(request, which, scratch):
    frame = request.getfixturevalue(which)
    n = frame.count()
    assert token_counts.count_tokens(frame, _path("byte_bpe_50k.json")).count() == n
    assert token_files.read_tokens(token_files.write_tokens(frame, _path("word_bpe_49k.json"), scratch), scratch).count() == n
