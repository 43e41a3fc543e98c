"""SimHash fingerprints and their groups against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from eventlake.llm import simhash
from eventlake.llm.components import connected


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _least_reachable(values):
    """For each number the least number that links of at most three bits lead to."""
    values = np.array(values, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    group = np.arange(len(values))
    while True:
        new = np.where(near, group, len(values)).min(axis=1)
        if (new == group).all():
            return group.tolist()
        group = new


@pytest.mark.parametrize("piece", [20, 1 << 20])
def test_fingerprint_equals_its_definition(monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE", piece)
    rng = random.Random(2)
    for count in [0, 1, 2, 3, 4, 7, 40, 300]:
        text = rng.choice([" ", " \n\t"]).join(rng.choice(["É", "Ab", "c", "x y", "漢字"]) for _ in range(count))
        assert simhash.fingerprint(text) == _fingerprint(text)


@pytest.mark.parametrize("crowd", [5, 1000])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    values = [0, (1 << 64) - 1]
    for _ in range(30):  # chains of values that differ in one to five bits from one before
        own = [rng.getrandbits(64)]
        for _ in range(20):
            own.append(rng.choice(own) ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))))
        values += own
    values = sorted(set(values), key=lambda v: v - (1 << 64) if v >> 63 else v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.link(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r.node: r.component for r in connected(links).collect()}
    assert [found.get(v, v) for v in signed] == [signed[i] for i in _least_reachable(values)]


def test_groups_of_documents(documents):
    rng = random.Random(4)
    rows = []
    for _ in range(12):  # made-up texts with copies of few edits
        words = ["".join(rng.choice("abcdef") for _ in range(5)) for _ in range(400)]
        for edits in (0, 0, 1, 1, 2, 200):
            own = list(words)
            for _ in range(edits):
                own[rng.randrange(400)] = "other"
            rows.append((len(rows), " ".join(own)))
    group = _least_reachable([_fingerprint(text) for _, text in rows])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_copies(documents(rows)).collect()}
    assert found == {i: (f"{_fingerprint(text):016x}", group[i]) for i, text in rows}
    assert len(set(group)) < len(rows)


def test_odd_and_no_rows(odd, empty):
    found = {(r.doc_id, r.component_id) for r in simhash.group_near_copies(odd).collect()}
    assert found == {(1, 1), (2, 2), (3, 2), (4, 2), (None, None), (5, 5), (6, 6)}
    assert simhash.group_near_copies(odd).count() == 8
    assert simhash.group_near_copies(empty).count() == 0
