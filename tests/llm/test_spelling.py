"""Spelling variants against brute force."""

import random
import re
from collections import Counter

import numpy as np

from eventlake.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words(count, seed=3, letters="abé", longest=9):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(5, longest))) for _ in range(count)})


def test_both_searches_find_all_variants():
    words = _words(400) + ["ab" * 3_000, "ab" * 3_000 + "a", "a" * 5_000, "a" * 5_001]
    found = set()
    for turn in (1, -1):
        turned = sorted(word[::turn] for word in words)
        a, b = spelling.Index(turned).variants(np.arange(len(words)))
        found |= {(turned[i][::turn], turned[j][::turn]) for i, j in zip(a, b)}
    assert found == {(a, b) for a in words for b in words if len(a) >= len(b) and _near(a, b)}


def _expected(texts):
    """word -> (form, root, n, n_near, form_n) by comparing all words."""
    lower = (re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts)
    n = Counter(word for text in lower for word in re.findall(r"[A-Za-zÀ-ÿ]+", text))
    n = {word: count for word, count in n.items() if len(word) >= 5 and count >= 3}
    near = {a: [b for b in n if _near(a, b)] for a in n}
    form = {a: min(near[a], key=lambda b: (-n[b], b), default=None) for a in n}
    form = {a: b if b and n[b] >= 2 * n[a] else None for a, b in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {a: (form[a], root(a), n[a], len(near[a]), n.get(form[a])) for a in n}


def test_variants_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 50)
    rng = random.Random(6)
    words = _words(300, letters="abcÉ", longest=7)
    texts = [rng.choice([" ", ", ", "1"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=100)) for _ in range(60)]
    texts += ["THING thing Thing thin THINE Thine thine", None, "", "thing " * 10]
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(documents(enumerate(texts))).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    expected = _expected(texts)
    assert found == expected
    assert found["thine"][:2] == ("thing", "thing")
    assert any(form and form != root for form, root, *_ in found.values())


def test_odd_and_no_rows(odd, empty):
    assert [tuple(r) for r in spelling.group_variants(odd).select("word", "form", "root", "n", "n_near", "form_n").collect()] == [("three", None, "three", 4, 0, None)]
    assert spelling.group_variants(empty).count() == 0
