"""The similarity join and decontamination against brute force."""

import random

from eventlake.llm import components, decontaminate, jaccard
from eventlake.llm.batches import plain_words
from eventlake.llm.components import connected
from eventlake.sources.scratch import stored


def _near_copies(seed=3):
    """Made-up texts: originals, copies, and copies with a few words replaced."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for _ in range(40):
        words = [word() for _ in range(80)]
        for edits in (0, 0, 1, 2, 3, 6):
            own = list(words)
            for _ in range(edits):
                own[rng.randrange(80)] = word()
            rows.append((len(rows), " ".join(own)))
    return rows


def test_classes_and_links_equal_brute_force(documents):
    rows = _near_copies()
    sets = [set(jaccard.shingles(plain_words(t)).tolist()) for _, t in rows]
    near = [{j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(rows))]
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.join_similar(documents(rows)).collect()}
    assert found == {i: (group[i], len(near[i])) for i in range(len(rows))}


def test_partners_meet_among_many_texts_that_go_the_same_way(spark):
    """Made-up sketches of 450 pairs and a group of 300, all alike in the values that choose
    the way down the trees, but only partners in the others."""
    rng = random.Random(5)
    way = [rng.randrange(1 << 30) for _ in range(jaccard.DEPTH * jaccard.TREES_AT_ONCE)]
    ids, rows, partners = rng.sample(range(1 << 40), 1200), [], []
    for size in [2] * 450 + [300]:
        rest = [rng.randrange(1 << 30) for _ in range(jaccard.SKETCH - len(way))]
        partners.append({ids.pop() for _ in range(size)})
        rows += [(i, way + rest) for i in partners[-1]]
    sketches = spark.createDataFrame(rows, "text_id long, sketch array<int>")
    leaves, _ = jaccard._descend(sketches, range(1))
    together = leaves[0]
    for leaf in leaves[1:]:
        together = together.unionAll(leaf)
    assert max(r["count"] for r in together.distinct().groupBy("leaf").count().collect()) < 3 * jaccard.LEAF
    groups = {}
    for r in connected(jaccard._likely(together, sketches)).collect():
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, partners))


def test_crowded_groups_take_few_passes(spark, monkeypatch):
    """Made-up sketches of 300 texts that go the same way down all trees, and a finished star."""
    written = []
    for module in (jaccard, components):
        monkeypatch.setattr(module, "stored", lambda rows, name: written.append(name) or stored(rows, name))
    sketches = spark.createDataFrame([(i, list(range(jaccard.SKETCH))) for i in range(300)], "text_id long, sketch array<int>")
    jaccard._descend(sketches, range(1))
    assert len(written) <= 4
    written.clear()
    star = spark.createDataFrame([(i, 1) for i in range(2, 9)], "a long, b long")
    assert {(r.node, r.component) for r in connected(star).collect()} == {(i, 1) for i in range(1, 9)}
    assert len(written) == 1


def test_join_takes_odd_and_no_rows(odd, empty):
    found = sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in jaccard.join_similar(odd).collect())
    assert found == [(0, 0, 0), (1, 1, 1), (1, 1, 1), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0)]
    assert jaccard.keep_one_of_each(odd).count() == 7
    assert jaccard.join_similar(empty).count() == 0


def _distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_least_distance_equals_the_full_matrix():
    rng = random.Random(1)
    for _ in range(500):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 20))) for low in (1, 0))
        masks = {c: sum(1 << i for i, own in enumerate(pattern) if own == c) for c in set(pattern)}
        assert decontaminate.least_distance(masks, len(pattern), text) == _distance(pattern, text)


def test_items_are_found_with_edits(spark, documents):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion"
    edited = item.replace("quick", "quik").replace("seven", "eleven").upper()
    changed = " ".join(reversed(item.split()))
    frame = documents([(1, f"before {item}, after"), (2, f"x\n{edited}"), (3, changed), (4, None), (5, "")])
    items = spark.createDataFrame([(7, item), (8, None), (9, "not in any"), (10, "...")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.find_leaks(frame, items).collect()}
    assert found == {(1, 7): 0, (2, 7): 3}
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(frame, items).collect()) == [3, 4, 5]
    assert decontaminate.find_leaks(frame.limit(0), items.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark, documents):
    """Made-up quiz questions; one is a phrase that many clean texts use."""
    items = spark.createDataFrame([(1, "Which planet has the most moons?"), (2, "哪个行星的卫星最多"), (3, "of the year"), (4, "art")], "item_id int, text string")
    texts = ["So: which planet has the most MOONS", "which planet had the most moons", "问题是哪个行星的卫星最多吗", "a party", "modern art.", "which planet has the most moonshine"]
    frame = documents([*enumerate(texts), *((100 + i, f"news {i} of the year") for i in range(11))])
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, items).collect()} == {(0, 1), (2, 2), (4, 4)}
    assert {r.doc_id for r in decontaminate.drop_leaks(frame, items).collect()} == {1, 3, 5, *range(100, 111)}


def test_search_equals_brute_force(spark, documents):
    """Every item against every text by the full matrix; made-up words with random edits."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcd") for _ in range(rng.randint(2, 6)))
    items = [" ".join(word() for _ in range(rng.choice([4, 12, 20]))) for _ in range(12)]
    texts = []
    for i in range(60):
        own = list(items[i % 12])
        for _ in range(rng.randint(0, 9)):
            own[rng.randrange(len(own))] = rng.choice(["", "a", "xy"])
        texts.append(" ".join([word(), word(), "".join(own), word()]))
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.find_leaks(documents(enumerate(texts)), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()}
    expected = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(map(decontaminate.plain, items)):
            if len(item) < 40:
                if f" {item} " in f" {decontaminate.plain(text)} ":
                    expected[i, k] = 0
            elif (distance := _distance(item, decontaminate.plain(text))) <= len(item) * 7 // 100:
                expected[i, k] = distance
    assert found == expected and 10 < len(found) < 60
