"""Language, quality and likelihood on labelled or planted documents."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import language, likelihood, quality, secrets


def test_held_out_languages(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    profiles = language.learn_profiles(frame.where(~held_out))
    found = language.identify(frame.where(held_out).select("doc_id", "text"), profiles).join(frame.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_languages_of_odd_and_no_rows(odd, empty):
    profiles = language.learn_profiles(odd)
    found = {r.doc_id: r.lang_pred for r in language.identify(odd, profiles).collect()}
    assert found[2] == found[3] == found[4] == "und" and found[5] == "en"
    assert {r.lang_pred for r in language.identify(odd, language.learn_profiles(empty)).collect()} == {"und"}


def test_very_common_ngrams_are_ranked_by_their_full_counts():
    assert language.ranking("a " * 70_000 + "b " * 80_000, 1).tolist() == [ord("b")]


def _base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_base_counts_equal_their_definition(spark, data_root, odd):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(200).collect()]
    for text in [*texts, *(r.text for r in odd.collect()), "a\xa0b\x1cc \x85", "a a a a", "x\n\nx\ny"]:
        assert quality.Text(text or "").base() == _base(text or "")


def test_quality_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    judged = quality.judge_quality(frame, quality.learn_references(frame)).where("not base_failed")
    found = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in found) >= 0.97 * len(found)


def _distance(p, q):
    """Jensen-Shannon distance, written out."""
    p, q = ([x / sum(side) for x in side] for side in (p, q))
    part = lambda side: sum(x * math.log2(2 * x / (a + b)) for x, a, b in zip(side, p, q) if x)
    return math.sqrt(max((part(p) + part(q)) / 2, 0.0))


def test_distances_equal_their_definition_for_any_partitioning(spark, data_root, monkeypatch):
    monkeypatch.setattr(quality, "WORDS_HELD", 5_000)
    frame = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("doc_id % 3 = 0")
    found = [{r.doc_id: (r.class_distance, r.word_distance) for r in quality.judge_quality(frame, quality.learn_references(frame.repartition(parts))).collect()} for parts in (1, 50)]
    assert found[0] == found[1]
    texts = {r.doc_id: (r.lang or "", r.text or "") for r in frame.collect()}
    words = {lang: Counter(w for own, text in texts.values() if own == lang for w in text.encode().split()) for lang, _ in texts.values()}
    common = {lang: sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:50] for lang, counts in words.items() if counts}
    for doc_id in list(texts)[:100]:
        own = Counter(texts[doc_id][1].encode().split())
        if own:
            covered = {lang: [own[w] for w, _ in top] for lang, top in common.items()}
            most = max(map(sum, covered.values()))
            rest = lambda lang: [n for _, n in common[lang]] + [words[lang].total() - sum(n for _, n in common[lang])]
            expected = max(_distance([*own_counts, own.total() - sum(own_counts)], rest(lang)) for lang, own_counts in covered.items() if sum(own_counts) == most)
            assert found[0][doc_id][1] == pytest.approx(expected, abs=1e-9)


def test_quality_of_odd_and_no_rows(odd, empty):
    references = quality.learn_references(odd)
    assert not any(r.kept for r in quality.judge_quality(odd, references).collect())
    assert quality.keep_good(odd, references).count() == 0
    assert quality.judge_quality(empty, quality.learn_references(empty)).count() == 0


@pytest.fixture(scope="module")
def model(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("doc_id % 4 != 2")
    alphabet = likelihood.learn_alphabet(frame)
    return likelihood.train_network(likelihood.count_windows(frame, alphabet), rounds=3), alphabet


def test_held_out_text_scores_above_its_reverse(spark, data_root, model):
    held_out = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("doc_id % 4 = 2 and length(text) > 300").select("doc_id", "text")
    mixed = held_out.select("doc_id", F.reverse("text").alias("text"))
    score = lambda frame: {r.doc_id: r.mean_log_likelihood for r in likelihood.score(frame, *model).collect()}
    real, reverse = score(held_out), score(mixed)
    assert sum(real[i] > reverse[i] for i in real) >= 0.95 * len(real)


def test_scores_add_up_the_network_and_take_odd_rows(odd, empty, model):
    network, alphabet = model
    found = {r.doc_id: r for r in likelihood.score(odd, network, alphabet).collect()}
    assert (found[2].n_tokens, found[2].log_likelihood, found[2].mean_log_likelihood) == (0, 0.0, None)
    numbers = likelihood.windows("One two three. One two three.", alphabet)
    logs = network.forward(numbers >> likelihood.BITS)[1][np.arange(len(numbers)), numbers & likelihood.SYMBOLS - 1]
    assert abs(found[1].log_likelihood - float(logs.sum())) < 1e-3
    assert likelihood.score(empty, network, alphabet).count() == 0


def test_probabilities_equal_a_plain_computation(model):
    """The network written out for each character of a made-up text."""
    network, alphabet = model
    text = "Some words, 12 of them."
    symbols = [likelihood.EDGE] * 2 + [likelihood._symbol_of(alphabet)[ord(c)] for c in text] + [likelihood.EDGE] * 2
    *embed, bias, out, out_bias = (w.astype(float) for w in network.weights)
    expected = []
    for i in range(2, len(symbols) - 2):
        around = sum(own[symbols[i + k]] for own, k in zip(embed, (-2, -1, 1, 2)))
        odds = np.exp(np.tanh(around + bias) @ out + out_bias)
        expected.append(np.log(odds[symbols[i]] / odds.sum()))
    np.testing.assert_allclose(network.score(likelihood.windows(text, alphabet)), expected, atol=1e-4)


def test_training_goes_over_all_windows():
    seen = []

    class Recorded(likelihood.Network):
        def forward(self, contexts):
            seen.append(contexts)
            return super().forward(contexts)

    number = np.arange(300_000, dtype=np.int64)  # more than LEAST_STEPS batches hold
    found = sum(number // 67**k % 67 << likelihood.BITS * (k + 1) for k in range(3)) + 5
    counts = np.ones(len(found), np.int64)
    counts[7] = 300_000
    Recorded(symbols=80).train(found, counts, 1)
    contexts, times = np.unique(np.concatenate(seen), return_counts=True)
    assert contexts.tolist() == (found >> likelihood.BITS).tolist()
    assert times[7] > 100_000 and times[8] == 1


def test_number_runs_and_shuffled_rare_letters_score_below_text(documents):
    # Made-up texts: mostly English, a few in Russian.
    rng = np.random.default_rng(4)
    draw = lambda words, n: " ".join(rng.choice(words.split(), n))
    english, russian = "the cat and a dog went home to rest after lunch in 1987 2016 34 50", "кошка и собака пошли домой отдыхать после обеда"
    frame = documents([(i, draw(russian if i % 25 == 0 else english, 60)) for i in range(500)])
    alphabet = likelihood.learn_alphabet(frame)
    network = likelihood.train_network(likelihood.count_windows(frame, alphabet))
    prose = draw(russian, 60)
    texts = [(1, draw(english, 60)), (2, "".join(rng.choice(list("0123456789"), 300))), (3, prose), (4, "".join(rng.permutation(list(prose))))]
    found = {r.doc_id: r.mean_log_likelihood for r in likelihood.score(documents(texts), network, alphabet).collect()}
    assert found[1] > found[2] + 1 and found[3] > found[4] + 1


def test_secret_scan_learns_from_neighbours(documents, empty):
    # Invented values; the first kind of line stands for real secrets.
    rows = [(i, f'some words token = "{i:02x}a9f3{i * 7919:08x}b2c4d6e8" end' if i % 2 else f"order number {10**15 + i * 7919} of today") for i in range(200)]
    frame = documents(rows)
    labelled = frame.withColumn("is_secret", F.col("doc_id") % 2 == 1)
    found = secrets.scan(documents([*rows, (900, None), (901, "")]), labelled.where("doc_id < 150")).where("doc_id >= 150").collect()
    assert len(found) == 50 and all(r.is_secret == (r.doc_id % 2 == 1) for r in found)
    assert secrets.scan(empty, labelled).count() == 0


def test_secret_scan_judges_every_value_of_a_word(documents):
    # Invented keys, passwords and numbers.
    key = lambda i: f"{i:02x}a9f3{i * 7919:08x}b2c4d6e8"
    password = lambda i: "".join("ghkmpqrtvx"[int(d)] for d in str(10**8 + i * 7919))
    kinds = [lambda i: (f'some words secret "{key(i)}" end', key(i), True), lambda i: (f"order {10**15 + i * 7919} of today", str(10**15 + i * 7919), False), lambda i: (f"the password: {password(i)} for login", password(i), True)]
    rows = [(i, *kinds[i % 3](i)) for i in range(300)]
    labelled = documents([(i, text) for i, text, _, _ in rows]).drop("source").join(documents([(i, value, str(secret)) for i, _, value, secret in rows]).selectExpr("doc_id", "text as value", "lang = 'True' as is_secret"), "doc_id")
    texts = [(1, f'{{"order":"{10**15 + 5}","secret":"{key(77)}"}}'), (2, f"the password: {password(501)} for login"), (3, "some words of today")]
    found = {(r.doc_id, r.position, r.place, r.value_sha256): r.is_secret for r in secrets.scan(documents(texts), labelled).collect()}
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert found == {(1, 0, 1, digest(str(10**15 + 5))): False, (1, 0, 3, digest(key(77))): True, (2, 2, 0, digest(password(501))): True}


def test_values_with_signs_stay_whole(documents):
    # Invented passwords, web tokens and order numbers.
    key = lambda i: f"{i:02x}a9f3{i * 7919:08x}b2c4d6e8"
    kinds = [lambda i: (f'some words secret "{key(i)}" end', key(i), True), lambda i: (f"order {10**15 + i * 7919} of today", str(10**15 + i * 7919), False)]
    rows = [(i, *kinds[i % 2](i)) for i in range(200)]
    labelled = documents([(i, text) for i, text, _, _ in rows]).drop("source").join(documents([(i, value, str(secret)) for i, _, value, secret in rows]).selectExpr("doc_id", "text as value", "lang = 'True' as is_secret"), "doc_id")
    token, password = f"{key(3)}.{key(4)}.{key(5)}", "k7$Rq!9w@Zp%4t&Xn2"
    texts = [(1, f'the secret "{token}".'), (2, f"secret {password}"), (3, f"/login?user={10**15}&secret={key(6)}"), (4, f"secret {key(7)}.")]
    found = {(r.doc_id, r.value_sha256) for r in secrets.scan(documents(texts), labelled).collect()}
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert found == {(1, digest(token)), (2, digest(password)), (3, digest(f"user={10**15}")), (3, digest(f"secret={key(6)}")), (4, digest(key(7)))}


def test_passwords_in_many_copies_are_no_ordinary_words(documents):
    # An invented password in copies of one text, and a word used in many ways.
    frame = documents([*((i, "the password: ghkmpqrtvx") for i in range(50)), *((100 + i, f"n{i * 7919} often") for i in range(40)), (900, "alone"), (901, "?")])
    assert [r.plain for r in secrets.common_words(frame).collect()] == ["often"]


def test_secrets_are_found_in_repeated_and_long_texts(documents, odd):
    # Invented keys and order numbers.
    key = lambda i: f"{i:02x}a9f3{i * 7919:08x}b2c4d6e8"
    labelled = documents([(i, f'some words secret "{key(i)}" end' if i % 2 else f"order {10**15 + i * 7919} of today") for i in range(200)]).withColumn("is_secret", F.col("doc_id") % 2 == 1)
    texts = [(1, f"secret {key(301)}"), (1, f"secret {key(301)}"), (2, "word ?? " * 30_000 + f"secret {key(303)} \"\" 漢字"), (None, f"secret {key(305)}")]
    found = secrets.scan(documents(texts).unionAll(odd), labelled).where("is_secret").collect()
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    expected = [(None, 1, digest(key(305))), (1, 1, digest(key(301))), (1, 1, digest(key(301))), (2, 60_001, digest(key(303)))]
    assert sorted(((r.doc_id, r.position, r.value_sha256) for r in found), key=str) == sorted(expected, key=str)
