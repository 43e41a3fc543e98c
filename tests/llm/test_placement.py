"""Mixing and sharding."""

from collections import Counter

from eventlake.llm import mixing, sharding


def _mix(frame):
    return mixing.plan_mix(frame, mixing.cycling_schedules(frame)).collect()


def test_targets_follow_weights_up_to_three_times_a_source(documents):
    # 600 words of a (weight 1), 30 of b (weight 2, full at 90), 300 of c (weight 3).
    frame = documents([(i, "w " * 3, None, "a") for i in range(200)] + [(300 + i, "w " * 3, None, "b") for i in range(10)] + [(400 + i, "w " * 3, None, "c") for i in range(100)])
    plan = _mix(frame)
    targets = {r.source_key: r.target for r in plan}
    assert {k: round(v, 6) for k, v in targets.items()} == {"=a": 210.0, "=b": 90.0, "=c": 630.0}
    taken = Counter()
    for r in plan:
        taken[r.source_key] += r.taken
        assert r.taken <= 3 * r.size and len(r.positions) * r.size == r.taken
    assert all(abs(taken[k] - t) <= 3 for k, t in targets.items())
    assert sorted(plan) == sorted(_mix(frame))


def test_positions_invert_the_schedule(spark, documents):
    # The weight of `a` falls from 2 to 0: half of its words are due at 1 - sqrt(1/2).
    frame = documents([(i, "w", None, "a") for i in range(1000)])
    schedule = spark.createDataFrame([("a", [(0.0, 2.0), (1.0, 0.0)])], "source string, knots array<struct<progress: double, weight: double>>")
    positions = sorted(p for r in mixing.plan_mix(frame, schedule).collect() for p in r.positions)
    assert len(positions) == 1000 and abs(positions[500] - (1 - 0.5**0.5)) < 0.002


def test_mix_returns_whole_rows_in_order(odd, empty):
    mixed = mixing.mix(odd, mixing.cycling_schedules(odd))
    assert mixed.columns == odd.columns
    assert {r.row for r in mixed.collect()} == {"kept"}
    assert mixing.mix(empty, mixing.cycling_schedules(empty)).count() == 0


def test_shards_are_even_gapless_and_mixed(documents):
    frame = documents([(i, "t", None, "ab"[i % 3 == 0]) for i in range(1000)])
    rows = sharding.shard_documents(frame, shards=7).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    per_shard = Counter(r.shard for r in rows if r.source == "b")
    assert max(per_shard.values()) - min(per_shard.values()) <= 1


def test_shards_take_odd_and_no_rows(odd, empty):
    rows = sharding.shard_documents(odd, shards=3)
    assert sorted(r.doc_id or 0 for r in rows.collect()) == [0, 1, 1, 2, 3, 4, 5, 6]
    assert sharding.shard_documents(empty).count() == 0


def test_the_document_that_closes_the_gap_best_is_taken(documents):
    """Against a plain walk over the source in its shuffled order."""
    frame = documents([(i, "w " * (1 + i * 7 % 23), None, "ab"[i % 5 == 0]) for i in range(300)])
    for source in ("=a", "=b"):
        own = [r for r in _mix(frame) if r.source_key == source]
        target, total = own[0].target, sum(r.size for r in own)
        passes, taken = int(target // total), sum(r.taken for r in own)
        left = target - passes * total
        once_more = [r for r in own if r.taken > passes * r.size]
        others = [r.size for r in own if r.taken == passes * r.size]
        miss = abs(taken - target)
        fitting = sum(r.size for r in once_more) - max((r.size for r in once_more), default=0)
        assert fitting <= left and all(miss <= abs(taken + size - target) for size in others)
