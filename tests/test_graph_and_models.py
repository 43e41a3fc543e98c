"""Graph, sketch and model jobs against brute-force computations and held-out labels."""

from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.functions.events import utc_date
from eventlake.jobs import reports as rj
from eventlake.jobs.inputs import Inputs
from eventlake.operators import graph, learn, suggest
from eventlake.operators.archive import daily_org_counts
from eventlake.schema import ARCHIVE


def _pairs(data_dir):
    return duckdb.sql(
        f"SELECT DISTINCT actor_login, repo_name FROM '{data_dir}/event_archive.parquet' WHERE actor_login IS NOT NULL"
    ).fetchall()


def test_repo_components_match_union_find(spark, data_root):
    d = f"{data_root}/odd"
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for actor, repo in _pairs(d):
        parent[find(("a", actor))] = find(("r", repo))
    groups = defaultdict(list)
    for node in list(parent):
        if node[0] == "r":
            groups[find(node)].append(node[1])
    expected = {}
    for members in groups.values():
        for m in members:
            expected[m] = (min(members), len(members))
    got = {r.repo_name: (r.component, r.repos) for r in rj.repo_components(spark, d).collect()}
    assert got == expected


def test_repo_components_on_a_long_chain(spark):
    # A path r0 - a0 - r1 - a1 - ... needs many rounds of label propagation.
    rows = [(i, f"a{i}", f"r{i:03d}") for i in range(40)] + [(100 + i, f"a{i}", f"r{i + 1:03d}") for i in range(39)]
    archive = spark.createDataFrame(rows, "id long, actor_login string, repo_name string")
    got = graph.repo_components(archive).collect()
    assert {(r.component, r.repos) for r in got} == {("r000", 40)}


def test_pagerank_matches_power_iteration(spark, data_root):
    d = f"{data_root}/sf0.001"
    pairs = _pairs(d)
    nodes = sorted({("actor", a) for a, _ in pairs} | {("repo", r) for _, r in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for a, r in pairs:
        adj[index[("actor", a)], index[("repo", r)]] = 1
        adj[index[("repo", r)], index[("actor", a)]] = 1
    deg = adj.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = 0.15 / n + 0.85 * adj.T @ (s / deg)
    got = {(r.kind, r.node): r.score for r in rj.actor_repo_pagerank(spark, d).collect()}
    assert set(got) == set(nodes)
    for node, i in index.items():
        assert abs(got[node] - s[i]) <= 1e-4 * s[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_approx_distinct_actors_within_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = dict(
        ((o, day), c)
        for o, day, c in duckdb.sql(
            f"""SELECT org_login, CAST(created_at AS DATE), count(DISTINCT actor_login)
                FROM '{d}/event_archive.parquet' WHERE org_login IS NOT NULL AND actor_login IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r.org_login, r.day): r.actors for r in rj.approx_distinct_actors(spark, d).collect()}
    assert set(got) == set(exact)
    for key, true in exact.items():
        assert abs(got[key] - true) <= (1 if true < 20 else 0.05 * true)


def test_approx_ingest_latency_within_one_percent(spark, data_root):
    from sql_compare import duck

    from eventlake.operators import quality

    d = f"{data_root}/sf0.01"
    _, rows = duck(d, quality.INGEST_LATENCY_SQL)
    exact = {r[0]: r for r in rows}
    for r in rj.approx_ingest_latency(spark, d).collect():
        e = exact[r.feed]
        assert r.ids == e[1]
        for got, want in zip((r.p50, r.p90, r.p99), e[2:]):
            assert abs(got - want) <= 0.01 * abs(want) + 1e-9


@pytest.mark.parametrize("sf", ["sf0.1"])
def test_bot_classifier_on_held_out_labels(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    inputs = Inputs(spark, d)
    scored = rj.actor_bot_classifier(spark, d)
    _, holdout = learn.split_labels(inputs.labels())
    assert learn.balanced_accuracy(scored, holdout) >= 0.8
    n_actors = duckdb.sql(
        f"SELECT count(DISTINCT actor_login) FROM '{d}/event_archive.parquet' WHERE actor_login IS NOT NULL"
    ).fetchall()[0][0]
    rows = scored.collect()
    assert len(rows) == n_actors == len({r.actor_login for r in rows})
    assert all(0.0 <= r.bot_score <= 1.0 and r.is_bot == (r.bot_score >= 0.5) for r in rows)


def test_clusters_separate_planted_groups(spark):
    # Made-up accounts: some push to one repository at night, the others watch many at noon.
    rows = []
    for account in range(24):
        for k in range(20):
            day, minute = 4 + k % 5, account + k
            row = ("PushEvent", f"night{account}", f"o/own{account}", None, datetime(2024, 3, day, 2, minute)) if account % 2 else (
                "WatchEvent", f"noon{account}", f"o/r{k}", "o", datetime(2024, 3, day, 12, minute))
            rows.append((len(rows), *row))
    archive = spark.createDataFrame(rows, "id long, type string, actor_login string, repo_name string, org_login string, created_at timestamp")
    clusters = defaultdict(set)
    for r in learn.actor_clusters(archive, k=2).collect():
        clusters[r.actor_login.rstrip("0123456789")].add(r.cluster)
    assert sorted(map(len, clusters.values())) == [1, 1] and clusters["night"] != clusters["noon"]


def test_profiles_of_a_large_archive_use_more_partitions(spark, data_root, monkeypatch):
    used, real = [], learn.materialize
    monkeypatch.setattr(learn, "materialize", lambda df: used.append(int(spark.conf.get("spark.sql.shuffle.partitions"))) or real(df))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    archive = spark.read.parquet(f"{data_root}/sf0.001/event_archive.parquet")
    learn.actor_clusters(archive)
    monkeypatch.setattr(learn, "EVENTS_PER_PARTITION", archive.count() // (3 * usual))
    learn.actor_clusters(archive)
    assert used[0] == usual and used[1] >= 3 * usual and int(spark.conf.get("spark.sql.shuffle.partitions")) == usual


def _forecast_and_mean_errors(archive):
    """Squared errors of the forecast and of a constant mean over the held-out last week."""
    last = archive.agg(F.max(utc_date("created_at"))).first()[0]
    end = last - timedelta(days=learn.FORECAST_DAYS)
    past = archive.where(utc_date("created_at") <= F.lit(end))
    actual = daily_org_counts(archive, until=last).where(F.col("day") > F.lit(end))
    mean = daily_org_counts(past, until=end).groupBy("org_login").agg(F.avg("events").alias("mean"))
    both = learn.volume_forecast(past).join(actual, ["org_login", "day"]).join(mean, "org_login")
    return both.agg(*[F.sum(F.pow(F.col(c) - F.col("events"), 2)) for c in ("forecast", "mean")]).first()


def test_forecast_beats_a_constant_mean_where_weeks_have_a_pattern(spark):
    # Made-up volumes: about 20 events on working days and about 4 at weekends.
    start, rng = datetime(2024, 1, 1, 12), np.random.default_rng(3)
    days = [start + timedelta(days=d) for d in range(63)]
    rows = [(org, day) for org in ("a", "b", "c") for day in days for _ in range(1 + rng.poisson(3 if day.weekday() > 4 else 19))]
    archive = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, org_login string, created_at timestamp")
    forecast, mean = _forecast_and_mean_errors(archive)
    assert forecast < 0.5 * mean


def test_forecast_keeps_to_the_mean_where_weeks_have_no_pattern(spark, data_root):
    forecast, mean = _forecast_and_mean_errors(Inputs(spark, f"{data_root}/sf0.1").archive())
    assert forecast < 1.1 * mean


def test_suggestions_find_hidden_activity(spark, data_root):
    archive = Inputs(spark, f"{data_root}/sf0.1").archive().where("actor_login is not null")
    hidden = F.pmod(F.xxhash64("actor_login", "repo_name"), F.lit(10)) == 3
    seen = archive.where(~hidden)
    target = archive.where(hidden).select("actor_login", "repo_name").distinct()
    target = target.join(seen, "actor_login", "left_semi").join(seen, "repo_name", "left_semi")
    found = target.join(suggest.repo_suggestions(seen), ["actor_login", "repo_name"], "left_semi").count()
    assert found >= 0.25 * target.count()


def test_suggestions_are_new_and_complete(spark, data_root):
    pairs = set(_pairs(f"{data_root}/odd"))
    repos = {r for _, r in pairs}
    lists = defaultdict(list)
    for r in sorted(rj.repo_suggestions(spark, f"{data_root}/odd").collect(), key=lambda r: r["rank"]):
        lists[r.actor_login].append(r)
    for account in {a for a, _ in pairs}:
        known = {r for a, r in pairs if a == account}
        rows = lists[account]
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(repos - known)) + 1))
        assert len({r.repo_name for r in rows} - known) == len(rows)
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)


def test_clusters_and_forecast_cover_every_account_and_org(spark, data_root):
    d = f"{data_root}/sf0.01"
    clusters = rj.actor_clusters(spark, d).collect()
    n_actors = duckdb.sql(
        f"SELECT count(DISTINCT actor_login) FROM '{d}/event_archive.parquet' WHERE actor_login IS NOT NULL"
    ).fetchall()[0][0]
    assert len(clusters) == n_actors and all(0 <= r.cluster < learn.CLUSTERS for r in clusters)
    forecast = rj.event_volume_forecast(spark, d).collect()
    n_orgs = duckdb.sql(f"SELECT count(DISTINCT org_login) FROM '{d}/event_archive.parquet'").fetchall()[0][0]
    assert len(forecast) == n_orgs * learn.FORECAST_DAYS
    assert all(r.forecast >= 0 for r in forecast)


def test_triangles_equal_a_count_over_all_triples(spark):
    """A made-up graph with a hub that is tied to every repository."""
    names = [f"r{i:02}" for i in range(40)]
    ties = {(a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and (i == 0 or (i * 7 + j * 3) % 11 < 2)}
    near = {a: {b for b in names if (min(a, b), max(a, b)) in ties} for a in names}
    closed = {a: sum(b < c and c in near[b] for b in near[a] for c in near[a]) for a in names}
    found = graph.repo_triangles(spark.createDataFrame(sorted(ties), "repo_a string, repo_b string")).collect()
    assert {r.repo_name: (r.partners, r.triangles) for r in found} == {a: (len(near[a]), closed[a]) for a in names}
    assert all(r.clustering is None if r.partners == 1 else abs(r.clustering - 2 * r.triangles / r.partners / (r.partners - 1)) < 1e-12 for r in found)


def _made_archive(spark):
    """Made-up events: 12 accounts that each work in every second or third repository."""
    rows = [(f"ann{i}", f"o/r{k}") for i in range(12) for k in range(0, 12, 2 + i % 2)]
    return spark.createDataFrame(rows, "actor_login string, repo_name string")


def test_pagerank_sweeps_pass_numbers_on(spark, monkeypatch):
    kept, real = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda frame: kept.append(dict(frame.dtypes)) or real(frame))
    found = graph.pagerank(_made_archive(spark)).collect()
    assert sum(r.score for r in found) == pytest.approx(1.0) and {r.node for r in found if r.kind == "actor"} == {f"ann{i}" for i in range(12)}
    assert len(kept) > 5 and all("string" not in types.values() for types in kept[1:])  # the first holds the named edges


def test_pairs_of_repositories_are_counted_as_numbers(spark, capsys):
    bots = spark.createDataFrame([], "actor_login string, is_bot boolean")
    found = graph.repos_used_together(_made_archive(spark), bots)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(a#" in plan and "hashpartitioning(repo_a#" not in plan
    assert {(r.repo_a, r.repo_b, r.people) for r in found.collect() if r.repo_a == "o/r0"} == {
        ("o/r0", "o/r10", 6), ("o/r0", "o/r2", 6), ("o/r0", "o/r3", 6), ("o/r0", "o/r4", 6), ("o/r0", "o/r6", 12), ("o/r0", "o/r8", 6), ("o/r0", "o/r9", 6)
    }


def test_profiles_count_distinct_values_apart_from_averages(spark):
    """Made-up events of one account: three on a Monday, one of them twice, and one on Tuesday."""
    at = [datetime(2024, 1, 1, 3), datetime(2024, 1, 1, 3, 30), datetime(2024, 1, 1, 9), datetime(2024, 1, 2, 9)]
    rows = [(i, "PushEvent" if i else "ForkEvent", "ann", f"o/r{i % 3}", "o" if i else None, t, "{}") for i, t in enumerate(at)]
    profiles = learn.activity_profiles(spark.createDataFrame([*rows, rows[1]], ARCHIVE))
    found = profiles.first()
    assert (found.events_per_day, found.hours, found.types, found.repos_per_event, found.orgs_per_event, found.gap_share) == (2, 2, 2, 0.75, 0.25, 0.5)
    plan = profiles._jdf.queryExecution().optimizedPlan().toString().splitlines()
    tables = [line for line in plan if "Aggregate" in line and "gid" in line]
    assert tables and not any("avg(" in line for line in tables)
