"""Commits of archived pushes, and archived events that no ingest stored."""

import datetime as dt
import re

from eventlake.operators import pushes, quality
from eventlake.schema import ARCHIVE, PAGE


def _push(i, repo, payload, who="ann", kind="PushEvent"):
    return (i, kind, who, repo, "org", dt.datetime(2024, 3, 1, 0, 0, i), payload)


def test_commit_log_takes_the_first_push(spark):
    rows = [
        _push(2, "o/r", '{"ref": "refs/heads/dev", "commits": [{"sha": "a", "message": "later"}]}', "bob"),
        _push(1, "o/r", '{"ref": "refs/heads/main", "commits": [{"sha": "a", "message": " é\\n"}, {"sha": "a", "message": "x"}, {"sha": null}]}'),
        _push(1, "o/r", '{"ref": "refs/heads/main", "commits": [{"sha": "a", "message": " é\\n"}, {"sha": "a", "message": "x"}, {"sha": null}]}'),
        _push(3, "o/r", "{broken"),
        _push(6, "o/r", "{'commits': [{'sha': 'a'}]}"),
        _push(7, "o/r", '{"commits": [{"sha": "a"}]} and more'),
        _push(8, "o/r", '{"commits": [{"sha": "a"}]}]'),
        _push(9, "o/r", '{"commits": [{"sha": "a"}]}, {"commits": []}'),
        _push(4, "o/r", "{}"),
        _push(5, "o/r", '{"commits": [{"sha": "b"}]}', kind="OtherEvent"),
    ]
    [row] = pushes.commit_log(spark.createDataFrame(rows, ARCHIVE)).collect()
    assert row[:6] == ("o/r", "a", " é\n", "main", "ann", 1) and row.pushes == 2


def test_a_release_takes_the_commits_up_to_its_time(spark):
    """Made-up pushes: at the release's own second, a day before it, and after the last one."""
    commit = lambda sha: f'{{"commits": [{{"sha": "{sha}", "message": "{sha}"}}]}}'
    rows = [_push(5, "o/r", commit("same time")), _push(3, "o/r", commit("first"), None), _push(9, "o/r", commit("too late")), _push(4, "o/other", commit("no release"))]
    rows += [_push(i, "o/r", "{}", kind="ReleaseEvent") for i in (5, 5, 4)] + [_push(1, "o/empty", "{}", kind="ReleaseEvent")]
    rows += [(20, "PushEvent", "bob", "o/r", "org", dt.datetime(2024, 2, 1), commit("days before"))]
    found = {tuple(r) for r in pushes.release_notes(spark.createDataFrame(rows, ARCHIVE)).selectExpr("release_id", "commits", "array_join(contributors, ',')", "array_join(notes, ',')").collect()}
    assert found == {(4, 2, "bob", "days before,first"), (5, 1, "ann", "same time"), (1, 0, "", "")}


def test_commits_without_a_repository_or_time_wait_for_no_later_day(spark):
    """Made-up pushes that lack a repository or a time, in an archive that holds each row twice."""
    day = lambda d: None if d is None else dt.datetime(2024, 3, d)
    event = lambda i, kind, repo, d: (i, kind, "ann", repo, "org", day(d), f'{{"commits": [{{"sha": "{i}", "message": "{i}"}}, {{"sha": "{i}-silent"}}]}}')
    rows = [event(i, "PushEvent", repo, d) for i, repo, d in [(1, None, 1), (2, None, 2), (3, "o/r", None), (4, "o/r", 1), (5, "o/r", 2)]]
    rows += [event(i, "ReleaseEvent", repo, d) for i, repo, d in [(11, None, 2), (12, "o/r", None), (13, "o/r", 3), (14, "o/r", 3), (15, "o/r", 4)]]
    notes = pushes.release_notes(spark.createDataFrame(rows * 2, ARCHIVE))
    assert {r.release_id: (r.commits, r.notes) for r in notes.collect()} == {11: (2, ["2"]), 12: (2, ["3"]), 13: (4, ["4", "5"]), 14: (0, []), 15: (0, [])}


def test_release_notes_parse_and_shuffle_payloads_in_one_branch(spark):
    archive = spark.createDataFrame([_push(1, "o/r", "{}")], ARCHIVE)
    plan = pushes.release_notes(archive)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") == 1


def test_release_notes_do_not_group_commits_by_push(spark):
    plan = pushes.release_notes(spark.createDataFrame([], ARCHIVE))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(repo_name#\d+, \w+#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(repo_name#\d+, \w+#\d+, id#", plan)


def test_first_push_at_one_time_has_the_lowest_id_and_an_unknown_time_comes_first(spark):
    """Made-up pushes of the same commits, each archived twice."""
    at = dt.datetime(2024, 3, 1)
    event = lambda i, when, *shas: (i, "PushEvent", f"user-{i}", "o/r", "org", when, '{"commits": [' + ", ".join(f'{{"sha": "{s}"}}' for s in shas) + "]}")
    rows = [event(9, at, "a", "b"), event(8, at, "x", "a"), event(7, at + dt.timedelta(1), "a", "b"), event(10, None, "b")]
    found = pushes.first_pushes(spark.createDataFrame(rows * 2, ARCHIVE)).where("sha <> 'x'")
    assert {(r.sha, r.push_id, r.pusher, r.pushed_at, r.place, r.message, r.branch, r.pushes) for r in found.collect()} == {("a", 8, "user-8", at, 1, None, None, 3), ("b", 10, "user-10", None, 0, None, None, 3)}


def test_event_history_shuffles_landed_events_once(spark):
    plan = pushes.event_history(spark.createDataFrame([], PAGE))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_event_history_with_unknown_values_and_repeated_pages(spark):
    """Made-up polls: a page landed twice, an id twice in one poll, a name that goes and comes back."""
    def page(poll, number, *names):
        events = [("7", "PushEvent", name and (name,), None, "2024-03-01T00:00:00Z") for name in names]
        return ("org", poll, number, dt.datetime(2024, 3, poll), events)

    pages = [page(4, 0, None), page(1, 1, "late"), page(1, 0, None, "o/r"), page(1, 0, None, "o/r"), page(2, 0, None), page(3, 0, "o/r"), ("org", 5, 0, dt.datetime(2024, 3, 5), None), page(6, 0)]
    found = pushes.event_history(spark.createDataFrame(pages, PAGE)).orderBy("version")
    assert [(r.id, r.version, r.repository, r.type, r.user, r.from_poll, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()] == [
        (7, 1, None, "PUSH", None, 1, 1, 3), (7, 2, "o/r", "PUSH", None, 3, 3, 4), (7, 3, None, "PUSH", None, 4, 4, None)
    ]


def test_archive_gaps_tell_skipped_from_never_landed(spark):
    archive = spark.createDataFrame([_push(i, "org/r", "{}") for i in (1, 2, 3)], ARCHIVE)
    event = ("2", "PushEvent", ("org/r",), ("ann",), "2024-03-01T00:00:02Z")
    pages = spark.createDataFrame([("org", 1, 0, dt.datetime(2024, 3, 2), [event])], PAGE)
    requests = spark.createDataFrame([(1, "ORG")], "org_rank long, feed_org string")
    table = spark.createDataFrame([(1,)], "id long")
    gaps = quality.archive_gaps(archive, requests, table, pages)
    assert {(r.id, r.landed) for r in gaps.collect()} == {(2, True), (3, False)}
