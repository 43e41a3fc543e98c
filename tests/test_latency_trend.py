"""Delays from an event's creation to its first landing, per feed and day."""

import datetime as dt
import re

from eventlake.operators import quality
from eventlake.schema import PAGE


def _at(hour, minute=0, micros=0):
    return dt.datetime(2024, 3, 1, hour, minute, 0, micros)


def _event(i, created):
    return (str(i), "PushEvent", ("o/r",), ("ann",), created)


def test_first_landing_counts_and_feeds_without_a_name_give_no_row(spark):
    """Made-up pages: one twice, an id that comes back with other times, empty and unnamed ones."""
    ten, early = "2024-03-01T10:00:00Z", "2024-03-01T09:00:00Z"
    first = ("Org", 1, 0, _at(10, 0, 500_000), [_event(1, ten), _event(1, early), _event(2, "2024-03-01T10:00:02Z"), _event("x", ten)])
    pages = [first, first, ("org", 1, 1, _at(10, 0, 500_000), [_event(1, early), _event(3, ten)]), ("ORG", 2, 0, _at(11), [_event(1, early), _event(4, ten)])]
    pages += [("org", 3, 0, _at(12), None), ("org", 3, 1, _at(12), []), (None, 4, 0, _at(12), [_event(5, ten)])]
    trend = quality.latency_trend(spark.createDataFrame(pages, PAGE))
    assert [tuple(r) for r in trend.collect()] == [("org", dt.date(2024, 3, 1), 4, 0.5, 3600.0, 3600.0)]


def test_no_second_is_shuffled_with_every_id(spark):
    plan = quality.latency_trend(spark.createDataFrame([], PAGE))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(feed#\d+, day#\d+, FLOOR\(delay#\d+\)", plan)
