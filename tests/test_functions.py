import datetime as dt

from pyspark.sql import functions as F

from eventlake.functions import events as fx

UTC = dt.timezone.utc


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


def _ts(spark, text):
    out = _one(spark, F.date_format(fx.event_instant("v"), "yyyy-MM-dd HH:mm:ss.SSS"), text)
    return out


def test_event_instant_offsets_and_truncation(spark):
    assert _ts(spark, "2024-03-01T12:00:00+02:00") == "2024-03-01 10:00:00.000"
    assert _ts(spark, "2024-01-01T23:59:59.999999Z") == "2024-01-01 23:59:59.999"
    assert _ts(spark, "2024-01-01T23:59:59.5Z") == "2024-01-01 23:59:59.500"
    assert _ts(spark, "2024-01-01T00:00:00.123456789-01:30") == "2024-01-01 01:30:00.123"
    assert _ts(spark, "2024-01-01T10:00:00+00:00") == "2024-01-01 10:00:00.000"


def test_event_instant_rejects_malformed(spark):
    for bad in [
        "2024-04-10 at 12:52:43Z",
        "2024-04-10T12:52:43",
        "2024-02-30T00:00:00Z",
        "2024-04-10T25:00:00Z",
        " 2024-04-10T12:52:43Z",
        "2024-04-10T12:52:43.Z",
        "2024-04-10T12:52:43.1234567890Z",
        "2024-04-10T12:52:43Z\n",
        None,
    ]:
        assert _one(spark, fx.event_instant("v"), bad) is None, bad


def test_event_id(spark):
    assert _one(spark, fx.event_id("v"), "26734333844") == 26734333844
    assert _one(spark, fx.event_id("v"), "123456789012345678") == 123456789012345678
    for bad in ["E330182196477312", "1234567890123456789", "", " 12", "12 ", "-5", None, "１２"]:
        assert _one(spark, fx.event_id("v"), bad) is None, bad


def test_event_type_name(spark):
    cases = {
        "PullRequestEvent": "PULL_REQUEST",
        "IssuesEvent": "ISSUES",
        "PullRequestReviewCommentEvent": "PULL_REQUEST_REVIEW_COMMENT",
        "PushEvent": "PUSH",
        "Event": "",
        "EventEvent": "EVENT",
        "already_UPPER": "ALREADY_UPPER",
        "aBcD": "A_BC_D",
        "CIRunEvent": "CIRUN",
    }
    for raw, want in cases.items():
        assert _one(spark, fx.event_type_name("v"), raw) == want, raw


def test_org_alias_is_exact(spark):
    df = spark.createDataFrame([("facebook",), ("Facebook",), ("facebook ",), ("Microsoft",)], "v string")
    got = [r[0] for r in df.select(fx.org_alias("v")).collect()]
    assert got == ["meta", "Facebook", "facebook ", "Microsoft"]


def test_ascii_lower_only_folds_ascii(spark):
    assert _one(spark, fx.ascii_lower("v"), "MiCrOsOfT-Ä") == "microsoft-Ä"


def test_dates_in_utc_and_local_zone(spark):
    df = spark.createDataFrame([("2024-01-02T03:00:00Z",), ("2024-07-02T06:59:59Z",), ("2024-07-02T07:00:00Z",)], "v string")
    rows = df.select(fx.utc_date(fx.event_instant("v")).alias("d"), fx.local_date(fx.event_instant("v"), "America/Los_Angeles").alias("l")).collect()
    assert [(r.d.isoformat(), r.l.isoformat()) for r in rows] == [
        ("2024-01-02", "2024-01-01"),
        ("2024-07-02", "2024-07-01"),
        ("2024-07-02", "2024-07-02"),
    ]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = _one(spark, fx.utc_date(fx.event_instant("v")), "2024-01-01T20:00:00Z")
        hour = _one(spark, fx.utc_hour(fx.event_instant("v")), "2024-01-01T20:00:00Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2024, 1, 1) and hour == 20


def test_event_format_line(spark):
    df = spark.createDataFrame(
        [(26734333844, "facebook/repo-2", "PUSH", dt.datetime(2024, 1, 1, 23, 59, 59, 999000, tzinfo=UTC), None)],
        "id long, repository string, type string, createdAt timestamp, user string",
    )
    line = df.select(fx.event_format_line().alias("l")).first()["l"]
    assert line == "Id: 26734333844, Repo: facebook/repo-2, Type: PUSH, Date: Mon Jan 01 23:59:59 UTC 2024, User: null"


def test_event_instant_microseconds(spark):
    out = _one(spark, F.date_format(fx.event_instant("v", digits=6), "HH:mm:ss.SSSSSS"), "2024-01-01T23:59:59.1234567Z")
    assert out == "23:59:59.123456"
