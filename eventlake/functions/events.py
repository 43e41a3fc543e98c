"""Expressions over raw and stored event fields.

Every function takes and returns a Column and uses only built-in Spark expressions, so
they stay inside whole-stage codegen. Day and hour are computed from epoch microseconds,
which makes them UTC whatever the session time zone is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Organization names stored under another label: requests for exactly 'facebook' are
# stored as 'meta'. Matching is exact and case-sensitive.
DEFAULT_ALIASES: Mapping[str, str] = {"facebook": "meta"}

# A raw event id is valid when it is 1 to 18 ASCII digits, so it always fits a bigint.
# Patterns end in \z, not $, which in Java also matches before a final line break.
ID_PATTERN = r"^[0-9]{1,18}\z"

# ISO-8601 instant: date, 'T', time, optional 1-9 digit fraction, 'Z' or a +hh:mm/-hh:mm offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; feed names are matched ignoring ASCII case."""
    return F.translate(_col(c), _UPPER, _LOWER)


def org_alias(c: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Stored organization label of a requested name: exact alias, else the name as spelled."""
    name = _col(c)
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    label: Column | None = None
    for source, target in aliases.items():
        label = F.when(name == F.lit(source), F.lit(target)) if label is None else label.when(name == F.lit(source), F.lit(target))
    return name if label is None else label.otherwise(name)


def event_id(c: Column | str) -> Column:
    """Raw id text to bigint when it is 1 to 18 ASCII digits, else null."""
    raw = _col(c)
    return F.when(raw.rlike(ID_PATTERN), raw.cast("bigint"))


def event_type_name(c: Column | str) -> Column:
    """API type name to the stored constant: PullRequestEvent becomes PULL_REQUEST.

    Drops one trailing 'Event', puts '_' between a lower-case and a following
    upper-case ASCII letter, then upper-cases everything.
    """
    raw = _col(c)
    stem = F.when(raw.endswith("Event"), raw.substr(F.lit(1), F.length(raw) - F.lit(5))).otherwise(raw)
    return F.upper(F.regexp_replace(stem, "([a-z])([A-Z])", "$1_$2"))


def event_instant(c: Column | str, digits: int = 3) -> Column:
    """ISO-8601 text to a timestamp, offsets applied, truncated to milliseconds (or to
    microseconds with `digits=6`, for comparisons with fetch times).

    Null when the text is not of the accepted form or names no real instant. One
    regular expression checks the form; the parts then sit at fixed positions: 19
    characters of date and time, an optional fraction, and 'Z' or a 6-character
    offset at the end. Seconds and offset are parsed by Spark; the fraction, up to 9
    digits, is cut to milliseconds without rounding.
    """
    raw = _col(c)
    zulu = raw.endswith("Z")
    offset = F.when(zulu, F.lit("Z")).otherwise(F.substring(raw, -6, 6))
    fraction_len = F.length(raw) - F.lit(20) - F.when(zulu, F.lit(1)).otherwise(F.lit(6))
    fraction = F.substring(raw, F.lit(21), F.greatest(fraction_len, F.lit(0)))
    part = F.rpad(F.substring(fraction, 1, digits), digits, "0").cast("bigint")
    seconds = F.try_to_timestamp(F.concat(F.substring(raw, 1, 19), offset), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    if digits == 3:
        value = F.timestamp_millis(F.unix_millis(seconds) + part)
    elif digits == 6:
        value = F.timestamp_micros(F.unix_micros(seconds) + part)
    else:
        raise ValueError("digits must be 3 or 6")
    return F.when(raw.rlike(INSTANT_PATTERN), value)


def utc_date(c: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    micros = F.unix_micros(_col(c))
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def local_date(c: Column | str, tz: str) -> Column:
    """Calendar day of an instant in a named zone, daylight-saving rules included.

    from_utc_timestamp moves the instant by the zone's offset at that instant, so the
    UTC day of the moved value is the local calendar day.
    """
    return utc_date(F.from_utc_timestamp(_col(c), tz))


def event_format_line(
    id_col: Column | str = "id",
    repository: Column | str = "repository",
    type_col: Column | str = "type",
    created_at: Column | str = "createdAt",
    user: Column | str = "user",
) -> Column:
    """'Id: <id>, Repo: <repo>, Type: <type>, Date: <time>, User: <user>' with nulls as 'null'.

    The time is written like 'Mon Jan 01 23:59:59 UTC 2024'; a UTC session is expected.
    """

    def text(c: Column | str) -> Column:
        return F.coalesce(_col(c).cast("string"), F.lit("null"))

    when = F.date_format(_col(created_at), "EEE MMM dd HH:mm:ss 'UTC' yyyy")
    return F.concat(
        F.lit("Id: "), text(id_col),
        F.lit(", Repo: "), text(repository),
        F.lit(", Type: "), text(type_col),
        F.lit(", Date: "), F.coalesce(when, F.lit("null")),
        F.lit(", User: "), text(user),
    )
