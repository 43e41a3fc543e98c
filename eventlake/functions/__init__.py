"""Column functions: pure expressions, evaluated in the JVM inside whole-stage codegen."""

from eventlake.functions.events import (
    DEFAULT_ALIASES,
    ascii_lower,
    event_format_line,
    event_id,
    event_instant,
    event_type_name,
    local_date,
    org_alias,
    utc_date,
    utc_hour,
)

__all__ = [
    "DEFAULT_ALIASES",
    "ascii_lower",
    "event_format_line",
    "event_id",
    "event_instant",
    "event_type_name",
    "local_date",
    "org_alias",
    "utc_date",
    "utc_hour",
]
