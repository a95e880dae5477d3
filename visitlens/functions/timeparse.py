"""Parsing of the action log's date and time text.

Action times are naive wall-clock text `yyyy-MM-dd H:mm:ss` whose hour has one or two
digits. They are parsed to `TIMESTAMP_NTZ`, so no session time zone or daylight-saving rule
ever shifts them. Two flavours exist: a strict one that fails the job on a null or unreadable
time (the session report must never silently drop an action), and a lenient one that yields
null, for data-quality checks and feed validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.schemas import ACTION_TIME_FORMAT, DATE_FORMAT

# The parser itself would take an hour of three digits.
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_action_time(c: Column | str) -> Column:
    """The action time as `TIMESTAMP_NTZ`, or null when it is null or not a real time.

    `try_to_timestamp` only decides validity (same pattern, same strict resolver); the value
    itself is parsed zone-free, so no daylight-saving rule can shift it.
    """
    c = _col(c)
    fmt = F.lit(ACTION_TIME_FORMAT)
    return F.when(c.rlike(_TIME_SHAPE) & F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))


def parse_action_time(c: Column | str, what: str = "action_time") -> Column:
    """The action time as `TIMESTAMP_NTZ`; a null or unreadable value fails the job."""
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(ACTION_TIME_FORMAT))
    return F.when(c.rlike(_TIME_SHAPE), parsed).otherwise(
        F.raise_error(
            F.concat(F.lit(f"null or unreadable {what}: "), F.coalesce(c, F.lit("<null>")))
        )
    )


def time_text(c: Column | str) -> Column:
    """A `TIMESTAMP_NTZ` of whole seconds as `yyyy-MM-dd HH:mm:ss`. `date_format` would take it for a
    time in the session's zone and move what falls into a daylight-saving gap."""
    return _col(c).cast("string")


def epoch_seconds(c: Column | str) -> Column:
    """A `TIMESTAMP_NTZ` as whole seconds since 1970, read off the clock without any time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def from_epoch_seconds(c: Column | str) -> Column:
    """The `TIMESTAMP_NTZ` that `epoch_seconds` turns into the given number."""
    return F.timestamp_add("SECOND", _col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def date_hour_text(c: Column | str) -> Column:
    """The clock hour of a `TIMESTAMP_NTZ` as `yyyy-MM-dd_HH`."""
    return F.translate(F.substring(time_text(c), 1, 13), " ", "_")


def date_or_null(c: Column | str) -> Column:
    """A `yyyy-MM-dd` text as a date, or null when it is null or not a real date."""
    return F.try_to_date(_col(c), DATE_FORMAT)


def parse_date(c: Column | str, what: str = "date") -> Column:
    """A `yyyy-MM-dd` text as a date; null stays null, a non-null unreadable value fails."""
    c = _col(c)
    parsed = F.to_date(c, DATE_FORMAT)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c))
    )
