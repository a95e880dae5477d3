"""Row-level operators on the action log: typing and date/time filters.

These never group, so they pipeline into the scan's stage. Date filters compare the stored
`yyyy-MM-dd` text with text bounds as well as with typed dates: the text comparison is what
reaches the Parquet reader as a pushed filter (and prunes `date=` partitions of a
partitioned log), the typed one keeps the exact semantics for any malformed text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.timeparse import (
    date_hour_text,
    date_or_null,
    parse_action_time,
    parse_date,
    time_text,
)
from visitlens.schemas import ACTION_COLUMNS

DateLike = dt.date | str


def _as_date(value: DateLike | None, what: str) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"{what} is not a yyyy-MM-dd date: {value!r}") from exc


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Type the raw log: `date` as a date, `action_time` as `TIMESTAMP_NTZ`, plus
    `action_time_text` (two-digit hour) and a `date_hour` key `yyyy-MM-dd_HH`.

    A null, impossible or trailing-text action time, or a non-null unreadable date, fails
    the job, so no partial output is ever produced.
    """
    t = parse_action_time("action_time")
    typed = actions.select(
        *[
            parse_date("date").alias("date")
            if c == "date"
            else t.alias("action_time")
            if c == "action_time"
            else F.col(c)
            for c in ACTION_COLUMNS
        ]
    )
    return typed.withColumns(
        {
            "action_time_text": time_text("action_time"),
            "date_hour": date_hour_text("action_time"),
        }
    )


def date_range_predicate(start_date: DateLike | None, end_date: DateLike | None) -> Column:
    """`start_date <= date <= end_date` on the landing-date text; no upper bound when
    `end_date` is None. A missing start date raises; a null date never passes."""
    lo = _as_date(start_date, "start_date")
    if lo is None:
        raise ValueError("a date range needs a start date")
    hi = _as_date(end_date, "end_date")
    text = F.col("date")
    typed = date_or_null(text)
    # Text bounds are pushed down to the scan; the typed test is exact for odd text.
    pred = (text >= F.lit(lo.isoformat())) & (typed >= F.lit(lo))
    if hi is not None:
        pred = pred & (text <= F.lit(hi.isoformat())) & (typed <= F.lit(hi))
    return pred


def filter_date_range(
    actions: DataFrame, start_date: DateLike | None, end_date: DateLike | None = None
) -> DataFrame:
    """Keep actions whose landing date lies in `[start_date, end_date]`, before any grouping.

    A session crossing a bound keeps only its rows inside the range.
    """
    return actions.where(date_range_predicate(start_date, end_date))


def filter_time_window(
    actions: DataFrame,
    lo: dt.datetime | str | None = None,
    hi: dt.datetime | str | None = None,
) -> DataFrame:
    """Keep actions with `lo < action_time < hi` (each bound optional, both strict).

    Rows with a null action time are dropped; a non-null unreadable one fails the job.
    """

    def as_ts(v, what):
        if v is None or isinstance(v, dt.datetime):
            return v
        try:
            return dt.datetime.fromisoformat(str(v))
        except ValueError as exc:
            raise ValueError(f"{what} is not a timestamp: {v!r}") from exc

    lo, hi = as_ts(lo, "lo"), as_ts(hi, "hi")
    t = parse_action_time("action_time")
    pred = F.col("action_time").isNotNull()
    if lo is not None:
        pred = pred & (t > F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        pred = pred & (t < F.lit(hi).cast("timestamp_ntz"))
    if lo is None and hi is None:
        # Still read every time, so that unreadable text fails the job.
        pred = pred & t.isNotNull()
    return actions.where(pred)


def filter_relative_day(
    actions: DataFrame, days_before: int = 0, as_of: DateLike | Column | None = None
) -> DataFrame:
    """Keep actions that landed `days_before` days before `as_of` (0 for that day).

    `as_of` defaults to the current date; it may also be a Column, such as a scalar
    computed from the data.
    """
    if days_before < 0:
        raise ValueError("days_before must be >= 0")
    if as_of is None:
        day = F.date_sub(F.current_date(), days_before)
    elif isinstance(as_of, Column):
        day = F.date_sub(as_of, days_before)
    else:
        target = _as_date(as_of, "as_of") - dt.timedelta(days=days_before)
        # A literal day pushes down to the scan as an equality on the text.
        return actions.where(
            (F.col("date") == F.lit(target.isoformat())) & (date_or_null("date") == F.lit(target))
        )
    # The current date folds to a literal, which pushes down as well.
    return actions.where((F.col("date") == day.cast("string")) & (date_or_null("date") == day))
