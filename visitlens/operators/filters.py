"""Session filters on profiled sessions (sessions joined to user profiles).

Each filter is a predicate builder plus a `where`. Shared rules: a criterion that is not set
passes everything; a set list that is empty passes nothing; an active criterion rejects a
session that has no value for it; text matches exactly (case-sensitive, untrimmed, no
Unicode folding). Keyword and category filters select whole sessions: the session's
duration and action count still cover all of its actions.

Profile predicates (age, profession, city, sex) reference only profile columns, so Catalyst
pushes them below the session/profile join onto the profile side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.operators.criteria import Criteria


def _true() -> Column:
    return F.lit(True)


def _false() -> Column:
    return F.lit(False)


def age_predicate(start_age: int | None, end_age: int | None) -> Column:
    """Inclusive age range; off unless both bounds are set. A null age never passes."""
    if start_age is None or end_age is None:
        return _true()
    return F.col("age").between(F.lit(int(start_age)), F.lit(int(end_age)))


def value_in_predicate(column: str, values: Sequence[str] | None) -> Column:
    """Exact membership of a text column in `values`; None is off, empty passes nothing."""
    if values is None:
        return _true()
    values = list(values)
    if not values:
        return _false()
    return F.col(column).isin(values)


def sex_predicate(value: str | None) -> Column:
    """Exact equality with one value, never split on commas; off when null or empty."""
    if value is None or value == "":
        return _true()
    return F.col("sex") == F.lit(value)


def keywords_predicate(values: Sequence[str] | None) -> Column:
    """The session searched any of `values` (whole exact values)."""
    if values is None:
        return _true()
    values = list(values)
    if not values:
        return _false()
    return F.arrays_overlap(
        F.col("search_keywords"), F.array(*[F.lit(v) for v in values]).cast("array<string>")
    )


def categories_predicate(values: Sequence[int] | None) -> Column:
    """The session clicked any of the category ids in `values` (compared as integers)."""
    if values is None:
        return _true()
    values = [int(v) for v in values]
    if not values:
        return _false()
    return F.arrays_overlap(
        F.col("click_category_ids"), F.array(*[F.lit(v) for v in values]).cast("array<bigint>")
    )


def _keep(df: DataFrame, pred: Column) -> DataFrame:
    return df.where(F.coalesce(pred, _false()))


def filter_age(sessions: DataFrame, start_age: int | None, end_age: int | None) -> DataFrame:
    return _keep(sessions, age_predicate(start_age, end_age))


def filter_professionals(sessions: DataFrame, values: Sequence[str] | None) -> DataFrame:
    return _keep(sessions, value_in_predicate("professional", values))


def filter_cities(sessions: DataFrame, values: Sequence[str] | None) -> DataFrame:
    return _keep(sessions, value_in_predicate("city", values))


def filter_sex(sessions: DataFrame, value: str | None) -> DataFrame:
    return _keep(sessions, sex_predicate(value))


def filter_keywords(sessions: DataFrame, values: Sequence[str] | None) -> DataFrame:
    return _keep(sessions, keywords_predicate(values))


def filter_categories(sessions: DataFrame, values: Sequence[int] | None) -> DataFrame:
    return _keep(sessions, categories_predicate(values))


def profile_predicate(c: Criteria) -> Column:
    """AND of the profile criteria a task sets (age, professions, cities, sex)."""
    return (
        age_predicate(c.start_age, c.end_age)
        & value_in_predicate("professional", c.professionals)
        & value_in_predicate("city", c.cities)
        & sex_predicate(c.sex)
    )


def session_predicate(c: Criteria) -> Column:
    """AND of every criterion a task sets, over profiled session rows."""
    return (
        profile_predicate(c)
        & keywords_predicate(c.keywords)
        & categories_predicate(c.category_ids)
    )


def filter_sessions(sessions: DataFrame, c: Criteria) -> DataFrame:
    """Keep profiled sessions meeting all of the task's criteria."""
    return _keep(sessions, session_predicate(c))
