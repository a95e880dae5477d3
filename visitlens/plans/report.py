"""The session report: for a task, count the matching profiled sessions and their shares in
nine duration and six action-count buckets.

Plan for one task (`session_report_for`):

1. Scan the action log with the task's date range as a pushed filter (partition pruning on a
   date-partitioned log).
2. One `groupBy(session_id)` with fixed-width aggregation state: owner, action count,
   earliest and latest time, and, only when the task filters on them, whether the session
   searched a listed keyword or clicked a listed category (`bool_or`), instead of collecting
   keyword and category sets. Spark combines these map-side before the single shuffle.
3. Inner join with the profile columns; profile criteria are pushed onto the profile side.
4. One global aggregate of the 16 counters (partial per task, tiny final merge), then the
   ratios.

All valid tasks at once (`session_reports_all_tasks`) share one pass. The log is rolled up once per
(session, landing day). A date range takes a run of a session's days, so each session is spread into
the runs of its days, which for nearly all sessions is one; how many date ranges there are doesn't
matter. Profiles are joined once; each run is then matched against the tasks with higher-order functions
over a literal list of criteria, exploded to (task, session) pairs and counted per task with map-side
partial aggregation.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.operators.actions import date_range_predicate, filter_date_range
from visitlens.operators.counters import ratio_columns, session_counters, session_ratios
from visitlens.operators.criteria import (
    Criteria,
    criteria_for_task,
    decode_task_params,
)
from visitlens.operators.enrich import profiles
from visitlens.operators.filters import profile_predicate
from visitlens.operators.sessions import session_day_partials
from visitlens.functions.timeparse import date_or_null, parse_action_time
from visitlens.schemas import REPORT_COLUMNS, REPORT_SCHEMA

# Tasks that share a pass over the log; it keeps the literal criteria list in the plan small.
TASKS_PER_PASS = 5000
# Separate date ranges that are pushed to the scan one by one.
PUSHED_RANGES = 32


def report_sessions(actions: DataFrame, c: Criteria) -> DataFrame:
    """Sessions with just what the report needs: owner, duration, action count and
    keyword/category match flags for the task's lists (fixed-width aggregation state)."""
    cols = {
        "session_id": F.col("session_id"),
        "user_id": F.col("user_id"),
        "t": parse_action_time("action_time"),
    }
    aggs = [
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("step_length"),
        F.min("t").alias("start_time"),
        F.max("t").alias("end_time"),
    ]
    if c.keywords is not None:
        kws = list(c.keywords)
        cols["kw_hit"] = F.col("search_keyword").isin(kws) if kws else F.lit(False)
        aggs.append(F.bool_or(F.coalesce("kw_hit", F.lit(False))).alias("kw_hit"))
    if c.category_ids is not None:
        ids = [int(x) for x in c.category_ids]
        cols["cat_hit"] = F.col("click_category_id").isin(ids) if ids else F.lit(False)
        aggs.append(F.bool_or(F.coalesce("cat_hit", F.lit(False))).alias("cat_hit"))
    typed = actions.select(*[expr.alias(name) for name, expr in cols.items()])
    rolled = typed.groupBy("session_id").agg(*aggs)
    return rolled.withColumn(
        "visit_length", F.timestamp_diff("SECOND", "start_time", "end_time").cast("long")
    )


def report_for_criteria(
    actions: DataFrame, users: DataFrame, c: Criteria, taskid: int
) -> DataFrame:
    """The one-row report of a decoded task over the given action log and profiles."""
    dated = filter_date_range(actions, c.start_date, c.end_date)
    sessions = report_sessions(dated, c)
    joined = sessions.join(profiles(users), "user_id", "inner")
    keep = profile_predicate(c)
    if "kw_hit" in sessions.columns:
        keep = keep & F.col("kw_hit")
    if "cat_hit" in sessions.columns:
        keep = keep & F.col("cat_hit")
    kept = joined.where(F.coalesce(keep, F.lit(False)))
    return session_ratios(session_counters(kept), taskid).select(REPORT_COLUMNS)


def session_report_for(
    actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int
) -> DataFrame:
    """Report row for `task_id`. Raises at once for an unknown id or malformed criteria;
    a null or unreadable action time among the date-limited rows fails the job."""
    c = criteria_for_task(tasks, task_id)
    return report_for_criteria(actions, users, c, int(task_id))


# ---------------------------------------------------------------------------------------
# Many tasks in one pass


def _task_struct_type() -> T.StructType:
    return T.StructType(
        [
            T.StructField("taskid", T.LongType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("end_date", T.DateType()),
            T.StructField("start_age", T.IntegerType()),
            T.StructField("end_age", T.IntegerType()),
            T.StructField("professionals", T.ArrayType(T.StringType())),
            T.StructField("cities", T.ArrayType(T.StringType())),
            T.StructField("sex", T.StringType()),
            T.StructField("keywords", T.ArrayType(T.StringType())),
            T.StructField("category_ids", T.ArrayType(T.LongType())),
        ]
    )


def _range_takes_run(t: Column) -> Column:
    """Whether task `t`'s date range holds all days of the current run, and none next to it."""
    begins = (t["start_date"] <= F.col("first_day")) & (F.col("day_before").isNull() | (F.col("day_before") < t["start_date"]))
    ends = t["end_date"].isNull() | (F.col("last_day") <= t["end_date"])
    return begins & ends & (F.col("day_after").isNull() | F.coalesce(t["end_date"] < F.col("day_after"), F.lit(False)))


def runs_of_days(partials: DataFrame) -> DataFrame:
    """Every session once for each run of its landing days, as a date range would find it.

    first_day and last_day bound the run; day_before and day_after are the session's next days outside it,
    or null. A session of n landing days has n (n + 1) / 2 runs.
    """
    state = F.struct("day", *[c for c in partials.columns if c not in ("session_id", "day")])
    sessions = partials.groupBy("session_id").agg(F.array_sort(F.collect_list(state)).alias("days"))
    days, last = F.col("days"), F.size("days") - 1

    def run(i: Column, j: Column) -> Column:
        return F.struct(
            F.get(days, i - 1)["day"].alias("day_before"), F.get(days, j + 1)["day"].alias("day_after"),
            F.slice(days, i + 1, j - i + 1).alias("run"),
        )

    runs = F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(F.sequence(i, last), lambda j: run(i, j))))
    spread = sessions.select("session_id", F.explode(runs).alias("r")).select("session_id", "r.*")

    def each(name: str) -> Column:
        return F.transform("run", lambda day: day[name])

    return spread.select(
        "session_id", "day_before", "day_after",
        F.array_min(each("day")).alias("first_day"), F.array_max(each("day")).alias("last_day"),
        F.array_min(each("user_id")).alias("user_id"),
        F.array_distinct(F.flatten(each("search_keywords"))).alias("search_keywords"),
        F.array_distinct(F.flatten(each("click_category_ids"))).alias("click_category_ids"),
        F.aggregate(each("step_length"), F.lit(0).cast("long"), lambda total, n: total + n).alias("step_length"),
        F.timestamp_diff("SECOND", F.array_min(each("start_time")), F.array_max(each("end_time"))).cast("long").alias("visit_length"),
    )


def within_any(ranges: list[tuple[dt.date, dt.date | None]]) -> Column:
    """Whether the landing date lies in any of the ranges (first and last day; None for no end).

    Ranges that overlap or touch are merged. The outermost bounds always reach the scan, and up to
    `PUSHED_RANGES` merged ranges do so one by one.
    """
    merged: list[tuple[dt.date, dt.date]] = []
    for low, high in sorted((low, high or dt.date.max) for low, high in ranges):
        if merged and low.toordinal() <= merged[-1][1].toordinal() + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], high))
        else:
            merged.append((low, high))
    bounds = date_range_predicate(merged[0][0], merged[-1][1])
    if len(merged) <= PUSHED_RANGES:
        return reduce(Column.__or__, (date_range_predicate(*span) for span in merged))
    spans = T.StructType([T.StructField(name, T.DateType()) for name in ("low", "high")])
    listed = _literal_array([{"low": low, "high": high} for low, high in merged], spans)
    day = date_or_null(F.col("date"))
    return bounds & F.exists(listed, lambda span: (span["low"] <= day) & (day <= span["high"]))


def _task_matches(t: Column) -> Column:
    """Whether the current profiled session row meets task `t`'s criteria (a struct)."""

    def unset_or(value: Column, test: Column) -> Column:
        return F.when(value.isNull(), F.lit(True)).otherwise(F.coalesce(test, F.lit(False)))

    age_ok = F.when(t["start_age"].isNull() | t["end_age"].isNull(), F.lit(True)).otherwise(
        F.coalesce(F.col("age").between(t["start_age"], t["end_age"]), F.lit(False))
    )
    sex_ok = F.when(t["sex"].isNull() | (t["sex"] == F.lit("")), F.lit(True)).otherwise(
        F.coalesce(F.col("sex") == t["sex"], F.lit(False))
    )
    return (
        _range_takes_run(t)
        & age_ok
        & unset_or(t["professionals"], F.array_contains(t["professionals"], F.col("professional")))
        & unset_or(t["cities"], F.array_contains(t["cities"], F.col("city")))
        & sex_ok
        & unset_or(t["keywords"], F.arrays_overlap(F.col("search_keywords"), t["keywords"]))
        & unset_or(
            t["category_ids"], F.arrays_overlap(F.col("click_category_ids"), t["category_ids"])
        )
    )


def _literal_array(rows: list[dict], struct_type: T.StructType) -> Column:
    """A literal array of structs (small, driver-known control data) for use in a plan.

    The rows travel as one JSON text that the optimizer decodes once (constant folding), so
    the plan holds a plain literal; dates are written as ISO `yyyy-MM-dd` text.
    """
    text = json.dumps(
        [{f.name: r[f.name] for f in struct_type.fields} for r in rows],
        default=lambda v: v.isoformat() if isinstance(v, dt.date) else str(v),
    )
    return F.from_json(F.lit(text), T.ArrayType(struct_type))


def decode_session_tasks(tasks: DataFrame) -> DataFrame:
    """Decoded criteria of every task of type `session`."""
    return decode_task_params(tasks.where(F.col("task_type") == F.lit("session")))


def rejected_session_tasks(tasks: DataFrame) -> DataFrame:
    """Session tasks whose criteria are invalid: the side output of a multi-task run."""
    return (
        decode_session_tasks(tasks)
        .where(~F.col("valid"))
        .select("task_id", F.lit("invalid_criteria").alias("reason"))
    )


def valid_session_tasks(tasks: DataFrame) -> list[dict]:
    """The valid session tasks' criteria, decoded on the cluster; only these small control
    rows reach the driver."""
    return [r.asDict() for r in decode_session_tasks(tasks).where(F.col("valid")).collect()]


def reports_for_tasks(
    spark: SparkSession, actions: DataFrame, users: DataFrame, task_rows: list[dict]
) -> DataFrame:
    """Report rows for decoded tasks (dicts of `decode_task_params` columns), with one pass
    over the log for every `TASKS_PER_PASS` of them."""
    if not task_rows:
        return spark.createDataFrame([], REPORT_SCHEMA)
    if len(task_rows) > TASKS_PER_PASS:
        first = reports_for_tasks(spark, actions, users, task_rows[:TASKS_PER_PASS])
        return first.union(reports_for_tasks(spark, actions, users, task_rows[TASKS_PER_PASS:]))
    in_any = within_any([(r["start_date"], r["end_date"]) for r in task_rows])
    sessions = runs_of_days(session_day_partials(actions.where(in_any)))
    enriched = sessions.join(profiles(users), "user_id")

    task_type = _task_struct_type()
    task_lits = _literal_array(
        [
            {
                "taskid": int(r["task_id"]),
                "start_date": r["start_date"],
                "end_date": r["end_date"],
                "start_age": r["start_age"],
                "end_age": r["end_age"],
                "professionals": r["professionals"],
                "cities": r["cities"],
                "sex": r["sex"],
                "keywords": r["keywords"],
                "category_ids": r["category_ids"],
            }
            for r in task_rows
        ],
        task_type,
    )
    matched = enriched.withColumn(
        "taskid",
        F.explode(F.transform(F.filter(task_lits, _task_matches), lambda t: t["taskid"])),
    )
    counters = session_counters(matched, ["taskid"])
    all_ids = spark.createDataFrame(
        [(int(r["task_id"]),) for r in task_rows], "taskid long"
    )
    # Tasks that match no session still get a row (count 0, null ratios).
    filled = all_ids.join(counters, "taskid", "left").fillna(0)
    return session_ratios(filled, F.col("taskid")).select(REPORT_COLUMNS)


def session_reports_all_tasks(
    spark: SparkSession, actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """One report row per valid session task, sharing one pass over the action log."""
    return reports_for_tasks(spark, actions, users, valid_session_tasks(tasks))


# ---------------------------------------------------------------------------------------
# Segmented reports


def session_report_by_day(
    actions: DataFrame, users: DataFrame, start_date, end_date
) -> DataFrame:
    """One report row per landing day in `[start_date, end_date]` that has actions.

    Day d's report covers only day d's actions, so a session crossing midnight counts on
    each day with its part there. The per-day roll-up is a single `groupBy(session, day)`.
    """
    if start_date is None or end_date is None:
        raise ValueError("a per-day report needs both a start and an end date")
    dated = filter_date_range(actions, start_date, end_date)
    # Each (session, day) partial already is that day's session.
    sessions = session_day_partials(dated).withColumn(
        "visit_length", F.timestamp_diff("SECOND", "start_time", "end_time").cast("long")
    )
    # A left join keeps days whose sessions all lack a profile; only matches are counted.
    matched = profiles(users).withColumn("_profiled", F.lit(True))
    joined = sessions.join(matched, "user_id", "left")
    counters = session_counters(joined, ["day"], where=F.col("_profiled").isNotNull())
    return counters.select(
        "day", F.col("session_count").cast("long"), *ratio_columns()
    ).orderBy("day")


def session_report_by(enriched: DataFrame, key: str) -> DataFrame:
    """Report ratios per value of a profile column (nulls form their own group)."""
    counters = session_counters(enriched, [key])
    return counters.select(key, F.col("session_count").cast("long"), *ratio_columns())

