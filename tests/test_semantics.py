"""Edge cases of the session roll-up, the filters and the report, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fixtures import ACTIONS, frames
from visitlens.functions.ratios import half_up_ratio
from visitlens.operators.enrich import enrich_sessions
from visitlens.operators.filters import filter_sessions
from visitlens.operators.sessions import session_rollup
from visitlens.operators.counters import session_counters
from visitlens.plans.report import session_report_for
from visitlens.schemas import ACTION_SCHEMA


def report(spark, task_id, **kw):
    actions, users, tasks = frames(spark, **kw)
    return session_report_for(actions, users, tasks, task_id).collect()[0].asDict()


def test_rollup_values(spark):
    actions, _, _ = frames(spark)
    rows = {r["session_id"]: r for r in session_rollup(actions).collect()}
    assert (rows["s1"]["visit_length"], rows["s1"]["step_length"]) == (3, 4)
    assert (rows["s2"]["visit_length"], rows["s2"]["step_length"]) == (0, 1)
    assert (rows["s3"]["visit_length"], rows["s3"]["step_length"]) == (61, 2)
    assert (rows["s5"]["visit_length"], rows["s5"]["step_length"]) == (1800, 2)
    # True sets: a keyword inside another and category 1 next to 12 are both kept.
    assert rows["s1"]["search_keywords"] == sorted(["折叠雨伞", "雨伞"])
    assert rows["s1"]["click_category_ids"] == [1, 12]
    assert rows["s2"]["search_keywords"] == []
    assert rows["s3"]["click_category_ids"] == [0]
    assert rows["s1"]["start_time"] == dt.datetime(2024, 1, 1, 9, 59, 58)


def test_report_without_criteria(spark):
    r = report(spark, 1)
    assert r["session_count"] == 4
    assert r["visit_length_1s_3s_ratio"] == 0.25
    assert r["visit_length_1m_3m_ratio"] == 0.25
    assert r["visit_length_10m_30m_ratio"] == 0.25
    assert r["step_length_1_3_ratio"] == 0.75
    assert r["step_length_4_6_ratio"] == 0.25
    others = [k for k in r if k.endswith("_ratio")]
    zero = set(others) - {
        "visit_length_1s_3s_ratio",
        "visit_length_1m_3m_ratio",
        "visit_length_10m_30m_ratio",
        "step_length_1_3_ratio",
        "step_length_4_6_ratio",
    }
    assert all(r[k] == 0.0 for k in zero)


def test_date_range_cuts_sessions(spark):
    r = report(spark, 2)
    assert r["session_count"] == 4
    # s3 keeps only its first-day action: 0 seconds, so only three duration hits remain.
    assert r["visit_length_1m_3m_ratio"] == 0.0


def test_no_match_gives_null_ratios(spark):
    r = report(spark, 10)
    assert r["session_count"] == 0
    assert all(r[k] is None for k in r if k.endswith("_ratio"))


@pytest.mark.parametrize(
    "bad_time", [None, "2024-02-30 1:00:00", "2024-01-01 1:00:00Z", "noon"]
)
def test_bad_time_fails_the_job(spark, bad_time):
    rows = ACTIONS + [("2024-01-01", 1, "s9", 1, bad_time, None, None, None, None, None, None, None)]
    actions, users, tasks = frames(spark, actions=rows)
    with pytest.raises(PySparkException):
        session_report_for(actions, users, tasks, 1).collect()


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 8), (3, 200), (29, 200), (1, 3), (2, 3), (0, 0)], "n long, t long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("t"))).collect()]
    assert got == [0.13, 0.02, 0.15, 0.33, 0.67, None]


DURATIONS = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
STEPS = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]


def bucket_of(value, buckets):
    for label, lo, hi in buckets:
        if value >= lo and (hi is None or value <= hi):
            return label
    return None


def test_bucket_boundaries(spark):
    from visitlens.schemas import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS

    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = []
    for d in DURATIONS:
        for t in (base, base + dt.timedelta(seconds=d)):
            rows.append(("2024-01-01", 1, f"d{d}", 1, f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}", None, None, None, None, None, None, None))
    for n in STEPS:
        for _ in range(n):
            rows.append(("2024-01-01", 1, f"n{n}", 1, "2024-01-01 5:00:00", None, None, None, None, None, None, None))
    actions = spark.createDataFrame(rows, ACTION_SCHEMA)
    counts = session_counters(session_rollup(actions)).collect()[0].asDict()
    expected = {k: 0 for k in counts}
    expected["session_count"] = len(DURATIONS) + len(STEPS)
    for d in DURATIONS:
        label = bucket_of(d, VISIT_LENGTH_BUCKETS)
        if label:
            expected[f"visit_length_{label}"] += 1
        expected[f"step_length_{bucket_of(2, STEP_LENGTH_BUCKETS)}"] += 1
    for n in STEPS:
        # Every step session lasts 0 seconds, which is in no duration bucket.
        expected[f"step_length_{bucket_of(n, STEP_LENGTH_BUCKETS)}"] += 1
    assert counts == expected


def test_partitioning_does_not_change_the_report(spark):
    actions, users, tasks = frames(spark)
    a = session_report_for(actions, users, tasks, 1).collect()
    b = session_report_for(actions.repartition(7), users.repartition(3), tasks, 1).collect()
    assert a == b


def test_duplicate_profiles_multiply_sessions(spark):
    from fixtures import USERS

    r = report(spark, 1, users=USERS + [USERS[0]])
    assert r["session_count"] == 5
