"""Multi-task, per-day and maintained-table plans against brute-force equivalents."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, spark_rows
from visitlens import jobs
from visitlens.operators.actions import filter_date_range
from visitlens.operators.counters import session_counters, session_ratios
from visitlens.operators.enrich import enrich_sessions
from visitlens.operators.filters import filter_sessions
from visitlens.operators.sessions import session_rollup
from visitlens.plans import report as rep
from visitlens.plans import tables as tbl

TASK_IDS = [1001, 1015, 1022, 1036, 1043, 1057, 1064, 1078, 1085, 1106, 1113, 1134, 1204]


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def inputs(spark, base):
    return jobs.actions_of(spark, base), jobs.users_of(spark, base), jobs.tasks_of(spark, base)


def test_all_tasks_match_single_reports(spark, inputs):
    actions, users, tasks = inputs
    together = {r["taskid"]: r for r in rep.session_reports_all_tasks(spark, actions, users, tasks).collect()}
    valid = [r["task_id"] for r in rep.valid_session_tasks(tasks)]
    assert sorted(together) == sorted(valid)
    rejected = {r["task_id"] for r in rep.rejected_session_tasks(tasks).collect()}
    assert rejected == {1099, 1141, 1148, 1155}
    for task_id in valid:
        single = rep.session_report_for(actions, users, tasks, task_id).collect()[0]
        assert together[task_id] == single, task_id


def test_by_sex_counts_all_profiled_sessions(spark, inputs):
    actions, users, _ = inputs
    by_sex = rep.session_report_by(enrich_sessions(session_rollup(actions), users), "sex").collect()
    total = enrich_sessions(session_rollup(actions), users).count()
    assert sum(r["session_count"] for r in by_sex) == total
    assert len({r["sex"] for r in by_sex}) == len(by_sex)


def test_materialize_and_upsert_equal_rollup(spark, inputs):
    actions, _, _ = inputs
    root = tempfile.mkdtemp(prefix="visitlens-test-")
    tbl.materialize_sessions(actions, f"{root}/sessions")
    assert_same(spark_rows(tbl.read_sessions(spark, f"{root}/sessions")), spark_rows(session_rollup(actions)), "materialize")

    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 2), dt.date(2026, 3, 4)]
    tbl.upsert_session_days(spark, actions, f"{root}/upsert", days)
    # A restart that reprocesses an already merged day changes nothing.
    tbl.upsert_session_days(spark, actions, f"{root}/upsert", [dt.date(2026, 3, 1)])
    listed = actions.where(F.col("date").isin([d.isoformat() for d in set(days)]))
    assert_same(
        spark_rows(tbl.read_session_table(spark, f"{root}/upsert")),
        spark_rows(session_rollup(listed)),
        "upsert",
    )


def test_daily_load_replaces_only_reloaded_days(spark, inputs):
    actions, _, _ = inputs
    root = tempfile.mkdtemp(prefix="visitlens-test-")
    days = ["2026-03-05", "2026-03-06", "2026-03-05", "2025-01-01"]
    tbl.load_action_days(actions, f"{root}/daily", days)
    want = actions.where(F.col("date").isin("2026-03-05", "2026-03-06"))
    assert_same(spark_rows(tbl.read_action_days(spark, f"{root}/daily")), spark_rows(want), "daily")


def test_resumable_reports_once_per_task(spark, inputs):
    actions, users, tasks = inputs
    root = tempfile.mkdtemp(prefix="visitlens-test-")
    path = f"{root}/reports"
    assert tbl.report_tasks_resumable(spark, actions, users, tasks, path, batch_size=5, max_batches=2) == 2
    done = tbl.reported_task_ids(spark, path)
    assert len(done) == 10
    tbl.report_tasks_resumable(spark, actions, users, tasks, path, batch_size=5)
    tbl.report_tasks_resumable(spark, actions, users, tasks, path, batch_size=5)
    table = tbl.read_resumable_reports(spark, path)
    want = rep.session_reports_all_tasks(spark, actions, users, tasks)
    assert_same(spark_rows(table), spark_rows(want), "resume")


def test_profile_upsert_keeps_one_row_per_user(spark, inputs):
    _, users, _ = inputs
    root = tempfile.mkdtemp(prefix="visitlens-test-")
    tbl.upsert_profiles(spark, users, f"{root}/p", version=1)
    changed = users.where(F.col("age").isNotNull()).withColumn("city", F.lit("Elsewhere"))
    tbl.upsert_profiles(spark, changed, f"{root}/p", version=2)
    out = tbl.read_profiles(spark, f"{root}/p")
    ids = users.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert out.count() == ids == out.select("user_id").distinct().count()
    aged = out.where(F.col("age").isNotNull())
    assert aged.where(F.col("city") != "Elsewhere").count() == 0
