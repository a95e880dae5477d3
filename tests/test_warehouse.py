"""The warehouse's report run and erasure of users: results, stops in the middle, and second runs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from visitlens import jobs
from visitlens.plans import erasure, warehouse
from visitlens.plans.report import session_report_for
from visitlens.plans.tables import read_action_days
from visitlens.schemas import ACTION_SCHEMA, TASK_SCHEMA
from visitlens.sources.feed import feed_rejects


class Stopped(Exception):
    """Stands for a run that ends in the middle."""


def task(number: int, **criteria: str) -> tuple:
    params = json.dumps({key: [value] for key, value in criteria.items()})
    return (number, f"t{number}", "2026-03-01 00:00:00", None, None, "session", "created", params)


@pytest.fixture
def loaded(spark, data_dir, tmp_path):
    base, root = str(data_dir / "sf0.001"), str(tmp_path / "warehouse")
    messages = spark.read.parquet(f"{base}/action_feed.parquet")
    warehouse.load_log(jobs.actions_of(spark, base), messages, root)
    return base, root


def test_every_open_task_has_its_own_report(spark, loaded):
    base, root = loaded
    tasks, users = jobs.tasks_of(spark, base), jobs.users_of(spark, base)
    warehouse.start_tasks(tasks, root)
    outcomes = {row["taskid"]: row for row in warehouse.report_open_tasks(spark, users, root, "2026-04-01 00:00:00").collect()}
    open_ids = {r["task_id"] for r in tasks.where("task_type = 'session' and finish_time is null").collect()}
    assert set(outcomes) == open_ids and {r["task_status"] for r in outcomes.values()} <= {"finished", "failed"}
    log = read_action_days(spark, f"{root}/log")
    for number in sorted(i for i, row in outcomes.items() if row["task_status"] == "finished")[:3]:
        (alone,) = session_report_for(log, users, tasks, number).collect()
        assert tuple(alone) == (number, *tuple(outcomes[number])[2:])
    reports = spark_rows(warehouse.read_reports(spark, root))
    assert sum(reports.values()) == sum(r["task_status"] == "finished" for r in outcomes.values())

    assert warehouse.report_open_tasks(spark, users, root, "2026-05-01 00:00:00").count() == 0
    assert spark_rows(warehouse.read_reports(spark, root)) == reports
    closed = warehouse.read_tasks(spark, root).where("task_type = 'session'")
    assert closed.where("finish_time is null").count() == 0 and closed.where("finish_time like '2026-05%'").count() == 0


def test_a_task_fails_alone_and_a_stopped_run_is_made_up_for(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    row = lambda day, time: (day, 5, "s", 1, time, None, None, None, None, None, None, None)
    actions = spark.createDataFrame([row("2026-03-01", "2026-03-01 9:00:00"), row("2026-03-02", "soon"), row(None, None)], ACTION_SCHEMA)
    users = spark.createDataFrame([(5, "u", "n", 30, "nurse", "x", "male")], "user_id long, username string, name string, age int, professional string, city string, sex string")
    messages = spark.createDataFrame([], "feed_offset long, feed_partition int, arrival_time timestamp_ntz, msg_key string, payload string")
    warehouse.load_log(actions, messages, root)
    day = lambda number, text: task(number, startDate=text, endDate=text)
    malformed = (4, "t4", None, None, None, "session", "created", "{")
    warehouse.start_tasks(spark.createDataFrame([day(1, "2026-03-01"), day(2, "2026-03-02"), day(3, "2026-03-03"), malformed], TASK_SCHEMA), root)

    create, calls = spark.createDataFrame, []

    def stop_after_reports(*args, **kwargs):
        calls.append(args)
        if "taskid long, task_status string" in args:
            raise Stopped
        return create(*args, **kwargs)

    monkeypatch.setattr(spark, "createDataFrame", stop_after_reports)
    with pytest.raises(Stopped):
        warehouse.report_open_tasks(spark, users, root, "now")
    monkeypatch.undo()
    assert warehouse.read_reports(spark, root).count() == 0

    outcomes = {r["taskid"]: (r["task_status"], r["session_count"]) for r in warehouse.report_open_tasks(spark, users, root, "now").collect()}
    assert outcomes == {1: ("finished", 1), 2: ("failed", None), 3: ("finished", 0), 4: ("failed", None)}
    assert warehouse.read_reports(spark, root).count() == 2


def test_erased_users_leave_no_row_and_others_keep_theirs(spark, data_dir, tmp_path, monkeypatch):
    base, root = str(data_dir / "sf0.001"), str(tmp_path)
    actions, ids = jobs.actions_of(spark, base), (1, 3, 10**12)
    erasure.store_log(actions, f"{root}/log")
    jobs.users_of(spark, base).write.parquet(f"{root}/users")
    erase = lambda: erasure.erase_users(spark, ids, f"{root}/log", {"users": f"{root}/users"}, f"{root}/request")

    folders = actions.where("user_id in (1, 3)").select("date").distinct().count() + 1
    for stop in (folders // 2, folders // 2 + folders):  # while rows that stay are written, then while they replace others
        calls = iter(range(stop))

        def step(folder: str) -> str:
            if next(calls, None) is None:
                raise Stopped
            return folder

        monkeypatch.setattr(erasure, "unquote", step)
        with pytest.raises(Stopped):
            erase()
    monkeypatch.undo()
    erase()
    others = actions.where("user_id is null or user_id not in (1, 3)")
    assert spark_rows(erasure.read_log(spark, f"{root}/log")) == spark_rows(others)
    assert spark.read.parquet(f"{root}/users").where(F.col("user_id").isin(*ids)).count() == 0
    stored = [p for p in (tmp_path / "log").rglob("*.parquet")] + [p for p in (tmp_path / "request").glob("kept/*/*.parquet")]
    assert spark.read.parquet(*map(str, stored)).where(F.col("user_id").isin(*ids)).count() == 0

    gone = actions.where("user_id in (1, 3)").groupBy("date").count()
    account = erasure.read_account(spark, f"{root}/request")
    assert spark_rows(account.where("table = 'log'").select("date", "rows_erased")) == spark_rows(gone)
    erase()
    assert spark_rows(erasure.read_account(spark, f"{root}/request")) == spark_rows(account)


def test_erasure_does_not_shuffle_stored_rows(spark):
    stored = spark.range(1000).withColumnRenamed("id", "user_id")
    for how in ("left_semi", "left_anti"):
        plan = stored.join(erasure._requested(spark, [1, 7]), "user_id", how)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
