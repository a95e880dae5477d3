"""Edge cases of ids, times, JSON text and reloads. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import action
from visitlens.functions.timeparse import date_hour_text, time_text, try_parse_action_time
from visitlens.functions.lists import distinct_integers
from visitlens.operators.page_flow import page_flow_report
from visitlens.operators.actions import filter_relative_day
from visitlens.operators.approx import approx_visit_length_quantiles
from visitlens.operators.counters import step_length_histogram
from visitlens.operators.filters import filter_professionals
from visitlens.operators.sessions import session_rollup
from visitlens.plans.tables import (
    load_action_days,
    read_action_days,
    read_profiles,
    read_session_table,
    upsert_profiles,
    upsert_session_days,
)
from visitlens.schemas import ACTION_SCHEMA, USER_SCHEMA
from visitlens.sources.tables import scan_actions


def test_every_bigint_is_an_id(spark):
    row = spark.range(1).select(distinct_integers(F.lit("1234567890123456789, x,99999999999999999999,-3"))).first()
    assert row[0] == [1234567890123456789, -3]


def test_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        t = try_parse_action_time(F.lit("2026-03-08 2:30:00"))
        assert tuple(spark.range(1).select(time_text(t), date_hour_text(t)).first()) == ("2026-03-08 02:30:00", "2026-03-08_02")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_hour_has_at_most_two_digits(spark):
    assert spark.range(1).select(try_parse_action_time(F.lit("2026-03-08 007:30:00"))).first()[0] is None


def test_reloading_an_emptied_day_removes_its_rows(spark, tmp_path):
    days = [f"2026-03-0{d}" for d in (1, 2)]
    log = spark.createDataFrame([action("s", 1, f"{day} 1:00:00") for day in days], ACTION_SCHEMA)
    path = str(tmp_path / "log")
    load_action_days(log, path, days)
    assert {r.date for r in scan_actions(spark, path).collect()} == set(days)
    load_action_days(log.where(F.col("date") != days[0]), path, days[:1])
    assert [r.date for r in read_action_days(spark, path).collect()] == days[1:]
    plan = scan_actions(spark, path).where(F.col("date") == days[1])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan or "PartitionFilters: [(cast(date" in plan


def test_a_corrected_day_replaces_its_sessions(spark, tmp_path):
    def load(*rows):
        upsert_session_days(spark, spark.createDataFrame(rows, ACTION_SCHEMA), path, ["2024-01-01", "2024-01-02"])
        return {r.session_id: (r.step_length, r.visit_length) for r in read_session_table(spark, path).collect()}

    path = str(tmp_path / "sessions")
    late, early = action("s1", 1, "2024-01-02 0:00:01"), action("s1", 1, "2024-01-01 23:59:59")
    assert load(early, late, action("gone", 1, "2024-01-01 8:00:00"), action(None, 1, "2024-01-01 8:00:00")) == {
        "s1": (2, 2), "gone": (1, 0), None: (1, 0)
    }
    assert load(late) == {"s1": (1, 0)}


def test_a_profile_update_writes_only_its_own_version(spark, tmp_path):
    profile = lambda user, city: (user, "u", "n", 30, "p", city, "male")
    path = str(tmp_path / "profiles")
    for version, rows in ((2, [profile(1, "new")]), (1, [profile(1, "old"), profile(2, "only"), profile(2, "less")]), (2, [profile(1, "newer")])):
        upsert_profiles(spark, spark.createDataFrame(rows, USER_SCHEMA), path, version)
    assert {r.user_id: r.city for r in read_profiles(spark, path).collect()} == {1: "newer", 2: "only"}


def test_relative_day_counts_back_and_reaches_the_scan(spark, tmp_path):
    rows = [action("s", user, f"2024-03-0{user} 8:00:00") for user in (1, 2, 3)]
    spark.createDataFrame(rows, ACTION_SCHEMA).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    for as_of in ("2024-03-03", F.lit("2024-03-03").cast("date")):
        day = filter_relative_day(log, 1, as_of)
        assert [r.user_id for r in day.collect()] == [2]
        assert "EqualTo(date,2024-03-02)" in day._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(date," in filter_relative_day(log)._jdf.queryExecution().executedPlan().toString()


def test_professions_are_compared_whole(spark):
    people = spark.createDataFrame([(1, "cook"), (2, "cookery teacher"), (3, None)], "user_id long, professional string")
    assert [r.user_id for r in filter_professionals(people, ["cook", "baker"]).collect()] == [1]


def test_step_counts_need_readable_times(spark):
    broken = spark.createDataFrame([action("s", 1, "2024-03-01 8:00:00")[:4] + (None,) * 8], ACTION_SCHEMA)
    with pytest.raises(Exception, match="null or unreadable action_time"):
        step_length_histogram(session_rollup(broken)).collect()


def test_quantiles_are_the_shortest_length_that_reaches_the_share(spark):
    rows = [action(f"s{n}", 1, f"2024-03-01 8:{m:02d}:{s:02d}") for n in range(100) for m, s in ((0, 0), divmod(n + 1, 60))]
    found = approx_visit_length_quantiles(spark.createDataFrame(rows, ACTION_SCHEMA)).first()
    assert tuple(found)[1:] == (100, 50, 90, 99)
