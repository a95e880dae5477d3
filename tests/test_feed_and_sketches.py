"""Feed validation on made-up messages, sketches against exact answers, and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from visitlens import jobs
from visitlens.operators import activity, approx
from visitlens.operators.sessions import session_rollup
from visitlens.plans import report as rep
from visitlens.schemas import FEED_SCHEMA
from visitlens.sources import feed

GOOD = '{"date":"2026-03-01","user_id":5,"session_id":"a","page_id":1,"action_time":"2026-03-01 7:05:09"}'

# Made-up feed messages, one per rejection reason plus accepted ones and a resend.
MESSAGES = [
    (1, 0, GOOD),
    (2, 0, None),
    (3, 1, '{"date":"2026-03-01","user_id":5,'),
    (4, 1, "[1, 2]"),
    (5, 2, '{"date":"2026-03-01","user_id":5,"action_time":"2026-02-30 1:00:00"}'),
    (6, 2, '{"date":"2026-03-01","user_id":5,"action_time":"2026-03-01 1:00:00 +08"}'),
    (7, 3, '{"date":"2026-03-01","user_id":"5","action_time":"2026-03-01 1:00:00"}'),
    (8, 3, '{"date":"2026-03-01","user_id":5,"action_time":"2026-03-01 1:00:00","search_keyword":7}'),
    (9, 4, GOOD),
    (10, 4, '{"user_id":6,"action_time":"2026-03-01 23:00:00","extra":{"x":1}}'),
    (11, 5, '{"user_id":6}'),
    (12, 5, "42"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(o, p, dt.datetime(2026, 3, 1, 0, 0, o), None, payload) for o, p, payload in MESSAGES]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_rejects_and_reasons(messages):
    got = {r["feed_offset"]: r["reason"] for r in feed.feed_rejects(messages).collect()}
    assert got == {
        2: "null_payload",
        3: "not_object",
        4: "not_object",
        5: "bad_time",
        6: "bad_time",
        7: "bad_type",
        8: "bad_type",
        11: "bad_time",
        12: "not_object",
    }


def test_accepted_keep_lowest_offset(messages):
    rows = {r["feed_offset"]: r for r in feed.accepted_actions(messages).collect()}
    assert sorted(rows) == [1, 10]
    assert rows[1]["action_time"] == "2026-03-01 7:05:09" and rows[1]["user_id"] == 5
    assert rows[10]["session_id"] is None and rows[10]["date"] is None


@pytest.fixture(scope="module")
def actions(spark, data_dir):
    return jobs.actions_of(spark, str(data_dir / "sf0.01"))


def test_daily_users_within_error(actions):
    est = {r["date"]: r["users_estimate"] for r in approx.approx_daily_users(actions).collect()}
    exact = {
        r["date"]: r["n"]
        for r in actions.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_top_keywords_thresholds(actions):
    searches = actions.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
    n = searches.count()
    exact = {r["search_keyword"]: r["count"] for r in searches.groupBy("search_keyword").count().collect()}
    got = {r["keyword"]: r["searches_estimate"] for r in approx.approx_top_keywords(actions).collect()}
    for kw, c in exact.items():
        if c >= 0.01 * n:
            assert kw in got
        if c < 0.009 * n:
            assert kw not in got
    for kw, est in got.items():
        assert abs(est - exact[kw]) <= 0.001 * n


def test_top_keywords_with_tiny_summaries(spark, actions):
    # A very small summary still bounds the error by N / capacity.
    got = approx.approx_top_keywords(actions.repartition(5), share=0.05, error=0.02).collect()
    searches = actions.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
    n = searches.count()
    exact = {r["search_keyword"]: r["count"] for r in searches.groupBy("search_keyword").count().collect()}
    for r in got:
        assert exact[r["keyword"]] - 0.02 * n <= r["searches_estimate"] <= exact[r["keyword"]]


def test_quantiles_within_rank_error(actions):
    sessions = session_rollup(actions).withColumn("day", F.to_date("start_time"))
    by_day = {}
    for r in sessions.select("day", "visit_length").collect():
        by_day.setdefault(r["day"], []).append(r["visit_length"])
    for r in approx.approx_visit_length_quantiles(actions).collect():
        values = by_day[r["day"]]
        assert r["sessions"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            # With ties, v covers the ranks from share(x < v) to share(x <= v).
            below = sum(1 for x in values if x < v) / len(values)
            upto = sum(1 for x in values if x <= v) / len(values)
            assert below - 0.01 <= q <= upto + 0.01


def test_category_top10_is_a_prefix_of_the_ranking(actions):
    counts = activity.category_action_counts(actions)
    top = [r["categoryid"] for r in activity.category_top10(counts).collect()]
    ordered = [
        r["categoryid"]
        for r in counts.orderBy(
            F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), "categoryid"
        ).collect()
    ]
    assert top == ordered[:10]


def test_report_plan_pushes_the_date_and_stays_on_the_jvm(spark, data_dir):
    base = str(data_dir / "sf0.01")
    df = jobs.session_report_row(spark, base, 1022)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-01)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<date:string,user_id:bigint,session_id:string,action_time:string>" in plan


def test_all_tasks_plan_scans_the_log_once(spark, data_dir):
    base = str(data_dir / "sf0.01")
    df = rep.session_reports_all_tasks(
        spark, jobs.actions_of(spark, base), jobs.users_of(spark, base), jobs.tasks_of(spark, base)
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("user_visit_action.parquet" in line for line in scans) == 1


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_payload_parsed_once_per_plan_node(spark, data_dir):
    plan = executed_plan(jobs.feed_rejects(spark, str(data_dir / "sf0.01")))
    # The reason is copied into the pushed-down filter; the payload must still be parsed
    # once per node, not once per check that reads it.
    assert "parseJson(" in plan
    assert all(line.count("parseJson(") <= 1 for line in plan.splitlines())


def test_top_sessions_limit_each_category_before_the_exchange(spark, data_dir):
    plan = executed_plan(jobs.category_top_sessions(spark, str(data_dir / "sf0.01")))
    lines = [line.strip().lstrip("+- :").strip() for line in plan.splitlines()]
    limits = [i for i, line in enumerate(lines) if line.startswith("WindowGroupLimit")]
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange hashpartitioning(categoryid")]
    assert len(limits) == 2 and "Partial" in lines[limits[1]] and "Final" in lines[limits[0]]
    # Final limit, then the exchange by category, then the partial limit below it.
    assert limits[0] < exchanges[0] < limits[1]
    assert any(line.startswith("BroadcastExchange") for line in lines)
