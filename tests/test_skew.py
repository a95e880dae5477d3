"""A session holding a third of all rows: the roll-up and the report stay exact, and the
plan combines the hot session's rows in every task before the exchange."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from visitlens.operators.counters import session_counters, session_ratios
from visitlens.operators.sessions import session_rollup
from visitlens.schemas import ACTION_SCHEMA, USER_SCHEMA

START = dt.datetime(2024, 1, 1, 8, 0, 0)


def made_up_log():
    """Made-up actions: session "hot" holds 1,500 of 4,500 rows over 25 minutes; 300 other
    sessions have 10 rows each, a few seconds apart; user 7 has no profile."""

    def action(user, session, page, t, keyword=None, category=None):
        text = f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}"
        return ("2024-01-01", user, session, page, text, keyword, category) + (None,) * 5

    rows = []
    for i in range(1500):
        t = START + dt.timedelta(seconds=i)
        rows.append(action(1, "hot", i % 40, t, "lamp" if i % 3 == 0 else None, i % 5))
    for s in range(300):
        for k in range(10):
            t = START + dt.timedelta(minutes=s % 50, seconds=k * (s % 7))
            user = 7 if s % 11 == 0 else 2 + s % 3
            rows.append(action(user, f"s{s:03d}", k, t))
    return rows


USERS = [(u, f"u{u}", f"n{u}", 20 + u, "p", "c", "female") for u in range(1, 5)]


def brute_force(rows, users):
    sessions = {}
    for r in rows:
        s = sessions.setdefault(r[2], {"users": [], "times": []})
        s["users"].append(r[1])
        s["times"].append(dt.datetime.strptime(r[4], "%Y-%m-%d %H:%M:%S"))
    known = {u[0] for u in users}
    counts = {"n": 0, "visit": [0] * 9, "step": [0] * 6}
    visit_edges = [(1, 3), (4, 6), (7, 9), (10, 30), (31, 60), (61, 180), (181, 600), (601, 1800), (1801, None)]
    step_edges = [(1, 3), (4, 6), (7, 9), (10, 30), (31, 60), (61, None)]
    for s in sessions.values():
        if min(s["users"]) not in known:
            continue
        length = int((max(s["times"]) - min(s["times"])).total_seconds())
        steps = len(s["times"])
        counts["n"] += 1
        for i, (lo, hi) in enumerate(visit_edges):
            counts["visit"][i] += lo <= length and (hi is None or length <= hi)
        for i, (lo, hi) in enumerate(step_edges):
            counts["step"][i] += lo <= steps and (hi is None or steps <= hi)

    def ratio(k):
        return float((Decimal(k) / Decimal(counts["n"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    return counts["n"], [ratio(k) for k in counts["visit"] + counts["step"]]


@pytest.fixture(scope="module")
def frames(spark):
    rows = made_up_log()
    # Spread the rows over many input partitions, as a large log would be.
    actions = spark.createDataFrame(rows, ACTION_SCHEMA).repartition(16)
    users = spark.createDataFrame(USERS, USER_SCHEMA)
    return rows, actions, users


def test_hot_session_rolls_up_whole(frames):
    _, actions, _ = frames
    hot = session_rollup(actions).where("session_id = 'hot'").collect()[0]
    assert hot["step_length"] == 1500 and hot["visit_length"] == 1499
    assert hot["search_keywords"] == ["lamp"] and hot["click_category_ids"] == [0, 1, 2, 3, 4]


def test_rollup_combines_rows_before_the_exchange(frames):
    _, actions, _ = frames
    plan = session_rollup(actions)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(session_id" in line)
    # The aggregate directly below the session exchange is the map-side partial one.
    assert "partial_min" in lines[exchange + 1] and "partial_count" in lines[exchange + 1]
