"""The hour-stratified session sample against a brute-force draw, on hand-built sessions
and on the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from visitlens.operators.sampling import hour_allocation, hourly_session_sample
from visitlens.operators.sessions import session_rollup
from visitlens.schemas import ACTION_SCHEMA


def made_up_actions():
    """Made-up actions: 7 sessions in hour 10, 2 in hour 11, 1 in hour 12 and a session
    whose later actions spill into hour 13 (it counts for hour 12, where it starts)."""
    rows = []
    for i in range(7):
        rows.append(("2024-01-01", i, f"a{i}", 1, f"2024-01-01 10:{i:02d}:00", None, None, None, None, None, None, None))
    for i in range(2):
        rows.append(("2024-01-01", 10 + i, f"b{i}", 1, f"2024-01-01 11:0{i}:00", None, None, None, None, None, None, None))
    rows.append(("2024-01-01", 20, "c0", 1, "2024-01-01 12:59:00", None, None, None, None, None, None, None))
    rows.append(("2024-01-01", 20, "c0", 1, "2024-01-01 13:01:00", None, None, None, None, None, None, None))
    rows.append(("2024-01-01", 21, None, 1, "2024-01-01 12:30:00", None, None, None, None, None, None, None))
    return rows


def brute_allocation(per_hour: dict[str, int], n: int) -> dict[str, int]:
    total = sum(per_hour.values())
    target = min(n, total)
    base = {h: target * c // total for h, c in per_hour.items()}
    rem = {h: target * c % total for h, c in per_hour.items()}
    left = target - sum(base.values())
    for h in sorted(per_hour, key=lambda h: (-rem[h], h))[:left]:
        base[h] += 1
    return base


def brute_sample(spark, sessions, n: int, seed: int) -> set:
    hashed = sessions.select(
        "session_id",
        F.date_format("start_time", "yyyy-MM-dd_HH").alias("h"),
        F.xxhash64(F.lit(seed), F.col("session_id")).alias("draw"),
    ).collect()
    per_hour = Counter(r["h"] for r in hashed)
    share = brute_allocation(per_hour, n)
    chosen = set()
    for h in per_hour:
        ranked = sorted(
            (r for r in hashed if r["h"] == h),
            key=lambda r: (r["draw"], r["session_id"] is None, r["session_id"] or ""),
        )
        chosen |= {(h, r["session_id"]) for r in ranked[: share[h]]}
    return chosen


def got_sample(actions, n: int, seed: int) -> set:
    rows = hourly_session_sample(actions, n, seed).collect()
    return {(r["date_hour"], r["session_id"]) for r in rows}


@pytest.fixture(scope="module")
def actions(spark):
    return spark.createDataFrame(made_up_actions(), ACTION_SCHEMA)


@pytest.fixture(scope="module")
def sessions(actions):
    return session_rollup(actions)


@pytest.mark.parametrize("n", [1, 3, 5, 10, 11, 50])
def test_allocation_matches_largest_remainder(sessions, n):
    got = {r["date_hour"]: r["sample_size"] for r in hour_allocation(sessions, n).collect()}
    per_hour = {"2024-01-01_10": 7, "2024-01-01_11": 2, "2024-01-01_12": 2}
    assert got == brute_allocation(per_hour, n)
    assert sum(got.values()) == min(n, 11)


@pytest.mark.parametrize("n,seed", [(3, 0), (5, 7), (11, 1), (50, 3)])
def test_sample_matches_brute_force(spark, actions, sessions, n, seed):
    assert got_sample(actions, n, seed) == brute_sample(spark, sessions, n, seed)


def test_sample_rows_are_whole_sessions(actions, sessions):
    want = {r["session_id"]: r.asDict() for r in sessions.collect()}
    for r in hourly_session_sample(actions, 5, 3).collect():
        row = r.asDict()
        row.pop("date_hour")
        assert row == want[r["session_id"]]


def test_same_seed_same_sample_and_whole_table_when_small(actions):
    assert got_sample(actions, 4, 5) == got_sample(actions, 4, 5)
    everything = got_sample(actions, 100, 0)
    assert len(everything) == 11 and (("2024-01-01_12", None) in everything)
    assert ("2024-01-01_12", "c0") in everything


def test_rejects_empty_sample(actions):
    with pytest.raises(ValueError):
        hourly_session_sample(actions, 0)


def test_odd_tables_match_brute_force(spark, data_dir):
    table = pq.read_table(data_dir / "odd" / "user_visit_action.parquet")
    rows = [tuple(r.values()) for r in table.select([f.name for f in ACTION_SCHEMA.fields]).to_pylist()]
    actions = spark.createDataFrame(rows, ACTION_SCHEMA)
    readable = actions.where(F.try_to_timestamp("action_time", F.lit("yyyy-MM-dd H:mm:ss")).isNotNull())
    sessions = session_rollup(readable)
    for n in (5, 40):
        assert got_sample(readable, n, 2) == brute_sample(spark, sessions, n, 2)
