"""Page transitions and the page-flow report against a brute-force walk over each session."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from visitlens.operators.page_flow import page_flow_report, page_transitions
from visitlens.schemas import ACTION_SCHEMA

FMT = "%Y-%m-%d %H:%M:%S"


def brute_force(rows):
    """Visits per page and counts per consecutive page pair, walking each session in order."""
    by_session = defaultdict(list)
    for session_id, page_id, action_time in rows:
        if page_id is not None:
            by_session[session_id].append((dt.datetime.strptime(action_time, FMT), page_id))
    visits, pairs = Counter(), Counter()
    for steps in by_session.values():
        steps.sort()
        visits.update(p for _, p in steps)
        pairs.update((a[1], b[1]) for a, b in zip(steps, steps[1:]))
    return visits, pairs


def spark_counts(df):
    t = page_transitions(df)
    visits = {
        r["from_page"]: r["v"]
        for r in t.groupBy("from_page").agg(F.sum("visits").alias("v")).collect()
        if r["v"]
    }
    pairs = {
        (r["from_page"], r["to_page"]): r["n"]
        for r in t.where(F.col("to_page").isNotNull())
        .groupBy("from_page", "to_page")
        .agg(F.sum("transitions").alias("n"))
        .collect()
        if r["n"]
    }
    return Counter(visits), Counter(pairs)


def action(session_id, page_id, action_time, date="2024-01-01"):
    return (date, 1, session_id, page_id, action_time, None, None, None, None, None, None, None)


# Odd rows: repeated identical rows, ties on time, a null page between two pages, a session
# crossing several clock hours (with an empty hour between), a session spanning midnight,
# and rows without a session id.
ODD = [
    action("a", 1, "2024-01-01 10:00:00"),
    action("a", 2, "2024-01-01 10:00:05"),
    action("a", 2, "2024-01-01 10:00:05"),
    action("a", 2, "2024-01-01 10:00:05"),
    action("a", None, "2024-01-01 10:00:06"),
    action("a", 3, "2024-01-01 10:59:59"),
    action("a", 1, "2024-01-01 11:00:00"),
    action("a", 3, "2024-01-01 13:30:00"),
    action("a", 2, "2024-01-01 13:30:00"),
    action("b", 3, "2024-01-01 23:59:59"),
    action("b", 4, "2024-01-02 0:00:01", "2024-01-02"),
    action("b", 3, "2024-01-02 0:00:01", "2024-01-02"),
    action("c", 5, "2024-01-01 08:00:00"),
    action(None, 1, "2024-01-01 09:00:00"),
    action(None, 2, "2024-01-01 12:00:00"),
    action(None, 2, "2024-01-01 12:00:00"),
]


def triples(rows):
    return [(r[2], r[3], r[4]) for r in rows]


def test_transitions_match_brute_force_on_odd_rows(spark):
    df = spark.createDataFrame(ODD, ACTION_SCHEMA)
    visits, pairs = spark_counts(df)
    want_visits, want_pairs = brute_force(triples(ODD))
    assert visits == want_visits
    assert pairs == want_pairs
    # The hand count of a few pairs: 2 -> 2 twice inside session a's repeats, and the hop
    # from hour 10 to hour 11 and from hour 11 to hour 13 of session a.
    assert pairs[(2, 2)] == 3
    assert pairs[(3, 1)] == 1
    assert pairs[(1, 2)] == 3


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_transitions_match_brute_force_on_tables(spark, data_dir, scale):
    path = data_dir / scale / "user_visit_action.parquet"
    table = pq.read_table(path, columns=["session_id", "page_id", "action_time"]).to_pylist()
    rows = [(r["session_id"], r["page_id"], r["action_time"]) for r in table]
    visits, pairs = spark_counts(spark.read.parquet(str(path)))
    want_visits, want_pairs = brute_force(rows)
    assert visits == want_visits
    assert pairs == want_pairs
