"""Top sessions per top category against a brute-force ranking, on hand-built rows and on
the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from visitlens.operators import activity
from visitlens.schemas import ACTION_SCHEMA


def row(session, category, order_ids=None, pay_ids=None):
    return ("2024-01-01", 1, session, 1, "2024-01-01 10:00:00", None, category, None, order_ids, None, pay_ids, None)


# Made-up click rows: ties on clicks inside a category, the null-id group, a repeated row,
# null categories, category 0, and orders that lift category 5 above a tie on clicks.
ROWS = [
    row("a", 1), row("a", 1), row("b", 1), row("b", 1), row(None, 1), row(None, 1),
    row("c", 1),
    row("a", 2), row("d", 2), row("d", 2),
    row("e", 0), row("e", 0), row("e", 0),
    row("f", 5), row("g", 5), row(None, None, "5,5,7"),
    row("h", 6), row("h", 6),
    row("h", None), row(None, None),
]


def brute_force(rows, top_categories: int, k: int):
    """Rank categories and their sessions by plain Python counting."""
    clicks, orders, pays = Counter(), Counter(), Counter()
    per_session = Counter()
    for r in rows:
        session, category, order_ids, pay_ids = r[2], r[6], r[8], r[10]
        if category is not None:
            clicks[category] += 1
            per_session[(category, session)] += 1
        for ids, counter in ((order_ids, orders), (pay_ids, pays)):
            tokens = {t.strip(" ") for t in (ids or "").split(",")}
            for t in tokens:
                if re.fullmatch(r"-?[0-9]{1,18}", t):
                    counter[int(t)] += 1
    categories = set(clicks) | set(orders) | set(pays)
    ranked = sorted(categories, key=lambda c: (-clicks[c], -orders[c], -pays[c], c))
    out = []
    for category_rank, c in enumerate(ranked[:top_categories], start=1):
        sessions = [(s, n) for (cat, s), n in per_session.items() if cat == c]
        sessions.sort(key=lambda sn: (-sn[1], sn[0] is None, sn[0] or ""))
        for rank, (s, n) in enumerate(sessions[:k], start=1):
            out.append((category_rank, c, rank, s, n))
    return out


def run(df, top_categories: int, k: int):
    counts = activity.category_action_counts(df)
    top = activity.category_top10(counts, top_categories)
    got = activity.top_sessions_per_category(df, top, k)
    return sorted(tuple(r) for r in got.collect())


def key(t):
    return (t[0], t[2])


@pytest.mark.parametrize("top_categories,k", [(3, 2), (10, 10), (2, 1)])
def test_hand_rows_match_brute_force(spark, top_categories, k):
    df = spark.createDataFrame(ROWS, ACTION_SCHEMA)
    got = run(df, top_categories, k)
    assert sorted(got, key=key) == sorted(brute_force(ROWS, top_categories, k), key=key)


def test_hand_rows_ties_and_null_group(spark):
    df = spark.createDataFrame(ROWS, ACTION_SCHEMA)
    got = {(r[1], r[2]): (r[3], r[4]) for r in run(df, 10, 10)}
    # Category 1: a, b and the null group tie at 2 clicks; ids order them, null last.
    assert [got[(1, i)] for i in (1, 2, 3, 4)] == [("a", 2), ("b", 2), (None, 2), ("c", 1)]
    # Category 0 is a real category; null categories count nowhere.
    assert got[(0, 1)] == ("e", 3)
    assert all(c is not None for c, _ in got)


def test_odd_tables_match_brute_force(spark, data_dir):
    path = data_dir / "odd" / "user_visit_action.parquet"
    table = pq.read_table(path).select([f.name for f in ACTION_SCHEMA.fields])
    rows = [tuple(r.values()) for r in table.to_pylist()]
    df = spark.createDataFrame(rows, ACTION_SCHEMA)
    got = run(df, 10, 10)
    assert sorted(got, key=key) == sorted(brute_force(rows, 10, 10), key=key)
