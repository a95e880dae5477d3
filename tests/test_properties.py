"""Property checks of the exact arithmetic: half-up ratios, the sample's hour allocation
and comma-list splitting, each against plain Python on generated inputs."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlens.functions.lists import split_list
from visitlens.functions.ratios import half_up_ratio
from visitlens.operators.sampling import hour_allocation

FEW = settings(max_examples=15, deadline=None)

pairs = st.lists(
    st.integers(min_value=1, max_value=10**12).flatmap(
        lambda t: st.tuples(st.integers(min_value=0, max_value=t), st.just(t))
    ),
    min_size=1,
    max_size=40,
)


@FEW
@given(pairs)
def test_half_up_ratio_matches_decimal_rounding(spark, cases):
    df = spark.createDataFrame(cases, "n long, t long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("t"))).collect()]
    want = [
        float((Decimal(n) / Decimal(t)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        for n, t in cases
    ]
    assert got == want


@FEW
@given(
    st.lists(st.integers(min_value=1, max_value=500), min_size=1, max_size=30),
    st.integers(min_value=1, max_value=2000),
)
def test_hour_allocation_is_largest_remainder(spark, counts, n):
    start = dt.datetime(2024, 1, 1)
    rows = [
        (f"s{h}_{i}", start + dt.timedelta(hours=h))
        for h, c in enumerate(counts)
        for i in range(c)
    ]
    sessions = spark.createDataFrame(rows, "session_id string, start_time timestamp_ntz")
    got = {r["date_hour"]: r["sample_size"] for r in hour_allocation(sessions, n).collect()}
    total = sum(counts)
    target = min(n, total)
    hours = [(start + dt.timedelta(hours=h)).strftime("%Y-%m-%d_%H") for h in range(len(counts))]
    base = {h: target * c // total for h, c in zip(hours, counts)}
    rem = {h: target * c % total for h, c in zip(hours, counts)}
    for h in sorted(hours, key=lambda h: (-rem[h], h))[: target - sum(base.values())]:
        base[h] += 1
    assert got == base
    assert sum(got.values()) == target
    for h, c in zip(hours, counts):
        # Every share is the exact proportion rounded down or up, never beyond the hour.
        assert target * c // total <= got[h] <= min(c, -(-target * c // total))


texts = st.lists(
    st.text(alphabet=st.sampled_from(list("ab ,é火")), max_size=12) | st.none(),
    min_size=1,
    max_size=20,
)


@FEW
@given(texts)
def test_split_list_drops_only_empty_tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_list(F.col("v"))).collect()]
    want = [None if v is None else [t for t in v.split(",") if t != ""] for v in values]
    assert got == want
