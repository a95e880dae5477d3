"""Sessions by inactivity, linked accounts, the order ledger and crawler accounts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fixtures import action, frames
from helpers import assert_same, duck, duck_rows, spark_rows, sql_file
from visitlens import jobs
from visitlens.operators.linked_accounts import connected_components, linked_accounts
from visitlens.operators.visitors import inactivity_sessions, user_retention
from visitlens.plans.ledger import read_ledger, write_ledger
from visitlens.schemas import FEED_SCHEMA
from visitlens.sources.feed import accepted_actions
from visitlens.sources.tables import scan_feed
from visitlens.streaming.crawlers import _loads, read_crawler_accounts, start_crawler_accounts
from visitlens.streaming.feed_jobs import accepted_action_stream, feed_file_stream, start_ingest

START = dt.datetime(2024, 1, 1, 23, 50)


def at(second: int) -> str:
    return str(START + dt.timedelta(seconds=second))


def with_feed_rows(spark, folder):
    """DuckDB over a table folder, with the feed's accepted actions as the view `feed_rows`."""
    con = duck(folder)
    con.register("feed_rows", accepted_actions(scan_feed(spark, f"{folder}/action_feed.parquet")).toArrow())
    return con


@pytest.mark.parametrize("gap", [0, 7, 60])
def test_sessions_end_only_after_longer_pauses(spark, gap):
    # Made-up times, many of them exactly `gap` or `gap` + 1 seconds apart.
    draw = random.Random(gap)
    seconds = [0]
    for _ in range(300):
        seconds.append(seconds[-1] + draw.choice([0, 1, gap, gap + 1, 5 * gap]))
    rows = [action(draw.choice(["a", "b", None]), 1, at(s)) for s in seconds]
    want, current = [], []
    for second, row in zip(seconds, rows):
        if current and second - current[-1][0] > gap:
            want.append(current)
            current = []
        current.append((second, row[2]))
    want.append(current)
    draw.shuffle(rows)
    others = [action("a", None, at(0)), (None, 1, "a", None, "soon", *[None] * 7)]
    got = inactivity_sessions(frames(spark, actions=rows + others)[0], gap).orderBy("start_time").collect()
    assert [tuple(r) for r in got] == [
        (1, START + dt.timedelta(seconds=s[0][0]), s[-1][0] - s[0][0], len(s), len({i for _, i in s if i})) for s in want
    ]


def test_empty_log(spark, tmp_path):
    empty = frames(spark, actions=[])[0]
    assert inactivity_sessions(empty).count() == 0
    assert user_retention(empty).count() == 0
    assert linked_accounts(empty, str(tmp_path)).count() == 0


def test_a_long_chain_takes_few_rounds(spark, tmp_path):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(1000, 1001), (1001, 1000), (2000, 2000)], "a long, b long")
    found = connected_components(links.union(apart), str(tmp_path)).collect()
    groups = {}
    for node, root in found:
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(1, 401)), [1000, 1001]]
    assert len(list(tmp_path.glob("moves-*"))) < 30


def test_a_large_star_takes_two_rounds(spark, tmp_path):
    links = spark.range(1, 3000).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    found = connected_components(links, str(tmp_path)).collect()
    assert len(found) == 3000 and len({root for _, root in found}) == 1
    assert len(list(tmp_path.glob("moves-*"))) <= 2


@pytest.mark.parametrize("name", ["user_retention", "inactivity_sessions", "linked_accounts"])
def test_odd_tables(spark, data_dir, name):
    odd = data_dir / "odd"
    want = duck_rows(duck(odd), sql_file(f"visitlens/operators/{name}.sql"))
    assert_same(spark_rows(getattr(jobs, name)(spark, str(odd))), want, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_equals_its_reference(spark, data_dir, folder):
    want = duck_rows(with_feed_rows(spark, data_dir / folder), sql_file("visitlens/plans/order_ledger.sql"))
    assert_same(spark_rows(jobs.order_ledger(spark, str(data_dir / folder))), want, folder)


def test_ledger_carries_keywords_over_hours_and_can_run_again(spark, tmp_path):
    def row(second, keyword=None, ordered=None, paid=None):
        return ("2024-01-01", 1, "s", 1, at(second), keyword, None, None, None, ordered, None, paid)

    rows = [row(0, "lamp"), row(0, "desk"), row(5, paid="7"), row(7200, "", "7, 8,x"), row(7201, "chair"), row(7300, None, "7"), row(7300, paid="7")]
    actions = frames(spark, actions=rows + rows)[0]
    empty = spark.createDataFrame([], "change_id long, user_id long, updated_at timestamp_ntz, age int, professional string, city string, sex string")
    # Made up for the test: a message that was cut off.
    feed = spark.createDataFrame([(1, 0, START, None, "{")], FEED_SCHEMA)
    for _ in range(2):
        write_ledger(actions, feed, empty, str(tmp_path))
    got = sorted(tuple(r)[1:7] for r in read_ledger(spark, str(tmp_path)).collect())
    ordered = START + dt.timedelta(seconds=7200)
    assert got == [(7, 1, ordered, START + dt.timedelta(seconds=7300), "lamp", None), (8, 1, ordered, None, "lamp", None)]
    assert [r["reason"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == ["not_object"]


def test_crawlers_are_found_in_any_order_of_arrival(spark, tmp_path):
    # Made-up messages: user 1 acts every 2 seconds, user 2 every 5, user 3 thirty times within one second.
    times = [(1, 2 * i) for i in range(40)] + [(2, 5 * i) for i in range(40)] + [(3, 1000)] * 30
    payloads = [f'{{"user_id": {u}, "page_id": {i}, "action_time": "{at(s)}"}}' for i, (u, s) in enumerate(times)]
    random.Random(5).shuffle(payloads)
    messages = [(i, 0, START, None, p) for i, p in enumerate(payloads + payloads[:50])]
    for part in range(3):
        spark.createDataFrame(messages[part::3], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream = feed_file_stream(spark, f"{tmp_path}/feed")
        start_crawler_accounts(stream, f"{tmp_path}/flagged", f"{tmp_path}/progress", window=20, limit=9).awaitTermination()
    got = sorted(map(tuple, read_crawler_accounts(spark, f"{tmp_path}/flagged").collect()))
    assert got == [(1, START + dt.timedelta(seconds=18), 10), (3, START + dt.timedelta(seconds=1000), 30)]


def test_loads_are_computed_for_changed_blocks_only(spark):
    counts = spark.createDataFrame([(1, 5, 2), (1, 12, 3), (1, 95, 4), (2, 12, 9)], "user_id long, second long, actions long")
    got = _loads(counts, counts.where("user_id = 1 and second = 12"), window=10).select("user_id", "second", "load")
    assert sorted(map(tuple, got.collect())) == [(1, 12, 5)]


def test_one_batch_takes_all_files_that_have_arrived(spark, tmp_path):
    messages = [(i, 0, START, None, f'{{"page_id": {i}, "action_time": "{at(i)}"}}') for i in range(40)]  # made up
    spark.createDataFrame(messages, FEED_SCHEMA).repartition(4).write.parquet(f"{tmp_path}/feed")
    stream = feed_file_stream(spark, f"{tmp_path}/feed", files_per_trigger=None)
    start_ingest(stream, f"{tmp_path}/actions", f"{tmp_path}/quarantine", f"{tmp_path}/progress").awaitTermination()
    stored = spark.read.parquet(f"{tmp_path}/actions").groupBy("batch_id").count().collect()
    assert [row["count"] for row in stored] == [40]


def test_state_keeps_hashes_of_payloads(spark, tmp_path):
    actions = accepted_action_stream(feed_file_stream(spark, str(tmp_path)))
    assert "Deduplicate [payload_hash" in actions._jdf.queryExecution().analyzed().toString()
