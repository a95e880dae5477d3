"""Streams: sessions and hours stay right over batches, resent messages and replays."""

import datetime as dt

from visitlens.schemas import FEED_SCHEMA
from visitlens.streaming.feed_jobs import (
    feed_file_stream,
    new_rows,
    read_hourly_counts,
    read_streamed_sessions,
    start_hourly_counts,
    start_session_rollup,
)

START = dt.datetime(2024, 1, 1, 10, 0)


def at(second: int) -> str:
    return str(START + dt.timedelta(seconds=second))


# Made-up messages: (session, user, second, keyword) for each of three batches.
BATCHES = [
    [("a", 2, 0, "lamp"), ("a", 2, 0, "lamp"), ("b", 3, 10, "")],
    [("a", 1, 7200, "desk"), ("a", 2, 0, "lamp"), (None, 3, 7201, "")],
    [("a", 2, 5, ""), ("b", 3, 10, "")],
]


def run_batches(spark, root, start):
    for i, rows in enumerate(BATCHES):
        messages = []
        for j, (session, user, second, keyword) in enumerate(rows):
            session = "null" if session is None else f'"{session}"'
            text = f'{{"session_id": {session}, "user_id": {user}, "action_time": "{at(second)}", "search_keyword": "{keyword}"}}'
            messages.append((10 * i + j, 0, START, None, text))
        spark.createDataFrame(messages, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        start(feed_file_stream(spark, f"{root}/feed"), f"{root}/table", f"{root}/progress").awaitTermination()
    # What was seen lies in files; the state store would load all of it at every start.
    assert not (root / "progress/state").exists()


def test_sessions_grow_over_batches(spark, tmp_path):
    run_batches(spark, tmp_path, start_session_rollup)
    rows = {r["session_id"]: tuple(r)[1:] for r in read_streamed_sessions(spark, f"{tmp_path}/table").collect()}
    assert rows == {
        "a": (1, ["desk", "lamp"], [], 7200, 3, START),
        "b": (3, [], [], 0, 1, START + dt.timedelta(seconds=10)),
        None: (3, [], [], 0, 1, START + dt.timedelta(seconds=7201)),
    }


def test_hours_count_everything_once(spark, tmp_path):
    run_batches(spark, tmp_path, start_hourly_counts)
    got = sorted(tuple(r)[1:] for r in read_hourly_counts(spark, f"{tmp_path}/table").collect())
    assert got == [(2, 1, 2), (3, 2, 2)]


def test_a_replayed_batch_finds_the_same_new_rows(spark, tmp_path):
    def new(batch_id, *rows):
        batch = spark.createDataFrame(rows, "key string, second long")
        return sorted(map(tuple, new_rows(batch, ["key"], "second", str(tmp_path), batch_id).collect()))

    assert new(0, ("a", 1), ("a", 1), ("b", 5)) == [("a", 1), ("b", 5)]
    for _ in range(2):
        assert new(1, ("a", 1), ("c", 3)) == [("c", 3)]
    assert new(2) == []
    assert new(3, ("b", 5), ("c", 3), ("d", 9)) == [("d", 9)]
