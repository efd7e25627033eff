"""Streaming counters on made-up files: results equal the batch computation, and a stop and
restart between two landings neither loses nor repeats a batch."""

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from fathom.session import checkpoint_root
from fathom.streaming import counters, jobs, keyed_table
from fathom.streaming.keyed_table import KeyedTable, read_keyed_table
from fathom.streaming.runner import read_parquet_stream

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture()
def dirs(spark):
    base = f"{checkpoint_root(spark)}/tests-{uuid.uuid4().hex[:8]}"
    return f"{base}/source", f"{base}/state"


def test_event_counts_survive_a_restart(spark, dirs):
    source, state = dirs
    schema = "ts timestamp, host string, body binary"
    first = [(_ts(0.5), "h", b"INFO a"), (_ts(1.9), "h", None), (_ts(2.0), "h", b"")]
    # The second landing holds a late row for the first interval and a row on a boundary.
    second = [(_ts(1.0), "h", b"WARN late"), (_ts(4.0), "h", b"x"), (_ts(4.0), "h", b"x")]
    struct = spark.createDataFrame(first, schema).schema
    spark.createDataFrame(first, schema).write.mode("append").parquet(source)
    jobs.run_event_count(read_parquet_stream(spark, source, struct), state)
    spark.createDataFrame(second, schema).write.mode("append").parquet(source)
    jobs.run_event_count(read_parquet_stream(spark, source, struct), state)
    jobs.run_event_count(read_parquet_stream(spark, source, struct), state)
    got = {r["window_start"]: r["n"] for r in jobs.event_count_result(spark, state).collect()}
    assert got == {_ts(0): 3, _ts(2): 1, _ts(4): 2}


def test_file_word_counts_are_per_batch_and_case_sensitive(spark, dirs):
    source, state = dirs
    schema = "file_name string, line_no int, arrival_ts timestamp, value string"
    rows = [
        ("a", 1, _ts(0), "One Two Three"),
        ("a", 2, _ts(0), "One  Two"),
        ("b", 1, _ts(3), "One Two Two"),
        ("b", 2, _ts(3), "Two one\tx"),
    ]
    df = spark.createDataFrame(rows, schema)
    df.where(F.col("file_name") == "a").write.parquet(source)
    jobs.run_file_wordcount(read_parquet_stream(spark, source, df.schema), state)
    df.where(F.col("file_name") == "b").write.mode("append").parquet(source)
    jobs.run_file_wordcount(read_parquet_stream(spark, source, df.schema), state)
    got = {(r["batch_start"], r["word"]): r["n"] for r in jobs.file_wordcount_result(spark, state).collect()}
    assert got == {
        (_ts(0), "One"): 2, (_ts(0), "Two"): 2, (_ts(0), "Three"): 1,
        (_ts(2), "One"): 1, (_ts(2), "Two"): 3, (_ts(2), "one\tx"): 1,
    }


def test_pageview_parsing_matches_batch(spark, dirs):
    source, state = dirs
    lines = [
        (_ts(0), "u\t200\t12345\t7"),
        (_ts(1), "u\t404\t12345"),
        (_ts(2), ""),
        (_ts(3), "u 200\t12345\t7"),
        (_ts(4), "u\tOK\t12345\t7"),
        (_ts(5), "u\t500\t54321\t8\textra"),
        (_ts(6), "u\t500\t54321\t8"),
    ]
    df = spark.createDataFrame(lines, "recv_ts timestamp, line string")
    df.write.parquet(source)
    jobs.run_parse_pageviews(read_parquet_stream(spark, source, df.schema), state)
    got = sorted(tuple(r) for r in jobs.pageviews_result(spark, state).collect())
    want = sorted(tuple(r) for r in counters.parse_pageviews(df).where("ok").select(
        "recv_ts", "url", "status", "zip_code", "user_id").collect())
    assert got == want and len(got) == 2
    assert jobs.pageviews_quarantine(spark, state).count() == 5


def test_broker_landing_drops_redeliveries_and_flags_bad_utf8(spark, dirs):
    source, state = dirs
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    rows = [
        ("wordfeed", 0, 1, b"k", b"hello world", _ts(0)),
        ("wordfeed", 0, 1, b"k", b"hello world", _ts(0)),
        ("wordfeed", 0, 2, None, None, _ts(1)),
        ("wordfeed", 0, 3, None, b"\xff\xfe", _ts(2)),
    ]
    df = spark.createDataFrame(rows, schema)
    df.limit(2).write.parquet(source)
    jobs.run_broker_landing(read_parquet_stream(spark, source, df.schema), state)
    df.write.mode("append").parquet(source)
    jobs.run_broker_landing(read_parquet_stream(spark, source, df.schema), state)
    got = {r["offset"]: (r["value_text"], r["value_ok"]) for r in jobs.broker_landing_result(spark, state).collect()}
    assert got == {1: ("hello world", True), 2: (None, True), 3: (None, False)}


def _visits(views):
    """Visits by walking through each user's views in order."""
    out = []
    for user in {u for u, *_ in views}:
        last = None
        for _, at, url, status in sorted((v for v in views if v[0] == user), key=lambda v: v[1]):
            if last is None or at - last >= 1800:
                out.append([user, at, at, 0, set(), 0])
            visit, last = out[-1], at
            visit[2], visit[3], visit[5] = at, visit[3] + 1, visit[5] + (status != 200)
            visit[4].add(url)
    return sorted((u, _ts(a), _ts(b), n, len(urls), bad) for u, a, b, n, urls, bad in out)


@pytest.mark.parametrize("lateness", [None, "3 days"])
def test_late_views_join_visits_across_midnight_and_restarts(spark, dirs, lateness):
    source, state = dirs
    rng = random.Random(5)
    views = [(rng.randrange(12), rng.randrange(200_000), f"p{rng.randrange(5)}", rng.choice([200, 200, 404])) for _ in range(400)]
    views += [(20, 1799 * i, "p", 200) for i in range(120)]  # one visit over three days
    views += [(21, 0, "a", 200), (21, 3599, "b", 500), (21, 1800, "c", 200), (22, 0, "a", 200), (22, 1800, "a", 200)]
    rng.shuffle(views)
    lines = [(_ts(at), f"{url}\t{status}\t1234\t{user}") for user, at, url, status in views] + [(_ts(0), "no view"), (_ts(0), "")]
    schema = "recv_ts timestamp, line string"
    for part in (lines[:200], lines[200:], [(_ts(1), "none")]):
        df = spark.createDataFrame(part, schema)
        df.write.mode("append").parquet(source)
        jobs.run_view_sessions(read_parquet_stream(spark, source, df.schema), state, lateness)
    got = jobs.view_sessions_result(spark, state).collect()
    assert sorted(map(tuple, got)) == _visits(views)


def test_visits_of_many_users_need_no_python_for_each(spark, dirs):
    source, state = dirs
    rows = spark.range(20_000).select(F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id") % 7).alias("recv_ts"), F.format_string("p\t404\t1234\t%d", "id").alias("line"))
    rows.write.parquet(source)
    jobs.run_view_sessions(read_parquet_stream(spark, source, rows.schema), state)
    # State for each key would call Python once for each user, which takes milliseconds.
    assert not os.path.exists(f"{state}/checkpoint/state")
    total = jobs.view_sessions_result(spark, state).agg(F.count("user_id"), F.sum("views"), F.sum("pages"), F.sum("errors")).first()
    assert tuple(total) == (20_000,) * 4


def test_a_combining_table_ignores_replays_and_late_rows(spark, dirs):
    _, root = dirs
    add = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = KeyedTable(spark, root, ["k"], F.col("k"), add, lambda newest: F.col("k") < newest - 5)
    for number, rows in ((0, [(1, 1), (1, 2), (9, 1)]), (1, [(9, 5), (3, 7), (4, 1)]), (1, [(9, 5)])):
        table.merge(spark.createDataFrame(rows, "k long, n long"), number)
    assert sorted(map(tuple, read_keyed_table(spark, root, "k long, n long").collect())) == [(1, 3), (4, 1), (9, 6)]


def test_a_keyed_table_holds_each_key_once_and_ignores_replays(spark, dirs):
    _, root = dirs
    schema = "k string, n long"

    def batch(rows, number, table):
        table.merge(spark.createDataFrame(rows, schema), number)
        return sorted(map(tuple, read_keyed_table(spark, root, schema).collect()), key=str)

    new = lambda: KeyedTable(spark, root, ["k"], F.length("k") % 2)
    table = new()
    assert read_keyed_table(spark, root, schema).count() == 0
    assert batch([("a", 1), ("bb", 1), (None, 1)], 0, table) == [("a", 1), ("bb", 1), (None, 1)]
    assert batch([("a", 2), ("ccc", 1), (None, 5)], 1, table) == [("a", 2), ("bb", 1), ("ccc", 1), (None, 5)]
    table = new()
    # The same batch again, as after a failure between its version and the stream's own log.
    assert batch([("a", 2), ("ccc", 1), (None, 5)], 1, table) == [("a", 2), ("bb", 1), ("ccc", 1), (None, 5)]
    for number in range(2, 7):
        batch([("a", number)], number, table)
    assert batch([], 7, table) == [("a", 6), ("bb", 1), ("ccc", 1), (None, 5)]
    # Replaced versions are removed by the run that made them, those of an earlier run stay.
    assert sorted(keyed_table._Files(spark, root).names("versions")) == ["0", "1", "6", "7"]


@pytest.mark.parametrize("length", [2, 6, 40])
def test_sliding_sums_equal_a_sum_for_every_window(spark, length):
    rng = random.Random(length)
    panes = [(_ts(2 * rng.randrange(60)), rng.choice("ab"), rng.randint(1, 5), rng.randint(0, 1)) for _ in range(50)]
    df = spark.createDataFrame(panes, "window_start timestamp, k string, n long, bad long")
    want = {}
    for at, k, n, bad in panes:
        for i in range(length // 2):
            total = want.setdefault((at - dt.timedelta(seconds=2 * i), k), [0, 0])
            total[0], total[1] = total[0] + n, total[1] + bad
    got = jobs.sliding_sums(df, "k", ["n", "bad"], length, 2).collect()
    assert {(r["start"], r["k"]): [r["n"], r["bad"]] for r in got} == want and len(got) == len(want)


def test_windows_of_few_panes_are_made_by_many_tasks(spark):
    panes = spark.range(40).select(F.timestamp_seconds(F.col("id") * 2).alias("window_start"), F.col("id").cast("string").alias("k"), F.lit(1).cast("long").alias("n"))
    tasks = jobs.sliding_sums(panes, "k", ["n"], 600, 2).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sum(r["count"] for r in tasks) == 40 * 300


def test_words_of_topics_with_a_prefix(spark, dirs):
    source, state = dirs
    # Made-up messages: only topics that start with "test", in this case, count.
    rows = [
        (_ts(0.1), "test", [b"a b", b"a"]),
        (_ts(1.9), "test.two", [b"a"]),
        (_ts(2.0), "testing", [b"b"]),
        (_ts(0.5), "Test", [b"a"]),
        (_ts(0.5), "my-test", [b"a"]),
        (_ts(0.5), "test", []),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, topic string, frames array<binary>")
    df.write.parquet(source)
    jobs.run_prefix_wordcount(read_parquet_stream(spark, source, df.schema), state)
    got = {(r["window_start"], r["word"]): r["n"] for r in jobs.word_result(spark, state).collect()}
    assert got == {(_ts(0), "a"): 3, (_ts(0), "b"): 1, (_ts(2), "b"): 1}
