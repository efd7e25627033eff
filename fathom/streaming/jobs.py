"""Streaming counters over landed records.

Each counter has a ``run_*`` function, which takes a streaming DataFrame (landed parquet files, a folder of text files,
a broker topic), processes everything that is there now and stops; it resumes from ``state_dir`` on the next call. Its
``*_result`` function reads the current result. ``lateness`` is an optional watermark delay: with it, state older than
the delay is dropped (bounded state); without it no row is ever dropped for being late and window state is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.streaming import counters, visits
from fathom.streaming.runner import (
    BATCH_COL,
    current_rows,
    output_dir,
    run_batches,
    run_file_sink,
    run_updates,
    time_bucket,
)

#: Parts in which the tags of one window are ranked.
PARTS = 16
WORD_SCHEMA = "window_start timestamp, word string, n bigint"


def _watermark(df: DataFrame, ts: str, lateness: str | None) -> DataFrame:
    return df.withWatermark(ts, lateness) if lateness else df


def _run_windows(counts: DataFrame, state_dir: str, *keys: str) -> None:
    """Keep the counts of each window (and key)."""
    run_updates(counts, state_dir, ["window_start", *keys], time_bucket("window_start"))


def sliding_sums(panes: DataFrame, key: str, values: list[str], length_seconds: int, slide_seconds: int) -> DataFrame:
    """Sums of ``values`` for each ``key`` and window [start, start + length) that holds a pane of it.

    A pane raises the sums when the first window that holds it starts, and lowers them after the last one. Two such
    steps for each pane, added up in order of time, give every window's sums without a copy of the pane for each window.

    Panes are few beside the windows made of them, so they are dealt over a set number of tasks, which Spark doesn't
    lower for their small size.
    """
    panes = panes.repartition(int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    at = F.unix_seconds("window_start")
    steps = F.array(
        F.struct((at - length_seconds + slide_seconds).alias("at"), *(F.col(v).alias(v) for v in values)),
        F.struct((at + slide_seconds).alias("at"), *((-F.col(v)).alias(v) for v in values)),
    )
    steps = panes.select(key, F.explode(steps).alias("s")).groupBy(key, "s.at").agg(*(F.sum(f"s.{v}").alias(v) for v in values))
    in_order = Window.partitionBy(key).orderBy("at")
    running = steps.select(key, "at", F.lead("at").over(in_order).alias("until"), *(F.sum(v).over(in_order).alias(v) for v in values))
    starts = F.explode(F.sequence("at", F.col("until") - slide_seconds, F.lit(slide_seconds)))
    return running.where(F.col(values[0]) > 0).select(starts.alias("start"), key, *values).withColumn("start", F.timestamp_seconds("start"))


# ---------------------------------------------------------------- dropped text files


def run_file_wordcount(stream: DataFrame, state_dir: str,
                       batch: str = "2 seconds", lateness: str | None = None) -> None:
    """Words of files in 2-second arrival batches (``arrival_ts``), counted per batch."""
    lines = _watermark(stream, "arrival_ts", lateness)
    rows = counters.words(lines, "arrival_ts", F.col("value"))
    _run_windows(counters.window_counts(rows, "word", batch).drop("window_end"), state_dir, "word")


def file_wordcount_result(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = current_rows(spark, state_dir, WORD_SCHEMA)
    return rows.withColumnRenamed("window_start", "batch_start")


# ---------------------------------------------------------------- broker records


def run_broker_wordcount(stream: DataFrame, state_dir: str,
                         topic: str = "wordfeed", length: str = "1 second", slide: str | None = None,
                         lateness: str | None = None) -> None:
    """Words of one topic per window of record time, redeliveries counted once."""
    records = _watermark(stream, "timestamp", lateness).where(F.col("topic") == topic)
    records = counters.unique_records(records, lateness is not None)
    rows = counters.broker_topic_words(records, topic)
    _run_windows(counters.window_counts(rows, "word", length, slide), state_dir, "word")


def broker_wordcount_result(spark: SparkSession, state_dir: str, with_end: bool = False) -> DataFrame:
    values = ["window_end", "n"] if with_end else ["n"]
    schema = "window_start timestamp, word string, " + ("window_end timestamp, " if with_end else "") + "n bigint"
    rows = current_rows(spark, state_dir, schema)
    cols = ["window_start", "window_end", "word", "n"] if with_end else ["window_start", "word", "n"]
    return rows.select(*cols)


def run_sliding_wordcount(stream: DataFrame, state_dir: str,
                          topic: str = "wordfeed", slide: str = "2 seconds", lateness: str | None = None) -> None:
    """Slide-sized pane counts per word; sliding windows are rolled up from panes on read.

    A 10-minute window sliding by 2 seconds holds 300 panes, so keeping pane counts as the
    streaming state (one entry per pane and word) instead of window counts (300 per record)
    cuts state and shuffle by up to 300 times.
    """
    run_broker_wordcount(stream, state_dir, topic, slide, None, lateness)


def sliding_wordcount_result(spark: SparkSession, state_dir: str, length_seconds: int = 600,
                             slide_seconds: int = 2) -> DataFrame:
    """Word counts of every window [start, start + length) with start a multiple of the slide."""
    panes = current_rows(spark, state_dir, WORD_SCHEMA)
    windows = sliding_sums(panes, "word", ["n"], length_seconds, slide_seconds)
    return windows.select(
        F.col("start").alias("window_start"),
        F.timestamp_seconds(F.unix_seconds("start") + length_seconds).alias("window_end"),
        "word",
        F.col("n").cast("bigint").alias("n"),
    )


def run_broker_landing(stream: DataFrame, state_dir: str) -> None:
    """Land each distinct (topic, partition, offset) once, partitioned by topic."""
    records = stream
    run_file_sink(counters.landed_records(counters.unique_records(records)), state_dir, ["topic"])


def broker_landing_result(spark: SparkSession, state_dir: str) -> DataFrame:
    landed = spark.read.parquet(output_dir(state_dir))
    return landed.select("topic", "partition", "offset", "key", "value_text", "value_ok", "timestamp")


# ---------------------------------------------------------------- agent events, topics, frames


def run_event_count(stream: DataFrame, state_dir: str,
                    interval: str = "2 seconds", lateness: str | None = None) -> None:
    events = _watermark(stream, "ts", lateness).select("ts")
    _run_windows(counters.window_counts(events, None, interval).drop("window_end"), state_dir)


def event_count_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_rows(spark, state_dir, "window_start timestamp, n bigint")


def run_topic_wordcount(stream: DataFrame, state_dir: str,
                        topic: str = "sensors/hall1/temp", interval: str = "2 seconds",
                        lateness: str | None = None) -> None:
    rows = counters.exact_topic_words(_watermark(stream, "ts", lateness), topic)
    _run_windows(counters.window_counts(rows, "word", interval).drop("window_end"), state_dir, "word")


def run_prefix_wordcount(stream: DataFrame, state_dir: str,
                         prefix: str = "test", interval: str = "2 seconds", lateness: str | None = None) -> None:
    rows = counters.prefix_frame_words(_watermark(stream, "ts", lateness), prefix)
    _run_windows(counters.window_counts(rows, "word", interval).drop("window_end"), state_dir, "word")


def word_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_rows(spark, state_dir, WORD_SCHEMA)


# ---------------------------------------------------------------- posts and tags


def window_starts(pane_start: str, length_seconds: int, slide_seconds: int):
    """Starts of the sliding windows [s, s + length) that contain the pane starting at ``pane_start``."""
    per_window = length_seconds // slide_seconds
    return F.transform(
        F.sequence(F.lit(0), F.lit(per_window - 1)),
        lambda k: F.timestamp_seconds(F.unix_seconds(pane_start) - k * slide_seconds),
    )


def run_tag_counts(stream: DataFrame, state_dir: str,
                   slide: str = "2 seconds", lateness: str | None = None) -> None:
    """Tag counts per slide-sized pane; sliding windows of any length are rolled up on read."""
    posts = _watermark(stream, "ts", lateness)
    posts = posts.dropDuplicatesWithinWatermark(["post_id"]) if lateness else posts.dropDuplicates(["post_id"])
    panes = counters.window_counts(counters.tags(posts), "tag", slide)
    _run_windows(panes.drop("window_end"), state_dir, "tag")


def _tag_panes(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_rows(spark, state_dir, "window_start timestamp, tag string, n bigint")


def popular_tags_result(spark: SparkSession, state_dir: str, lengths: tuple[int, ...] = (60, 10),
                        slide_seconds: int = 2, top: int = 10) -> DataFrame:
    """Top tags per window (n descending, then tag) with the window's number of distinct tags.

    Each window's tags are ranked in PARTS parts first, so that no task sees all tags of a busy window.
    """
    panes = _tag_panes(spark, state_dir)
    counts = reduce(DataFrame.unionByName, (sliding_sums(panes, "tag", ["n"], sec, slide_seconds).withColumn("window_seconds", F.lit(sec)) for sec in lengths))
    best = [F.col("n").desc(), F.col("tag")]
    part = Window.partitionBy("window_seconds", "start", F.pmod(F.xxhash64("tag"), F.lit(PARTS)))
    first = counts.withColumns({"place": F.row_number().over(part.orderBy(*best)), "tags": F.count(F.lit(1)).over(part)}).where(F.col("place") <= top)
    window = Window.partitionBy("window_seconds", "start")
    distinct = F.sum(F.when(F.col("place") == 1, F.col("tags"))).over(window)
    ranked = first.withColumns({"rank": F.row_number().over(window.orderBy(*best)), "distinct_tags": distinct}).where(F.col("rank") <= top)
    return ranked.select(
        F.col("window_seconds").cast("int"), F.col("start").alias("window_start"), F.col("rank").cast("int"),
        "tag", F.col("n").cast("bigint"), F.col("distinct_tags").cast("bigint"),
    )


def run_distinct_tags(stream: DataFrame, state_dir: str,
                      slide: str = "2 seconds", lateness: str | None = None) -> None:
    """Tags seen per pane (the stream state); distinct counts per window are estimated on read."""
    tagged = counters.tags(_watermark(stream, "ts", lateness))
    _run_windows(counters.window_counts(tagged, "tag", slide).drop("window_end"), state_dir, "tag")


def distinct_tags_result(spark: SparkSession, state_dir: str, length_seconds: int = 60,
                         slide_seconds: int = 2, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch per pane, merged over the panes of each sliding window."""
    sketches = _tag_panes(spark, state_dir).groupBy("window_start").agg(F.hll_sketch_agg("tag", lg_k).alias("sk"))
    spread = sketches.select(F.explode(window_starts("window_start", length_seconds, slide_seconds)).alias("start"), "sk")
    merged = spread.groupBy("start").agg(F.hll_union_agg("sk").alias("sk"))
    return merged.select(
        F.col("start").alias("window_start"), F.hll_sketch_estimate("sk").cast("double").alias("approx_distinct_tags")
    )


# ---------------------------------------------------------------- page views


def run_parse_pageviews(stream: DataFrame, state_dir: str) -> None:
    """Parse each micro-batch; valid views and quarantined lines go to sibling folders."""
    lines = stream

    def write(batch: DataFrame, folder: str) -> None:
        batch.write.mode("overwrite").partitionBy("ok").parquet(folder)

    run_batches(counters.parse_pageviews(lines), state_dir, write)


def pageviews_result(spark: SparkSession, state_dir: str) -> DataFrame:
    parsed = spark.read.parquet(output_dir(state_dir))
    accepted = F.col("ok").cast("string") == "true"
    return parsed.where(accepted).select("recv_ts", "url", "status", "zip_code", "user_id")


def pageviews_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    parsed = spark.read.parquet(output_dir(state_dir))
    rejected = F.col("ok").cast("string") == "false"
    return parsed.where(rejected).select("recv_ts", "line", BATCH_COL)


def run_error_rate(stream: DataFrame, state_dir: str,
                   slide: str = "2 seconds", lateness: str | None = None) -> None:
    """Views and errors per (pane, zip code); sliding windows are rolled up on read."""
    lines = _watermark(stream, "recv_ts", lateness)
    views = counters.parse_pageviews(lines).where(F.col("ok"))
    _run_windows(counters.error_counts(views, slide, slide), state_dir, "zip_code")


def error_rate_result(spark: SparkSession, state_dir: str, length_seconds: int = 30, slide_seconds: int = 2,
                      alert_above: float = 0.05) -> DataFrame:
    panes = current_rows(spark, state_dir, "window_start timestamp, zip_code int, views bigint, errors bigint")
    counts = sliding_sums(panes, "zip_code", ["views", "errors"], length_seconds, slide_seconds)
    return counters.with_error_rate(counts.withColumnRenamed("start", "window_start"), alert_above)


def run_view_sessions(stream: DataFrame, state_dir: str, lateness: str | None = None) -> None:
    """Visits of each user and day, kept up to date with every batch of page-view lines.

    With ``lateness``, views that came in longer than that before the newest day are left out, so that old days
    aren't written again.
    """
    views = counters.parse_pageviews(stream).where(F.col("ok"))
    late = (lambda newest: F.timestamp_micros("first") < F.timestamp_seconds(F.lit(newest * visits.DAY_SECONDS)) - F.expr(f"INTERVAL '{lateness}'")) if lateness else None
    run_updates(visits.single_views(views), state_dir, ["user_id", "day"], F.unix_date("day"), combine=visits.join_pages, late=late)


def view_sessions_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return visits.whole_visits(current_rows(spark, state_dir, visits.PAGES))
