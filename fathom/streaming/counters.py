"""Counting transforms shared by batch and streaming input.

Each function maps a DataFrame of landed records to the rows a counter aggregates; it is the
same code whether the input comes from ``spark.read`` or ``spark.readStream``. Windows are
half-open ``[start, start + length)`` and aligned to multiples of the slide since the epoch
(UTC), as ``F.window`` defines them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.text import space_words, utf8_text


def words(df: DataFrame, ts: str, text: Column) -> DataFrame:
    """``(ts, word)`` for every space-separated word; null or empty text gives nothing."""
    return df.select(F.col(ts).alias("ts"), F.explode(space_words(text)).alias("word"))


def window_counts(rows: DataFrame, key: str | None, length: str, slide: str | None = None) -> DataFrame:
    """Counts per (window, key) over ``ts``: ``window_start``, ``window_end``, key, ``n``."""
    win = F.window("ts", length, slide) if slide else F.window("ts", length)
    keys = [win.alias("w")] + ([F.col(key)] if key else [])
    grouped = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    cols = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    return grouped.select(*cols, *([key] if key else []), "n")


def broker_topic_words(records: DataFrame, topic: str) -> DataFrame:
    """Words of one topic's values (exact topic match; invalid UTF-8 and tombstones skipped)."""
    one = records.where(F.col("topic") == topic)
    return words(one, "timestamp", utf8_text(F.col("value")))


def unique_records(records: DataFrame, watermarked: bool = False) -> DataFrame:
    """Drop redeliveries: one row per (topic, partition, offset).

    With a watermark on a stream, identities are forgotten once the watermark has passed them.
    """
    keys = ["topic", "partition", "offset"]
    return records.dropDuplicatesWithinWatermark(keys) if watermarked else records.dropDuplicates(keys)


def landed_records(records: DataFrame) -> DataFrame:
    """Broker records as landed rows: value decoded as text and a validity flag."""
    value = F.col("value")
    return records.select(
        "topic",
        "partition",
        "offset",
        "key",
        utf8_text(value).alias("value_text"),
        (value.isNull() | F.is_valid_utf8(value)).alias("value_ok"),
        "timestamp",
    )


def exact_topic_words(messages: DataFrame, topic: str) -> DataFrame:
    return words(messages.where(F.col("topic") == topic), "ts", F.col("value"))


def prefix_frame_words(messages: DataFrame, prefix: str) -> DataFrame:
    """Words of the UTF-8 frames of messages whose topic starts with ``prefix`` (case-sensitive)."""
    matching = messages.where(F.col("topic").startswith(prefix))
    frames = matching.select("ts", F.explode("frames").alias("frame"))
    return words(frames, "ts", utf8_text(F.col("frame")))


def tags(posts: DataFrame) -> DataFrame:
    """``(ts, tag)``: tokens starting with ``#``, exactly as written."""
    toks = posts.select("ts", F.explode(F.split(F.col("text"), " ", -1)).alias("tag"))
    return toks.where(F.col("tag").startswith("#"))


def parse_pageviews(lines: DataFrame) -> DataFrame:
    """Every line with typed fields and ``ok``: exactly four tab-separated fields, a non-empty
    url and decimal-digit status, zip code and user id."""
    parts = F.split(F.col("line"), "\t", -1)
    digits = r"^[0-9]+\z"
    ok = (
        (F.size(parts) == 4)
        & (F.get(parts, 0) != "")
        & F.get(parts, 1).rlike(digits)
        & F.get(parts, 2).rlike(digits)
        & F.get(parts, 3).rlike(digits)
    )
    return lines.select(
        "recv_ts",
        "line",
        F.when(ok, F.get(parts, 0)).alias("url"),
        F.when(ok, F.get(parts, 1).try_cast("int")).alias("status"),
        F.when(ok, F.get(parts, 2).try_cast("int")).alias("zip_code"),
        F.when(ok, F.get(parts, 3).try_cast("bigint")).alias("user_id"),
        (ok & F.get(parts, 1).try_cast("int").isNotNull() & F.get(parts, 2).try_cast("int").isNotNull()
         & F.get(parts, 3).try_cast("bigint").isNotNull()).alias("ok"),
    )


def error_counts(views: DataFrame, length: str, slide: str) -> DataFrame:
    """Views and non-200 views per (window, zip code)."""
    grouped = views.groupBy(F.window("recv_ts", length, slide).alias("w"), "zip_code").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("status") != 200).alias("errors")
    )
    return grouped.select(F.col("w.start").alias("window_start"), "zip_code", "views", "errors")


def with_error_rate(counts: DataFrame, alert_above: float) -> DataFrame:
    rate = F.col("errors") / F.col("views")
    return counts.withColumn("error_rate", rate).withColumn("alert", rate > alert_above)
