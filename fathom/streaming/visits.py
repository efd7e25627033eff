"""Visits of users: page views that follow each other within half an hour.

A view can arrive late and join two visits, so every batch may change what earlier ones found. What is kept are the pages
of each visit, apart for each user and day, which spreads a crawler's views over many keys. A page has the times of its
first and last view in the visit; these spans overlap or follow each other within the gap wherever the views do, so
that new views, and days at midnight, are joined by looking at the spans alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
#: Pages of visits, with the first and last view in microseconds.
PAGES = "user_id long, day date, url string, first long, last long, views long, errors long"
DAY_SECONDS = 24 * 60 * 60


def single_views(views: DataFrame) -> DataFrame:
    """Each of ``views`` (recv_ts, url, status, user_id) as a page of a visit of its own."""
    at = F.unix_micros("recv_ts")
    error = (F.col("status") != 200).cast("long")
    return views.select("user_id", F.to_date("recv_ts").alias("day"), "url", at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("views"), error.alias("errors"))


def _number_visits(pages: DataFrame, *keys: str) -> DataFrame:
    """Add ``visit``, which counts the visits with the same ``keys`` in order of time."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") - before >= GAP_SECONDS * 1_000_000, F.lit(True))
    return pages.withColumn("starts", starts.cast("long")).withColumn("visit", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))


def _totals() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"), F.sum("errors").alias("errors")]


def join_pages(pages: DataFrame) -> DataFrame:
    """PAGES with one row for each page of a day's visit, from such rows of several batches."""
    return _number_visits(pages, "user_id", "day").groupBy("user_id", "day", "visit", "url").agg(*_totals()).drop("visit")


def whole_visits(pages: DataFrame) -> DataFrame:
    """One row for each visit, however many days it lasts: user_id, visit_start, visit_end, views, pages, errors."""
    by_page = _number_visits(pages, "user_id").groupBy("user_id", "visit", "url").agg(*_totals())
    visits = by_page.groupBy("user_id", "visit").agg(*_totals(), F.count("url").alias("pages"))
    return visits.select("user_id", F.timestamp_micros("first").alias("visit_start"), F.timestamp_micros("last").alias("visit_end"), "views", "pages", "errors")
