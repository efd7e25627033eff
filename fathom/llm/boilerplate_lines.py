"""Removal of lines that many pages of one site share: menus, footers, notices.

A line's frequency is judged relative to its site: the number of the site's different pages that hold it,
divided by the number of all its different pages. Lines above a ratio that stand on at least three different
pages are dropped everywhere on that site. For long lines the ratio is far lower, and two pages are enough: that
a passage of over 50 words stands in two different texts by chance is next to impossible.

Copies and near copies of a page count once, among the pages that hold a line as well as among all pages.
Their common lines are the page's own text and not boilerplate, however many copies there are. Only pages that
hold a line above the ratio are compared with each other, so small groups of near copies without such a line still
count in full among all pages. Pages that hold little besides the same menu are near copies too, so they alone don't
make its lines frequent. A page with nothing but frequent lines stays whole: whether it repeats another page is for a
comparison of whole texts.

Counting needs one row for each distinct line of a page, combined before the shuffle, so a site with a third
of all pages is no hotter than others. At most ``mean lines of a page / ratio`` lines of a site can be frequent,
for short and long lines each.

Lines are compared without white space at their ends; empty lines are never dropped. A page without a site, or
without text, stays as it is and isn't counted. Repeated rows are copies. Columns may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm import near_duplicates
from fathom.session import scratch_dir

MAX_RATIO = 0.1
#: The ratio for lines of more than LONG_WORDS words is this part of the one for others.
LONG_PART = 0.01
LONG_WORDS = 50
#: Fewest different pages that hold a frequent line, for short and long ones.
LEAST_PAGES, LEAST_PAGES_LONG = 3, 2

_HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|template)\b.*?</\1\s*>"
_BREAKS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|html|li|main"
    r"|nav|ol|option|p|pre|section|select|table|tbody|td|tfoot|th|thead|tr|ul)\b[^>]*>|\n"
)


def visible_lines(html: Column) -> Column:
    """Lines of text that a browser shows, in order, without empty lines; tags inside a line count as spaces."""
    shown = F.regexp_replace(html, _HIDDEN, " ")
    lines = F.transform(F.split(shown, _BREAKS), lambda x: F.btrim(F.regexp_replace(F.regexp_replace(x, "<[^>]*>", " "), r"\s+", " ")))
    return F.filter(lines, lambda x: x != "")


def host(url: Column) -> Column:
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return F.when(found != "", found)


def _line_keys(lines: Column) -> Column:
    """A hash of each line without white space at its ends, odd for long lines and 0 for empty ones."""

    def key(line: Column) -> Column:
        long = F.when(F.length(line) > 2 * LONG_WORDS, (F.size(F.split(F.btrim(line), r"\s+")) > LONG_WORDS).cast("long")).otherwise(0)
        trimmed = F.btrim(line, F.lit(" \t\r"))
        return F.when(trimmed == "", F.lit(0).cast("long")).otherwise(F.xxhash64(trimmed).bitwiseAND(F.lit(-2)).bitwiseOR(long))

    return F.transform(lines, key)


def _above(holding: str, pages: Column, max_ratio: float) -> Column:
    """Whether a line (``key``) that ``holding`` pages of a site with so many ``pages`` hold is frequent."""
    long = F.col("key") % 2 != 0
    ratio, least = F.when(long, LONG_PART * max_ratio).otherwise(max_ratio), F.when(long, LEAST_PAGES_LONG).otherwise(LEAST_PAGES)
    return (F.col(holding) >= least) & (F.col(holding) > ratio * pages)


def frequent_lines(pages: DataFrame, max_ratio: float, root: str) -> DataFrame:
    """``site`` and ``frequent``, the keys of its frequent lines, for different ``pages`` (row, site, lines, keys).

    Pages that hold a line above the ratio are compared, and lines and pages are counted again without near copies.
    """
    spark = pages.sparkSession
    pages = pages.where("site IS NOT NULL AND keys IS NOT NULL")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    held = pages.select("site", F.explode(F.array_distinct("keys")).alias("key")).where("key != 0")
    counts = held.groupBy("site", "key").agg(F.count("*").alias("holding")).where("holding > 1").join(totals, "site")
    candidates = counts.where(_above("holding", F.col("pages"), max_ratio))
    candidates.groupBy("site", "pages").agg(F.collect_list("key").alias("candidates")).write.parquet(f"{root}/candidates")

    own = pages.join(spark.read.parquet(f"{root}/candidates"), "site").withColumn("held", F.array_intersect("keys", "candidates"))
    own.where(F.size("held") > 0).select("row", "site", "pages", "held", F.array_join("lines", "\n").alias("text")).write.parquet(f"{root}/holders")
    holders = spark.read.parquet(f"{root}/holders")
    near_duplicates.classes(holders, "row", "text").select("row", "class_id").write.parquet(f"{root}/classes")
    classed = holders.drop("text").join(spark.read.parquet(f"{root}/classes"), "row")
    repeated = classed.groupBy("site", "class_id").count().groupBy("site").agg(F.sum(F.col("count") - 1).alias("repeated"))
    lines = classed.select("site", "pages", F.explode("held").alias("key"), "class_id").distinct()
    counts = lines.groupBy("site", "pages", "key").agg(F.count("*").alias("holding")).join(repeated, "site")
    return counts.where(_above("holding", F.col("pages") - F.col("repeated"), max_ratio)).groupBy("site").agg(F.collect_list("key").alias("frequent"))


def split_by_frequency(pages: DataFrame, site: Column, lines: Column, carried: list[str], max_ratio: float = MAX_RATIO) -> DataFrame:
    """The ``carried`` columns of each page as ``page``, with its ``site``, its ``lines`` and those ``kept``.

    Lines and their hashes are made once and stored. So are the frequent ones, whose size Spark then knows when it
    chooses between sending them to all tasks and sorting the pages by site.
    """
    spark, root = pages.sparkSession, scratch_dir(pages.sparkSession, "boilerplate-lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    page = F.struct(*(F.col(f"`{c}`") for c in carried)).alias("page")
    rows = pages.select(page, site.alias("site"), lines.alias("lines"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows.withColumn("keys", _line_keys(F.col("lines"))).withColumn("same", F.xxhash64("site", "keys")), "pages")
    copied = stored(rows.groupBy("same").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied")
    different = rows.drop("page").join(copied, "same", "left").where("first IS NULL OR first = row")
    frequent = stored(frequent_lines(different, max_ratio, root), "frequent")

    split = rows.join(frequent, "site", "left").withColumn("dropped", F.array_intersect("keys", "frequent"))
    some_left = F.size(F.array_except("keys", F.array_append("dropped", F.lit(0).cast("long")))) > 0
    # As an argument of the outer function, the page's dropped keys are made once and not for every line.
    own = F.transform(F.array("dropped"), lambda d: F.filter("lines", lambda x, i: ~F.array_contains(d, F.col("keys")[i])))[0]
    kept = F.when((F.size("dropped") > 0) & some_left, own).otherwise(F.col("lines"))
    return split.select("page", "site", "lines", kept.alias("kept"))
