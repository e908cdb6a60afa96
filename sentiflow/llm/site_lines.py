"""Removal of site boilerplate: lines that stand on an unusual share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.session import broadcast_if_small

# A line on more than this share of a site's pages is boilerplate: frames that only part
# of the pages have reach about a tenth, lines of content stay below a twentieth ...
MAX_RATIO = 0.05
# ... if it stands on at least so many pages, for one or two make no pattern, and on more of them
# than a line of content does by chance once in ten times (so many standard deviations).
MIN_PAGES = 3
CHANCE = 1.3


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, to use as the site of web pages; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\r")))


def _more_than_chance(n: Column, pages: Column, ratio: float) -> Column:
    """Whether ``n`` of ``pages`` is a larger share than ``ratio``, beyond what chance makes of that."""
    return n - 0.5 > pages * ratio + CHANCE * F.sqrt(pages * (ratio * (1 - ratio)))


def boilerplate_lines(pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Keys of every site's boilerplate lines: ``site``, ``lines`` (array of bigint).

    A line counts once for a page, and pages with the same lines count as one.  Near copies
    count as one as well, mostly: pages are told apart by the smallest key among their other
    lines, which pages that share most lines have in common.  So copies do not make their own
    content look like a frame.  A site has at most (lines of its average page /
    ``max_ratio``) such lines, so the arrays are short whatever the size of the site.
    """
    filled = F.filter(F.split(F.col(text), "\n"), lambda line: F.trim(line, F.lit(" \t\r")) != "")
    pages = (pages.where(F.col(site).isNotNull() & F.col(text).isNotNull())
             .select(F.col(site).alias("site"), F.array_sort(F.array_distinct(F.transform(filled, _line_key))).alias("lines"))
             .distinct())
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    # The outer form filters nothing, so that both counts can share one reading of the pages.
    lines = (pages.select("site", F.get("lines", F.lit(0)).alias("first"), F.get("lines", F.lit(1)).alias("second"),
                          F.explode_outer("lines").alias("line"))
             .select("site", "line", F.when(F.col("line") != F.col("first"), F.col("first"))
                     .otherwise(F.coalesce("second", F.lit(0))).alias("page")))
    return (lines.distinct().groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
            .join(totals, "site").where(_more_than_chance(F.col("n"), F.col("pages"), max_ratio))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text",
                           max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """All rows of ``pages`` with the boilerplate lines cut out of their text; columns stay as they are.

    Lines are compared without outer spaces, tabs and carriage returns; blank lines
    stay.  Every boilerplate line goes, however little else its page has, so pages that
    differ in a few lines only may keep just those.  Null texts, and pages without a site,
    stay as they are; an empty table gives no rows.
    """
    marked = broadcast_if_small(boilerplate_lines(pages, site, text, max_ratio, min_pages)
                                .select(F.col("site").alias("__site"), F.col("lines").alias("__lines")))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"),
                                 lambda line: ~F.array_contains(F.col("__lines"), _line_key(line))), "\n")
    joined = pages.join(marked, F.col(site) == F.col("__site"), "left")
    cleaned = F.when(F.col("__lines").isNotNull(), kept).otherwise(F.col(text))
    return joined.select(*[cleaned.alias(c) if c == text else F.col(c) for c in pages.columns])
