"""Removal of site boilerplate: lines that a large share of a host's pages carry.

A line counts once per page. Its share is the number of the host's pages with the line over all pages of
the host, so navigation, cookie notices and slogans of a site stand out however large the site is, and a
line that is common on one site stays on the others.

Lines are compared without white space around them, by 64-bit hash. Defined results for odd input: NULL
text stays NULL, blank lines are never counted or dropped, NULL hosts count as one host, repeated rows
are pages of their own, a page whose lines all go keeps an empty text, and an empty table gives an empty
result. Other columns pass through; only text (and the counters added) change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import WHITE_SPACE, staged

#: A line is boilerplate if more than this share of its host's pages have it, and at least so many pages:
#: two pages with the same lines may be a text and its copy, and would both be emptied.
MAX_SHARE = 0.1
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """Hash of the trimmed line, NULL for a blank one."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(pages: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host with boilerplate: _host and _drop, the keys of its boilerplate lines.

    A host has at most (mean lines per page) / max_share of them, whatever its number of pages.
    """
    distinct = F.array_compact(F.array_distinct(F.transform(_lines(F.col("text")), _line_key)))
    with_line = (pages.select(F.col(host).alias("_host"), F.explode(distinct).alias("_line"))
                 .groupBy("_host", "_line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages))
    totals = pages.groupBy(F.col(host).alias("_site")).agg(F.count("*").alias("n_pages"))
    return (with_line.join(totals, F.col("_host").eqNullSafe(F.col("_site")))
            .filter(F.col("n") > max_share * F.col("n_pages"))
            .groupBy("_host").agg(F.collect_set("_line").alias("_drop")))


def drop_boilerplate(pages: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """pages with boilerplate lines removed from text, and n_lines and n_dropped added."""
    found = staged(boilerplate_lines(pages, host, max_share, min_pages), "boilerplate-lines")
    marked = pages.join(found, pages[host].eqNullSafe(found["_host"]), "left").withColumn(
        "_hits", F.when(F.col("_drop").isNull(), F.array().cast("array<bigint>")).otherwise(
            F.array_intersect(F.transform(_lines(F.col("text")), _line_key), F.col("_drop"))))
    keep = F.filter(_lines(F.col("text")), lambda x: ~F.coalesce(F.array_contains("_hits", _line_key(x)), F.lit(False)))
    n_lines = F.coalesce(F.size(_lines(F.col("text"))), F.lit(0))
    left = F.when(F.size("_hits") > 0, keep).otherwise(_lines(F.col("text")))
    return marked.withColumns({
        "text": F.when(F.size("_hits") > 0, F.array_join(left, "\n")).otherwise(F.col("text")),
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.when(F.size("_hits") > 0, n_lines - F.size(left)).otherwise(0).cast("long"),
    }).drop("_host", "_drop", "_hits")
