"""Removing lines that many pages of one site share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.frames import broadcast_if_small, saved

#: A line on more than this share of a site's pages, and on this many pages at least, is boilerplate.
MAX_PAGE_SHARE = 0.02
MIN_PAGES = 3
_WORD = r"[^\x20\x09-\x0D]"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      max_page_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: ``site``, ``lines``.

    Pages of exactly the same text count as one page.  Otherwise a page published many
    times would pass for boilerplate.  Pages without a word are not counted.  A site has at most (lines per page / max_page_share) such lines, so a row is small.
    """
    worded = F.filter(_lines(F.col(text)), lambda line: line.rlike(_WORD))
    pages = (docs.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), worded.alias("lines")).where(F.size("lines") > 0)
             .select("site", "page", F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x))).alias("lines")))
    spread = pages.select("site", "page", F.explode("lines").alias("line")).distinct().groupBy("site", "line").agg(
        F.count("*").alias("found"))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    frequent = spread.where(F.col("found") >= min_pages).join(totals, spread["site"].eqNullSafe(totals["site"]))
    return frequent.where(F.col("found") > max_page_share * F.col("pages")).groupBy(spread["site"]).agg(
        F.collect_list("line").alias("lines"))


def drop_site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                          max_page_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """All rows and columns, with the boilerplate lines of each row's site taken out of its text.

    Rows without a site form one site of their own.  A null text stays null, and a
    text of nothing but boilerplate becomes empty.
    """
    # Longer than every name in use, so no column of the rows can clash with them.
    free = "_" * max(map(len, docs.columns))
    found = boilerplate_lines(docs, site, text, max_page_share, min_pages).toDF(f"{free}site", f"{free}lines")
    joined = docs.join(broadcast_if_small(saved(found)), F.col(site).eqNullSafe(F.col(f"{free}site")), "left")
    lines = F.col(f"{free}lines")
    kept = F.filter(_lines(F.col(text)), lambda line: ~F.array_contains(lines, F.xxhash64(line)))
    cleaned = F.when(lines.isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[cleaned.alias(c) if c == text else docs[c] for c in docs.columns])
