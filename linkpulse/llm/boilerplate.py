"""Drop the lines that a web site repeats on most of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored
from linkpulse.llm.urls import url_host

#: Page parts that are never text, and tags after which a reader sees a new line.
HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = r"(?i)</?(address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>"


def page_lines(html: Column) -> Column:
    """The lines of text that a page shows, trimmed, without empty ones; null gives none."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, HIDDEN, "\n"), BREAKS, "\n"), r"<[^>]*>", "")
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def drop_site_boilerplate(pages: DataFrame, max_share: float = 0.1) -> DataFrame:
    """Add ``host``, ``lines`` (what is left of the page) and ``n_dropped`` to each page.

    ``pages`` needs ``url`` and ``html``.  A line is boilerplate of a host if more than ``max_share`` of the host's pages,
    two with different lines at least, contain it; it is dropped from all pages of that host.  A page fetched again and
    again, or shown under several URLs, thus keeps its text.  Lines and pages are compared by a 64-bit hash.

    A page counts a line once, however often it repeats there.  Pages without a readable host keep all lines; null or
    empty pages have none.  Repeated pages count like any others, and existing columns of the new names are replaced.
    The lines of one host that pass the limit number at most its average lines per page divided by ``max_share``.
    """
    split = pages.drop("host", "lines", "n_dropped").withColumns(
        {"host": url_host(F.col("url")), "lines": page_lines(F.col("html"))})
    hashes = lambda: F.transform("lines", lambda line: F.xxhash64(line))
    known = split.where("host is not null")
    hosts = known.groupBy("host").agg(F.count("*").alias("pages"))
    found = known.select("host", F.xxhash64("lines").alias("page"), F.explode(F.array_distinct(hashes())).alias("line")).groupBy("host", "line").agg(
        F.count("*").alias("n"), F.min("page").alias("one"), F.max("page").alias("other"))
    common = found.where("one <> other").join(hosts, "host").where(F.col("n") > max_share * F.col("pages"))
    common = stored(common.groupBy("host").agg(F.collect_list("line").alias("boilerplate")), "site-boilerplate")
    kept = F.filter("lines", lambda line: ~F.array_contains("boilerplate", F.xxhash64(line)))
    joined = split.select(F.struct("*").alias("page"), "host", "lines").join(common, "host", "left")
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(kept)
    return joined.select("page", kept.alias("kept"), F.size("lines").alias("n")).select(
        "page.*", "kept", (F.col("n") - F.size("kept")).alias("n_dropped")).drop("lines").withColumnRenamed("kept", "lines")
