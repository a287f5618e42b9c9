"""Main text of web pages by wrapper induction.

Pages of one host share a template. A text that stands in the same elements
on most pages of a host is its template, texts that vary are content. All
pages are counted. What belongs to the template is left out of every page,
together with elements that never hold the article.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.html_tree import marks, parse
from clinstar.llm.storage import join_by_size, staged

MIN_PAGES = 3
"""Fewest different pages of a host that show a template."""

MIN_SHARE = 0.75
"""A text is part of the template if it stands on this share of the host's different pages."""

MIN_MAIN = 0.25
"""Smallest share of a page's text that a named article holds if it is the main text."""

MAX_EQUAL = 0.8
"""A page that shares more of its text with most others is a copy of one article, which stays whole."""


def extract(page: str | None, template: Collection[int] = ()) -> str:
    """The article's blocks in page order, one per line, without the texts marked in ``template``.

    If the page names its article or main element and at least ``MIN_MAIN`` of
    the text lies inside, only that counts; a shorter one is a teaser.
    """
    marked = [(t, mark) for t, mark in marks(parse(page)) if not t.skipped]
    found = [t for t, _ in marked]
    own = [t for t, mark in marked if mark not in template]
    size = sum(len(t.text) for t in found)
    if size - sum(len(t.text) for t in own) <= MAX_EQUAL * size:
        found = own
    inside = [t for t in found if t.main]
    named = sum(len(t.text) for t in inside) >= MIN_MAIN * sum(len(t.text) for t in found)
    return "\n".join(t.text for t in (inside if inside and named else found))


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]+)", 1))


def _page_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text of a page once, and one row without a text for the page itself."""
    for batch in batches:
        rows, found = [], []
        for row, page in enumerate(batch["html"]):
            here = [None, *{mark for text, mark in marks(parse(page.as_py())) if not text.skipped}]
            rows += [row] * len(here)
            found += here
        kept = batch.select(["host", "page"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.int64())], ["host", "page", "mark"])


def induce_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the marks of its constant texts, of every host that has some.

    Every page of a host counts, equal ones once. A template is no longer than
    a few pages, however many pages the host has.
    """
    hashed = pages.select("host", F.xxhash64("html").alias("page"), "html")
    different = hashed.mapInArrow(_page_marks, "host string, page long, mark long").distinct()
    counts = different.groupBy("host", "mark").agg(F.count("*").alias("pages"))
    counts = staged(counts.where(F.col("pages") >= MIN_SHARE * MIN_PAGES), "page-marks")
    hosts = counts.where(F.col("mark").isNull() & (F.col("pages") >= MIN_PAGES)).select("host", F.col("pages").alias("all_pages"))
    constant = counts.where("mark is not null").join(hosts, "host").where(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    return constant.groupBy("host").agg(F.sort_array(F.collect_list("mark")).alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Returns one row per input row: ``page_id``, ``url``, ``text``
    (empty if the page has no main text or is null). Pages without a URL count
    as one host.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string").alias("url"),
        _host("url").alias("host"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    templates = staged(induce_templates(pages), "page-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                extract(page.as_py(), frozenset(template.as_py() or ()))
                for page, template in zip(batch["html"], batch["template"])
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"]
            )

    joined = join_by_size(pages, templates, ["host"], "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(run, "page_id long, url string, text string")
