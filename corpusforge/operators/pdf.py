"""Decoded PDF text: margin cropping and document assembly.

Spans are grouped by page first; a page holds a bounded number of spans, so
even a document with a very large share of all spans is spread over many
tasks. Each of these tasks collects its pages of a document before they are
shuffled, so page texts move once, to where the document is put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge import profile as P
from corpusforge.functions.text import clean_joined_text
from corpusforge.functions.urls import canonical_url
from corpusforge.sources.tables import is_small

PAGES_PER_RANGE = 256
# Most wanted document URLs that are broadcast to the span scan.
MAX_WANTED = 1_000_000


def kept_spans(spans: DataFrame, margin: float = P.PDF_MARGIN) -> DataFrame:
    """Spans outside the top and bottom margins, with text and position."""
    return spans.filter(
        (F.col("y_top") > margin)
        & F.col("y_bottom").isNotNull()
        & (F.col("y_bottom") < F.col("page_height") - margin)
        & F.col("text").isNotNull()
    )


def assemble_pages(spans: DataFrame, url_col: str = "url") -> DataFrame:
    """One row per (url, page_no): kept span texts in span order, joined by LF.

    Exactly repeated spans count once; equal span numbers order by y_top
    descending, then text.
    """
    spans = spans.select(
        url_col, "page_no", "span_no", "y_top", "y_bottom", "page_height", "text"
    )
    grouped = spans.groupBy(url_col, "page_no").agg(
        F.array_sort(
            F.collect_set(
                F.struct(
                    F.col("span_no"),
                    (-F.col("y_top")).alias("neg_top"),
                    F.col("text"),
                    F.col("y_bottom"),
                    F.col("page_height"),
                )
            )
        ).alias("_spans")
    )
    return grouped.select(
        url_col, "page_no", F.array_join(F.transform("_spans", lambda s: s["text"]), "\n").alias("text")
    )


def canonical_pages(
    spans: DataFrame, margin: float = P.PDF_MARGIN, base: str = P.BASE_URL, only: DataFrame | None = None
) -> DataFrame:
    """Cropped page texts keyed by canonical document URL, of all documents or
    of those in ``only`` (a one-column ``url`` table).

    A short list of wanted documents is broadcast and drops other spans where
    they are scanned. A long one meets the assembled pages instead, by URL and
    page range, so one very large document is never shuffled on its URL alone.
    """
    canon = kept_spans(spans, margin).withColumn("url", canonical_url(F.col("url"), base))
    if only is None:
        return assemble_pages(canon)
    if is_small(only, MAX_WANTED):
        return assemble_pages(canon.join(F.broadcast(only), "url", "left_semi"))
    page_range = F.floor(F.col("page_no") / PAGES_PER_RANGE)
    wanted = canon.select("url", page_range.alias("_range")).distinct().join(only, "url", "left_semi")
    return assemble_pages(canon).withColumn("_range", page_range).join(wanted, ["url", "_range"], "left_semi").drop("_range")


def crop_page_margins(spans: DataFrame, margin: float = P.PDF_MARGIN) -> DataFrame:
    """Cropped page texts keyed by the spans' own URL."""
    return assemble_pages(kept_spans(spans, margin))


def document_text(
    spans: DataFrame, margin: float = P.PDF_MARGIN, base: str = P.BASE_URL, only: DataFrame | None = None
) -> DataFrame:
    """One row per canonical document URL: ``n_pages`` and cleaned ``text``.

    Root-relative and absolute forms of a document URL merge. Page texts have
    LF, CR and tab turned into spaces, empty pages are skipped, and the
    joined text is stripped, space runs collapse, spaces before a period are
    removed and U+0002 is deleted. With ``only`` (a one-column ``url``
    table of canonical URLs), only those documents are assembled.
    """
    pages = canonical_pages(spans, margin, base, only).withColumn("text", F.translate("text", "\n\r\t", "   "))
    docs = pages.groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "text"))).alias("_p"),
        F.count(F.lit(1)).alias("n_pages"),
    )
    joined = F.array_join(F.array_remove(F.transform("_p", lambda p: p["text"]), ""), " ")
    return docs.select("url", "n_pages", clean_joined_text(joined).alias("text"))
