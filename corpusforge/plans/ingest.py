"""Ingest jobs: stored snapshots and decoded PDFs to raw document items.

Each job follows one source's crawl as joins over the snapshot table instead
of requests: entry page, index links, year or calendar pages, document
targets, and their text (HTML body or assembled PDF pages). The output has
the shape of the raw item table (``kind_raw``, ``meeting_date_raw``,
``release_date_raw``, ``url_raw``, ``text_parts``) plus ``source``, an
arrival key ``seq`` (page snapshot, group, anchor) and ``reason`` for items
that cannot be completed (no target page, no link, no PDF text).

Target pages are read from the latest successful fetch of their URL. Links
are looked up in a narrow index of all fetches; page bodies are read only for
extraction. Each job can share the index with others (``index``) and leave out
documents whose URL is already stored (``stored``) before it reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge import profile as P
from corpusforge.functions.urls import canonical_url, join_url, url_host, url_path
from corpusforge.operators import links as L
from corpusforge.operators import pages as X
from corpusforge.operators import pdf
from corpusforge.sources.tables import broadcast_if_small, materialize

MAX_SEEDS = 10_000
# Largest set of target page ids that is broadcast to the page scan.
MAX_TARGET_PAGES = 2_000_000


def seed_pages(snapshots: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every successful snapshot of each source's entry page."""
    s = broadcast_if_small(seeds.select("source", "url", "scope"), MAX_SEEDS)
    return X.successful(snapshots).join(s, "url")


def fetches(snapshots: DataFrame) -> DataFrame:
    """url, snapshot_id, fetched_at and ok (the fetch succeeded) of every fetch."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    return snapshots.select("url", "snapshot_id", "fetched_at", ok.alias("ok"))


def page_index(snapshots: DataFrame) -> DataFrame:
    """The fetches, written once so that later lookups read no page bodies."""
    return materialize(fetches(snapshots), "page-index")


def latest_page_versions(index: DataFrame) -> DataFrame:
    """Per URL with a successful fetch: the latest successful snapshot (ties
    to the greatest id) and the number of fetches, failed ones included."""
    best = F.max(F.when(F.col("ok"), F.struct("fetched_at", "snapshot_id")))
    agg = index.groupBy("url").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_fetches"))
    return agg.filter(F.col("_b").isNotNull()).select(
        "url", F.col("_b.snapshot_id").alias("snapshot_id"), F.col("_b.fetched_at").alias("fetched_at"), "n_fetches"
    )


def index_links(snapshots: DataFrame, seeds: DataFrame, sources: list[str]) -> DataFrame:
    """Anchors inside each seed's scope on its entry pages."""
    entry = seed_pages(snapshots, seeds.filter(F.col("source").isin(*sources)))
    found = X.map_pages(
        entry, X.extract_index_links, X.INDEX_FIELDS, key_cols=("snapshot_id", "source", "url"), with_scope=True
    )
    return found


def link_targets(links: DataFrame, page_url_col: str, index: DataFrame) -> DataFrame:
    """Attach the latest successful snapshot id of each link's target URL."""
    latest = latest_page_versions(index).select(
        F.col("url").alias("target_url"), F.col("snapshot_id").alias("target_snapshot_id")
    )
    keyed = links.withColumn("target_url", join_url(F.col(page_url_col), F.col("href")))
    return keyed.join(latest, "target_url", "left")


def _not_stored(links: DataFrame, url_col: str, stored: DataFrame | None) -> DataFrame:
    """The links to documents whose URL is not stored yet."""
    if stored is None:
        return links
    known = stored.select(F.col("url").alias("_url")).distinct()
    return links.withColumn("_url", canonical_url(F.col(url_col))).join(known, "_url", "left_anti").drop("_url")


def _bodies(targets: DataFrame, snapshots: DataFrame, *cols: str) -> DataFrame:
    """snapshot_id, url and html of the distinct target snapshots of
    ``targets``, with its columns ``cols``.

    The target ids are broadcast after a size check, so the page bodies are
    filtered where they are scanned and never shuffled; beyond the bound the
    planner joins by shuffle instead.
    """
    ids = targets.select(F.col("target_snapshot_id").alias("snapshot_id"), *cols).dropna(subset=["snapshot_id"]).distinct()
    return snapshots.select("snapshot_id", "url", "html").join(broadcast_if_small(ids, MAX_TARGET_PAGES), "snapshot_id")


def target_content(targets: DataFrame, snapshots: DataFrame, extract, fields: str) -> DataFrame:
    """Run an extractor over the distinct target snapshots of ``targets``."""
    return X.map_pages(_bodies(targets, snapshots), extract, fields).withColumnRenamed("snapshot_id", "target_snapshot_id")


def body_text(pages: DataFrame) -> DataFrame:
    return X.map_pages(pages, X.extract_body, X.BODY_FIELDS, key_cols=("snapshot_id", "url"))


def document_pages(spans: DataFrame, base: str = P.BASE_URL, only: DataFrame | None = None) -> DataFrame:
    """Per canonical PDF URL: its cropped page texts in page order. With
    ``only`` (a one-column ``url`` table), only those documents are built."""
    pages = pdf.canonical_pages(spans, base=base, only=only)
    ranges = pages.groupBy("url", F.floor(F.col("page_no") / pdf.PAGES_PER_RANGE).alias("_r")).agg(
        F.array_sort(F.collect_list(F.struct("page_no", "text"))).alias("_p")
    )
    docs = ranges.groupBy("url").agg(F.array_sort(F.collect_list(F.struct("_r", "_p"))).alias("_rs"))
    parts = F.flatten(F.transform("_rs", lambda r: F.transform(r["_p"], lambda p: p["text"])))
    return docs.select(F.col("url").alias("pdf_url"), parts.alias("pdf_parts"))


def _seq(*cols) -> F.Column:
    return F.struct(*[F.col(c).cast("bigint") if isinstance(c, str) else c for c in cols])


def _with_html_text(items: DataFrame, snapshots: DataFrame, allow_fallback: bool) -> DataFrame:
    body = target_content(items, snapshots, X.extract_body, X.BODY_FIELDS)
    if not allow_fallback:
        body = body.withColumn("parts", F.when(~F.col("fallback"), F.col("parts")).otherwise(F.array()))
    return items.join(body.select("target_snapshot_id", F.col("parts").alias("html_parts")), "target_snapshot_id", "left")


def _with_pdf_text(items: DataFrame, spans: DataFrame, url_col: str) -> DataFrame:
    keyed = items.withColumn("pdf_url", canonical_url(F.col(url_col)))
    wanted = keyed.select(F.col("pdf_url").alias("url")).dropna().distinct()
    docs = document_pages(spans, only=wanted)
    return keyed.join(docs, "pdf_url", "left")


def ingest_calendar_items(
    snapshots: DataFrame, spans: DataFrame, seeds: DataFrame, index: DataFrame | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """Raw items for recent minutes, statements, implementation notes and
    press conferences listed on the meeting calendar page."""
    index = fetches(snapshots) if index is None else index  # one lookup needs no written index
    entry = seed_pages(snapshots, seeds.filter(F.col("source") == "fomc_calendar"))
    meetings = L.calendar_meetings(
        X.map_pages(entry, X.extract_calendar, X.CALENDAR_FIELDS, key_cols=("snapshot_id", "url"))
    ).withColumnRenamed("url", "page_url")

    minutes = L.minutes_links(meetings).select(
        "snapshot_id", "group_no", F.lit(-1).alias("anchor_no"), "page_url", "raw", "href",
        "release_raw", "document_kind",
    )
    statements = L.statement_links(meetings).select(
        "snapshot_id", "group_no", "anchor_no", "page_url", "raw", "href",
        F.lit(None).cast("string").alias("release_raw"), "document_kind",
    )
    press = L.press_links(meetings).select(
        "snapshot_id", "group_no", "anchor_no", "page_url", "raw", "href",
        F.lit(None).cast("string").alias("release_raw"), "document_kind",
    )
    # The document URL of a press conference is known only from its landing page.
    anchors = _not_stored(minutes.unionByName(statements), "href", stored).unionByName(press)
    anchors = anchors.withColumn("_host", url_host(join_url(F.col("page_url"), F.col("href"))))
    anchors = anchors.filter(L.allowed_host(F.col("_host")))
    targets = materialize(link_targets(anchors, "page_url", index))
    # Every target page is parsed once, for all of its possible layouts.
    docs = materialize(target_content(targets, snapshots, X.extract_document, X.DOCUMENT_FIELDS))

    # Minutes: article text only (no paragraph fallback).
    m = targets.filter(F.col("document_kind") == "minutes").join(
        docs.select(
            "target_snapshot_id",
            F.when(~F.col("body_fallback"), F.col("body_parts")).otherwise(F.array()).alias("text_parts"),
        ),
        "target_snapshot_id",
        "left",
    ).withColumn("url_raw", F.col("href"))

    # Statements and notes: release date and body from their own layouts.
    def content(kind: str, layout: str) -> DataFrame:
        c = docs.select(
            "target_snapshot_id",
            F.col(f"{layout}.release_raw").alias("_rel"),
            F.col(f"{layout}.parts").alias("text_parts"),
        )
        j = targets.filter(F.col("document_kind") == kind).join(c, "target_snapshot_id", "left")
        return j.withColumn("release_raw", F.col("_rel")).withColumn("url_raw", F.col("href")).drop("_rel")

    s = content("statement", "statement")
    n = content("implementation_note", "note")

    # Press conferences: landing page, first transcript link, PDF text.
    p = targets.filter(F.col("document_kind") == "press_conference")
    landings = docs.filter(F.col("landing_anchors").isNotNull()).select(
        "target_snapshot_id", F.col("landing_anchors").alias("anchors")
    )
    landing = L.first_transcript_link(landings)
    p = p.join(landing.select("target_snapshot_id", F.col("href").alias("url_raw")), "target_snapshot_id", "left")
    p = _with_pdf_text(_not_stored(p, "url_raw", stored), spans, "url_raw").withColumn("text_parts", F.col("pdf_parts"))

    cols = ["snapshot_id", "group_no", "anchor_no", "raw", "release_raw", "document_kind",
            "url_raw", "text_parts", "target_snapshot_id"]
    allr = m.select(*cols).unionByName(s.select(*cols)).unionByName(n.select(*cols)).unionByName(p.select(*cols))
    reason = (
        F.when(F.col("target_snapshot_id").isNull(), F.lit("target page not fetched"))
        .when(F.col("url_raw").isNull(), F.lit("no document link"))
        .when(F.col("text_parts").isNull(), F.lit("no document text"))
    )
    return allr.select(
        F.lit("fomc_calendar").alias("source"),
        _seq("snapshot_id", "group_no", "anchor_no").alias("seq"),
        F.col("document_kind").alias("kind_raw"),
        F.col("raw").alias("meeting_date_raw"),
        F.col("release_raw").alias("release_date_raw"),
        "url_raw",
        "text_parts",
        reason.alias("reason"),
    )


def historical_year_pages(snapshots: DataFrame, seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Year pages reached from the historical index (latest fetch of each)."""
    idx = index_links(snapshots, seeds, ["historical_materials"]).withColumnRenamed("url", "page_url")
    return _bodies(materialize(link_targets(idx, "page_url", index), "year-pages"), snapshots)


def historical_links_of(pages: DataFrame) -> DataFrame:
    return X.map_pages(pages, X.extract_historical, X.HISTORICAL_FIELDS, key_cols=("snapshot_id", "url"))


def ingest_historical_items(
    snapshots: DataFrame, spans: DataFrame, seeds: DataFrame, index: DataFrame | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """Raw items for every archived meeting document on the historical pages."""
    index = page_index(snapshots) if index is None else index
    year_pages = historical_year_pages(snapshots, seeds, index)
    links = historical_links_of(year_pages).withColumnRenamed("url", "page_url")
    links = L.route_by_format(L.stated_release_dates(L.classify_links(links)))
    links = materialize(_not_stored(links.filter(F.col("fmt").isNotNull()), "href", stored))
    html = links.filter(F.col("fmt") == "html")
    html = html.filter(L.allowed_host(url_host(join_url(F.col("page_url"), F.col("href")))))
    html = _with_html_text(materialize(link_targets(html, "page_url", index)), snapshots, allow_fallback=True)
    html = html.withColumn("text_parts", F.col("html_parts"))
    pdfs = _with_pdf_text(
        links.filter(F.col("fmt") == "pdf").withColumn("target_snapshot_id", F.lit(-1).cast("bigint")),
        spans,
        "href",
    ).withColumn("text_parts", F.col("pdf_parts"))
    cols = ["snapshot_id", "group_no", "anchor_no", "raw_kind", "meeting_raw", "release_raw", "reject",
            "href", "text_parts", "target_snapshot_id"]
    allr = html.select(*cols).unionByName(pdfs.select(*cols))
    reason = (
        F.when(F.col("reject"), F.lit("release note not found"))
        .when(F.col("target_snapshot_id").isNull(), F.lit("target page not fetched"))
        .when(F.col("text_parts").isNull(), F.lit("no document text"))
    )
    return allr.select(
        F.lit("historical_materials").alias("source"),
        _seq("snapshot_id", "group_no", "anchor_no").alias("seq"),
        F.col("raw_kind").alias("kind_raw"),
        F.col("meeting_raw").alias("meeting_date_raw"),
        F.col("release_raw").alias("release_date_raw"),
        F.col("href").alias("url_raw"),
        "text_parts",
        reason.alias("reason"),
    )


def release_table_pages(snapshots: DataFrame, current_year: int | None = None) -> DataFrame:
    """Release-table pages found by URL: archive year pages and the
    current-year page, with the year each table belongs to."""
    ok = X.successful(snapshots)
    path = url_path(F.col("url"))
    pages = ok.filter(path.rlike(P.RELEASE_YEAR_PATH) | path.rlike(P.RELEASE_CURRENT_PATH))
    return pages.withColumn("year", L.release_table_year(F.col("url"), F.col("fetched_at"), current_year))


def release_rows_of(pages: DataFrame) -> DataFrame:
    rows = X.map_pages(pages, X.extract_release_table, X.RELEASE_FIELDS, key_cols=("snapshot_id", "url", "year"))
    return L.release_table_rows(rows)


def ingest_release_table_items(
    snapshots: DataFrame,
    spans: DataFrame,
    seeds: DataFrame,
    year: int | None = None,
    current_year: int | None = None,
    sources: tuple = ("beige_book_archive", "beige_book_current"),
    index: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Raw release-table items: from the archive index's year pages (year =
    index label), or directly from one year page when ``year`` is given
    (skipping the index hop), and from the current-year page."""
    index = page_index(snapshots) if index is None else index
    parts = []
    if "beige_book_archive" in sources:
        if year is None:
            idx = index_links(snapshots, seeds, ["beige_book_archive"]).withColumnRenamed("url", "page_url")
            years = materialize(link_targets(idx, "page_url", index).withColumnRenamed("label", "year"), "year-pages")
            pages = _bodies(years, snapshots, "year")
        else:
            pages = release_table_pages(snapshots).filter(
                url_path(F.col("url")) == f"/monetarypolicy/beigebook{year}.htm"
            ).withColumn("year", F.lit(str(year)))
        parts.append(release_rows_of(pages.select("snapshot_id", "url", "html", "year")).withColumn(
            "source", F.lit("beige_book_archive")))
    if "beige_book_current" in sources:
        entry = seed_pages(snapshots, seeds.filter(F.col("source") == "beige_book_current"))
        cur = F.lit(str(current_year)) if current_year is not None else F.year("fetched_at").cast("string")
        entry = entry.withColumn("year", cur).select("snapshot_id", "url", "html", "year")
        parts.append(release_rows_of(entry).withColumn("source", F.lit("beige_book_current")))
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    rows = _not_stored(rows.withColumnRenamed("url", "page_url"), "href", stored)
    rows = materialize(rows.withColumn("anchor_no", F.lit(0)))
    # The release-table test is a regular expression with an unescaped dot.
    is_pdf = F.col("href").rlike(".pdf")
    is_html = ~is_pdf & F.col("href").rlike(".htm")
    html = rows.filter(is_html).filter(L.allowed_host(url_host(join_url(F.col("page_url"), F.col("href")))))
    html = _with_html_text(materialize(link_targets(html, "page_url", index)), snapshots, allow_fallback=True)
    html = html.withColumn("text_parts", F.col("html_parts"))
    pdfs = _with_pdf_text(rows.filter(is_pdf).withColumn("target_snapshot_id", F.lit(-1).cast("bigint")), spans, "href")
    pdfs = pdfs.withColumn("text_parts", F.col("pdf_parts"))
    none = rows.filter(F.col("href").isNull() | (~is_pdf & ~is_html)).withColumn(
        "target_snapshot_id", F.lit(None).cast("bigint")
    ).withColumn("text_parts", F.lit(None).cast("array<string>"))
    cols = ["source", "snapshot_id", "row_no", "release_raw", "href", "text_parts", "target_snapshot_id"]
    allr = html.select(*cols).unionByName(pdfs.select(*cols)).unionByName(none.select(*cols))
    reason = (
        F.when(F.col("href").isNull(), F.lit("no document link"))
        .when(F.col("target_snapshot_id").isNull(), F.lit("target page not fetched"))
        .when(F.col("text_parts").isNull(), F.lit("no document text"))
    )
    return allr.select(
        "source",
        _seq("snapshot_id", "row_no", F.lit(0).cast("bigint")).alias("seq"),
        F.lit("beige_book").alias("kind_raw"),
        F.lit(None).cast("string").alias("meeting_date_raw"),
        F.col("release_raw").alias("release_date_raw"),
        F.col("href").alias("url_raw"),
        "text_parts",
        reason.alias("reason"),
    )


__all__ = [
    "body_text",
    "document_pages",
    "fetches",
    "historical_links_of",
    "historical_year_pages",
    "index_links",
    "ingest_calendar_items",
    "ingest_historical_items",
    "ingest_release_table_items",
    "latest_page_versions",
    "link_targets",
    "page_index",
    "release_rows_of",
    "release_table_pages",
    "seed_pages",
    "target_content",
]
