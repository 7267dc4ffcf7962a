"""Named queries over a folder of input tables.

Each function takes a Spark session and the folder holding the tables
(``snapshots``, ``pdf_spans``, ``raw_items``, ``stored_docs``,
``meeting_calendar``, ``kind_family``, ``crawl_seeds``, one Parquet dataset
each) and returns a DataFrame with the columns listed in its docstring.
Queries that write (exports, appends, rewrites) write under a fresh folder of
the session's shared scratch location and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge import profile as P
from corpusforge.functions.dates import parse_free_date
from corpusforge.functions.kinds import normalize_kind
from corpusforge.functions.text import clean_text
from corpusforge.functions.urls import canonical_url, url_path
from corpusforge.operators import calendar as CAL
from corpusforge.operators import curate as C
from corpusforge.operators import links as L
from corpusforge.operators import pages as X
from corpusforge.operators import pdf
from corpusforge.operators import stats as S
from corpusforge.operators.ordering import dense_position
from corpusforge.plans import ingest as I
from corpusforge.plans import refresh as R
from corpusforge.sources import corpus as io
from corpusforge.sources.tables import broadcast_if_small, fresh_dir, materialize, read_table, table_path
from corpusforge.streaming import refresh_stream as RS


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _raw(spark, root):
    return _t(spark, root, "raw_items")


# -- sources ----------------------------------------------------------------------------


def read_known_urls(spark: SparkSession, root: str) -> DataFrame:
    """url, n_rows: stored URLs with their stored row counts (a missing corpus
    gives an empty set)."""
    corpus = io.read_parquet_or_empty(spark, table_path(root, "stored_docs"), io.CORPUS_SCHEMA)
    return io.known_urls(corpus)


READ_KNOWN_URLS_SQL = r'''
SELECT url, count(*)::BIGINT AS n_rows FROM stored_docs GROUP BY url
'''


def read_optional_calendar(spark: SparkSession, root: str) -> DataFrame:
    """meeting_date: distinct calendar dates (a missing calendar is empty)."""
    return io.read_optional_calendar(spark, table_path(root, "meeting_calendar"))


READ_OPTIONAL_CALENDAR_SQL = r'''
SELECT DISTINCT meeting_date FROM meeting_calendar WHERE meeting_date IS NOT NULL
'''


def seed_pages(spark: SparkSession, root: str) -> DataFrame:
    """source, snapshot_id, url, fetched_at: successful fetches of entry pages."""
    return I.seed_pages(_t(spark, root, "snapshots"), _t(spark, root, "crawl_seeds")).select(
        "source", "snapshot_id", "url", "fetched_at"
    )


SEED_PAGES_SQL = r'''
SELECT c.source, s.snapshot_id, s.url, s.fetched_at
FROM snapshots s JOIN crawl_seeds c ON s.url = c.url
WHERE s.http_status = 200 AND s.html IS NOT NULL
'''


def latest_page_versions(spark: SparkSession, root: str) -> DataFrame:
    """url, snapshot_id, fetched_at, n_fetches: latest successful fetch per URL."""
    return I.latest_page_versions(I.fetches(_t(spark, root, "snapshots")))


LATEST_PAGE_VERSIONS_SQL = r'''
WITH ok AS (
  SELECT url, snapshot_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM snapshots WHERE http_status = 200 AND html IS NOT NULL),
n AS (SELECT url, count(*)::BIGINT AS n_fetches FROM snapshots GROUP BY url)
SELECT ok.url, ok.snapshot_id, ok.fetched_at, n.n_fetches FROM ok JOIN n ON ok.url = n.url WHERE ok.rn = 1
'''


def index_year_links(spark: SparkSession, root: str) -> DataFrame:
    """source, snapshot_id, anchor_no, label, href: year links of the
    historical and release-table entry pages."""
    return I.index_links(
        _t(spark, root, "snapshots"), _t(spark, root, "crawl_seeds"), ["historical_materials", "beige_book_archive"]
    ).select("source", "snapshot_id", "anchor_no", "label", "href")


# -- calendar page ----------------------------------------------------------------------


def _calendar_rows(spark, root):
    entry = I.seed_pages(_t(spark, root, "snapshots"), _t(spark, root, "crawl_seeds").filter(
        F.col("source") == "fomc_calendar"))
    return L.calendar_meetings(X.map_pages(entry, X.extract_calendar, X.CALENDAR_FIELDS))


def calendar_meetings(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, panel_no, raw, meeting_date."""
    return _calendar_rows(spark, root).select("snapshot_id", "group_no", "panel_no", "raw", "meeting_date")


def minutes_links(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, href, release_raw, document_kind."""
    return L.minutes_links(_calendar_rows(spark, root)).select(
        "snapshot_id", "group_no", "href", "release_raw", "document_kind"
    )


def statement_links(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, anchor_no, document_kind, href."""
    return L.statement_links(_calendar_rows(spark, root)).select(
        "snapshot_id", "group_no", "anchor_no", "document_kind", "href"
    )


def press_links(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, anchor_no, href, document_kind."""
    return L.press_links(_calendar_rows(spark, root)).select(
        "snapshot_id", "group_no", "anchor_no", "href", "document_kind"
    )


def _landing_links(spark, root):
    ok = X.successful(_t(spark, root, "snapshots")).filter(F.col("html").contains("panel-padded"))
    found = X.map_pages(ok, X.extract_landing, X.LANDING_FIELDS, key_cols=("snapshot_id", "url"))
    return L.first_transcript_link(found)


def first_transcript_link(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, url, href: first transcript link of each landing page."""
    return _landing_links(spark, root).select("snapshot_id", "url", "href")


def press_conference_documents(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, url, text, document_kind: landing page, transcript's
    canonical URL and its assembled PDF text."""
    # Landing pages are parsed once; their links both pick and receive the texts.
    landing = materialize(
        _landing_links(spark, root).select("snapshot_id", canonical_url(F.col("href")).alias("url"))
    )
    wanted = landing.select("url").distinct()
    docs = pdf.document_text(_t(spark, root, "pdf_spans"), only=wanted).select("url", "text")
    return landing.join(docs, "url", "left").select(
        "snapshot_id", "url", "text", F.lit("press_conference").alias("document_kind")
    )


def _content_pages(spark, root, marker):
    return X.successful(_t(spark, root, "snapshots")).filter(F.col("html").contains(marker))


def body_text(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, url, parts, fallback: article text or paragraph text."""
    return I.body_text(X.successful(_t(spark, root, "snapshots"))).select("snapshot_id", "url", "parts", "fallback")


def statement_content(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, release_raw, parts of each statement page."""
    return X.map_pages(_content_pages(spark, root, "col-md-8"), X.extract_statement, X.CONTENT_FIELDS)


def note_content(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, release_raw, parts of each implementation-note page."""
    return X.map_pages(_content_pages(spark, root, "article__time"), X.extract_note, X.CONTENT_FIELDS)


def calendar_statement_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statement and implementation-note items of the calendar with their
    fetched pages' release dates and text: snapshot_id, group_no, anchor_no,
    document_kind, meeting_date, url, target_snapshot_id, release_date, text."""
    snaps = _t(spark, root, "snapshots")
    meetings = _calendar_rows(spark, root)
    entry = I.seed_pages(snaps, _t(spark, root, "crawl_seeds").filter(F.col("source") == "fomc_calendar"))
    links = L.statement_links(meetings).join(
        entry.select("snapshot_id", F.col("url").alias("page_url")), "snapshot_id"
    )
    # Both document kinds read the same parsed links: parse the calendar once.
    targets = materialize(I.link_targets(links, "page_url", I.fetches(snaps)))
    # Each target page is parsed once, for both layouts; the link's kind
    # picks which layout's release date and body it takes.
    docs = I.target_content(targets, snaps, X.extract_document, X.DOCUMENT_FIELDS)
    layout = F.when(F.col("document_kind") == "statement", F.col("statement")).otherwise(F.col("note"))
    both = targets.join(docs.select("target_snapshot_id", "statement", "note"), "target_snapshot_id", "left")
    both = both.withColumn("release_raw", layout["release_raw"]).withColumn("parts", layout["parts"])
    return both.select(
        "snapshot_id", "group_no", "anchor_no", "document_kind", "meeting_date",
        canonical_url(F.col("href")).alias("url"), "target_snapshot_id",
        parse_free_date(F.col("release_raw")).alias("release_date"),
        clean_text(F.col("parts")).alias("text"),
    )


# -- historical pages ---------------------------------------------------------------------


def _historical(spark, root):
    ok = X.successful(_t(spark, root, "snapshots"))
    pages = ok.filter(url_path(F.col("url")).rlike(P.HISTORICAL_YEAR_PATH))
    return I.historical_links_of(pages)


def historical_links(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, anchor_no, heading, anchor_text, context_text, href."""
    return _historical(spark, root).select(
        "snapshot_id", "group_no", "anchor_no", "heading", "anchor_text", "context_text", "href"
    )


def classify_links(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, anchor_no, raw_kind, meeting_raw."""
    return L.classify_links(_historical(spark, root)).select(
        "snapshot_id", "group_no", "anchor_no", "raw_kind", "meeting_raw"
    )


def stated_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, anchor_no, release_raw, reject."""
    return L.stated_release_dates(_historical(spark, root)).select(
        "snapshot_id", "group_no", "anchor_no", "release_raw", "reject"
    )


def route_by_format(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, anchor_no, twin, fmt."""
    return L.route_by_format(_historical(spark, root)).select("snapshot_id", "group_no", "anchor_no", "twin", "fmt")


def follow_links(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, group_no, anchor_no, target_url, target_snapshot_id: every
    successful fetch of each HTML link's target."""
    links = L.route_by_format(_historical(spark, root)).filter(F.col("fmt") == "html")
    targets = X.successful(_t(spark, root, "snapshots"))
    return L.follow_links(links, "url", targets).select(
        "snapshot_id", "group_no", "anchor_no", "target_url", "target_snapshot_id"
    )


# -- release tables ------------------------------------------------------------------------


def release_table_rows(spark: SparkSession, root: str, current_year: int | None = None) -> DataFrame:
    """snapshot_id, row_no, release_raw, href, document_kind."""
    pages = I.release_table_pages(_t(spark, root, "snapshots"), current_year)
    return I.release_rows_of(pages.select("snapshot_id", "url", "html", "year")).select(
        "snapshot_id", "row_no", "release_raw", "href", "document_kind"
    )


# -- PDF text -------------------------------------------------------------------------------


def crop_page_margins(spark: SparkSession, root: str) -> DataFrame:
    """url, page_no, text: cropped page texts."""
    return pdf.crop_page_margins(_t(spark, root, "pdf_spans"))


CROP_PAGE_MARGINS_SQL = r'''
WITH k AS (SELECT DISTINCT * FROM pdf_spans
           WHERE text IS NOT NULL AND y_bottom IS NOT NULL AND y_top > 65 AND y_bottom < page_height - 65)
SELECT url, page_no, string_agg(text, chr(10) ORDER BY span_no, y_top DESC, text) AS text
FROM k GROUP BY url, page_no
'''


def pdf_document_text(spark: SparkSession, root: str) -> DataFrame:
    """url, n_pages, text: cleaned full text per canonical document URL."""
    return pdf.document_text(_t(spark, root, "pdf_spans"))


PDF_DOCUMENT_TEXT_SQL = r'''
WITH p AS (
  SELECT item_id, url_raw, regexp_replace(regexp_extract(
           regexp_replace(regexp_replace(url_raw, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', ''),
           '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS path
  FROM (SELECT DISTINCT NULL AS item_id, url AS url_raw FROM pdf_spans)),
s AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN string_split(path, '/')
                 ELSE [''] || string_split(path, '/') END AS rel
  FROM p),
g AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN rel
                 ELSE [rel[1]] || list_filter(rel[2:len(rel) - 1], lambda x: x <> '') || [rel[len(rel)]] END AS segs
  FROM s),
r AS (
  SELECT *, list_reduce(segs, lambda acc, x: CASE WHEN x = '..' THEN regexp_replace(acc, '\x01[^\x01]*$', '')
                                                  WHEN x = '.' THEN acc ELSE acc || chr(1) || x END, '') AS acc
  FROM g),
j AS (
  SELECT *, replace(CASE WHEN segs[-1] IN ('.', '..') THEN acc || chr(1) ELSE acc END, chr(1), '/')[2:] AS joined
  FROM r),
canon AS (
  SELECT item_id, url_raw, 'https://www.centralbank.example' || CASE
    WHEN path = '' THEN ''
    WHEN starts_with(path, '/') AND NOT regexp_matches(path, '(^|/)\.\.?(/|$)') THEN path
    WHEN joined = '' THEN '/'
    WHEN NOT starts_with(joined, '/') THEN '/' || joined
    ELSE joined END AS url
  FROM j),
k AS (
  SELECT DISTINCT c.url, s.page_no, s.page_height, s.span_no, s.y_bottom, s.y_top, s.text
  FROM pdf_spans s JOIN canon c ON s.url = c.url_raw
  WHERE s.text IS NOT NULL AND s.y_bottom IS NOT NULL AND s.y_top > 65 AND s.y_bottom < s.page_height - 65),
pg AS (
  SELECT url, page_no, string_agg(text, chr(10) ORDER BY span_no, y_top DESC, text) AS text
  FROM k GROUP BY url, page_no),
d AS (
  SELECT url, count(*)::BIGINT AS n_pages,
         COALESCE(string_agg(translate(text, chr(10) || chr(13) || chr(9), '   '), ' ' ORDER BY page_no)
                  FILTER (WHERE text <> ''), '') AS joined
  FROM pg GROUP BY url)
SELECT url, n_pages,
       replace(regexp_replace(regexp_replace(regexp_replace(joined, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'),
               ' +', ' ', 'g'), ' \.', '.', 'g'), chr(2), '') AS text
FROM d
'''


# -- raw item columns ------------------------------------------------------------------------


def normalize_kinds(spark: SparkSession, root: str) -> DataFrame:
    """item_id, document_kind."""
    return _raw(spark, root).select("item_id", normalize_kind(F.col("kind_raw")).alias("document_kind"))


NORMALIZE_KINDS_SQL = r'''
SELECT item_id, CASE WHEN kind_raw IS NOT NULL THEN
  regexp_replace(regexp_replace(lower(
    regexp_replace(
      regexp_replace(
        regexp_replace(kind_raw, '\([^\n]*\)', '', 'g'),
        'a\.m|p\.m|PDF|HTML|MB|KB', ' ', 'g'),
      '[\p{Nd}|._,\-/:]', ' ', 'g')),
    '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', '_', 'g') END AS document_kind
FROM raw_items
'''


def _parsed(spark, root, raw_col, out_col):
    d = parse_free_date(F.col(raw_col))
    return (
        _raw(spark, root)
        .filter(F.col(raw_col).isNotNull())
        .select("item_id", d.alias(out_col))
        .withColumn("ok", F.col(out_col).isNotNull())
    )


def parse_meeting_dates(spark: SparkSession, root: str) -> DataFrame:
    """item_id, meeting_date, ok."""
    return _parsed(spark, root, "meeting_date_raw", "meeting_date")


PARSE_MEETING_DATES_SQL = r'''
WITH src AS (SELECT item_id, 'meeting_date' AS field, meeting_date_raw AS raw FROM raw_items WHERE meeting_date_raw IS NOT NULL),
whole AS (
  SELECT *, regexp_full_match(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$') AS w_ok,
         trim(regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 1)) AS w_day,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 2) AS w_month,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 3) AS w_year,
         string_split_regex(regexp_replace(regexp_replace(regexp_replace(raw,
           '\([^\n]*\)', '', 'g'), '\p{Nd}\p{Nd}?:\p{Nd}\p{Nd}', '', 'g'), '[^\pL\pN_]', ' ', 'g'), ' +') AS toks
  FROM src),
parts AS (
  SELECT *,
    list_filter(toks, lambda x: x IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December', 'Jan', 'Feb', 'Mar', 'Apr', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'))[-1] AS f_month,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{1,2}'))[-1] AS f_day,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{4}'))[-1] AS f_year
  FROM whole),
picked AS (
  SELECT item_id, field, raw,
    CASE WHEN w_ok THEN w_year::INTEGER
         WHEN f_month IS NOT NULL AND regexp_full_match(f_day, '3[01]|[12][0-9]|0[1-9]|[1-9]')
              AND f_year IS NOT NULL THEN f_year::INTEGER END AS y,
    (instr('janfebmaraprmayjunjulaugsepoctnovdec', left(lower(CASE WHEN w_ok THEN w_month ELSE f_month END), 3)) + 2) // 3 AS m,
    CASE WHEN w_ok THEN w_day ELSE f_day END::INTEGER AS dd
  FROM parts),
parsed AS (
  SELECT item_id, field, raw,
    CASE WHEN y >= 1 THEN try_strptime(printf('%04d-%02d-%02d', y, m, dd), '%Y-%m-%d')::DATE END AS d
  FROM picked)
SELECT item_id, d AS meeting_date, d IS NOT NULL AS ok FROM parsed
'''


def parse_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """item_id, release_date, ok."""
    return _parsed(spark, root, "release_date_raw", "release_date")


PARSE_RELEASE_DATES_SQL = r'''
WITH src AS (SELECT item_id, 'release_date' AS field, release_date_raw AS raw FROM raw_items WHERE release_date_raw IS NOT NULL),
whole AS (
  SELECT *, regexp_full_match(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$') AS w_ok,
         trim(regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 1)) AS w_day,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 2) AS w_month,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 3) AS w_year,
         string_split_regex(regexp_replace(regexp_replace(regexp_replace(raw,
           '\([^\n]*\)', '', 'g'), '\p{Nd}\p{Nd}?:\p{Nd}\p{Nd}', '', 'g'), '[^\pL\pN_]', ' ', 'g'), ' +') AS toks
  FROM src),
parts AS (
  SELECT *,
    list_filter(toks, lambda x: x IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December', 'Jan', 'Feb', 'Mar', 'Apr', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'))[-1] AS f_month,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{1,2}'))[-1] AS f_day,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{4}'))[-1] AS f_year
  FROM whole),
picked AS (
  SELECT item_id, field, raw,
    CASE WHEN w_ok THEN w_year::INTEGER
         WHEN f_month IS NOT NULL AND regexp_full_match(f_day, '3[01]|[12][0-9]|0[1-9]|[1-9]')
              AND f_year IS NOT NULL THEN f_year::INTEGER END AS y,
    (instr('janfebmaraprmayjunjulaugsepoctnovdec', left(lower(CASE WHEN w_ok THEN w_month ELSE f_month END), 3)) + 2) // 3 AS m,
    CASE WHEN w_ok THEN w_day ELSE f_day END::INTEGER AS dd
  FROM parts),
parsed AS (
  SELECT item_id, field, raw,
    CASE WHEN y >= 1 THEN try_strptime(printf('%04d-%02d-%02d', y, m, dd), '%Y-%m-%d')::DATE END AS d
  FROM picked)
SELECT item_id, d AS release_date, d IS NOT NULL AS ok FROM parsed
'''


def date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """item_id, field, raw: raw date texts that cannot be read."""
    raw = _raw(spark, root)
    rows = raw.select(
        "item_id",
        F.explode(
            F.array(
                F.struct(F.lit("meeting_date").alias("field"), F.col("meeting_date_raw").alias("raw")),
                F.struct(F.lit("release_date").alias("field"), F.col("release_date_raw").alias("raw")),
            )
        ).alias("f"),
    ).select("item_id", "f.field", "f.raw")
    return rows.filter(F.col("raw").isNotNull() & parse_free_date(F.col("raw")).isNull())


DATE_REJECTS_SQL = r'''
WITH src AS (SELECT item_id, 'meeting_date' AS field, meeting_date_raw AS raw FROM raw_items WHERE meeting_date_raw IS NOT NULL UNION ALL SELECT item_id, 'release_date', release_date_raw FROM raw_items WHERE release_date_raw IS NOT NULL),
whole AS (
  SELECT *, regexp_full_match(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$') AS w_ok,
         trim(regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 1)) AS w_day,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 2) AS w_month,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 3) AS w_year,
         string_split_regex(regexp_replace(regexp_replace(regexp_replace(raw,
           '\([^\n]*\)', '', 'g'), '\p{Nd}\p{Nd}?:\p{Nd}\p{Nd}', '', 'g'), '[^\pL\pN_]', ' ', 'g'), ' +') AS toks
  FROM src),
parts AS (
  SELECT *,
    list_filter(toks, lambda x: x IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December', 'Jan', 'Feb', 'Mar', 'Apr', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'))[-1] AS f_month,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{1,2}'))[-1] AS f_day,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{4}'))[-1] AS f_year
  FROM whole),
picked AS (
  SELECT item_id, field, raw,
    CASE WHEN w_ok THEN w_year::INTEGER
         WHEN f_month IS NOT NULL AND regexp_full_match(f_day, '3[01]|[12][0-9]|0[1-9]|[1-9]')
              AND f_year IS NOT NULL THEN f_year::INTEGER END AS y,
    (instr('janfebmaraprmayjunjulaugsepoctnovdec', left(lower(CASE WHEN w_ok THEN w_month ELSE f_month END), 3)) + 2) // 3 AS m,
    CASE WHEN w_ok THEN w_day ELSE f_day END::INTEGER AS dd
  FROM parts),
parsed AS (
  SELECT item_id, field, raw,
    CASE WHEN y >= 1 THEN try_strptime(printf('%04d-%02d-%02d', y, m, dd), '%Y-%m-%d')::DATE END AS d
  FROM picked)
SELECT item_id, field, raw FROM parsed WHERE d IS NULL
'''


def canonical_urls(spark: SparkSession, root: str) -> DataFrame:
    """item_id, url."""
    return _raw(spark, root).filter(F.col("url_raw").isNotNull()).select(
        "item_id", canonical_url(F.col("url_raw")).alias("url")
    )


CANONICAL_URLS_SQL = r'''
WITH p AS (
  SELECT item_id, url_raw, regexp_replace(regexp_extract(
           regexp_replace(regexp_replace(url_raw, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', ''),
           '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS path
  FROM raw_items WHERE url_raw IS NOT NULL),
s AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN string_split(path, '/')
                 ELSE [''] || string_split(path, '/') END AS rel
  FROM p),
g AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN rel
                 ELSE [rel[1]] || list_filter(rel[2:len(rel) - 1], lambda x: x <> '') || [rel[len(rel)]] END AS segs
  FROM s),
r AS (
  SELECT *, list_reduce(segs, lambda acc, x: CASE WHEN x = '..' THEN regexp_replace(acc, '\x01[^\x01]*$', '')
                                                  WHEN x = '.' THEN acc ELSE acc || chr(1) || x END, '') AS acc
  FROM g),
j AS (
  SELECT *, replace(CASE WHEN segs[-1] IN ('.', '..') THEN acc || chr(1) ELSE acc END, chr(1), '/')[2:] AS joined
  FROM r),
canon AS (
  SELECT item_id, url_raw, 'https://www.centralbank.example' || CASE
    WHEN path = '' THEN ''
    WHEN starts_with(path, '/') AND NOT regexp_matches(path, '(^|/)\.\.?(/|$)') THEN path
    WHEN joined = '' THEN '/'
    WHEN NOT starts_with(joined, '/') THEN '/' || joined
    ELSE joined END AS url
  FROM j)
SELECT item_id, url FROM canon
'''


def clean_text_query(spark: SparkSession, root: str) -> DataFrame:
    """item_id, text."""
    return _raw(spark, root).filter(F.col("text_parts").isNotNull()).select(
        "item_id", clean_text(F.col("text_parts")).alias("text")
    )


CLEAN_TEXT_SQL = r'''
SELECT item_id, replace(regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(list_filter(text_parts, lambda x: x IS NOT NULL AND x <> ''), lambda x: translate(x, chr(10) || chr(13) || chr(9), '   ')), ' '), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), ' +', ' ', 'g'), ' \.', '.', 'g'), chr(2), '') AS text FROM raw_items WHERE text_parts IS NOT NULL
'''


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    """item_id, url_raw, host: links that stay on the site (or are relative)."""
    raw = _raw(spark, root).filter(F.col("url_raw").isNotNull()).select("item_id", "url_raw")
    return L.filter_domains(raw, "url_raw")


FILTER_DOMAINS_SQL = r'''
WITH p AS (
  SELECT item_id, url_raw,
         regexp_replace(regexp_replace(url_raw, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', '') AS u
  FROM raw_items WHERE url_raw IS NOT NULL),
h AS (
  SELECT item_id, url_raw,
    CASE WHEN regexp_matches(u, '(?s)^(?i:https?)://') THEN lower(regexp_replace(regexp_replace(
      regexp_extract(u, '(?s)^(?i:https?)://([^/?#]*)', 1), '^[^@]*@', ''), ':[0-9]*$', '')) END AS host
  FROM p)
SELECT item_id, url_raw, host FROM h
WHERE host IS NULL OR host = 'centralbank.example' OR ends_with(host, '.centralbank.example')
'''


def normalize_items(spark: SparkSession, root: str) -> DataFrame:
    """item_id, source, document_kind, meeting_date, release_date, url, text,
    meeting_ok, release_ok: every raw item as a typed corpus row."""
    return C.normalize_items(_raw(spark, root)).select(
        "item_id", "source", "document_kind", "meeting_date", "release_date", "url", "text",
        "meeting_ok", "release_ok",
    )


NORMALIZE_ITEMS_SQL = r'''
WITH src AS (SELECT item_id, 'meeting_date' AS field, meeting_date_raw AS raw FROM raw_items WHERE meeting_date_raw IS NOT NULL UNION ALL SELECT item_id, 'release_date', release_date_raw FROM raw_items WHERE release_date_raw IS NOT NULL),
whole AS (
  SELECT *, regexp_full_match(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$') AS w_ok,
         trim(regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 1)) AS w_day,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 2) AS w_month,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 3) AS w_year,
         string_split_regex(regexp_replace(regexp_replace(regexp_replace(raw,
           '\([^\n]*\)', '', 'g'), '\p{Nd}\p{Nd}?:\p{Nd}\p{Nd}', '', 'g'), '[^\pL\pN_]', ' ', 'g'), ' +') AS toks
  FROM src),
parts AS (
  SELECT *,
    list_filter(toks, lambda x: x IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December', 'Jan', 'Feb', 'Mar', 'Apr', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'))[-1] AS f_month,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{1,2}'))[-1] AS f_day,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{4}'))[-1] AS f_year
  FROM whole),
picked AS (
  SELECT item_id, field, raw,
    CASE WHEN w_ok THEN w_year::INTEGER
         WHEN f_month IS NOT NULL AND regexp_full_match(f_day, '3[01]|[12][0-9]|0[1-9]|[1-9]')
              AND f_year IS NOT NULL THEN f_year::INTEGER END AS y,
    (instr('janfebmaraprmayjunjulaugsepoctnovdec', left(lower(CASE WHEN w_ok THEN w_month ELSE f_month END), 3)) + 2) // 3 AS m,
    CASE WHEN w_ok THEN w_day ELSE f_day END::INTEGER AS dd
  FROM parts),
parsed AS (
  SELECT item_id, field, raw,
    CASE WHEN y >= 1 THEN try_strptime(printf('%04d-%02d-%02d', y, m, dd), '%Y-%m-%d')::DATE END AS d
  FROM picked),
p AS (
  SELECT item_id, url_raw, regexp_replace(regexp_extract(
           regexp_replace(regexp_replace(url_raw, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', ''),
           '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS path
  FROM raw_items WHERE url_raw IS NOT NULL),
s AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN string_split(path, '/')
                 ELSE [''] || string_split(path, '/') END AS rel
  FROM p),
g AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN rel
                 ELSE [rel[1]] || list_filter(rel[2:len(rel) - 1], lambda x: x <> '') || [rel[len(rel)]] END AS segs
  FROM s),
r AS (
  SELECT *, list_reduce(segs, lambda acc, x: CASE WHEN x = '..' THEN regexp_replace(acc, '\x01[^\x01]*$', '')
                                                  WHEN x = '.' THEN acc ELSE acc || chr(1) || x END, '') AS acc
  FROM g),
j AS (
  SELECT *, replace(CASE WHEN segs[-1] IN ('.', '..') THEN acc || chr(1) ELSE acc END, chr(1), '/')[2:] AS joined
  FROM r),
canon AS (
  SELECT item_id, url_raw, 'https://www.centralbank.example' || CASE
    WHEN path = '' THEN ''
    WHEN starts_with(path, '/') AND NOT regexp_matches(path, '(^|/)\.\.?(/|$)') THEN path
    WHEN joined = '' THEN '/'
    WHEN NOT starts_with(joined, '/') THEN '/' || joined
    ELSE joined END AS url
  FROM j),
piv AS (
  SELECT item_id, max(d) FILTER (WHERE field = 'meeting_date') AS md, max(d) FILTER (WHERE field = 'release_date') AS rd
  FROM parsed GROUP BY item_id)
SELECT r.item_id, r.source, CASE WHEN kind_raw IS NOT NULL THEN
  regexp_replace(regexp_replace(lower(
    regexp_replace(
      regexp_replace(
        regexp_replace(kind_raw, '\([^\n]*\)', '', 'g'),
        'a\.m|p\.m|PDF|HTML|MB|KB', ' ', 'g'),
      '[\p{Nd}|._,\-/:]', ' ', 'g')),
    '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', '_', 'g') END AS document_kind, p.md AS meeting_date, p.rd AS release_date, c.url,
       CASE WHEN r.text_parts IS NOT NULL THEN replace(regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(list_filter(r.text_parts, lambda x: x IS NOT NULL AND x <> ''), lambda x: translate(x, chr(10) || chr(13) || chr(9), '   ')), ' '), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), ' +', ' ', 'g'), ' \.', '.', 'g'), chr(2), '') END AS text,
       CASE WHEN r.meeting_date_raw IS NOT NULL THEN p.md IS NOT NULL END AS meeting_ok,
       CASE WHEN r.release_date_raw IS NOT NULL THEN p.rd IS NOT NULL END AS release_ok
FROM raw_items r LEFT JOIN piv p ON r.item_id = p.item_id LEFT JOIN canon c ON r.item_id = c.item_id
'''


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """item_id, kept, reason: every raw item with its outcome. The rejected
    items, with their reason and raw fields, are written to a reject table
    in a new folder of the shared scratch location."""
    items = C.drop_incomplete(_raw(spark, root).withColumn("text", clean_text(F.col("text_parts"))))
    outcomes = materialize(items.select("item_id", "kept", "reason", "run_id", "source", "kind_raw", "url_raw"))
    outcomes.filter(~F.col("kept")).drop("kept").write.parquet(fresh_dir(spark, "rejects"))
    return outcomes.select("item_id", "kept", "reason")


DROP_INCOMPLETE_SQL = r'''
WITH c AS (SELECT item_id, kind_raw, url_raw, text_parts,
                  CASE WHEN text_parts IS NOT NULL THEN replace(regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(list_filter(text_parts, lambda x: x IS NOT NULL AND x <> ''), lambda x: translate(x, chr(10) || chr(13) || chr(9), '   ')), ' '), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), ' +', ' ', 'g'), ' \.', '.', 'g'), chr(2), '') END AS text FROM raw_items)
SELECT item_id, reason IS NULL AS kept, reason FROM (
  SELECT item_id, CASE
    WHEN kind_raw IS NULL THEN 'missing document_kind'
    WHEN text_parts IS NULL THEN 'missing text'
    WHEN url_raw IS NULL THEN 'missing url'
    WHEN regexp_matches(text, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*$') THEN 'blank text' END AS reason FROM c)
'''


def skip_known_urls(spark: SparkSession, root: str) -> DataFrame:
    """item_id, url: items whose canonical URL was not stored before."""
    batch = canonical_urls(spark, root)
    return C.skip_known_urls(batch, _t(spark, root, "stored_docs")).select("item_id", "url")


SKIP_KNOWN_URLS_SQL = r'''
WITH p AS (
  SELECT item_id, url_raw, regexp_replace(regexp_extract(
           regexp_replace(regexp_replace(url_raw, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', ''),
           '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS path
  FROM raw_items WHERE url_raw IS NOT NULL),
s AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN string_split(path, '/')
                 ELSE [''] || string_split(path, '/') END AS rel
  FROM p),
g AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN rel
                 ELSE [rel[1]] || list_filter(rel[2:len(rel) - 1], lambda x: x <> '') || [rel[len(rel)]] END AS segs
  FROM s),
r AS (
  SELECT *, list_reduce(segs, lambda acc, x: CASE WHEN x = '..' THEN regexp_replace(acc, '\x01[^\x01]*$', '')
                                                  WHEN x = '.' THEN acc ELSE acc || chr(1) || x END, '') AS acc
  FROM g),
j AS (
  SELECT *, replace(CASE WHEN segs[-1] IN ('.', '..') THEN acc || chr(1) ELSE acc END, chr(1), '/')[2:] AS joined
  FROM r),
canon AS (
  SELECT item_id, url_raw, 'https://www.centralbank.example' || CASE
    WHEN path = '' THEN ''
    WHEN starts_with(path, '/') AND NOT regexp_matches(path, '(^|/)\.\.?(/|$)') THEN path
    WHEN joined = '' THEN '/'
    WHEN NOT starts_with(joined, '/') THEN '/' || joined
    ELSE joined END AS url
  FROM j)
SELECT item_id, url FROM canon WHERE url NOT IN (SELECT url FROM stored_docs)
'''


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """url, item_id, n_copies: the last arrival per canonical URL."""
    return C.keep_last_by_url(canonical_urls(spark, root)).select("url", "item_id", "n_copies")


DEDUP_KEEP_LAST_SQL = r'''
WITH p AS (
  SELECT item_id, url_raw, regexp_replace(regexp_extract(
           regexp_replace(regexp_replace(url_raw, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', ''),
           '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS path
  FROM raw_items WHERE url_raw IS NOT NULL),
s AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN string_split(path, '/')
                 ELSE [''] || string_split(path, '/') END AS rel
  FROM p),
g AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN rel
                 ELSE [rel[1]] || list_filter(rel[2:len(rel) - 1], lambda x: x <> '') || [rel[len(rel)]] END AS segs
  FROM s),
r AS (
  SELECT *, list_reduce(segs, lambda acc, x: CASE WHEN x = '..' THEN regexp_replace(acc, '\x01[^\x01]*$', '')
                                                  WHEN x = '.' THEN acc ELSE acc || chr(1) || x END, '') AS acc
  FROM g),
j AS (
  SELECT *, replace(CASE WHEN segs[-1] IN ('.', '..') THEN acc || chr(1) ELSE acc END, chr(1), '/')[2:] AS joined
  FROM r),
canon AS (
  SELECT item_id, url_raw, 'https://www.centralbank.example' || CASE
    WHEN path = '' THEN ''
    WHEN starts_with(path, '/') AND NOT regexp_matches(path, '(^|/)\.\.?(/|$)') THEN path
    WHEN joined = '' THEN '/'
    WHEN NOT starts_with(joined, '/') THEN '/' || joined
    ELSE joined END AS url
  FROM j)
SELECT url, max(item_id) AS item_id, count(*)::BIGINT AS n_copies FROM canon GROUP BY url
'''


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """item_id, url, kept_item_id, kind_raw, meeting_date_raw, release_date_raw."""
    raw = _raw(spark, root).filter(F.col("url_raw").isNotNull()).select(
        "item_id", canonical_url(F.col("url_raw")).alias("url"), "kind_raw", "meeting_date_raw", "release_date_raw"
    )
    return C.duplicate_audit(raw).select(
        "item_id", "url", "kept_item_id", "kind_raw", "meeting_date_raw", "release_date_raw"
    )


DUPLICATE_AUDIT_SQL = r'''
WITH p AS (
  SELECT item_id, url_raw, regexp_replace(regexp_extract(
           regexp_replace(regexp_replace(url_raw, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', ''),
           '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS path
  FROM raw_items WHERE url_raw IS NOT NULL),
s AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN string_split(path, '/')
                 ELSE [''] || string_split(path, '/') END AS rel
  FROM p),
g AS (
  SELECT *, CASE WHEN starts_with(path, '/') THEN rel
                 ELSE [rel[1]] || list_filter(rel[2:len(rel) - 1], lambda x: x <> '') || [rel[len(rel)]] END AS segs
  FROM s),
r AS (
  SELECT *, list_reduce(segs, lambda acc, x: CASE WHEN x = '..' THEN regexp_replace(acc, '\x01[^\x01]*$', '')
                                                  WHEN x = '.' THEN acc ELSE acc || chr(1) || x END, '') AS acc
  FROM g),
j AS (
  SELECT *, replace(CASE WHEN segs[-1] IN ('.', '..') THEN acc || chr(1) ELSE acc END, chr(1), '/')[2:] AS joined
  FROM r),
canon AS (
  SELECT item_id, url_raw, 'https://www.centralbank.example' || CASE
    WHEN path = '' THEN ''
    WHEN starts_with(path, '/') AND NOT regexp_matches(path, '(^|/)\.\.?(/|$)') THEN path
    WHEN joined = '' THEN '/'
    WHEN NOT starts_with(joined, '/') THEN '/' || joined
    ELSE joined END AS url
  FROM j),
kept AS (SELECT url, max(item_id) AS kept_item_id FROM canon GROUP BY url)
SELECT c.item_id, c.url, k.kept_item_id, r.kind_raw, r.meeting_date_raw, r.release_date_raw
FROM canon c JOIN kept k ON c.url = k.url JOIN raw_items r ON r.item_id = c.item_id
WHERE c.item_id <> k.kept_item_id
'''


def rank_sources(spark: SparkSession, root: str) -> DataFrame:
    """item_id, source, source_rank."""
    return _raw(spark, root).select("item_id", "source", C.source_rank(F.col("source")).alias("source_rank"))


RANK_SOURCES_SQL = r'''
SELECT item_id, source,
  CASE source WHEN 'beige_book_archive' THEN 1 WHEN 'beige_book_current' THEN 2
              WHEN 'fomc_calendar' THEN 3 WHEN 'historical_materials' THEN 4 END::INTEGER AS source_rank
FROM raw_items
'''


def beige_items_meeting_dates(spark: SparkSession, root: str) -> DataFrame:
    """item_id, release_date, meeting_date, reason for release-table items."""
    raw = _raw(spark, root).filter(F.col("source") == "beige_book_archive")
    rel = raw.select("item_id", "release_date_raw", parse_free_date(F.col("release_date_raw")).alias("release_date"))
    lookup = CAL.MeetingLookup(_t(spark, root, "meeting_calendar"))
    out = lookup.attach(rel, "release_date", "meeting_date")
    reason = F.when(
        F.col("release_date_raw").isNotNull() & F.col("release_date").isNull(), F.lit("unparseable release date")
    )
    return out.select("item_id", "release_date", "meeting_date", reason.alias("reason"))


BEIGE_ITEMS_MEETING_DATES_SQL = r'''
WITH src AS (SELECT item_id, 'release_date' AS field, release_date_raw AS raw FROM raw_items WHERE source = 'beige_book_archive'),
whole AS (
  SELECT *, regexp_full_match(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$') AS w_ok,
         trim(regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 1)) AS w_day,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 2) AS w_month,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 3) AS w_year,
         string_split_regex(regexp_replace(regexp_replace(regexp_replace(raw,
           '\([^\n]*\)', '', 'g'), '\p{Nd}\p{Nd}?:\p{Nd}\p{Nd}', '', 'g'), '[^\pL\pN_]', ' ', 'g'), ' +') AS toks
  FROM src),
parts AS (
  SELECT *,
    list_filter(toks, lambda x: x IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December', 'Jan', 'Feb', 'Mar', 'Apr', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'))[-1] AS f_month,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{1,2}'))[-1] AS f_day,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{4}'))[-1] AS f_year
  FROM whole),
picked AS (
  SELECT item_id, field, raw,
    CASE WHEN w_ok THEN w_year::INTEGER
         WHEN f_month IS NOT NULL AND regexp_full_match(f_day, '3[01]|[12][0-9]|0[1-9]|[1-9]')
              AND f_year IS NOT NULL THEN f_year::INTEGER END AS y,
    (instr('janfebmaraprmayjunjulaugsepoctnovdec', left(lower(CASE WHEN w_ok THEN w_month ELSE f_month END), 3)) + 2) // 3 AS m,
    CASE WHEN w_ok THEN w_day ELSE f_day END::INTEGER AS dd
  FROM parts),
parsed AS (
  SELECT item_id, field, raw,
    CASE WHEN y >= 1 THEN try_strptime(printf('%04d-%02d-%02d', y, m, dd), '%Y-%m-%d')::DATE END AS d
  FROM picked)
SELECT item_id, d AS release_date, (SELECT min(c.meeting_date) FROM meeting_calendar c WHERE c.meeting_date > d) AS meeting_date,
       CASE WHEN raw IS NOT NULL AND d IS NULL THEN 'unparseable release date' END AS reason
FROM parsed
'''


def items_release_schedule(spark: SparkSession, root: str) -> DataFrame:
    """item_id, source, document_kind, meeting_date, stated, release_date,
    release_inferred, meeting_assigned: normalized items with dates filled."""
    lookup = CAL.MeetingLookup(_t(spark, root, "meeting_calendar"))
    return R.fill_dates(C.normalize_items(_raw(spark, root)), lookup).select(
        "item_id", "source", "document_kind", "meeting_date", "stated", "release_date",
        "release_inferred", "meeting_assigned",
    )


ITEMS_RELEASE_SCHEDULE_SQL = r'''
WITH src AS (SELECT item_id, 'meeting_date' AS field, meeting_date_raw AS raw FROM raw_items WHERE meeting_date_raw IS NOT NULL UNION ALL SELECT item_id, 'release_date', release_date_raw FROM raw_items WHERE release_date_raw IS NOT NULL),
whole AS (
  SELECT *, regexp_full_match(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$') AS w_ok,
         trim(regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 1)) AS w_day,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 2) AS w_month,
         regexp_extract(raw, '^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+((?i:January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec))[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+([0-9]{4})$', 3) AS w_year,
         string_split_regex(regexp_replace(regexp_replace(regexp_replace(raw,
           '\([^\n]*\)', '', 'g'), '\p{Nd}\p{Nd}?:\p{Nd}\p{Nd}', '', 'g'), '[^\pL\pN_]', ' ', 'g'), ' +') AS toks
  FROM src),
parts AS (
  SELECT *,
    list_filter(toks, lambda x: x IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December', 'Jan', 'Feb', 'Mar', 'Apr', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'))[-1] AS f_month,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{1,2}'))[-1] AS f_day,
    list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}{4}'))[-1] AS f_year
  FROM whole),
picked AS (
  SELECT item_id, field, raw,
    CASE WHEN w_ok THEN w_year::INTEGER
         WHEN f_month IS NOT NULL AND regexp_full_match(f_day, '3[01]|[12][0-9]|0[1-9]|[1-9]')
              AND f_year IS NOT NULL THEN f_year::INTEGER END AS y,
    (instr('janfebmaraprmayjunjulaugsepoctnovdec', left(lower(CASE WHEN w_ok THEN w_month ELSE f_month END), 3)) + 2) // 3 AS m,
    CASE WHEN w_ok THEN w_day ELSE f_day END::INTEGER AS dd
  FROM parts),
parsed AS (
  SELECT item_id, field, raw,
    CASE WHEN y >= 1 THEN try_strptime(printf('%04d-%02d-%02d', y, m, dd), '%Y-%m-%d')::DATE END AS d
  FROM picked),
piv AS (
  SELECT item_id, max(d) FILTER (WHERE field = 'meeting_date') AS md, max(d) FILTER (WHERE field = 'release_date') AS rd
  FROM parsed GROUP BY item_id),
items AS (
  SELECT r.item_id, r.source, CASE WHEN kind_raw IS NOT NULL THEN
  regexp_replace(regexp_replace(lower(
    regexp_replace(
      regexp_replace(
        regexp_replace(kind_raw, '\([^\n]*\)', '', 'g'),
        'a\.m|p\.m|PDF|HTML|MB|KB', ' ', 'g'),
      '[\p{Nd}|._,\-/:]', ' ', 'g')),
    '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', '_', 'g') END AS document_kind, p.md AS meeting_date, p.rd AS stated,
         r.source IN ('beige_book_archive', 'beige_book_current') AS is_table
  FROM raw_items r LEFT JOIN piv p ON r.item_id = p.item_id),
n AS (
  SELECT *, CASE WHEN is_table THEN (SELECT min(c.meeting_date) FROM meeting_calendar c WHERE c.meeting_date > items.stated) END AS nxt FROM items),
m AS (
  SELECT item_id, source, document_kind, stated,
         CASE WHEN is_table THEN COALESCE(nxt, meeting_date) ELSE meeting_date END AS meeting_date,
         is_table AND nxt IS NOT NULL AS meeting_assigned,
         CASE WHEN is_table THEN NULL ELSE document_kind END AS k
  FROM n),
m2 AS (SELECT m.*, (SELECT min(c.meeting_date) FROM meeting_calendar c WHERE c.meeting_date > m.meeting_date) AS nxt2 FROM m),
f AS (
  SELECT *, CASE
    WHEN stated IS NOT NULL THEN stated
    WHEN meeting_date IS NULL OR k IS NULL THEN NULL
    WHEN k = 'minutes' THEN CASE
      WHEN meeting_date >= DATE '2004-12-01' THEN meeting_date + 21
      WHEN meeting_date >= DATE '1993-02-01' THEN COALESCE(nxt2, meeting_date + 42) + 3 END
    WHEN k IN ('record_of_policy_actions', 'minutes_of_actions') THEN CASE
      WHEN year(meeting_date) >= 1976 THEN meeting_date + 30
      WHEN year(meeting_date) = 1975 THEN meeting_date + 45
      WHEN year(meeting_date) >= 1967 THEN meeting_date + 90
      ELSE make_date(year(meeting_date), 4, 1) END
    WHEN k IN ('historical_minutes', 'intermeeting_executive_committee_minutes')
      THEN greatest(DATE '1964-01-01', meeting_date + 1826)
    WHEN k = 'transcript' THEN greatest(DATE '1993-11-01', meeting_date + 1826)
    WHEN k IN ('press_conference', 'statement', 'implementation_note') THEN meeting_date
    WHEN k IN ('memoranda_of_discussion', 'agenda', 'greenbook', 'greenbook_part_one',
               'greenbook_part_two', 'greenbook_supplement', 'tealbook_a', 'tealbook_b')
      THEN meeting_date + 1826
  END AS release_date FROM m2)
SELECT item_id, source, document_kind, meeting_date, stated, release_date,
       (stated IS NULL AND release_date IS NOT NULL) AS release_inferred, meeting_assigned
FROM f
'''


# -- stored corpus ----------------------------------------------------------------------------


def _stored(spark, root):
    return _t(spark, root, "stored_docs")


def dedup_stored_corpus(spark: SparkSession, root: str) -> DataFrame:
    """url, document_kind, meeting_date, release_date, text, stored_at."""
    return C.dedup_stored(_stored(spark, root)).select(
        "url", "document_kind", "meeting_date", "release_date", "text", "stored_at"
    )


DEDUP_STORED_CORPUS_SQL = r'''
SELECT url, document_kind, meeting_date, release_date, text, stored_at FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url ORDER BY stored_at DESC, document_kind DESC NULLS LAST,
      meeting_date DESC NULLS LAST, release_date DESC NULLS LAST, text DESC NULLS LAST) AS rn
    FROM stored_docs) WHERE rn = 1)
'''


def stored_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """url, document_kind, meeting_date, release_date, stored_at, n_removed:
    the stored rows that reducing the corpus to one row per URL removes."""
    return C.stored_duplicate_audit(_stored(spark, root))


STORED_DUPLICATE_AUDIT_SQL = r'''
WITH c AS (
  SELECT url, document_kind, meeting_date, release_date, text, stored_at, count(*) AS n
  FROM stored_docs GROUP BY url, document_kind, meeting_date, release_date, text, stored_at),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url ORDER BY stored_at DESC, document_kind DESC NULLS LAST,
      meeting_date DESC NULLS LAST, release_date DESC NULLS LAST, text DESC NULLS LAST) AS rn
    FROM stored_docs) WHERE rn = 1),
a AS (
  SELECT c.*, c.n - CASE WHEN k.url IS NOT NULL THEN 1 ELSE 0 END AS n_removed
  FROM c LEFT JOIN k ON c.url = k.url AND c.stored_at = k.stored_at
    AND c.document_kind IS NOT DISTINCT FROM k.document_kind
    AND c.meeting_date IS NOT DISTINCT FROM k.meeting_date
    AND c.release_date IS NOT DISTINCT FROM k.release_date
    AND c.text IS NOT DISTINCT FROM k.text)
SELECT url, document_kind, meeting_date, release_date, stored_at, n_removed::BIGINT AS n_removed
FROM a WHERE n_removed > 0
'''


def assign_families(spark: SparkSession, root: str) -> DataFrame:
    """url, document_kind, meeting_date, family for every stored row."""
    rows = _stored(spark, root).select("url", "document_kind", "meeting_date")
    return C.assign_families(rows, _t(spark, root, "kind_family")).select(
        "url", "document_kind", "meeting_date", "family"
    )


ASSIGN_FAMILIES_SQL = r'''
SELECT s.url, s.document_kind, s.meeting_date, COALESCE((SELECT k.family FROM kind_family k WHERE k.document_kind = s.document_kind), 'miscellaneous') AS family FROM stored_docs s
'''


def unmapped_kinds(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, n_docs: stored kinds without a family."""
    return C.unmapped_kinds(_stored(spark, root), _t(spark, root, "kind_family"))


UNMAPPED_KINDS_SQL = r'''
SELECT document_kind, count(*)::BIGINT AS n_docs FROM stored_docs
WHERE document_kind NOT IN (SELECT document_kind FROM kind_family) GROUP BY document_kind
'''


def sort_by_meeting_date(spark: SparkSession, root: str) -> DataFrame:
    """url, meeting_date, pos: the corpus in export order (undated first)."""
    rows = _stored(spark, root).select("url", "meeting_date", "stored_at", "text")
    order = [F.col("meeting_date").asc_nulls_first(), F.col("url"), F.col("stored_at"), F.col("text")]
    return dense_position(rows, order).select("url", "meeting_date", "pos")


SORT_BY_MEETING_DATE_SQL = r'''
SELECT url, meeting_date,
       row_number() OVER (ORDER BY meeting_date ASC NULLS FIRST, url, stored_at, text)::BIGINT AS pos
FROM stored_docs
'''


def infer_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """url, document_kind, meeting_date, stated, release_date, inferred."""
    rows = _stored(spark, root).select(
        "url", "document_kind", "meeting_date", F.col("release_date").alias("stated")
    ).distinct()
    lookup = CAL.MeetingLookup(_t(spark, root, "meeting_calendar"))
    return CAL.infer_release_dates(rows, lookup).select(
        "url", "document_kind", "meeting_date", "stated", "release_date", "inferred"
    )


INFER_RELEASE_DATES_SQL = r'''
WITH r AS (SELECT DISTINCT url, document_kind, meeting_date, release_date AS stated FROM stored_docs),
n AS (SELECT r.*, (SELECT min(c.meeting_date) FROM meeting_calendar c WHERE c.meeting_date > r.meeting_date) AS nxt FROM r),
f AS (
  SELECT *, CASE
    WHEN stated IS NOT NULL THEN stated
    WHEN meeting_date IS NULL THEN NULL
    WHEN document_kind = 'minutes' THEN CASE
      WHEN meeting_date >= DATE '2004-12-01' THEN meeting_date + 21
      WHEN meeting_date >= DATE '1993-02-01' THEN COALESCE(nxt, meeting_date + 42) + 3 END
    WHEN document_kind IN ('record_of_policy_actions', 'minutes_of_actions') THEN CASE
      WHEN year(meeting_date) >= 1976 THEN meeting_date + 30
      WHEN year(meeting_date) = 1975 THEN meeting_date + 45
      WHEN year(meeting_date) >= 1967 THEN meeting_date + 90
      ELSE make_date(year(meeting_date), 4, 1) END
    WHEN document_kind IN ('historical_minutes', 'intermeeting_executive_committee_minutes')
      THEN greatest(DATE '1964-01-01', meeting_date + 1826)
    WHEN document_kind = 'transcript' THEN greatest(DATE '1993-11-01', meeting_date + 1826)
    WHEN document_kind IN ('press_conference', 'statement', 'implementation_note') THEN meeting_date
    WHEN document_kind IN ('memoranda_of_discussion', 'agenda', 'greenbook', 'greenbook_part_one',
                           'greenbook_part_two', 'greenbook_supplement', 'tealbook_a', 'tealbook_b')
      THEN meeting_date + 1826
  END AS release_date FROM n)
SELECT url, document_kind, meeting_date, stated, release_date,
       (stated IS NULL AND release_date IS NOT NULL) AS inferred FROM f
'''


def assign_meeting_dates(spark: SparkSession, root: str) -> DataFrame:
    """url, release_date, next_meeting for stored release-table documents."""
    rows = (
        _stored(spark, root)
        .filter((F.col("document_kind") == "beige_book") & F.col("release_date").isNotNull())
        .select("url", "release_date")
        .distinct()
    )
    lookup = CAL.MeetingLookup(_t(spark, root, "meeting_calendar"))
    return lookup.attach(rows, "release_date", "next_meeting")


ASSIGN_MEETING_DATES_SQL = r'''
WITH r AS (SELECT DISTINCT url, release_date FROM stored_docs
           WHERE document_kind = 'beige_book' AND release_date IS NOT NULL)
SELECT url, release_date, (SELECT min(c.meeting_date) FROM meeting_calendar c WHERE c.meeting_date > r.release_date) AS next_meeting FROM r
'''


def subsequent_meetings(spark: SparkSession, root: str) -> DataFrame:
    """meeting_date, next_meeting, defaulted."""
    dates = _stored(spark, root).select("meeting_date").dropna().distinct()
    lookup = CAL.MeetingLookup(_t(spark, root, "meeting_calendar"))
    return CAL.subsequent_meetings(dates, lookup).select("meeting_date", "next_meeting", "defaulted")


SUBSEQUENT_MEETINGS_SQL = r'''
WITH d AS (SELECT DISTINCT meeting_date FROM stored_docs WHERE meeting_date IS NOT NULL),
n AS (SELECT meeting_date, (SELECT min(c.meeting_date) FROM meeting_calendar c WHERE c.meeting_date > d.meeting_date) AS nxt FROM d)
SELECT meeting_date, COALESCE(nxt, meeting_date + 42) AS next_meeting, nxt IS NULL AS defaulted FROM n
'''


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """meeting_date, n_rows."""
    return CAL.calendar_gaps(_stored(spark, root), _t(spark, root, "meeting_calendar"))


CALENDAR_GAPS_SQL = r'''
SELECT meeting_date, count(*)::BIGINT AS n_rows FROM stored_docs
WHERE release_date IS NULL AND meeting_date IS NOT NULL
  AND meeting_date NOT IN (SELECT meeting_date FROM meeting_calendar)
GROUP BY meeting_date
'''


def refresh_meeting_calendar(spark: SparkSession, root: str) -> DataFrame:
    """meeting_date, pos: the calendar derived from the corpus, after writing
    it as a new committed calendar file and reading it back."""
    dates = CAL.derive_calendar(_stored(spark, root))
    target = fresh_dir(spark, "calendar")
    io.write_calendar(dates, target)
    back = io.read_calendar_version(spark, target)
    return dense_position(back, [F.col("meeting_date").asc()]).select("meeting_date", "pos")


REFRESH_MEETING_CALENDAR_SQL = r'''
SELECT meeting_date, row_number() OVER (ORDER BY meeting_date)::BIGINT AS pos
FROM (SELECT DISTINCT meeting_date FROM stored_docs WHERE meeting_date IS NOT NULL)
'''


def kind_stats(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, n_docs, earliest, latest."""
    return S.kind_stats(_stored(spark, root))


KIND_STATS_SQL = r'''
SELECT document_kind, count(DISTINCT url)::BIGINT AS n_docs,
       min(meeting_date) AS earliest, max(meeting_date) AS latest
FROM stored_docs GROUP BY document_kind
'''


def family_kind_stats(spark: SparkSession, root: str) -> DataFrame:
    """family, document_kind, n_docs, earliest, latest."""
    return S.family_kind_stats(S.kind_stats(_stored(spark, root)), _t(spark, root, "kind_family"))


FAMILY_KIND_STATS_SQL = r'''
SELECT family, document_kind, count(DISTINCT url)::BIGINT AS n_docs,
       min(meeting_date) AS earliest, max(meeting_date) AS latest
FROM (SELECT s.*, COALESCE((SELECT k.family FROM kind_family k WHERE k.document_kind = s.document_kind), 'miscellaneous') AS family FROM stored_docs s)
GROUP BY family, document_kind
'''


def meeting_coverage(spark: SparkSession, root: str) -> DataFrame:
    """meeting_date, n_docs, n_kinds, families: per calendar meeting, the
    distinct stored documents and kinds for it and their sorted families."""
    return S.meeting_coverage(_stored(spark, root), _t(spark, root, "meeting_calendar"), _t(spark, root, "kind_family"))


MEETING_COVERAGE_SQL = r'''
WITH f AS (
  SELECT DISTINCT s.meeting_date, s.document_kind, s.url,
         COALESCE((SELECT k.family FROM kind_family k WHERE k.document_kind = s.document_kind), 'miscellaneous') AS family
  FROM stored_docs s WHERE s.meeting_date IS NOT NULL),
per AS (
  SELECT meeting_date, count(DISTINCT url)::BIGINT AS n_docs, count(DISTINCT document_kind)::BIGINT AS n_kinds,
         list_sort(list_distinct(list(family))) AS families
  FROM f GROUP BY meeting_date)
SELECT c.meeting_date, COALESCE(per.n_docs, 0)::BIGINT AS n_docs, COALESCE(per.n_kinds, 0)::BIGINT AS n_kinds,
       COALESCE(per.families, []::VARCHAR[]) AS families
FROM (SELECT DISTINCT meeting_date FROM meeting_calendar WHERE meeting_date IS NOT NULL) c
LEFT JOIN per ON c.meeting_date = per.meeting_date
'''


def release_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, n_docs, min_lag_days, avg_lag_days, max_lag_days: per
    kind, the days from meeting to release over distinct stored documents."""
    return S.release_lag_stats(_stored(spark, root))


RELEASE_LAG_STATS_SQL = r'''
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url ORDER BY stored_at DESC, document_kind DESC NULLS LAST,
      meeting_date DESC NULLS LAST, release_date DESC NULLS LAST, text DESC NULLS LAST) AS rn
    FROM stored_docs) WHERE rn = 1)
SELECT document_kind, count(*)::BIGINT AS n_docs,
       min(release_date - meeting_date)::INTEGER AS min_lag_days,
       avg(release_date - meeting_date)::DOUBLE AS avg_lag_days,
       max(release_date - meeting_date)::INTEGER AS max_lag_days
FROM latest WHERE meeting_date IS NOT NULL AND release_date IS NOT NULL
GROUP BY document_kind
'''


def corpus_overview(spark: SparkSession, root: str) -> DataFrame:
    """family, is_total, n_docs, earliest, latest."""
    return S.corpus_overview(S.kind_stats(_stored(spark, root)), _t(spark, root, "kind_family"))


CORPUS_OVERVIEW_SQL = r'''
WITH f AS (SELECT s.document_kind, s.url, s.meeting_date, COALESCE((SELECT k.family FROM kind_family k WHERE k.document_kind = s.document_kind), 'miscellaneous') AS family FROM stored_docs s)
SELECT family, false AS is_total, count(DISTINCT (document_kind, url))::BIGINT AS n_docs,
       min(meeting_date) AS earliest, max(meeting_date) AS latest
FROM f GROUP BY family
UNION ALL
SELECT NULL, true, count(DISTINCT (document_kind, url))::BIGINT, min(meeting_date), max(meeting_date) FROM f
'''


def sort_by_count(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, n_docs, rank."""
    stats = _stored(spark, root).groupBy("document_kind").agg(F.count_distinct("url").alias("n_docs"))
    return S.sort_by_count(stats).select("document_kind", "n_docs", "rank")


SORT_BY_COUNT_SQL = r'''
SELECT document_kind, n_docs, row_number() OVER (ORDER BY n_docs DESC, document_kind)::BIGINT AS rank
FROM (SELECT document_kind, count(DISTINCT url)::BIGINT AS n_docs FROM stored_docs GROUP BY document_kind)
'''


def corpus_description_report(spark: SparkSession, root: str) -> DataFrame:
    """section, family, document_kind, n_docs, earliest, latest, rank: the
    family overview (ranked by size, total last), kind statistics overall and
    kind statistics within each family, each ranked by count."""
    # One row per kind, from which all sections follow.
    stats = materialize(S.kind_stats(_stored(spark, root)), "kind-stats")
    kf = _t(spark, root, "kind_family")
    overview = S.corpus_overview(stats, kf)
    fam = S.sort_by_count(overview.filter(~F.col("is_total")), key="family").select(
        F.lit("overview").alias("section"), "family", F.lit(None).cast("string").alias("document_kind"),
        "n_docs", "earliest", "latest", "rank",
    )
    total = overview.filter(F.col("is_total")).select(
        F.lit("overview").alias("section"), F.lit("total").alias("family"),
        F.lit(None).cast("string").alias("document_kind"), "n_docs", "earliest", "latest",
        F.lit(None).cast("bigint").alias("rank"),
    )
    kinds = S.sort_by_count(stats).select(
        F.lit("kinds").alias("section"), F.lit(None).cast("string").alias("family"),
        "document_kind", "n_docs", "earliest", "latest", "rank",
    )
    per_family = S.sort_by_count(S.family_kind_stats(stats, kf), group_cols=["family"]).select(
        F.lit("family_kinds").alias("section"), "family", "document_kind", "n_docs", "earliest", "latest", "rank",
    )
    return fam.unionByName(total).unionByName(kinds).unionByName(per_family)


# -- sinks ------------------------------------------------------------------------------------


def corpus_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, meeting_date, release_date, text, url: the stored
    corpus exported as headed CSV and read back with its typed columns."""
    target = fresh_dir(spark, "csv")
    io.write_corpus_csv(_stored(spark, root), target)
    return io.read_corpus_csv(spark, target)


CORPUS_CSV_ROUND_TRIP_SQL = r'''
SELECT document_kind, meeting_date, release_date, text, url FROM stored_docs
'''


def _new_rows_from_items(spark, root) -> DataFrame:
    raw = _raw(spark, root).filter(F.col("url_raw").startswith("/"))
    url = F.concat(F.lit(P.BASE_URL), F.regexp_extract(F.col("url_raw"), r"\A([^?#;]*)", 1))
    rows = raw.select(
        "item_id",
        F.col("kind_raw").alias("document_kind"),
        F.lit(None).cast("date").alias("meeting_date"),
        F.lit(None).cast("date").alias("release_date"),
        F.array_join(F.col("text_parts"), " ").alias("text"),
        url.alias("url"),
    ).filter(F.size("text_parts") > 0)
    best = rows.groupBy("url").agg(F.max(F.struct("item_id", *io.CORPUS_COLUMNS)).alias("_b"))
    return best.select(*[F.col("_b." + c).alias(c) for c in io.CORPUS_COLUMNS])


def append_corpus(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, meeting_date, release_date, text, url: the corpus after
    appending the new cleaned documents of the raw items (twice; the second
    run adds nothing)."""
    target = fresh_dir(spark, "corpus")
    io.append_corpus(_stored(spark, root).select(*io.CORPUS_COLUMNS), target)
    for _ in range(2):
        existing = spark.read.parquet(target).select("url").distinct()
        staged = fresh_dir(spark, "staged")
        C.skip_known_urls(_new_rows_from_items(spark, root), existing).select(*io.CORPUS_COLUMNS).write.parquet(staged)
        io.append_corpus(spark.read.parquet(staged), target)
    return spark.read.parquet(target).select(*io.CORPUS_COLUMNS)


APPEND_CORPUS_SQL = r'''
WITH n AS (
  SELECT item_id, kind_raw AS document_kind,
         'https://www.centralbank.example' || regexp_extract(url_raw, '^([^?#;]*)', 1) AS url,
         array_to_string(text_parts, ' ') AS text
  FROM raw_items WHERE starts_with(url_raw, '/') AND len(text_parts) > 0),
fresh AS (
  SELECT * FROM n WHERE url NOT IN (SELECT url FROM stored_docs)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id DESC) = 1)
SELECT document_kind, meeting_date, release_date, text, url FROM stored_docs
UNION ALL
SELECT document_kind, NULL::DATE, NULL::DATE, text, url FROM fresh
'''


#: Most document positions that are broadcast; above, the join is shuffled.
MAX_POSITIONS = 1_000_000


def _with_position(docs: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Add each document's position in date order. Positions are found on the
    keys alone, so texts are not moved for them."""
    keys = docs.select("url", "meeting_date", *(group_cols or []))
    places = dense_position(keys, [F.col("meeting_date").asc_nulls_first(), F.col("url")], group_cols=group_cols)
    return docs.join(broadcast_if_small(places.select("url", "pos"), MAX_POSITIONS), "url")


def rewrite_corpus(spark: SparkSession, root: str) -> DataFrame:
    """url, document_kind, meeting_date, release_date, text, pos: the
    deduplicated corpus written as a new version in date order."""
    best = materialize(C.dedup_stored(_stored(spark, root)).drop("stored_at"), "deduplicated")
    target = fresh_dir(spark, "rewrite")
    io.write_version(_with_position(best).orderBy("pos"), target)
    back = io.read_latest_version(spark, target)
    return back.select("url", "document_kind", "meeting_date", "release_date", "text", "pos")


REWRITE_CORPUS_SQL = r'''
SELECT url, document_kind, meeting_date, release_date, text, row_number() OVER (ORDER BY meeting_date ASC NULLS FIRST, url)::BIGINT AS pos FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url ORDER BY stored_at DESC, document_kind DESC NULLS LAST,
      meeting_date DESC NULLS LAST, release_date DESC NULLS LAST, text DESC NULLS LAST) AS rn
    FROM stored_docs) WHERE rn = 1)
'''


def write_families(spark: SparkSession, root: str) -> DataFrame:
    """family, url, document_kind, meeting_date, release_date, text, pos:
    the deduplicated corpus written as one output per family and read back."""
    best = C.dedup_stored(_stored(spark, root)).drop("stored_at")
    fam = C.assign_families(best, _t(spark, root, "kind_family"))
    target = fresh_dir(spark, "families")
    io.write_families(fam, target)
    ordered = _with_position(spark.read.parquet(target), ["family"])
    return ordered.select("family", "url", "document_kind", "meeting_date", "release_date", "text", "pos")


WRITE_FAMILIES_SQL = r'''
SELECT family, url, document_kind, meeting_date, release_date, text, row_number() OVER (PARTITION BY family ORDER BY meeting_date ASC NULLS FIRST, url)::BIGINT AS pos FROM (SELECT s.*, COALESCE((SELECT k.family FROM kind_family k WHERE k.document_kind = s.document_kind), 'miscellaneous') AS family FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url ORDER BY stored_at DESC, document_kind DESC NULLS LAST,
      meeting_date DESC NULLS LAST, release_date DESC NULLS LAST, text DESC NULLS LAST) AS rn
    FROM stored_docs) WHERE rn = 1) s)
'''


# -- end-to-end jobs ---------------------------------------------------------------------------


def _refresh(spark, root, write_items: bool = False) -> R.RefreshResult:
    return R.refresh(_raw(spark, root), _stored(spark, root), _t(spark, root, "meeting_calendar"), write_items=write_items)


def refresh_corpus(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, meeting_date, release_date, text, url: the rows that one
    refresh run of the raw items appends to a copy of the stored corpus.
    Rejected items go to a table beside it, with their reason."""
    result, target = _refresh(spark, root, write_items=True), fresh_dir(spark, "refreshed-corpus")
    io.append_corpus(_stored(spark, root).select(*io.CORPUS_COLUMNS), f"{target}/corpus")
    new_rows = materialize(result.new_rows, "new-rows")
    io.append_corpus(new_rows, f"{target}/corpus")
    result.rejects.write.parquet(f"{target}/rejects")
    return new_rows


def refresh_ledger(spark: SparkSession, root: str) -> DataFrame:
    """item_id, outcome, reason: what a refresh run does with every raw item.
    Rejected items are also written to a reject table."""
    ledger = materialize(_refresh(spark, root).flagged.select("item_id", "outcome", "reason"), "ledger")
    ledger.filter("outcome = 'rejected'").write.parquet(fresh_dir(spark, "rejects"))
    return ledger


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row of refresh-run counters."""
    return R.run_metrics(_refresh(spark, root).flagged)


def family_release_summary(spark: SparkSession, root: str) -> DataFrame:
    """family, n_docs, n_meetings, first_meeting, last_meeting, n_release_inferred."""
    return R.family_release_summary(_refresh(spark, root), _t(spark, root, "kind_family"))


def _snap_inputs(spark, root):
    return _t(spark, root, "snapshots"), _t(spark, root, "pdf_spans"), _t(spark, root, "crawl_seeds")


def ingest_calendar_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw items of the meeting calendar source."""
    return I.ingest_calendar_items(*_snap_inputs(spark, root))


def ingest_historical_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw items of the historical materials source."""
    return I.ingest_historical_items(*_snap_inputs(spark, root))


def ingest_release_table_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw items of the release-table sources (archive and current year)."""
    return I.ingest_release_table_items(*_snap_inputs(spark, root))


def rebuild_corpus_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, meeting_date, release_date, text, url, family: the
    corpus rebuilt from all four sources in one run; duplicates resolve by
    source run order, then latest arrival."""
    snaps, spans, seeds = _snap_inputs(spark, root)
    shared = {"index": I.page_index(snaps), "stored": _stored(spark, root).select("url")}
    # Each source's items are written once to the shared scratch folder:
    # this cuts their long lineage (a lost executor recomputes from the
    # written table, not from page parsing) and keeps the refresh plan small.
    items = C.union_sources(
        materialize(I.ingest_release_table_items(snaps, spans, seeds, **shared), "items"),
        materialize(I.ingest_calendar_items(snaps, spans, seeds, **shared), "items"),
        materialize(I.ingest_historical_items(snaps, spans, seeds, **shared), "items"),
    ).withColumn("_neg_rank", -F.col("source_rank"))
    result = R.refresh(
        items.filter(F.col("reason").isNull()),
        _stored(spark, root),
        _t(spark, root, "meeting_calendar"),
        order_cols=("_neg_rank", "seq"),
    )
    return C.assign_families(result.new_rows, _t(spark, root, "kind_family"))



def stream_refresh_corpus(spark: SparkSession, root: str) -> DataFrame:
    """document_kind, meeting_date, release_date, text, url: the corpus after
    the raw items were applied as a stream, starting from the stored corpus.
    The stream is started twice on one checkpoint; the restart finds nothing
    new and adds no rows."""
    corpus = fresh_dir(spark, "stream-corpus")
    checkpoint = fresh_dir(spark, "stream-checkpoint")
    io.append_corpus(_stored(spark, root).select(*io.CORPUS_COLUMNS), corpus)
    calendar = _t(spark, root, "meeting_calendar")
    schema = _raw(spark, root).schema
    for _ in range(2):
        items = RS.raw_item_stream(spark, table_path(root, "raw_items"), schema)
        RS.run_refresh_stream(items, corpus, calendar, checkpoint)
    return spark.read.parquet(corpus).select(*io.CORPUS_COLUMNS)
