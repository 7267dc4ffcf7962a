"""Named queries against their reference SQL, run by DuckDB over the same
Parquet tables (each registered as a view under its table name)."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from corpusforge.plans import queries as Q

# Query function and the SQL that states its result.
CASES = {
    "read_known_urls": (Q.read_known_urls, Q.READ_KNOWN_URLS_SQL),
    "read_optional_calendar": (Q.read_optional_calendar, Q.READ_OPTIONAL_CALENDAR_SQL),
    "seed_pages": (Q.seed_pages, Q.SEED_PAGES_SQL),
    "latest_page_versions": (Q.latest_page_versions, Q.LATEST_PAGE_VERSIONS_SQL),
    "rank_sources": (Q.rank_sources, Q.RANK_SOURCES_SQL),
    "normalize_kinds": (Q.normalize_kinds, Q.NORMALIZE_KINDS_SQL),
    "clean_text": (Q.clean_text_query, Q.CLEAN_TEXT_SQL),
    "drop_incomplete": (Q.drop_incomplete, Q.DROP_INCOMPLETE_SQL),
    "crop_page_margins": (Q.crop_page_margins, Q.CROP_PAGE_MARGINS_SQL),
    "pdf_document_text": (Q.pdf_document_text, Q.PDF_DOCUMENT_TEXT_SQL),
    "dedup_stored_corpus": (Q.dedup_stored_corpus, Q.DEDUP_STORED_CORPUS_SQL),
    "stored_duplicate_audit": (Q.stored_duplicate_audit, Q.STORED_DUPLICATE_AUDIT_SQL),
    "assign_families": (Q.assign_families, Q.ASSIGN_FAMILIES_SQL),
    "unmapped_kinds": (Q.unmapped_kinds, Q.UNMAPPED_KINDS_SQL),
    "sort_by_meeting_date": (Q.sort_by_meeting_date, Q.SORT_BY_MEETING_DATE_SQL),
    "infer_release_dates": (Q.infer_release_dates, Q.INFER_RELEASE_DATES_SQL),
    "assign_meeting_dates": (Q.assign_meeting_dates, Q.ASSIGN_MEETING_DATES_SQL),
    "subsequent_meetings": (Q.subsequent_meetings, Q.SUBSEQUENT_MEETINGS_SQL),
    "calendar_gaps": (Q.calendar_gaps, Q.CALENDAR_GAPS_SQL),
    "refresh_meeting_calendar": (Q.refresh_meeting_calendar, Q.REFRESH_MEETING_CALENDAR_SQL),
    "kind_stats": (Q.kind_stats, Q.KIND_STATS_SQL),
    "family_kind_stats": (Q.family_kind_stats, Q.FAMILY_KIND_STATS_SQL),
    "corpus_overview": (Q.corpus_overview, Q.CORPUS_OVERVIEW_SQL),
    "meeting_coverage": (Q.meeting_coverage, Q.MEETING_COVERAGE_SQL),
    "release_lag_stats": (Q.release_lag_stats, Q.RELEASE_LAG_STATS_SQL),
    "sort_by_count": (Q.sort_by_count, Q.SORT_BY_COUNT_SQL),
    "corpus_csv_round_trip": (Q.corpus_csv_round_trip, Q.CORPUS_CSV_ROUND_TRIP_SQL),
    "rewrite_corpus": (Q.rewrite_corpus, Q.REWRITE_CORPUS_SQL),
    "write_families": (Q.write_families, Q.WRITE_FAMILIES_SQL),
    "append_corpus": (Q.append_corpus, Q.APPEND_CORPUS_SQL),
    "parse_meeting_dates": (Q.parse_meeting_dates, Q.PARSE_MEETING_DATES_SQL),
    "parse_release_dates": (Q.parse_release_dates, Q.PARSE_RELEASE_DATES_SQL),
    "date_rejects": (Q.date_rejects, Q.DATE_REJECTS_SQL),
    "beige_items_meeting_dates": (Q.beige_items_meeting_dates, Q.BEIGE_ITEMS_MEETING_DATES_SQL),
    "items_release_schedule": (Q.items_release_schedule, Q.ITEMS_RELEASE_SCHEDULE_SQL),
    "normalize_items": (Q.normalize_items, Q.NORMALIZE_ITEMS_SQL),
    "filter_domains": (Q.filter_domains, Q.FILTER_DOMAINS_SQL),
    "canonical_urls": (Q.canonical_urls, Q.CANONICAL_URLS_SQL),
    "dedup_keep_last": (Q.dedup_keep_last, Q.DEDUP_KEEP_LAST_SQL),
    "duplicate_audit": (Q.duplicate_audit, Q.DUPLICATE_AUDIT_SQL),
    "skip_known_urls": (Q.skip_known_urls, Q.SKIP_KNOWN_URLS_SQL),
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _canon(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    # "odd" is a small copy of the tables with nulls, repeated rows and keys.
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    fn, sql = CASES[name]
    expected = duck.execute(sql).fetchall()
    got = [tuple(r) for r in fn(spark, folder).collect()]
    assert len(got) == len(expected)
    assert _canon(got) == _canon(expected)


def test_reference_sql_dates_are_dates(duck):
    row = duck.execute(Q.SUBSEQUENT_MEETINGS_SQL + " LIMIT 1").fetchone()
    assert row is None or isinstance(row[1], dt.date)
