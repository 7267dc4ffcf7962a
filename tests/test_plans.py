"""Physical plans: where Python runs, how the calendar lookup joins, and
which columns reach the scans."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from corpusforge.functions.urls import canonical_url
from corpusforge.operators import pdf
from corpusforge.plans import ingest as I
from corpusforge.plans import queries as Q
from corpusforge.sources.tables import materialize, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

# Queries built only from built-in expressions, joins and aggregates.
JVM_ONLY = [
    Q.normalize_items, Q.refresh_corpus, Q.run_metrics, Q.infer_release_dates, Q.subsequent_meetings,
    Q.assign_meeting_dates, Q.beige_items_meeting_dates, Q.kind_stats, Q.corpus_overview,
    Q.family_kind_stats, Q.meeting_coverage, Q.dedup_keep_last, Q.duplicate_audit, Q.skip_known_urls,
    Q.crop_page_margins, Q.pdf_document_text, Q.latest_page_versions, Q.dedup_stored_corpus,
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_and_no_nested_loops(spark, folder, fn):
    plan = _plan(fn(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("fn", [Q.infer_release_dates, Q.assign_meeting_dates, Q.subsequent_meetings])
def test_calendar_lookup_is_a_broadcast_equi_join(spark, folder, fn):
    plan = _plan(fn(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan


def test_page_queries_parse_in_arrow_batches(spark, folder):
    for fn in (Q.body_text, Q.historical_links, Q.calendar_meetings):
        plan = _plan(fn(spark, folder))
        assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|\n|$)", plan)


def test_statistics_do_not_read_text(spark, folder):
    for fn in (Q.kind_stats, Q.corpus_overview, Q.calendar_gaps, Q.read_known_urls):
        schemas = _read_schemas(_plan(fn(spark, folder)))
        assert schemas and all("text:" not in s for s in schemas), schemas


def test_release_lags_do_not_read_text(spark, folder):
    schemas = _read_schemas(_plan(Q.release_lag_stats(spark, folder)))
    assert schemas and all("text:" not in s for s in schemas), schemas


def test_release_schedule_reads_the_items_once(spark, folder):
    schemas = _read_schemas(_plan(Q.items_release_schedule(spark, folder)))
    assert sum("kind_raw:" in s for s in schemas) == 1, schemas


def test_lookups_in_the_page_index_read_no_bodies(spark, folder):
    index = I.page_index(read_table(spark, folder, "snapshots"))
    schemas = _read_schemas(_plan(I.latest_page_versions(index)))
    assert schemas and all("html" not in s for s in schemas), schemas


def test_a_long_list_of_documents_meets_assembled_pages(spark, folder, monkeypatch):
    spans = read_table(spark, folder, "pdf_spans")
    wanted = pdf.document_text(spans).select("url").filter("url is not null").orderBy("url").limit(5)
    few = {tuple(r) for r in pdf.document_text(spans, only=wanted).collect()}
    monkeypatch.setattr(pdf, "MAX_WANTED", 0)
    assert few == {tuple(r) for r in pdf.document_text(spans, only=wanted).collect()} and len(few) == 5


def test_page_texts_are_shuffled_once(spark, folder):
    plan = _plan(Q.pdf_document_text(spark, folder))
    assert plan.count("Exchange hashpartitioning") == 2, plan  # spans to their page, pages to their document


def test_documents_join_their_pages_in_order(spark):
    page = "url string, page_no int, page_height double, span_no int, y_bottom double, y_top double, text string"
    rows = [(url, n, 792.0, 0, 400.0, 410.0, text) for url, n, text in (
        *(("/files/long.pdf", n, f"p{n}") for n in (700, 2, 255, 256, -1, 257)), ("https://www.centralbank.example/files/long.pdf", 3, "a\tb ."),
        ("/files/long.pdf", 4, ""), ("/files/empty.pdf", 1, ""), ("/files/empty.pdf", 300, ""), (None, 1, "x"), (None, 2, "y"),
    )]
    found = pdf.document_text(spark.createDataFrame([*rows, *rows], page))  # each span comes twice and counts once
    assert {r.url and r.url.rsplit("/", 1)[1]: (r.n_pages, r.text) for r in found.collect()} == {
        "long.pdf": (8, "p-1 p2 a b. p255 p256 p257 p700"), "empty.pdf": (2, ""), None: (2, "x y"),
    }


def test_ingest_leaves_out_stored_documents(spark, folder):
    inputs = [read_table(spark, folder, name) for name in ("snapshots", "pdf_spans", "crawl_seeds")]
    url = canonical_url(F.col("url_raw")).alias("url")
    for job in (I.ingest_calendar_items, I.ingest_historical_items, I.ingest_release_table_items):
        found = materialize(job(*inputs).select("seq", url), "items")
        stored = materialize(found.select("url").dropna().distinct().orderBy("url").limit(7), "stored")
        known = {r.url for r in stored.collect()}
        left = {(r.seq, r.url) for r in job(*inputs, stored=stored).select("seq", url).collect()}
        assert known and left == {(r.seq, r.url) for r in found.collect() if r.url not in known}


def test_seed_pages_prune_unused_columns(spark, folder):
    schemas = _read_schemas(_plan(Q.seed_pages(spark, folder)))
    assert all("content_type" not in s for s in schemas)
