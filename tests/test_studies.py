"""Jobs that compare the corpus with the site, with meeting dates and by year."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from corpusforge.plans import queries as Q
from corpusforge.plans import studies as S
from corpusforge.profile import BASE_URL
from test_reference_sql import _canon, _duck

SQL_CASES = {
    "public_record_at_meetings": (S.public_record_at_meetings, S.PUBLIC_RECORD_SQL),
    "yearly_key_terms": (S.yearly_key_terms, S.YEARLY_KEY_TERMS_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, size, name):
    folder = os.path.join(data_root, size)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    query, sql = SQL_CASES[name]
    expected = [tuple(r) for r in _duck(folder).execute(sql).fetchall()]
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert got and _canon(got) == _canon(expected)


def test_recheck_documents(spark):
    # Stored documents, pages and PDF spans made up for the test.
    statement = '<div class="col-md-8">head</div><div class="col-md-8">Rates  rose</div><div id="article">other</div>'
    fetches = [
        ("same", 1, 200, '<div id="article">Rates\n<b>rose</b></div>'), ("same", 2, 503, None),
        ("new", 1, 200, "<p>old</p>"), ("new", 2, 200, "<p>Rates fell</p>"),
        ("gone", 1, 200, "<p>Rates rose</p>"), ("gone", 2, 404, None),
        ("back", 1, 404, None), ("back", 2, 200, "<p>Rates rose</p>"),
        ("statement", 1, 200, statement), ("plain", 1, 200, "<p>Rates rose</p>"),
        ("blank", 1, 200, '<div id="article">  </div>'), ("failed", 1, 503, None),
        ("both.pdf", 1, 200, "<p>Rates rose</p>"), ("gone.pdf", 1, 404, None),
    ]
    pages = [(i, BASE_URL + "/" + u, dt.datetime(2023, 1, day), status, html) for i, (u, day, status, html) in enumerate(fetches)]
    snapshots = spark.createDataFrame(pages, "snapshot_id long, url string, fetched_at timestamp_ntz, http_status int, html string")
    spans = [(u, 1, 792.0, 0, 300.0, 310.0, text) for u, text in (("/both.pdf", "Rates held"), ("/gone.pdf", "Rates rose"), ("/a.pdf", "Rates\u0002 rose"))]
    spans = spark.createDataFrame(spans, "url string, page_no int, page_height double, span_no int, y_bottom double, y_top double, text string")
    kinds = {"statement": "statement", "plain": "statement"}
    expected = {
        "same": ("unchanged", None), "new": ("revised", "Rates fell"), "gone": ("withdrawn", None), "back": ("unchanged", None),
        "statement": ("unchanged", None), "plain": ("unseen", None), "blank": ("unseen", None), "failed": ("unseen", None),
        "never": ("unseen", None), "both.pdf": ("revised", "Rates held"), "gone.pdf": ("withdrawn", None), "a.pdf": ("unchanged", None),
    }
    stored = [(BASE_URL + "/" + u, kinds.get(u, "minutes"), "Rates rose") for u in expected]
    found = S.recheck_documents(spark.createDataFrame(stored, "url string, document_kind string, text string"), snapshots, spans).collect()
    assert len(found) == len(expected)
    assert {r.url.removeprefix(BASE_URL + "/"): (r.status, r.site_text) for r in found} == expected


def test_every_stored_document_has_one_status(spark, small_dir):
    found = S.rechecked_documents(spark, small_dir).collect()
    urls = [r.url for r in found]
    assert sorted(urls) == sorted(r.url for r in Q.dedup_stored_corpus(spark, small_dir).select("url").collect())
    assert all((r.site_text is not None) == (r.status == "revised") for r in found)
    texts = {r.url: r.text for r in Q.pdf_document_text(spark, small_dir).collect()}
    revised = [r for r in found if r.status == "revised" and r.url in texts]
    assert all(r.site_text == texts[r.url] for r in revised)


def test_public_record(spark):
    # Documents made up for the test; one released on a meeting's day counts from the next.
    day = dt.date
    rows = [("a", "x", day(2020, 1, 1)), ("b", "x", day(2020, 1, 1)), ("c", "x", day(2020, 3, 1)), ("d", "x", None), ("e", "y", day(2020, 9, 1))]
    documents = spark.createDataFrame(rows, "url string, document_kind string, release_date date")
    calendar = spark.createDataFrame([(day(2020, m, 1),) for m in (2, 3, 4, 5)], "meeting_date date")
    found = S.public_record(documents, calendar).orderBy("meeting_date").collect()
    assert [(r.meeting_date.month, r.document_kind, r.n_public, r.n_new, r.latest_release.month, r.latest_urls) for r in found] == [
        (2, "x", 2, 2, 1, ["a", "b"]), (3, "x", 2, 0, 1, ["a", "b"]), (4, "x", 3, 1, 3, ["c"]), (5, "x", 3, 0, 3, ["c"]),
    ]


def test_key_terms_need_other_years(spark):
    # Texts made up for the test.
    schema = "meeting_date date, text string"
    one = [(dt.date(2020, 1, 1), "Rates rose 3 rates"), (None, "never"), (dt.date(2020, 2, 1), None)]
    assert S.key_terms(spark.createDataFrame(one, schema)).count() == 0
    two = [*one, (dt.date(2021, 1, 1), "Prices rose, PRICES")]
    found = S.key_terms(spark.createDataFrame(two, schema)).collect()
    assert {(r.year, r.rank, r.word, r.n) for r in found} == {(2020, 1, "rates", 2), (2021, 1, "prices", 2)}
