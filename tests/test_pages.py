"""Page extraction and ingest on a small site built by the test.

The pages are the smallest shapes that satisfy the site's selectors; they
are made up for the test and are not copies of any real page.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corpusforge.functions import html
from corpusforge.operators.links import follow_links
from corpusforge.plans import queries as Q

SITE = "https://www.centralbank.example"
MP = SITE + "/monetarypolicy"

CALENDAR = """<html><body>
<div class="panel-default"><div class="panel-heading"><h4>2023 FOMC Meetings</h4></div>
<div class="fomc-meeting">
<div class="fomc-meeting__month"><b>Jan/Feb</b></div>
<div class="fomc-meeting__date">31-1</div>
<div class="col-lg-2"><a href="/s.pdf">PDF</a> | <a href="/s.htm">HTML</a> <a href="/n.htm">Implementation Note</a></div>
<div class="col-md-4"><a href="/p.htm">Press Conference</a></div>
<div class="fomc-meeting__minutes"><a href="/m.pdf">PDF</a> | <a href="/m.htm">HTML</a> (Released February 22, 2023)</div>
</div></div></body></html>"""

HISTORICAL_INDEX = """<html><body><div><div><div class="panel-padded">
<a href="/monetarypolicy/fomchistorical2017.htm">2017</a></div></div></div></body></html>"""

HISTORICAL_YEAR = """<html><body>
<div class="panel-default"><h5>January 31-February 1 Meeting - 2017</h5>
<p><a href="/a.pdf">Agenda (9 KB PDF)</a></p>
<p>Minutes (Released February 22, 2017): <a href="/m.htm">HTML</a> | <a href="/m.pdf">283 KB PDF</a></p>
<p><a href="/d.xls">Data</a></p></div></body></html>"""

ARCHIVE_INDEX = """<html><body><div class="panel-body">
<a href="/monetarypolicy/beigebook2004.htm">2004</a></div></body></html>"""

RELEASE_TABLE = """<html><body><table><tbody>
<tr><td>December 1</td><td><a href="/b.htm">HTML</a> | <a href="/b.pdf">PDF</a></td></tr>
<tr><td>October 20</td><td>No link yet</td></tr>
</tbody></table></body></html>"""

MINUTES = '<html><body><p>menu</p><div id="article"><p>One <b>two</b>.</p></div></body></html>'
FALLBACK = "<html><body><h1>skip</h1><p>One<p>two</body></html>"
BLANK = '<html><body><div id="article"><b> </b></div><p>x</p></body></html>'
STATEMENT = (
    '<html><body><div class="col-md-8"><p class="article__time">May 3, 2023</p></div>'
    '<div class="col-md-8"><p>Body</p></div></body></html>'
)
NOTE = (
    '<html><body><div class="row"><p class="article__time">May 3, 2023</p></div><div class="row"></div>'
    '<div class="row"><div class="col-xs-12"><p>Body</p></div></div></body></html>'
)
LANDING = (
    '<html><body><div class="panel-padded"><a href="/v.htm">Video</a>'
    '<a href="/t.pdf">Press Conference Transcript (PDF)</a></div></body></html>'
)

T0 = dt.datetime(2023, 3, 1, 12, 0, 0)

SNAPSHOTS = [
    (1, MP + "/fomccalendars.htm", CALENDAR),
    (2, MP + "/fomc_historical_year.htm", HISTORICAL_INDEX),
    (3, MP + "/fomchistorical2017.htm", HISTORICAL_YEAR),
    (4, MP + "/beige-book-archive.htm", ARCHIVE_INDEX),
    (5, MP + "/beigebook2004.htm", RELEASE_TABLE),
    (6, SITE + "/m.htm", MINUTES),
    (7, SITE + "/s.htm", STATEMENT),
    (8, SITE + "/n.htm", NOTE),
    (9, SITE + "/p.htm", LANDING),
    (10, SITE + "/b.htm", MINUTES),
    (11, SITE + "/f.htm", FALLBACK),
    (12, SITE + "/blank.htm", BLANK),
]

SEEDS = [
    ("fomc_calendar", MP + "/fomccalendars.htm", ".panel-default"),
    ("historical_materials", MP + "/fomc_historical_year.htm", "div div .panel-padded"),
    ("beige_book_archive", MP + "/beige-book-archive.htm", ".panel-body"),
    ("beige_book_current", MP + "/beige-book-default.htm", "tbody tr"),
]


def _spans(url, body):
    # Header, body line and footer of a one-page 792-point PDF.
    return [
        (url, 1, 792.0, 0, 750.0, 760.0, "Header"),
        (url, 1, 792.0, 1, 400.0, 410.0, body),
        (url, 1, 792.0, 2, 20.0, 30.0, "Page 1"),
    ]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("site"))
    rows = [(i, u, T0 + dt.timedelta(minutes=i), 200, "text/html", h) for i, u, h in SNAPSHOTS]
    # A failed earlier fetch of the statement page, which must not be read.
    rows.append((13, SITE + "/s.htm", T0 - dt.timedelta(days=1), 503, None, None))
    spark.createDataFrame(
        rows,
        "snapshot_id bigint, url string, fetched_at timestamp_ntz, http_status int, content_type string, html string",
    ).write.parquet(os.path.join(root, "snapshots.parquet"))
    spark.createDataFrame(SEEDS, "source string, url string, scope string").write.parquet(
        os.path.join(root, "crawl_seeds.parquet")
    )
    spans = _spans("/t.pdf", "Transcript text") + _spans(SITE + "/a.pdf", "Agenda text")
    spans += _spans(SITE + "/m.pdf", "Minutes text") + _spans("/b.pdf", "Beige text")
    spark.createDataFrame(
        spans,
        "url string, page_no int, page_height double, span_no int, y_bottom double, y_top double, text string",
    ).write.parquet(os.path.join(root, "pdf_spans.parquet"))
    stored = [(SITE + "/a.pdf", "agenda", dt.date(2017, 2, 1), None, "Agenda text", T0)]
    spark.createDataFrame(
        stored,
        "url string, document_kind string, meeting_date date, release_date date, text string, stored_at timestamp_ntz",
    ).write.parquet(os.path.join(root, "stored_docs.parquet"))
    meetings = [(dt.date(2004, 12, 14),), (dt.date(2017, 2, 1),), (dt.date(2023, 2, 1),), (dt.date(2023, 3, 22),)]
    spark.createDataFrame(meetings, "meeting_date date").write.parquet(os.path.join(root, "meeting_calendar.parquet"))
    spark.createDataFrame(
        [("minutes", "meeting_minutes"), ("beige_book", "redbooks"), ("statement", "policy_statements")],
        "document_kind string, family string",
    ).write.parquet(os.path.join(root, "kind_family.parquet"))
    return root


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_calendar_meetings(spark, site):
    assert _rows(Q.calendar_meetings(spark, site), "raw", "meeting_date") == [
        ("Jan/Feb 31-1 2023 FOMC Meetings", dt.date(2023, 2, 1))
    ]


def test_minutes_statement_and_press_links(spark, site):
    assert _rows(Q.minutes_links(spark, site), "href", "release_raw") == [("/m.htm", "February 22, 2023")]
    assert _rows(Q.statement_links(spark, site), "anchor_no", "document_kind", "href") == [
        (1, "statement", "/s.htm"),
        (2, "implementation_note", "/n.htm"),
    ]
    assert _rows(Q.press_links(spark, site), "anchor_no", "href") == [(0, "/p.htm")]


def test_landing_and_press_documents(spark, site):
    assert _rows(Q.first_transcript_link(spark, site), "url", "href") == [(SITE + "/p.htm", "/t.pdf")]
    assert _rows(Q.press_conference_documents(spark, site), "url", "text") == [
        (SITE + "/t.pdf", "Transcript text")
    ]


def test_content_pages(spark, site):
    assert _rows(Q.statement_content(spark, site), "release_raw", "parts") == [("May 3, 2023", ["Body"])]
    notes = _rows(Q.note_content(spark, site), "release_raw", "parts")
    assert ("May 3, 2023", ["Body"]) in notes
    body = {r["url"]: ("".join(r["parts"]), r["fallback"]) for r in Q.body_text(spark, site).collect()}
    assert body[SITE + "/m.htm"] == ("One two.", False)
    assert body[SITE + "/f.htm"] == ("Onetwo", True)
    assert body[SITE + "/blank.htm"] == (" ", False)


def test_historical_rules(spark, site):
    links = {r["anchor_no"]: r for r in Q.historical_links(spark, site).collect()}
    assert links[0]["heading"] == "January 31-February 1 Meeting - 2017"
    assert [links[i]["href"] for i in range(4)] == ["/a.pdf", "/m.htm", "/m.pdf", "/d.xls"]
    kinds = {r["anchor_no"]: r["raw_kind"] for r in Q.classify_links(spark, site).collect()}
    assert kinds[0] == "Agenda (9 KB PDF)"
    assert kinds[2].startswith("Minutes (Released February 22, 2017)")
    routes = {r["anchor_no"]: (r["twin"], r["fmt"]) for r in Q.route_by_format(spark, site).collect()}
    assert routes == {0: (False, "pdf"), 1: (True, None), 2: (False, "pdf"), 3: (False, None)}
    notes = {r["anchor_no"]: r["release_raw"] for r in Q.stated_release_dates(spark, site).collect()}
    assert notes[1] == notes[2] == "Released February 22, 2017"
    assert notes[0] is None


def test_index_and_release_tables(spark, site):
    got = _rows(Q.index_year_links(spark, site), "source", "label", "href")
    assert got == [
        ("beige_book_archive", "2004", "/monetarypolicy/beigebook2004.htm"),
        ("historical_materials", "2017", "/monetarypolicy/fomchistorical2017.htm"),
    ]
    rows = _rows(Q.release_table_rows(spark, site), "row_no", "release_raw", "href")
    assert rows == [(0, "December 1 2004", "/b.pdf"), (1, "October 20 2004", None)]


def test_follow_links_skips_failed_fetches(spark, site):
    """A link gets every successful fetch of its target, or none."""
    page = "https://a.example/d/p.htm"
    links = spark.createDataFrame([(0, "/x.htm#top"), (1, "/gone.htm"), (2, "a b.htm"), (3, "..\\x.htm")], "anchor_no int, href string")
    targets = spark.createDataFrame([("https://a.example/x.htm", 7), ("https://a.example/x.htm", 8), ("https://a.example/d/a%20b.htm", 9)], "url string, snapshot_id bigint")
    got = follow_links(links.withColumn("page", F.lit(page)), "page", targets)
    assert _rows(got.fillna(0), "anchor_no", "target_snapshot_id") == [(0, 7), (0, 8), (1, 0), (2, 9), (3, 7), (3, 8)]
    # The historical page of the site has HTML links, but each stands beside a PDF.
    assert Q.follow_links(spark, site).count() == 0


def test_ingest_calendar_items(spark, site):
    items = {r["kind_raw"]: r for r in Q.ingest_calendar_items(spark, site).collect()}
    assert set(items) == {"minutes", "statement", "implementation_note", "press_conference"}
    assert items["minutes"]["release_date_raw"] == "February 22, 2023"
    assert items["statement"]["release_date_raw"] == "May 3, 2023"
    assert items["press_conference"]["url_raw"] == "/t.pdf"
    assert items["press_conference"]["text_parts"] == ["Transcript text"]
    assert all(r["meeting_date_raw"] == "Jan/Feb 31-1 2023 FOMC Meetings" for r in items.values())


def test_ingest_historical_items(spark, site):
    items = {r["url_raw"]: r for r in Q.ingest_historical_items(spark, site).collect()}
    assert set(items) == {"/a.pdf", "/m.pdf"}
    assert items["/m.pdf"]["release_date_raw"] == "Released February 22, 2017"
    assert items["/a.pdf"]["text_parts"] == ["Agenda text"]


def test_ingest_release_table_items(spark, site):
    items = sorted(
        (r["release_date_raw"], r["url_raw"], r["reason"]) for r in Q.ingest_release_table_items(spark, site).collect()
    )
    assert items == [("December 1 2004", "/b.pdf", None), ("October 20 2004", None, "no document link")]


def test_rebuild_from_all_sources(spark, site):
    rows = {r["url"]: r for r in Q.rebuild_corpus_all_sources(spark, site).collect()}
    # The agenda is stored already, so a rebuild does not add it again.
    assert SITE + "/a.pdf" not in rows
    assert len(rows) == len(set(rows))
    minutes = rows[SITE + "/m.htm"]
    assert (minutes["document_kind"], minutes["meeting_date"], minutes["family"]) == (
        "minutes", dt.date(2023, 2, 1), "meeting_minutes"
    )
    assert minutes["release_date"] == dt.date(2023, 2, 22)
    assert minutes["text"] == "One two."
    beige = rows[SITE + "/b.pdf"]
    # Released 1 December 2004, so it belongs to the next meeting, 14 December.
    assert (beige["release_date"], beige["meeting_date"], beige["family"]) == (
        dt.date(2004, 12, 1), dt.date(2004, 12, 14), "redbooks"
    )
    historical = rows[SITE + "/m.pdf"]
    assert historical["meeting_date"] == dt.date(2017, 2, 1)
    assert historical["release_date"] == dt.date(2017, 2, 22)
    assert rows[SITE + "/t.pdf"]["document_kind"] == "press_conference"


@pytest.mark.parametrize(("page", "selector", "nodes"), [
    ('<div id="article"><table><tr><td>in</div>side</td></tr></table>after</div>out', "#article", ["inside", "after"]),
    ("<p>a<!-- c -->b<?x y?>c</p>", "p", ["a", "b", "c"]),
    ('<font><div id="article">a</font>b</div>c', "#article", ["a", "b"]),
    ('<span><div id="article">a</span>b</div>c', "#article", ["ab"]),
    ("<b><p>a</b> b</p>", "p", ["a", " b"]),
    ("<b><p>a</b> b</p>", "b", ["a"]),
    ("<p><b>a<p>b</b>c", "b", ["a", "b"]),
    ("<p>1<b>2<i>3</b>4</i>5</p>", "i", ["3", "4"]),
    ('<b><i><div id="article">a</b>b</i>c</div>', "#article", ["a", "b", "c"]),
    ('<a href="1">x<a href="2">y</a>z', "a", ["x", "y"]),
    ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e", "li", ["a", "b", "c", "d"]),
    ('<div id="article"><table>x<tr><td>y<tr>z<td>w</table></div>', "#article", ["xz", "y", "w"]),
    ("<table><tr><td><b>a<td>b</table>c", "b", ["a"]),
    ("<p>a<script>if (x) '</p>'</script>b</p>", "p", ["a", "if (x) '</p>'", "b"]),
    ("<pre>\n\na</pre>", "pre", ["\na"]),
    ("<td>a</td>b", "td", []),
])
def test_text_nodes_as_in_a_browser(page, selector, nodes):
    assert html.texts_under(html.select(html.parse(page), selector)) == nodes


def test_links_of_a_mis_nested_panel():
    """A formatting end tag does not end the panel that starts inside it."""
    doc = html.parse('<font><div class="panel"><h5>June 1</h5><a href="1">x</a></font><p><a href="2">y</a></p></div><a href="3">z</a>')
    assert [a.get("href") for a in html.anchors_under(html.select(doc, ".panel"))] == ["1", "2"]
