"""Link rules on worked cases, and link following over the table folders."""

from __future__ import annotations

import os
from urllib.parse import urldefrag, urljoin

import pandas as pd
import pytest

from corpusforge.operators import links as links_rules
from corpusforge.plans import queries as Q

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    # "odd" is a small copy of the tables with nulls, repeated rows and keys.
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def links(spark, folder):
    return Q.historical_links(spark, folder).toPandas()


KEY = ["snapshot_id", "group_no", "anchor_no"]


# Anchor text, text around it, kind, whether it is a twin. Made up for the test.
LINK_CASES = [
    ("PDF", "Agenda: PDF", "Agenda: PDF", False),
    ("283 KB PDF", "Minutes: HTML | 283 KB PDF", "Minutes: HTML | 283 KB PDF", False),
    ("HTML", "Minutes: HTML | PDF", "Minutes: HTML | PDF", True),
    ("HTML", "Minutes: HTML |283 KB PDF", "Minutes: HTML |283 KB PDF", True),
    ("HTML", "1.2 MB PDF|HTML", "1.2 MB PDF|HTML", True),
    ("HTML", "Minutes 1.2 MB PDF|HTML", "Minutes 1.2 MB PDF|HTML", True),
    ("HTML", "HTML|PDF", "HTML|PDF", False),
    ("Part 1 (3 MB PDF)", "Greenbook: Part 1", "greenbook_part_one", False),
    ("Supplement", "Greenbook", "greenbook_supplement", False),
    ("Supplement", "Other", "greenbook_supplement", False),
    ("June", "The Beige Book", "beige_book", False),
    ("Record", "A record", "Record", False),
]


def test_link_cases(spark):
    rows = [(i, a, c, "heading", "/x.pdf") for i, (a, c, _, _) in enumerate(LINK_CASES)]
    df = spark.createDataFrame(rows, "i int, anchor_text string, context_text string, heading string, href string")
    kinds = {r.i: r.raw_kind for r in links_rules.classify_links(df).collect()}
    assert [kinds[i] for i in range(len(rows))] == [k for _, _, k, _ in LINK_CASES]
    routes = {r.i: (r.twin, r.fmt) for r in links_rules.route_by_format(df).collect()}
    assert [routes[i] for i in range(len(rows))] == [(t, None if t else "pdf") for _, _, _, t in LINK_CASES]


def test_release_notes(spark):
    cases = {
        "Minutes (Released February 22, 2017): HTML": ("Released February 22, 2017", False),
        "Minutes (Released\nFebruary 22, 2017)": (None, True),
        "released later": (None, True),
        "Minutes": (None, False),
        "(x) (released a) (Released b)": ("released a", False),
    }
    got = {r.context_text: (r.release_raw, r.reject) for r in links_rules.stated_release_dates(
        spark.createDataFrame([(c,) for c in cases], "context_text string")).collect()}
    assert got == cases


def test_follow_links(spark, folder, links):
    routes = Q.route_by_format(spark, folder).toPandas()
    html = links.merge(routes, on=KEY)
    html = html[html.fmt == "html"]
    snaps = pd.read_parquet(os.path.join(folder, "snapshots.parquet"))
    page_url = snaps.set_index("snapshot_id").url
    ok = snaps[(snaps.http_status == 200) & snaps.html.notna()]
    expected = set()
    for r in html.itertuples():
        target = urldefrag(urljoin(page_url[r.snapshot_id], r.href))[0]
        for hit in ok[ok.url == target].snapshot_id.tolist() or [None]:
            expected.add((r.snapshot_id, r.group_no, r.anchor_no, target, hit))
    got = {
        (r.snapshot_id, r.group_no, r.anchor_no, r.target_url, r.target_snapshot_id)
        for r in Q.follow_links(spark, folder).collect()
    }
    assert got == expected
