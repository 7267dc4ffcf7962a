"""Benchmark items that documents hold word for word."""

from __future__ import annotations

import os

import pytest

from corpusforge.llm import held_items as H
from corpusforge.llm import queries as L
from test_reference_sql import _canon, _duck


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, size):
    folder = os.path.join(data_root, size)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    expected = [tuple(r) for r in _duck(folder).execute(H.HELD_ITEMS_SQL).fetchall()]
    assert expected
    assert _canon([tuple(r) for r in L.documents_with_items(spark, folder).collect()]) == _canon(expected)


@pytest.mark.parametrize("chars", [H.CHARS_PER_AUTOMATON, 40])
def test_question_then_answer(spark, monkeypatch, chars):
    # Items and documents made up for the test; a small automaton means several passes.
    monkeypatch.setattr(H, "CHARS_PER_AUTOMATON", chars)
    items = [
        (1, "How long is it? It is 3.5 meters."), (2, "One part only"), (3, "A b. C!"), (3, "A b. C!"),
        (4, None), (5, " ?! "), (6, "Café é. ... Yes. --"), (7, "A b. D?"),
    ]
    docs = [
        (1, "HOW long\nis it -- it is 3 5 meters"), (2, "how long is it? Well, it is 3.5 meters"), (3, "It is 3.5 meters. How long is it?"),
        (4, "one part onlyness"), (5, "None. (One part, only)"), (6, "c a b a b c"), (7, "a b x c d"), (8, None), (9, ""),
        (10, "cafÉ É yes"), (11, "how long is it is 3.5 meters"), (12, "word " * 100_000 + "a b c"),
    ]
    docs = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, answer string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = H.held_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [
        (1, 1, True), (2, 1, False), (5, 2, True), (6, 3, True), (7, 3, False), (7, 7, False), (10, 6, True), (12, 3, True),
    ]
    assert {r.item_id: r.answer for r in found} == {1: "It is 3.5 meters.", 2: None, 3: "C!", 6: "Yes.", 7: "D?"}
    assert H.held_items(docs, items.limit(0)).count() == H.held_items(docs.limit(0), items).count() == 0
