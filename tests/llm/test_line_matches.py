"""Lines that share most words with an earlier line, against all pairs."""

from __future__ import annotations

import random

import regex

from corpusforge.llm import line_matches


def similar(x, y):
    return bool(x and y) and 100 * len(x & y) >= 80 * len(x | y)


def earliest_matches(texts):
    """Each line that matches an earlier one: its place, that one's and their similarity."""
    lines = [(i, k, set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", line.lower()))) for i in sorted(texts) for k, line in enumerate((texts[i] or "").split("\n"))]
    lines = [line for line in lines if line[2]]
    want = {}
    for n, (i, k, s) in enumerate(lines):
        first = next(((j, m, e) for j, m, e in lines[:n] if similar(s, e)), None)
        if first:
            want[i, k] = (*first[:2], round(len(s & first[2]) / len(s | first[2]), 9))
    return want


def test_matches(docs, no_docs, texts):
    found = line_matches.line_matches(docs).collect()
    assert {(r.doc_id, r.line): (r.first_doc_id, r.first_line, round(r.similarity, 9)) for r in found} == earliest_matches(texts)
    assert line_matches.line_matches(no_docs).count() == 0


def test_matches_with_texts(spark):
    # Lines made up for the test: chains of ever longer lines, and few words in many mixtures.
    draw = random.Random(3)
    mixed = ["\n".join(" ".join(draw.choices("abcdefg", k=draw.randrange(9))) for _ in range(12)) for _ in range(25)]
    chain = ["\n".join(" ".join(f"w{i}" for i in range(n)) for n in range(1, 40))] * 2
    rows = dict(enumerate(["RATES ROSE IN MAY", "\n-- \nRates rose in May again.", None, "", *mixed, *chain, "in, may: rates ROSE"]))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows.items()], "doc_id bigint, text string, match string, uses int")
    found = line_matches.with_texts(docs, line_matches.line_matches(docs)).collect()
    assert {(r.doc_id, r.line_no - 1): (r.match_doc_id, r.match_line_no - 1, round(r.similarity, 9)) for r in found} == earliest_matches(rows)
    assert (found := {(r.doc_id, r.line_no): r for r in found})[1, 3].line == "Rates rose in May again."
    assert (found[1, 3].match_line, found[1, 3].similarity) == ("RATES ROSE IN MAY", 0.8)


def test_lines_that_share_single_words_are_not_compared(spark, monkeypatch):
    """Of unrelated lines, made up for the test, hardly any is kept for comparison."""
    draw = random.Random(5)
    rows = [(i, "\n".join(" ".join(f"w{draw.randrange(20000)}" for _ in range(30)) for _ in range(10))) for i in range(200)]
    written = {}

    def count(df, purpose="stage"):
        written[purpose] = (df := materialize(df, purpose)).count()
        return df

    materialize = line_matches.materialize
    monkeypatch.setattr(line_matches, "materialize", count)
    assert line_matches.line_matches(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 0
    assert written["distinct-lines"] == 2000 and written["first-pairs"] + written["other-pairs"] + written["line-lists"] < 400
