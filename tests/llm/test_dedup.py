"""Deduplication operators against brute force over all pairs."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from corpusforge.llm import exact_dedup, groups, line_dedup, ngram_join, passages, shingles
from corpusforge.sources.tables import materialize
from tests.llm.conftest import prose


def words(text):
    return (text or "").encode().split()


def grams(tokens, n=5):
    return frozenset(tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))) if tokens else frozenset()


def similar(x, y):
    return bool(x and y) and 100 * len(x & y) >= 80 * len(x | y)


def smallest_linked(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_exact_duplicates(docs, no_docs, texts):
    folded = {i: (t or "").encode().lower() for i, t in texts.items()}
    want = {
        i: (max(j for j in folded if folded[j] == t), sum(f == t for f in folded.values()), hashlib.sha256(t).hexdigest())
        for i, t in folded.items()
    }
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, _, _ in want.values()}
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_near_duplicates(docs, no_docs, texts):
    sets = {i: grams((t or "").encode().lower().split()) for i, t in texts.items()}
    ids = sorted(sets)
    want = smallest_linked(ids, [(a, b) for a in ids for b in ids if a < b and similar(sets[a], sets[b])])
    rows = ngram_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in ids}
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_near_duplicates_without_id(spark):
    pairs = [(None, prose(1, 80)), (None, prose(2, 80)), (None, prose(2, 80) + " end"), (7, prose(3, 80)), (None, prose(3, 80) + " end"), (8, prose(4, 80)), (None, None)]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(pairs, "doc_id bigint, text string")).collect()
    rows = {(r.doc_id, r.text) for r in kept}
    assert len(kept) == 5 and {pairs[0], pairs[3], pairs[5], pairs[6]} <= rows and len(rows & {pairs[1], pairs[2]}) == 1


def test_components_of_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(6, 40)] + [(7, 7)]
    found = {r.node: r.component for r in groups.components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 131)} | {i: 5 for i in range(5, 40)}


def test_repeated_lines(docs, no_docs, texts):
    lines = []
    for i in sorted(texts):
        for k, line in enumerate((texts[i] or "").split("\n") if texts[i] is not None else []):
            if tokens := re.split("[ \t-\r]+", line.strip(" \t\r\x0b\x0c")):
                lines.append((i, k, grams([t for t in tokens if t])))
    want = {(i, k) for n, (i, k, s) in enumerate(lines) if any(similar(s, earlier) for _, _, earlier in lines[:n])}
    repeated = line_dedup.repeated_lines(docs)
    found = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in repeated.collect()}
    held = {(i, k): s for i, k, s in lines}
    assert set(found) == want
    assert all(first < line and similar(held[first], held[line]) for line, first in found.items())
    rows = {r.doc_id: r for r in line_dedup.lines_per_document(docs, repeated).collect()}
    assert all(rows[i].n_removed == sum(d == i for d, _ in want) for i in texts)
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, repeated).collect()}
    for i, text in texts.items():
        kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in want)
        assert left[i] == kept
    assert line_dedup.repeated_lines(no_docs).count() == 0


def test_repeated_passages(docs, no_docs, texts):
    for window in (35, 12):
        held = {i: words(t) for i, t in texts.items()}
        seen = Counter(tuple(w[k : k + window]) for w in held.values() for k in range(len(w) - window + 1))
        rows = {r.doc_id: r for r in passages.remove_repeated(docs, window).collect()}
        assert set(rows) == set(texts)
        for i, w in held.items():
            gone = {k + s for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for s in range(window)}
            assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))
            assert rows[i].text == b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
    assert passages.remove_repeated(no_docs).count() == 0


def test_passages_of_a_large_batch_take_little_memory():
    texts = pa.array([prose(i, 400) for i in range(20)] * 200)
    assert texts.nbytes > 8e6
    tracemalloc.start()
    try:
        found = sum(len(passages.Segments(part, 35).start) for _, part in shingles.slices(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 200 * len(passages.Segments(texts[:20], 35).start)
    assert peak < 40e6


def test_repeated_lines_with_any_id(spark):
    line = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(2**62, f"\n{line}"), (-5, line + " thirteen"), (2**62 + 1, "x\n" * 5 + line)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.line) for r in found} == {(2**62, 1), (2**62 + 1, 1), (2**62 + 1, 2), (2**62 + 1, 3), (2**62 + 1, 4), (2**62 + 1, 5)}
    assert all((r.first_doc_id, r.first_line) in {(-5, 0), (2**62, 1), (2**62 + 1, 0)} for r in found)


def test_repeated_lines_uses_built_in_functions_only(docs, monkeypatch):
    plans = []

    def written(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    monkeypatch.setattr(line_dedup, "materialize", written)
    plans.append(line_dedup.repeated_lines(docs)._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 5
    assert not any(name in plan for plan in plans for name in ("Python", "Pandas", "Arrow"))


def test_exact_duplicates_with_small_filters(spark, docs, monkeypatch):
    """More rows than a filter holds are split, so unique rows still pass by."""
    want = {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()}
    monkeypatch.setattr(exact_dedup.bloom, "MOST_BITS", exact_dedup.bloom.BITS_PER_HASH * 25)
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want


def test_rows_are_dropped_without_shuffling_texts(spark, docs):
    """The ids of dropped rows are sent to the texts, however small the tables
    are that Spark broadcasts of itself."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        kept = exact_dedup.drop_exact_duplicates(docs.select("doc_id", "text"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
