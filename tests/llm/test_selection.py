"""Hard negatives, importance resampling and quality scores.

Vectors, texts and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from corpusforge.llm import hard_negatives as mining
from corpusforge.llm import quality, resampling
from corpusforge.llm.language import held_out


def test_cells_come_in_order_of_their_bounds():
    draw = np.random.default_rng(3)
    first, second = (-np.sort(-draw.normal(0, 5, n)) for n in (7, 12))
    cells = list(mining.cells_by_bound(first, second))
    assert sorted((i, j) for _, i, j in cells) == [(i, j) for i in range(7) for j in range(12)]
    assert [b for b, _, _ in cells] == sorted((x + y for x in first for y in second), reverse=True)


def _mined(rows, anchors, n=5):
    """Hard negatives by comparing every anchor with every row."""
    rows = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
            if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, a, label in rows:
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(a, v, strict=False)), i, y) for i, v, y in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:n]:
            near = [r for r in ranked if r[2] != label and -80 * p <= -100 * r[0] <= -100 * p][:n]
            found |= {(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(near, 1)}
    return found


def test_hard_negatives(spark, monkeypatch):
    draw = np.random.default_rng(8)
    centres = draw.normal(0, 1, (6, 9))
    vectors = [[float(np.float32(x)) for x in centres[i % 6] + draw.normal(0, 0.4, 9)] for i in range(600)]
    rows = [(i, v, int(draw.integers(4))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], i % 2) for i in range(200)]  # many copies of one vector
    rows += [(2000, None, 1), (2001, vectors[1], None), (2002, [None, 1.0], 1), (2003, [float("nan")] * 9, 1), (2004, [float("inf")], 1),
             (2005, [], 1), (2006, vectors[2][:4], 2), (2007, [0.0] * 9, 3), (None, vectors[3], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<float>, label int, first string, rank int")
    anchor = F.col("vec_id") % 50 == 0
    want = _mined(rows, {r[0] for r in rows if r[0] is not None and r[0] % 50 == 0})
    assert len(want) > 100
    for name, value in {"LEAST_ROWS": 100, "CELL_ROWS": 10, "ANCHORS": 8, "CHUNK": 16}.items():
        monkeypatch.setattr(mining, name, value)
    assert {tuple(r) for r in mining.hard_negatives(table, anchor).collect()} == want
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    assert mining.hard_negatives(table.limit(0), anchor).count() == 0


def _search(same, low, high, rows=3000, near=0):
    """Search a block for 64 of its rows; returns what is found and how many
    rows of vectors the search read."""
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(0, 20, (rows, 8)))
    vectors[:near] = vectors[0]  # many copies of one vector
    labels, ids = draw.integers(0, 3, rows), draw.permutation(rows)
    index = mining.CellIndex(ids, labels, vectors, (draw.integers(0, 4, rows), draw.integers(0, 4, rows)))
    ids, labels, anchors = index.ids[:64], index.labels[:64], index.vectors[:64]

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            found = np.asarray(self)[at]
            Counted.read += len(found)
            return found

    index.vectors = index.vectors.view(Counted)
    ends = (np.full((64, 1), x) for x in (low, high))
    who, at, scores = next(iter(index.search(ids, labels, anchors, same, *ends, 5)))
    want = set()
    for a in range(64):
        all_scores = np.asarray(index.vectors) @ anchors[a]
        fits = ((index.labels == labels[a]) == same) & (low <= all_scores) & (all_scores <= high) & ((index.ids != ids[a]) | (not same))
        want |= {(a, i, s) for s, i in sorted(zip(-all_scores[fits], index.ids[fits], strict=True))[:5]}
    assert {(a, i, -s) for a, i, s in zip(who, index.ids[at], scores, strict=True)} == want
    return len(want), Counted.read


@pytest.mark.parametrize("near", [0, 900])
def test_anchors_that_search_together_read_a_row_once(near):
    found, read = _search(True, -mining._ANY, mining._ANY, near=near)
    assert found == 64 * 5 and read <= 3000 + 64 * 10
    found, read = _search(False, 500, 2000, near=near)
    assert found and read <= 3000 + 64 * 10


def _drawn(docs, target, longest, percent):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)] * (longest > 1)
        return len(words), [zlib.crc32(g.encode()) % 500 for g in grams]

    s, t = (Counter(b for x in texts for b in buckets(x)[1]) for texts in (docs.values(), target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    rows = []
    for i, text in docs.items():
        words, found = buckets(text)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((words, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    rank = {r[1]: k for k, r in enumerate(able[: len(able) * percent // 100], 1)}
    return {(*r[1:], rank.get(r[1])) for r in rows}


@pytest.mark.parametrize("longest", [1, 2])
def test_importance_scores(spark, docs, no_docs, texts, longest):
    target = [texts[3], "É é straße 7x7", None, "", texts[40]]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    options = {"percent": 30, "buckets": 500, "longest": longest, "seed": 7}
    assert {tuple(r) for r in resampling.importance_scores(docs, table, **options).collect()} == _drawn(texts, target, longest, 30)
    drawn = resampling.draw_documents(docs, table, **options)
    assert drawn.columns == docs.columns and 0 < drawn.count() < docs.count() / 3
    assert resampling.importance_scores(no_docs, table).count() == 0
    assert resampling.importance_scores(docs, table.limit(0)).count() == docs.count()


def test_flat_trees_score_as_the_model_they_come_from(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(0, 1, (400, 3)).round(3)
    label = (rows[:, 0] * rows[:, 1] + 0.3 * rows[:, 2] > 0).astype(float)
    table = spark.createDataFrame([(r.tolist(), float(y)) for r, y in zip(rows, label, strict=True)], "x array<double>, quality double")
    table = table.withColumn("features", array_to_vector("x"))
    model = GBTClassifier(labelCol="quality", maxIter=6, maxDepth=3).fit(table)
    want = model.transform(table).select("x", vector_to_array("probability")[1]).collect()
    assert quality.FlatTrees.of(model).chance(np.array([r[0] for r in want])) == pytest.approx([r[1] for r in want])


def test_text_statistics(spark, texts):
    rows = {"A b, C! 12": None, "go go go go": None, "": None, " \n": None}
    array = spark.createDataFrame([(t,) for t in rows], "text string").toArrow()["text"].combine_chunks()
    found = [dict(zip(quality.FEATURES, r, strict=True)) for r in quality.text_statistics(array)]
    assert found[0]["capitals"] == found[0]["digits"] == pytest.approx(0.2) and found[0]["exclaims"] == pytest.approx(0.1)
    assert found[1]["repeated_next"] == pytest.approx(0.75) and found[1]["distinct"] == pytest.approx(0.25)
    assert found[1]["repeated_triples"] == pytest.approx(0.5) and not any(found[2].values()) and not any(found[3].values())


def test_quality(spark, data_root, docs, no_docs):
    table, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = held_out(F.col("doc_id"), 4, 2)
    model = quality.fit_quality(table, labels, ~unseen)
    held = quality.score_quality(table.filter(unseen), model).join(labels, "doc_id")
    assert held.filter("predicted = quality").count() >= 0.98 * held.count()
    odd = quality.score_quality(docs, model)
    assert odd.count() == docs.count() and odd.filter("score is null or score < 0 or score > 1").count() == 0
    assert quality.score_quality(no_docs, model).count() == 0
    assert quality.fit_quality(docs, labels.limit(0), ~unseen) == 0.0
    assert quality.fit_quality(table, labels.withColumn("quality", F.lit(1)), ~unseen) == 1.0
