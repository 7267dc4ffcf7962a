"""Benchmark search, language, toxicity and personal data.

Texts, names, numbers and insults are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusforge.llm import decontamination as search
from corpusforge.llm import language, personal_data, toxicity
from tests.llm.conftest import prose


def test_index_finds_all_items_above_threshold():
    items = [prose(i, 8 + i % 9).split() + ["the", "of"] for i in range(300)]
    index = search.BlockMaxIndex(items)
    for seed in range(60):
        query = set(prose(seed, 30).split()) | {"the"}
        found = [index.terms[w] for w in query if w in index.terms]
        scores = np.zeros(len(items))
        for p in found:
            scores[p.items] += p.scores
        for threshold in (0.2, 0.5, 0.9):
            want = {i for i, s in enumerate(scores) if s >= threshold}
            assert {i for i, _ in index.search(found, threshold)} == want
            assert not want or index.may_reach([p.row for p in found], threshold)


def test_benchmark_matches(spark, docs, no_docs, texts):
    item = "Which river is the longest of all? It is the river Example, in the far north of the country."
    items = spark.createDataFrame([(1, item), (2, prose(77, 40)), (3, None), (4, "short one"), (5, item), (6, "")], "item_id int, text string")
    half = item[: item.index("?") + 1]
    more = spark.createDataFrame([(900, f"{texts[3]} {item.upper()} {texts[4]}"), (901, half), (902, None)], "doc_id bigint, text string")
    found = search.benchmark_matches(docs.select("doc_id", "text").union(more), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (900, 5)}
    assert all(r.score == pytest.approx(1) and r.question_overlap == r.answer_overlap == 1 for r in found)
    assert search.drop_contaminated(docs, items).count() == docs.count()
    assert search.benchmark_matches(no_docs, items).count() == search.benchmark_matches(docs, items.limit(0)).count() == 0


def test_edited_benchmark_items(spark):
    item = "Which of the rivers in the far north is the longest one of all? It is the river Example."
    short = "Who built the old harbour bridge? Mira Tolven did."
    items = spark.createDataFrame([(1, item), (2, short), *((10 + i, prose(i, 30)) for i in range(20))], "item_id int, text string")
    around = prose(500, 50)
    texts = [item.replace("far", "cold"), item.replace("river Example", "stream Example"), item.replace("rivers", "many rivers"),
             short.replace("built", "made"), item[: item.index("?") + 1], item.replace("It is the river Example", "Nobody has ever measured them")]
    docs = spark.createDataFrame([(i, f"{around} {t} {around}") for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = search.benchmark_matches(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (2, 1), (3, 2)}
    assert all(0 < r.score <= 1 + 1e-9 and 0 < min(r.question_overlap, r.answer_overlap) for r in found)


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(1, "Who won? Mira Tolven."), (2, "Capital of Norland? Osk."), (3, "!"), (4, prose(5, 30))], "item_id int, text string")
    rows = [(1, f"{prose(6, 90)} who won?\nMIRA Tolven {prose(7, 90)}"), (2, "Who won? Not Mira Tolven."), (3, "capital of norland: osk"), (4, "who"), (5, prose(5, 30))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in search.benchmark_matches(docs, items).collect()} == {(1, 1), (3, 2), (5, 4)}
    assert search.benchmark_matches(docs, items.filter("item_id < 4")).count() == 2


def test_best_labels_match_all_labellings():
    draw = np.random.default_rng(4)
    sizes = [3, 0, 6, 1, 5, 0, 6]
    first = np.concatenate([[0], np.cumsum(sizes)])
    for penalty in (0.5, 1.5, 4.0):
        scores = draw.normal(0, 1.5, (first[-1], 3))
        labels = language.best_labels(scores, first, penalty)

        def value(path, rows, penalty=penalty):
            return sum(rows[np.arange(len(path)), list(path)]) - penalty * sum(a != b for a, b in itertools.pairwise(path))

        for a, b in itertools.pairwise(first):
            rows = scores[a:b]
            best = max((value(p, rows) for p in itertools.product(range(3), repeat=b - a)), default=0)
            assert value(labels[a:b], rows) == pytest.approx(best)


def test_languages(spark, small_dir, docs, no_docs):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    unseen = language.held_out(F.col("doc_id"), 3, 1)
    model = language.fit_languages(table.filter(~unseen).select("text", "lang"))
    found = language.identify_languages(table.filter(unseen), model).join(table.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    mixed = spark.createDataFrame([(1, "the end of the thing and that 12 " * 5 + "der die und nicht das ist ein " * 5), (2, "12 34 !"), (3, None), (4, "жук")],
                                  "doc_id bigint, text string")
    rows = {r.doc_id: r for r in language.identify_languages(mixed, model).collect()}
    assert [s.lang for s in rows[1].spans] == ["en", "de"] and 0 < rows[1].score < 1
    assert rows[1].spans[0].end == rows[1].spans[1].start == 33 * 5
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0.0) for i in (2, 3)) and rows[4].lang_pred in model.languages
    nothing = language.fit_languages(no_docs.select("text", "lang"))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}
    assert language.identify_languages(no_docs, model).count() == 0


def test_toxicity(spark, data_root, docs, no_docs):
    table, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = language.held_out(F.col("doc_id"), 5, 0)
    scored = toxicity.score_toxicity(table, labels, ~unseen)
    assert scored.count() == table.count()
    held = scored.filter(unseen).join(labels, "doc_id").filter("toxic is not null")
    assert held.filter("predicted = toxic").count() >= 0.97 * held.count()
    assert scored.filter("score < 0 or score > 1 or score is null").count() == 0
    assert toxicity.score_toxicity(no_docs, labels, ~unseen).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0), ~unseen).collect()} == {0.0}


def test_toxic_features():
    lexicon = {"idiot": 1.0, "zork*": 0.7}
    values = dict(zip(toxicity.FEATURES, toxicity.text_features("You IDIOT! A zorkling, 1d1ot.", lexicon), strict=True))
    assert values["strong"] > values["mild"] > 0 and values["addressed"] > 0 and values["shouting"] > 0 and values["disguised"] > 0
    long = dict(zip(toxicity.FEATURES, toxicity.text_features("you idiot " * 3000 + "a b c d e idiot", lexicon), strict=True))
    assert long["addressed"] == pytest.approx(100 * 3000 / 6006)
    assert toxicity.text_features("", lexicon) == toxicity.text_features("12 !", lexicon) == (0.0,) * len(toxicity.FEATURES)


CASES = [
    "mail a.b@c.example.org, x@y.z@w.v or a@b; é +1 (200) 555-0100 ip 1.2.3.4.5 and 300.1.1.1 or 001.2.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111  5", "+12345 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7", "",
    "1 " * 40_000, "a" * 100_000 + "@", "a@b" + ".c" * 40_000, "9" * 100_000, "+1" + "-" * 50_000, "a@b.c_d@e.f-g@h.i",
]


def test_formats(spark, no_docs):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in value.split("."))
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return {"email": True, "card": 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    table = spark.createDataFrame([*enumerate(CASES), (99, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data_digest(personal_data.personal_data(table)).collect()}
    for i, text in enumerate(CASES):
        quick = patterns if len(text) < 90_000 else {}  # too slow in this plain form for the longest texts, which hold no span
        spans = [(m.start(), n, m.end(), k) for n, (k, p) in enumerate(quick.items()) for m in re.finditer(p, text) if valid(k, m[0])]
        want = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))
        assert rows[i].spans == want and rows[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text[:50]
    assert rows[99].spans == "" and personal_data.personal_data(no_docs).count() == 0


def test_context_finds_unknown_formats(spark):
    table = [(i, f"please call +1 200 555 {1000 + i} now or {i}00 later") for i in range(30)]
    table += [(50, "please call 555-01234 now"), (51, "room 555-01234 is free"), (52, "order 1234567 came")]
    found = personal_data.personal_data(spark.createDataFrame(table, "doc_id bigint, text string"))
    assert {(r.doc_id, s.kind, s.value) for r in found.collect() for s in r.found} == {(50, "phone", "555-01234"), (51, "phone", "555-01234")}


def test_context_learns_all_it_can(spark):
    table = [(i, f"please call +1 200 555 {1000 + i} now or mail jo{i}@example.org today") for i in range(30)]
    table += [(100 + i, f"call 555-0{1000 + i} or ring 555-0{1000 + i} soon") for i in range(12)]  # a tenth of the pattern's instances and more
    for step, (word, after) in enumerate([("ring", "dial"), ("dial", "phone"), ("phone", "reach"), ("reach", "try")]):
        table += [(200 + 20 * step + i, f"{word} 77{step}-{1000 + i} or {after} 77{step}-{1000 + i} soon") for i in range(12)]
    table += [(300, "mail anna (at) example (dot) com today"), (301, "mail ben at example dot org today"), (302, "mail carl[at]example.net, please"),
              (303, "call 555 01 234 now"), (304, "mail me at home. Thanks"), (305, "call me 2 times"), (306, "order 1234567 came")]
    found = {}
    for r in personal_data.personal_data(spark.createDataFrame(table, "doc_id bigint, text string")).collect():
        found[r.doc_id] = {(s.kind, s.value) for s in r.found}
    assert all(found[100 + i] == {("phone", f"555-0{1000 + i}")} for i in range(12))
    assert all(found[200 + 20 * step + i] == {("phone", f"77{step}-{1000 + i}")} for step in range(4) for i in range(12))
    assert found[300] == {("email", "anna (at) example (dot) com")} and found[301] == {("email", "ben at example dot org")}
    assert found[302] == {("email", "carl[at]example.net")} and found[303] == {("phone", "555 01 234")}
    assert not any(found[i] for i in (304, 305, 306))


def test_context_does_not_drift(spark):
    """Years and quantities behind a word that phone numbers follow too stay what they are."""
    table = [(i, f"please call the +1 200 555 {1000 + i} now") for i in range(12)]
    table += [(100 + i, f"in the {1980 + i} report the {15000 + i} units since {1990 + i} and the {2000 + i} plan") for i in range(25)]
    found = personal_data.personal_data(spark.createDataFrame(table, "doc_id bigint, text string"))
    assert found.count() == 37 and found.filter("size(found) > 0").count() == 0


def test_personal_data_in_a_long_log(spark):
    log = " ".join(f"10.{i % 250}.{i // 250 % 250}.7 x{i}77777" for i in range(100_000))
    row = personal_data.personal_data(spark.createDataFrame([(1, log)], "doc_id bigint, text string")).first()
    want = [(m.start(), m.end()) for m in re.finditer(r"(?<!\S)10\S+", log)]
    assert [(s.start, s.end) for s in row.spans if s.kind == "ip"] == want


def test_many_languages_and_long_lower_case():
    draw = np.random.default_rng(6)
    scores, first = draw.normal(0, 3, (5, 200)), np.array([0, 2, 5])
    labels = language.best_labels(scores, first, 1.0)
    for a, b in itertools.pairwise(first):
        best = max(sum(scores[range(a, b), p]) - sum(x != y for x, y in itertools.pairwise(p))
                   for p in itertools.product(*(np.argsort(-scores[k])[:12] for k in range(a, b))))
        path = labels[a:b]
        assert path.min() >= 0 and sum(scores[range(a, b), path]) - sum(x != y for x, y in itertools.pairwise(path)) == pytest.approx(best)
    assert language.LetterWords(["İİİ ab", "cd"]).position.tolist() == [0, 4, 7]


def test_answers_start_after_white_space():
    assert search.split_item("How long is it? It is 3.5 meters.") == (["how", "long", "is", "it"], ["it", "is", "3", "5", "meters"])
    assert search.split_item("It is 3.5 meters.") == (["it", "is", "3", "5", "meters"], [])


def test_item_search_runs_python_only_to_search(spark, capsys):
    docs = spark.range(3).selectExpr("id as doc_id", "'one plain text' as text")
    items = spark.range(1).selectExpr("id as item_id", "'plain text' as text")
    found = search.benchmark_matches(docs, items)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "ExistingRDD" not in plan
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]
    assert search.benchmark_matches(docs, items.limit(0)).schema == found.schema
