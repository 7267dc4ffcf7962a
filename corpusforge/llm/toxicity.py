"""Toxicity scores from boosted trees over a few dense text features."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.sources.tables import materialize

#: Common insults, known before anything is learned.
INSULTS = ("clown", "disgusting", "dumb", "garbage", "idiot", "imbecile", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "ugly", "worthless")
#: Words that address the reader.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous votre usted "
                          "tus vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("01345@$!7", "oieasasit")
DISGUISED = re.compile(r"(?<![\w@$!*])[0-9@$!*]*[^\W\d_]+[0-9@$!*]+[^\W\d_][\w@$!*]*")
WORD = re.compile(r"[^\W\d_]+")
#: An insult counts as addressed when the reader is named this near.
NEAR_WORDS = 5
#: Length of the word beginnings that the lexicon may hold beside whole words.
STEMS = (4, 5)
#: Terms that a task counts before it passes its counts on.
TERMS_HELD = 200_000
FEATURES = ("strong", "mild", "hits", "addressed", "capitals", "shouting", "marks", "disguised", "length")


def terms(word: str) -> list[str]:
    """A word and its beginnings, which stand for all words that share them."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def learn_lexicon(sample: DataFrame, most_terms: int = 5_000) -> dict[str, float]:
    """Terms that mark toxic texts, with the share of toxic texts among those
    that hold them; from columns text and toxic. The ``most_terms`` with the
    widest use are kept."""

    def rows(found: dict[int, Counter]) -> pa.RecordBatch:
        at = list(found[0].keys() | found[1].keys())
        return pa.RecordBatch.from_pydict({
            "term": pa.array(at, pa.string()), "bad": pa.array([found[1][t] for t in at], pa.int64()),
            "good": pa.array([found[0][t] for t in at], pa.int64()),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(WORD.findall((text.as_py() or "").lower()))
                found[toxic].update({t for w in words for t in terms(w)})
                if len(found[0]) + len(found[1]) > TERMS_HELD:
                    yield rows(found)
                    found = {0: Counter(), 1: Counter()}
        yield rows(found)

    counted = (
        sample.select("text", "toxic").mapInArrow(count, "term string, bad bigint, good bigint")
        .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .withColumn("share", F.col("bad") / (F.col("bad") + F.col("good") + 1))
        .filter("bad >= 3 and share >= 0.6").orderBy(F.desc("bad"), "term").limit(most_terms)
    )
    return {w: 1.0 for w in INSULTS} | {r.term: r.share for r in counted.select("term", "share").collect()}


def text_features(text: str, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The values of FEATURES for one text; an empty text gives zeros."""
    words = WORD.findall(text)
    if not words:
        return (0.0,) * len(FEATURES)
    lower = [w.lower() for w in words]
    strength = {w: max((lexicon.get(t, 0.0) for t in terms(w)), default=0.0) for w in set(lower)}
    hits = [(i, strength[w]) for i, w in enumerate(lower) if strength[w]]
    spoken = [i for i, w in enumerate(lower) if w in SECOND_PERSON] if hits else []
    nearest = ((i, bisect_left(spoken, i - NEAR_WORDS)) for i, _ in hits)
    addressed = sum(at < len(spoken) and spoken[at] <= i + NEAR_WORDS for i, at in nearest)
    masked = [w for w in DISGUISED.findall(text) if lexicon.get(w.lower().translate(DISGUISE), 0.0)]
    n, rate = len(words), 100.0 / len(words)
    strong = sum(s >= 0.9 for _, s in hits) + len(masked)
    capitals = sum(map(str.isupper, text))
    return (strong * rate, sum(s < 0.9 for _, s in hits) * rate, float(min(20, strong)), addressed * rate, capitals / len(text),
            sum(len(w) > 2 and w.isupper() for w in words) * rate, (text.count("!") + text.count("?")) * rate,
            len(masked) * rate, math.log1p(n))


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """doc_id and FEATURES of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or "", shared.value) for t in batch.column(1)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(FEATURES)
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *FEATURES])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        features, ", ".join(["doc_id bigint", *(f"{f} double" for f in FEATURES)])
    )


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, most_rows: int = 20_000) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1, higher when a toxic
    label is likelier), predicted (1 from 0.5 up).

    ``labels`` has doc_id and toxic. Rows for which ``learn`` (over doc_id)
    holds are learned from, about ``most_rows`` of them, spread by a hash of
    the id: two fifths give the lexicon, two fifths the trees and one fifth
    the isotonic calibration, so no part sees what an earlier one fitted.
    Labels that are null are left out. Null and empty texts are scored from
    zero features. With fewer than two labels of either class, every score is
    the share of toxic labels. Repeated rows are scored each; an empty table
    gives no rows.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & learn).select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
    share = int(min(1.0, most_rows / max(1, known.count())) * 1_000_000)
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    # Each class is dealt out by itself, so that a rare one reaches every part; trees and calibration come first.
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit("part"))))  # over the bounded sample
    known = known.withColumn("part", F.element_at(F.array(*map(F.lit, (2, 4, 0, 3, 1))), F.pmod(turn - 1, F.lit(5)) + 1))
    sample = docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(known), "doc_id")
    sample = materialize(sample.select("doc_id", "text", "toxic", "part"), "labelled-texts")
    classes = {(r.part, r.toxic): r["count"] for r in sample.groupBy("part", "toxic").count().collect()}
    lexicon = learn_lexicon(sample.filter("part < 2"))
    if not all(any(classes.get((p, c)) for p in ps) for ps in ((2, 3), (4,)) for c in (0, 1)):
        rows = sum(classes.values())
        rate = sum(n for (_, c), n in classes.items() if c) / rows if rows else 0.0
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(rate).alias("score"), F.lit(int(rate >= 0.5)).alias("predicted"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    fit = vector.transform(with_features(sample.filter("part >= 2"), lexicon).join(sample.select("doc_id", "toxic", "part"), "doc_id"))
    fit = materialize(fit.select("features", F.col("toxic").cast("double"), "part"), "toxicity-features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(fit.filter("part < 4"))

    def chance(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("chance", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="score").fit(
        chance(fit.filter("part = 4")).select("chance", "toxic")
    )
    rows = chance(vector.transform(with_features(docs, lexicon))).select("doc_id", "chance")
    scored = calibration.transform(rows)
    # A small share of the uncalibrated chance keeps the order within a step of the calibration.
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score") * 0.99 + F.col("chance") * 0.01))
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
