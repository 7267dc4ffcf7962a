"""Quality scores from boosted trees over statistics of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.shingles import Words, slices
from corpusforge.sources.tables import materialize

FEATURES = ("length", "words", "word_length", "capitals", "digits", "symbols", "stops", "exclaims", "separators",
            "line_length", "repeated_next", "distinct", "repeated_triples")
#: Bytes counted by each character statistic.
_BYTES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*+/<=>@[\\]^_`{}~",
    "stops": b".,;:", "exclaims": b"!?", "separators": b"|\t-",
}
#: Distinct words are counted in runs of this many, so that long texts do not
#: seem to repeat themselves more than short ones.
RUN = 200


def _distinct(values: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """Number of distinct values of each owner."""
    order = np.lexsort((values, owner))
    new = np.ones(len(values), bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    return np.bincount(owner[order][new], minlength=owners)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a text without words gives zeros."""
    words = Words(texts, fold_case=True)
    size = np.diff(words.offsets)
    count = np.diff(words.first)
    per_byte, per_word = 1.0 / np.maximum(1, size), 1.0 / np.maximum(1, count)
    found = {"length": np.log1p(size), "words": np.log1p(count)}

    def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[first[1:]] - total[first[:-1]]

    for name, listed in _BYTES.items():
        chosen = np.zeros(256, bool)
        chosen[list(listed)] = True
        found[name] = sums(chosen[words.data], words.offsets) * per_byte
    found["word_length"] = sums(words.end - words.start, words.first) * per_word
    found["line_length"] = np.log1p(size / (sums(words.data == 10, words.offsets) + 1))

    owner = np.repeat(np.arange(len(count)), count)
    same = np.zeros(len(owner), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
    found["repeated_next"] = sums(same, words.first) * per_word
    runs = -(-count // RUN)
    first_run = np.concatenate([[0], np.cumsum(runs)])
    run = first_run[owner] + (np.arange(len(owner)) - words.first[owner]) // RUN
    found["distinct"] = sums(_distinct(words.hash, run, first_run[-1]), first_run) * per_word
    triples = words.sequences(3)
    whole = owner[: len(triples)] == owner[2:] if len(triples) else np.zeros(0, bool)
    of = owner[: len(triples)][whole]
    held = np.bincount(of, minlength=len(count))
    found["repeated_triples"] = (held - _distinct(triples[whole], of, len(count))) / np.maximum(1, held)
    return np.where(count[:, None] > 0, np.stack([found[f] for f in FEATURES], axis=1), 0.0)


@dataclass
class FlatTrees:
    """Boosted trees as arrays with one entry per node. A leaf is its own
    child, so all rows can take the same number of steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> FlatTrees:
        roots, nodes = [], []

        def add(node, weight: float) -> int:
            at = len(nodes)
            nodes.append((0, 0.0, at, at, weight * node.prediction()))
            if node.subtreeDepth() > 0:
                split = node.split()
                below, above = add(node.leftChild(), weight), add(node.rightChild(), weight)
                nodes[at] = (split.featureIndex(), split.threshold(), below, above, 0.0)
            return at

        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            roots.append(add(tree._call_java("rootNode"), weight))
        columns = [np.array(c) for c in zip(*nodes, strict=True)]
        return cls(np.array(roots), *columns, depth=max(t.depth for t in model.trees))

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        margin, index = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = np.where(rows[index, self.feature[at]] <= self.threshold[at], self.below[at], self.above[at])
            margin += self.value[at]
        return 1.0 / (1.0 + np.exp(-2.0 * margin))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and statistics (array of FEATURES) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(at, len(texts)),
                    "statistics": pa.array(list(text_statistics(texts)), pa.list_(pa.float64())),
                })

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, most_rows: int = 20_000) -> FlatTrees | float:
    """Learn which texts are good from ``labels`` (doc_id, quality).

    Only rows for which ``learn`` (over doc_id) holds are used, about
    ``most_rows`` of them, spread by a hash of the id. Labels other than 0 and
    1 are left out. If the labels that are left are all of one class, the
    result is the share of good ones, 0 without labels.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & learn).select(F.col("doc_id").cast("bigint"), F.col("quality").cast("double"))
    share = int(min(1.0, most_rows / max(1, known.count())) * 1_000_000)
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    sample = docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")
    fit = with_statistics(sample).join(F.broadcast(known), "doc_id").select(array_to_vector("statistics").alias("features"), "quality")
    fit = materialize(fit.coalesce(8), "quality-statistics")
    classes = {r.quality: r["count"] for r in fit.groupBy("quality").count().collect()}
    if len(classes) < 2:
        return max(classes, default=0.0)
    return FlatTrees.of(GBTClassifier(labelCol="quality", maxIter=20, maxDepth=4, maxBins=64, stepSize=0.3, seed=11).fit(fit))


def score_quality(docs: DataFrame, model: FlatTrees | float, least: float = 0.7) -> DataFrame:
    """Score every whole text with what ``fit_quality`` learned.

    One row per document, repeated rows included: doc_id, score (0 to 1,
    higher when a good label is likelier) and predicted (1 from ``least`` up).
    A null, empty or blank text has zeros for statistics and gets a score too;
    an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                trees = shared.value
                score = trees.chance(text_statistics(texts)) if isinstance(trees, FlatTrees) else np.full(len(texts), trees)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(at, len(texts)), "score": pa.array(score, pa.float64())})

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
