"""Importance resampling: draw the documents that are most like a target.

Words and word pairs are hashed into buckets. A document weighs more the more
its buckets are used by the target texts and the less by all documents; Gumbel
noise on the weights makes the highest scores a random draw in proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.operators.ordering import dense_position
from corpusforge.sources.tables import materialize

#: Most words, and most pairs, whose hashes are looked up instead of computed.
HEAD = 50_000
#: Documents that the frequent words are taken from. Hashes do not depend on it.
HEAD_DOCS = 5_000
#: Words are runs of a-z, 0-9 and non-ASCII characters once A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8."""
    return (text or b"").translate(_FOLD).split()


class WordStates(dict):
    """CRC of frequent words, from which the CRC of a longer feature goes on;
    that of any other word is computed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent word pairs; that of any other pair is computed."""

    def __init__(self, pairs: list[tuple[bytes, bytes]], states: WordStates, buckets: int):
        self.states, self.buckets = states, buckets
        super().__init__({p: self[p] for p in pairs})

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets

    def __reduce__(self):
        return PairBuckets, (list(self), self.states, self.buckets)


@dataclass
class Vocabulary:
    """Finds the buckets of a text's features: its words and, if ``longest``
    is 2, its pairs of neighbouring words joined by a space."""

    states: WordStates
    pairs: PairBuckets
    buckets: int
    longest: int

    def features(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
        if self.longest == 1 or len(words) < 2:
            return found
        pairs = np.fromiter(map(self.pairs.__getitem__, pairwise(words)), np.int64, len(words) - 1)
        return np.concatenate([found, pairs])


def learn_vocabulary(docs: DataFrame, buckets: int = 10_000, longest: int = 1) -> Vocabulary:
    """Find the frequent words and pairs, so that most lookups need no hashing.

    They come from about HEAD_DOCS documents and are at most HEAD each. What
    they are has no influence on any bucket, only on speed.
    """
    if longest not in (1, 2):
        raise ValueError("longest must be 1 or 2")
    share = int(min(1.0, HEAD_DOCS / max(1, docs.count())) * 1_000_000)
    sample = docs.select(F.col("text").cast("binary").alias("text")).filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                words = split_words(text.as_py())
                pairs = [b" ".join(p) for p in pairwise(words)] if longest == 2 else []
                yield pa.RecordBatch.from_pydict({"feature": pa.array(words + pairs, pa.binary())})

    counts = sample.mapInArrow(features, "feature binary").groupBy("feature").count()
    is_pair = F.instr(F.col("feature").cast("string"), " ") > 0

    def most_used(rows: DataFrame) -> list[bytes]:
        return [bytes(r.feature) for r in rows.orderBy(F.desc("count"), "feature").limit(HEAD).collect()]

    states = WordStates({w: crc32(w) for w in most_used(counts.filter(~is_pair))})
    pairs = [tuple(p.split()) for p in most_used(counts.filter(is_pair))] if longest == 2 else []
    return Vocabulary(states, PairBuckets(pairs, states, buckets), buckets, longest)


def bucket_totals(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Features in each bucket over all whole texts: bucket, n. Each task adds
    up its own texts first; buckets without features have no row."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shared.value.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(shared.value.features(split_words(text.as_py())), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(totals[used], pa.int64())})

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    return rows.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight: a thousand
    times the logarithm of how much likelier it is in the target texts."""
    sums = []
    for texts in (docs, target):
        totals = np.zeros(vocabulary.buckets)
        for row in bucket_totals(texts, vocabulary).toLocalIterator():  # one row per bucket
            totals[row.bucket] = row.n
        sums.append(totals)
    s, t = sums
    buckets = float(vocabulary.buckets)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _gumbel(seed: int, doc_id: Column) -> Column:
    """Noise in thousandths that depends on the seed and the id alone."""
    h = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), doc_id).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def importance_scores(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
                      longest: int = 1, seed: int = 2024) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent``
    hundredths of those with at least ``least_words`` words.

    One row per document: doc_id, n_features, weight, score and rank (from 1
    for the highest score; null if not drawn). Equal scores go by doc_id, and
    repeated rows with one id stand side by side. A null or empty text has no
    features, weight 0 and is never drawn unless ``least_words`` is 0. Rows
    without doc_id share one noise value and come last among equal scores.
    """
    vocabulary = learn_vocabulary(docs, buckets, longest)
    gains = bucket_gains(docs, target, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, gains = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = split_words(text.as_py())
                found = vocabulary.features(words)
                rows.append((len(words), len(found), int(gains[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    rows = rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    rows = materialize(rows.withColumn("score", F.col("weight") + _gumbel(seed, F.col("doc_id"))), "document-weights")
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = rows.filter(F.col("n_words") >= least_words).select(columns)
    drawn = eligible.count() * percent // 100
    ranked = dense_position(eligible, [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = rows.filter(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked.select(*columns, "rank").unionByName(others)


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, **options: int) -> DataFrame:
    """The rows of ``docs``, all columns, that ``importance_scores`` draws.
    Rows without doc_id are left out."""
    drawn = importance_scores(docs, target, percent, **options).filter("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"] == drawn["drawn_id"], "left_semi")
