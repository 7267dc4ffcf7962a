"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm import bloom
from corpusforge.llm.shingles import Words, mix, slices
from corpusforge.sources.tables import materialize

#: Words of the phrase that a window is filed under.
PHRASE_WORDS = 8
_POSITION_BITS = np.uint64(30)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Segments:
    """Windows of some texts, cut into segments by their content.

    Each window of ``window`` words is filed under the one of its phrases with
    the smallest hash. Neighbouring windows under the same phrase occurrence
    form a segment. Equal windows get the same phrase at the same place, so
    equal stretches of text are cut alike wherever they occur.
    """

    def __init__(self, texts: pa.Array, window: int):
        words = Words(texts)
        self.first = words.first
        windows = words.sequences(window)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        inside = text[: len(windows)] == text[window - 1 :] if len(windows) else np.zeros(0, bool)
        self.text = self.start = self.count = np.zeros(0, np.int64)
        self.phrase = self.body = np.zeros(0, np.uint64)
        self.windows = windows
        if not inside.any():
            return
        phrases = words.sequences(PHRASE_WORDS)
        ranked = (phrases >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(phrases), dtype=np.uint64)
        lowest = _sliding_minimum(ranked, window - PHRASE_WORDS + 1) & np.uint64((1 << 30) - 1)
        at = np.flatnonzero(inside)
        new = np.ones(len(at), bool)
        new[1:] = (lowest[at[1:]] != lowest[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
        begin = np.flatnonzero(new)
        self.start = at[begin]  # index of the first window's first word
        self.count = np.diff(np.append(begin, len(at)))
        self.text = text[self.start]
        self.phrase = phrases[lowest[self.start].astype(np.int64)]
        place = np.arange(len(at)) - np.repeat(begin, self.count)
        odd = (2 * place + 1).astype(np.uint64)  # so that the order of the windows counts
        self.body = mix(np.add.reduceat(mix(windows[at]) * odd, begin))


def _segments(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, texts in slices(batch.column(1)):
                found = Segments(texts, window)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[at + found.text], "start": (found.start - found.first[found.text]).astype(np.int32),
                    "count": found.count.astype(np.int32), "phrase": found.phrase.view(np.int64), "body": found.body.view(np.int64),
                })

    return docs.mapInArrow(cut, "doc_id bigint, start int, count int, phrase bigint, body bigint")


def _windows_to_compare(docs: DataFrame, window: int, wanted: np.ndarray) -> DataFrame:
    """doc_id, start and hash of the windows in segments that ``wanted`` may hold."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, texts in slices(batch.column(1)):
                found = Segments(texts, window)
                chosen = bloom.contains(shared.value, ids[at + found.text] ^ found.body.view(np.int64))
                count = found.count[chosen]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                word = np.repeat(found.start[chosen], count) + step
                text = np.repeat(found.text[chosen], count)
                yield pa.RecordBatch.from_pydict({"doc_id": ids[at + text], "start": (word - found.first[text]).astype(np.int32),
                                                  "h": found.windows[word].view(np.int64)})

    return docs.mapInArrow(pick, "doc_id bigint, start int, h bigint")


def repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where windows of ``window`` words occur that also start elsewhere.

    Columns: doc_id, start (word position of the first window) and count (of
    neighbouring windows); each such window is found exactly once. doc_id must
    be unique. Segments whose whole content recurs are settled by counting
    them. Single windows are compared only where one phrase occurs in segments
    of different content, which is near the ends of repeated passages, and of
    equal segments one is enough for that.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id is not null and text is not null")
    segments = materialize(_segments(docs, window), "segments")
    bodies = materialize(
        segments.groupBy("body").agg(F.count(F.lit(1)).alias("n"), F.min("phrase").alias("phrase"), F.min("doc_id").alias("doc_id")),
        "segment-contents",
    )
    varied = bodies.groupBy("phrase").agg(F.count(F.lit(1)).alias("contents")).filter("contents > 1").select("phrase")
    compare = materialize(bodies.join(varied, "phrase", "left_semi").select("doc_id", "body"), "segments-to-compare")

    wanted = bloom.build(compare.select(F.col("doc_id").bitwiseXOR(F.col("body")).alias("h")), compare.count())
    windows = materialize(_windows_to_compare(docs, window, wanted), "windows")
    again = windows.groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("h")
    single = windows.join(materialize(again, "repeated-windows"), "h").select("doc_id", "start", F.lit(1).alias("count"))
    whole = materialize(bodies.filter("n > 1").select("body"), "repeated-segments")
    return segments.join(whole, "body").select("doc_id", "start", "count").union(single)


def remove_repeated(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    One row per document: doc_id, n_words, n_removed and text (the words that
    stay, joined by one space). Words are split at ASCII white space and
    compared as they are. A null or empty text has no words; texts shorter
    than a window stay whole; an empty table gives no rows. Repeats within one
    document count too.
    """
    ranges = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("found"))
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").join(ranges, "doc_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                out = []
                for text, found in zip(texts.cast(pa.binary()), batch.column(2).slice(at, len(texts)), strict=True):
                    words = (text.as_py() or b"").split()
                    total = len(words)
                    if found.is_valid:
                        change = np.zeros(total + 1, np.int64)
                        start, count = (found.values.field(k).to_numpy() for k in (0, 1))
                        np.add.at(change, start, 1)
                        np.add.at(change, start + count + window - 1, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    out.append((total, total - len(words), b" ".join(words).decode()))
                kinds = (pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), *columns], ["doc_id", "n_words", "n_removed", "text"])

    return rows.mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")
