"""Language identification of whole texts that may mix languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.shingles import slices

#: First code point of each range of scripts; letters from one start to the
#: next are taken as one script. Latin is the range from 0.
SCRIPT_STARTS = (0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1E00, 0x1F00, 0x2000,
                 0x3040, 0x3400, 0xAC00, 0xD7B0)
#: Ranges that continue the script of an earlier one: Latin and Greek extended.
SAME_SCRIPT = {0x1E00: 0, 0x1F00: 0x370}
#: Letter triples are counted in this many cells.
CELLS = 1 << 17
#: Log-likelihood that a change of language within a text costs.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that holds this share of its letters.
SCRIPT_SHARE = 0.01


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log-probability of each letter triple, one column per language.
    triples: np.ndarray
    #: Score that a language gets for a word of a script: 0, or a large
    #: negative value where the language does not use that script.
    scripts: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _script(codes: np.ndarray) -> np.ndarray:
    starts = np.array(SCRIPT_STARTS)
    same = np.array([SCRIPT_STARTS.index(SAME_SCRIPT.get(s, s)) for s in SCRIPT_STARTS])
    return same[np.searchsorted(starts, codes, "right") - 1]


def _lower(text: str) -> str:
    """``text`` in lower case with every character in its place; the few whose
    lower case is longer stay as they are."""
    lowered = text.lower()
    if len(lowered) == len(text):
        return lowered
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


class LetterWords:
    """Words (runs of letters) of some texts: the triple cell of each letter,
    the first letter of each word, and the first word of each text."""

    def __init__(self, texts: list[str]):
        lowered = [_lower(t) for t in texts]
        codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        at = np.flatnonzero(letter)
        held = np.where(letter, codes, 0).astype(np.uint64)
        before = np.concatenate([[np.uint64(0)], held[:-1]])[at]
        after = np.concatenate([held[1:], [np.uint64(0)]])[at]
        triple = (before * np.uint64(0x9E3779B1) + held[at]) * np.uint64(0x85EBCA77) + after * np.uint64(0xC2B2AE3D)
        self.cells = ((triple * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)
        self.word = np.flatnonzero(before == 0)  # index of the first letter of each word
        self.script = _script(codes[at[self.word]])
        self.position = at[self.word]
        ends = np.cumsum([len(t) + 1 for t in lowered])
        self.first = np.searchsorted(self.position, np.concatenate([[0], ends]))
        self.text_start = np.concatenate([[0], ends])

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        columns = [np.add.reduceat(column[self.cells], self.word) for column in model.triples.T]
        return np.stack(columns, axis=1) + model.scripts[self.script]


def fit_languages(docs: DataFrame, most_rows: int = 20_000) -> LanguageModel:
    """Learn letter triples and scripts from columns text and lang.

    Rows without text or lang are left out. About ``most_rows`` rows, spread
    evenly by a hash of the text, are used; more do not change the model
    noticeably.
    """
    labelled = docs.filter("lang is not null and text is not null")
    rows = max(1, labelled.select("lang").count())
    share = int(min(1.0, most_rows / rows) * 1_000_000)
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                words = LetterWords(list(texts))
                counts = found.setdefault(lang, np.zeros(CELLS + len(SCRIPT_STARTS), np.int64))
                counts[:CELLS] += np.bincount(words.cells, minlength=CELLS)
                counts[CELLS:] += np.bincount(words.script, minlength=len(SCRIPT_STARTS))
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "cell": at, "n": counts[at]})

    counts = sample.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    frame = counts.toPandas()  # at most CELLS rows and a few for each language
    languages = sorted(frame.lang.unique())
    table = np.zeros((CELLS + len(SCRIPT_STARTS), len(languages)))
    table[frame.cell, [languages.index(x) for x in frame.lang]] = frame.n
    triples = table[:CELLS] + 0.1
    used = table[CELLS:] / np.maximum(1, table[CELLS:].sum(axis=0)) >= SCRIPT_SHARE
    used[~used.any(axis=1)] = True  # a script that no language is known to use rules none out
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                         np.where(used, 0, -1000).astype(np.float32))


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi: the labels of the words of each text that maximize the sum of
    their scores less ``penalty`` for each change of label.

    Text i has the words first[i] to first[i + 1]. If no other label gains
    over ``penalty`` on any stretch of a text, its best single label is
    optimal, which settles most texts at once. The others run side by side.
    """
    sizes = np.diff(first)
    texts = np.flatnonzero(sizes)
    labels = np.zeros(len(scores), np.int64)
    if not len(texts):
        return labels
    starts = first[texts]
    single = np.add.reduceat(scores.astype(np.float64), starts).argmax(axis=1)
    labels[:] = np.repeat(single, sizes[texts])
    gain = np.zeros(len(texts))
    own = np.take_along_axis(scores, labels[:, None], 1)
    owner = np.repeat(np.arange(len(texts)), sizes[texts])
    for k in range(scores.shape[1]):
        total = np.cumsum(scores[:, k].astype(np.float64) - own[:, 0])
        before = np.concatenate([[0.0], total[:-1]])
        drop = owner * (np.ptp(total) + 1.0)  # each text lies below all earlier ones, so the minimum starts anew
        gain = np.maximum(gain, np.maximum.reduceat(total - drop - np.minimum.accumulate(before - drop), starts))
    mixed = np.flatnonzero(gain > penalty)
    mixed = mixed[np.argsort(-sizes[texts[mixed]], kind="stable")]
    if not len(mixed):
        return labels
    start, size = starts[mixed], sizes[texts[mixed]]
    longest = size[0]
    running = np.searchsorted(-size, -np.arange(longest), "left")  # texts with more than t words
    came = np.zeros(scores.shape, np.int32)
    value = np.zeros((len(mixed), scores.shape[1]))
    for t in range(longest):
        k = running[t]
        top = value[:k].argmax(axis=1)
        switched = value[np.arange(k), top] - penalty * (t > 0)
        stay = value[:k] >= switched[:, None]
        came[start[:k] + t] = np.where(stay, np.arange(scores.shape[1]), top[:, None])
        value[:k] = np.where(stay, value[:k], switched[:, None]) + scores[start[:k] + t]
    now = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = running[t]
        labels[start[:k] + t] = now[:k]
        now[:k] = came[start[:k] + t, now[:k]]
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label the language spans of every whole text.

    One row per document: doc_id, lang_pred (the language of most words),
    score (its share of the words) and spans (start, end, lang; in code
    points, from the first letter of a span to the start of the next). A text
    that is null or has no letter gets 'und', score 0 and no spans. If the
    model knows no language, all texts get 'und'. Repeated rows get
    a row each; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("spans", span)])

    def label(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        model, words, rows = shared.value, LetterWords(texts), []
        known = len(model.languages) > 0
        labels = best_labels(words.scores(model), words.first) if known and len(words.word) else np.zeros(0, int)
        change = np.flatnonzero(np.diff(labels)) + 1
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if a == b or not known:
                rows.append(("und", 0.0, []))
                continue
            votes = np.bincount(labels[a:b], minlength=len(model.languages))
            top = int(votes.argmax())
            cuts = [a, *change[np.searchsorted(change, a, "right") : np.searchsorted(change, b)]]
            begins = [int(words.position[c] - words.text_start[i]) for c in cuts] + [len(texts[i])]
            rows.append((model.languages[top], votes[top] / (b - a),
                         [(s, e, model.languages[labels[c]]) for c, s, e in zip(cuts, begins, begins[1:], strict=False)]))
        return pa.record_batch([ids, *(pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), list(schema)[1:], strict=True))], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1), 1 << 20):
                yield label(batch.column(0).slice(at, len(part)), [t or "" for t in part.to_pylist()])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part
