"""Search for benchmark items in training documents."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from corpusforge.llm.groups import rows_by_id

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.?!](?=\s)|\n")
#: Items that one index holds. More items are searched for in blocks of this
#: size, each with a pass over the documents.
ITEMS_PER_INDEX = 2_000
#: BM25 parameters; postings in a block that share one upper bound; items in a
#: range whose bounds rule out most passages before any list is walked.
K1, B, BLOCK, RANGE = 1.2, 0.75, 64, 4
#: Words of the sequences that question and answer are compared by.
SHINGLE = 5


@dataclass
class Postings:
    """Items that hold a term, in order, with the term's score in each."""

    items: list[int] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    block_most: list[float] = field(default_factory=list)
    most: float = 0.0
    row: int = 0


class BlockMaxIndex:
    """Inverted index of test items for BM25 search with a score threshold.

    Scores are shares of the score that an item gets for its own words, so one
    threshold suits short and long items. Bounds are tightest when items of
    like length stand together. With ``threshold``, no single word of an item
    decides whether it is reached: where the heaviest word weighs more than
    the threshold leaves open, scores are raised by ``scale`` to make up for it.
    """

    def __init__(self, items: Iterable[list[str]], threshold: float | None = None):
        counts = [Counter(words) for words in items]
        held = Counter(term for c in counts for term in c)
        mean = sum(map(Counter.total, counts)) / max(1, len(counts))
        self.terms: dict[str, Postings] = defaultdict(Postings)
        self.scale: list[float] = []
        for item, words in enumerate(counts):
            damping = K1 * (1 - B + B * words.total() / mean) if mean else K1
            weights = {t: math.log(1 + (len(counts) - held[t] + 0.5) / (held[t] + 0.5)) * n * (K1 + 1) / (n + damping)
                       for t, n in words.items()}
            total = whole = sum(weights.values())
            if threshold and len(weights) > 1:
                whole = min(total, (total - max(weights.values())) / threshold * (1 - 1e-9))
            self.scale.append(total / whole if whole else 1.0)
            for term, weight in weights.items():
                self.terms[term].items.append(item)
                self.terms[term].scores.append(weight / whole)
        self.terms = dict(self.terms)
        for p in self.terms.values():
            p.block_most = [max(p.scores[i : i + BLOCK]) for i in range(0, len(p.scores), BLOCK)]
            p.most = max(p.block_most)
        self.ranges = np.zeros((len(self.terms), len(counts) // RANGE + 1), np.float32)
        for row, p in enumerate(self.terms.values()):
            p.row = row
            np.maximum.at(self.ranges[row], np.array(p.items) // RANGE, np.array(p.scores, np.float32))

    def may_reach(self, rows: list[int], threshold: float) -> bool:
        """Whether the bounds of any range of items allow the threshold."""
        return bool(self.ranges[rows].sum(axis=0).max() >= threshold - 1e-4)

    def search(self, found: Iterable[Postings], threshold: float) -> list[tuple[int, float]]:
        """All items whose score for these terms reaches ``threshold``.

        Block-max WAND: the lists are kept in order of their next item. The
        pivot is the first item that the bounds of the lists up to it allow;
        its lists' block bounds then decide whether it is scored or skipped.
        """
        lists = [[p.items[0], 0, p] for p in found]
        results = []
        while lists:
            lists.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for cursor in lists:
                bound += cursor[2].most
                if bound >= threshold:
                    pivot = cursor[0]
                    break
            if pivot is None:
                break
            moved = [c for c in lists if c[0] <= pivot]
            blocks = [bisect_left(c[2].items, pivot, c[1]) // BLOCK for c in moved]
            most = sum(c[2].block_most[b] for c, b in zip(moved, blocks, strict=True) if b < len(c[2].block_most))
            if most < threshold:  # no item before the end of the nearest block can reach it
                ends = [c[2].items[min(len(c[2].items), (b + 1) * BLOCK) - 1] for c, b in zip(moved, blocks, strict=True)]
                to = min([e for e in ends if e >= pivot] + [c[0] - 1 for c in lists if c[0] > pivot], default=pivot) + 1
                to = max(to, pivot + 1)
            else:
                to, score = pivot + 1, 0.0
                for c in moved:
                    at = bisect_left(c[2].items, pivot, c[1])
                    if at < len(c[2].items) and c[2].items[at] == pivot:
                        score += c[2].scores[at]
                if score >= threshold:
                    results.append((pivot, score))
            for c in moved:
                c[1] = bisect_left(c[2].items, to, c[1])
                c[0] = c[2].items[c[1]] if c[1] < len(c[2].items) else -1
            lists = [c for c in lists if c[0] >= 0]
        return results


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    size = min(SHINGLE, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def split_item(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and of its answer, the last sentence. An
    item of one sentence is all question. Sentences end at a line's end, or at
    '.', '?' or '!' before white space."""
    body = text.rstrip()
    cut = max((m.end() for m in SENTENCE_END.finditer(body)), default=0)
    question, answer = WORD.findall(body[:cut].lower()), WORD.findall(body[cut:].lower())
    return (question, answer) if question else (answer, [])


def _held(part: set[tuple[str, ...]], words: list[str], cache: dict[int, set[tuple[str, ...]]]) -> float:
    """Share of a part's word sequences that a passage holds."""
    if not part:
        return 1.0
    size = len(next(iter(part)))
    if size not in cache:
        cache[size] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    return len(part & cache[size]) / len(part)


def _spare(words: int, overlap: float) -> int:
    """Words of a part that may differ: the share that ``overlap`` leaves, or
    one if at least two others remain to tell the part by."""
    return max(int((1 - overlap) * words + 1e-9), int(words > 2))


def _edits(part: np.ndarray, passage: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each place in a passage, the fewest changed, missing or added words
    with which the part ends there; ``start`` has the cost of each beginning."""
    places, row = np.arange(len(passage) + 1), start
    for word in part:
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (passage != word))
        row = np.minimum.accumulate(step - places) + places
    return row


def _edited(question: list[str], answer: list[str], words: list[str], overlap: float) -> tuple[float, float]:
    """Shares of the question's and of the answer's words that stand in order
    in a passage, the answer at most SHINGLE words behind the question; 0 for
    a part with more changes than it may have."""
    ids = {w: i for i, w in enumerate(dict.fromkeys(question + answer))}
    passage = np.array([ids.get(w, -1) for w in words], np.int64)
    ends = _edits(np.array([ids[w] for w in question], np.int64), passage, np.zeros(len(words) + 1, np.int64))
    near = ends <= _spare(len(question), overlap)
    if not near.any():
        return 0.0, 0.0
    first = 1 - int(ends.min()) / len(question)
    if not answer:
        return first, 1.0
    for _ in range(SHINGLE):
        near[1:] |= near[:-1].copy()
    start = np.where(near, 0, len(question) + len(answer) + len(words))
    least = int(_edits(np.array([ids[w] for w in answer], np.int64), passage, start).min())
    return first, 1 - least / len(answer) if least <= _spare(len(answer), overlap) else 0.0


def benchmark_matches(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8,
                      least_words: int = 8) -> DataFrame:
    """Documents that hold a benchmark item.

    ``items`` has item_id and text. Each document is cut into overlapping
    passages, long enough that an item lies whole in one of them. Every
    passage is a query to the index of items; all items that reach
    ``threshold`` of their own score, or all of it but one word's, are checked.
    They count if the passage holds their question and their answer: at least
    ``overlap`` of the part's word 5-grams, or its words in order with at most
    the other share changed. In a part of three words or more, one may always
    be changed.

    One row per document and item: doc_id, item_id, score, question_overlap
    and answer_overlap of the best passage. Items with fewer than
    ``least_words`` words count only where all their words stand in one
    unbroken sequence. Items without words, or null, are left out; repeated items are found each; documents that are null or empty hold
    nothing. No items, or no documents, give no rows.
    """
    item_type = "bigint" if isinstance(items.schema["item_id"].dataType, IntegralType) else "string"
    schema = f"doc_id bigint, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    blocks = max(1, -(-items.count() // ITEMS_PER_INDEX))
    numbered = items.select(F.col("item_id").cast(item_type), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Empty, and made without Python: workers that only hand over no rows would take memory beside those that search.
    result = docs.sparkSession.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, schema.split(", "))))
    for block in range(blocks):
        held = [(r.item_id, r.text) for r in numbered.filter(F.col("block") == block).sort("item_id", "text").collect()]
        held = [(i, t) for i, t in held if WORD.search(t or "")]
        held.sort(key=lambda item: len(WORD.findall(item[1])))
        if held:
            result = result.union(_search(rows, held, schema, threshold, overlap, least_words))
    return result


def _search(docs: DataFrame, items: list[tuple], schema: str, threshold: float, overlap: float, least_words: int) -> DataFrame:
    """Matches of items that are sorted by their number of words."""
    words = [WORD.findall(text.lower()) for _, text in items]
    short: dict[int, dict[tuple[str, ...], list]] = defaultdict(lambda: defaultdict(list))
    while words and len(words[0]) < least_words:
        sequence = tuple(words.pop(0))
        short[len(sequence)][sequence].append(items[0][0])
        items = items[1:]
    parts = [split_item(text) for _, text in items]
    longest = max(map(len, words), default=0)
    step = longest + _spare(longest, overlap)  # an edited item may have more words
    shared = docs.sparkSession.sparkContext.broadcast((BlockMaxIndex(words, threshold), parts, [i for i, _ in items], {n: dict(s) for n, s in short.items()}))

    def whole(words: list[str]) -> Iterator[tuple]:
        for size, sequences in shared.value[3].items():
            for sequence in sequences.keys() & set(zip(*(words[i:] for i in range(size)), strict=False)):
                yield from ((item, 1.0, 1.0, 1.0) for item in sequences[sequence])

    def match(words: list[str]) -> Iterator[tuple]:
        index, parts, ids, _ = shared.value
        postings = list(map(index.terms.get, words))
        best: dict[int, tuple[float, float, float]] = {}
        for at in range(0, max(1, len(words) - step) if parts else 0, max(1, step)):
            found = {p.row: p for p in postings[at : at + 2 * step] if p is not None}
            if not found or not index.may_reach(list(found), threshold):
                continue
            cache: dict[int, set[tuple[str, ...]]] = {}
            passage = words[at : at + 2 * step]
            for item, score in index.search(found.values(), threshold):
                held = [_held(_shingles(part), passage, cache) for part in parts[item]]
                if min(held) < overlap:
                    edited = _edited(*parts[item], passage, overlap)
                    if not all(a >= overlap or b for a, b in zip(held, edited, strict=True)):
                        continue
                    held = list(map(max, held, edited))
                best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score / index.scale[item], *held))
        return ((ids[item], *values) for item, values in best.items())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = WORD.findall((text.as_py() or "").lower())
                out += [(doc_id, *row) for row in chain(whole(words), match(words))]
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in out])

    names = [part.split()[0] for part in schema.split(", ")]
    return docs.mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item; rows
    without doc_id are searched like all others."""
    return rows_by_id(docs, lambda rows: benchmark_matches(rows, items), keep=False)
