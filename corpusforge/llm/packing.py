"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.shingles import slices, text_buffer
from corpusforge.sources.tables import materialize

#: Sequences that one task fills; more make less waste at a task's end.
SEQUENCES_PER_TASK = 16_384
#: Bins that stay open at a time in a task: enough for all it fills, as a bin
#: that closes early stays partly empty.
OPEN_BINS = 2 * SEQUENCES_PER_TASK
#: Strings whose ids a worker keeps; the longest one that it keeps.
STRINGS_KEPT, STRING_CHARS = 500_000, 40
#: Bytes of text that are cut and looked up at a time.
SLICE_BYTES = 1 << 23
_SPACE, _LETTER, _SIGN = np.zeros((3, 256), bool)
_SPACE[[32, *range(9, 14)]] = True
_LETTER[[*ascii_letters.encode()]] = True
_SIGN[[*(set(punctuation.encode()) - set(b"<|>[]_-"))]] = True  # those stand in special tokens


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}


def cut_strings(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Short strings that make up the texts, and the first one of each text
    with the end of the last. A string starts at white space and where an ASCII
    letter meets a sign, so that a word is the same before a comma or a stop."""
    data, offsets = text_buffer(texts)
    starts = np.zeros(len(data) + 1, bool)
    space = _SPACE[data]
    starts[1:-1] = (space[1:] & ~space[:-1]) | (_LETTER[data[:-1]] & _SIGN[data[1:]])
    starts[offsets] = True
    at = np.flatnonzero(starts)
    strings = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    return strings, np.searchsorted(at, offsets)


def encode_texts(definition: str, texts: pa.Array) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit values; null is empty.

    For tokenizers that treat white space only as a separator and never join a
    letter to a sign after it: each string between such places is encoded once
    per worker and then looked up.
    """
    tokenizer, known = _tokenizer(definition)
    for _, part in slices(texts, SLICE_BYTES):
        strings, first = cut_strings(part)
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [s for s in distinct if s not in known]
        if len(known) + len(new) > STRINGS_KEPT:  # keep those that are still in use
            used = {s: known[s] for s in distinct if s in known}
            known.clear()
            known.update(used)
        for i in range(0, len(new), 10_000):
            some = new[i : i + 10_000]
            for string, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                ids = found.ids
                known[string] = struct.pack(f"<{len(ids)}I", *ids)
        ids = pa.array(map(known.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[first].tolist() if len(ids) else [0] * len(first)
        data = memoryview(ids.buffers()[2] or b"")
        yield from (bytes(data[a:b]) for a, b in pairwise(ends))
        for string in new:
            if len(string) > STRING_CHARS:
                del known[string]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenize each document, end it with ``end_id``, and cut those longer
    than ``capacity``: doc_id, piece, start, length, ids_crc32."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(definition.value, batch.column(1)), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)
        pa.default_memory_pool().release_unused()  # the worker stays, and later steps need the room

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


class OpenBins:
    """A fixed number of open bins. Bit f of ``free`` is set when a bin with f
    free places is open, so the tightest fit is the lowest bit from the
    wanted length up."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.count, self.made = capacity, most, 0, 0
        self.free = 0
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        bins = self.bins[free]
        found = bins.pop()
        if not bins:
            self.free &= ~(1 << free)
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for an item of this length."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            chosen = self._take(free)
        else:
            if self.count == self.most:  # the fullest closes
                self._take((self.free & -self.free).bit_length() - 1)
            free, chosen = self.capacity, self.made
            self.made += 1
        if left := free - length:
            self.bins[left].append(chosen)
            self.free |= 1 << left
            self.count += 1
        return chosen, self.capacity - free


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, open_bins: int = OPEN_BINS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens
    as online best fit with ``open_bins`` open bins finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Only documents longer than a sequence are cut. A null or empty
    text is one end token; repeated rows are packed each; an empty table gives
    no rows. Each task fills about ``SEQUENCES_PER_TASK`` sequences. Its pieces
    arrive longest first, so short ones fill the gaps, and in a fixed order,
    so a repeated task gives the same result.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, capacity), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, round(total / capacity / SEQUENCES_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.record_batch(
                [*batch.columns, pa.array([first + b for b, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    return (
        pieces.repartition(tasks, "doc_id", "piece")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
        .mapInArrow(pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    )
