"""Bloom filters of 64-bit hashes, built by Spark tasks and merged on executors."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.shingles import mix

#: Bits that each hash sets, and filter bits per hash.
PROBES, BITS_PER_HASH = 4, 12
#: Most filter bits (32 MB), so that a filter may always be broadcast. With
#: more hashes than fit, more rows pass the filter; none is ever lost.
MOST_BITS = 1 << 28
#: Bits of a filter segment, the unit in which tasks merge their filters.
SEGMENT_BITS = 1 << 18
#: Groups in which the filters of all tasks are merged before the last merge.
PARTS = 8
SCHEMA = "segment int, part int, seen binary, again binary"


def positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Filter positions of each hash, one row per probe."""
    steps = np.arange(PROBES, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return mix(hashes.astype(np.uint64)[None, :] + steps) & np.uint64(bits - 1)


def contains(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter."""
    at = positions(hashes, len(packed) * 8)
    return (packed[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).all(axis=0)


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """Merge filter segments: a bit set in two of them has been hit again."""
    seen = again = np.zeros(SEGMENT_BITS // 8, np.uint8)
    for one, two in zip(group.seen, group.again, strict=True):
        one, two = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (one, two))
        again = again | two | (seen & one)
        seen = seen | one
    packed = [zlib.compress(x.tobytes(), 1) for x in (seen, again)]
    return pd.DataFrame([(group.segment.iloc[0], 0, *packed)], columns=["segment", "part", "seen", "again"])


def build(hashes: DataFrame, rows: int, repeated: bool = False) -> np.ndarray:
    """Packed bits of a filter over column ``h`` (bigint, never null).

    With ``repeated``, the filter holds the hashes that occur more than once:
    each task keeps one filter of bits that it has set and one of bits set
    again, and merging adds the bits that two tasks have set. A hash that
    occurs twice has all its bits in the second filter, so none is missed.
    """
    bits = SEGMENT_BITS
    while bits < min(MOST_BITS, rows * BITS_PER_HASH):
        bits *= 2

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        part = 0
        for batch in batches:
            if len(batch):
                part = int(batch.h.iloc[0]) & (PARTS - 1)
            for probe in positions(batch.h.to_numpy(np.int64), bits):
                at, n = np.unique(probe, return_counts=True)
                byte, bit = (at >> np.uint64(3)).astype(np.int64), np.uint8(128) >> (at & np.uint64(7)).astype(np.uint8)
                twice = (seen[byte] & bit > 0) | (n > 1)
                np.bitwise_or.at(again, byte[twice], bit[twice])
                np.bitwise_or.at(seen, byte, bit)
        size = SEGMENT_BITS // 8
        for k in range(bits // SEGMENT_BITS):
            one, two = (x[k * size : (k + 1) * size] for x in (seen, again))
            if one.any():
                packed = [zlib.compress(x.tobytes(), 1) for x in (one, two)]
                yield pd.DataFrame([(k, part, *packed)], columns=["segment", "part", "seen", "again"])

    parts = hashes.select("h").mapInPandas(fill, SCHEMA).groupBy("segment", "part").applyInPandas(_merge, SCHEMA)
    merged = parts.groupBy("segment").applyInPandas(_merge, SCHEMA)
    result = np.zeros(bits // 8, np.uint8)
    size = SEGMENT_BITS // 8
    for row in merged.select("segment", F.col("again" if repeated else "seen").alias("bits")).toLocalIterator():
        result[row.segment * size : (row.segment + 1) * size] = np.frombuffer(zlib.decompress(bytes(row.bits)), np.uint8)
    return result


def may_contain(df: DataFrame, packed: np.ndarray, h: Column) -> Column:
    """Boolean column: whether hash ``h`` of ``df`` may be in the filter."""
    shared = df.sparkSession.sparkContext.broadcast(packed)

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(contains(shared.value, hashes.to_numpy(np.int64)))

    return test(h)
