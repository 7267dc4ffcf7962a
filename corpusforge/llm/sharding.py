"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time.
ROWS_PER_CHUNK = 10_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key. When a shard is appended, a key either stays
    or moves to the new shard."""
    key = keys.astype(np.uint64)
    shard = np.zeros(len(key), np.int64)
    to = np.zeros(len(key), np.int64)
    active = np.arange(len(key))
    while len(active):
        shard[active] = to[active]
        key[active] = key[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (key[active] >> np.uint64(33)).astype(np.float64) + 1
        to[active] = ((shard[active] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        active = active[to[active] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number, from 0, of a key of any type; all null keys share one."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in a shard and number the rows of each shard.

    Columns: doc_id, size (UTF-8 bytes of the text, plus 1), text_crc32,
    shard, slot (gapless from 0 within the shard), grown_shard (the shard once
    one more is appended). A null text counts as empty, a null doc_id is a key
    like any other, repeated rows get slots of their own, and an empty table
    gives no rows. Only these narrow columns are shuffled.
    """
    chunks = max(1, -(-docs.count() // (shards * ROWS_PER_CHUNK)))
    chunk = F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.lit(chunks)).cast("int").alias("chunk")
    placed = docs.select("doc_id", shard_of(F.col("doc_id"), shards).alias("shard"), chunk)
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "chunk")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        chunk,
    )
    order = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(order))
        .join(offsets, ["shard", "chunk"])
        .select(
            "doc_id", "size", "text_crc32", "shard",
            (F.col("offset") + F.col("place") - 1).cast("bigint").alias("slot"), "grown_shard",
        )
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write all columns of ``docs`` under ``path``, one folder per shard."""
    docs.withColumn("shard", shard_of(F.col("doc_id"), shards)).write.partitionBy("shard").parquet(path)
