"""Exact deduplication that shuffles only rows whose hash may be repeated."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm import bloom
from corpusforge.llm.groups import attach_group, rows_by_id
from corpusforge.sources.tables import fresh_dir, materialize


def text_hashes(docs: DataFrame) -> DataFrame:
    """doc_id and text_sha256 of each text with A-Z in lower case; a null
    text counts as empty."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).fill_null(b"")
            found = [hashlib.sha256(t.as_py().lower()).hexdigest() for t in texts]  # bytes: only A-Z change
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], ["doc_id", "text_sha256"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashes, "doc_id bigint, text_sha256 string")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group equal texts (A-Z and a-z count as equal) and keep the row with
    the largest doc_id of each group.

    A first pass over the hashes builds a Bloom filter of those that occur
    again. In the second pass only rows that pass it are shuffled to find
    their group; all others pass straight through. With more rows than one
    filter tells apart, the hashes are split into ranges, which take their
    turns with a filter each.

    One row per document, dropped ones too: doc_id, keep_id, group_size, kept,
    text_sha256. A null text counts as empty; an empty table gives no rows.
    Rows that share the largest doc_id of a group are all marked as kept,
    since nothing tells them apart.
    """
    rows = docs.count()
    ranges = max(1, -(-rows * bloom.BITS_PER_HASH // bloom.MOST_BITS))
    path = fresh_dir(docs.sparkSession, "text-hashes")
    hashed = text_hashes(docs).withColumn("h", F.xxhash64("text_sha256")).withColumn("range", F.pmod("h", F.lit(ranges)))
    hashed.write.partitionBy("range").parquet(path)
    parts = []
    for k in range(ranges):
        part = docs.sparkSession.read.schema("doc_id bigint, text_sha256 string, h bigint").parquet(f"{path}/range={k}") if rows else hashed.drop("range")
        repeated = bloom.build(part, -(-rows // ranges), repeated=True)
        part = part.withColumn("maybe", bloom.may_contain(part, repeated, F.col("h"))).drop("h")
        parts.append(part if ranges == 1 else materialize(part, "marked-hashes"))
    marked = reduce(DataFrame.unionByName, parts)
    once = marked.filter(~F.col("maybe")).select(
        "doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")
    )
    maybe = marked.filter("maybe").drop("maybe")
    groups = materialize(
        maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "equal-texts",
    )
    together = attach_group(maybe, groups, "text_sha256", "group_size", rows)
    return once.unionByName(together).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that ``exact_duplicates`` keeps. Of
    equal texts without doc_id one stays too."""
    return rows_by_id(docs, lambda rows: exact_duplicates(rows).filter("kept"), keep=True)
