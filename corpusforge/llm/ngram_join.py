"""Near-duplicate documents by an exact Jaccard join over word 5-grams.

The documents-by-n-grams incidence matrix is multiplied with its transpose in
blocks of n-grams, over only those entries that a qualifying pair must share.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm import bloom
from corpusforge.llm.groups import attach_group, components, rows_by_id
from corpusforge.llm.shingles import Words, shingle_sets, slices
from corpusforge.sources.tables import broadcast_if_small, materialize

#: N-grams are counted in this many cells (4 MB) to tell common ones from rare.
CELLS = 1 << 20
CELLS_PER_SEGMENT = 1 << 16
#: Most pairs of text keys that are broadcast; above, the join is shuffled.
BROADCAST_PAIRS = 1_000_000


def common_cells(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Class of each cell of the 64-bit values that ``hashes`` finds in the
    batches of ``rows``: the higher, the more common."""
    schema = "segment int, part int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, part = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for found in hashes(batch):
                cells = (found & np.uint64(CELLS - 1)).astype(np.int64)
                part = int(cells[0]) % 64 if len(cells) else part
                counts += np.bincount(cells, minlength=CELLS)
        blocks = counts.reshape(-1, CELLS_PER_SEGMENT)
        used = [k for k in range(len(blocks)) if blocks[k].any()]
        yield pa.RecordBatch.from_pydict({
            "segment": pa.array(used, pa.int32()), "part": pa.array([part] * len(used), pa.int32()),
            "counts": pa.array([zlib.compress(blocks[k].tobytes(), 1) for k in used], pa.binary()),
        })

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(x), np.int64) for x in group.counts)
        return pd.DataFrame([(group.segment.iloc[0], 0, zlib.compress(total.tobytes(), 1))], columns=["segment", "part", "counts"])

    merged = rows.mapInArrow(count, schema).groupBy("segment", "part").applyInPandas(add, schema)
    counts = np.zeros((CELLS // CELLS_PER_SEGMENT, CELLS_PER_SEGMENT))
    for row in merged.groupBy("segment").applyInPandas(add, schema).toLocalIterator():  # CELLS numbers in all
        counts[row.segment] = np.frombuffer(zlib.decompress(bytes(row.counts)), np.int64)
    return np.minimum(255, 6 * np.log2(counts.ravel() + 1)).astype(np.uint8)


def rarity_classes(docs: DataFrame, n: int, fold_case: bool = True) -> np.ndarray:
    """Rarity class of each cell of n-gram hashes, counted over all texts:
    the higher, the more common."""

    def ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (Words(texts, fold_case).sequences(n) for _, texts in slices(batch.column(0)))

    return common_cells(docs.select("text"), ngrams)


def _entries(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, key (of the word sequence), size (of the n-gram set) and the
    rarest n-grams of each text: two sets that are similar enough share at
    least one of theirs."""
    rarity = docs.sparkSession.sparkContext.broadcast(rarity_classes(docs, n))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                keys, sizes, rarest = [], [], []
                for text, grams in zip(texts.cast(pa.binary()).fill_null(b""), shingle_sets(texts, n), strict=True):
                    sequence = b" ".join(text.as_py().lower().split())
                    keys.append(int.from_bytes(hashlib.blake2b(sequence, digest_size=8).digest(), "big", signed=True))
                    order = rarity.value[(grams & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64)
                    order = np.sort(order << np.uint64(56) | grams >> np.uint64(8))
                    sizes.append(len(grams))
                    needed = -(-percent * len(grams) // 100)  # a partner shares at least this many
                    rarest.append(order[: len(grams) - needed + 1].view(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(at, len(texts)), "key": pa.array(keys, pa.int64()),
                    "size": pa.array(sizes, pa.int64()), "grams": pa.array(rarest, pa.list_(pa.int64())),
                })

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        entries, "doc_id bigint, key bigint, size bigint, grams array<bigint>"
    )


def _similar(pairs: DataFrame, docs: DataFrame, first: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of text keys whose n-gram sets are similar enough.

    The text of a is found where it is scanned and sent to that of b, so it
    moves once. A Bloom filter keeps texts that no pair needs from moving.
    """
    ids = first.select("key", "doc_id")
    pairs = pairs.join(ids.toDF("a", "left_id"), "a").join(ids.toDF("b", "right_id"), "b")
    pairs = materialize(pairs, "pairs-to-compare")
    total = pairs.count()

    def texts(side: str) -> DataFrame:
        wanted = bloom.build(pairs.select(F.col(f"{side}_id").alias("h")), total)
        doc_id = F.col("doc_id").cast("bigint")
        return docs.filter(bloom.may_contain(docs, wanted, doc_id)).select(doc_id.alias(f"{side}_id"), F.col("text").alias(side))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, left in slices(batch.column(2)):
                right = batch.column(3).slice(at, len(left))
                good = []
                for x, y in zip(shingle_sets(left, n), shingle_sets(right, n), strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * shared >= percent * (len(x) + len(y) - shared))
                part = batch.slice(at, len(left)).select([0, 1])
                yield part.filter(pa.array(good, pa.bool_()))

    both = texts("left").join(broadcast_if_small(pairs, BROADCAST_PAIRS), "left_id").join(texts("right"), "right_id")
    return both.select("a", "b", "left", "right").mapInArrow(verify, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of
    at least ``percent`` hundredths, directly or through others.

    One row per document: doc_id, n_shingles (size of its set), component_id
    (smallest doc_id of its group). Words are split at ASCII white space and
    A-Z count as a-z. A text with fewer than n words has one n-gram, all its
    words; a text without words, or null, has none and stays alone. No
    qualifying link between different texts is lost:

    1. Each text is indexed under its rarest n-grams only, as many as its size
       demands. Equal texts have one key and count once. The rank of the first
       n-gram that two texts share bounds their overlap and so the size that a
       partner can have; entries without a partner of such a size are dropped.
    2. The text with the fewest n-grams of its own before a shared one is the
       hub of that n-gram's list. Each text is compared with the hub that it
       shares most lists with, which links most copies at linear cost.
    3. Only texts that still lie in different groups but share a list are then
       compared with each other, if their accumulated overlap allows it.
    """
    entries = materialize(_entries(docs.select("doc_id", "text"), n, percent), "rare-ngrams")
    first = materialize(
        entries.filter("size > 0").groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")),
        "distinct-texts",
    )
    # Sets of sizes x and y need an overlap of percent / (100 + percent) * (x + y).
    reach = F.floor((100 + percent) * (F.col("size") - F.col("rank")) / percent - F.col("size") + 1e-6)
    postings = entries.filter("size > 0").select("key", "size", F.posexplode("grams").alias("rank", "gram")).withColumn("reach", reach)
    lists = postings.groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.min("size").alias("least"))
    lists = materialize(lists.filter("low < high").select("gram", "least"), "shared-ngrams")
    shared = bloom.build(lists.select(F.col("gram").alias("h")), lists.count())
    member = postings.filter(bloom.may_contain(docs, shared, F.col("gram"))).join(lists, "gram").filter("reach >= least")
    member = member.groupBy("gram", "key").agg(*(F.min(c).alias(c) for c in ("size", "rank", "reach")))
    member = materialize(member, "ngram-lists")

    hubs = materialize(member.groupBy("gram").agg(F.min_by("key", "rank").alias("hub")), "hubs")
    stars = member.select("gram", "key").join(hubs, "gram").filter("key <> hub").groupBy("key", "hub").agg(F.count(F.lit(1)).alias("overlap"))
    stars = stars.groupBy("key").agg(F.max_by("hub", "overlap").alias("hub"))
    stars = stars.groupBy(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).agg(F.max("hub").alias("hub"))
    stars = materialize(stars, "hub-pairs")
    to_hub = stars.select(F.when(F.col("a") == F.col("hub"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("hub").alias("b"))
    links = materialize(_similar(to_hub, docs, first, n, percent), "hub-links")
    group = materialize(components(links), "hub-groups")

    grouped = member.join(group.withColumnRenamed("node", "key"), "key", "left")
    grouped = materialize(grouped.withColumn("component", F.coalesce("component", "key")), "grouped-lists")
    split = grouped.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("gram")
    open_lists = materialize(grouped.join(split, "gram", "left_semi"), "open-lists")
    x, y = open_lists.alias("x"), open_lists.alias("y")
    meet = F.expr("x.gram = y.gram and x.key < y.key and x.component <> y.component and x.size <= y.reach and y.size <= x.reach")
    most = F.count(F.lit(1)) + F.least(F.min("x.size") - F.max("x.rank"), F.min("y.size") - F.max("y.rank")) - 1
    rest = x.join(y, meet).groupBy(F.col("x.key").alias("a"), F.col("y.key").alias("b")).agg(
        most.alias("most"), (F.min("x.size") + F.min("y.size")).alias("sizes")
    )
    rest = rest.filter(F.col("most") * (100 + percent) >= F.col("sizes") * percent).select("a", "b").join(stars, ["a", "b"], "left_anti")
    rest = materialize(rest, "open-pairs")
    more = materialize(_similar(rest, docs, first, n, percent), "open-links")
    if not more.isEmpty():
        group = materialize(components(links.union(more)), "groups")

    named = first.join(group.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("members"))
    smallest = materialize(smallest, "group-names")
    per_text = materialize(
        attach_group(named.select("key", "component", "copies"), smallest, "component", "members", first.count()).select("key", "copies", "component_id"),
        "text-groups",
    )
    # Texts that stand alone are their own group and need no lookup.
    rows = entries.select("doc_id", "key", F.col("size").alias("n_shingles"))
    total = rows.count()
    found = attach_group(rows, per_text, "key", "copies", total)
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group: the
    one with the smallest doc_id. Rows without doc_id are compared like all
    others and come after those with an id below 2^62."""
    return rows_by_id(docs, lambda rows: near_duplicates(rows, n, percent).filter("doc_id = component_id"), keep=True)
