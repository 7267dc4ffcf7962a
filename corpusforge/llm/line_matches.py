"""Lines that nearly repeat an earlier line of the corpus, by their words.

An exact set-similarity join: the words of each line are put in order of rarity
and the line is filed under its first pairs of neighbours in that order. Lines
that are similar enough share such a pair; others hardly ever do, so that nearly
all entries are known to stand alone before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.llm import bloom
from corpusforge.llm.groups import attach_group
from corpusforge.llm.ngram_join import CELLS, common_cells
from corpusforge.llm.shingles import mix
from corpusforge.sources.tables import broadcast_if_small, fresh_dir, materialize

#: Most list entries that are broadcast; above, the join is shuffled.
BROADCAST_ROWS = 500_000
#: What stands between words: all but letters, combining marks and digits.
GAP = r"[^\p{L}\p{M}\p{Nd}]+"
_PAIR_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0) and text of every line."""
    rows = docs.filter("doc_id is not null")
    return rows.select(F.col("doc_id").cast("bigint"), F.posexplode(F.split("text", "\n")).alias("line", "text"))


def _word_sets(docs: DataFrame) -> DataFrame:
    """doc_id, line, words (hashes of the distinct words), size and content (a
    hash of the set) of every line with a word."""
    hashes = F.transform(F.split(F.lower("text"), GAP), lambda w: F.xxhash64(w))
    words = F.sort_array(F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit(""))))
    path = fresh_dir(docs.sparkSession, "line-words")
    # Words repeat, so a large dictionary keeps them at two or three bytes each.
    rows = _lines(docs).select("doc_id", "line", words.alias("words"))
    rows.write.option("parquet.dictionary.page.size", str(16 << 20)).parquet(path)
    sets = docs.sparkSession.read.parquet(path).filter(F.size("words") > 0)
    return sets.withColumns({"size": F.size("words"), "content": F.xxhash64("words")})


def _hashes(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _entries(sets: DataFrame, rarity: np.ndarray, percent: int, repeated: np.ndarray | None = None) -> DataFrame:
    """The pairs of neighbours that each line is filed under: key, or with a
    filter of ``repeated`` keys one row per line that has any of them, with its
    columns, sketch (the parity of its words in each of 64 cells) and entries
    (key and rank, the number of words before it).

    Of two similar sets, each word that one lacks breaks two pairs of the other
    and each word more breaks one. That is at most twice the share that may be
    missing, so that one of the first pairs beyond this number is shared.
    """
    shared = sets.sparkSession.sparkContext.broadcast((rarity, repeated))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, repeated = shared.value
        for batch in batches:
            lists = batch.column(3)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            words = _hashes(lists)
            owner, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
            order = rarity[(words & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | words >> np.uint64(8)
            order = order[np.lexsort((order, owner))]
            after = np.append(order[1:], np.uint64(0))
            after[ends - 1] = 0  # the last word's neighbour is the end
            rank = np.arange(len(order)) - np.repeat(ends - sizes, sizes)
            # Sets too small to differ in a word have no similar ones but equal ones.
            kept = np.where(sizes * (100 - percent) < percent, 0, 2 * (100 - percent) * sizes // 100 + 1)
            first = rank < kept[owner]
            keys = mix(order[first] * _PAIR_BASE + after[first])
            if repeated is None:
                yield pa.record_batch([pa.array(keys.view(np.int64))], ["h"])
                continue
            maybe = bloom.contains(repeated, keys)
            owner_, rank, keys = owner[first][maybe], rank[first][maybe], keys[maybe]
            sketch = np.zeros(len(sizes), np.uint64)
            np.bitwise_xor.at(sketch, owner, np.uint64(1) << (words >> np.uint64(40) & np.uint64(63)))
            lines, n = np.unique(owner_, return_counts=True)
            entries = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(rank, pa.int32())], ["key", "rank"])
            offsets = pa.array(np.append(0, np.cumsum(n)), pa.int32())
            columns = [*(batch.column(c).take(pa.array(lines)) for c in range(3)), pa.array(sizes[lines], pa.int32())]
            columns += [pa.array(sketch[lines].view(np.int64)), pa.ListArray.from_arrays(offsets, entries)]
            yield pa.record_batch(columns, ["doc_id", "line", "content", "size", "sketch", "entries"])

    schema = "doc_id bigint, line int, content bigint, size int, sketch bigint, entries array<struct<key: bigint, rank: int>>"
    return sets.select("doc_id", "line", "content", "words").mapInArrow(run, "h bigint" if repeated is None else schema)


def _among(rows: DataFrame, wanted: DataFrame, place: str) -> DataFrame:
    """The lines of ``rows`` that column ``place`` of ``wanted`` names, and few
    others, found where they are read."""
    named = bloom.build(wanted.select(F.xxhash64(f"{place}.doc_id", f"{place}.line").alias("h")), wanted.count())
    return rows.filter(bloom.may_contain(rows, named, F.xxhash64("doc_id", "line")))


def _similar(pairs: DataFrame, kinds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows of ``pairs`` (id, earlier) whose sets are similar enough, with their
    similarity."""
    ids = pairs.select(F.explode(F.array("id", "earlier")).alias("id")).distinct()
    wanted = materialize(kinds.join(ids, "id", "left_semi").select("id", "first"), "compared-lines")
    words = _among(sets, wanted, "first").join(wanted, F.struct("doc_id", "line") == F.col("first")).select("id", "words")
    words = materialize(words, "compared-words")
    both = pairs.join(words, "id").join(words.select(F.col("id").alias("earlier"), F.col("words").alias("other")), "earlier")
    both = both.select("id", "earlier", F.size(F.array_intersect("words", "other")).alias("shared"), (F.size("words") + F.size("other")).alias("sizes"))
    either = F.col("sizes") - F.col("shared")
    similar = both.filter(100 * F.col("shared") >= percent * either)
    return materialize(similar.select("id", "earlier", (F.col("shared") / either).alias("similarity")), "similar-lines")


def _may_match(percent: int) -> Column:
    """Whether entries x and y of one list can belong to similar sets. The words
    before and after a shared one, and the cells of odd parity, each show
    differences, of which similar sets have few."""
    most = f"(x.size + y.size) * {100 - percent}"
    apart = "abs(x.rank - y.rank) + abs(x.size - x.rank - y.size + y.rank)"
    return F.expr(f"{apart} * {100 + percent} <= {most} and bit_count(x.sketch ^ y.sketch) * {100 + percent} <= {most}")


def line_matches(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Find lines whose set of words has a Jaccard similarity of at least
    ``percent`` hundredths, more than 50, with that of any earlier line.

    Lines are ordered by doc_id, then position. Words are runs of letters,
    combining marks and digits, in lower case, so case, punctuation and word
    order do not matter. One row per such line: doc_id, line (from 0),
    first_doc_id and first_line (the earliest line that it matches) and
    similarity. Lines without words never match. Null texts and documents
    without id have no lines. doc_id must be unique.

    Lines with equal sets are compared once. Every set is compared with the
    first of the lists it is filed in, then only with sets that are earlier
    than its match, so a large group of near copies is not compared in pairs.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    sets = _word_sets(docs.select("doc_id", "text"))
    place = F.struct("doc_id", "line")
    kinds = sets.groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    kinds = materialize(kinds.sort("first").withColumn("id", F.monotonically_increasing_id()), "distinct-lines")

    distinct, rarity = _among(sets, kinds, "first"), common_cells(sets.select("words"), lambda batch: [_hashes(batch.column(0))])
    total = kinds.count() * (sets.agg(F.avg(F.col("size") * 2 * (100 - percent) / 100)).first()[0] or 0)
    repeated = bloom.build(_entries(distinct, rarity, percent), int(total), repeated=True)
    filed = materialize(_entries(distinct, rarity, percent, repeated), "line-entries")
    filed = filed.join(kinds.select("content", "first", "id"), "content").filter(place == F.col("first"))
    entry = materialize(filed.select("id", "size", "sketch", F.inline("entries")), "line-lists")
    # Of numbers, minima are cheap; a minimum of structs would need a sort.
    first = [F.min_by(c, "id").alias(f"first_{c}") for c in ("size", "rank", "sketch")]
    begins = entry.groupBy("key").agg(F.min("id").alias("begin"), F.max("id").alias("end"), *first).filter("begin < end")
    begins = begins.select("key", "begin", F.struct(*(F.col(f"first_{c}").alias(c) for c in ("size", "rank", "sketch"))).alias("y"))
    member = entry.alias("x").join(begins, "key").filter("begin < id").withColumn("near", _may_match(percent))
    member = materialize(member.drop("y"), "shared-lists")

    near = materialize(member.filter("near").select("id", F.col("begin").alias("earlier")).distinct(), "first-pairs")
    found = _similar(near, kinds, sets, percent)

    # What is left to compare: members of a list whose first is earlier than their match.
    best = found.groupBy("id").agg(F.min("earlier").alias("match"))
    left = member.join(best, "id", "left").withColumn("until", F.coalesce("match", "id")).filter("begin < until")
    left = materialize(left.drop("begin", "match", "near"), "open-lists")
    meet = F.expr("x.key = y.key and y.id < x.until") & _may_match(percent)
    rest = member.alias("y").join(broadcast_if_small(left, BROADCAST_ROWS).alias("x"), meet)
    rest = rest.select(F.col("x.id").alias("id"), F.col("y.id").alias("earlier")).distinct().join(near, ["id", "earlier"], "left_anti")
    found = found.unionByName(_similar(materialize(rest, "other-pairs"), kinds, sets, percent))

    earlier = kinds.select(F.col("id").alias("earlier"), F.col("first").alias("match"))
    best = found.groupBy("id").agg(F.min(F.struct("earlier", "similarity")).alias("best")).select("id", "best.*")
    best = best.join(earlier, "earlier").drop("earlier")
    rows = kinds.join(best, "id", "left").filter("copies > 1 or match is not null")
    rows = rows.select("content", "copies", F.coalesce("match", "first").alias("match"), F.coalesce("similarity", F.lit(1.0)).alias("similarity"))
    rows = attach_group(sets.select("doc_id", "line", "content"), materialize(rows, "repeated-lines"), "content", "copies", sets.count())
    rows = rows.filter(F.col("match") < place)
    return rows.select("doc_id", "line", F.col("match.doc_id").alias("first_doc_id"), F.col("match.line").alias("first_line"), "similarity")


def with_texts(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Repeated lines with their text and that of the line each matches:
    doc_id, line_no (from 1), line, match_doc_id, match_line_no, match_line and
    similarity."""
    match = F.struct(F.col("first_doc_id").alias("doc_id"), F.col("first_line").alias("line"))
    repeated = materialize(repeated.withColumns({"match": match, "place": F.struct("doc_id", "line")}), "repeats")
    texts = _lines(docs.select("doc_id", "text"))
    used = materialize(repeated.groupBy("match").agg(F.count(F.lit(1)).alias("uses")), "matched-places")
    matches = _among(texts, used, "match").join(used, F.struct("doc_id", "line") == F.col("match")).select("match", "uses", F.col("text").alias("match_line"))
    rows = attach_group(repeated, materialize(matches, "matched-lines"), "match", "uses", repeated.count())
    return rows.join(_among(texts, repeated, "place"), ["doc_id", "line"]).select(
        "doc_id", (F.col("line") + 1).cast("bigint").alias("line_no"), F.col("text").alias("line"), F.col("first_doc_id").alias("match_doc_id"),
        (F.col("first_line") + 1).cast("bigint").alias("match_line_no"), "match_line", "similarity",
    )
