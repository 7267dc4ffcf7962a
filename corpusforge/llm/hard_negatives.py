"""Hard negatives for contrastive training: rows of another label that score
nearly as high with an anchor as its positives do.

Rows are indexed by an inverted multi-index: the first and the second half of
the vectors have a codebook each, and a cell holds the rows with one code in
each. A search visits cells from the highest bound on their scores down and
stops once no unseen cell can change the result, so results are exact. Near
anchors search together, so a cell is read once for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.sources.tables import materialize

#: Rows that the codebooks are fitted on; every row is indexed.
SAMPLE_ROWS = 20_000
#: Rows that a cell holds on average, and the most codes of a half.
CELL_ROWS, MOST_CODES = 256, 1024
#: Rows in a block of the index at most and, with few rows, at least; blocks
#: that few rows are spread over; anchors that search a block together.
MOST_ROWS, LEAST_ROWS, BLOCKS, ANCHORS = 1 << 17, 1 << 12, 64, 1 << 14
#: Rows that a search scores at once, and anchors that it scores them for.
CHUNK, TOGETHER = 512, 256
_ANY = 1 << 62
_MOST = np.iinfo(np.int64).max


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of a place in ``first`` and one in ``second``, both sorted
    downwards, with the sum of their values, from the largest sum down."""
    heap = [(-(first[0] + second[0]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, i, j
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
        if j + 1 < len(second):
            heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))


class CellIndex:
    """A block of rows sorted by cell, with the centre and radius of each code."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray]):
        order = np.lexsort(codes[::-1])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        half = vectors.shape[1] // 2
        self.halves = []
        places = []
        for code, part in zip(codes, (slice(half), slice(half, None)), strict=True):
            used, place = np.unique(code[order], return_inverse=True)
            rows = self.vectors[:, part].astype(np.float64)
            centre = np.zeros((len(used), rows.shape[1]))
            np.add.at(centre, place, rows)
            centre /= np.bincount(place)[:, None]
            radius = np.zeros(len(used))
            np.maximum.at(radius, place, np.linalg.norm(rows - centre[place], axis=1))
            self.halves.append((part, centre, radius))
            places.append(place)
        cell = places[0] * len(self.halves[1][2]) + places[1]
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        self.rows = dict(zip(cell[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(cell)], strict=True), strict=True))

    def search(self, anchors: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, n: int):
        """The first n rows in each window of scores of some near anchors.

        ``low`` and ``high`` have a row for each anchor and a column for each
        window. Rows have the anchor's label if ``same``, and another one
        otherwise. For each window, yields the places of the anchors, the
        positions of the rows in the block and their scores, best first.
        """
        bounds = []
        for part, centre, radius in self.halves:
            half = vectors[:, part].astype(np.float64)
            bounds.append(half @ centre.T + np.linalg.norm(half, axis=1)[:, None] * radius)
        most = [b.max(axis=0) for b in bounds]
        first, second = (np.argsort(-m) for m in most)
        # A row counts if it scores more than the last of the n so far, or as much with a smaller id.
        need, last = low.copy(), np.full_like(low, _MOST)
        best = [(np.zeros(0, np.int64),) * 3 for _ in range(low.shape[1])]

        def add(k: int, who: np.ndarray, at: np.ndarray, scores: np.ndarray) -> None:
            """Take rows into window k and keep the first n of each anchor."""
            fits = (scores <= high[who, k]) & ((scores > need[who, k]) | (scores == need[who, k]) & (self.ids[at] < last[who, k]))
            if fits.any():
                who, at, scores = (np.concatenate([old, new[fits]]) for old, new in zip(best[k], (who, at, scores), strict=True))
                order = np.lexsort((self.ids[at], -scores, who))
                who, at, scores = who[order], at[order], scores[order]
                rank = np.arange(len(who)) - np.searchsorted(who, who)
                best[k] = tuple(x[rank < n] for x in (who, at, scores))
                full = rank == n - 1
                need[who[full], k], last[who[full], k] = scores[full], self.ids[at[full]]

        def score(cells: list[tuple[int, int]], spans: list[tuple[int, int]]) -> None:
            i, j = np.array(cells).T
            bound = (bounds[0][:, i] + bounds[1][:, j]).max(axis=1)
            near = np.flatnonzero(_may_reach(bound, need.min(axis=1)))
            found = np.concatenate([np.arange(a, b) for a, b in spans])
            for start in range(0, len(found) if len(near) else 0, CHUNK):
                rows = found[start : start + CHUNK]
                scores = vectors[near] @ self.vectors[rows].T
                fits = (self.labels[rows] == labels[near, None]) == same
                fits &= (scores >= need[near].min(axis=1)[:, None]) & (scores <= high[near].max(axis=1)[:, None])
                if same:
                    fits &= self.ids[rows] != anchors[near, None]
                who, at = np.nonzero(fits)
                for k in range(len(best)):
                    add(k, near[who], rows[at], scores[who, at].astype(np.int64))

        cells, spans, size = [], [], 0
        for bound, i, j in cells_by_bound(most[0][first], most[1][second]):
            if not _may_reach(bound, need.min()):
                break
            cell = int(first[i]), int(second[j])
            rows = self.rows.get(cell[0] * len(second) + cell[1])
            if rows:
                cells.append(cell)
                spans.append(rows)
                size += rows[1] - rows[0]
            if size >= CHUNK:
                score(cells, spans)
                cells, spans, size = [], [], 0
        if cells:
            score(cells, spans)
        yield from best


def _may_reach(bound, score):
    """Whether scores with this bound can be as high; leaves room for rounding."""
    return bound + 1 + 1e-9 * np.abs(bound) >= score


def _matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Rows of equal length; floats where all inner products are exact in them."""
    values = vectors.combine_chunks().flatten().to_numpy().reshape(rows, -1)
    most = float(np.abs(values.astype(np.float64)).max(initial=0))
    return values.astype(np.float64) if most * most * values.shape[1] < 2**53 else values


def _search_block(same: bool, n: int):
    """Function of one block of the index and some anchors that finds the best
    rows of the block for each window of each anchor."""
    schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "id", "score")])

    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(anchors):
            codes = tuple(block[c].to_numpy() for c in ("first", "second"))
            index = CellIndex(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], len(block)), codes)
            anchors = anchors.sort_by([("first", "ascending"), ("second", "ascending")])
            vectors = _matrix(anchors["vector"], len(anchors))
            if vectors.dtype != index.vectors.dtype:
                vectors, index.vectors = vectors.astype(np.int64), index.vectors.astype(np.int64)
            ids, labels = (anchors[c].to_numpy() for c in ("id", "label"))
            windows = anchors["windows"].combine_chunks()
            count = pc.list_value_length(windows).to_numpy()
            begin, windows = np.cumsum(count) - count, pa.Table.from_struct_array(windows.flatten())
            # A missing window has no score between its ends.
            low, high = np.full((len(ids), count.max()), _MOST), np.full((len(ids), count.max()), -_MOST)
            for ends, name in ((low, "low"), (high, "high")):
                ends[np.arange(count.max()) < count[:, None]] = windows[name].to_numpy()
            for start in range(0, len(ids), TOGETHER):
                some = slice(start, start + TOGETHER)
                for k, (who, at, scores) in enumerate(index.search(ids[some], labels[some], vectors[some], same, low[some], high[some], n)):
                    window = windows.select(["positive", "score"]).take(begin[some][who] + k)
                    found.append(pa.table([ids[some][who], *window.columns, index.ids[at], scores], schema=schema))
        return pa.concat_tables(found) if found else schema.empty_table()

    return run


def _vectors(rows: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """id, label, integer vector and anchor of every row that takes part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = rows.filter("vec_id is not null and label is not null and embedding is not null").filter(finite)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return whole.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint"), vector.alias("vector"), is_anchor.alias("anchor"))


def _with_codes(vectors: DataFrame, rows: int, size: int) -> DataFrame:
    """Pad all vectors to ``size`` and add the codes of their halves."""
    codes = min(MOST_CODES, max(2, 1 << round(math.log2(max(1, rows / CELL_ROWS)) / 2)))
    vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), size - F.size("vector"))))
    half = size // 2
    for name, start in (("first", 1), ("second", half + 1)):
        vectors = vectors.withColumn(f"{name}_half", array_to_vector(F.slice("vector", start, half).cast("array<double>")))
    share = int(min(1.0, SAMPLE_ROWS / rows) * 1_000_000)
    halves = ["first_half", "second_half"]
    sample = materialize(vectors.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select(halves), "codebook-sample")
    for name in ("first", "second"):
        means = KMeans(featuresCol=f"{name}_half", predictionCol=name, k=codes, maxIter=8, initMode="random", seed=5)
        vectors = means.fit(sample).transform(vectors)
    return vectors.drop(*halves)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
                   scale: float = 256.0) -> DataFrame:
    """Mine hard negatives from ``rows`` (vec_id, embedding, label).

    Vectors are compared by the inner product of their components times
    ``scale``, rounded down. Higher scores come first, ties go by vec_id. The
    positives of an anchor are its first other rows of the same label. The
    negatives of a positive are the first rows of another label that score
    from ``least`` to ``most`` hundredths of the positive's score. One row for
    each negative: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. A shorter vector counts as ending in zeros. vec_id
    must be unique. Inner products must fit in 64 bits. Without anchors or
    rows the result is empty.
    """
    vectors = materialize(_vectors(rows, is_anchor, scale), "integer-vectors")
    total = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("size")).first()
    size = max(2, (total.size or 0) + (total.size or 0) % 2)
    blocks = max(1, math.ceil(total.rows / MOST_ROWS), min(BLOCKS, total.rows // LEAST_ROWS))
    parts = math.ceil(total.anchors / ANCHORS) or 1
    if total.rows:
        vectors = _with_codes(vectors, total.rows, size)
    else:
        vectors = vectors.withColumns({"first": F.lit(0), "second": F.lit(0)})
    # Ordered by cell, so that a block has few cells; a cell with very many rows is split by id.
    index = vectors.repartitionByRange(blocks, "first", "second", "id").withColumn("block", F.spark_partition_id())
    index = materialize(index, "vector-index")
    last = index.agg(F.max("block")).first()[0] or 0
    anchors = index.filter("anchor").select("id", "label", "vector", "first", "second", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    anchors = materialize(anchors, "anchors")

    def search(queries: DataFrame, same: bool, n: int) -> DataFrame:
        """Best n rows of the whole index for each window of each anchor."""
        keys = ["block", "part"]
        queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
        data = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
        data = data.select("id", "label", "vector", "first", "second", *keys)
        found = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
            _search_block(same, n), "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
        )
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)

    def window(positive: Column, score: Column, low: Column, high: Column) -> Column:
        columns = {"positive": positive, "score": score, "low": low, "high": high}
        return F.struct(*(c.cast("bigint").alias(k) for k, c in columns.items()))

    nothing = F.lit(None)
    found = search(anchors.withColumn("windows", F.array(window(nothing, nothing, F.lit(-_ANY), F.lit(_ANY)))), True, positives)
    found = materialize(found, "positives")
    score = F.col("score")
    # 100 * negative lies between least * positive and most * positive; no negative score fits a positive below 0.
    span = window(F.col("id"), score, F.expr(f"(score * {least} + 99) div 100"), F.expr(f"score * {most} div 100"))
    windows = found.filter("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(span).alias("windows"))
    mined = search(anchors.join(windows, "id"), False, negatives)
    return mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", score.alias("negative_score"))
