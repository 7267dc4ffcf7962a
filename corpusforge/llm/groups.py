"""Joins and labels for groups of rows that may be very large."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.sources.tables import broadcast_if_small, materialize

#: A key is hot when it holds more than this share of all rows, so fewer than
#: this many keys can be hot and their list may always be broadcast.
HOT_KEYS = 1000
#: Most ids of dropped rows that are broadcast; above, the join is shuffled.
BROADCAST_IDS = 2_000_000


def attach_group(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join ``rows`` to ``groups``, which has one row per key.

    ``size`` names the column of ``groups`` that counts the rows of a key and
    ``total`` is the number of all rows. The few hot keys are joined by
    broadcast, so no task gets all rows of a hot key; the others are shuffled.
    """
    is_hot = F.col(size) * HOT_KEYS > F.lit(total)
    hot = F.broadcast(groups.filter(is_hot).withColumn("_hot", F.lit(True)))
    marked = rows.join(hot, key, "left")
    in_hot = marked.filter("_hot").drop("_hot")
    others = marked.filter("_hot is null").select(*rows.columns)
    return in_hot.unionByName(others.join(groups.filter(~is_hot), key, "left"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has columns a and b (bigint, never null). Returns one row per
    linked node: node, component (the smallest node that links reach). Each
    step points every node to its smallest neighbour and shrinks the graph to
    the nodes pointed to, so a star takes one step and a chain of n nodes
    about log n. Steps are written to the shared folder, which cuts lineage.
    """
    steps = []
    edges = materialize(links.select("a", "b").filter("a <> b"), "links")
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = materialize(
            both.groupBy("a").agg(F.min("b").alias("p")).select("a", F.least("a", "p").alias("p")), "parents"
        )
        steps.append(parent)
        to = parent.select(F.col("a").alias("b"), F.col("p").alias("q"))
        edges = materialize(
            edges.join(parent, "a")
            .join(to, "b")
            .filter("p <> q")
            .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
            .distinct(),
            "links",
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    root = steps.pop()
    while steps:
        above = root.select(F.col("a").alias("p"), F.col("p").alias("r"))
        lower = steps.pop()
        root = lower.join(above, "p", "left").select("a", F.coalesce("r", "p").alias("p"))
    return root.select(F.col("a").alias("node"), F.col("p").alias("component"))


def rows_by_id(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], keep: bool) -> DataFrame:
    """The rows of ``docs``, all columns, that ``choose`` names or, unless
    ``keep``, those that it does not name.

    ``choose`` gets doc_id and text of every row and returns rows with a
    doc_id. A row without one goes by a number of its own from 2^62 up. Only
    ids are shuffled: the rows stay where they are read, and the ids of those
    to drop, mostly few, are sent to them.
    """
    number = "row_number"
    while number in docs.columns:
        number += "_"
    doc_id = F.col("doc_id").cast("bigint")
    # Written once, so that each of these rows has the same number in every pass.
    unnamed = docs.filter(doc_id.isNull()).withColumn(number, F.monotonically_increasing_id().bitwiseOR(F.lit(1 << 62)))
    rows = docs.filter(doc_id.isNotNull()).withColumn(number, doc_id).unionByName(materialize(unnamed, "rows-without-id"))
    chosen = choose(rows.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias("chosen_id")).distinct()
    if keep:
        chosen = rows.select(F.col(number).alias("chosen_id")).join(chosen, "chosen_id", "left_anti").distinct()
    # Written, so that none of its columns can be taken for one of the rows.
    dropped = materialize(chosen, "dropped-rows")
    return rows.join(broadcast_if_small(dropped, BROADCAST_IDS), rows[number] == dropped["chosen_id"], "left_anti").drop(number)
