"""Dense positions in a total order without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the sort keys (so even a hot key value is spread out by
the later keys), written once to the shared scratch folder with each row's
partition id so that partition membership cannot change between the two
passes, numbered within each
partition, and shifted by the row counts of the earlier partitions. The
per-partition count table has one row per partition and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.sources.tables import broadcast_if_small, materialize

# Most partition offsets that are broadcast.
MAX_OFFSETS = 1_000_000


def dense_position(
    df: DataFrame,
    order: list[Column],
    name: str = "pos",
    group_cols: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``, restarting within each group."""
    spark = df.sparkSession
    group_cols = group_cols or []
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + order
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()), "positions"
    )
    local_w = Window.partitionBy("_pid", *group_cols).orderBy(*keys)
    numbered = ranged.withColumn("_local", F.row_number().over(local_w))
    counts = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    offset_w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(offset_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    joined = numbered.join(broadcast_if_small(offsets, MAX_OFFSETS), ["_pid", *group_cols], "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_pid", "_local", "_offset"
    )
