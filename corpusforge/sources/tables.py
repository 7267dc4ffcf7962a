"""Reading the input tables and choosing scratch locations.

Scratch data (intermediate tables written to cut lineage, versions written
by the named queries) goes under the shared folder the cluster names in
``spark.checkpoint.dir``.
When a session does not set it, the session's warehouse directory is used,
unless that is a local path on a cluster, which is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared scratch folder of this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir") + "/_corpusforge_scratch"
        local_path = base.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local")
        if local_path:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared scratch folder."""
    return f"{shared_dir(spark)}/corpusforge/{purpose}-{uuid.uuid4().hex}"


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most
    ``max_rows`` rows; otherwise leave the join strategy to the planner."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared scratch folder
    and read it back.

    Used where one parsed result feeds several branches of a job: the pages
    are parsed once instead of once per branch, and a lost executor
    recomputes from the written table rather than from the page parse. (A
    reliable RDD checkpoint would compute the input twice unless cached.)
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
