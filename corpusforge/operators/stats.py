"""Coverage statistics of the corpus: counts and meeting-date ranges.

Counts are of distinct documents (URLs), so stored repeats count once.
Distinct counts are planned by Spark as a two-level aggregation on
(group, url), which spreads a dominant kind or family over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.operators.curate import assign_families, dedup_stored
from corpusforge.operators.ordering import dense_position


def kind_stats(corpus: DataFrame) -> DataFrame:
    """Per kind: distinct URLs and the earliest and latest meeting date."""
    return corpus.groupBy("document_kind").agg(
        F.count_distinct("url").alias("n_docs"),
        F.min("meeting_date").alias("earliest"),
        F.max("meeting_date").alias("latest"),
    )


def family_kind_stats(kinds: DataFrame, kind_family: DataFrame) -> DataFrame:
    """:func:`kind_stats` with each kind's family."""
    fam = assign_families(kinds, kind_family)
    return fam.select("family", "document_kind", "n_docs", "earliest", "latest").distinct()


def corpus_overview(kinds: DataFrame, kind_family: DataFrame) -> DataFrame:
    """From :func:`kind_stats`, per family, plus one total row (family null,
    ``is_total`` true): distinct (kind, url) pairs and the meeting-date range."""
    families = family_kind_stats(kinds, kind_family).withColumn("is_total", F.lit(False))
    total = kinds.withColumn("family", F.lit(None).cast("string")).withColumn("is_total", F.lit(True))
    n_docs = F.sum(F.when(F.col("document_kind").isNotNull(), F.col("n_docs")).otherwise(0))
    return families.unionByName(total).groupBy("family", "is_total").agg(
        n_docs.alias("n_docs"), F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def sort_by_count(stats: DataFrame, key: str = "document_kind", group_cols=None) -> DataFrame:
    """Rank groups by ``n_docs``, largest first, ties by key in code-point order."""
    return dense_position(
        stats, [F.col("n_docs").desc(), F.col(key).asc()], name="rank", group_cols=group_cols
    )


def meeting_coverage(corpus: DataFrame, calendar: DataFrame, kind_family: DataFrame) -> DataFrame:
    """Per calendar meeting: distinct documents and kinds stored for it, and
    the sorted families they belong to (zero and empty for a meeting with no
    stored document).

    The per-meeting family set is bounded by the number of families, and the
    distinct counts are two-level aggregations, so a meeting with a very
    large share of the documents does not land in one task.
    """
    rows = corpus.select("document_kind", "url", "meeting_date").dropna(subset=["meeting_date"])
    fam = assign_families(rows, kind_family)
    per = fam.groupBy("meeting_date").agg(
        F.count_distinct("url").alias("n_docs"),
        F.count_distinct("document_kind").alias("n_kinds"),
        F.array_sort(F.collect_set("family")).alias("families"),
    )
    meetings = calendar.select("meeting_date").dropna().distinct()
    return meetings.join(per, "meeting_date", "left").select(
        "meeting_date",
        F.coalesce(F.col("n_docs"), F.lit(0).cast("bigint")).alias("n_docs"),
        F.coalesce(F.col("n_kinds"), F.lit(0).cast("bigint")).alias("n_kinds"),
        F.coalesce(F.col("families"), F.array().cast("array<string>")).alias("families"),
    )


def release_lag_stats(corpus: DataFrame) -> DataFrame:
    """Per kind, over distinct stored documents with both dates: how many
    there are and the fewest, average and most days from meeting to release.

    Each URL counts once (its latest stored row), so repeated rows do not
    weight the average; the aggregates combine map-side.
    """
    rows = dedup_stored(corpus.drop("text")).filter(F.col("meeting_date").isNotNull() & F.col("release_date").isNotNull())
    lag = F.datediff("release_date", "meeting_date")
    return rows.groupBy("document_kind").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min(lag).alias("min_lag_days"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )
