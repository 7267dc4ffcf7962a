"""Curation of raw items and of the stored corpus.

Keep-last choices use grouped aggregation (``max`` / ``max_by`` over a
struct) rather than a window over the key, so partial aggregation runs
before the shuffle and a URL with a very large number of copies never has to
fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge import profile as P
from corpusforge.functions.dates import parse_free_date
from corpusforge.functions.kinds import normalize_kind
from corpusforge.functions.text import clean_text, is_blank
from corpusforge.functions.urls import canonical_url
from corpusforge.sources.tables import broadcast_if_small

# A family mapping larger than this is joined by shuffle instead of broadcast.
MAX_BROADCAST_KINDS = 100_000


def normalize_items(raw: DataFrame, base: str = P.BASE_URL) -> DataFrame:
    """Typed corpus fields of every raw item.

    Keeps the raw columns and adds ``document_kind``, ``meeting_date``,
    ``release_date`` (the stated date), ``url``, ``text`` and the parse flags
    ``meeting_ok`` / ``release_ok`` (null when there was no raw text).
    """
    meeting = parse_free_date(F.col("meeting_date_raw"))
    release = parse_free_date(F.col("release_date_raw"))
    return raw.select(
        "*",
        normalize_kind(F.col("kind_raw")).alias("document_kind"),
        meeting.alias("meeting_date"),
        release.alias("release_date"),
        canonical_url(F.col("url_raw"), base).alias("url"),
        clean_text(F.col("text_parts")).alias("text"),
    ).select(
        "*",
        F.when(F.col("meeting_date_raw").isNotNull(), F.col("meeting_date").isNotNull()).alias("meeting_ok"),
        F.when(F.col("release_date_raw").isNotNull(), F.col("release_date").isNotNull()).alias("release_ok"),
    )


def reject_reason(kind_raw: Column, parts: Column, url_raw: Column, text: Column) -> Column:
    """Why an item cannot be stored, tested in order; null when it can."""
    return (
        F.when(kind_raw.isNull(), F.lit("missing document_kind"))
        .when(parts.isNull(), F.lit("missing text"))
        .when(url_raw.isNull(), F.lit("missing url"))
        .when(is_blank(text), F.lit("blank text"))
    )


def drop_incomplete(items: DataFrame) -> DataFrame:
    """Add ``reason`` and ``kept`` to normalized items (kept + rejected = input)."""
    reason = reject_reason(F.col("kind_raw"), F.col("text_parts"), F.col("url_raw"), F.col("text"))
    return items.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def skip_known_urls(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Items whose URL was not stored before the run (duplicates within the
    batch all pass)."""
    return batch.join(known.select("url"), "url", "left_anti")


def keep_last_by_url(items: DataFrame, order_col: str = "item_id") -> DataFrame:
    """One row per URL: the greatest ``order_col`` and the group size."""
    return items.groupBy("url").agg(
        F.max(order_col).alias(order_col), F.count(F.lit(1)).alias("n_copies")
    )


def duplicate_audit(items: DataFrame, order_col: str = "item_id") -> DataFrame:
    """Rows that keep-last deduplication by URL removes, with the survivor."""
    survivors = items.groupBy("url").agg(F.max(order_col).alias("kept_" + order_col))
    return items.join(survivors, "url").filter(F.col(order_col) != F.col("kept_" + order_col))


STORED_TIEBREAK = ["stored_at", "document_kind", "meeting_date", "release_date", "text"]


def dedup_stored(corpus: DataFrame) -> DataFrame:
    """One row per URL: the latest stored, ties by the greatest
    (kind, meeting date, release date, text) with nulls lowest. ``text`` may
    be left out by callers that do not need it."""
    cols = [c for c in STORED_TIEBREAK if c in corpus.columns]
    best = corpus.groupBy("url").agg(F.max(F.struct(*cols)).alias("_b"))
    return best.select("url", *[F.col("_b." + c).alias(c) for c in cols])


def family_map(kind_family: DataFrame) -> DataFrame:
    return broadcast_if_small(kind_family.select("document_kind", "family"), MAX_BROADCAST_KINDS)


def assign_families(df: DataFrame, kind_family: DataFrame) -> DataFrame:
    """Add ``family``: the mapped family of the exact kind, else miscellaneous."""
    joined = df.join(family_map(kind_family), "document_kind", "left")
    return joined.withColumn("family", F.coalesce(F.col("family"), F.lit(P.MISC_FAMILY)))


def unmapped_kinds(corpus: DataFrame, kind_family: DataFrame) -> DataFrame:
    """Stored kinds that no family mapping covers, with their row counts."""
    rows = corpus.join(family_map(kind_family).select("document_kind"), "document_kind", "left_anti")
    return rows.groupBy("document_kind").agg(F.count(F.lit(1)).alias("n_docs"))


def source_rank(source: Column) -> Column:
    """Position of a source in the recommended run order; null if unknown."""
    expr = None
    for name, rank in P.SOURCE_RANK.items():
        expr = F.when(source == name, F.lit(rank)) if expr is None else expr.when(source == name, F.lit(rank))
    return expr.cast("int")


def union_sources(*items: DataFrame) -> DataFrame:
    """Raw items of several sources as one table (fields a source lacks are
    null), each tagged with its source's ``source_rank``."""
    out = items[0]
    for more in items[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out.withColumn("source_rank", source_rank(F.col("source")))


def stored_duplicate_audit(corpus: DataFrame) -> DataFrame:
    """Stored rows that :func:`dedup_stored` removes, one row per distinct
    stored row with ``n_removed`` copies (an exact repeat of the kept row
    counts every copy but one).

    Both steps are grouped aggregations that combine map-side, so a URL
    stored very many times is reduced before its shuffle.
    """
    cols = ["url", *STORED_TIEBREAK]
    counted = corpus.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    best = corpus.groupBy("url").agg(F.max(F.struct(*STORED_TIEBREAK)).alias("_b"))
    kept = F.struct(*STORED_TIEBREAK).eqNullSafe(F.col("_b"))
    audited = counted.join(best, "url").withColumn(
        "n_removed", F.col("n_rows") - F.when(kept, F.lit(1)).otherwise(F.lit(0))
    )
    return audited.filter(F.col("n_removed") > 0).select(
        "url", "document_kind", "meeting_date", "release_date", "stored_at", F.col("n_removed").cast("bigint")
    )
