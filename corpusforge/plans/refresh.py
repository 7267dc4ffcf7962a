"""Corpus refresh: merge a batch of raw items into the stored corpus.

Steps, as one lazy plan: normalise (kind, dates, canonical URL, text); skip
URLs stored before the run; reject rows that are incomplete or state a date
that cannot be read, with a reason; keep the last faultless arrival per URL;
fill in dates (the next meeting after the release for release-table items, the
release schedule for all others); and append the survivors. A rerun of the same batch adds nothing, because every
URL it would add is then already stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge import profile as P
from corpusforge.operators import curate as C
from corpusforge.operators.calendar import MeetingLookup, infer_release_dates
from corpusforge.sources.corpus import CORPUS_COLUMNS
from corpusforge.sources.tables import materialize

RELEASE_TABLE_SOURCES = ("beige_book_archive", "beige_book_current")


@dataclass
class RefreshResult:
    """The rows a refresh run stores, the rows it rejects, and every item
    with its outcome: known, rejected, stored or superseded."""

    new_rows: DataFrame
    rejects: DataFrame
    flagged: DataFrame


def fill_dates(items: DataFrame, lookup: MeetingLookup) -> DataFrame:
    """Meeting dates for release-table items (first meeting strictly after
    the release; unchanged with an empty calendar) and scheduled release
    dates for all other items. Adds ``release_inferred`` and
    ``meeting_assigned`` flags, and ``stated``, the release date as it was."""
    is_table = F.col("source").isin(*RELEASE_TABLE_SOURCES)
    t = lookup.attach(items.withColumn("_rd", F.when(is_table, F.col("release_date"))), "_rd", "_next")
    t = t.withColumn("meeting_assigned", is_table & F.col("_next").isNotNull())
    t = t.withColumn("meeting_date", F.when(is_table, F.coalesce(F.col("_next"), F.col("meeting_date"))).otherwise(F.col("meeting_date")))
    t = t.withColumn("stated", F.col("release_date")).drop("_rd", "_next", "release_date")
    inferred = infer_release_dates(
        t.withColumn("_kind", F.when(~is_table, F.col("document_kind"))),
        lookup,
        kind_col="_kind",
    )
    return inferred.withColumnRenamed("inferred", "release_inferred").drop("_kind")


def refresh(
    raw_items: DataFrame,
    stored: DataFrame,
    calendar: DataFrame,
    base: str = P.BASE_URL,
    order_cols: tuple = ("item_id",),
    write_items: bool = False,
) -> RefreshResult:
    """Plan one refresh run of ``raw_items`` against the ``stored`` corpus.

    ``order_cols`` give the arrival order; the last arrival of a URL wins.
    With ``write_items`` the normalized items are written first, for runs that
    use more than one of the results.
    """
    lookup = MeetingLookup(calendar)
    items = C.drop_incomplete(C.normalize_items(raw_items, base)).drop("text_parts")
    unreadable = F.when(~F.col("meeting_ok"), "unreadable meeting_date").when(~F.col("release_ok"), "unreadable release_date")
    items = items.withColumn("reason", F.coalesce("reason", unreadable)).withColumn("_order", F.struct(*order_cols))
    if write_items:
        items = materialize(items, "normalized-items")
    faultless = items.filter("reason is null")
    known = stored.select("url").distinct().withColumn("known", F.lit(True))

    # One row per URL, reduced before the shuffle and before it meets the
    # stored URLs, so a URL with very many copies never gathers in one task.
    payload = ["source", *(c for c in CORPUS_COLUMNS if c != "url")]
    winners = faultless.groupBy("url").agg(F.max(F.struct("_order", *payload)).alias("_w")).join(known, "url", "left_anti")
    new_rows = fill_dates(winners.select("url", *(F.col(f"_w.{c}").alias(c) for c in payload)), lookup)

    best = faultless.groupBy("url").agg(F.max("_order").alias("_best")).join(known, "url", "full")
    outcome = (
        F.when(F.col("known"), "known").when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("_order") == F.col("_best"), "stored").otherwise("superseded")
    )
    flagged = fill_dates(items.drop("text"), lookup).join(best, "url", "left").withColumn("outcome", outcome)
    flagged = flagged.withColumn("reason", F.when(F.col("outcome") == "rejected", F.col("reason"))).drop("_order", "_best", "known", "kept")
    rejects = items.filter("reason is not null").join(known, "url", "left_anti").select(*order_cols, "url", "reason")
    return RefreshResult(new_rows.select(*CORPUS_COLUMNS), rejects, flagged)


def run_metrics(flagged: DataFrame) -> DataFrame:
    """One row of counters for a refresh run."""
    return flagged.agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("outcome") == "known").alias("n_known_skipped"),
        F.count_if(F.col("outcome") == "rejected").alias("n_rejected"),
        F.count_if(F.col("outcome") == "superseded").alias("n_duplicates_removed"),
        F.count_if((F.col("outcome") == "stored") & F.col("release_inferred")).alias("n_release_inferred"),
        F.count_if((F.col("outcome") == "stored") & F.col("meeting_assigned")).alias("n_meeting_assigned"),
        F.count_if(F.col("outcome") == "stored").alias("n_stored"),
        F.count_if(F.col("meeting_ok") == F.lit(False)).alias("n_bad_meeting_dates"),
        F.count_if(F.col("release_ok") == F.lit(False)).alias("n_bad_release_dates"),
    )


def family_release_summary(result: RefreshResult, kind_family: DataFrame) -> DataFrame:
    """Per family of the stored rows: documents, covered meetings (distinct
    dates, first and last) and release dates that had to be inferred."""
    rows = result.flagged.filter("outcome = 'stored'")
    fam = C.assign_families(rows, kind_family)
    return fam.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_distinct("meeting_date").alias("n_meetings"),
        F.min("meeting_date").alias("first_meeting"),
        F.max("meeting_date").alias("last_meeting"),
        F.count_if(F.col("release_inferred")).alias("n_release_inferred"),
    )
