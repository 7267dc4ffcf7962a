"""Meeting-calendar lookups and the release schedule.

"The first meeting strictly after a date" is an as-of join. Joining on
``calendar.date > d`` would plan a nested loop, so the calendar is turned
into a day lookup instead: every day from one meeting (inclusive) to the day
before the next maps to that next meeting. The lookup has one row per day of
the calendar's span (about 32,000 for ninety years), is broadcast after a
size check, and the large side is never shuffled. Days before the first
meeting map to the first meeting; days on or after the last map to nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge import profile as P
from corpusforge.sources.tables import broadcast_if_small

# Largest day lookup that is broadcast; a longer span joins by shuffle.
MAX_LOOKUP_DAYS = 2_000_000


class MeetingLookup:
    """Next-meeting lookup built once from a calendar DataFrame."""

    def __init__(self, calendar: DataFrame):
        dates = calendar.select("meeting_date").dropna().distinct()
        bounds = dates.agg(F.min("meeting_date").alias("lo"), F.max("meeting_date").alias("hi")).first()
        self.first: dt.date | None = bounds["lo"]
        self.last: dt.date | None = bounds["hi"]
        prev = F.lag("meeting_date").over(Window.orderBy("meeting_date"))
        days = (
            dates.withColumn("_prev", prev)
            .filter(F.col("_prev").isNotNull())
            .select(
                F.explode(F.sequence(F.col("_prev"), F.date_sub("meeting_date", 1))).alias("_lk_day"),
                F.col("meeting_date").alias("_lk_next"),
            )
        )
        self.days = broadcast_if_small(days, MAX_LOOKUP_DAYS)

    def attach(self, df: DataFrame, date_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the first meeting strictly after ``date_col``."""
        if self.first is None:
            return df.withColumn(out_col, F.lit(None).cast("date"))
        joined = df.join(self.days, df[date_col] == self.days["_lk_day"], "left")
        before = F.when(F.col(date_col) < F.lit(self.first), F.lit(self.first))
        return joined.withColumn(out_col, F.coalesce(F.col("_lk_next"), before)).drop("_lk_day", "_lk_next")


def read_calendar_dates(calendar: DataFrame) -> DataFrame:
    return calendar.select("meeting_date").dropna().distinct()


def subsequent_meetings(dates: DataFrame, lookup: MeetingLookup, date_col: str = "meeting_date") -> DataFrame:
    """Next meeting strictly after each date, or the date plus six weeks."""
    out = lookup.attach(dates, date_col, "_found")
    return out.select(
        "*",
        F.coalesce(F.col("_found"), F.date_add(date_col, P.NEXT_MEETING_DEFAULT_DAYS)).alias("next_meeting"),
        F.col("_found").isNull().alias("defaulted"),
    ).drop("_found")


def scheduled_release(kind: Column, m: Column, next_meeting: Column) -> Column:
    """Release date that the schedule gives a document of ``kind`` for the
    meeting ``m``; ``next_meeting`` is the first meeting after ``m`` with the
    six-week default. Null for unscheduled kinds and for a null meeting."""
    year = F.year(m)
    five = F.date_add(m, P.FIVE_YEARS_DAYS)
    minutes = (
        F.when(m >= F.lit(P.MINUTES_RECENT_FROM), F.date_add(m, P.MINUTES_RECENT_DAYS))
        .when(m >= F.lit(P.MINUTES_MIDDLE_FROM), F.date_add(next_meeting, P.MINUTES_MIDDLE_DAYS_AFTER_NEXT))
    )
    actions = (
        F.when(year >= 1976, F.date_add(m, 30))
        .when(year == 1975, F.date_add(m, 45))
        .when(year >= 1967, F.date_add(m, 90))
        .otherwise(F.make_date(year, F.lit(4), F.lit(1)))
    )
    rule = (
        F.when(kind == "minutes", minutes)
        .when(kind.isin(*P.ACTIONS_KINDS), actions)
        .when(kind.isin(*P.HISTORICAL_MINUTES_KINDS), F.greatest(F.lit(P.HISTORICAL_MINUTES_FLOOR), five))
        .when(kind == "transcript", F.greatest(F.lit(P.TRANSCRIPT_FLOOR), five))
        .when(kind.isin(*P.SAME_DAY_KINDS), m)
        .when(kind.isin(*P.FIVE_YEAR_KINDS), five)
    )
    # greatest() skips nulls, so a missing meeting date must stay null here.
    return F.when(m.isNotNull(), rule)


def infer_release_dates(
    df: DataFrame,
    lookup: MeetingLookup,
    kind_col: str = "document_kind",
    meeting_col: str = "meeting_date",
    stated_col: str = "stated",
) -> DataFrame:
    """Fill each row's missing release date from the schedule.

    Adds ``release_date`` (the stated date when present) and ``inferred``
    (true exactly when the stated date is null and a date was filled in).
    Only minutes of 1993-02-01 to 2004-11-30 need the next meeting, so only
    those rows go through the lookup join.
    """
    needs_next = (
        (F.col(kind_col) == "minutes")
        & (F.col(meeting_col) >= F.lit(P.MINUTES_MIDDLE_FROM))
        & (F.col(meeting_col) < F.lit(P.MINUTES_RECENT_FROM))
        & F.col(stated_col).isNull()
    )
    with_next = lookup.attach(df.withColumn("_lk", F.when(needs_next, F.col(meeting_col))), "_lk", "_nm")
    nm = F.coalesce(F.col("_nm"), F.date_add(F.col(meeting_col), P.NEXT_MEETING_DEFAULT_DAYS))
    sched = scheduled_release(F.col(kind_col), F.col(meeting_col), nm)
    return (
        with_next.withColumn("release_date", F.coalesce(F.col(stated_col), sched))
        .withColumn("inferred", F.col(stated_col).isNull() & F.col("release_date").isNotNull())
        .drop("_lk", "_nm")
    )


def calendar_gaps(corpus: DataFrame, calendar: DataFrame) -> DataFrame:
    """Meeting dates of undated-release documents that the calendar lacks."""
    cal = broadcast_if_small(read_calendar_dates(calendar), MAX_LOOKUP_DAYS)
    rows = corpus.filter(F.col("release_date").isNull() & F.col("meeting_date").isNotNull())
    missing = rows.select("meeting_date").join(cal, "meeting_date", "left_anti")
    return missing.groupBy("meeting_date").agg(F.count(F.lit(1)).alias("n_rows"))


def derive_calendar(corpus: DataFrame) -> DataFrame:
    """The distinct non-null meeting dates of a corpus."""
    return corpus.select("meeting_date").dropna().distinct()
