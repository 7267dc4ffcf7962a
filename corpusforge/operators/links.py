"""Link rules: from extracted anchors to candidate documents.

Everything here is a column expression over the rows the page extractors
emit, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge import profile as P
from corpusforge.functions.dates import parse_free_date
from corpusforge.functions.text import WS
from corpusforge.functions.urls import join_url, url_host, url_path

# A size as the site prints it, such as "283 KB"; digits may be missing.
SIZE = r"\p{Nd}*\.?\p{Nd}* [KM]B"
# A link whose text is only a format marker takes its kind from the context.
FORMAT_ONLY = rf"\A(PDF|HTML|{SIZE} PDF)\z"
# "PDF | HTML" or "HTML | PDF" beside each other, the PDF after a space.
TWIN_CONTEXT = rf" PDF{WS}*\|{WS}*HTML|HTML{WS}*\|{WS}*(?:{SIZE})? PDF"
# A "(Released ...)" note on one line, up to the next ")".
RELEASED_NOTE = r"(?i)\((released[^)\n]*)\)"
# The release date beside a calendar link, up to the next ")".
CALENDAR_RELEASED = r"\(Released ([^)]*)\)"


def _contains_upper(c: Column, word: str) -> Column:
    return F.upper(c).contains(word.upper())


# -- meeting calendar ---------------------------------------------------------


def calendar_meetings(meetings: DataFrame) -> DataFrame:
    """Raw meeting date (month, days and year heading) and its parsed date."""
    raw = F.when(
        F.col("month").isNotNull() & F.col("days").isNotNull() & F.col("heading").isNotNull(),
        F.concat(F.col("month"), F.lit(" "), F.col("days"), F.lit(" "), F.col("heading")),
    )
    return meetings.withColumn("raw", raw).withColumn("meeting_date", parse_free_date(F.col("raw")))


def minutes_links(meetings: DataFrame) -> DataFrame:
    """The first exact ``HTML`` anchor of each meeting's minutes panel."""
    first = F.try_element_at(F.filter("minutes_anchors", lambda a: a["text"] == "HTML"), F.lit(1))
    note = F.when(
        F.col("minutes_text").rlike(CALENDAR_RELEASED),
        F.regexp_extract("minutes_text", CALENDAR_RELEASED, 1),
    )
    return (
        meetings.withColumn("_a", first)
        .filter(F.col("_a").isNotNull())
        .select(
            "*",
            F.col("_a.href").alias("href"),
            note.alias("release_raw"),
            F.lit("minutes").alias("document_kind"),
        )
        .drop("_a")
    )


def statement_links(meetings: DataFrame) -> DataFrame:
    """Statement (``HTML``) and implementation-note anchors of each meeting."""
    a = meetings.select("*", F.explode("statement_anchors").alias("_a"))
    kind = F.when(F.col("_a.text") == "HTML", F.lit("statement")).when(
        F.col("_a.text") == "Implementation Note", F.lit("implementation_note")
    )
    return (
        a.withColumn("document_kind", kind)
        .filter(F.col("document_kind").isNotNull())
        .select("*", F.col("_a.pos").alias("anchor_no"), F.col("_a.href").alias("href"))
        .drop("_a")
    )


def press_links(meetings: DataFrame) -> DataFrame:
    """Press-conference landing-page anchors of each meeting."""
    a = meetings.select("*", F.explode("press_anchors").alias("_a"))
    return (
        a.filter(_contains_upper(F.col("_a.text"), "press conference"))
        .select(
            "*",
            F.col("_a.pos").alias("anchor_no"),
            F.col("_a.href").alias("href"),
            F.lit("press_conference").alias("document_kind"),
        )
        .drop("_a")
    )


def first_transcript_link(landings: DataFrame) -> DataFrame:
    """First ``press conference transcript`` anchor of each landing page."""
    first = F.try_element_at(
        F.filter("anchors", lambda a: F.upper(a["text"]).contains("PRESS CONFERENCE TRANSCRIPT")), F.lit(1)
    )
    return (
        landings.withColumn("_a", first)
        .filter(F.col("_a").isNotNull())
        .withColumn("href", F.col("_a.href"))
        .drop("_a", "anchors")
    )


# -- historical year pages -----------------------------------------------------


def classify_links(links: DataFrame) -> DataFrame:
    """Raw document kind and raw meeting date of each historical link, by the
    site's ordered rules; links without anchor text are left out."""
    anchor = F.col("anchor_text")
    ctx = F.col("context_text")
    stripped = F.regexp_replace(anchor, r"\([^\n]*\)", "")
    greenbook = (
        F.when(_contains_upper(anchor, "PART 1"), F.lit("greenbook_part_one"))
        .when(_contains_upper(anchor, "PART 2"), F.lit("greenbook_part_two"))
        .when(_contains_upper(anchor, "SUPPLEMENT"), F.lit("greenbook_supplement"))
        .otherwise(anchor)
    )
    intermeeting = _contains_upper(ctx, "INTERMEETING EXECUTIVE COMMITTEE MINUTES")
    kind = (
        F.when(stripped.rlike(FORMAT_ONLY), ctx)
        .when(_contains_upper(ctx, "GREENBOOK"), greenbook)
        .when(_contains_upper(anchor, "SUPPLEMENT"), F.lit("greenbook_supplement"))
        .when(_contains_upper(ctx, "BEIGE"), F.lit("beige_book"))
        .when(intermeeting, F.lit("intermeeting_executive_committee_minutes"))
        .otherwise(anchor)
    )
    rule5 = (
        ~stripped.rlike(FORMAT_ONLY)
        & ~_contains_upper(ctx, "GREENBOOK")
        & ~_contains_upper(anchor, "SUPPLEMENT")
        & ~_contains_upper(ctx, "BEIGE")
        & intermeeting
    )
    meeting = F.when(rule5, anchor).otherwise(F.col("heading"))
    return links.filter(anchor.isNotNull()).withColumn("raw_kind", kind).withColumn("meeting_raw", meeting)


def stated_release_dates(links: DataFrame) -> DataFrame:
    """The ``(Released ...)`` note printed beside a link, shared by every
    anchor of the same parent; ``reject`` when the word occurs without a note."""
    ctx = F.col("context_text")
    has_word = _contains_upper(ctx, "RELEASED")
    note = F.when(ctx.rlike(RELEASED_NOTE), F.regexp_extract(ctx, RELEASED_NOTE, 1))
    return links.withColumn("release_raw", F.when(has_word, note)).withColumn(
        "reject", F.coalesce(has_word & note.isNull(), F.lit(False))
    )


def route_by_format(links: DataFrame, pdf_mark: str = P.PDF_MARK, html_mark: str = P.HTML_MARK) -> DataFrame:
    """``twin`` (an HTML link listed beside a PDF of the same document) and
    ``fmt``: 'pdf', 'html' or null, by case-sensitive substrings of the href."""
    twin = F.coalesce(
        (F.col("anchor_text") == "HTML") & F.col("context_text").rlike(TWIN_CONTEXT), F.lit(False)
    )
    fmt = (
        F.when(twin, F.lit(None))
        .when(F.col("href").contains(pdf_mark), F.lit("pdf"))
        .when(F.col("href").contains(html_mark), F.lit("html"))
    )
    return links.withColumn("twin", twin).withColumn("fmt", fmt.cast("string"))


def follow_links(links: DataFrame, page_url_col: str, targets: DataFrame) -> DataFrame:
    """Attach every successful fetch of each link's target page.

    The target key is the href resolved against the linking page (fragment
    dropped, query kept). Only the target's URL and snapshot id take part in
    the join; links without a fetched target keep a null target.
    """
    keyed = links.withColumn("target_url", join_url(F.col(page_url_col), F.col("href")))
    t = targets.select(F.col("url").alias("target_url"), F.col("snapshot_id").alias("target_snapshot_id"))
    return keyed.join(t, "target_url", "left")


# -- release tables ----------------------------------------------------------------


def preferred_link(anchors: Column) -> Column:
    """The first anchor whose text contains 'pdf', else the last containing
    'html' (both ignoring case); null when neither exists."""
    pdfs = F.filter(anchors, lambda a: F.upper(a["text"]).contains("PDF"))
    htmls = F.filter(anchors, lambda a: F.upper(a["text"]).contains("HTML"))
    return F.coalesce(F.try_element_at(pdfs, F.lit(1)), F.try_element_at(htmls, F.lit(-1)))["href"]


def release_table_year(url: Column, fetched_at: Column, current_year: int | None) -> Column:
    """Year of a release table: from the path of an archive year page; for
    the current-year page the given year, or the year the page was fetched."""
    path = url_path(url)
    from_path = F.regexp_extract(path, P.RELEASE_YEAR_PATH, 1)
    current = F.lit(str(current_year)) if current_year is not None else F.year(fetched_at).cast("string")
    return F.when(path.rlike(P.RELEASE_YEAR_PATH), from_path).when(path.rlike(P.RELEASE_CURRENT_PATH), current)


def release_table_rows(rows: DataFrame) -> DataFrame:
    """Raw release date (first cell text and year) and preferred link."""
    return rows.withColumn(
        "release_raw", F.concat(F.col("first_cell"), F.lit(" "), F.col("year"))
    ).withColumn("href", preferred_link(F.col("anchors"))).withColumn("document_kind", F.lit("beige_book"))


# -- domains ----------------------------------------------------------------------


def allowed_host(host: Column, site_host: str = P.SITE_HOST) -> Column:
    """True for no host, the site's host, or one of its subdomains."""
    h = F.lower(host)
    return host.isNull() | (h == site_host.lower()) | h.endswith("." + site_host.lower())


def filter_domains(df: DataFrame, url_col: str, site_host: str = P.SITE_HOST) -> DataFrame:
    """Keep rows whose link stays on the site (or is relative); adds ``host``."""
    with_host = df.withColumn("host", url_host(F.col(url_col)))
    return with_host.filter(allowed_host(F.col("host"), site_host))
