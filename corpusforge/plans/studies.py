"""Jobs that study a stored corpus: what the site has revised or withdrawn
since, what was public before each meeting, and which words set a year apart.
The named queries over a folder of tables come last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusforge.functions.text import WS, clean_text, is_blank
from corpusforge.operators import calendar as CAL
from corpusforge.operators import curate as C
from corpusforge.operators import pages as X
from corpusforge.operators import pdf
from corpusforge.plans import ingest as I
from corpusforge.plans import queries as Q
from corpusforge.plans import upkeep as U
from corpusforge.sources.tables import broadcast_if_small, materialize, read_table

# Largest table of years, or of kinds and meetings, that is broadcast.
MAX_GROUPS = 1_000_000


def _fingerprint(text: Column) -> Column:
    """Equal for texts that differ in white space only."""
    return F.sha2(F.regexp_replace(text, WS, "").cast("binary"), 256)


def _latest_fetches(snapshots: DataFrame) -> DataFrame:
    """url, gone (its latest fetch found no page) and target_snapshot_id (its
    latest successful fetch)."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    fetch = F.struct("fetched_at", "snapshot_id", "http_status")
    rows = snapshots.select("url", fetch.alias("fetch"), ok.alias("ok")).groupBy("url")
    rows = rows.agg(F.max("fetch").alias("last"), F.max(F.when(F.col("ok"), F.col("fetch"))).alias("best"))
    gone = F.coalesce(F.col("last.http_status") == 404, F.lit(False))
    return rows.select("url", gone.alias("gone"), F.col("best.snapshot_id").alias("target_snapshot_id"))


def recheck_documents(stored: DataFrame, snapshots: DataFrame, spans: DataFrame) -> DataFrame:
    """Compare stored documents with what the site publishes now.

    ``stored`` has one row per url, with document_kind and text. Returns url,
    document_kind, status and site_text. A document is 'withdrawn' if the
    latest fetch of its url got a 404, 'unseen' if the site gives no text for
    it, 'unchanged' if only white space differs, else 'revised'; only then is
    site_text set. The site's text is that of the decoded PDF or, without one,
    of the latest page that was fetched, read by the layout of its kind.

    Stored texts enter the joins as fingerprints, and page bodies are read only
    where a document needs them.
    """
    stored = stored.select("url", "document_kind", _fingerprint(F.coalesce("text", F.lit(""))).alias("stored_print"))
    stored = materialize(stored, "stored-prints")
    rows = stored.join(_latest_fetches(snapshots), "url", "left").withColumn("gone", F.coalesce("gone", F.lit(False)))
    seen = rows.filter("not gone").select("url")
    pdfs = materialize(pdf.document_text(spans, only=seen).select("url", F.col("text").alias("pdf_text")), "pdf-texts")
    rows = rows.join(pdfs.select("url", F.lit(True).alias("is_pdf")), "url", "left")
    rows = materialize(rows, "stored-and-fetched")

    pages = rows.filter("not gone and is_pdf is null and target_snapshot_id is not null").select("url", "document_kind", "target_snapshot_id")
    layouts = I.target_content(pages, snapshots, X.extract_document, X.DOCUMENT_FIELDS).drop("landing_anchors")
    parts = (
        F.when(F.col("document_kind") == "statement", F.col("statement.parts"))
        .when(F.col("document_kind") == "implementation_note", F.col("note.parts"))
        .otherwise(F.col("body_parts"))
    )
    texts = pages.join(layouts, "target_snapshot_id").select("url", clean_text(parts).alias("site_text"))
    texts = texts.unionByName(pdfs.withColumnRenamed("pdf_text", "site_text"))

    status = (
        F.when(F.col("gone"), "withdrawn")
        .when(F.col("site_text").isNull() | is_blank(F.col("site_text")), "unseen")
        .when(_fingerprint(F.col("site_text")) == F.col("stored_print"), "unchanged")
        .otherwise("revised")
    )
    rows = rows.join(texts, "url", "left").withColumn("status", status)
    revised = F.when(F.col("status") == "revised", F.col("site_text"))
    return rows.select("url", "document_kind", "status", revised.alias("site_text"))


def public_record(documents: DataFrame, calendar: DataFrame) -> DataFrame:
    """What was public before each meeting, by document kind.

    ``documents`` has one row per url, with document_kind and release_date.
    One row per meeting and kind with a document released before that day:
    meeting_date, document_kind, n_public, n_new (those not public at the
    meeting before), latest_release and latest_urls (released that day).
    Documents without release date are left out.

    Documents are counted at the first meeting that they precede. Each count is
    then carried on to the meetings up to the kind's next release, so no
    document is compared with more than one meeting.
    """
    released = documents.select("url", "document_kind", "release_date").filter("release_date is not null")
    released = CAL.MeetingLookup(calendar).attach(released, "release_date", "meeting_date").filter("meeting_date is not null")
    released = materialize(released, "released-documents")

    order = Window.orderBy("meeting_date")  # over distinct days, so few rows
    meetings = CAL.read_calendar_dates(calendar).select("meeting_date", F.row_number().over(order).alias("no"))
    meetings = broadcast_if_small(materialize(meetings, "meetings"), CAL.MAX_LOOKUP_DAYS)

    key = ["document_kind", "meeting_date"]
    steps = released.groupBy(*key).agg(F.count(F.lit(1)).alias("n_new"), F.max("release_date").alias("release_date"))
    steps = materialize(steps, "releases-by-meeting")
    latest = released.join(broadcast_if_small(steps.drop("n_new"), MAX_GROUPS), [*key, "release_date"], "left_semi")
    latest = latest.groupBy(*key).agg(F.array_sort(F.collect_list("url")).alias("latest_urls"))

    by_kind = Window.partitionBy("document_kind").orderBy("no")  # at most one row per meeting
    steps = steps.join(meetings, "meeting_date").select(
        *key, "n_new", "release_date", "no",
        F.sum("n_new").over(by_kind).alias("n_public"),
        F.lead("no").over(by_kind).alias("next_no"),
    )
    last = meetings.agg(F.max("no").alias("last_no"))
    until = F.coalesce(F.col("next_no") - 1, F.col("last_no"))
    steps = steps.join(latest, key).join(F.broadcast(last)).withColumn("at", F.explode(F.sequence("no", until)))
    at = meetings.select(F.col("meeting_date").alias("at_date"), F.col("no").alias("at"))
    return steps.join(at, "at").select(
        F.col("at_date").alias("meeting_date"),
        "document_kind",
        "n_public",
        F.when(F.col("at") == F.col("no"), F.col("n_new")).otherwise(F.lit(0)).cast("bigint").alias("n_new"),
        F.col("release_date").alias("latest_release"),
        "latest_urls",
    )


def key_terms(documents: DataFrame, top: int = 10) -> DataFrame:
    """The words that most set each year's documents apart from other years.

    ``documents`` has meeting_date and text. Words are runs of letters, in
    lower case. Returns year, rank, word, n (its count in the year) and score,
    the log-likelihood ratio of its counts in and outside the year. Only words
    that are more frequent in the year than elsewhere are ranked, ties by word.
    """
    words = documents.filter("meeting_date is not null").select(
        F.year("meeting_date").alias("year"), F.explode(F.split("text", r"\P{L}+")).alias("word")
    )
    counts = words.filter("word <> ''").groupBy("year", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "words-by-year")
    years = counts.groupBy("year").agg(F.sum("n").alias("in_year"))
    total = years.agg(F.sum("in_year").alias("total"))
    years = broadcast_if_small(years.join(F.broadcast(total)), MAX_GROUPS)

    a, c = F.col("n").cast("double"), F.col("in_year").cast("double")
    b = (F.sum("n").over(Window.partitionBy("word")) - F.col("n")).cast("double")  # at most one row per year
    d = (F.col("total") - F.col("in_year")).cast("double")
    rows = counts.withColumn("b", b).join(years, "year").withColumn("d", d)
    b, d = F.col("b"), F.col("d")
    rows = rows.filter((d > 0) & (a / c > b / F.nullif(d, F.lit(0.0))))
    expected = (a + b) / (c + d)
    elsewhere = F.when(b > 0, b * F.ln(b / (d * expected))).otherwise(F.lit(0.0))
    rows = rows.withColumn("score", 2 * (a * F.ln(a / (c * expected)) + elsewhere))
    best = Window.partitionBy("year").orderBy(F.desc("score"), "word")
    rows = rows.select("year", F.row_number().over(best).alias("rank"), "word", "n", "score")
    return rows.filter(F.col("rank") <= top)


# -- named queries ------------------------------------------------------------------------


def rechecked_documents(spark: SparkSession, root: str) -> DataFrame:
    """url, document_kind, status, site_text: every stored document compared
    with what the site publishes now."""
    best = C.dedup_stored(read_table(spark, root, "stored_docs"))
    return recheck_documents(best, read_table(spark, root, "snapshots"), read_table(spark, root, "pdf_spans"))


def public_record_at_meetings(spark: SparkSession, root: str) -> DataFrame:
    """meeting_date, document_kind, n_public, n_new, latest_release,
    latest_urls: what was public before each meeting."""
    calendar = read_table(spark, root, "meeting_calendar")
    best = C.dedup_stored(read_table(spark, root, "stored_docs"))
    return public_record(U.backfill_dates(best, calendar), calendar)


def yearly_key_terms(spark: SparkSession, root: str) -> DataFrame:
    """year, rank, word, n, score: the ten words that most set a year apart."""
    return key_terms(C.dedup_stored(read_table(spark, root, "stored_docs")))


PUBLIC_RECORD_SQL = f'''
WITH d AS (SELECT url, document_kind, release_date FROM ({U.BACKFILLED_CORPUS_SQL}) WHERE release_date IS NOT NULL),
m AS (SELECT meeting_date, lag(meeting_date) OVER (ORDER BY meeting_date) AS previous
      FROM (SELECT DISTINCT meeting_date FROM meeting_calendar WHERE meeting_date IS NOT NULL)),
p AS (SELECT m.*, d.*, max(release_date) OVER (PARTITION BY meeting_date, document_kind) AS latest
      FROM m JOIN d ON d.release_date < m.meeting_date)
SELECT meeting_date, document_kind, count(*) AS n_public,
  count(*) FILTER (WHERE previous IS NULL OR release_date >= previous) AS n_new,
  max(latest) AS latest_release, list(url ORDER BY url) FILTER (WHERE release_date = latest) AS latest_urls
FROM p GROUP BY meeting_date, document_kind
'''

YEARLY_KEY_TERMS_SQL = rf'''
WITH w AS (SELECT year(meeting_date) AS year, lower(unnest(regexp_extract_all(text, '\p{{L}}+'))) AS word
           FROM ({Q.DEDUP_STORED_CORPUS_SQL}) WHERE meeting_date IS NOT NULL),
n AS (SELECT year, word, count(*) AS n FROM w GROUP BY year, word),
x AS (SELECT year, word, n, n::DOUBLE AS a, (sum(n) OVER (PARTITION BY word) - n)::DOUBLE AS b,
             (sum(n) OVER (PARTITION BY year))::DOUBLE AS c, (sum(n) OVER () - sum(n) OVER (PARTITION BY year))::DOUBLE AS d FROM n),
e AS (SELECT *, (a + b) / (c + d) AS e FROM x WHERE d > 0 AND a * d > b * c),
s AS (SELECT *, 2 * (a * ln(a / (c * e)) + CASE WHEN b > 0 THEN b * ln(b / (d * e)) ELSE 0 END) AS score FROM e)
SELECT year::INT AS year, rank::INT AS rank, word, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
'''
