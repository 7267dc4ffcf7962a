"""Corpus storage: reading, appending, versioned rewrites, family outputs,
CSV export and the meeting-calendar file.

The corpus is stored as Parquet so that values such as the text ``NA`` or an
empty kind survive unchanged. A rewrite never replaces the data being read:
it writes a new version folder and then commits it with a small file; readers
take the newest committed version, so a half-written version is never seen, and
of two writers of one version only the first succeeds.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

CORPUS_COLUMNS = ["document_kind", "meeting_date", "release_date", "text", "url"]
CORPUS_SCHEMA = StructType(
    [
        StructField("document_kind", StringType()),
        StructField("meeting_date", DateType()),
        StructField("release_date", DateType()),
        StructField("text", StringType()),
        StructField("url", StringType()),
    ]
)
CALENDAR_SCHEMA = StructType([StructField("meeting_date", DateType())])

# CSV options under which quotes, commas, backslashes, newlines and edge
# spaces survive a write and read-back.
CSV_WRITE = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
CSV_READ = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # Without it the reader takes the first line ending it meets, in a text or not.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    # An unquoted empty field is null and a quoted one ("") is the empty
    # string. The reader maps an unquoted empty field to ``nullValue`` and then
    # turns every value equal to ``nullValue`` into null, so ``nullValue`` must
    # differ from ``emptyValue``; a control character never appears in a field.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet data at ``path``, or an empty frame when it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise


def known_urls(corpus: DataFrame) -> DataFrame:
    """Distinct stored URLs with the number of stored rows of each."""
    return corpus.groupBy("url").agg(F.count(F.lit(1)).alias("n_rows"))


def read_optional_calendar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Distinct meeting dates at ``path``; an absent calendar is empty."""
    try:
        if fmt == "csv":
            df = spark.read.schema(CALENDAR_SCHEMA).options(header="true").csv(path)
        else:
            df = spark.read.parquet(path).select(F.col("meeting_date").cast("date"))
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], CALENDAR_SCHEMA)
        raise
    return df.select("meeting_date").dropna().distinct()


# -- CSV export ------------------------------------------------------------------------


def write_corpus_csv(corpus: DataFrame, path: str) -> None:
    """Export the corpus as CSV in column order kind, dates, text, url: the
    rows under ``path``/rows and the one header line under ``path``/header, so
    that joining the header and all row files gives one headed file."""
    rows = corpus.select(*CORPUS_COLUMNS)
    rows.write.mode("errorifexists").options(**CSV_WRITE).csv(f"{path}/rows")
    header = corpus.sparkSession.createDataFrame([(",".join(CORPUS_COLUMNS),)], "line string")
    header.coalesce(1).write.text(f"{path}/header")


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported corpus back with its five typed columns."""
    return spark.read.schema(CORPUS_SCHEMA).options(**CSV_READ).csv(f"{path}/rows")


# -- appends and versioned rewrites ----------------------------------------------------


def append_corpus(rows: DataFrame, path: str) -> None:
    """Append rows to the corpus at ``path`` (created when missing). Existing
    files are never rewritten."""
    rows.select(*CORPUS_COLUMNS).write.mode("append").parquet(path)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """version and data folder of every commit; the folder is empty while, or
    because, the commit was not completed."""
    try:
        files = spark.read.format("binaryFile").load(f"{root}/_commits")
    except AnalysisException as err:
        if _missing(err):
            return None
        raise
    version = F.regexp_extract("path", "([0-9]+)$", 1).cast("long")
    return files.select(version.alias("version"), F.col("content").cast("string").alias("path"))


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The highest committed version under ``root`` and its data folder."""
    commits = _commits(spark, root)
    row = None if commits is None else commits.filter("path <> ''").orderBy(F.desc("version")).first()
    return None if row is None else (row["version"], row["path"])


def next_version(spark: SparkSession, root: str) -> int:
    """The number of the version that comes after all there are."""
    commits = _commits(spark, root)
    return 1 if commits is None else (commits.agg(F.max("version")).first()[0] or 0) + 1


def commit_version(spark: SparkSession, root: str, version: int, target: str) -> None:
    """Make the data folder ``target`` the given version under ``root``.

    Raises FileExistsError if that version exists. The commit is one file,
    created only if absent, so of two writers that reach it at once one fails
    wherever the file system creates files exclusively, as HDFS does.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{root}/_commits/{version:08d}")
    try:
        stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path, False)
    except Py4JJavaError as err:
        if "AlreadyExists" in err.java_exception.getClass().getName():
            raise FileExistsError(f"version {version} under {root} was committed by another writer") from err
        raise
    stream.write(bytearray(target, "utf-8"))
    stream.close()


def write_version(df: DataFrame, root: str, fmt: str = "parquet", options=None) -> str:
    """Write ``df`` as the next version under ``root`` and commit it.

    The data goes to a folder of its own for this attempt; only after that
    write has completed is the version committed, which is what readers
    consult. A failed attempt leaves an uncommitted folder that no reader sees
    and that a retry does not reuse. If another writer commits in the
    meantime, this one gets a FileExistsError and its rows stay unseen.
    """
    version = next_version(df.sparkSession, root)
    target = f"{root}/v={version:08d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").options(**(options or {})).format(fmt).save(target)
    commit_version(df.sparkSession, root, version, target)
    return target


def read_latest_version(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    latest = latest_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(latest[1])


# -- family outputs --------------------------------------------------------------------


def write_families(df: DataFrame, path: str) -> None:
    """One output folder per family present, rows in meeting-date order
    (nulls first, then URL).

    Rows are range-partitioned on (family, meeting date, url), so a large
    family is written by many tasks; part files of a family, read in name
    order, list its rows in order. Empty families get no folder.
    """
    keys = [F.col("family"), F.col("meeting_date").asc_nulls_first(), F.col("url")]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .partitionBy("family")
        .parquet(path)
    )


# -- calendar file ----------------------------------------------------------------------


def write_calendar(dates: DataFrame, root: str) -> str:
    """Write the calendar as one headed CSV file of ascending ISO dates, as
    a new committed version under ``root``. The calendar holds at most one
    row per day, so a single sorted file is small by construction."""
    single = dates.select("meeting_date").repartition(1).sortWithinPartitions("meeting_date")
    return write_version(single, root, fmt="csv", options={"header": "true", "dateFormat": "yyyy-MM-dd"})


def read_calendar_version(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_version(spark, root)
    if latest is None:
        return spark.createDataFrame([], CALENDAR_SCHEMA)
    return spark.read.schema(CALENDAR_SCHEMA).options(header="true").csv(latest[1])
