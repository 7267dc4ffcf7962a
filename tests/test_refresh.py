"""Properties of the corpus refresh, the sinks and the streaming refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpusforge.operators import curate as C
from corpusforge.plans import queries as Q
from corpusforge.plans import refresh as R
from corpusforge.sources import corpus as io
from corpusforge.sources.tables import fresh_dir, read_table
from corpusforge.streaming import refresh_stream as RS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    # "odd" is a small copy of the tables with nulls, repeated rows and keys.
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def _refresh(spark, folder, stored=None):
    raw = read_table(spark, folder, "raw_items")
    stored = read_table(spark, folder, "stored_docs") if stored is None else stored
    return R.refresh(raw, stored, read_table(spark, folder, "meeting_calendar"))


def test_new_urls_are_unique_and_unknown(spark, folder):
    new = _refresh(spark, folder).new_rows
    stored = read_table(spark, folder, "stored_docs").select("url")
    assert new.count() == new.select("url").distinct().count()
    assert new.join(stored, "url").count() == 0


def test_rerun_adds_nothing(spark, folder):
    new = _refresh(spark, folder).new_rows.select(*io.CORPUS_COLUMNS)
    corpus = read_table(spark, folder, "stored_docs").select(*io.CORPUS_COLUMNS).unionByName(new)
    assert _refresh(spark, folder, corpus).new_rows.count() == 0


def test_every_item_counts_once(spark, folder):
    result = _refresh(spark, folder)
    m = R.run_metrics(result.flagged).first()
    assert m["n_items"] == read_table(spark, folder, "raw_items").count()
    assert m["n_items"] == m["n_known_skipped"] + m["n_rejected"] + m["n_duplicates_removed"] + m["n_stored"]
    assert m["n_stored"] == result.new_rows.count() > 0
    assert result.flagged.filter("(outcome = 'rejected') <> (reason is not null)").count() == 0


def test_outcomes(spark):
    # Items made up for the test.
    def item(i, url, meeting="March 21 2023", release=None, text="words"):
        return (i, "historical_materials", "Statement", meeting, release, url, None if text is None else [text])

    raw = [item(1, "/a"), item(2, "/b"), item(3, "/b"), item(4, "/b", text=None), item(5, "/c", "Sept. 5, 2001"),
           item(6, "/d", release="released spring 2023"), item(7, "/a", text=None), item(8, None)]
    raw = spark.createDataFrame(raw, "item_id long, source string, kind_raw string, meeting_date_raw string, release_date_raw string, url_raw string, text_parts array<string>")
    stored = spark.createDataFrame([("https://www.centralbank.example/a",)], "url string")
    calendar = spark.createDataFrame([], "meeting_date date")
    result = R.refresh(raw, stored, calendar)
    assert {r.item_id: (r.outcome, r.reason) for r in result.flagged.collect()} == {
        1: ("known", None), 2: ("superseded", None), 3: ("stored", None), 4: ("rejected", "missing text"),
        5: ("rejected", "unreadable meeting_date"), 6: ("rejected", "unreadable release_date"), 7: ("known", None), 8: ("rejected", "missing url"),
    }
    assert [r.url for r in result.new_rows.collect()] == ["https://www.centralbank.example/b"]


def test_families_partition_the_corpus(spark, folder):
    fam = Q.assign_families(spark, folder)
    assert fam.count() == read_table(spark, folder, "stored_docs").count()
    assert fam.filter(F.col("family").isNull()).count() == 0


def test_repartitioning_changes_nothing(spark, folder):
    raw = read_table(spark, folder, "raw_items")
    stored = read_table(spark, folder, "stored_docs")
    cal = read_table(spark, folder, "meeting_calendar")
    a = R.refresh(raw, stored, cal).new_rows.collect()
    b = R.refresh(raw.repartition(7, "url_raw"), stored.repartition(3), cal).new_rows.collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_stream_matches_batch_and_restart_adds_nothing(spark, folder):
    corpus = fresh_dir(spark, "test-stream-corpus")
    checkpoint = fresh_dir(spark, "test-stream-checkpoint")
    stored = read_table(spark, folder, "stored_docs").select(*io.CORPUS_COLUMNS)
    io.append_corpus(stored, corpus)
    cal = read_table(spark, folder, "meeting_calendar")
    schema = read_table(spark, folder, "raw_items").schema
    # A table of many part files gives the same rows as one file.
    many = fresh_dir(spark, "test-stream-items")
    read_table(spark, folder, "raw_items").repartition(40).write.parquet(many)
    items = RS.raw_item_stream(spark, many, schema)
    assert RS.run_refresh_stream(items, corpus, cal, checkpoint) == 1
    after = spark.read.parquet(corpus).select(*io.CORPUS_COLUMNS)
    after_first = after.count()
    assert sorted(map(str, after.collect())) == sorted(map(str, stored.unionAll(_refresh(spark, folder).new_rows).collect()))
    assert RS.run_refresh_stream(RS.raw_item_stream(spark, many, schema), corpus, cal, checkpoint) == 0
    # A batch re-run after its rows were appended (a failure before the
    # stream committed it) finds every URL stored and adds nothing.
    RS.refresh_batch(read_table(spark, folder, "raw_items"), corpus, cal)
    assert spark.read.parquet(corpus).count() == after_first


def test_one_file_streams_like_a_folder(spark, folder):
    after = Q.stream_refresh_corpus(spark, folder).count()
    assert after == read_table(spark, folder, "stored_docs").count() + _refresh(spark, folder).new_rows.count()


def test_missing_corpus_and_calendar_are_empty(spark, scratch_dir):
    assert Q.read_known_urls(spark, scratch_dir).count() == 0
    missing = os.path.join(scratch_dir, "nothing-here")
    assert io.read_parquet_or_empty(spark, missing, io.CORPUS_SCHEMA).count() == 0
    assert io.read_optional_calendar(spark, missing).count() == 0


def test_dedup_keeps_one_row_per_url(spark, folder):
    d = C.dedup_stored(read_table(spark, folder, "stored_docs"))
    assert d.count() == d.select("url").distinct().count()


def test_versions_switch_only_after_commit(spark):
    root = fresh_dir(spark, "test-versions")
    first = io.write_version(spark.range(3).toDF("x"), root)
    second = io.write_version(spark.range(5).toDF("x"), root)
    assert io.read_latest_version(spark, root).count() == 5
    # The previous version stays readable.
    assert spark.read.parquet(first).count() == 3
    # A folder written without a commit is never read.
    spark.range(7).toDF("x").write.parquet(root + "/v=00000003-unfinished")
    assert io.latest_version(spark, root) == (2, second)


def test_of_two_writers_of_one_version_the_first_wins(spark):
    root = fresh_dir(spark, "test-writers")
    io.write_version(spark.range(3).toDF("x"), root)
    late = io.next_version(spark, root)
    first = io.write_version(spark.range(5).toDF("x"), root)
    with pytest.raises(FileExistsError):
        io.commit_version(spark, root, late, f"{root}/late")
    assert io.latest_version(spark, root) == (2, first) and io.next_version(spark, root) == 3


def test_family_outputs_hold_their_rows_in_order(spark, folder):
    import glob

    import pyarrow.parquet as pq

    best = C.dedup_stored(read_table(spark, folder, "stored_docs")).drop("stored_at")
    fam = C.assign_families(best, read_table(spark, folder, "kind_family"))
    target = fresh_dir(spark, "test-families")
    io.write_families(fam, target)
    present = {r["family"] for r in fam.select("family").distinct().collect()}
    folders = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(target, "family=*"))}
    assert folders == present
    for family in present:
        parts = sorted(glob.glob(os.path.join(target, f"family={family}", "*.parquet")))
        rows = []
        for part in parts:
            t = pq.read_table(part, columns=["meeting_date", "url"])
            rows.extend(zip(t.column("meeting_date").to_pylist(), t.column("url").to_pylist()))
        keys = [(d is not None, d, u) for d, u in rows]
        assert keys == sorted(keys)
        assert len(rows) == fam.filter(F.col("family") == family).count()


def test_description_report_agrees_with_its_parts(spark, folder):
    report = Q.corpus_description_report(spark, folder)
    kinds = {(r["document_kind"], r["n_docs"], r["rank"]) for r in report.filter("section = 'kinds'").collect()}
    ranked = {(r["document_kind"], r["n_docs"], r["rank"]) for r in Q.sort_by_count(spark, folder).collect()}
    assert kinds == ranked
    overview = report.filter("section = 'overview'")
    total = overview.filter("family = 'total'").first()
    families = overview.filter("family <> 'total'").collect()
    assert sum(r["n_docs"] for r in families) == total["n_docs"]
    assert sorted(r["rank"] for r in families) == list(range(1, len(families) + 1))
    per_family = report.filter("section = 'family_kinds'").groupBy("family").agg(F.sum("n_docs").alias("n"))
    by_family = {r["family"]: r["n"] for r in per_family.collect()}
    assert by_family == {r["family"]: r["n_docs"] for r in families}


def test_stored_audit_and_dedup_add_up(spark, folder):
    stored = read_table(spark, folder, "stored_docs")
    removed = Q.stored_duplicate_audit(spark, folder).agg(F.sum("n_removed")).first()[0] or 0
    assert removed + Q.dedup_stored_corpus(spark, folder).count() == stored.count()


def test_exported_csv_with_any_line_ending_reads_back(spark):
    # Texts made up for the test; the first record holds a carriage return.
    rows = [("a", None, None, 'one\rtwo "x", \\', "u1"), ("", None, None, "a\r\nb\n", "u2"), ("b", None, None, " NA ", "u3")]
    corpus = spark.createDataFrame(rows, io.CORPUS_SCHEMA).coalesce(1)
    path = fresh_dir(spark, "csv")
    io.write_corpus_csv(corpus, path)
    assert sorted(map(tuple, io.read_corpus_csv(spark, path).collect())) == sorted(rows)
