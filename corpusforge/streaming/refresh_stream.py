"""Corpus refresh driven by a stream of arriving raw items.

Raw items land as files in a folder. A file stream picks them up, and each
micro-batch runs the ordinary corpus refresh against the corpus as stored at
that moment, then appends the new rows. The stream's checkpoint records which
files have been handled, so a restarted stream does not read them again; and
because the refresh skips URLs already stored, a batch that is re-run after a
failure between its append and its commit adds nothing the second time.

Within a batch the last arrival of a URL wins; across batches the first
stored row wins, as it does across separate refresh runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusforge.plans import refresh as R
from corpusforge.sources import corpus as io
from corpusforge.sources.tables import materialize


def raw_item_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stream of the raw items at ``path``, one Parquet file or a folder of
    part files. All files that have arrived form one batch, so their number
    does not decide which copy of a document is stored."""
    # As a pattern, a path may name a single file as well as a folder.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def refresh_batch(batch: DataFrame, corpus_path: str, calendar: DataFrame) -> None:
    """Refresh the corpus at ``corpus_path`` with one batch of raw items."""
    spark = batch.sparkSession
    stored = io.read_parquet_or_empty(spark, corpus_path, io.CORPUS_SCHEMA)
    # The new rows are written to the shared scratch folder before the
    # append, so the plan that reads the corpus never runs while files are
    # being added to it.
    new_rows = materialize(R.refresh(batch, stored, calendar).new_rows, "stream-batch")
    io.append_corpus(new_rows, corpus_path)


def run_refresh_stream(
    items: DataFrame, corpus_path: str, calendar: DataFrame, checkpoint_path: str
) -> int:
    """Process every raw item available now, then stop. Returns the number of
    micro-batches that ran."""
    batches = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, corpus_path, calendar)
        batches.append(batch_id)

    query = (
        items.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(batches)
