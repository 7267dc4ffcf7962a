"""Named queries over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.llm import (
    decontamination,
    exact_dedup,
    held_items,
    language,
    line_dedup,
    line_matches,
    ngram_join,
    packing,
    passages,
    personal_data,
    quality,
    resampling,
    sharding,
    toxicity,
)
from corpusforge.sources.tables import read_table


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that is kept of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards, and its shard among nine."""
    placed = sharding.shard_documents(read_table(spark, sf_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the ids."""
    docs = read_table(spark, sf_dir, "documents")
    unseen = language.held_out(F.col("doc_id"), 3, 1)
    model = language.fit_languages(docs.filter(~unseen).select("text", "lang"))
    return language.identify_languages(docs, model).select("doc_id", unseen.alias("held_out"), "lang_pred", "score", "spans")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the ids."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    unseen = language.held_out(F.col("doc_id"), 5, 0)
    return toxicity.score_toxicity(docs, labels, ~unseen).select("doc_id", unseen.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near-equal documents."""
    return ngram_join.near_duplicates(read_table(spark, sf_dir, "documents"))


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words once passages of 35 repeated words are removed."""
    left = passages.remove_repeated(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs, items = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    return decontamination.benchmark_matches(docs, items)


def documents_with_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item word for word, with the
    item's answer."""
    return held_items.held_items(*(read_table(spark, sf_dir, t) for t in ("documents", "benchmark")))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.personal_data_digest(personal_data.personal_data(read_table(spark, sf_dir, "documents")))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its lines that nearly repeat an earlier line."""
    docs = read_table(spark, sf_dir, "documents")
    return line_dedup.lines_per_document(docs, line_dedup.repeated_lines(docs))


def matched_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that nearly repeats an earlier line, with the line it matches."""
    docs = read_table(spark, sf_dir, "documents")
    return line_matches.with_texts(docs, line_matches.line_matches(docs))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the ids."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    unseen = language.held_out(F.col("doc_id"), 4, 2)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, ~unseen), least=0.7)
    return scored.select("doc_id", unseen.alias("held_out"), "score", "predicted")


def drawn_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the
    tenth that is drawn in proportion to it."""
    docs, target = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    return resampling.importance_scores(docs, target, percent=10, least_words=20)
