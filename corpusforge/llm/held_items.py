"""Benchmark items whose words stand unchanged in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.functions.text import WS

#: Letters, combining marks and decimal digits make up words.
WORD_CHARS = r"\p{L}\p{M}\p{Nd}"
#: Characters of items that one automaton holds. More items are searched for in
#: parts of about this size, each with a pass over the documents.
CHARS_PER_AUTOMATON = 50_000_000


def _words(text: Column) -> Column:
    """The words in lower case, each with one space before and after it."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), f"[^{WORD_CHARS}]+", " ")
    return F.lower(spaced)


def item_parts(items: DataFrame) -> DataFrame:
    """item_id, answer (the last sentence, null if there is no other) and the
    words of question, answer and whole item. Items without words are left out.

    Sentences end at '.', '?' or '!' before white space; those without a word
    do not count.
    """
    sentences = F.split(F.btrim(F.regexp_replace("text", f"{WS}+", " ")), r"(?<=[.?!]) ")
    sentences = F.filter(sentences, lambda s: s.rlike(f"[{WORD_CHARS}]"))
    rows = items.select("item_id", sentences.alias("s")).filter(F.size("s") > 0)
    several = F.size("s") > 1
    question = F.when(several, F.array_join(F.slice("s", F.lit(1), F.size("s") - 1), " ")).otherwise(F.col("s")[0])
    answer = F.when(several, F.element_at("s", -1))
    return rows.select(
        "item_id", answer.alias("answer"), _words(question).alias("question_words"),
        _words(answer).alias("answer_words"), _words(F.array_join("s", " ")).alias("all_words"),
    ).distinct()


def held_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold all words of an item's question in a row and, after
    them, all words of its answer in a row.

    ``items`` has item_id and text; the answer is the last sentence. Case and
    what stands between words do not matter. One row per document and item:
    doc_id, item_id, answer and verbatim (the whole item stands in a row).
    Repeated items count once. Null and empty texts hold nothing, and without
    items or documents there are no rows.

    Each text passes an automaton of all questions, answers and whole items
    once, however many items there are. The first end of a question and the
    last start of an answer decide whether one follows the other.
    """
    parts = item_parts(items)
    size = parts.agg(F.sum(F.length("all_words"))).first()[0] or 0
    blocks = 2 * size // CHARS_PER_AUTOMATON + 1
    parts = parts.withColumn("block", F.pmod(F.xxhash64("item_id", "all_words"), F.lit(blocks)))
    rows = docs.select(F.col("doc_id").cast("bigint"), _words(F.coalesce("text", F.lit(""))).alias("words"))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id bigint, item_id {id_type}, answer string, verbatim boolean"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        held = parts.filter(F.col("block") == block).drop("block").collect()
        if held:
            result = result.unionByName(_search(rows, [tuple(r) for r in held], schema))
    return result


def _search(rows: DataFrame, items: list[tuple], schema: str) -> DataFrame:
    """Matches of the items in ``rows`` (doc_id, words)."""
    automaton = ahocorasick.Automaton()
    by_question = defaultdict(list)
    for item_id, answer, question, answer_words, whole in items:
        by_question[question].append((item_id, answer, answer_words, whole))
        for words in filter(None, (question, answer_words, whole)):
            automaton.add_word(words, words)
    automaton.make_automaton()
    shared = rows.sparkSession.sparkContext.broadcast((automaton, dict(by_question)))
    arrow_schema = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, by_question = shared.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                first_end: dict[str, int] = {}
                last_start: dict[str, int] = {}
                for end, words in automaton.iter(text.as_py()):
                    first_end.setdefault(words, end)
                    last_start[words] = end - len(words) + 1
                for question in first_end.keys() & by_question.keys():
                    for item_id, answer, answer_words, whole in by_question[question]:
                        # The space after the question may be the one before the answer.
                        if answer is None or last_start.get(answer_words, -1) >= first_end[question]:
                            out.append((doc_id, item_id, answer, whole in first_end))
            if out:
                columns = zip(*out, strict=True)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow_schema, strict=True)], schema=arrow_schema)

    return rows.mapInArrow(search, schema)


HELD_ITEMS_SQL = r'''
WITH f AS (SELECT item_id, trim(regexp_replace(text, '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS text FROM benchmark),
s AS (SELECT item_id, list_filter(string_split(regexp_replace(text, '([.?!]) ', '\1' || chr(1), 'g'), chr(1)),
        lambda x: regexp_matches(x, '[\p{L}\p{M}\p{Nd}]')) AS s FROM f),
p AS (SELECT item_id, CASE WHEN len(s) > 1 THEN s[len(s)] END AS answer,
        array_to_string(CASE WHEN len(s) > 1 THEN s[1:len(s) - 1] ELSE s END, ' ') AS question, array_to_string(s, ' ') AS whole
      FROM s WHERE len(s) > 0),
i AS (SELECT DISTINCT item_id, answer, lower(regexp_replace(' ' || question || ' ', '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) AS q,
        lower(regexp_replace(' ' || answer || ' ', '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) AS a,
        lower(regexp_replace(' ' || whole || ' ', '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) AS w FROM p),
d AS (SELECT doc_id, lower(regexp_replace(' ' || text || ' ', '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) AS t FROM documents WHERE text IS NOT NULL)
SELECT doc_id, item_id, answer, contains(t, w) AS verbatim FROM d JOIN i ON contains(t, q)
WHERE answer IS NULL OR contains(substr(t, instr(t, q) + length(q) - 1), a)
'''
