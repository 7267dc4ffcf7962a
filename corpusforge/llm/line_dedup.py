"""Removal of lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join with built-in functions only. A cheap pass over
all lines finds those that may have a partner. Only these get their sets of
word n-grams: each is filed under its rarest ones, pairs that share one are cut
down by their sizes and positions, and the rest is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.groups import attach_group
from corpusforge.sources.tables import broadcast_if_small, materialize

#: N-grams are counted in this many cells to tell common ones from rare.
CELLS = 1 << 16
#: N-grams whose first word has at least this many bytes mark a line first.
LONG_WORD = 6
#: Most hashes that are broadcast; above, the join is shuffled.
BROADCAST_ROWS = 2_000_000
_SPACES = " \t\n\x0b\x0c\r"


def _any(tests: list[Column]) -> Column:
    found = tests[0]
    for test in tests[1:]:
        found = found | test
    return found


def _split_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0) and text of every line, as it stands."""
    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.posexplode(F.split("text", "\n")).alias("line", "text"))


def _trimmed(rows: DataFrame) -> DataFrame:
    """The lines that have a word, without outer spaces, and their content hash."""
    text = F.col("text")
    loose = _any([text.startswith(c) | text.endswith(c) for c in _SPACES])  # trimming is slow, and few lines need it
    rows = rows.withColumn("text", F.when(loose, F.btrim(text, F.lit(_SPACES))).otherwise(text)).filter("text <> ''")
    return rows.withColumn("content", F.xxhash64("text"))


def _words(text: Column) -> Column:
    """Words of a trimmed line. Most lines can be split at single spaces."""
    uneven = _any([F.contains(text, F.lit(c)) for c in ("  ", *_SPACES[1:])])
    return F.when(uneven, F.split(text, r"[ \t-\r]+")).otherwise(F.split(text, " "))


def _ngrams(n: int, least: int = 0) -> Column:
    """Distinct hashes of the n-grams of ``words``; null for those whose first
    word has fewer than ``least`` bytes. A line with fewer than n words has one
    n-gram, all its words."""

    def one(word: Column, i: Column) -> Column:
        value = F.xxhash64(word, *(F.get("words", i + k) for k in range(1, n)))
        return F.when(F.octet_length(word) >= least, value) if least else value

    return F.array_distinct(F.transform(F.slice("words", F.lit(1), F.greatest(F.lit(1), F.size("words") - (n - 1))), one))


def _marked_lines(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, line, content and marks of every line: two lines that are
    similar enough have a mark in common.

    At most ``spare`` n-grams of a line are missing in a similar one, so its
    first ``spare`` + 1, in an order that all lines share, are enough as marks.
    Those that start with a long word come first, so the others need no hash; a
    line with too few of them is marked with all its n-grams.
    """
    rows = _trimmed(_split_lines(docs)).select("doc_id", "line", "content", _words(F.col("text")).alias("words"))
    spare = F.floor(F.greatest(F.lit(1), F.size("words") - (n - 1)) * (100 - percent) / 100).cast("int")
    rows = rows.select("*", spare.alias("spare"), F.sort_array(_ngrams(n, LONG_WORD), asc=False).alias("long"))
    marks = F.when(F.get("long", F.col("spare")).isNotNull(), F.slice("long", F.lit(1), F.col("spare") + 1)).otherwise(_ngrams(n))
    return rows.select("doc_id", "line", "content", marks.alias("marks"))


def _ngram_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The wanted lines (content, first.doc_id, first.line) with their n-gram sets."""
    wanted = wanted.select(F.col("first.doc_id").alias("doc_id"), F.col("first.line").alias("line"), F.col("content").alias("known"), "first")
    rows = _trimmed(_split_lines(docs).join(broadcast_if_small(wanted, BROADCAST_ROWS), ["doc_id", "line"])).filter("content = known")
    return rows.select("content", "first", _words(F.col("text")).alias("words")).select("content", "first", _ngrams(n).alias("grams"))


def _rare_ngrams(sets: DataFrame, percent: int) -> DataFrame:
    """content, first, size of the n-gram set and its rarest n-grams in order, as
    many as a line must share one of with any line similar enough."""
    cell = F.col("gram").bitwiseAND(F.lit(CELLS - 1))
    counts = sets.select(F.explode("grams").alias("gram")).groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    ranks = ["0"] * CELLS
    for row in counts.select("cell", F.least(F.lit(126), F.floor(6 * F.log2(F.col("n") + 1))).alias("rank")).toLocalIterator():  # at most CELLS rows
        ranks[row.cell] = str(row["rank"])
    ranks = F.split(F.lit(",".join(ranks)), ",").cast("array<bigint>")  # the optimizer folds it into one literal

    def ranked(gram: Column) -> Column:
        rank = F.get(ranks, gram.bitwiseAND(F.lit(CELLS - 1)).cast("int"))
        return F.shiftleft(rank, 56).bitwiseOR(F.shiftrightunsigned(gram, 8))

    size = F.size("grams")
    kept = (size - F.ceil(size * percent / 100) + 1).cast("int")  # a partner shares at least percent hundredths
    return sets.select("content", "first", size.alias("size"), F.slice(F.sort_array(F.transform("grams", ranked)), F.lit(1), kept).alias("grams"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows of ``pairs`` (content, earlier) whose lines are similar enough."""
    first = broadcast_if_small(materialize(pairs.select("earlier").distinct(), "earlier-lines"), BROADCAST_ROWS)
    others = sets.select(F.col("content").alias("earlier"), F.col("grams").alias("other")).join(first, "earlier", "left_semi")
    both = sets.join(broadcast_if_small(pairs, BROADCAST_ROWS), "content").join(others, "earlier")
    shared = F.size(F.array_intersect("grams", "other"))
    return both.filter(100 * shared >= percent * (F.size("grams") + F.size("other") - shared)).select(*pairs.columns)


def repeated_lines(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Find lines whose set of word n-grams has a Jaccard similarity of at
    least ``percent`` hundredths with that of any earlier line.

    Lines are ordered by doc_id, then position. One row per such line: doc_id,
    line (from 0), first_doc_id and first_line (an earlier line that it
    matches). Blank lines never match; a line with fewer than n words matches
    only equal lines. Null texts and documents without id have no lines.
    doc_id must be unique.

    Lists in which all lines are equal are dropped. Every line is compared
    with the first of its lists, and only those that do not match it with the
    others.
    """
    docs = docs.select("doc_id", "text")
    lines = materialize(_marked_lines(docs, n, percent), "line-marks")
    place = F.struct("doc_id", "line")
    contents = materialize(lines.groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-lines")

    marks = lines.select("content", F.explode("marks").alias("mark"))
    met = marks.groupBy("mark").agg(F.min("content").alias("a"), F.max("content").alias("b")).filter("a < b").select("mark")
    met = broadcast_if_small(materialize(met, "shared-marks"), BROADCAST_ROWS)
    wanted = marks.join(met, "mark", "left_semi").select("content").distinct().join(contents, "content")
    sets = materialize(_ngram_sets(docs, materialize(wanted.select("content", "first"), "lines-to-compare"), n), "line-sets")
    entries = materialize(_rare_ngrams(sets, percent), "line-ngrams")

    # Sets of sizes x and y need an overlap of percent / (100 + percent) * (x + y), so the
    # rank of the first n-gram that two lines share bounds the size of the other.
    reach = F.floor((100 + percent) * (F.col("size") - F.col("rank")) / percent - F.col("size") + 1e-6).cast("int")
    posting = entries.select("content", "first", "size", F.posexplode("grams").alias("rank", "gram")).withColumn("reach", reach)
    shared = posting.groupBy("gram").agg(F.min("content").alias("a"), F.max("content").alias("b"), F.min("size").alias("least"))
    shared = broadcast_if_small(materialize(shared.filter("a < b").select("gram", "least"), "shared-ngrams"), BROADCAST_ROWS)
    member = materialize(posting.join(shared, "gram").filter("reach >= least").drop("least"), "line-lists")

    x, y = member.alias("x"), member.groupBy("gram").agg(F.min(F.struct("first", "content", "size", "reach")).alias("y"))
    meet = F.expr("x.gram = hub.gram and y.first < x.first and x.size <= y.reach and y.size <= x.reach")
    stars = x.join(y.alias("hub"), meet).select(F.col("x.content").alias("content"), F.col("y.content").alias("earlier"), F.col("y.first").alias("match"))
    stars = materialize(stars.groupBy("content", "earlier").agg(F.min("match").alias("match")), "first-pairs")
    found = materialize(_similar(stars, sets, percent), "first-matches")

    left = materialize(member.join(found.select("content").distinct(), "content", "left_anti"), "open-lines")
    x, y = left.alias("x"), member.alias("y")
    meet = F.expr("x.gram = y.gram and y.first < x.first and x.size <= y.reach and y.size <= x.reach")
    most = F.count(F.lit(1)) + F.least(F.min("x.size") - F.max("x.rank"), F.min("y.size") - F.max("y.rank")) - 1
    rest = x.join(y, meet).groupBy(F.col("x.content").alias("content"), F.col("y.content").alias("earlier")).agg(
        F.min("y.first").alias("match"), most.alias("most"), (F.min("x.size") + F.min("y.size")).alias("sizes")
    )
    rest = rest.filter(F.col("most") * (100 + percent) >= F.col("sizes") * percent).select("content", "earlier", "match")
    rest = rest.join(stars.select("content", "earlier"), ["content", "earlier"], "left_anti")
    found = found.union(_similar(materialize(rest, "other-pairs"), sets, percent).select(*found.columns))

    matched = found.groupBy("content").agg(F.min("match").alias("match"))
    contents = contents.join(matched, "content", "left").filter("copies > 1 or match is not null")
    contents = materialize(contents.select("content", "copies", F.coalesce("match", "first").alias("earlier")), "repeated-lines")
    rows = attach_group(lines.select("doc_id", "line", "content"), contents, "content", "copies", lines.count())
    rows = rows.filter(F.col("earlier") < place)
    return rows.select("doc_id", "line", F.col("earlier.doc_id").alias("first_doc_id"), F.col("earlier.line").alias("first_line"))


def lines_per_document(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed and removed (line,
    first_doc_id, first_line of each repeated line, in order)."""
    removed = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("line", "first_doc_id", "first_line"))).alias("removed"))
    count = F.when(F.col("text").isNull(), 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)
    rows = docs.select(F.col("doc_id").cast("bigint"), count.cast("bigint").alias("n_lines")).join(removed, "doc_id", "left")
    return rows.select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed"), "removed")


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs``, all columns, with the repeated lines taken out of the text."""
    removed = repeated.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("line").alias("_lines"))
    kept = F.expr("array_join(filter(split(text, '\\n'), (line, i) -> not array_contains(_lines, i)), '\\n')")
    rows = docs.join(removed, F.col("doc_id") == F.col("_doc"), "left")
    return rows.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)
