"""Personal data in texts: fixed formats, and more found by their context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.sources.tables import materialize

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
_LABEL = "[A-Za-z0-9-]"
_BYTE = "0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
#: Formats. They never try a run of characters twice and do not nest
#: repetitions, so that very long texts take linear time and little stack.
FORMATS = {
    "email": rf"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@{_LABEL}++\.{_LABEL}(?:(?!\.(?!{_LABEL}))[A-Za-z0-9.-])*+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:(?![\x20-](?![0-9]))[0-9\x20-])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold before a format is looked for.
HINTS = {"email": "@", "phone": "+"}
#: How "@" and "." are written in disguised addresses, with or without brackets.
_OPEN, _CLOSE = r"\x20?[(\[{<*_-]++\x20?", r"\x20?[)\]}>*_-]++\x20?"
_AT_WORD = "(?:at|ät|arroba|arobase)"
_AT = _AT_WORD + r"(?![\p{L}\p{N}])"
_DOT = r"(?:dot|punkt|punto|point)(?![\p{L}\p{N}])"
_NAME = r"[\p{L}\p{N}-]++"
_DOTS = rf"(?:\.|{_OPEN}(?:{_DOT}|\.){_CLOSE}|\x20{_DOT}\x20){_NAME}"
#: What may be an identifier in an unknown format: a token with a digit, a row
#: of such tokens without letters, or a disguised address.
CANDIDATES = {
    "token": r"(?<!\S)[^\s0-9]*+[0-9]\S*+",
    "row": r"(?<!\S)[^\s\p{L}0-9]*+[0-9](?:[^\s\p{L}]|(?<![,;:.!?])\x20(?=(?:[^\s\p{L}0-9]\x20)?[^\s\p{L}0-9]*+[0-9][^\s\p{L}]*+(?!\S)))*+(?!\S)",
    "address": rf"(?i)(?<![\p{{L}}\p{{N}}._%+-])(?:(?![_-]{_AT_WORD}[_-])[\p{{L}}\p{{N}}._%+-])++"
               rf"(?:(?:\x20?@\x20?|{_OPEN}(?:{_AT}|@){_CLOSE}){_NAME}(?:{_DOTS})*+|\x20{_AT}\x20{_NAME}(?:{_DOTS})++)",
}
SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def _running_sums(sizes: Column) -> Column:
    """For each number of an array, the sum of it and all before it. Each pass
    doubles how many numbers the sums reach over."""
    reaches = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda reach: reach < F.size(sizes))
    return F.aggregate(reaches, sizes, lambda sums, reach: F.transform(sums, lambda n, i: n + F.coalesce(F.get(sums, i - reach), F.lit(0))))


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, left to right: kind, start and end (code
    points), value, and the word before it in lower case."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    steps = F.filter(steps, lambda step: step["value"].isNotNull())  # what follows the last match has none

    def span(step: Column, end: Column) -> Column:
        before = F.lower(F.substring_index(F.rtrim(F.translate(step["gap"], "\n\t\r", "   ")), " ", -1))
        return F.struct(F.lit(kind).alias("kind"), (end - F.char_length(step["value"])).alias("start"), end.alias("end"), step["value"].alias("value"), before.alias("before"))

    def spans(steps: Column) -> Column:
        sizes = F.transform(steps, lambda step: F.char_length(step["gap"]) + F.char_length(step["value"]))
        ends = F.element_at(F.transform(F.array(sizes), _running_sums), 1)
        return F.zip_with(steps, ends, span)

    return F.element_at(F.transform(F.array(steps), spans), 1)  # evaluates the steps once


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a format is really of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: is_valid(kind, s["value"]))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _spans_text(spans: Column) -> Column:
    """kind:start:end of each span by start, then kind, joined by commas."""
    order = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(order), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _fits(kind: str, value: Column) -> Column:
    """Whether an identifier in an unknown format can be of a kind at all."""
    if kind == "ip":
        return value.rlike(r"^[^0-9]*(?:[0-9]{1,3}[^0-9]+){3}[0-9]{1,3}[^0-9]*$")
    if kind == "email":
        return value.rlike(rf"(?i)@|(?<![\p{{L}}\p{{N}}]){_AT}")
    return _digits(value).between(*(12, 19) if kind == "card" else (7, 15))


def _learn(instances: DataFrame, least_seeds: int, least_share: float) -> DataFrame | None:
    """value and kind of the candidates that their contexts make known."""
    open_ones = instances.filter("kind = 'candidate'").select("before", "value")
    learned = None
    while True:
        # An identifier that one pattern makes known is a seed for all its other contexts.
        known = instances
        if learned is not None:
            known = known.join(learned.withColumnRenamed("kind", "new"), "value", "left")
            known = known.withColumn("kind", F.when(F.col("kind") == "candidate", F.coalesce("new", "kind")).otherwise(F.col("kind")))
        is_open, counts = F.col("kind") == "candidate", []
        for kind in KINDS:
            counts += [F.count_if(F.col("kind") == kind).alias(kind), F.count_if(is_open & ~_fits(kind, F.col("value"))).alias(f"not_{kind}")]
        patterns = known.groupBy("before").agg(F.count_if(~is_open).alias("known"), *counts)
        best = F.array_max(F.array(*(F.struct(F.col(k).alias("n"), F.lit(k).alias("kind"), F.col(f"not_{k}").alias("others")) for k in KINDS)))
        patterns = patterns.select("before", "known", best.alias("best")).select("before", "known", "best.*")
        patterns = patterns.filter((F.col("n") >= least_seeds) & (F.col("n") >= least_share * (F.col("known") + F.col("others"))))
        fits = F.lit(False)
        for kind in KINDS:
            fits |= (F.col("kind") == kind) & _fits(kind, F.col("value"))
        new = open_ones.join(patterns.select("before", "kind"), "before").filter(fits).groupBy("value").agg(F.min("kind").alias("kind"))
        if learned is not None:
            new = new.join(learned, "value", "left_anti")
        new = materialize(new, "learned")
        if new.isEmpty():
            return learned
        learned = new if learned is None else materialize(learned.unionByName(new), "all-learned")


def personal_data(docs: DataFrame, least_seeds: int = 10, least_share: float = 0.9) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every text.

    One row per document: doc_id, spans (kind, start, end, value, before; by
    format) and found (the same, by context). A null text counts as empty; an
    empty table gives no rows; repeated rows get a row each. doc_id must be
    unique for spans found by context.

    Identifiers in unknown formats are learned from context. The seeds are the
    spans that the formats give. The word before a seed is a pattern. In each
    round a pattern is scored by its distinct instances of known kind: it
    stands for a kind that has at least ``least_seeds`` of them and the share
    ``least_share``. Instances of unknown kind count against it only if they
    cannot be of that kind, as a year cannot be a phone number; the others
    become known for the next round. Rounds end when one learns nothing new.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), text.rlike("[0-9]").alias("digits"))
    none = F.array().cast(SPAN)
    for kind in KINDS:
        hint = F.col("text").contains(HINTS[kind]) if kind in HINTS else F.col("digits")
        read = read.withColumn(kind, F.when(hint, find_spans(F.col("text"), kind, FORMATS[kind])).otherwise(none))
    valid = [_of_kind(F.col(k), k) for k in KINDS]
    numbers = [F.when(F.col("digits"), find_spans(F.col("text"), "candidate", CANDIDATES[c])).otherwise(none) for c in ("token", "row")]
    numbers = [F.filter(c, lambda t: _digits(t["value"]) >= 4) for c in numbers]
    candidates = F.concat(*numbers, find_spans(F.col("text"), "candidate", CANDIDATES["address"]))
    base = materialize(read.select("doc_id", F.concat(*valid).alias("spans"), candidates.alias("candidates")), "personal-data")

    # A candidate that overlaps a span of a known format is none. In order of their starts, an
    # earlier span overlaps it if any ends behind its start, and a later one if it starts before its end.
    is_open, text, before = F.col("kind") == "candidate", Window.partitionBy("doc_id"), (Window.unboundedPreceding, -1)
    ended = F.max(F.when(~is_open, F.col("end"))).over(text.orderBy("start", "end", is_open).rowsBetween(*before))
    starts = F.min(F.when(~is_open, F.col("start"))).over(text.orderBy(F.desc("start"), F.desc("end")).rowsBetween(*before))
    overlaps = F.coalesce(ended > F.col("start"), F.lit(False)) | F.coalesce(starts < F.col("end"), F.lit(False))
    mentions = base.select("doc_id", F.inline(F.concat("spans", "candidates"))).withColumn("overlaps", overlaps)
    mentions = mentions.filter(~is_open | ~F.col("overlaps")).filter("before <> ''").drop("overlaps")
    mentions = materialize(mentions, "mentions")
    instances = materialize(mentions.groupBy("before", "value").agg(F.min_by("kind", F.col("kind") == "candidate").alias("kind")), "instances")
    learned = _learn(instances, least_seeds, least_share)
    if learned is None:
        return base.select("doc_id", "spans", none.alias("found"))
    more = mentions.filter("kind = 'candidate'").drop("kind").join(learned, "value")
    # Of candidates that lie in one another, the longest is the identifier.
    longest_first = Window.partitionBy("doc_id").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    more = more.withColumn("outer", F.max("end").over(longest_first)).filter("outer is null or outer < end")
    more = more.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "value", "before"))).alias("found"))
    more = more.withColumn("found", F.transform("found", lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "value", "before")))))
    return base.select("doc_id", "spans").join(more, "doc_id", "left").withColumn("found", F.coalesce("found", none))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the spans found by format, and all spans as
    text, from the rows of ``personal_data``."""
    return found.select("doc_id", *map(_count, KINDS), F.sha2(_spans_text(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        _spans_text(F.concat("spans", "found")).alias("spans"))
