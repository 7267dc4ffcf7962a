"""Free-text dates such as ``January 31-February 1 Meeting - 2017``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusforge.functions.text import WS

# English month names and their three-letter abbreviations, January first.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
              "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_ANY_MONTH = "|".join(MONTHS + MONTH_ABBR[:4] + MONTH_ABBR[5:])

# Whole-string form: day, month name in any case, four-digit year.
_WHOLE = (
    rf"\A(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9]){WS}+((?i:{_ANY_MONTH})){WS}+([0-9]{{4}})\z"
)
# Last exactly capitalised month token, last 1-2 digit token, last 4-digit
# token of the space-separated token string.
_LAST_MONTH = rf"\A(?:.* )?({_ANY_MONTH})(?: |\z)"
_LAST_DAY = r"\A(?:.* )?(\p{Nd}{1,2})(?: |\z)"
_LAST_YEAR = r"\A(?:.* )?(\p{Nd}{4})(?: |\z)"


# First three letters of each month, January first, lowercased and joined;
# a month's number is its position in this string divided by three.
_MONTH_KEYS = "".join(m.lower() for m in MONTH_ABBR)


def _month_number(name: Column) -> Column:
    """Month number of a full or abbreviated English name (any case); the
    name must already be known to be a month name."""
    at = F.position(F.lower(F.substring(name, 1, 3)), F.lit(_MONTH_KEYS))
    return F.when(at > 0, ((at + 2) / 3).cast("int"))


def _make_date(year: Column, month: Column, day: Column) -> Column:
    """A date from parts, or null when the parts name no real day (the
    strict parser rejects 30 February rather than rolling it over)."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(month.isNotNull() & day.isNotNull() & (year >= 1), F.try_to_date(text, "yyyy-MM-dd"))


def date_tokens(c: Column) -> Column:
    """The token string used by the fallback rule: parenthesised spans and
    h:mm times deleted, every non-word character turned into a space."""
    s = F.regexp_replace(c, r"\([^\n]*\)", "")
    s = F.regexp_replace(s, r"\p{Nd}\p{Nd}?:\p{Nd}\p{Nd}", "")
    return F.regexp_replace(s, r"[^\p{L}\p{N}_]", " ")


def parse_free_date(c: Column) -> Column:
    """Read a free-text date, or null when it cannot be read.

    First the whole string is tried as day, month name (full or three
    letters, any case) and four-digit year separated by whitespace. Otherwise
    parenthesised text and h:mm times are deleted, the rest is split on
    non-word characters, and the last exactly capitalised month name, the last
    one- or two-digit token and the last four-digit token are read as the
    date. A missing part or an impossible day gives null; ISO strings fail.
    A range such as ``31-1`` gives its last day.
    """
    whole_day = F.regexp_extract(c, _WHOLE, 1)
    whole_month = F.regexp_extract(c, _WHOLE, 2)
    whole_year = F.regexp_extract(c, _WHOLE, 3)
    whole = _make_date(
        F.trim(whole_year).try_cast("int"), _month_number(whole_month), F.trim(whole_day).try_cast("int")
    )

    toks = date_tokens(c)
    month = F.regexp_extract(toks, _LAST_MONTH, 1)
    day = F.regexp_extract(toks, _LAST_DAY, 1)
    year = F.regexp_extract(toks, _LAST_YEAR, 1)
    day_ok = day.rlike(r"\A(3[01]|[12][0-9]|0[1-9]|[1-9])\z")
    fallback = F.when(
        (month != "") & day_ok & (year != ""),
        _make_date(year.try_cast("int"), _month_number(month), day.try_cast("int")),
    )
    return F.when(c.rlike(_WHOLE), whole).otherwise(fallback)
