"""Text normalisation as column expressions (JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java class that matches exactly the characters Python treats as whitespace
# (str.isspace): the Unicode White_Space property plus the four separators
# U+001C..U+001F.
WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


# The same characters listed out (29 of them), for trimming: a character
# trim is a single scan from each end, where a regular expression anchored
# at the end would be tried at every position of a long text.
WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip_ws(c: Column) -> Column:
    """Strip Unicode whitespace (including newlines and U+00A0) at both ends."""
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank(c: Column) -> Column:
    """True when the string is empty or only Unicode whitespace."""
    return strip_ws(c) == ""


def clean_text(parts: Column) -> Column:
    """Join text fragments into one normalised line.

    Empty fragments and null elements are dropped; LF, CR and tab become
    spaces; the result is stripped, runs of spaces collapse to one, a space
    before a period is removed, and U+0002 is deleted last (so its removal can
    leave double, leading or trailing spaces). A null array gives null.
    """
    joined = F.array_join(F.array_remove(parts, ""), " ")
    s = F.translate(joined, "\n\r\t", "   ")
    s = strip_ws(s)
    s = F.regexp_replace(s, " +", " ")
    s = F.regexp_replace(s, r" \.", ".")
    return F.regexp_replace(s, "\u0002", "")


def clean_joined_text(joined: Column) -> Column:
    """The tail of :func:`clean_text` for text already joined with spaces."""
    s = strip_ws(joined)
    s = F.regexp_replace(s, " +", " ")
    s = F.regexp_replace(s, r" \.", ".")
    return F.regexp_replace(s, "\u0002", "")
