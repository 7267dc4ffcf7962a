"""Document-kind labels: free link text to a snake_case label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusforge.functions.text import WS, strip_ws

# Tokens blanked out of link text before labelling (case-sensitive, also
# inside words): times of day, file formats and file-size units.
NOISE_TOKENS = r"a\.m|p\.m|PDF|HTML|MB|KB"
# Digits and separator characters that become spaces.
SEPARATORS = r"[\p{Nd}|._,\-/:]"


def normalize_kind(c: Column) -> Column:
    """Turn link text such as ``Agenda (12 KB PDF)`` into ``agenda``.

    In order: delete from the first ``(`` to the last ``)`` of each line;
    blank out the noise tokens; blank out digits and separators; lowercase,
    strip, and join the remaining words with ``_``. The result may be empty;
    null stays null. Applying it twice changes nothing further.
    """
    s = F.regexp_replace(c, r"\([^\n]*\)", "")
    s = F.regexp_replace(s, NOISE_TOKENS, " ")
    s = F.regexp_replace(s, SEPARATORS, " ")
    s = strip_ws(F.lower(s))
    return F.regexp_replace(s, f"{WS}+", "_")
