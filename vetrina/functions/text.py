"""Column expressions for text: tokenizers, stop-word and digit filters, query normalisation.

All of these are built-in Spark expressions (regular expressions and higher-order array
functions), so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, Unicode numbers (any category) and '_'.
UNICODE_WORD = r"[\p{L}\p{N}_]+"
# Maximal runs of the ASCII word characters a-z, 0-9 and '_' (after lower-casing).
ASCII_WORD = r"[a-z0-9_]+"
# A token made only of the ASCII digits 0 to 9.
DIGITS_ONLY = r"^[0-9]+$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text, ascii_only: bool = False) -> Column:
    """Lower-case ``text`` and split it into word tokens, in order, repeats kept.

    Null or empty text gives an empty array.
    """
    pattern = ASCII_WORD if ascii_only else UNICODE_WORD
    tokens = F.regexp_extract_all(F.lower(_as_col(text)), F.lit(pattern), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def content_tokens(tokens, stop_words: list[str]) -> Column:
    """Drop stop words and digit-only tokens from a token array, keeping order and repeats."""
    words = list(stop_words)

    def keep(t: Column) -> Column:
        cond = ~t.rlike(DIGITS_ONLY)
        if words:
            cond = cond & ~t.isin(words)
        return cond

    return F.filter(_as_col(tokens), keep)


def strip_space(text) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included, not only blanks)."""
    return F.regexp_replace(_as_col(text), r"^\s+|\s+$", "")


def is_blank(text) -> Column:
    """True when the text is empty or only white space (Unicode white space included)."""
    return _as_col(text).rlike(r"(?U)^\s*$")


def normalise_query_text(text) -> Column:
    """Lower-case, trim and collapse each run of white space to one blank; empty becomes null."""
    cleaned = F.trim(F.regexp_replace(F.lower(_as_col(text)), r"\s+", " "))
    return F.when(cleaned != "", cleaned)


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The first instant of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_as_col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour) * hour)
