"""Decoding the scraped price and rating texts into decimals.

Accepted forms, after trimming white space:

* digits, optionally grouped in threes by dots after a first group of one to three digits;
* with a comma, Italian rules: dots only group thousands and the comma starts the decimals
  ('1.299,00' and '1.299,' are 1299.00, '31,99' is 31.99);
* without a comma, a dot followed by exactly three digits groups thousands and a single other
  dot is the decimal point ('1.299' is 1299, '96.6' is 96.60, '99.99' is 99.99).

Anything else (a currency sign, 'Null', a sentence) gives null.  Everything is a built-in
expression; ``try_cast`` turns overflow into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetrina.functions.text import strip_space

_INT_PART = r"(\d{1,3}(?:\.\d{3})+|\d+)"


def _decode(text: Column, max_decimals: int, max_int_digits: int) -> Column:
    t = strip_space(text)
    comma = rf"^{_INT_PART},(\d{{0,{max_decimals}}})$"
    dot = rf"^{_INT_PART}(?:\.(\d{{0,{max_decimals}}}))?$"
    int_comma = F.regexp_replace(F.regexp_extract(t, comma, 1), r"\.", "")
    dec_comma = F.regexp_extract(t, comma, 2)
    int_dot = F.regexp_replace(F.regexp_extract(t, dot, 1), r"\.", "")
    dec_dot = F.regexp_extract(t, dot, 2)
    int_digits = F.when(t.rlike(comma), int_comma).when(t.rlike(dot), int_dot)
    decimals = F.when(t.rlike(comma), dec_comma).when(t.rlike(dot), dec_dot)
    number = F.concat(int_digits, F.lit("."), F.when(decimals == "", F.lit("0")).otherwise(decimals))
    return F.when(F.length(int_digits) <= max_int_digits, number)


def parse_price(text) -> Column:
    """Price text to ``decimal(12,2)``: at most ten integer digits and two decimals."""
    col = F.col(text) if isinstance(text, str) else text
    return _decode(col, 2, 10).try_cast("decimal(12,2)")


def parse_stars(text) -> Column:
    """Rating text to ``decimal(2,1)``: at most one decimal, between 0 and 5."""
    col = F.col(text) if isinstance(text, str) else text
    value = _decode(col, 1, 1).try_cast("decimal(2,1)")
    return F.when((value >= 0) & (value <= 5), value)


def parse_flag(text) -> Column:
    """'True' is true, 'False' is false, anything else null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col == "True", F.lit(True)).when(col == "False", F.lit(False))
