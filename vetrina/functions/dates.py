"""Parsing the panel's date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetrina.functions.text import strip_space

# A four-digit year, a one- or two-digit month and day, separated by '-'.
YMD_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def parse_ymd(text) -> Column:
    """The calendar date written as year-month-day text, trimmed; null when not a real date."""
    t = strip_space(F.col(text) if isinstance(text, str) else text)
    iso = F.format_string(
        "%s-%02d-%02d",
        F.regexp_extract(t, YMD_PATTERN, 1),
        F.regexp_extract(t, YMD_PATTERN, 2).try_cast("int"),
        F.regexp_extract(t, YMD_PATTERN, 3).try_cast("int"),
    )
    return F.when(t.rlike(YMD_PATTERN), iso.try_cast("date"))


def days_since(day, origin: str) -> Column:
    """Whole days from ``origin`` (ISO date) to ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    return F.datediff(d, F.lit(origin).cast("date"))
