"""The product catalogue: typing scraped lines, ids, duplicates and the current row per link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetrina.functions.numbers import parse_flag, parse_price, parse_stars
from vetrina.functions.text import is_blank, strip_space
from vetrina.operators.ordering import number_rows, previous_row

CATALOG_FIELDS = ["description", "price", "prime", "link", "stars"]


def typed_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the five scraped text fields of each catalogue line.

    ``price`` becomes ``decimal(12,2)``, ``stars`` ``decimal(2,1)`` and ``prime`` a boolean;
    the 'Null' sentinel and unreadable values become null.  Description and link are kept, and
    so are the ``keep`` columns, in front.
    """
    return lines.select(
        *keep,
        "line_id",
        "description",
        parse_price("price").alias("price"),
        parse_flag("prime").alias("prime"),
        "link",
        parse_stars("stars").alias("stars"),
    )


def dense_ids(lines: DataFrame, order_col: str = "line_id", id_col: str = "id") -> DataFrame:
    """Number rows 0..n-1 in ``order_col`` order (ties are not allowed: use a unique key)."""
    return number_rows(lines, [F.col(order_col).asc()], id_col, start=0)


def load_catalog(lines: DataFrame) -> DataFrame:
    """Typed catalogue rows with dense ids in append (``line_id``) order.

    Lines are numbered first (the sort spreads them over tasks) and decoded afterwards, so the
    decoding runs in parallel even when the input arrives as one large file.
    """
    numbered = dense_ids(lines.select("line_id", *CATALOG_FIELDS))
    return typed_lines(numbered, keep=("id",))


def unparseable_values(lines: DataFrame) -> DataFrame:
    """Lines whose description is missing or whose price, stars or prime cannot be read.

    ``fields`` names the failing fields in the order description, price, stars, prime.
    """
    def present(c: str):
        return F.col(c).isNotNull() & (strip_space(c) != "Null")

    checks = [
        ("description", F.col("description").isNull() | is_blank("description")),
        ("price", present("price") & parse_price("price").isNull()),
        ("stars", present("stars") & parse_stars("stars").isNull()),
        ("prime", parse_flag("prime").isNull()),
    ]
    fields = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    out = lines.select("line_id", fields.alias("fields"), "price", "stars", "prime")
    return out.where(F.size("fields") > 0)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of at least two lines repeating all five scraped fields exactly (null = null)."""
    grouped = lines.groupBy(*CATALOG_FIELDS).agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_list("line_id")).alias("line_ids"),
    )
    return grouped.where(F.col("lines") >= 2).select("first_line_id", "lines", "line_ids")


def price_changes(lines: DataFrame) -> DataFrame:
    """Lines whose price differs from the previous priced line of the same link.

    A popular link can repeat on a large share of all lines, so the previous line is found by a
    distributed numbering in (link, line_id) order rather than a window per link.
    """
    typed = typed_lines(lines).where(F.col("price").isNotNull()).select("line_id", "link", "price")
    prev = previous_row(typed, ["link"], [F.col("line_id").asc()], {"price": "previous_price"})
    changed = prev.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    return changed.select(
        "line_id", "link", "previous_price", "price",
        (F.col("price") - F.col("previous_price")).cast("decimal(13,2)").alias("change"),
    )


CURRENT_COLUMNS = ["link", "line_id", "first_line_id", "lines", "description", "price", "prime", "stars"]


def current_by_link(typed: DataFrame) -> DataFrame:
    """One row per link: the latest line's fields, the first line id and the line count.

    A plain aggregation (max over a struct led by ``line_id``) with map-side partial
    aggregation, so a link repeated on a third of all lines still costs one small row per task.
    """
    latest = F.max_by(F.struct("line_id", "description", "price", "prime", "stars"), F.col("line_id"))
    agg = typed.groupBy("link").agg(
        latest.alias("_last"),
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "link", F.col("_last.line_id").alias("line_id"), "first_line_id", "lines",
        F.col("_last.description").alias("description"), F.col("_last.price").alias("price"),
        F.col("_last.prime").alias("prime"), F.col("_last.stars").alias("stars"),
    )


def merge_current_by_link(stored: DataFrame, new_typed: DataFrame) -> DataFrame:
    """Merge new typed lines into a stored current-by-link table.

    New lines are summarised per link, then combined with the stored row of that link: the
    later ``line_id`` wins, first ids take the minimum and line counts add up.
    """
    fresh = current_by_link(new_typed)
    both = stored.select(*CURRENT_COLUMNS).unionByName(fresh.select(*CURRENT_COLUMNS))
    latest = F.max_by(F.struct("line_id", "description", "price", "prime", "stars"), F.col("line_id"))
    agg = both.groupBy("link").agg(latest.alias("_last"), F.min("first_line_id").alias("first_line_id"),
                                   F.sum("lines").alias("lines"))
    return agg.select(
        "link", F.col("_last.line_id").alias("line_id"), "first_line_id", F.col("lines").cast("bigint").alias("lines"),
        F.col("_last.description").alias("description"), F.col("_last.price").alias("price"),
        F.col("_last.prime").alias("prime"), F.col("_last.stars").alias("stars"),
    )
