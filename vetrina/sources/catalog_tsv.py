"""The catalogue as the scraper's tab-separated text files.

Every file begins with a header line, and its columns are found by the names in that line: their
order and number may differ from file to file, further columns are dropped and missing ones are
null.  Values holding tabs, newlines or double quotes are quoted, with quotes doubled; a missing
value is written as the text 'Null'.  Reading keeps leading and trailing blanks, and maps 'Null'
and empty values to null.

Lines keep their order: each append goes to a folder ``append=<n>`` of its own, whose files are
numbered in the order of the rows.  Quoted values may span lines, so a file is parsed as a whole
(``multiLine``); parallelism comes from the many files that appends produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.session import materialise
from vetrina.sources.folders import names_in

CATALOG_TEXT_COLUMNS = ["description", "price", "prime", "link", "stars"]

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "Null",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def append_catalog_tsv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Append rows, in their order, as tab-separated text with a header in every written file."""
    cols = columns or CATALOG_TEXT_COLUMNS
    earlier = [int(name.removeprefix("append=")) for name in names_in(df.sparkSession, path) if name.startswith("append=")]
    out = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    out.write.options(**TSV_OPTIONS).option("quoteAll", "false").csv(f"{path}/append={max(earlier, default=-1) + 1:06d}")


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """The column names in the header line of each file: ``file`` and ``names``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(F.col("_metadata.file_block_start") == 0)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line"))
    first = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    names = F.transform(F.split("header", "\t"), lambda name: F.regexp_replace(name, '^﻿?"?|"?\r?$', ""))
    return materialise(first.select("file", names.alias("names")), "file_headers")


def read_catalog_tsv(spark: SparkSession, path: str, columns: list[str] | None = None,
                     types: dict[str, str] | None = None, order: bool = False) -> DataFrame:
    """Read a folder of catalogue TSV files; 'Null', null and empty text all read as null.

    With ``order`` the rows carry the columns ``LINE_ORDER``, which sort them as they were appended.
    """
    types = types or {}
    headers = file_headers(spark, path)
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    places = ", ".join(f"_c{i} string" for i in range(width))
    # With a schema given, Spark reads by position and only leaves out the header lines.
    raw = spark.read.options(**TSV_OPTIONS).option("multiLine", "true").option("recursiveFileLookup", "true").schema(places).csv(path)
    raw = raw.select(F.array(*raw.columns).alias("values"), F.col("_metadata.file_path").alias("file"),
                     *(line_order() if order else []))

    def value(column: str) -> Column:
        text = F.get("values", F.array_position("names", column).cast("int") - 1)
        return F.when(text != "", text).cast(types.get(column, "string")).alias(column)

    return raw.join(headers, "file").select(*map(value, columns or CATALOG_TEXT_COLUMNS), *(LINE_ORDER if order else []))


LINE_ORDER = ["append_number", "append_time", "file_number", "file_name", "file_line"]


def line_order() -> list[Column]:
    """Columns that sort lines by append, then by file, then by place in the file.

    Files outside the numbered folders are in the order of their last change.
    """
    path, name = F.col("_metadata.file_path"), F.col("_metadata.file_name")
    number = F.regexp_extract(path, r"[=]([0-9]+)/[^/]*$", 1).try_cast("bigint")
    time = F.when(number.isNull(), F.col("_metadata.file_modification_time"))
    part = F.regexp_extract(name, r"^part-([0-9]+)", 1).try_cast("bigint")
    return [column.alias(label) for label, column in zip(LINE_ORDER, [number, time, part, name, F.monotonically_increasing_id()])]
