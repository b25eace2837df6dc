"""Reading the stored tables of the crawl, catalogue, query log and panel.

Every table is one Parquet dataset ``<folder>/<name>.parquet``; Catalyst prunes columns and
pushes filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: every Parquet file that lands in it is a new input."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


MAX_STOP_WORDS = 100_000


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The stop-word table as a Python list, for use as a literal set in filters.

    A stop-word list is configuration-sized (a few hundred words per language); the size is
    checked so that a wrong table cannot flood the driver.
    """
    words = [r[0] for r in stop_words.select(column).where(stop_words[column].isNotNull())
             .distinct().limit(MAX_STOP_WORDS + 1).collect()]
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word table holds more than {MAX_STOP_WORDS} words")
    return sorted(words)
