"""Inputs shared by the jobs: stop words, the typed catalogue and its term vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetrina.operators.analysis import term_vectors
from vetrina.operators.catalog import load_catalog
from vetrina.session import checkpoint_root
from vetrina.session import materialise as _store
from vetrina.sources.tables import read_table, stop_word_list

DEFAULT_QUERY = "pc portatile con custodia"


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    return stop_word_list(read_table(spark, folder, "stop_words"))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalogue lines with dense ids (materialised once per call)."""
    checkpoint_root(spark)
    return load_catalog(read_table(spark, folder, "catalog_lines"))


def product_vectors(catalog_df: DataFrame, stops: list[str], ascii_only: bool = False,
                    keys: tuple[str, ...] = ("id",), materialise: bool = True) -> DataFrame:
    """Capped term vectors of every catalogue description, keyed by ``keys``."""
    vectors = term_vectors(catalog_df, list(keys), "description", stops, ascii_only=ascii_only)
    return _store(vectors, "product_vectors") if materialise else vectors
