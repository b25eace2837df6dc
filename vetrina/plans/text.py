"""Jobs that expose each stage of the description analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.functions.text import content_tokens as content_filter
from vetrina.functions.text import word_tokens
from vetrina.operators import analysis
from vetrina.operators.index import document_norms as norms_of
from vetrina.plans.common import catalog, product_vectors, stop_words
from vetrina.sources.tables import read_table

DESCRIPTION_TOKENS_ASCII_SQL = """
SELECT line_id,
       coalesce(regexp_extract_all(lower(description), '[a-z0-9_]+', 0), []) AS tokens
FROM catalog_lines
"""

DESCRIPTION_TOKENS_SQL = """
SELECT line_id, coalesce(regexp_extract_all(lower(description), '[\\p{L}\\p{N}_]+'), []) AS tokens
FROM catalog_lines
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_lines")


def description_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case Unicode word tokens of every description, in order, repeats kept."""
    return _lines(spark, folder).select("line_id", word_tokens("description").alias("tokens"))


def description_tokens_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case tokens of ASCII word characters only, as the cluster script split them."""
    return _lines(spark, folder).select("line_id", word_tokens("description", ascii_only=True).alias("tokens"))


def content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Description tokens without Italian stop words and digit-only tokens."""
    stops = stop_words(spark, folder)
    return _lines(spark, folder).select(
        "line_id", content_filter(word_tokens("description"), stops).alias("tokens"))


def stem_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct content token with its occurrences, Italian stem and final stem."""
    stops = stop_words(spark, folder)
    rows = analysis.token_rows(_lines(spark, folder), ["line_id"], "description", stops)
    return analysis.stem_dictionary(rows)


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every stem of every description with its count and first position, before the cap."""
    stops = stop_words(spark, folder)
    return analysis.term_frequencies(_lines(spark, folder), ["line_id"], "description", stops)


def term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue product's capped term vector, with its id and line id."""
    stops = stop_words(spark, folder)
    vectors = product_vectors(catalog(spark, folder), stops, keys=("id", "line_id"), materialise=False)
    return vectors.select("id", "line_id", "terms", F.col("n_terms").cast("int").alias("n_terms"), "norm_sq")


def document_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean norm of every non-empty capped product vector."""
    stops = stop_words(spark, folder)
    return norms_of(product_vectors(catalog(spark, folder), stops, materialise=False))
