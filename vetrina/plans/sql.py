"""Jobs that use the analysis and the cosine through SQL functions of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetrina.functions.single_text import query_vector
from vetrina.operators.analysis import VECTOR_TYPE
from vetrina.operators.sql_functions import register_term_cosine, register_term_vector
from vetrina.plans.common import DEFAULT_QUERY, catalog, product_vectors, stop_words
from vetrina.sources.tables import read_table

TERM_VECTOR_SELECT = "SELECT line_id, term_vector(description) AS terms FROM catalog_lines"


def sql_term_vector(spark: SparkSession, folder: str) -> DataFrame:
    """``term_vector(description)`` over every catalogue line, from SQL."""
    register_term_vector(spark, stop_words(spark, folder))
    read_table(spark, folder, "catalog_lines").createOrReplaceTempView("catalog_lines")
    return spark.sql(TERM_VECTOR_SELECT)


def vector_literal(vec: list[tuple[str, int]]) -> str:
    """A term vector as a SQL literal (terms are word tokens, so they need no escaping)."""
    if not vec:
        return f"CAST(array() AS {VECTOR_TYPE})"
    items = ", ".join(f"named_struct('term', '{t}', 'tf', CAST({int(tf)} AS BIGINT))" for t, tf in vec)
    return f"CAST(array({items}) AS {VECTOR_TYPE})"


def sql_term_cosine(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY) -> DataFrame:
    """``term_cosine`` of every product's vector against the vector of ``q``, from SQL."""
    register_term_cosine(spark)
    stops = stop_words(spark, folder)
    qvec, _ = query_vector(q, stops)
    product_vectors(catalog(spark, folder), stops, materialise=False).createOrReplaceTempView("product_vectors")
    return spark.sql(f"SELECT id, term_cosine({vector_literal(qvec)}, terms) AS cos_sim FROM product_vectors")
