"""SQL functions of the session: ``term_vector(text)`` and ``term_cosine(q, d)``.

``term_cosine`` is a SQL function whose body is built-in array expressions, so it runs in the
JVM.  ``term_vector`` needs the stemmers, so it is an Arrow-batched pandas UDF that applies the
same analysis as the distributed job to each text of a batch, with a per-batch stem cache.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from vetrina.functions.single_text import analyse_text
from vetrina.operators.analysis import VECTOR_TYPE
from vetrina.session import ship_package

TERM_COSINE_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION term_cosine(q {VECTOR_TYPE}, d {VECTOR_TYPE})
RETURNS DOUBLE
RETURN least(1.0D, coalesce(
  try_divide(
    CAST(aggregate(q, CAST(0 AS BIGINT),
      (acc, x) -> acc + x.tf * coalesce(aggregate(filter(d, y -> y.term = x.term), CAST(0 AS BIGINT),
                                                  (a2, y) -> a2 + y.tf), 0)) AS DOUBLE),
    sqrt(CAST(aggregate(q, CAST(0 AS BIGINT), (acc, x) -> acc + x.tf * x.tf) AS DOUBLE))
      * sqrt(CAST(aggregate(d, CAST(0 AS BIGINT), (acc, x) -> acc + x.tf * x.tf) AS DOUBLE))),
  0.0D))
"""


def register_term_cosine(spark: SparkSession) -> None:
    """Register ``term_cosine(q, d)``: cosine of two term vectors, 0 when either is empty."""
    spark.sql(TERM_COSINE_SQL)


def register_term_vector(spark: SparkSession, stop_words: list[str]) -> None:
    """Register ``term_vector(text)`` with the given stop words."""
    ship_package(spark)
    stops = frozenset(stop_words)
    vector_type = ArrayType(StructType([StructField("term", StringType()), StructField("tf", LongType())]))

    @pandas_udf(vector_type)
    def term_vector(texts: pd.Series) -> pd.Series:
        cache: dict = {}
        return pd.Series([analyse_text(t, stops, cache) for t in texts])

    spark.udf.register("term_vector", term_vector)
