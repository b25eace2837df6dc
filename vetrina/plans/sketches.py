"""Approximate statistics of the catalogue and the query log, cheap at full scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use Spark's
mergeable quantile summaries (``percentile_approx``): tasks build small sketches and only the
sketches are shuffled, so a hot host or term costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetrina.functions.numbers import parse_price
from vetrina.functions.text import normalise_query_text, utc_day, word_tokens
from vetrina.operators.index import postings
from vetrina.plans.common import catalog, product_vectors, stop_words
from vetrina.sources.tables import read_table

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000

POPULAR_QUERIES_DAILY_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day,
         nullif(trim(regexp_replace(lower(query_text), '\\s+', ' ', 'g')), '') AS norm_text
  FROM search_queries),
c AS (SELECT day, norm_text, count(*) AS queries FROM t WHERE norm_text IS NOT NULL GROUP BY day, norm_text),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY queries DESC, norm_text) AS INT) AS rank FROM c)
SELECT day, rank, norm_text, queries FROM r WHERE rank <= 10
"""


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct index terms (capped vectors) and distinct raw tokens."""
    stops = stop_words(spark, folder)
    lines = read_table(spark, folder, "catalog_lines")
    tokens = lines.select(F.explode(word_tokens("description")).alias("t")) \
        .agg(F.approx_count_distinct("t", DISTINCT_RSD).cast("double").alias("v")) \
        .withColumn("kind", F.lit("tokens"))
    terms = postings(product_vectors(catalog(spark, folder), stops, materialise=False)) \
        .agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("v")) \
        .withColumn("kind", F.lit("terms"))
    both = terms.unionByName(tokens)
    return both.agg(F.max(F.when(F.col("kind") == "terms", F.col("v"))).alias("distinct_terms"),
                    F.max(F.when(F.col("kind") == "tokens", F.col("v"))).alias("distinct_tokens"))


def approx_top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most product vectors, with their document frequency.

    Document frequencies come from one partially aggregated count per term (the vocabulary is
    far smaller than the postings); the top ``k`` is a per-partition top-k merged once.
    """
    stops = stop_words(spark, folder)
    posts = postings(product_vectors(catalog(spark, folder), stops, materialise=False))
    df = posts.groupBy("term").agg(F.count(F.lit(1)).alias("df_estimate"))
    return df.orderBy(F.col("df_estimate").desc(), F.col("term").asc()).limit(k)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop host: the number of prices and estimated 25th, 50th, 75th and 95th percentiles."""
    lines = read_table(spark, folder, "catalog_lines")
    priced = lines.select(F.lower(F.try_parse_url("link", F.lit("HOST"))).alias("host"),
                          parse_price("price").cast("double").alias("p")).where(
        F.col("p").isNotNull() & F.col("host").isNotNull())
    q = F.percentile_approx("p", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    agg = priced.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("host", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q95"])])


def popular_queries_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised search texts of each UTC day."""
    queries = read_table(spark, folder, "search_queries")
    texts = queries.select(utc_day("submitted_at").alias("day"), normalise_query_text("query_text").alias("norm_text"))
    counts = texts.where(F.col("norm_text").isNotNull()).groupBy("day", "norm_text").agg(
        F.count(F.lit(1)).alias("queries"))
    w = Window.partitionBy("day").orderBy(F.col("queries").desc(), F.col("norm_text").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "norm_text", "queries")
