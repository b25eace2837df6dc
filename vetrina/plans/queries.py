"""Jobs over the whole query log: analysis, retrieval, scoring and batch answers.

Queries are grouped by their analysed vector first, so each distinct search is scored once
(one text is about a tenth of the log); answers are then shared with every query of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.functions.text import normalise_query_text
from vetrina.operators.analysis import term_vectors
from vetrina.operators.index import postings
from vetrina.operators.search import best_products, distinct_vectors
from vetrina.plans.common import catalog, product_vectors, stop_words
from vetrina.session import materialise as store
from vetrina.sources.tables import read_table


def _query_vectors(spark: SparkSession, folder: str, stops: list[str]) -> DataFrame:
    queries = read_table(spark, folder, "search_queries")
    return term_vectors(queries, ["query_id"], "query_text", stops)


def query_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged query analysed into its capped term vector."""
    stops = stop_words(spark, folder)
    out = _query_vectors(spark, folder, stops)
    return out.select("query_id", "terms", F.col("n_terms").cast("int").alias("n_terms"), "norm_sq")


def _groups(qv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(groups: gid, terms) and (members: query_id, gid) of non-empty query vectors."""
    keyed = qv.where(F.col("n_terms") > 0).select("query_id", F.array_sort("terms").alias("terms"))
    groups = keyed.groupBy("terms").agg(F.min("query_id").alias("gid"))
    return groups, keyed.join(groups, "terms").select("query_id", "gid")


#: Queries with equal vectors whose answers are repeated together.
MEMBERS = 1000


def distinct_query_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Logged queries grouped by analysed vector: the vector, size, first id and texts."""
    stops = stop_words(spark, folder)
    qv = _query_vectors(spark, folder, stops)
    texts = read_table(spark, folder, "search_queries").select("query_id", "query_text")
    keyed = qv.where(F.col("n_terms") > 0).select("query_id", F.array_sort("terms").alias("terms")).join(texts, "query_id")
    return keyed.groupBy("terms").agg(
        F.count(F.lit(1)).alias("queries"),
        F.min("query_id").alias("first_query_id"),
        F.sort_array(F.collect_set("query_text")).alias("texts"),
    )


def batch_search(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` best products of every logged query, scored once per distinct pair of vectors."""
    stops = stop_words(spark, folder)
    groups, members = _groups(store(_query_vectors(spark, folder, stops), "query_vectors"))
    distinct, products = distinct_vectors(product_vectors(catalog(spark, folder), stops))
    top = best_products(distinct, products, groups, "gid", k)
    return top.join(members, "gid").select("query_id", F.col("rank").cast("int").alias("rank"), "id", "cos_sim")


def compare_search_versions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Per logged search text, how far the Unicode and the ASCII analysis of the catalogue agree.

    Texts with equal vectors are searched once.  ``shared_top20`` counts the products that both
    versions have among their best ``k``, and ``same_top20`` tells whether these lists are equal.
    """
    stops = stop_words(spark, folder)
    text = normalise_query_text("query_text").alias("norm_text")
    texts = read_table(spark, folder, "search_queries").select(text).where(F.col("norm_text").isNotNull())
    texts = store(texts.groupBy("norm_text").agg(F.count("*").alias("searches")), "search_texts")
    vectors = term_vectors(texts, ["norm_text"], "norm_text", stops).where(F.col("n_terms") > 0)
    vectors = store(vectors.select("norm_text", F.array_sort("terms").alias("terms")), "text_vectors")
    groups = store(vectors.groupBy("terms").agg(F.min("norm_text").alias("group")), "distinct_texts")
    products = store(catalog(spark, folder), "products")
    answers = vectors.join(groups, "terms").select("norm_text", "group")
    for version, ascii_only in (("", False), ("_ascii", True)):
        analysed = distinct_vectors(product_vectors(products, stops, ascii_only=ascii_only))
        best = best_products(*analysed, groups, "group", k, count=True).groupBy("group").agg(
            F.sort_array(F.collect_list(F.struct("rank", "id")))["id"].alias(f"best{version}"), F.max("found").alias(f"found{version}"))
        answers = answers.join(best, "group", "left")
    none, nothing = F.lit(0).cast("bigint"), F.array().cast("array<bigint>")
    answers = answers.select("norm_text", *(F.coalesce(c, none).alias(c) for c in ("found", "found_ascii")),
                             *(F.coalesce(c, nothing).alias(c) for c in ("best", "best_ascii")))
    return answers.where((F.col("found") > 0) | (F.col("found_ascii") > 0)).join(texts, "norm_text").select(
        "norm_text", "searches", "found", "found_ascii", F.size(F.array_intersect("best", "best_ascii")).alias("shared_top20"),
        (F.col("best") == F.col("best_ascii")).alias("same_top20"))


def query_zero_results(spark: SparkSession, folder: str) -> DataFrame:
    """Queries that retrieve nothing: 'empty' vectors, or terms found in no product."""
    stops = stop_words(spark, folder)
    qv = _query_vectors(spark, folder, stops)
    texts = read_table(spark, folder, "search_queries").select("query_id", "query_text")
    vocabulary = postings(product_vectors(catalog(spark, folder), stops, materialise=False)).select("term").distinct()
    qterms = qv.where(F.col("n_terms") > 0).select("query_id", F.inline("terms"))
    matched = qterms.join(vocabulary, "term", "left_semi").select("query_id").distinct()
    flagged = (qv.join(matched.withColumn("_hit", F.lit(True)), "query_id", "left")
               .where(F.col("_hit").isNull())
               .select("query_id", F.when(F.col("n_terms") == 0, "empty").otherwise("no_match").alias("reason")))
    return flagged.join(texts, "query_id").select("query_id", "query_text", "reason")
