"""Jobs that build, store and read the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.functions.single_text import query_vector
from vetrina.operators.index import inverted_index as group_postings
from vetrina.operators.index import postings, vocabulary_frequency, write_index
from vetrina.plans.common import DEFAULT_QUERY, catalog, product_vectors, stop_words
from vetrina.session import work_dir


def store_search_index(spark: SparkSession, folder: str, target: str) -> dict[str, str]:
    """Analyse the catalogue of ``folder`` and store the index under ``target``: postings sorted
    by term, the per-term lists, and each product's catalogue row with its vector, sorted by id."""
    stops = stop_words(spark, folder)
    products = catalog(spark, folder)
    vectors = product_vectors(products, stops)
    paths = write_index(postings(vectors), target)
    paths["documents"] = f"{target}/documents"
    products.join(vectors.select("id", "terms", "n_terms", "norm_sq"), "id") \
        .repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite").parquet(paths["documents"])
    return paths


def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the search index; returns the stored postings."""
    paths = store_search_index(spark, folder, work_dir(spark, "search_index"))
    return spark.read.parquet(paths["postings"]).select("term", "id", "tf", "norm_sq")


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per indexed term: df and its (id, tf) list sorted by id."""
    stops = stop_words(spark, folder)
    return group_postings(postings(product_vectors(catalog(spark, folder), stops, materialise=False)))


def vocabulary_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Index terms ranked by document frequency, with total counts and share of products."""
    stops = stop_words(spark, folder)
    products = catalog(spark, folder)
    n_products = products.count()
    return vocabulary_frequency(postings(product_vectors(products, stops)), n_products)


def index_term_lookup(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY) -> DataFrame:
    """The inverted-index entries of the terms of ``q``, with the query's count of each."""
    stops = stop_words(spark, folder)
    qvec, _ = query_vector(q, stops)
    schema = "term string, qtf bigint, df bigint, docs array<struct<id:bigint,tf:bigint>>"
    if not qvec:
        return spark.createDataFrame([], schema)
    posts = postings(product_vectors(catalog(spark, folder), stops, materialise=False))
    lists = group_postings(posts.where(F.col("term").isin([t for t, _ in qvec])))
    qtf = F.create_map(*[x for t, tf in qvec for x in (F.lit(t), F.lit(int(tf)))])
    return lists.select("term", qtf[F.col("term")].cast("bigint").alias("qtf"), "df", "docs")
