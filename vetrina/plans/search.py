"""Search jobs: one free-text query against the whole catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.functions.single_text import query_vector
from vetrina.operators.index import postings
from vetrina.operators.ordering import top_rows
from vetrina.operators.search import (
    RESULT_COLUMNS,
    attach_documents,
    rank_all,
    score_order,
    score_single_query,
)
from vetrina.plans.catalog import import_catalog_files
from vetrina.plans.common import DEFAULT_QUERY, catalog, product_vectors, stop_words
from vetrina.plans.crawl import append_pages_to_catalog
from vetrina.session import materialise, work_dir
from vetrina.sources.tables import read_table

RESULT_SCHEMA = (
    "rank int, cos_sim double, id bigint, description string, price decimal(12,2), prime boolean, "
    "stars decimal(2,1), terms array<struct<term:string,tf:bigint>>, link string"
)


def _scored(products: DataFrame, stops: list[str], q: str | None, ascii_only: bool = False):
    vectors = product_vectors(products, stops, ascii_only=ascii_only)
    qvec, q_norm_sq = query_vector(q, stops)
    if not qvec:
        return None, ()
    scored = score_single_query(postings(vectors), qvec, q_norm_sq)
    return scored, (products, vectors.select("id", "terms"))


def rank_products(products: DataFrame, stops: list[str], q: str | None, ascii_only: bool = False) -> DataFrame:
    """Every one of ``products`` (typed, with ``id``) that shares a term with ``q``, ranked."""
    scored, tables = _scored(products, stops, q, ascii_only)
    if scored is None:
        return products.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return attach_documents(rank_all(scored), *tables)


def search_catalog(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY,
                   ascii_only: bool = False) -> DataFrame:
    """Every product sharing a term with ``q``, ranked by cosine of raw term counts.

    ``rank`` numbers the whole result by score (rounded to six places) descending, then id.
    With ``ascii_only`` the descriptions are tokenised on ASCII word characters while the query
    keeps the Unicode tokenizer, as the cluster version of the search did.
    """
    return rank_products(catalog(spark, folder), stop_words(spark, folder), q, ascii_only)


def search_scraped_catalog(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY) -> DataFrame:
    """Turn the stored pages into the scraper's catalogue file, in page order, and search that file."""
    target = work_dir(spark, "scraped_catalog")
    append_pages_to_catalog(spark, read_table(spark, folder, "listing_pages"), f"{target}/catalog", f"{target}/quarantine")
    products = materialise(import_catalog_files(spark, f"{target}/catalog"), "scraped_products")
    return rank_products(products, stop_words(spark, folder), q)


def search_catalog_ascii(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY) -> DataFrame:
    """``search_catalog`` with ASCII-only tokenisation of the descriptions."""
    return search_catalog(spark, folder, q, ascii_only=True)


def search_catalog_top20(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY, k: int = 20) -> DataFrame:
    """The first ``k`` results of ``search_catalog`` (a top-k, not a full sort)."""
    scored, tables = _scored(catalog(spark, folder), stop_words(spark, folder), q)
    if scored is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    top = top_rows(scored, score_order(), k, "rank").withColumn("rank", F.col("rank").cast("int"))
    return attach_documents(top, *tables, few=True)


def search_index(spark: SparkSession, index_folder: str, q: str | None, stop_words_list: list[str],
                 k: int | None = None) -> DataFrame:
    """Search a stored index (see ``vetrina.plans.index.store_search_index``).

    Only the postings of the query's terms are read (the term filter reaches the Parquet scan of
    the term-sorted postings); only the matching documents are joined.  ``k`` limits the result
    to the first ``k`` ranks.
    """
    qvec, q_norm_sq = query_vector(q, stop_words_list)
    if not qvec:
        return spark.createDataFrame([], RESULT_SCHEMA)
    posts = spark.read.parquet(f"{index_folder}/postings")
    documents = spark.read.parquet(f"{index_folder}/documents")
    scored = score_single_query(posts, qvec, q_norm_sq)
    if k is None:
        ranked = rank_all(scored)
    else:
        ranked = top_rows(scored, score_order(), k, "rank").withColumn("rank", F.col("rank").cast("int"))
    return attach_documents(ranked, documents, few=k is not None)


def search_stored_index(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY) -> DataFrame:
    """Store the index of the catalogue in ``folder``, then answer ``q`` from the stored index,
    reading only the postings of the query's terms."""
    from vetrina.plans.index import store_search_index

    target = work_dir(spark, "search_index")
    store_search_index(spark, folder, target)
    return search_index(spark, target, q, stop_words(spark, folder))
