"""Ranked free-text retrieval over postings by cosine similarity of raw term counts.

Retrieval is OR: a document is a candidate when it shares at least one term with the query.
Scores are ``sum(q_tf * d_tf) / (sqrt(q_norm_sq) * sqrt(d_norm_sq))`` where each norm covers the
whole capped vector, so query terms found in no document still lower the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetrina.functions.vectors import cosine_from_parts
from vetrina.operators.ordering import number_rows
from vetrina.operators.vector_blocks import compare_in_blocks
from vetrina.session import materialise

RESULT_COLUMNS = ["rank", "cos_sim", "id", "description", "price", "prime", "stars", "terms", "link"]


def score_order(score: str = "cos_sim", key: str = "id") -> list[Column]:
    """Score rounded to six places, descending, then the key ascending."""
    return [F.round(F.col(score), 6).desc(), F.col(key).asc()]


def score_single_query(posts: DataFrame, qvector: list[tuple[str, int]], q_norm_sq: int,
                       doc_col: str = "id") -> DataFrame:
    """Score documents against one query vector held as literals (at most the term cap).

    The term filter is a literal ``IN`` that reaches a Parquet scan of stored postings, and the
    query counts are a literal map, so scoring is a filter plus one aggregation by document.
    """
    terms = [t for t, _ in qvector]
    qtf = F.create_map(*[x for t, tf in qvector for x in (F.lit(t), F.lit(int(tf)))])
    hits = posts.where(F.col("term").isin(terms))
    agg = hits.groupBy(doc_col, "norm_sq").agg(
        F.sum(F.col("tf") * qtf[F.col("term")]).alias("dot"),
        F.count(F.lit(1)).cast("int").alias("matched_terms"),
    )
    return agg.select(doc_col, "dot", "matched_terms",
                      cosine_from_parts("dot", F.lit(q_norm_sq), "norm_sq").alias("cos_sim"))


def collect_query_vector(qvec: DataFrame) -> tuple[list[tuple[str, int]], int]:
    """Bring one analysed query vector to the driver: at most the term cap of pairs."""
    row = qvec.select("terms", "norm_sq").first()
    if row is None or row["terms"] is None:
        return [], 0
    return [(e["term"], int(e["tf"])) for e in row["terms"]], int(row["norm_sq"])


def rank_all(scored: DataFrame, key: str = "id") -> DataFrame:
    """Number every scored row from 1 in score order, without a single-task window."""
    return number_rows(scored, score_order("cos_sim", key), "rank", start=1).withColumn(
        "rank", F.col("rank").cast("int"))


def top_k_per_query(scored: DataFrame, query_col: str, k: int, key: str = "id") -> DataFrame:
    """The ``k`` best documents per query; the window limit is applied before the shuffle."""
    w = Window.partitionBy(query_col).orderBy(*score_order("cos_sim", key))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored distinct vectors (``rep``, the smallest product id, ``terms`` and ``copies``) and the products (``rep``, ``id``)."""
    keyed = vectors.where(F.size("terms") > 0).select("id", F.array_sort("terms").alias("terms"))
    distinct = materialise(keyed.groupBy("terms").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    return distinct, keyed.join(distinct, "terms").select("rep", "id")


def best_products(distinct: DataFrame, products: DataFrame, queries: DataFrame, query_col: str, k: int,
                  count: bool = False) -> DataFrame:
    """The ``k`` best products (``id``) of every query, each distinct product vector scored once.

    Products with equal vectors score alike, so the best ``k`` lie in the ``k`` vectors that are
    best by score and smallest id, and among the first ``k`` products of each.

    With ``count`` each row has also ``found``, the number of all products that share a term with the query.
    """
    place = F.row_number().over(Window.partitionBy("rep").orderBy("id"))
    first = products.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")
    pairs = compare_in_blocks(queries.withColumnRenamed(query_col, "rep"), distinct if count else distinct.drop("copies"), keep=k, spread=True)
    pairs = pairs.withColumnsRenamed({"a": query_col, "b": "id"})
    pairs = materialise(pairs, "best_vectors") if count else pairs
    top = top_k_per_query(pairs.select(query_col, "id", "cos_sim"), query_col, k)
    entries = top.select(query_col, F.col("id").alias("rep"), "cos_sim").join(first, "rep")
    best = top_k_per_query(entries, query_col, k).select(query_col, "rank", "id", "cos_sim")
    return best.join(pairs.groupBy(query_col).agg(F.sum("found").alias("found")), query_col) if count else best


def attach_documents(ranked: DataFrame, *tables: DataFrame, key: str = "id", few: bool = False) -> DataFrame:
    """Join ranked hits with their catalogue rows and vectors and project the result columns.

    ``few`` says that the hits are a top-k: they are then sent to the tables, which stay in place.
    """
    for table in tables:
        ranked = (F.broadcast(ranked) if few else ranked).join(table, key)
    return ranked.select(*RESULT_COLUMNS)
