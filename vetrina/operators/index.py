"""The search index: postings, per-term lists, norms and vocabulary statistics.

Postings ``(term, id, tf, norm_sq)`` are the main index form: flat rows that Spark can sort,
spill and prune.  The per-term list form is derived from them for storage and lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSTING_ENTRY = "array<struct<id:bigint,tf:bigint>>"


def postings(vectors: DataFrame, doc_col: str = "id") -> DataFrame:
    """One row per document and term of its capped vector: term, doc, tf, norm_sq."""
    rows = vectors.where(F.size("terms") > 0).select(doc_col, "norm_sq", F.inline("terms"))
    return rows.select("term", doc_col, "tf", "norm_sq")


def inverted_index(posts: DataFrame, doc_col: str = "id") -> DataFrame:
    """One row per term: df and the (id, tf) pairs sorted by id.

    A hash aggregate keyed by term with partial aggregation; a hot term's list is as long as
    its document frequency, which is inherent to this storage form.
    """
    grouped = posts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct(F.col(doc_col).alias("id"), F.col("tf").alias("tf")))).alias("docs"),
    )
    return grouped.select("term", "df", F.col("docs").cast(POSTING_ENTRY).alias("docs"))


def document_norms(vectors: DataFrame, doc_col: str = "id") -> DataFrame:
    """Euclidean norm of every non-empty capped vector."""
    return vectors.where(F.col("n_terms") > 0).select(doc_col, F.sqrt(F.col("norm_sq").cast("double")).alias("norm"))


def vocabulary_frequency(posts: DataFrame, n_documents: int) -> DataFrame:
    """Per term: df, total_tf, share of all ``n_documents`` and rank by df descending, then term.

    The rank is a global order over the vocabulary, numbered without collecting it in one task.
    """
    from vetrina.operators.ordering import number_rows

    stats = posts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_tf"))
    shared = stats.select("term", "df", "total_tf",
                          (F.col("df").cast("double") / F.lit(float(max(n_documents, 1)))).alias("share"))
    ranked = number_rows(shared, [F.col("df").desc(), F.col("term").asc()], "rank", start=1)
    return ranked.select("term", "df", "total_tf", "share", F.col("rank").cast("int").alias("rank"))


def write_index(posts: DataFrame, folder: str, doc_col: str = "id") -> dict[str, str]:
    """Store postings sorted by term (so term filters prune Parquet row groups) and the
    per-term lists.  A frequent term's postings are spread over several files by document.
    Returns the two paths."""
    post_path = f"{folder}/postings"
    list_path = f"{folder}/inverted_index"
    posts.repartitionByRange("term", doc_col).sortWithinPartitions("term", doc_col).write.mode("overwrite").parquet(post_path)
    inverted_index(posts, doc_col).repartitionByRange("term").sortWithinPartitions("term") \
        .write.mode("overwrite").parquet(list_path)
    return {"postings": post_path, "inverted_index": list_path}
