"""Near-duplicate pairs by cosine, found exactly with a prefix filter.

1. Products with exactly the same vector are collapsed to one representative; their mutual
   pairs (cosine 1) come straight from that grouping.
2. The terms of each distinct vector are put in one order for all, the rarest in the catalogue
   first.  A vector's prefix ends where the terms after it are too light to reach the threshold
   on their own.  Two vectors that reach it share a term of both prefixes: otherwise all that
   they share would lie after the prefix that ends first.
3. Vectors that share a prefix term are compared exactly, in blocks: a term in the prefixes of many
   vectors is dealt over many tasks, and only pairs that reach the threshold leave them.

At 0.9 a prefix holds about a fifth of a vector's squared weight, in its rarest terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetrina.functions.vectors import norm_sq
from vetrina.operators.vector_blocks import compare_in_blocks
from vetrina.session import materialise


def prefixes(vectors: DataFrame, threshold: float) -> DataFrame:
    """(rep, term) for the prefix terms of each distinct vector (rep, terms)."""
    terms = vectors.select("rep", norm_sq("terms").alias("norm_sq"), F.inline("terms"))
    frequency = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    from_here = Window.partitionBy("rep").orderBy("df", "term").rowsBetween(0, Window.unboundedFollowing)
    weight = F.sum(F.col("tf") * F.col("tf")).over(from_here)
    return (terms.join(frequency, "term").withColumn("_weight", weight)
            .where(F.col("_weight") >= F.col("norm_sq") * F.lit(threshold * threshold - 1e-9)).select("rep", "term"))


def near_duplicate_pairs(vectors: DataFrame, key: str = "line_id", threshold: float = 0.9) -> DataFrame:
    """All pairs (a < b) of documents whose cosine is at least ``threshold``.

    ``vectors`` has ``key`` and ``terms``; empty vectors pair with nothing.
    """
    docs = vectors.where(F.size("terms") > 0).select(key, F.array_sort("terms").alias("sig"))
    reps = docs.groupBy("sig").agg(F.min(key).alias("rep"))
    members = materialise(docs.join(reps, "sig").select(key, "rep"), "near_duplicate_members")
    distinct = materialise(reps.select("rep", F.col("sig").alias("terms")), "near_duplicate_reps")

    prefix = materialise(prefixes(distinct, threshold), "near_duplicate_prefixes")
    by_term = prefix.withColumnRenamed("term", "shared").join(distinct, "rep")
    close = compare_in_blocks(by_term, by_term, "shared", least=threshold, once=True).where(F.col("a") != F.col("b")) \
        .select(F.least("a", "b").alias("ra"), F.greatest("a", "b").alias("rb"), "cos_sim").dropDuplicates(["ra", "rb"])

    ma = members.select(F.col(key).alias("ka"), F.col("rep").alias("ra"))
    mb = members.select(F.col(key).alias("kb"), F.col("rep").alias("rb"))
    across = close.join(ma, "ra").join(mb, "rb").select(
        F.least("ka", "kb").alias(f"{key}_a"), F.greatest("ka", "kb").alias(f"{key}_b"), "cos_sim")
    same = ma.join(mb, (F.col("ra") == F.col("rb")) & (F.col("ka") < F.col("kb"))).select(
        F.col("ka").alias(f"{key}_a"), F.col("kb").alias(f"{key}_b"), F.lit(1.0).alias("cos_sim"))
    return across.unionByName(same)
