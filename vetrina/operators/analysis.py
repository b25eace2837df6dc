"""Text analysis shared by the index and the queries.

The analysis of one text, alike for catalogue descriptions and search queries:

1. lower-case and split into word tokens (Unicode letters, numbers and '_'; ASCII as an option);
2. drop stop words and tokens made only of ASCII digits;
3. stem each token with the Italian stemmer, then the English one;
4. count each stem and keep the 50 most frequent, ties going to the stem seen first.

Each text is analysed where it is read: a task stems the distinct tokens of a batch of texts, keeps
their stems for later batches and counts them per text, so nothing is shuffled and a task's memory
does not grow with the number of texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from vetrina.functions.text import content_tokens, word_tokens
from vetrina.functions.vectors import norm_sq
from vetrina.session import ship_package

TERM_CAP = 50
VECTOR_TYPE = "array<struct<term:string,tf:bigint>>"
STEM_COUNTS = "array<struct<term:string,tf:bigint,first_pos:int>>"


@pandas_udf(StructType([StructField("it_stem", StringType()), StructField("stem", StringType())]))
def stem_pairs(tokens: pd.Series) -> pd.DataFrame:
    """Italian stem and Italian-then-English stem of each token of a batch."""
    from vetrina.functions.stemmers import stem_token

    pairs = [stem_token(t) if t is not None else (None, None) for t in tokens]
    return pd.DataFrame(pairs, columns=["it_stem", "stem"])


def token_arrays(df: DataFrame, keys: list[str], text_col: str, stop_words: list[str],
                 ascii_only: bool = False) -> DataFrame:
    """Per row: ``keys`` and its content tokens (stop words and digit-only tokens removed)."""
    return df.select(*keys, content_tokens(word_tokens(text_col, ascii_only), stop_words).alias("tokens"))


def token_rows(df: DataFrame, keys: list[str], text_col: str, stop_words: list[str],
               ascii_only: bool = False) -> DataFrame:
    """One row per content token: ``keys``, ``pos`` (0-based among content tokens), ``token``.

    A row with no content token keeps one row with null ``pos`` and ``token``, so that empty
    documents survive to the end of the analysis.
    """
    arrays = token_arrays(df, keys, text_col, stop_words, ascii_only)
    return arrays.select(*keys, F.posexplode_outer("tokens").alias("pos", "token"))


def stem_dictionary(rows: DataFrame) -> DataFrame:
    """Distinct tokens with their number of occurrences and their two stems."""
    ship_package(rows.sparkSession)
    vocab = rows.where(F.col("token").isNotNull()).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    stems = vocab.withColumn("_s", stem_pairs("token"))
    return stems.select("token", "occurrences", F.col("_s.it_stem").alias("it_stem"), F.col("_s.stem").alias("stem"))


@lru_cache(maxsize=200_000)
def _stem(token: str) -> str:
    from vetrina.functions.stemmers import stem_token

    return stem_token(token)[1]


def count_stems(tokens: pa.ListArray, cap: int | None = None) -> pa.ListArray:
    """Per text its stems with ``tf`` (occurrences) and ``first_pos`` (first position), the most frequent
    first and equal ones by position; only the first ``cap`` of them, if given."""
    lengths = tokens.value_lengths().to_numpy()
    begins, owner = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(tokens)), lengths)
    words = tokens.flatten().dictionary_encode()
    stems = pa.array([_stem(t) for t in words.dictionary.to_pylist()], pa.string()).dictionary_encode()
    of_token = stems.indices.to_numpy()[words.indices.to_numpy()]
    counted, first, tf = np.unique(owner * max(len(stems.dictionary), 1) + of_token, return_index=True, return_counts=True)
    text = owner[first]
    order = np.lexsort((first, -tf, text))
    if cap is not None:
        order = order[np.arange(len(order)) - np.searchsorted(text, text) < cap]
    first, text = first[order], text[order]
    entries = pa.StructArray.from_arrays(
        [stems.dictionary.take(pa.array(of_token[first])), pa.array(tf[order], pa.int64()), pa.array(first - begins[text], pa.int32())],
        names=["term", "tf", "first_pos"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(tokens) + 1)), pa.int32()), entries)


def stem_counts(tokens: str, cap: int | None = None) -> Column:
    """``count_stems`` as a column expression on an array of tokens."""
    @arrow_udf(STEM_COUNTS)
    def counts(arrays: pa.Array) -> pa.Array:
        return count_stems(arrays, cap)

    return counts(tokens)


def term_frequencies(df: DataFrame, keys: list[str], text_col: str, stop_words: list[str]) -> DataFrame:
    """Per document and stem: ``tf`` (occurrences) and ``first_pos`` (first position)."""
    ship_package(df.sparkSession)
    return token_arrays(df, keys, text_col, stop_words).select(*keys, F.inline(stem_counts("tokens")))


def term_vectors(df: DataFrame, keys: list[str], text_col: str, stop_words: list[str],
                 ascii_only: bool = False, cap: int = TERM_CAP) -> DataFrame:
    """Analyse ``text_col`` of every row of ``df`` into its capped term vector.

    The result has one row per input row, those without content tokens with an empty vector:
    ``keys``, ``terms``, ``n_terms``, ``norm_sq``.
    """
    ship_package(df.sparkSession)
    counted = token_arrays(df, keys, text_col, stop_words, ascii_only).withColumn("_counts", stem_counts("tokens", cap))
    terms = F.transform("_counts", lambda x: F.struct(x["term"].alias("term"), x["tf"].alias("tf")))
    out = counted.select(*keys, terms.cast(VECTOR_TYPE).alias("terms"))
    return out.withColumn("n_terms", F.size("terms")).withColumn("norm_sq", norm_sq("terms"))


def text_vector(spark, text: str | None, stop_words: list[str], cap: int = TERM_CAP) -> DataFrame:
    """The analysed vector of one free text, as a one-row DataFrame with ``qid`` 0."""
    one = spark.createDataFrame([(0, text)], "qid bigint, text string")
    return term_vectors(one, ["qid"], "text", stop_words, cap=cap)
