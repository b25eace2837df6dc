"""Finding benchmark passages in documents by winnowing.

Texts are hashed in grams of five words, and of every six neighbouring grams the one with the
smallest hash is kept as a fingerprint.  Six neighbouring grams cover ten words, so any ten words
that a document shares with a benchmark item give both the same fingerprint.  Documents that
share fingerprints are then compared window by window, which extends each hit to all its words.

A word is a run of letters, digits or signs beyond ASCII, without regard to the case of A to Z.
A benchmark item shorter than ten words is looked for as a whole.  Null and wordless texts have
no hits and, in the benchmark, give none.  Equal texts are compared once and all get the result;
rows of the benchmark with equal ids count as one item.  Empty tables on either side are allowed.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.llm.tables import sized, text_key, with_names_apart
from vetrina.session import materialise
from vetrina.sources.tables import read_table

BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

#: Words that make a hit, words in a gram, and grams of which one is kept.
WINDOW, GRAM = 10, 5
NEIGHBOURS = WINDOW - GRAM + 1


def word_hashes(text: Column) -> Column:
    words = F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), BETWEEN_WORDS)
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def neighbours(values: Column, count: int, combine) -> Column:
    """``combine`` applied to every ``count`` neighbouring values of an array."""
    starts = F.slice(values, 1, F.greatest(F.size(values) - (count - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: combine(first, *(F.get(values, i + n) for n in range(1, count))))


def grams(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    return neighbours(words, length, F.xxhash64) if length > 1 else F.transform(words, lambda word: F.xxhash64(word))


def windows(items: DataFrame) -> DataFrame:
    """Per benchmark item: the hashes of its windows, their length, and its fingerprints."""
    items = items.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = materialise(items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))), "benchmark_words")
    whole = reduce(lambda rest, n: F.when(F.col("length") == n, grams(F.col("words"), n)).otherwise(rest),
                   range(1, WINDOW), grams(F.col("words"), WINDOW))
    selected = F.when(F.col("length") == WINDOW, fingerprints(F.col("words"))).otherwise(whole)
    return items.select("item_id", "length", whole.alias("windows"), selected.alias("fingerprints"))


def fingerprints(words: Column) -> Column:
    """The smallest hash of every six neighbouring grams, each once."""
    hashed = F.transform(F.array(grams(words, GRAM)), lambda g: neighbours(g, NEIGHBOURS, F.least))
    return F.array_distinct(F.get(hashed, F.lit(0)))


def hashed_texts(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"text_key": text_key(F.coalesce("text", F.lit(""))), "words": word_hashes(F.col("text"))})


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The different texts of ``docs`` that hold benchmark windows: their key, the number of words
    inside them (``n_hit``), and the sorted ``items`` that the windows are from."""
    items = materialise(windows(benchmark), "benchmark_windows")
    short = [row["length"] for row in items.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    marks = materialise(items.select(F.explode("fingerprints").alias("mark")).distinct(), "benchmark_marks")
    hashed = hashed_texts(docs.select("text"))

    own = F.concat(fingerprints(F.col("words")), *(F.array_distinct(grams(F.col("words"), n)) for n in short))
    touched = materialise(
        hashed.select("text_key", F.explode(own).alias("mark")).join(sized(marks), "mark", "left_semi")
        .select("text_key").distinct(), "touched_texts")

    def places(length: int) -> Column:
        return F.transform(grams(F.col("words"), length), lambda window, at: F.struct(
            window.alias("window"), at.alias("at"), F.lit(length).alias("length")))

    stored = materialise(items.select("item_id", "length", F.explode(F.array_distinct("windows")).alias("window")), "benchmark_places")
    searched = materialise(stored.select("window", "length").distinct(), "different_windows")
    hits = materialise(
        hashed.join(sized(touched), "text_key", "left_semi").select("text_key", F.inline(F.concat(*map(places, [*short, WINDOW]))))
        .join(sized(searched), ["window", "length"], "left_semi"), "benchmark_hits")
    covered = F.flatten(F.transform("hits", lambda hit: F.sequence(hit["at"], hit["at"] + hit["length"] - 1)))
    words = hits.groupBy("text_key").agg(F.collect_set(F.struct("at", "length")).alias("hits")).select(
        "text_key", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"))
    items_of_texts = (
        hits.select("text_key", "window", "length").distinct().join(sized(stored), ["window", "length"])
        .select("text_key", F.col("item_id").cast("string").alias("item")).distinct()
        .groupBy("text_key").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return materialise(words.join(items_of_texts, "text_key"), "contaminated_texts")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` of every document, with its number of words, ``n_hit`` and ``items``."""
    found = contaminated_texts(docs, benchmark)
    return (hashed_texts(docs).select("doc_id", "text_key", F.size("words").cast("bigint").alias("n_words"))
            .join(sized(found), "text_key", "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("bigint")),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    found = contaminated_texts(docs, benchmark).select("text_key")
    return with_names_apart(docs, ["text"], lambda own: own.withColumn(
        "text_key", text_key(F.coalesce("text", F.lit("")))).join(sized(found), "text_key", "left_anti"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
