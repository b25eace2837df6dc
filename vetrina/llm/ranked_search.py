"""Ranking all documents for many queries at once, sharing the work that queries have in common.

A document's score for a query adds up one number for each query term that it holds.  Terms that
occur in exactly the same queries form a shared set, whose sum is computed once per document.  Each
query's sets, the most shared first, are then laid along a tree: queries that begin with the same
sets share that stretch, and one addition per branch gives the score of all queries below it.

Documents are read once to count their query terms, and those counts are stored.  Every task scores
its documents and keeps the best ``k`` for each query, so a query never gathers more than ``k`` rows from a task.
The queries' terms go to the tasks in blocks of limited size.

Terms are runs of ASCII letters and digits and of signs beyond ASCII; only A to Z are lower-cased.
Null and wordless texts hold no terms: such a document has no score, such a query gives no rows.
Queries with equal ids count as one.  Rows with equal document ids are ranked one by one, and a null
id comes first among equal scores.  Empty tables on either side give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetrina.llm.running_totals import PLACES, running_totals, stretch
from vetrina.session import materialise, ship_package
from vetrina.sources.tables import read_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: For UTF-8 bytes: lower-cases A to Z and turns every byte between terms into a blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Query terms in a block, with repeats in different queries.  A query with more is a block of its own.
BLOCK_TERMS = 200_000

#: Numbers in the arrays that one scoring step of a task works on.
STEP_NUMBERS = 6_000_000

#: Stands for a null document id while documents are ranked.
NO_ID = -(1 << 63)


@dataclass
class SharingTree:
    """How the queries of a block add up their scores.

    ``terms`` are sorted by set and ``sets`` holds where each set begins.  ``levels`` lists, for each
    depth, the branch that every new branch continues and the set that it adds; branch 0 is the empty
    root.  ``leaves`` gives each query's last branch.
    """

    terms: list[bytes]
    sets: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    queries: list[int]
    leaves: np.ndarray


def share_terms(queries_by_term: dict[bytes, list[int]]) -> SharingTree:
    """Mine the term sets that queries share, and lay the queries along a tree of them."""
    by_queries = defaultdict(list)
    for term, queries in queries_by_term.items():
        by_queries[tuple(sorted(queries))].append(term)
    shared = sorted(by_queries.items(), key=lambda entry: (-len(entry[0]), entry[0]))
    of_query = defaultdict(list)
    for number, (queries, _) in enumerate(shared):
        for query in queries:
            of_query[query].append(number)
    last, levels, branches, depth = dict.fromkeys(of_query, 0), [], 1, 0
    while growing := {query: path[depth] for query, path in of_query.items() if depth < len(path)}:
        steps = {}
        for query, number in growing.items():
            last[query] = steps.setdefault((last[query], number), branches + len(steps))
        levels.append((np.array([before for before, _ in steps]), np.array([number for _, number in steps])))
        branches, depth = branches + len(steps), depth + 1
    sizes = [len(terms) for _, terms in shared]
    return SharingTree([term for _, terms in shared for term in sorted(terms)], np.cumsum([0, *sizes[:-1]]), levels,
                       list(last), np.array(list(last.values())))


def query_scores(tree: SharingTree, parts: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) for some documents (columns), from what each term adds for each document."""
    shared = np.add.reduceat(parts, tree.sets, axis=0)
    sums = np.zeros((1 + sum(len(before) for before, _ in tree.levels), parts.shape[1]), dtype=np.int64)
    filled = 1
    for before, number in tree.levels:
        sums[filled:filled + len(before)] = sums[before] + shared[number]
        filled += len(before)
    return sums[tree.leaves]


class BestDocuments:
    """The best ``k`` documents of each query among those seen so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, dtype=np.int64)
        self.kept = np.zeros((3, 0), dtype=np.int64)
        self.new, self.waiting = [], 0

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        query, document = np.nonzero(scores >= self.least[:, None])
        self.new.append(np.stack([query, scores[query, document], ids[document]]))
        self.waiting += len(query)
        if self.waiting > 4 * self.k * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        """Columns of query, score and document id, in rank order within each query."""
        rows = np.concatenate([self.kept, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.searchsorted(rows[0], np.arange(len(self.least)))
        place = np.arange(rows.shape[1]) - starts[rows[0]]
        self.kept, self.new, self.waiting = rows[:, place < self.k], [], 0
        full = rows[:, place == self.k - 1]
        self.least[full[0]] = full[1]
        return self.kept


def query_blocks(queries: DataFrame, key: str, text: str) -> DataFrame:
    """The distinct terms of each query, with the query's number and block."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    terms = queries.select(F.col(key).alias("query"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    terms = materialise(terms.distinct(), "query_terms")
    sizes = terms.groupBy("query").agg(F.count("*").alias("size")).withColumns(
        {"place": F.pmod(F.xxhash64("query"), F.lit(PLACES)), "whole": F.lit(0)})
    sizes = materialise(sizes, "query_sizes")
    placed = running_totals(sizes, "whole", stretch(F.col("place"), sizes.count()), [F.col("place"), F.col("query")],
                            {"before": F.col("size"), "number": F.lit(1)})
    placed = placed.select("query", "number", F.floor(F.col("before") / BLOCK_TERMS).alias("block"))
    return materialise(terms.join(placed, terms["query"].eqNullSafe(placed["query"])).select(
        placed["query"], "number", "block", "term"), "query_blocks")


def count_terms(documents: DataFrame, key: str, text: str, terms: list[bytes]) -> DataFrame:
    """Per document: its id, its number of terms (``n``), and places in ``terms`` with their counts."""
    def count(batches):
        place = {term: number for number, term in enumerate(terms)}
        for batch in batches:
            lengths, starts, places, counts = [], [0], [], []
            for content in batch.column("text").to_pylist():
                found = Counter(content.translate(TERM_BYTES).split()) if content else {}
                lengths.append(sum(found.values()))
                for term in found.keys() & place.keys():
                    places.append(place[term])
                    counts.append(found[term])
                starts.append(len(places))
            offsets = pa.array(starts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(places, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["id", "n", "places", "counts"])

    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(count, "id bigint, n bigint, places array<int>, counts array<int>")


def score_documents(counted: DataFrame, tree: SharingTree, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The best ``k`` documents of each query within each task: query number, document id and score."""
    queries = np.array(tree.queries)
    step = max(1, STEP_NUMBERS // (len(tree.terms) + len(tree.sets) + 1 + sum(len(before) for before, _ in tree.levels)))

    def score(batches):
        best = BestDocuments(len(queries), k)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                ids = batch.column("id").fill_null(NO_ID).to_numpy()
                # Python's numbers, as the product grows with the square of the corpus.
                measure = np.array([50 + 50 * n * documents // length for n in batch.column("n").to_pylist()], dtype=np.int64)
                column = np.repeat(np.arange(len(ids)), batch.column("places").value_lengths().to_numpy())
                place, tf = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("places", "counts"))
                parts = np.zeros((len(tree.terms), len(ids)), dtype=np.int64)
                parts[place, column] = weights[place] * (1_000_000_000 * tf // (1000 * tf + 20 * measure[column]))
                best.add(ids, query_scores(tree, parts))
        query, scores, ids = best.settle() if best.new else best.kept
        yield pa.RecordBatch.from_arrays([pa.array(queries[query]), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                         ["number", "doc_id", "score"])

    return counted.mapInArrow(score, "number bigint, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 50, document_key: str = "doc_id",
                   query_key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents with a score above 0 for each query: the query's id, rank, doc_id and score.

    A term's weight falls with the share of documents that hold it; repeats count less each time,
    and less in documents longer than the average.
    """
    spark = documents.sparkSession
    ship_package(spark)
    kind = queries.schema[query_key].dataType.simpleString()
    blocks = query_blocks(queries, query_key, text)
    ranked = spark.createDataFrame([], f"query {kind}, rank int, doc_id bigint, score bigint")
    for row in blocks.select("block").distinct().orderBy("block").collect():
        block = blocks.where(F.col("block") == row["block"])
        by_term = {r["term"].encode(): r["queries"] for r in
                   block.groupBy("term").agg(F.collect_list("number").alias("queries")).collect()}
        tree = share_terms(by_term)
        counted = materialise(count_terms(documents, document_key, text, tree.terms), "counted_terms")
        corpus = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("length")).first()
        if not corpus["documents"]:
            break
        held = counted.select(F.explode("places").alias("place")).groupBy("place").count()
        frequency = dict.fromkeys(range(len(tree.terms)), 0) | {r["place"]: r["count"] for r in held.collect()}
        weights = np.array([math.floor(1000 * math.log((2 * corpus["documents"] + 2) / (2 * frequency[place] + 1)))
                            for place in range(len(tree.terms))], dtype=np.int64)
        best = score_documents(counted, tree, weights, corpus["documents"], corpus["length"], k)
        order = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = block.select("query", "number").distinct()
        ranked = ranked.unionByName(best.join(names, "number").select("query", "rank", "doc_id", "score"))
    return ranked.withColumnRenamed("query", query_key)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
