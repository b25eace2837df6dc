"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams and itself, hashed to a fixed number of buckets with
one vector each; a text is the average of its words, each weighted
by the logarithm of its count; a linear layer with a softmax scores it.
Vectors and layer are trained jointly, in numpy, by one task on a bounded sample of labelled documents.
Unseen spellings share most n-grams with the words they imitate, and so most of their score.

Since everything after the vectors is linear, each distinct word has one number, its share of
the score, which a worker computes once.

Null, empty and wordless texts get the score of an average of nothing, which is that of the
layer's constant.  Repeated texts score alike, extra columns are passed on, and an empty table
gives an empty table.  Without labelled documents of both classes every score is 0.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.session import ship_package
from vetrina.sources.tables import read_table

BUCKETS = 1 << 18
DIMENSIONS = 3
SHORTEST, LONGEST = 3, 4
EPOCHS, BATCH, RATE = 10, 250, 0.6

#: Buckets found in fewer training texts keep a zero vector: they would only learn single texts.
LEAST_TEXTS = 10

#: Words without a meaning that every average holds besides its own, so that a single odd word
#: doesn't decide about a short text.
NEUTRAL_WORDS = 30

#: Labelled documents that training reads at most, drawn by a hash of their ids.
TRAINING_DOCUMENTS = 4_800

#: Signs around a word that are not part of it.
AROUND_WORDS = " .,;:!?\"'()[]{}<>|*#$%&_-+=/\\~^`"

#: Words whose share a task remembers, before it begins anew; a million of them take some 200 MB.
REMEMBERED_WORDS = 200_000


def subwords(word: str) -> list[int]:
    """The buckets of a word: the whole word and its character n-grams, with its borders marked."""
    marked = f"<{word}>".encode("utf-8")
    grams = {marked[i:i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(len(marked) - n + 1)}
    return [zlib.crc32(gram) % BUCKETS for gram in grams | {marked}]


@dataclass
class Model:
    """``subword_logits``: how much each bucket speaks for the label; ``constant``: what no word says."""

    subword_logits: array
    constant: float

    def text(self, text: str, known: dict[str, float]) -> float:
        """The logit of a text; ``known`` remembers the share of each word."""
        counts = Counter(text.lower().split())
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        total, weights = 0.0, float(NEUTRAL_WORDS)
        for word, count in counts.items():
            share = known.get(word)
            if share is None:
                buckets = subwords(word.strip(AROUND_WORDS))
                share = known[word] = sum(map(self.subword_logits.__getitem__, buckets)) / len(buckets)
            weight = log1p(count)
            total += weight * share
            weights += weight
        return total / weights + self.constant


def bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Averaged subwords of each text: buckets and their weights, without those that few texts have."""
    known: dict[str, np.ndarray] = {}
    parts, having = [], np.zeros(BUCKETS, np.int32)
    for text in texts:
        counts = Counter(text.lower().split())
        if not counts:
            parts.append((np.zeros(0, np.int32), np.zeros(0, np.float32)))
            continue
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for token in counts:
            if token not in known:
                known[token] = np.array(subwords(token.strip(AROUND_WORDS)), np.int32)
        found = [known[token] for token in counts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        weights = np.log1p(np.fromiter(counts.values(), np.float64, len(found)))
        weights /= sizes * (weights.sum() + NEUTRAL_WORDS)
        total = np.bincount(np.concatenate(found), np.repeat(weights, sizes), BUCKETS)
        buckets = np.flatnonzero(total)
        having[buckets] += 1
        parts.append((buckets.astype(np.int32), total[buckets].astype(np.float32)))
    for i, (buckets, weights) in enumerate(parts):  # one by one, so that no second copy of all is held
        frequent = having[buckets] >= LEAST_TEXTS
        parts[i] = buckets[frequent], weights[frequent]
    return parts


def train(texts: list[str], labels: np.ndarray, weights: np.ndarray, seed: int = 7) -> Model:
    """Fit vectors and layer together by Adam on the cross entropy.

    ``weights`` says how many documents each text stands for."""
    if len(set(labels.tolist())) < 2:
        return Model(array("f", bytes(4 * BUCKETS)), -np.inf)
    random = np.random.default_rng(seed)
    entries = bags(texts)
    frequent = np.zeros(BUCKETS, bool)
    for buckets, _ in entries:
        frequent[buckets] = True
    place, size = np.cumsum(frequent) - 1, int(frequent.sum())
    values = {
        "vectors": random.normal(0, 0.1, (DIMENSIONS, size)),
        "layer": random.normal(0, 0.5, (DIMENSIONS, 2)),
        "constant": np.log(np.bincount(labels, weights) / weights.sum())}
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in values.items()}
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            some = order[start:start + BATCH]
            own = np.repeat(np.arange(len(some)), [len(entries[i][0]) for i in some])
            at, share = place[np.concatenate([entries[i][0] for i in some])], np.concatenate([entries[i][1] for i in some])
            hidden = np.stack([np.bincount(own, share * v[at], len(some)) for v in values["vectors"]], 1)
            scores = hidden @ values["layer"] + values["constant"]
            likely = np.exp(scores - scores.max(1, keepdims=True))
            likely /= likely.sum(1, keepdims=True)
            wrong = (likely - np.eye(2)[labels[some]]) * (weights[some] / weights[some].sum())[:, None]
            back = wrong @ values["layer"].T
            slopes = {
                "vectors": np.stack([np.bincount(at, share * b[own], size) for b in back.T]),
                "layer": hidden.T @ wrong, "constant": wrong.sum(0)}
            step += 1
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                values[name] -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    towards = values["layer"][:, 1] - values["layer"][:, 0]
    logits = np.zeros(BUCKETS, np.float32)
    logits[frequent] = towards @ values["vectors"]
    return Model(array("f", logits.tobytes()), float(values["constant"][1] - values["constant"][0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by the checksum of its id."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Train on labelled documents that are not held out: at most ``most`` / 3 toxic and twice as many others.

    A task trains on them, so the driver holds the model, but never the texts or their subwords."""
    ship_package(docs.sparkSession)
    usable = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label")))
    sizes = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    drawn = [usable.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(share)
             for label, share in ((0, most * 2 // 3), (1, most // 3))]
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")))

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts).sort_values("doc_id")
        labels_of_rows = rows["label"].to_numpy(np.int64)
        stands_for = np.array([sizes.get(label, 0) for label in (0, 1)]) / np.maximum(np.bincount(labels_of_rows, minlength=2), 1)
        model = train(rows["text"].fillna("").tolist(), labels_of_rows, stands_for[labels_of_rows])
        yield pd.DataFrame({"subword_logits": [model.subword_logits.tobytes()], "constant": [model.constant]})

    found = rows.repartition(1).mapInPandas(trained, "subword_logits binary, constant double").first()
    if found is None:
        return train([], np.zeros(0, np.int64), np.zeros(0))
    return Model(array("f", bytes(found["subword_logits"])), found["constant"])


def toxicity(text: Column, model: Model) -> Column:
    """The score of a text column, from 0 to 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            scores = np.array([model.text(text, known) for text in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -700, 700))))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a ``score`` column."""
    ship_package(docs.sparkSession)
    return docs.withColumn("score", toxicity(docs["text"], model))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with a model trained on the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
