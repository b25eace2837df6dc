"""Joining texts whose word shingles are similar, by the chosen-path method.

A text is the set of its runs of five words, embedded as 128 smallest hashes.  Each run of the
join starts with all texts together and splits them: a path chooses a few of the 128 places at
random, and texts with equal hashes there go on together.  Similar texts are likely to share a
chosen place, other texts are not.  Groups above a size are split again; in the others all texts
are compared.  Runs are repeated until a pair at the threshold is missed no more often than the
target recall allows.

Comparisons inside the groups use a short form of the hashes and a lower threshold.  What they connect is
then compared exactly, shingle by shingle, which gives the classes and every text's links.

Texts with equal shingles are compared as one text, however many copies there are; if they differ in
case or white space, each different one counts as a link.  Texts of fewer than five words are one
shingle.  Null and wordless texts are linked to nothing, so each
stays in a class of its own.  Extra columns are passed on, and an empty table gives an empty
table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import ceil, exp, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.llm.tables import sized, with_names_apart
from vetrina.operators.clusters import connected_components
from vetrina.session import materialise, ship_package
from vetrina.sources.tables import read_table

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.999

#: Smallest hashes per text, and the share that must agree for an exact comparison: four standard
#: deviations below the threshold.
PLACES = 128
CANDIDATE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / PLACES) ** 0.5

#: Texts that are compared without a further split, and how often a group is split at most.
SMALL_GROUP, SPLITS = 1_000, 3

#: Texts and characters that are compared in one task; larger groups are compared block by block.
BLOCK_TEXTS, BLOCK_CHARS = 4_000, 16_000_000

REMEMBERED_WORDS = 500_000

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 1 << 63, PLACES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, PLACES, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers, scattered."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def runs_needed(recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    A path goes on through 1 / similarity places on average, and the pair agrees in each with
    that similarity: one shared continuation on average at every split.
    """
    met = 1.0
    for _ in range(SPLITS):
        met = 1 - exp(-met)
    return ceil(log(1 - recall) / log(1 - met))


class Shingler:
    """Turns texts into sets of hashed shingles, each distinct word hashed once."""

    def __init__(self):
        self.words: dict[str, int] = {}

    def shingles(self, text: str) -> np.ndarray:
        tokens = text.lower().split()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        for token in tokens:
            if token not in self.words:
                self.words[token] = xxhash.xxh64_intdigest(token)
        hashes = np.fromiter(map(self.words.__getitem__, tokens), np.uint64, len(tokens))
        length = min(SHINGLE, len(hashes))
        total = np.zeros(max(len(hashes) - length + 1, 0) if length else 0, np.uint64)
        for place in range(length):
            total = mixed(total + hashes[place:place + len(total)])
        return np.unique(total)


def smallest_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each place, the smallest of the shingles' hashes under its own hash function."""
    smallest = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        some = shingles[start:start + 2048, None] * _FACTORS + _SHIFTS
        np.minimum(smallest, some.min(0), out=smallest)
    return (mixed(smallest) >> np.uint64(32)).astype(np.uint32)


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per text with words: signatures of its shingles and of itself, its smallest hashes and their last bytes."""
    shingler = Shingler()
    for batch in batches:
        rows = []
        for row, text in zip(batch["row"], batch["text"]):
            shingles = shingler.shingles(text)
            if len(shingles):
                hashes = smallest_hashes(shingles)
                signature = blake2b(shingles.tobytes(), digest_size=16).digest()
                spelling = blake2b(text.encode(), digest_size=16).digest()
                rows.append((row, signature, spelling, hashes.tobytes(), hashes.astype(np.uint8).tobytes()))
        yield pd.DataFrame(rows, columns=["row", "signature", "spelling", "hashes", "short"])


def continued(paths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts on paths: the numbers of the texts and the longer paths that they go on along.

    The path alone chooses the places, each with probability 1 / (similarity x places).
    """
    odds = mixed(mixed(paths)[:, None] + np.arange(1, PLACES + 1, dtype=np.uint64))
    text, place = np.nonzero(odds < np.uint64(2 ** 64 / (SIMILARITY * PLACES)))
    return text, mixed(odds[text, place] + hashes[text, place].astype(np.uint64))


def splitter(runs: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task that splits the groups of all its texts: of ``runs`` first groups, or of the column ``path``."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            hashes = np.frombuffer(b"".join(batch["hashes"]), np.uint32).reshape(-1, PLACES)
            starts = (np.full(len(rows), run, np.uint64) for run in range(runs)) if runs else [
                batch["path"].to_numpy().astype(np.uint64)]
            for paths in starts:
                for low in range(0, len(rows), 5000):
                    text, longer = continued(paths[low:low + 5000], hashes[low:low + 5000])
                    yield pd.DataFrame({"path": longer.astype(np.int64), "row": rows[low + text]})

    return split


def in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each ``task``, from batches that are sorted by it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        tasks = batch["task"].to_numpy()
        borders = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1), len(tasks)]
        for low, high in zip(borders, borders[1:]):
            part = batch.iloc[low:high]
            if held and len(part) and held[0]["task"].iat[0] != part["task"].iat[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            if len(part):
                held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def components(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each member's component.  ``near`` picks a member's neighbours among others."""
    first = np.full(size, -1)
    left = np.arange(size)
    while len(left):
        root, left = left[0], left[1:]
        first[root], waiting = root, [root]
        while waiting and len(left):
            close = near(waiting.pop(), left)
            found, left = left[close], left[~close]
            first[found] = root
            waiting += found.tolist()
    return first


def keys_of(task: int, first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A key for each component of a task."""
    return mixed(mixed(np.uint64(task & (1 << 64) - 1) + np.zeros(1, np.uint64)) + rows[first].astype(np.uint64)).astype(np.int64)


def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate links in small groups, as a common key of the texts that they connect."""
    for group in in_groups(batches):
        rows = group["row"].to_numpy()
        short = np.frombuffer(b"".join(group["short"]), np.uint8).reshape(-1, PLACES)
        first = components(len(rows), lambda one, others: (short[others] == short[one]).mean(1) >= CANDIDATE)
        together = np.bincount(first, minlength=len(rows))[first] > 1
        if together.any():
            yield pd.DataFrame({"row": rows[together], "key": keys_of(int(group["task"].iat[0]), first, rows)[together]})


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    number, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    common = shared[number] > 1
    places = (np.cumsum(shared > 1) - 1)[number[common]]
    owner, counts = owner[common], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(places, kind="stable")
    places, owner = places[order], owner[order]
    for low in range(0, int(places[-1]) + 1 if len(places) else 0, 4096):
        a, b = np.searchsorted(places, (low, low + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], places[a:b] - low] = 1
        counts += held @ held.T
    return counts


def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact links among candidates: a common key of the texts that they connect, and each text's number."""
    shingler = Shingler()

    def with_sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(text=[shingler.shingles(text) for text in part["text"]])

    for group in in_groups(with_sets(batches)):
        rows, sets, block = group["row"].to_numpy(), group["text"].tolist(), group["block"].to_numpy()
        sizes = np.array(list(map(len, sets)), np.float32)
        both = shared_shingles(sets)
        linked = both >= SIMILARITY * (sizes[:, None] + sizes - both) - 1e-3
        np.fill_diagonal(linked, False)
        if block.min() != block.max():
            linked &= block[:, None] != block
        first = components(len(rows), lambda one, others: linked[one, others])
        more = group["spellings"].to_numpy() - 1
        several = np.flatnonzero(more)
        links = linked.sum(1).astype(np.int64) + (linked[:, several] * more[several]).sum(1)
        yield pd.DataFrame({"row": rows, "key": keys_of(int(group["task"].iat[0]), first, rows), "links": links})


def in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """``members`` once for each ``task`` in which they are compared.

    A group of one block is one task.  Otherwise there is a task for each block and for each two.
    """
    own = F.pmod(F.xxhash64("row"), F.col("blocks"))
    spread = members.withColumn("blocks", blocks.cast("bigint")).withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    task = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return spread.withColumn("task", task).drop("blocks", "other").repartition("task").sortWithinPartitions("task")


def similar_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a number of its own, its ``class`` (the smallest row in it), and
    ``links``: how many different texts it is linked to directly."""
    return with_names_apart(docs, ["text"], with_classes, ["row", "class", "links"])


def with_classes(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    docs = materialise(docs.withColumn("row", F.monotonically_increasing_id()), "numbered_texts")
    sketches = materialise(docs.select("row", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        sketch, "row long, signature binary, spelling binary, hashes binary, short binary"), "sketches")
    texts = materialise(sketches.groupBy("signature").agg(
        F.min("row").alias("row"), F.first("hashes").alias("hashes"), F.first("short").alias("short")), "different_texts")
    spelled = materialise(sketches.groupBy("signature", "spelling").agg(F.min("row").alias("row")).groupBy("signature").agg(
        F.min("row").alias("row"), F.count("*").alias("spellings")).where("spellings > 1").select("row", "spellings"), "spellings")

    on_paths = texts.select("row", "hashes").mapInPandas(splitter(runs_needed()), "path long, row long")
    groups = []
    for split in range(1, SPLITS + 1):
        on_paths = materialise(on_paths, "paths")
        sizes = on_paths.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        met = materialise(on_paths.join(sizes, "path"), "met_on_paths")
        groups.append(met if split == SPLITS else met.where(F.col("size") <= SMALL_GROUP))
        on_paths = met.where(F.col("size") > SMALL_GROUP).join(texts.select("row", "hashes"), "row").select(
            "path", "row", "hashes").mapInPandas(splitter(None), "path long, row long")
    small = groups[0]
    for more in groups[1:]:
        small = small.union(more)
    candidates = in_blocks(small, "path", F.ceil(F.col("size") / 100_000)).select("task", "row").join(
        texts.select("row", "short"), "row").repartition("task").sortWithinPartitions("task")
    keys = materialise(candidates.mapInPandas(connect, "row long, key long"), "candidate_links")
    near = materialise(connected_components(keys.select("row").distinct(), keys, "row"), "candidate_classes")

    held = docs.select("row", "text").join(sized(near), "row").join(sized(spelled), "row", "left").fillna(1, "spellings")
    weight = near.join(docs.select("row", F.char_length("text").alias("chars")), "row").groupBy("cluster_id").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("chars") / BLOCK_CHARS)).alias("parts"))
    weight = materialise(weight, "candidate_sizes")
    compared = in_blocks(held.join(sized(weight), "cluster_id"), "cluster_id", F.col("parts")).select(
        "task", "row", "block", "text", "spellings")
    exact = materialise(compared.mapInPandas(compare, "row long, key long, links long"), "links")
    links = exact.groupBy("row").agg(F.sum("links").alias("links"))
    classes = materialise(connected_components(links.select("row"), exact, "row").join(links, "row").select(
        "row", F.col("cluster_id").alias("class"), "links"), "classes")

    copies = sketches.select("row", "signature").join(
        texts.select("signature", F.col("row").alias("first")), "signature").select("row", "first")
    found = materialise(
        copies.join(classes.withColumnRenamed("row", "first"), "first", "left")
        .join(sized(spelled.withColumnRenamed("row", "first")), "first", "left").select(
            "row", F.coalesce("class", "first").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("spellings", F.lit(1)) - 1).alias("links")), "text_classes")
    return docs.join(found, "row", "left").withColumns({
        "class": F.coalesce("class", "row"), "links": F.coalesce("links", F.lit(0).cast("bigint"))})


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without those that are similar to an earlier one: the first row of each class stays."""
    return with_names_apart(docs, ["text"], lambda own: with_classes(own).where(F.col("row") == F.col("class")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that each document is in, and its number of links.

    ``class_id`` is the smallest ``doc_id`` of the class, and ``n_links`` counts the different
    texts that the document's text is similar to.
    """
    found = materialise(similar_texts(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "class", "links"), "similar_documents")
    smallest = found.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(smallest, "class").select("doc_id", "class_id", "class_size", F.col("links").alias("n_links"))
