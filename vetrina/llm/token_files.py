"""Token ids in flat binary files that training jobs can memory-map.

A folder holds, for every part, ``part-N.ids`` (the ids of all its documents end to end, as
little-endian unsigned integers of 16 bits where the vocabulary fits, else of 32),
``part-N.offsets`` (where each document starts and the last one ends, as 64-bit integers) and
``part-N.docs`` (the documents' ids, 64-bit).  Parts and the documents in them are in ascending
``doc_id`` order.  The table ``parts`` lists each part with its place in the whole stream of
ids, a prefix sum over the parts' lengths.

Null texts are stored as empty ones, so they hold only the end id.  Null document ids come first.
Repeated rows are stored as often as they occur.  An empty table gives no parts.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetrina.llm.bpe_trie import portions, tokenizer_file
from vetrina.session import ship_package, work_dir
from vetrina.sources.tables import read_table

#: Stretches without white space: tokens never cross it, so each distinct stretch is encoded once.
STRETCHES = re.compile(r"[^\t-\r \x85\xa0  -     　]+")

#: How lower-case word vocabularies cut a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Texts in Latin letters, digits and common signs.  Their words can be told apart after lower-casing
#: them here, as the word vocabulary does; other texts are cut at white space only.
LATIN = re.compile("[\x00-\x7f\xa1-\xa9\xab\xac\xae-\xb1\xb4\xb6-\xb8\xbb\xbf-\u012f\u0131-\u017f\u2010-\u2027\u2030-\u205e\u20ac]*")
LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\u017f]+|[0-9]|[^\t-\r a-z\xdf-\xf6\xf8-\u017f0-9]+")

#: Distinct stretches remembered by one Python worker; beyond it the memory starts afresh.
REMEMBERED_STRETCHES = 900_000

#: Stands for a null document id in the files.
NO_ID = np.iinfo("int64").min


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    scheme, _, rest = folder.partition(":")
    if not rest or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest or folder).lstrip("/") if rest else os.path.abspath(folder)
    return fs.FileSystem.from_uri(folder)


def id_type(definition: str) -> np.dtype:
    """16 bits where they hold every id of the tokenizer, else 32."""
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values())
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


class StretchEncoder:
    """Encodes texts with the tokenizers library, each distinct stretch once."""

    def __init__(self, definition: str, kind: np.dtype):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.kind, self.known = Tokenizer.from_str(definition), kind, {}
        parsed = json.loads(definition)
        self.added = [token["content"] for token in parsed["added_tokens"]]
        cut = [part.get("pattern", {}).get("Regex") for part in (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])]
        lowered = {"type": "Lowercase"} in (parsed["normalizer"] or {}).get("normalizers", [])
        self.by_words = lowered and cut[:1] == [WORD_PATTERN] and parsed["model"].get("end_of_word_suffix") == "</w>"
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in parsed["model"]["vocab"].items() if token.endswith("</w>")]] = True

    def in_words(self, text: str) -> bool:
        """Whether ``LATIN_WORDS`` cuts a text as the tokenizer does."""
        return self.by_words and bool(LATIN.fullmatch(text)) and not any(token in text for token in self.added)

    def learn_words(self, words: list[str]) -> None:
        """Encode many words as one text; each word's last token is one that ends words."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, self.kind)
        borders = (np.flatnonzero(self.ends_word[ids]) + 1) * self.kind.itemsize
        encoded, start = ids.tobytes(), 0
        for word, end in zip(words, borders.tolist(), strict=True):
            self.known[word] = encoded[start:end]
            start = end

    def learn_stretches(self, stretches: list[str]) -> None:
        for stretch, encoding in zip(stretches, self.tokenizer.encode_batch(stretches, add_special_tokens=False)):
            self.known[stretch] = np.array(encoding.ids, self.kind).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_STRETCHES:
            self.known.clear()
        in_words = [self.in_words(text) for text in texts]
        found = [LATIN_WORDS.findall(text.lower()) if latin else STRETCHES.findall(text) for latin, text in zip(in_words, texts)]
        for latin, learn in ((True, self.learn_words), (False, self.learn_stretches)):
            new = list({s for i, pieces in zip(in_words, found) if i == latin for s in pieces if s not in self.known})
            for start in range(0, len(new), 10_000):
                learn(new[start:start + 10_000])
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in found]


_encoders: dict[int, StretchEncoder] = {}


def encoder(definition: str, kind: np.dtype) -> StretchEncoder:
    """One encoder per worker and tokenizer, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = StretchEncoder(definition, kind)
    return _encoders[key]


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``text`` of ``docs``, add ``end_id`` to each document and store all ids in ``folder``.

    Returns the stored table of parts.  A task writes under a name of its own and renames at the
    end, so a repeated task leaves the same files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = id_type(definition)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition, kind).encode
        end = np.array([end_id], kind).tobytes()
        store, root = storage(folder)
        store.create_dir(root)
        task = TaskContext.get()
        name = posixpath.join(root, f"part-{task.partitionId():06d}")
        own = f"{name}.{task.taskAttemptId()}"
        lengths, ids = [np.zeros(1, "<i8")], []
        with store.open_output_stream(f"{own}.ids") as file:
            for batch in batches:
                for texts in portions(batch["text"]):
                    encoded = [e + end for e in encode(texts)]
                    file.write(b"".join(encoded))
                    lengths.append(np.fromiter(map(len, encoded), "<i8", len(encoded)) // kind.itemsize)
                ids.append(batch["doc_id"].to_numpy("<i8"))
        offsets = np.cumsum(np.concatenate(lengths), dtype="<i8")
        for ending, values in (("offsets", offsets), ("docs", np.concatenate(ids or [offsets[:0]]))):
            with store.open_output_stream(f"{own}.{ending}") as file:
                file.write(values.tobytes())
        for ending in ("ids", "offsets", "docs"):
            store.move(f"{own}.{ending}", f"{name}.{ending}")
        yield pd.DataFrame({"part": [task.partitionId()], "n_docs": [len(offsets) - 1], "n_ids": [offsets[-1]]})

    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(NO_ID))).alias("doc_id"),
                    F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    parts = ordered.mapInPandas(write, "part int, n_docs long, n_ids long")
    parts.write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/written").where("n_docs > 0")
     .withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .withColumn("bits", F.lit(8 * kind.itemsize)).write.parquet(f"{folder}/parts"))
    return spark.read.parquet(f"{folder}/parts")


def mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped on a local or mounted disk, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` in the whole stream, and its ``ids`` as binary
    (little-endian unsigned 32-bit integers)."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            name = posixpath.join(root, f"part-{part['part']:06d}")
            ids = mapped(store, f"{name}.ids", f"<u{part['bits'] // 8}")
            offsets, docs = mapped(store, f"{name}.offsets", "<i8"), mapped(store, f"{name}.docs", "<i8")
            for first in range(0, len(docs), 1000):
                some, border = docs[first:first + 1000], offsets[first:first + 1001]
                yield pa.RecordBatch.from_arrays([
                    pa.array(some, mask=some == NO_ID), pa.array(border[:-1] + part["base"]),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(border, border[1:])], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    parts = spark.read.parquet(f"{folder}/parts")
    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of every document with the lower-case word vocabulary, and read them back.

    Returns per document its place in the stream of ids, its number of ids with the end id, and
    the checksum of those ids.
    """
    target = work_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2, target)
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
