"""Byte-pair encoding of whole texts by a depth-first walk over a trie of distinct words.

For every prefix of a word, the encoding of that prefix ends in exactly one token, and the rest
of it is the encoding of a shorter prefix.  So one token per trie node describes the encodings of
all words: a node's token is found from the tokens of its ancestors, once for all the words that
share the prefix, and a word's ids are read by following the tokens back to the root.

Null texts have no encoding steps of their own: they are encoded as the empty text.  Repeated
texts are encoded alike, other columns are passed on, and an empty table gives an empty table.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.session import ship_package
from vetrina.sources.tables import read_table

#: How byte-level BPE vocabularies with 50,000 merges cut a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Longer stretches, from one blank before a letter or sign to the next.  Words never cross their
#: borders, and they are found much faster.
STRETCHES = re.compile(r"(?s).[^ ]*(?: (?!\S)[^ ]*)*")

#: Distinct words and stretches remembered by one Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 500_000

#: Characters whose new words enter the trie together.
PORTION = 500_000

NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for single bytes in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes and decodes with the vocabulary, merges and added tokens of a tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        symbols = byte_symbols()
        vocabulary = parsed["model"]["vocab"]
        spelled = {name: bytes(symbols[c] for c in name) for name in vocabulary}
        self.ids = {spelled[name]: i for name, i in vocabulary.items()}
        self.spelling = {i: spelled[name] for name, i in vocabulary.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for order, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = order
            self.parts.setdefault(vocabulary[left + right], (*pair, order))
        self.reach: dict[bytes, int] = {}
        for name in self.ids:
            self.reach[name[-3:]] = max(len(name), self.reach.get(name[-3:], 3))
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.spelling |= {i: text.encode() for text, i in self.added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}
        self.side_by_side: dict[int, bool] = {}
        self.ends: dict[int, list[tuple[int, int]]] = {}
        self.starts: dict[int, list[tuple[int, int]]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that touch one side of a token while it is put together, largest first.

        Each comes with the rank of the merge that uses it up.
        """
        pieces, used = [], NEVER
        while True:
            pieces.append((token, used))
            if token not in self.parts:
                return pieces
            *halves, used = self.parts[token]
            token = halves[side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens survive: no merge across their border comes first."""
        if left not in self.ends:
            self.ends[left] = self.edge(left, 1)
        if right not in self.starts:
            self.starts[right] = self.edge(right, 0)
        rank = self.rank
        for a, used in self.ends[left]:
            for b, used_right in self.starts[right]:
                order = rank.get((a, b), NEVER)
                if order < used and order <= used_right and order != NEVER:
                    return False
        return True

    def learn(self, words: set[str]) -> None:
        """Encode new words.  In sorted order they are the leaves of their trie from left to
        right, so the list of states along the current path is all of the trie that is needed.

        A state is the last token of the encoding of the path so far, and where it starts: a
        token of the vocabulary that stays apart from the last token before it.  The path's last
        three bytes tell how long a token that ends in them can be.
        """
        ids, apart, reach = self.ids, self.side_by_side, self.reach
        path, last, starts = b"", [-1], [0]
        for spelled, word in sorted((w.encode(), w) for w in words):
            shared = len(os.path.commonprefix((path, spelled)))
            del last[shared + 1:], starts[shared + 1:]
            path = spelled
            for end in range(shared + 1, len(path) + 1):
                longest = reach.get(path[end - 3 if end > 3 else 0:end], 3)
                for start in range(end - longest if end > longest else 0, end):
                    token = ids.get(path[start:end])
                    if token is None:
                        continue
                    if not start:
                        break
                    pair = last[start] << 32 | token
                    stays = apart.get(pair)
                    if stays is None:
                        stays = apart[pair] = self.stay_apart(last[start], token)
                    if stays:
                        break
                else:
                    raise ValueError(f"the vocabulary has no token for the byte {path[end - 1]}")
                last.append(token)
                starts.append(start)
            encoded, end = b"", len(path)
            while end:
                encoded = last[end].to_bytes(4, "little") + encoded
                end = starts[end]
            self.words[word] = encoded

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of texts as little-endian unsigned 32-bit integers."""
        if len(self.words) + len(self.stretches) > REMEMBERED_WORDS:
            self.words.clear()
            self.stretches.clear()
        if len(self.side_by_side) > REMEMBERED_WORDS:
            self.side_by_side.clear()
        pieces = [self.cut.split(text) if self.cut else [text] for text in texts]
        cut = [[STRETCHES.findall(p) for p in text[::2]] for text in pieces]
        new = {s: WORDS.findall(s) for text in cut for found in text for s in found if s not in self.stretches}
        self.learn({w for words in new.values() for w in words if w not in self.words})
        self.stretches |= {s: b"".join(map(self.words.__getitem__, words)) for s, words in new.items()}
        encoded = []
        for text, found in zip(pieces, cut):
            parts = [b"".join(map(self.stretches.__getitem__, f)) for f in found]
            for i, special in enumerate(text[1::2]):
                parts[i] += struct.pack("<I", self.added[special])
            encoded.append(b"".join(parts))
        return encoded

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.spelling.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def portions(texts: Iterable[str], size: int = PORTION) -> Iterator[list[str]]:
    """Neighbouring texts together, up to about ``size`` characters; a longer text comes alone."""
    some, held = [], 0
    for text in texts:
        if some and held + len(text) > size:
            yield some
            some, held = [], 0
        some.append(text)
        held += len(text)
    if some:
        yield some


_encoders: dict[int, TrieEncoder] = {}


def encoder(definition: str) -> TrieEncoder:
    """One encoder per worker and tokenizer, kept between batches and tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = TrieEncoder(definition)
    return _encoders[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Per ``doc_id``: the ``ids`` of its text, how many they are, and the text ``decoded`` from them."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in batches:
            done = 0
            for texts in portions(text.as_py() for text in batch["text"]):
                ids = own.encode_all(texts)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][done:done + len(texts)], pa.array(ids, pa.binary()),
                    pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(own.decode, ids), pa.string()),
                ], names=["doc_id", "ids", "n_tokens", "decoded"])
                done += len(texts)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, f"doc_id {key}, ids binary, n_tokens long, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the whole text of every document with the byte-level vocabulary of 50,000 merges.

    Returns per document its number of tokens, and digests of its ids and of the decoded text.
    """
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
