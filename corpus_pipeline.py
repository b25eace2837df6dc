"""From raw documents to token ids: a training corpus in five stages.

Toxic documents go, one document of each group of similar ones stays, documents that hold
benchmark passages go, personal data is masked, and the rest is encoded.  Each stage is a
function of (session, documents, folder of tables), and ``run`` stores what each one returns
before the next one reads it.

Null texts count as empty and stay, unless another empty text is there already.  Repeated rows are
copies, of which one stays.  Further columns of the documents come through all filters unchanged,
whatever their names.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.llm import bpe_trie, decontamination, personal_data, similar_texts, toxicity
from vetrina.llm.tables import with_names_apart
from vetrina.session import materialise
from vetrina.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return with_names_apart(docs, ["text"], lambda own: toxicity.score_documents(own, model).where(F.col("score") < 0.5))


def remove_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return similar_texts.one_of_each_class(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each text, and a digest of the text that they decode to."""
    encoded = bpe_trie.encode_documents(docs, bpe_trie.tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", remove_toxic),
    ("similar texts", remove_similar),
    ("benchmark passages", remove_benchmark),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the table ``documents`` in ``folder`` to token ids."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
