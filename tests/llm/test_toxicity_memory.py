import tracemalloc
from array import array

import numpy as np

from vetrina.llm import toxicity


def test_remembered_words_are_bounded_within_a_batch(monkeypatch):
    monkeypatch.setattr(toxicity, "REMEMBERED_WORDS", 10)
    model, known = toxicity.Model(array("f", bytes(4 * toxicity.BUCKETS)), 0.0), {}
    for i in range(50):
        model.text(f"first{i} second{i}", known)
        assert len(known) <= 12


def test_training_leaves_texts_and_subwords_out_of_the_driver(spark):
    # Made-up words, all different, so that training has many subwords to hold.
    docs = spark.range(1, 121).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 1000), i -> substr(md5(concat(id, '-', i)), 1, 12))) AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic")
    tracemalloc.start()
    try:
        model = toxicity.fit(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.subword_logits) == toxicity.BUCKETS
    assert peak < 16 << 20


def test_training_holds_the_subwords_of_all_texts_once():
    # Made-up words, drawn so that most of their subwords are in many texts.
    random = np.random.default_rng(1)
    texts = [" ".join(map(str, random.integers(0, 20_000, 2000))) for _ in range(600)]
    tracemalloc.start()
    try:
        toxicity.train(texts, np.arange(600) % 2, np.ones(600))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 115_000_000
