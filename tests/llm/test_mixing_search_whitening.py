"""Source mixing, ranked search and whitening on small made-up rows, odd ones included, against direct computations."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vetrina.llm import ranked_search, running_totals, source_mixing, whitening

DOCUMENTS = "doc_id long, text string, source string, size string, slot string, place string, score string, rank string"


def documents(spark, rows):
    clashing = ["clashing"] * 5
    return spark.createDataFrame([(*row, *clashing) for row in rows], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: many of one source, a source with few words, nulls, repeats, no words, signs and a very long one.
    words = [f"w{i % 37}" for i in range(60_000)]
    rows = [(i, " ".join(words[i:i + 5 + i % 90]), "big") for i in range(300)]
    rows += [(1000 + i, " ".join(words[i * 3:i * 3 + 20]), "mid") for i in range(40)]
    rows += [(2000, "one", "tiny"), (2001, None, "tiny"), (2002, " \t\n", None), (2003, "É è à W1,w2;W3 ", None),
             (2004, " ".join(words), "long"), (None, "no id w1", "mid"), (None, None, "mid")]
    return [*rows, rows[3], rows[3]]


def test_running_totals_equal_sums_over_earlier_rows(spark):
    rows = [(i * 7919 % running_totals.PLACES, "a" if i % 4 else "b", i) for i in range(500)]
    table = spark.createDataFrame(rows, "place long, name string, value long")
    got = running_totals.running_totals(table, "name", running_totals.stretch(table["place"], 500), [table["place"]],
                                        {"before": table["value"]}).collect()
    assert len(got) == 500
    for row in got:
        assert row["before"] == sum(v for p, n, v in rows if n == row["name"] and p < row["place"])


def test_mix_reaches_targets_and_covers_every_word_in_turn(spark, texts):
    table = documents(spark, texts)
    docs, mix = source_mixing.mix_sources(table, [3.0, 1.0, 2.0])
    docs, mix = docs.collect(), mix.collect()
    words = re.compile(r"[^\x20\x09-\x0D]+")
    assert Counter((d["doc_id"], d["source"], d["size"]) for d in docs) == Counter(
        (i, s, len(words.findall(t or ""))) for i, t, s in texts)
    sizes, taken, targets = Counter(), Counter(), {}
    by_key = {d["document"]: d for d in docs}
    for d in docs:
        sizes[d["source"]] += d["size"]
        targets[d["source"]] = d["target"]
    # Worked out by hand from the weights big 3, long 1, mid 2, tiny 3, null 1: only "long" can take what the others can't.
    whole = 1.5 * sum(sizes.values())
    assert targets == pytest.approx({s: 2 * n for s, n in sizes.items() if s != "long"} | {
        "long": whole - 2 * sum(n for s, n in sizes.items() if s != "long")})
    covered = defaultdict(Counter)
    for piece in mix:
        taken[by_key[piece["document"]]["source"]] += piece["words"]
        covered[piece["document"]].update(range(piece["first_word"], piece["first_word"] + piece["words"]))
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert all(max(counts.values()) <= 2 and max(counts) < by_key[key]["size"] for key, counts in covered.items())
    again = source_mixing.mix_sources(table.repartition(5), [3.0, 1.0, 2.0])[1].select("slot", "first_word", "words").collect()
    assert Counter(map(tuple, again)) == Counter((p["slot"], p["first_word"], p["words"]) for p in mix)


def test_mix_keeps_every_stretch_near_the_shares(spark):
    sources = spark.createDataFrame([(0, 50.0), (1, 30.0), (2, 20.0), (3, 0.001), (4, 0.0)], "source_number long, target double")
    slots = source_mixing.scheduled_slots(sources, 1000).collect()
    order = [r["source_number"] for r in sorted(slots, key=lambda r: r["slot"])]
    assert Counter(order)[3] == 1 and 4 not in order
    for start in range(0, 900, 50):
        part = Counter(order[start:start + 100])
        assert abs(part[0] - 50) <= 3 and abs(part[1] - 30) <= 3 and abs(part[2] - 20) <= 3
    for number in range(3):
        turns = [r["turn"] for r in sorted(slots, key=lambda r: r["slot"]) if r["source_number"] == number]
        assert turns == list(range(len(turns)))


def test_mix_of_nothing(spark):
    for rows in ([], [(1, None, "a"), (2, " ", None)]):
        docs, mix = source_mixing.mix_sources(documents(spark, rows), [1.0])
        assert docs.count() == len(rows) and mix.count() == 0


def expected_ranks(texts, queries, k):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = re.compile(ranked_search.TERM)
    docs = [(i, Counter(terms.findall((t or "").translate(lower)))) for i, t, *_ in texts]
    number, length = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    frequency = Counter(term for _, c in docs for term in c)
    wanted = defaultdict(set)
    for item, text in queries:
        wanted[item].update(terms.findall((text or "").translate(lower)))
    rows = []
    for item, words in wanted.items():
        scores = [(-sum(math.floor(1000 * math.log((2 * number + 2) / (2 * frequency[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 20 * (50 + 50 * c.total() * number // length))) for w in words if w in c),
                   i is not None, i) for i, c in docs if c]
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return Counter(rows)


@pytest.mark.parametrize("block_terms", [200_000, 4])
def test_ranked_search_equals_scoring_every_pair(spark, texts, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "STEP_NUMBERS", 500)
    queries = [(1, "w1 W2 w3 w4"), (2, "w1 w2, w3 é"), (3, None), (4, "w5"), (4, "w36 w1"), (5, "unseen"), (None, "w1 w2 W3"), (6, "--")]
    table = spark.createDataFrame([(i, t, "clashing") for i, t in queries], "item_id long, text string, query string")
    texts = [row for row in texts if row[0] is not None or row[1] is None] + [(None, "w1 w9", "mid")]
    got = ranked_search.rank_documents(documents(spark, texts), table, k=7).collect()
    assert Counter(map(tuple, got)) == expected_ranks(texts, queries, 7)


def test_ranked_search_without_documents_or_queries(spark, texts):
    queries = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_search.rank_documents(documents(spark, []), queries).count() == 0
    assert ranked_search.rank_documents(documents(spark, texts), queries.limit(0)).count() == 0


def test_queries_share_branches():
    tree = ranked_search.share_terms({b"a": [1, 2, 3], b"b": [1, 2, 3], b"c": [1, 2], b"d": [3], b"e": [2]})
    assert len(tree.sets) == 4 and sum(len(before) for before, _ in tree.levels) == 4
    parts = np.array([[{b"a": 1, b"b": 10, b"c": 100, b"d": 1000, b"e": 10000}[t]] for t in tree.terms])
    assert dict(zip(tree.queries, ranked_search.query_scores(tree, parts)[:, 0].tolist())) == {1: 111, 2: 10111, 3: 1011}


def test_whitening_equals_a_direct_computation(spark):
    made = np.random.default_rng(3).standard_normal((80, 6)) * [4, 3, 3, 1, 0.5, 0.2]
    rows = [(i, v.tolist(), "clashing") for i, v in enumerate(made)]
    # Made-up faults: no vector, a null, infinite or huge entry, another length, none at all; and repeats.
    faults = [None, [1.0] * 5 + [None], [1.0] * 5 + [math.inf], [math.nan] * 6, [1e300] * 6, [1.0], []]
    rows += [(100 + i, v, "clashing") for i, v in enumerate(faults)] + [rows[0]] * 30 + [(None, rows[1][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(4)
    got = whitening.whiten(table, "vec_id", "embedding", 4).collect()
    grid = np.floor(made * 64).astype(int) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    scores = (grid - grid.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((80 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == (80 + 30 + 1) * 4
    signs = {}
    for r in got:
        row, k = r["vec_id"] if r["vec_id"] is not None else 1, r["component"] - 1
        sign = signs.setdefault(k, np.sign(r["whitened"] * scores[row, k]))
        assert r["n"] == 80 and r["deviation"] == deviation[row] and r["identity_error"] < 1e-9
        assert r["whitened"] == pytest.approx(sign * scores[row, k], abs=1e-9)
        assert r["explained"] == pytest.approx(values[::-1][k] / values.sum())


def test_whitening_with_little_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema), "vec_id", "embedding").count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), "vec_id", "embedding").count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], schema), "vec_id", "embedding").collect()
    assert [(r["component"], abs(r["whitened"])) for r in line] == [(1, pytest.approx(1)), (1, pytest.approx(1))]


def test_components_of_equal_eigenvalues_stay_at_right_angles():
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((30, 30)))[0]
    matrix = turn @ np.diag([9.0] * 4 + [5.0] * 10 + [1.0] * 16) @ turn.T
    values, vectors = whitening.components((matrix + matrix.T) / 2, 12)
    assert values == pytest.approx([9.0] * 4 + [5.0] * 8)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12) and np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
