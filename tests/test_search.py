import math
from collections import defaultdict

from pyspark.sql import functions as F

from vetrina.functions.vectors import cosine
from vetrina.operators.analysis import term_vectors, text_vector
from vetrina.operators.catalog import load_catalog
from vetrina.operators.index import postings
from vetrina.operators.search import collect_query_vector, rank_all, score_single_query
from vetrina.operators.sql_functions import analyse_text
from vetrina.plans.common import stop_words
from vetrina.plans.queries import batch_search, compare_search_versions
from vetrina.plans.search import search_catalog, search_catalog_ascii, search_catalog_top20
from vetrina.sources.tables import read_table

STOPS = ["con", "la", "da"]


def _search(spark, lines, q):
    products = load_catalog(lines)
    vectors = term_vectors(products, ["id"], "description", STOPS)
    qvec, qn = collect_query_vector(text_vector(spark, q, STOPS))
    if not qvec:
        return []
    ranked = rank_all(score_single_query(postings(vectors), qvec, qn))
    return [(r["rank"], r["id"], round(r["cos_sim"], 6)) for r in ranked.orderBy("rank").collect()]


def test_scores_of_small_catalogue(spark):
    # Made-up products; the last one repeats a word.
    names = ["lampada rossa", "lampada", "sedia verde", "sedia sedia"]
    lines = spark.createDataFrame([(i, n, "12,50", "True", "https://negozio.example/x", "3,9") for i, n in enumerate(names)],
                                  "line_id bigint, description string, price string, prime string, link string, stars string")
    assert _search(spark, lines, "LAMPADA") == [(1, 1, 1.0), (2, 0, 0.707107)]
    assert _search(spark, lines, "sedia verde") == [(1, 2, 1.0), (2, 3, 0.707107)]
    assert _search(spark, lines, "con 512") == []


def test_equal_vectors_score_at_most_one(spark):
    vectors = spark.range(1, 51).selectExpr("transform(sequence(1, id), x -> struct(cast(x as string) as term, 1L as tf)) as v")
    assert vectors.select(cosine("v", "v").alias("c")).where("c > 1 or c < 0.999").count() == 0


def _brute_force(spark, folder, q):
    stops = frozenset(stop_words(spark, folder))
    lines = read_table(spark, folder, "catalog_lines").select("line_id", "description").orderBy("line_id").collect()
    cache = {}
    qv = {e["term"]: e["tf"] for e in analyse_text(q, stops, cache)}
    qn = math.sqrt(sum(v * v for v in qv.values()))
    out = []
    for doc_id, r in enumerate(lines):
        dv = {e["term"]: e["tf"] for e in analyse_text(r["description"], stops, cache)}
        dot = sum(qv[t] * dv[t] for t in qv if t in dv)
        if dot:
            out.append((doc_id, dot / (qn * math.sqrt(sum(v * v for v in dv.values())))))
    out.sort(key=lambda x: (-round(x[1], 6), x[0]))
    return [(rank, i, round(s, 9)) for rank, (i, s) in enumerate(out, 1)]


def test_search_equals_full_scan(spark, small):
    for q in ["pc portatile con custodia", "Mouse wireless RAM 16GB", "tastiera"]:
        got = [(r["rank"], r["id"], round(r["cos_sim"], 9))
               for r in search_catalog(spark, small, q).orderBy("rank").collect()]
        assert got == _brute_force(spark, small, q), q


def test_batch_search_equals_full_scan(spark, small):
    texts = {r["query_id"]: r["query_text"] for r in read_table(spark, small, "search_queries").orderBy("query_id").collect()}
    got = defaultdict(list)
    for r in batch_search(spark, small).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["id"], round(r["cos_sim"], 9)))
    for i in list(texts)[:8]:
        assert got[i] == _brute_force(spark, small, texts[i])[:20], texts[i]


def test_top20_is_prefix_of_full_ranking(spark, small):
    full = search_catalog(spark, small).where(F.col("rank") <= 20).orderBy("rank").collect()
    top = search_catalog_top20(spark, small).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full]


def test_empty_query_gives_no_rows(spark, small):
    assert search_catalog(spark, small, "con la 512").count() == 0
    assert search_catalog(spark, small, None).count() == 0


def test_stored_index_search_equals_table_search(spark, small, tmp_path):
    from vetrina.plans.index import store_search_index
    from vetrina.plans.search import search_index

    store_search_index(spark, small, str(tmp_path / "index"))
    stops = stop_words(spark, small)
    for q in ["pc portatile con custodia", "Mouse wireless RAM 16GB"]:
        a = [tuple(r) for r in search_index(spark, str(tmp_path / "index"), q, stops).orderBy("rank").collect()]
        b = [tuple(r) for r in search_catalog(spark, small, q).orderBy("rank").collect()]
        assert a == b
        top = [tuple(r) for r in search_index(spark, str(tmp_path / "index"), q, stops, k=20).orderBy("rank").collect()]
        assert top == b[:20]


def test_versions_compare_as_single_searches_do(spark, small):
    rows = compare_search_versions(spark, small).collect()
    logged = read_table(spark, small, "search_queries").select("query_text").collect()
    counts = defaultdict(int)
    for r in logged:
        counts[" ".join((r["query_text"] or "").lower().split())] += 1
    assert len({r["norm_text"] for r in rows}) == len(rows) > 5
    assert all(r["searches"] == counts[r["norm_text"]] for r in rows)
    differing = sorted((r for r in rows if not r["same_top20"]), key=lambda r: r["norm_text"])[:2]
    for row in [*differing, max(rows, key=lambda r: r["found"])]:
        both = [{r["rank"]: r["id"] for r in version(spark, small, row["norm_text"]).select("rank", "id").collect()}
                for version in (search_catalog, search_catalog_ascii)]
        best = [[ids[n] for n in sorted(ids)[:20]] for ids in both]
        assert (row["found"], row["found_ascii"]) == (len(both[0]), len(both[1]))
        assert row["shared_top20"] == len(set(best[0]) & set(best[1])) and row["same_top20"] == (best[0] == best[1])
