import math

from vetrina.functions.single_text import query_vector
from vetrina.operators.analysis import term_vectors
from vetrina.plans.common import stop_words
from vetrina.plans.sql import sql_term_cosine, sql_term_vector
from vetrina.plans.text import term_vectors as product_term_vectors
from vetrina.sources.tables import read_table


def test_sql_term_vector_equals_corpus_analysis(spark, small):
    stops = stop_words(spark, small)
    lines = read_table(spark, small, "catalog_lines")
    want = term_vectors(lines, ["line_id"], "description", stops).select("line_id", "terms")
    got = sql_term_vector(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sql_term_cosine_scores_every_product_numerically(spark, small):
    stops = stop_words(spark, small)
    qvec, qn = query_vector("pc portatile con custodia", stops)
    q = dict(qvec)
    vectors = {r["id"]: {e["term"]: e["tf"] for e in r["terms"]} for r in product_term_vectors(spark, small).collect()}
    got = {r["id"]: r["cos_sim"] for r in sql_term_cosine(spark, small).collect()}
    assert set(got) == set(vectors)
    for i, d in vectors.items():
        dot = sum(tf * d.get(t, 0) for t, tf in q.items())
        norm = math.sqrt(qn) * math.sqrt(sum(v * v for v in d.values()))
        assert abs(got[i] - (dot / norm if norm else 0.0)) < 1e-12
    assert dict(sql_term_cosine(spark, small).dtypes)["cos_sim"] == "double"
    assert spark.sql("SELECT term_cosine(CAST(array() AS array<struct<term:string,tf:bigint>>), "
                     "array(named_struct('term', 'x', 'tf', CAST(1 AS BIGINT))))").first()[0] == 0.0
