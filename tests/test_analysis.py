from pyspark.sql import functions as F

from vetrina.operators.analysis import term_vectors, text_vector
from vetrina.operators.sql_functions import analyse_text
from vetrina.plans.common import stop_words
from vetrina.sources.tables import read_table

STOPS = ["con", "la", "da", "più", "di", "e"]


def vectors(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    rows = term_vectors(df, ["id"], "text", STOPS).orderBy("id").collect()
    return [[(e["term"], e["tf"]) for e in r["terms"]] for r in rows], [r["norm_sq"] for r in rows]


def test_worked_examples(spark):
    texts = ["portatile portatili", "gaming game", " ".join(f"w{i}" for i in range(1, 52)) + " w51",
             None, "", "più the", "512 16gb i7 1_000", "con la da", "PC Portatile con Custodia"]
    vecs, norms = vectors(spark, texts)
    assert vecs[0] == [("portatil", 2)]
    assert vecs[1] == [("game", 1), ("gam", 1)]
    assert vecs[2][0] == ("w51", 2) and [t for t, _ in vecs[2][1:]] == [f"w{i}" for i in range(1, 50)]
    assert norms[2] == 53
    assert vecs[3] == [] and vecs[4] == [] and norms[3] == 0
    assert vecs[5] == [("the", 1)]
    assert [t for t, _ in vecs[6]] == ["16gb", "i7", "1_000"]
    assert vecs[7] == []
    assert vecs[8] == [("pc", 1), ("portatil", 1), ("custod", 1)]


def test_distributed_analysis_equals_per_text_analysis(spark, small):
    """The corpus job (stem dictionary + aggregations) gives the same vectors as analysing
    each description on its own."""
    stops = stop_words(spark, small)
    lines = read_table(spark, small, "catalog_lines")
    got = {r["line_id"]: [(e["term"], e["tf"]) for e in r["terms"]]
           for r in term_vectors(lines, ["line_id"], "description", stops).collect()}
    cache = {}
    for r in lines.select("line_id", "description").collect():
        want = [(e["term"], e["tf"]) for e in analyse_text(r["description"], frozenset(stops), cache)]
        assert got[r["line_id"]] == want, r["description"]


def test_result_does_not_depend_on_partitioning(spark, small):
    stops = stop_words(spark, small)
    lines = read_table(spark, small, "catalog_lines")
    a = term_vectors(lines, ["line_id"], "description", stops)
    b = term_vectors(lines.repartition(7), ["line_id"], "description", stops)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_query_text_is_case_and_space_insensitive(spark):
    a = text_vector(spark, "PC   Portatile\tcon custodia", STOPS).select("terms").first()[0]
    b = text_vector(spark, "pc portatile con custodia", STOPS).select("terms").first()[0]
    assert a == b


def test_analysis_shuffles_nothing(spark):
    """A task's memory must not grow with the number of texts, so texts are analysed where they are read."""
    df = spark.createDataFrame([(1, "portatile gaming"), (1, "portatile"), (None, "mouse")], "id bigint, text string")
    analysed = term_vectors(df, ["id"], "text", STOPS)
    assert "Exchange" not in analysed._jdf.queryExecution().executedPlan().toString()
    assert sorted(len(r["terms"]) for r in analysed.collect()) == [1, 1, 2]
