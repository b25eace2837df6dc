import math
import random

from vetrina.operators import catalog as cat
from vetrina.operators.analysis import term_vectors


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unparseable_fields(spark):
    # Deliberately broken catalogue values, made up for this test.
    rows = [(1, None, "12,5", "True", "4,5"), (2, " \t", "12 €", "maybe", "4.5 out of 5 stars"),
            (3, "ok", "Null", "False", " Null "), (4, "ok", "1.299,00", None, "6,0")]
    lines = spark.createDataFrame(rows, "line_id bigint, description string, price string, prime string, stars string")
    got = {r["line_id"]: r["fields"] for r in cat.unparseable_values(lines).collect()}
    assert got == {1: ["description"], 2: ["description", "price", "stars", "prime"], 4: ["stars", "prime"]}
