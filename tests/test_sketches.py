"""Approximate statistics stay within their stated error bounds."""

from pyspark.sql import functions as F

from vetrina.functions.numbers import parse_price
from vetrina.functions.text import word_tokens
from vetrina.operators.index import postings
from vetrina.plans import sketches
from vetrina.plans.common import catalog, product_vectors, stop_words
from vetrina.sources.tables import read_table


def test_vocabulary_size_within_two_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stops = stop_words(spark, folder)
    terms = postings(product_vectors(catalog(spark, folder), stops, materialise=False)).select("term").distinct().count()
    tokens = read_table(spark, folder, "catalog_lines").select(F.explode(word_tokens("description"))).distinct().count()
    got = sketches.approx_vocabulary_size(spark, folder).first()
    assert abs(got["distinct_terms"] - terms) <= 0.02 * terms
    assert abs(got["distinct_tokens"] - tokens) <= 0.02 * tokens


def test_top_terms_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stops = stop_words(spark, folder)
    products = catalog(spark, folder)
    n = products.count()
    df = {r["term"]: r["c"] for r in postings(product_vectors(products, stops, materialise=False))
          .groupBy("term").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["term"]: r["df_estimate"] for r in sketches.approx_top_terms(spark, folder).collect()}
    assert len(got) == min(100, len(df))
    for term, est in got.items():
        assert abs(est - df[term]) <= 0.001 * n
    hundredth = sorted(df.values(), reverse=True)[min(100, len(df)) - 1]
    for term, c in df.items():
        if c > hundredth + 0.002 * n:
            assert term in got


def test_price_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = read_table(spark, folder, "catalog_lines")
    prices = lines.select(F.lower(F.try_parse_url("link", F.lit("HOST"))).alias("host"),
                          parse_price("price").cast("double").alias("p")).where("p IS NOT NULL AND host IS NOT NULL")
    by_host = {}
    for r in prices.collect():
        by_host.setdefault(r["host"], []).append(r["p"])
    for r in sketches.approx_price_quantiles(spark, folder).collect():
        values = sorted(by_host[r["host"]])
        n = len(values)
        assert r["n"] == n
        for q, est in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"]), (0.95, r["q95"])):
            assert est in values
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
