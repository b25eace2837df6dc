"""The scraper's catalogue files: columns by name, lines in order, text unchanged."""

import random

import pytest

from vetrina.plans import search
from vetrina.plans.common import stop_words
from vetrina.plans.crawl import pages_to_catalog
from vetrina.sources.catalog_tsv import read_catalog_tsv

# Made-up texts that test quoting: tabs, line breaks, quotes, blanks and signs.
TEXTS = ["plain", " blanks ", "tab\there", "line\nbreak", 'say "x"', '"', "\\", "a\\", 'back\\"slash', "# no comment", "é ² ™", "x\r\ny", "'", ","]


def test_plain_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "old.tsv").write_text("description\tprice\nlampada\t12,50\n\"a\tb\"\tNull\n")
    (tmp_path / "older.tsv").write_text("﻿extra\t\"stars\"\tprice\tdescription\r\nx\t4,5\t\t\r\ny\tNull\t3\tsedia\r\n")
    (tmp_path / "empty.tsv").write_text("description\tprice\n")
    got = {(r["description"], r["price"], r["prime"], r["stars"]) for r in read_catalog_tsv(spark, str(tmp_path)).collect()}
    assert got == {("lampada", "12,50", None, None), ("a\tb", None, None, None), (None, None, None, "4,5"), ("sedia", "3", None, None)}


def test_search_in_the_scraped_file_follows_page_order(spark, small):
    got = search.search_scraped_catalog(spark, small, "CUSTODIA portatile").collect()
    rows = sorted(pages_to_catalog(spark, small).collect(), key=lambda r: (r["page_id"], r["item_pos"]))
    assert got and [r["rank"] for r in sorted(got, key=lambda r: (-round(r["cos_sim"], 6), r["id"]))] == list(range(1, len(got) + 1))
    assert all((rows[r["id"]]["description"], rows[r["id"]]["link"]) == (r["description"], r["link"]) for r in got)
    hit = {r["id"] for r in got}
    terms = {t for t, _ in search.query_vector("custodia portatile", stop_words(spark, small))[0]}
    assert all(terms & {t["term"] for t in r["terms"]} for r in got)
    # Only descriptions short enough to keep all their terms are sure to be found.
    assert all(i in hit for i, r in enumerate(rows) if len(r["description"]) < 150 and " custodia " in f" {r['description'].lower()} ")
    assert [r["cos_sim"] for r in got] == pytest.approx([min(r["cos_sim"], 1) for r in got])
