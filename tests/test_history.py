"""The history of product offers against a plain computation, with pages that come late."""

from collections import defaultdict

from pyspark.sql import functions as F

from vetrina.plans import history
from vetrina.sources.tables import read_table


def expected(rows):
    by_product = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r["page_id"], r["item_pos"])):
        by_product[r["product"]][r["fetched_at"]] = tuple(r["offer"])
    periods = set()
    for product, seen in by_product.items():
        runs = []
        for time in sorted(seen):
            if runs and runs[-1][3] == seen[time]:
                runs[-1][1:3] = time, runs[-1][2] + 1
            else:
                runs.append([time, time, 1, seen[time]])
        ends = [run[0] for run in runs[1:]] + [None]
        periods |= {(product, first, end, last, count, *offer) for (first, last, count, offer), end in zip(runs, ends)}
    return periods


def test_late_pages_take_their_place_in_the_history(spark, small, tmp_path):
    pages = read_table(spark, small, "listing_pages")
    tables = history.history_tables(spark, str(tmp_path))
    turn = F.pmod(F.xxhash64("page_id"), F.lit(2))
    for number in range(2):
        history.append_to_history(tables, pages.where(turn == number))
    want = expected(history.sightings(pages).collect())
    got = tables.read("periods").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r["valid_to"] for r in got) and any(r["sightings"] > 1 for r in got)
