"""Tables kept current by streams and appends: equal to a full computation, also after a crash."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vetrina.functions.dates import parse_ymd
from vetrina.operators.panel import apply_revisions
from vetrina.plans import crawl
from vetrina.plans.common import stop_words
from vetrina.sources.tables import read_table
from vetrina.sources.versioned import VersionedTables, part_of
from vetrina.streaming import jobs, product_index


def replay(spark, table, order, folder, run, monkeypatch=None, parts=4):
    """Run ``table`` through a stream in ``parts`` batches.  With ``monkeypatch`` the stream dies in the second
    batch, between writing the new files and switching to them, and is started again."""
    rows = table.withColumn("_order", order)
    edges = [None, *rows.approxQuantile("_order", [i / parts for i in range(1, parts)], 0.0), None]
    for low, high in zip(edges, edges[1:]):
        part = rows if low is None else rows.where(F.col("_order") > low)
        part = part if high is None else part.where(F.col("_order") <= high)
        part.drop("_order").coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    if monkeypatch:
        with monkeypatch.context() as patch:
            switch = VersionedTables._switch

            def dies(self, version, files):
                if version == 2:
                    raise RuntimeError("made-up crash")
                switch(self, version, files)

            patch.setattr(VersionedTables, "_switch", dies)
            with pytest.raises(Exception, match="made-up crash"):
                run(stream, f"{folder}/out")
    run(stream, f"{folder}/out")
    return f"{folder}/out"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changes_touch_only_their_parts(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path), {"t": "k bigint, v string", "log": "k bigint"})
    assert tables.version() == 0 and tables.read("t").count() == 0
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")).withColumn("part", part_of("k", 8))
    tables.change(1, {"t": (rows, None)})
    before = tables._files()
    part = rows.where("k = 5").first()["part"]
    tables.change(2, {"t": (rows.where(F.col("part") == part).withColumn("v", F.lit("new")), [part])})
    after = tables._files()
    assert len(before) == 8 and {key for key in before if before[key] != after[key]} == {("t", part)}
    assert {r["v"] for r in tables.read("t", [part]).collect()} == {"new"} and tables.read("t").count() == 100
    tables.change(3, {"t": (rows.limit(0), [part])}, {"log": rows.where("k = 5")})
    tables.change(4, {}, {"log": rows.where("k = 6")})
    assert tables.version() == 4 and tables.read("t").count() == 100 - rows.where(F.col("part") == part).count()
    assert sorted(r["k"] for r in tables.read("log").collect()) == [5, 6]


def test_product_index_follows_the_latest_fetch(spark, small, tmp_path, monkeypatch):
    pages = read_table(spark, small, "listing_pages")
    # Pages in an order that has nothing to do with their fetches, so that many come late.
    out = replay(spark, pages, F.pmod(F.xxhash64("page_id"), F.lit(1000)), str(tmp_path),
                 lambda s, o: product_index.product_index_stream(s, stop_words(spark, small), o), monkeypatch)
    fetched = {r["page_id"]: r["fetched_at"] for r in pages.collect()}
    latest = {}
    for r in crawl.pages_to_catalog(spark, small).collect():
        key = (fetched[r["page_id"]], r["page_id"], r["item_pos"])
        product = r["link"].split("?")[0]
        if product not in latest or key > latest[product][0]:
            latest[product] = (key, (r["link"], r["description"], r["prime"]))
    got = product_index.current_products(spark, out).collect()
    assert len(got) == len(latest) > 10
    assert {r["product"]: ((r["fetched_at"], r["page_id"], r["item_pos"]), (r["link"], r["description"], r["prime"]))
            for r in got} == latest
    stored = defaultdict(dict)
    for r in product_index.product_tables(spark, out).read("postings").collect():
        assert r["term"] not in stored[r["product"]]
        stored[r["product"]][r["term"]] = r["tf"]
    assert stored == {r["product"]: {t["term"]: t["tf"] for t in r["terms"]} for r in got if r["terms"]}
    described = max((r for r in got if r["terms"]), key=lambda r: len(r["terms"]))
    hits = product_index.search_products(spark, out, described["description"], stop_words(spark, small), k=5).collect()
    assert described["terms"] in [r["terms"] for r in hits] and max(r["cos_sim"] for r in hits) == pytest.approx(1)
    assert product_index.search_products(spark, out, "", []).count() == 0


def full_totals(panel):
    """The latest accepted row of every record, added up."""
    bound = (F.unix_date("day").cast("long") + 8) * 86_400_000_000
    accepted = panel.withColumn("day", parse_ymd("Date")).where(F.col("day").isNotNull() & (F.unix_micros("Loaded_At") < bound))
    latest = accepted.groupBy("Id").agg(F.max_by(F.struct("Country_Region", "Target", "day", "TargetValue"), "Loaded_At").alias("r"))
    return latest.select("r.*").groupBy("Country_Region", "Target", "day").agg(
        F.round(F.coalesce(F.sum("TargetValue"), F.lit(0.0)), 6).alias("total"), F.count("*").alias("records"))


def test_totals_take_back_records_that_move_to_another_day(spark, small, tmp_path, monkeypatch):
    panel = read_table(spark, small, "panel_daily")
    both = panel.unionByName(read_table(spark, small, "panel_redated"))
    out = replay(spark, both, F.unix_micros("Loaded_At"), str(tmp_path), jobs.panel_daily_totals_stream, monkeypatch)
    got = jobs.daily_totals(spark, out)
    assert same(got.withColumn("total", F.round("total", 6)), full_totals(both))
    assert not same(full_totals(panel), full_totals(both))
    state = jobs.totals_tables(spark, out).read("open").agg(F.min("day").alias("day"), F.count("*").alias("n")).first()
    last = both.agg(F.max("Loaded_At")).first()[0].date()
    assert state["n"] < both.count() / 5 and (state["day"] is None or state["day"] + dt.timedelta(8) > last)


def test_current_records_survive_a_crash(spark, small, tmp_path, monkeypatch):
    panel = read_table(spark, small, "panel_daily").unionByName(read_table(spark, small, "panel_redated"))
    out = replay(spark, panel, F.unix_micros("Loaded_At"), str(tmp_path), jobs.panel_revisions_stream, monkeypatch)
    assert same(jobs.current_panel(spark, out), apply_revisions(panel))


def test_hourly_volume_keeps_texts_of_open_hours_only(spark, small, tmp_path, monkeypatch):
    searches = read_table(spark, small, "search_queries")
    out = replay(spark, searches, F.col("query_id"), str(tmp_path), jobs.query_volume_hourly_stream, monkeypatch)
    whole = replay(spark, searches, F.col("query_id"), f"{tmp_path}/whole", jobs.query_volume_hourly_stream, parts=2)
    assert same(jobs.hourly_volume(spark, out), jobs.hourly_volume(spark, whole))
    last = searches.agg(F.max("submitted_at")).first()[0]
    open_hours = [r["hour_start"] for r in jobs.volume_tables(spark, out).read("open").collect()]
    assert all(hour > last - dt.timedelta(hours=7) for hour in open_hours)


