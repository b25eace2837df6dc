"""Streaming jobs on small made-up inputs fed as files, with a stop and restart in between."""

import datetime as dt

from pyspark.sql import functions as F

from vetrina.sources.versioned import PARTS, part_of
from vetrina.streaming import jobs

UTC = dt.timezone.utc
PANEL_SCHEMA = ("Id bigint, County string, Province_State string, Country_Region string, Population bigint, "
                "Weight double, Date string, Target string, TargetValue double, Loaded_At timestamp")


def _feed(spark, schema, batches, drop, out, run):
    """Write each batch as a new file, running the stream after the first half and at the end."""
    half = len(batches) // 2
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(drop)
        if i == half - 1 or i == len(batches) - 1:
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(drop)
            run(stream, out)


def _t(day, hour=0):
    return dt.datetime(2020, 4, day, hour, tzinfo=UTC)


def test_panel_totals_accept_seven_days_and_latest_version(spark, tmp_path):
    def row(i, date, value, loaded):
        return (i, None, None, "A", 10, 1.0, date, "ConfirmedCases", value, loaded)

    batches = [
        [row(1, "2020-04-01", 5.0, _t(2)), row(2, "2020-04-01", None, _t(2)), row(3, "bad", 1.0, _t(2))],
        [row(1, "2020-04-01", 7.0, _t(5)), row(1, "2020-04-01", 7.0, _t(5))],   # a revision, sent twice
        [row(4, "2020-04-01", 100.0, _t(9)), row(5, "2020-04-03", 2.0, _t(9))],  # id 4 is too late
        [row(2, "2020-04-01", 3.0, _t(10)), row(6, "2020-04-03", -1.0, _t(10, 23))],
    ]
    out = str(tmp_path / "out")
    _feed(spark, PANEL_SCHEMA, batches, str(tmp_path / "in"), out, jobs.panel_daily_totals_stream)
    got = {(r["day"].isoformat(), r["total"], r["records"]) for r in jobs.daily_totals(spark, out).collect()}
    assert got == {("2020-04-01", 7.0, 2), ("2020-04-03", 1.0, 2)}


def test_revisions_keep_latest_and_count_versions(spark, tmp_path):
    def row(i, value, loaded):
        return (i, None, None, "A", 10, 1.0, "2020-04-01", "Fatalities", value, loaded)

    batches = [[row(1, 1.0, _t(2)), row(2, 2.0, _t(2))], [row(1, 5.0, _t(3)), row(1, 5.0, _t(3))],
               [row(2, 9.0, _t(4))], [row(3, None, _t(5))]]
    out = str(tmp_path / "out")
    _feed(spark, PANEL_SCHEMA, batches, str(tmp_path / "in"), out, jobs.panel_revisions_stream)
    got = {r["Id"]: (r["TargetValue"], r["versions"]) for r in jobs.current_panel(spark, out).collect()}
    assert got == {1: (5.0, 2), 2: (9.0, 2), 3: (None, 1)}


def test_hourly_volume_drops_rows_more_than_six_hours_late(spark, tmp_path):
    schema = "query_id bigint, query_text string, submitted_at timestamp"
    batches = [
        [(1, "PC  Portatile", _t(1, 10)), (2, "pc portatile", _t(1, 10))],
        [(3, None, _t(1, 12)), (4, "mouse", _t(1, 5))],   # 7 hours late: dropped
        [(5, "Mouse", _t(1, 7)), (6, "  ", _t(1, 11))],    # 5 hours late: kept
        [(7, "tastiera", _t(1, 12))],
    ]
    out = str(tmp_path / "out")
    _feed(spark, schema, batches, str(tmp_path / "in"), out, jobs.query_volume_hourly_stream)
    got = {(r["hour_start"].hour, r["queries"], r["distinct_texts"])
           for r in jobs.hourly_volume(spark, out).collect()}
    assert got == {(10, 2, 1), (12, 2, 1), (7, 1, 1), (11, 1, 0)}


def test_heavy_hitters_keep_frequent_texts(spark, tmp_path):
    schema = "query_id bigint, query_text string, submitted_at timestamp"
    texts = ["pc"] * 40 + ["Mouse "] * 25 + [f"rare {i}" for i in range(35)] + [None, ""]
    rows = [(i, t, _t(1)) for i, t in enumerate(texts)]
    batches = [rows[i:i + 26] for i in range(0, len(rows), 26)]
    out = str(tmp_path / "out")
    _feed(spark, schema, batches, str(tmp_path / "in"), out,
          lambda s, o: jobs.heavy_hitters_stream(s, o, counters=10))
    got = {r["norm_text"]: r["est_count"] for r in jobs.heavy_hitters(spark, out, share=0.2, error=0.0909).collect()}
    assert set(got) == {"pc", "mouse"}
    assert 40 - 100 / 11 <= got["pc"] <= 40 and 25 - 100 / 11 <= got["mouse"] <= 25


def test_answers_read_only_the_parts_of_their_terms(spark, tmp_path):
    index, out = tmp_path / "index", str(tmp_path / "out")
    posts = [("mou", 1, 1, 1), ("mou", 2, 1, 2), ("cav", 2, 1, 2), ("cav", 3, 2, 4)]
    jobs.write_answer_index(spark.createDataFrame(posts, "term string, id long, tf long, norm_sq long"), str(index))
    needed = {r["part"] for r in spark.createDataFrame([("mou",), ("cav",), ("tastier",)], "term string")
              .select(part_of("term").alias("part")).collect()}
    for part in set(range(PARTS)) - needed:
        (index / f"part={part}").mkdir(exist_ok=True)
        (index / f"part={part}" / "broken.parquet").write_text("made up for the test: any reader of this file fails")
    schema = "query_id bigint, query_text string, submitted_at timestamp"
    batches = [[(1, "mouse", _t(1)), (2, None, _t(1))], [(3, "Mouse", _t(1)), (4, "cavo mouse", _t(1)), (5, "tastiera", _t(1))], []]
    _feed(spark, schema, batches, str(tmp_path / "in"), out, lambda s, o: jobs.query_answers_stream(s, str(index), [], o))
    rows = spark.read.parquet(f"{out}/answers").orderBy("query_id", "rank").collect()
    mouse = [(1, 1, 1.0), (2, 2, 0.707107)]
    assert [(r["query_id"], r["rank"], r["id"], round(r["cos_sim"], 6)) for r in rows] == \
        [(q, *hit) for q in (1, 3) for hit in mouse] + [(4, 1, 2, 1.0), (4, 2, 1, 0.707107), (4, 3, 3, 0.707107)]


def test_arriving_pages_are_not_kept_in_memory(spark, tmp_path, monkeypatch):
    kept, schema = [], "page_id bigint, url string, status int, html string"
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self) or self)
    # Made-up pages without any item.
    batches = [[(i, f"https://shop.example/{i}", 200, "<html></html>")] for i in range(2)]
    _feed(spark, schema, batches, str(tmp_path / "in"), str(tmp_path / "out"), jobs.pages_to_catalog_stream)
    assert spark.read.parquet(str(tmp_path / "out/rows")).count() == 0
    assert not kept
