"""Incremental versions of the jobs, as Structured Streaming queries.

Every job takes a streaming DataFrame (a file stream of Parquet, or any other source) and a
folder on shared storage.  Stream progress lives in ``<folder>/_progress``; outputs are written
per micro-batch into a ``batch_id=<n>`` partition with overwrite, so a batch replayed after a
failure replaces its own earlier attempt: every input row contributes exactly once.  Tables that
are updated in place (current versions, totals) are versioned: each batch makes one version, and a
batch replayed after its version was stored is passed over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vetrina.functions.dates import parse_ymd
from vetrina.functions.text import normalise_query_text, utc_hour_start
from vetrina.functions.vectors import norm_sq
from vetrina.operators import extraction as ex
from vetrina.operators.analysis import term_vectors
from vetrina.operators.index import postings
from vetrina.operators.ordering import max_before
from vetrina.operators.panel import PANEL_COLUMNS
from vetrina.operators.search import best_products, distinct_vectors
from vetrina.session import materialise as store
from vetrina.session import ship_package, shuffle_partitions
from vetrina.sources.catalog_tsv import TSV_OPTIONS
from vetrina.sources.folders import names_in
from vetrina.sources.versioned import PARTS, VersionedTables, part_of, parts_in


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def _overwrite_tsv(df: DataFrame, target: str) -> None:
    """Write the batch's catalogue text as TSV with a header, replacing an earlier attempt."""
    df.write.mode("overwrite").options(**TSV_OPTIONS).csv(target)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], folder: str,
          available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Run ``handler`` on every micro-batch, saving progress under ``folder/_progress``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{folder}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------------------------------
# Listing pages -> catalogue
# --------------------------------------------------------------------------------------------

def pages_to_catalog_stream(pages: DataFrame, folder: str, **kw) -> StreamingQuery:
    """Extract arriving listing pages; append products to ``folder/catalog`` (TSV), the rows with
    their keys to ``folder/rows`` and the rejects to ``folder/quarantine``, once per page.

    Pages are read anew for their URLs, not kept: a task that reads many packed files would hold all their texts."""
    ship_package(pages.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        items_path = f"{folder}/items/batch_id={batch_id}"
        ex.listing_items(batch, shuffle_partitions(batch.sparkSession)).write.mode("overwrite").parquet(items_path)
        items = batch.sparkSession.read.parquet(items_path)
        rows = ex.catalog_rows(items, batch)
        write_batch(rows, f"{folder}/rows", batch_id)
        _overwrite_tsv(ex.catalog_text(rows), f"{folder}/catalog/batch_id={batch_id}")
        write_batch(ex.rejects(items), f"{folder}/quarantine", batch_id)

    return start(pages, handle, folder, **kw)


# --------------------------------------------------------------------------------------------
# Catalogue lines -> postings
# --------------------------------------------------------------------------------------------

def index_append_stream(lines: DataFrame, stop_words: list[str], folder: str, **kw) -> StreamingQuery:
    """Analyse arriving catalogue lines and append their postings (keyed by line_id) to
    ``folder/postings``; with no document-frequency weighting, earlier postings never change."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        vectors = term_vectors(batch.select("line_id", "description"), ["line_id"], "description", stop_words)
        write_batch(postings(vectors, "line_id"), f"{folder}/postings", batch_id)

    return start(lines, handle, folder, **kw)


# --------------------------------------------------------------------------------------------
# Queries -> answers
# --------------------------------------------------------------------------------------------

_ANSWER_INDEX = "term string, rep bigint, tf bigint, norm_sq bigint, part int"


def write_answer_index(posts: DataFrame, path: str, parts: int = PARTS) -> None:
    """Store the postings of the distinct product vectors in parts by term, so that a batch of queries
    reads only the parts of its terms, and beside them which products have each vector."""
    vectors = posts.groupBy("id", "norm_sq").agg(F.collect_list(F.struct("term", "tf")).alias("terms"))
    distinct, products = distinct_vectors(store(vectors, "indexed_vectors"))
    products.write.parquet(f"{path}-products")
    rows = distinct.select("rep", norm_sq("terms").alias("norm_sq"), F.inline("terms")).withColumn("part", part_of("term", parts))
    rows.repartitionByRange("part", "term", "rep").sortWithinPartitions("part", "term", "rep").write.partitionBy("part").parquet(path)


def query_answers_stream(queries: DataFrame, answer_index: str, stop_words: list[str], folder: str,
                         k: int = 20, parts: int = PARTS, **kw) -> StreamingQuery:
    """Answer arriving queries against the index that ``write_answer_index`` stored in as many
    ``parts``; each query's top ``k`` rows are written once to ``folder/answers``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        qv = term_vectors(batch.select("query_id", "query_text"), ["query_id"], "query_text", stop_words)
        keyed = store(qv.where(F.col("n_terms") > 0).select("query_id", F.array_sort("terms").alias("terms")), "arrived_queries")
        groups = keyed.groupBy("terms").agg(F.min("query_id").alias("gid"))
        members = keyed.join(groups, "terms").select("query_id", "gid")
        asked = keyed.select(F.inline("terms")).select("term").distinct()
        needed = parts_in(asked.select(part_of("term", parts).alias("part")))
        index = spark.read.schema(_ANSWER_INDEX).parquet(answer_index).where(F.col("part").isin(needed)).join(asked, "term", "left_semi")
        # A product's other terms count only in its norm.
        vectors = store(index.groupBy("rep", "norm_sq").agg(F.collect_list(F.struct("term", "tf")).alias("terms")), "asked_vectors")
        top = best_products(vectors, spark.read.parquet(f"{answer_index}-products"), groups, "gid", k).join(members, "gid")
        write_batch(top.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "cos_sim"),
                    f"{folder}/answers", batch_id)

    return start(queries, handle, folder, **kw)


# --------------------------------------------------------------------------------------------
# Panel -> current versions
# --------------------------------------------------------------------------------------------

RECORD_SCHEMA = ("Id bigint, County string, Province_State string, Country_Region string, Population bigint, Weight double, "
                 "Date string, Target string, TargetValue double, Loaded_At timestamp, loads array<timestamp>")


def panel_tables(spark: SparkSession, folder: str) -> VersionedTables:
    return VersionedTables(spark, f"{folder}/panel", {"current": RECORD_SCHEMA})


def panel_revisions_stream(panel: DataFrame, folder: str, parts: int = PARTS, **kw) -> StreamingQuery:
    """Merge arriving panel rows into a stored table: one row per Id, the latest load winning, with
    the set of load times seen.  Only the parts that a batch touches are written anew, and readers
    see the batch as a whole or not at all."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = panel_tables(batch.sparkSession, folder)
        if tables.version() > batch_id:
            return
        arrived = batch.withColumn("loads", F.array_compact(F.array("Loaded_At")))
        touched = parts_in(arrived.select(part_of("Id", parts).alias("part")))
        both = tables.read("current", touched).unionByName(arrived).withColumn("part", part_of("Id", parts))
        # The rows of a part are brought together once, for merging them and for writing them.
        last = F.max_by(F.struct(*[c for c in PANEL_COLUMNS if c != "Id"]), F.col("Loaded_At"))
        merged = both.repartition(2 * parts, "part").groupBy("part", "Id").agg(
            last.alias("_r"), F.array_distinct(F.flatten(F.collect_list("loads"))).alias("loads"))
        tables.change(batch_id + 1, {"current": (merged.select("part", "Id", "_r.*", "loads"), touched)}, together=True)

    return start(panel, handle, folder, **kw)


def current_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The merged current table, with ``versions`` = number of distinct load times."""
    return panel_tables(spark, folder).read("current").select(
        *PANEL_COLUMNS, F.size("loads").cast("bigint").alias("versions"))


# --------------------------------------------------------------------------------------------
# Panel -> daily totals with a seven-day acceptance bound
# --------------------------------------------------------------------------------------------

_TOTALS_KEY = ["Country_Region", "Target", "day"]
_COUNTED = "Id bigint, Country_Region string, Target string, day date, TargetValue double, Loaded_At timestamp"
_TOTALS_SCHEMAS = {"open": _COUNTED, "closed": _COUNTED, "clock": "Loaded_At timestamp",
                   "totals": "Country_Region string, Target string, day date, total double, records bigint"}


def totals_tables(spark: SparkSession, folder: str) -> VersionedTables:
    """``totals``, and the records counted in them: ``open`` holds those of days that still take
    new rows, ``closed`` those of earlier days, and ``clock`` the latest load time."""
    return VersionedTables(spark, f"{folder}/daily_totals", _TOTALS_SCHEMAS)


def _day_end(day: str) -> Column:
    """Microseconds of the midnight (UTC) from which rows of a day come too late."""
    return (F.unix_date(day).cast("long") + F.lit(8)) * F.lit(86_400_000_000)


def _latest_record(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct(*_TOTALS_KEY, "TargetValue", "Loaded_At"), F.col("Loaded_At"))
    return rows.groupBy("Id").agg(last.alias("_r")).select("Id", "_r.*")


def panel_daily_totals_stream(panel: DataFrame, folder: str, parts: int = PARTS, **kw) -> StreamingQuery:
    """Per-country daily totals from the panel stream, accepting rows loaded before midnight UTC of day + 8.

    Each Id counts once, with its latest accepted row: a revision takes back what the record added
    before, on whichever day that was.  A record leaves the state (``open``) once its day takes no
    more rows.  It goes to an archive that is never written anew, only looked up, because a later row
    may still move the record from there to an open day.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = totals_tables(batch.sparkSession, folder)
        if tables.version() > batch_id:
            return
        clock = store(tables.read("clock").unionByName(batch.select("Loaded_At")).agg(F.max("Loaded_At").alias("Loaded_At")), "clock")
        accepted = batch.withColumn("day", parse_ymd("Date")).where(
            F.col("day").isNotNull() & (F.unix_micros("Loaded_At") < _day_end("day")))
        fresh = store(_latest_record(accepted), "accepted_records")
        state = tables.read("open")
        known = _latest_record(state.unionByName(tables.read("closed")).join(fresh.select("Id"), "Id", "left_semi"))
        known = known.select("Id", F.struct(*known.columns).alias("_known"))
        newer = fresh.join(known, "Id", "left").where(
            F.col("_known").isNull() | (F.col("Loaded_At") > F.col("_known.Loaded_At")))
        newer = store(newer, "counted_records")

        def counted(rows: DataFrame, sign: int) -> DataFrame:
            return rows.select(*_TOTALS_KEY, (F.coalesce("TargetValue", F.lit(0.0)) * sign).alias("total"),
                               F.lit(sign).cast("bigint").alias("records"))

        taken_back = newer.where(F.col("_known").isNotNull()).select("_known.*")
        changes = store(counted(newer, 1).unionByName(counted(taken_back, -1)).groupBy(*_TOTALS_KEY).agg(
            F.sum("total").alias("total"), F.sum("records").alias("records")).withColumn("part", part_of("day", parts)), "changed_totals")
        touched = parts_in(changes)
        totals = tables.read("totals", touched).unionByName(changes.drop("part")).groupBy(*_TOTALS_KEY).agg(
            F.sum("total").alias("total"), F.sum("records").alias("records")).where(F.col("records") > 0)
        now = F.lit(clock.select(F.unix_micros("Loaded_At")).first()[0])
        records = state.join(newer.select("Id"), "Id", "left_anti").unionByName(newer.drop("_known"))
        is_open = _day_end("day") > now
        tables.change(batch_id + 1, {
            "totals": (totals.withColumn("part", part_of("day", parts)), touched),
            "open": (records.where(is_open).withColumn("part", part_of("Id", parts)), None),
            "clock": (clock.withColumn("part", F.lit(0)), None)}, {"closed": records.where(~is_open)})

    return start(panel, handle, folder, **kw)


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals so far: one row per country, measure and day with at least one record."""
    return totals_tables(spark, folder).read("totals")


# --------------------------------------------------------------------------------------------
# Query log -> hourly volume with a six-hour lateness bound
# --------------------------------------------------------------------------------------------

_VOLUME_SCHEMAS = {"open": "hour_start timestamp, norm_text string, queries bigint", "clock": "submitted_at timestamp",
                   "closed": "hour_start timestamp, queries bigint, distinct_texts bigint"}


def volume_tables(spark: SparkSession, folder: str) -> VersionedTables:
    """``open`` counts each text in the hours that still take searches, ``closed`` holds the final
    counts of earlier hours, and ``clock`` the latest search."""
    return VersionedTables(spark, f"{folder}/volume", _VOLUME_SCHEMAS)


def _per_hour(texts: DataFrame) -> DataFrame:
    return texts.groupBy("hour_start").agg(F.sum("queries").alias("queries"), F.count("norm_text").alias("distinct_texts"))


def query_volume_hourly_stream(queries: DataFrame, folder: str, lateness_hours: int = 6, **kw) -> StreamingQuery:
    """Hourly search counts and distinct normalised texts, accepting a row when it is at most
    ``lateness_hours`` older than the latest earlier row (in query_id order).  An hour that can no
    longer receive rows leaves only its final counts."""
    lateness = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = volume_tables(spark, folder)
        if tables.version() > batch_id:
            return
        earlier = F.lit(tables.read("clock").agg(F.max("submitted_at")).first()[0]).cast("timestamp")
        scanned = max_before(batch.select("query_id", "submitted_at", "query_text"), [F.col("query_id").asc()], "submitted_at", "_before")
        before = F.greatest("_before", earlier)
        accepted = scanned.where(before.isNull() | (F.col("submitted_at") >= before - lateness)).select(
            utc_hour_start("submitted_at").alias("hour_start"), normalise_query_text("query_text").alias("norm_text"),
            F.lit(1).cast("bigint").alias("queries"))
        counted = store(tables.read("open").unionByName(accepted).groupBy("hour_start", "norm_text").agg(
            F.sum("queries").alias("queries")), "open_hours")
        latest = scanned.agg(F.greatest(F.max("submitted_at"), earlier).alias("submitted_at"))
        clock = store(latest, "clock")
        is_open = F.col("hour_start") + F.expr("INTERVAL 1 HOUR") > F.lit(clock.first()[0]).cast("timestamp") - lateness
        tables.change(batch_id + 1, {"open": (counted.where(is_open).withColumn("part", F.lit(0)), None),
                                     "clock": (clock.withColumn("part", F.lit(0)), None)},
                      {"closed": _per_hour(counted.where(~is_open))})

    return start(queries, handle, folder, **kw)


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Searches and distinct texts of every hour so far."""
    tables = volume_tables(spark, folder)
    return tables.read("closed").unionByName(_per_hour(tables.read("open")))


# --------------------------------------------------------------------------------------------
# Query log -> heavy hitters (mergeable Misra-Gries summary)
# --------------------------------------------------------------------------------------------

def heavy_hitters_stream(queries: DataFrame, folder: str, counters: int = 1000, **kw) -> StreamingQuery:
    """Keep a Misra-Gries summary of normalised query texts with ``counters`` entries.

    Each batch is counted exactly in parallel, merged with the previous summary, and reduced
    back to ``counters`` entries by subtracting the next largest count; an estimate undercounts
    by at most N / (counters + 1).  Summaries are stored per batch, so a replay is idempotent.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        texts = batch.select(normalise_query_text("query_text").alias("norm_text")).where(F.col("norm_text").isNotNull())
        counts = texts.groupBy("norm_text").agg(F.count(F.lit(1)).alias("c"))
        n_batch = texts.count()
        summary_root, count_root = f"{folder}/summary", f"{folder}/counted"
        n_prev = 0
        combined = counts
        if names_in(spark, count_root):
            prior = spark.read.parquet(count_root).where(F.col("batch_id") < batch_id)
            last = prior.agg(F.max("batch_id")).first()[0]
            if last is not None:
                n_prev = prior.where(F.col("batch_id") == last).first()["n"]
                prev = spark.read.parquet(summary_root).where(F.col("batch_id") == last).select("norm_text", "c")
                combined = prev.unionByName(counts).groupBy("norm_text").agg(F.sum("c").alias("c"))
        cut = combined.select("c").orderBy(F.col("c").desc()).offset(counters).limit(1).first()
        cut_value = cut[0] if cut is not None else 0
        reduced = combined.select("norm_text", (F.col("c") - F.lit(cut_value)).alias("c")).where(F.col("c") > 0)
        reduced.write.mode("overwrite").parquet(f"{summary_root}/batch_id={batch_id}")
        spark.createDataFrame([(n_prev + n_batch,)], "n bigint").write.mode("overwrite") \
            .parquet(f"{count_root}/batch_id={batch_id}")

    return start(queries, handle, folder, **kw)


def heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Texts whose estimated count reaches ``share - error`` of all counted queries."""
    counted = spark.read.parquet(f"{folder}/counted")
    last = counted.agg(F.max("batch_id")).first()[0]
    n = counted.where(F.col("batch_id") == last).first()["n"]
    summary = spark.read.parquet(f"{folder}/summary").where(F.col("batch_id") == last)
    return summary.where(F.col("c") >= F.lit((share - error) * n)).select(
        "norm_text", F.col("c").cast("bigint").alias("est_count"))
