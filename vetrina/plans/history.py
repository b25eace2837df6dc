"""The history of every crawled product: one row per period in which its offer stayed the same.

The sightings of each product are stored beside its periods, because a page that is stored late may
fall inside a period and split it.  New pages rewrite only the parts that hold their products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.operators.index_upkeep import latest_documents
from vetrina.operators.ordering import max_before, previous_row
from vetrina.session import materialise, work_dir
from vetrina.sources.tables import read_table
from vetrina.sources.versioned import VersionedTables, part_of, parts_in
from vetrina.streaming.product_index import crawled_products

OFFER = "description string, price decimal(12,2), prime boolean, stars decimal(2,1)"
SCHEMAS = {
    "sightings": f"product string, fetched_at timestamp, page_id bigint, item_pos int, offer struct<{OFFER.replace(' ', ':').replace(',:', ',')}>",
    "periods": f"product string, valid_from timestamp, valid_to timestamp, last_seen timestamp, sightings bigint, {OFFER}",
}


def sightings(pages: DataFrame) -> DataFrame:
    """Every item of ``pages`` as a product's offer at the time of the fetch."""
    description = F.regexp_replace("description", r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("description")
    return crawled_products(pages).select(
        "product", "fetched_at", "page_id", "item_pos", F.struct(description, "price", "prime", "stars").alias("offer"))


def periods(seen: DataFrame) -> DataFrame:
    """Runs of equal offers in the order of the fetches.

    A popular product can be on a large share of all pages, so runs are found by distributed sorts, not
    by a window that holds all of a product's sightings.
    """
    order = [F.col("product"), F.col("fetched_at")]
    rows = previous_row(seen, ["product"], [F.col("fetched_at").asc()], {"fetched_at": "_before", "offer": "_offer"})
    begins = F.col("_before").isNull() | ~F.col("offer").eqNullSafe(F.col("_offer"))
    rows = max_before(rows.withColumn("_begin", F.when(begins, F.struct(*order))), order, "_begin", "_last")
    rows = rows.withColumn("valid_from", F.coalesce("_begin", "_last")["fetched_at"])
    runs = rows.groupBy("product", "valid_from").agg(
        F.max("fetched_at").alias("last_seen"), F.count("*").alias("sightings"), F.min_by("offer", "fetched_at").alias("offer"))
    runs = previous_row(runs, ["product"], [F.col("valid_from").desc()], {"valid_from": "valid_to"})
    return runs.select("product", "valid_from", "valid_to", "last_seen", "sightings", "offer.*")


def history_tables(spark: SparkSession, folder: str) -> VersionedTables:
    return VersionedTables(spark, folder, SCHEMAS)


def append_to_history(tables: VersionedTables, pages: DataFrame) -> None:
    """Merge ``pages`` into the stored history, whenever they were fetched.

    Of a product's items with the same time, only that of the page stored last counts.
    """
    arrived = materialise(sightings(pages).withColumn("part", part_of("product")), "arrived_sightings")
    parts, products = parts_in(arrived), arrived.select("product").distinct()
    stored = tables.read("sightings", parts)
    both = stored.unionByName(arrived.drop("part")).withColumn("key", F.struct("product", "fetched_at"))
    seen = latest_documents(both.drop("product", "fetched_at"), "key", ["page_id", "item_pos"]).select("key.*", "page_id", "item_pos", "offer")
    seen = materialise(seen, "sightings")
    kept = tables.read("periods", parts).join(products, "product", "left_anti")
    renewed = periods(seen.join(products, "product", "left_semi"))
    tables.change(tables.version() + 1, {
        "sightings": (seen.withColumn("part", part_of("product")), parts),
        "periods": (kept.unionByName(renewed).withColumn("part", part_of("product")), parts)})


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all products, built from the stored pages in two appends."""
    pages = read_table(spark, folder, "listing_pages")
    middle = pages.approxQuantile("page_id", [0.5], 0.01)[0]
    tables = history_tables(spark, work_dir(spark, "product_history"))
    for part in (pages.where(F.col("page_id") <= middle), pages.where(F.col("page_id") > middle)):
        append_to_history(tables, part)
    return tables.read("periods")
