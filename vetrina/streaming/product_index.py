"""A searchable index of crawled products, kept current from the stream of fetched pages.

A product is an item's link without its query string.  Its entry comes from the latest fetch that
showed it, so a page that is stored late never replaces a newer one, and products that later pages
no longer show stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vetrina.functions.numbers import parse_price, parse_stars
from vetrina.functions.single_text import query_vector
from vetrina.operators import extraction as ex
from vetrina.operators.index_upkeep import update_index
from vetrina.operators.ordering import top_rows
from vetrina.operators.search import score_order, score_single_query
from vetrina.session import materialise, ship_package, shuffle_partitions
from vetrina.sources.versioned import VersionedTables
from vetrina.streaming.jobs import start

PRODUCT_COLUMNS = ["product", "page_id", "item_pos", "fetched_at", "link", "description", "price", "prime", "stars", "terms"]

SCHEMAS = {
    "documents": "product string, page_id bigint, item_pos int, fetched_at timestamp, link string, description string, "
                 "price decimal(12,2), prime boolean, stars decimal(2,1), terms array<struct<term:string,tf:bigint>>",
    "postings": "term string, product string, tf bigint, norm_sq bigint",
}

#: The item of the latest fetch wins, then that of the page stored last, then the last one on the page.
LATEST = ["fetched_at", "page_id", "item_pos"]


def crawled_products(pages: DataFrame) -> DataFrame:
    """Every good item of ``pages`` as a typed offer of its product, with the time of its fetch."""
    items = materialise(ex.listing_items(pages, shuffle_partitions(pages.sparkSession)), "crawled_items")
    rows = ex.catalog_rows(items, pages).join(pages.select("page_id", "fetched_at"), "page_id")
    return rows.select(F.substring_index("link", "?", 1).alias("product"), "page_id", "item_pos", "fetched_at", "link", "description",
                       parse_price("price_text").alias("price"), "prime", parse_stars("stars_text").alias("stars"))


def product_tables(spark: SparkSession, folder: str) -> VersionedTables:
    return VersionedTables(spark, f"{folder}/index", SCHEMAS)


def product_index_stream(pages: DataFrame, stop_words: list[str], folder: str, **kw) -> StreamingQuery:
    """Merge arriving pages into the index under ``folder``; each batch of pages is one version of it."""
    ship_package(pages.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = product_tables(batch.sparkSession, folder)
        if tables.version() <= batch_id:  # else the batch was stored just before a crash
            update_index(tables, batch_id + 1, crawled_products(batch), "product", LATEST, stop_words)

    return start(pages, handle, folder, **kw)


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """The entry of every product in the index."""
    return product_tables(spark, folder).read("documents").select(*PRODUCT_COLUMNS)


def search_products(spark: SparkSession, folder: str, q: str | None, stop_words: list[str], k: int = 20) -> DataFrame:
    """The ``k`` products of the index that match ``q`` best, as ``rank``, ``cos_sim`` and the product's columns."""
    tables = product_tables(spark, folder)
    terms, norm_sq = query_vector(q, stop_words)
    scored = score_single_query(tables.read("postings"), terms, norm_sq, "product") if terms else \
        tables.read("postings", []).select("product", F.lit(0.0).alias("cos_sim"))
    best = top_rows(scored, score_order("cos_sim", "product"), k, "rank").select("rank", "cos_sim", "product")
    return F.broadcast(best).join(current_products(spark, folder), "product").select("rank", "cos_sim", *PRODUCT_COLUMNS)
