"""Crawl and extraction jobs over the stored listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.functions.html_items import LISTING_SPEC
from vetrina.operators import extraction as ex
from vetrina.session import shuffle_partitions, work_dir
from vetrina.sources.catalog_tsv import append_catalog_tsv
from vetrina.sources.tables import read_table

EXPAND_PAGE_URLS_SQL = """
SELECT template_id, CAST(g.page AS INT) AS page, replace(url_template, '{}', CAST(g.page AS VARCHAR)) AS url
FROM crawl_templates,
     LATERAL (SELECT unnest(range(least(first_page, last_page), greatest(first_page, last_page) + 1)) AS page) g
WHERE last_page IS NOT NULL
"""

LATEST_PAGE_PER_URL_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE status = 200 AND html IS NOT NULL) AS page_id,
       max(fetched_at) FILTER (WHERE status = 200 AND html IS NOT NULL) AS fetched_at, count(*) AS fetches
FROM listing_pages GROUP BY url
HAVING count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) > 0
"""

CRAWL_COVERAGE_SQL = """
WITH e AS (
  SELECT template_id, CAST(g.page AS INT) AS page, replace(url_template, '{}', CAST(g.page AS VARCHAR)) AS url
  FROM crawl_templates,
       LATERAL (SELECT unnest(range(least(first_page, last_page), greatest(first_page, last_page) + 1)) AS page) g
  WHERE last_page IS NOT NULL),
ok AS (SELECT DISTINCT url FROM listing_pages WHERE status = 200 AND html IS NOT NULL),
m AS (SELECT e.template_id, e.page, ok.url IS NOT NULL AS fetched FROM e LEFT JOIN ok ON e.url = ok.url),
per AS (SELECT template_id, CAST(count(*) AS INT) AS expected, CAST(count(*) FILTER (WHERE fetched) AS INT) AS fetched,
               list_sort(list(page) FILTER (WHERE NOT fetched)) AS missing_pages FROM m GROUP BY template_id)
SELECT t.template_id, coalesce(expected, 0) AS expected, coalesce(fetched, 0) AS fetched,
       coalesce(expected, 0) - coalesce(fetched, 0) AS missing,
       coalesce(missing_pages, CAST([] AS INT[])) AS missing_pages
FROM crawl_templates t LEFT JOIN per ON t.template_id = per.template_id
"""


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def expand_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawl template expanded into its result-page URLs."""
    return ex.expand_templates(read_table(spark, folder, "crawl_templates"))


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Expected, fetched and missing result pages per crawl template."""
    return ex.crawl_coverage(read_table(spark, folder, "crawl_templates"), _pages(spark, folder))


def latest_page_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """The latest successful fetch of every crawled URL and its number of fetches."""
    return ex.latest_page_per_url(_pages(spark, folder))


def stored_items(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Parse the pages once and keep the items in the shared folder for the later steps."""
    target = work_dir(spark, "listing_items")
    ex.listing_items(pages, shuffle_partitions(spark)).write.parquet(target)
    return spark.read.parquet(target)


def listing_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every result item of the successful pages with the raw first match of each field."""
    return ex.listing_items(_pages(spark, folder), shuffle_partitions(spark)).select(*ex.LISTING_COLUMNS)


def extraction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Items lacking a description or link, with the reason, written to a quarantine folder."""
    target = work_dir(spark, "quarantine")
    ex.rejects(ex.listing_items(_pages(spark, folder), shuffle_partitions(spark))).write.parquet(target)
    return spark.read.parquet(target)


def append_pages_to_catalog(spark: SparkSession, pages: DataFrame, catalog_folder: str,
                            quarantine_folder: str) -> DataFrame:
    """Extract the pages, append the good items to the TSV catalogue in page order and the rejects
    to the quarantine folder; returns the catalogue rows (with page_id and item_pos)."""
    items = stored_items(spark, pages)
    rows = ex.catalog_rows(items, pages)
    append_catalog_tsv(ex.catalog_text(rows.orderBy("page_id", "item_pos")), catalog_folder)
    ex.rejects(items).select("page_id", "item_pos", "reason").write.mode("append").parquet(quarantine_folder)
    return rows


def pages_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Stored listing pages turned into catalogue rows, appended to the catalogue folder."""
    target = work_dir(spark, "pages_to_catalog")
    return append_pages_to_catalog(spark, _pages(spark, folder), f"{target}/catalog", f"{target}/quarantine")


def page_health(spark: SparkSession, folder: str) -> DataFrame:
    """Usability, completeness and item counts of every stored fetch."""
    pages = _pages(spark, folder)
    return ex.page_health(pages, stored_items(spark, pages))


def extract_by_selectors(spark: SparkSession, folder: str, spec: dict | None = None) -> DataFrame:
    """Item fields of every successful page, for selectors supplied as data.

    Returns one row per item and found field (page_id, item_pos, field, value).
    """
    pages = _pages(spark, folder)
    items = ex.extract_with_spec(pages.where(ex.successful(pages)), spec or LISTING_SPEC, shuffle_partitions(spark))
    return items.select("page_id", "item_pos", F.explode("fields").alias("field", "value"))
