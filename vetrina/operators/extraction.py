"""Turning stored listing pages into catalogue rows, with quarantine and page health.

Pages are parsed once, per partition, by ``mapInPandas`` (Arrow batches in, item rows out);
everything after the parse (validation, links, counts, joins) is built-in Spark expressions.
Parsing costs far more than moving the pages, so jobs spread them evenly over a given number of
tasks first: neither one large file nor a few large pages then hold up the rest.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetrina.functions.html_items import LISTING_SPEC
from vetrina.session import ship_package

ITEM_SCHEMA = "page_id bigint, item_pos int, fields map<string,string>"
LISTING_COLUMNS = ["page_id", "item_pos", "description", "href", "prime", "stars_text", "price_text"]
STARS_SUFFIX = " su 5 stelle"


def successful(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def extract_with_spec(pages: DataFrame, spec: dict, partitions: int | None = None) -> DataFrame:
    """One row per item found in ``pages`` (page_id, html): its position and found fields.

    Pages are parsed where they are read, unless ``partitions`` asks for another spread.
    """
    ship_package(pages.sparkSession)
    spec_json = json.dumps(spec)

    def parse(batches):
        from vetrina.functions.html_items import extract_items

        selector = json.loads(spec_json)
        for batch in batches:
            out_ids, out_pos, out_fields = [], [], []
            for page_id, html in zip(batch["page_id"], batch["html"]):
                for pos, found in enumerate(extract_items(html, selector)):
                    out_ids.append(page_id)
                    out_pos.append(pos)
                    out_fields.append(found)
            if not out_ids:
                continue
            yield pd.DataFrame({"page_id": pd.Series(out_ids, dtype="int64"),
                                "item_pos": pd.Series(out_pos, dtype="int32"),
                                "fields": out_fields})

    spread = pages.select("page_id", "html")
    if partitions:
        spread = spread.repartition(partitions)
    return spread.mapInPandas(parse, ITEM_SCHEMA)


def listing_items(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Result items of successful listing pages with the raw first match of each field."""
    items = extract_with_spec(pages.where(successful(pages)), LISTING_SPEC, partitions)
    f = F.col("fields")
    return items.select(
        "page_id", "item_pos", f["description"].alias("description"), f["href"].alias("href"),
        f["prime"].isNotNull().alias("prime"),
        F.replace(f["stars_text"], F.lit(STARS_SUFFIX), F.lit("")).alias("stars_text"),
        f["price_text"].alias("price_text"),
    )


def reject_reason() -> Column:
    d, h = F.col("description").isNull(), F.col("href").isNull()
    return (F.when(d & h, "no_description_no_link").when(d, "no_description").when(h, "no_link"))


def rejects(items: DataFrame) -> DataFrame:
    """Items that cannot become catalogue rows, with the reason and their raw fields."""
    return items.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull()).select(
        "page_id", "item_pos", "reason", "description", "href", "price_text", "stars_text")


def page_origin(url: Column) -> Column:
    return F.concat(F.try_parse_url(url, F.lit("PROTOCOL")), F.lit("://"), F.try_parse_url(url, F.lit("HOST")))


def catalog_rows(items: DataFrame, pages: DataFrame) -> DataFrame:
    """Items with both a description and a link; relative links get the page's origin."""
    good = items.where(F.col("description").isNotNull() & F.col("href").isNotNull())
    with_url = good.join(pages.select("page_id", "url"), "page_id")
    link = F.when(F.col("href").startswith("/"), F.concat(page_origin(F.col("url")), F.col("href"))) \
        .otherwise(F.col("href"))
    return with_url.select("page_id", "item_pos", "description", "price_text", "prime", link.alias("link"),
                           "stars_text")


def catalog_text(rows: DataFrame) -> DataFrame:
    """Catalogue rows as the five scraped text fields (a missing price or rating stays null and
    is written as 'Null' by the TSV writer)."""
    return rows.select("description", F.col("price_text").alias("price"),
                       F.when(F.col("prime"), "True").otherwise("False").alias("prime"), "link",
                       F.col("stars_text").alias("stars"))


def page_health(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Per fetch: kind ('error', 'no_items', 'ok'), completeness and item counts."""
    counts = items.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.count_if(reject_reason().isNull()).cast("int").alias("kept"),
        F.count_if(reject_reason().isNotNull()).cast("int").alias("rejected"),
    )
    trimmed = F.expr("lower(trim(TRAILING ' \t\n\r\f' || char(11) FROM html))")
    flags = pages.select(
        "page_id", "status", ((F.col("status") == 200) & F.col("html").isNotNull()).alias("_ok"),
        F.coalesce(trimmed.endswith("</html>"), F.lit(False)).alias("complete"))
    joined = flags.join(counts, "page_id", "left")
    ok = F.col("_ok")
    kind = F.when(~ok, "error").when(F.coalesce(F.col("items"), F.lit(0)) == 0, "no_items").otherwise("ok")
    zero = F.lit(0)
    return joined.select(
        "page_id", "status", kind.alias("kind"), "complete",
        F.when(ok, F.coalesce("items", zero)).otherwise(zero).alias("items"),
        F.when(ok, F.coalesce("kept", zero)).otherwise(zero).alias("kept"),
        F.when(ok, F.coalesce("rejected", zero)).otherwise(zero).alias("rejected"),
    )


def expand_templates(templates: DataFrame) -> DataFrame:
    """One row per template and page number of its range (reversed ranges straightened)."""
    lo = F.least("first_page", "last_page")
    hi = F.greatest("first_page", "last_page")
    rows = templates.where(F.col("last_page").isNotNull()).select(
        "template_id", "url_template", F.explode(F.sequence(lo, hi)).alias("page"))
    return rows.select("template_id", F.col("page").cast("int").alias("page"),
                       F.replace("url_template", F.lit("{}"), F.col("page").cast("string")).alias("url"))


def crawl_coverage(templates: DataFrame, pages: DataFrame) -> DataFrame:
    """Per template: expected pages, those fetched successfully and the missing page numbers."""
    expected = expand_templates(templates)
    fetched_urls = pages.where(successful(pages)).select("url").distinct().withColumn("_fetched", F.lit(True))
    marked = expected.join(fetched_urls, "url", "left")
    per = marked.groupBy("template_id").agg(
        F.count(F.lit(1)).cast("int").alias("expected"),
        F.count_if(F.col("_fetched").isNotNull()).cast("int").alias("fetched"),
        F.sort_array(F.collect_list(F.when(F.col("_fetched").isNull(), F.col("page")))).alias("missing_pages"),
    )
    out = templates.select("template_id").join(per, "template_id", "left")
    return out.select(
        "template_id", F.coalesce("expected", F.lit(0)).alias("expected"),
        F.coalesce("fetched", F.lit(0)).alias("fetched"),
        (F.coalesce("expected", F.lit(0)) - F.coalesce("fetched", F.lit(0))).alias("missing"),
        F.coalesce("missing_pages", F.array().cast("array<int>")).alias("missing_pages"),
    )


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Per URL with a successful fetch: the latest one (ties to the larger page_id) and the
    number of fetches of that URL, in one aggregation."""
    best = F.max(F.when(successful(pages), F.struct("fetched_at", "page_id")))
    agg = pages.groupBy("url").agg(best.alias("_best"), F.count(F.lit(1)).alias("fetches"))
    return agg.where(F.col("_best").isNotNull()).select(
        "url", F.col("_best.page_id").alias("page_id"), F.col("_best.fetched_at").alias("fetched_at"), "fetches")
