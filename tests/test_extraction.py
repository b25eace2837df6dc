import re
from random import Random

from pyspark.sql import functions as F

from vetrina.functions import html_items
from vetrina.operators import extraction as ex
from vetrina.plans.crawl import crawl_coverage, listing_items, page_health, pages_to_catalog

# A made-up listing page shaped like the shop's result markup.
PAGE = """<div data-component-type="s-search-result">
  <h2><a href="/dp/1"><span>PC portatile 15,6&quot;</span></a></h2>
  <i class="a-icon a-icon-star-small"><span>4,5 su 5 stelle</span></i>
  <i class="a-icon a-icon-prime" aria-label="Prime"></i>
  <span class="a-price-whole">1.299,00</span>
</div>
<script>document.write('<div data-component-type="s-search-result"><h2><a href="/x"><span>fake</span>');</script>
<div data-component-type="s-search-result"><h2>No link</h2></div>
<div data-component-type="s-search-result">
  <h2><a href="https://other.example/dp/3"><span>Custodia</span></a></h2>
  <i class="a-icon-prime"></i>
  <span class="a-price-whole old">19,90</span>
</div>"""


def test_listing_page_fixture(spark):
    pages = spark.createDataFrame(
        [(1, "https://shop.example/s?k=pc&page=3", 200, PAGE), (2, "https://shop.example/s?page=4", 503, None)],
        "page_id bigint, url string, status int, html string")
    items = ex.listing_items(pages).orderBy("item_pos").collect()
    assert [(r["item_pos"], r["description"], r["href"], r["prime"], r["stars_text"], r["price_text"]) for r in items] == [
        (0, 'PC portatile 15,6"', "/dp/1", True, "4,5", "1.299,00"),
        (1, None, None, False, None, None),
        (2, "Custodia", "https://other.example/dp/3", False, None, None),
    ]
    items_df = ex.listing_items(pages)
    rows = ex.catalog_rows(items_df, pages).orderBy("item_pos").collect()
    assert [(r["item_pos"], r["link"]) for r in rows] == [(0, "https://shop.example/dp/1"), (2, "https://other.example/dp/3")]
    rej = ex.rejects(items_df).collect()
    assert [(r["item_pos"], r["reason"]) for r in rej] == [(1, "no_description_no_link")]
    health = {r["page_id"]: tuple(r)[2:] for r in ex.page_health(pages, items_df).collect()}
    assert health == {1: ("ok", False, 3, 2, 1), 2: ("error", False, 0, 0, 0)}


def test_every_item_is_kept_or_rejected(spark, small):
    items = listing_items(spark, small)
    kept = pages_to_catalog(spark, small).select("page_id", "item_pos")
    from vetrina.plans.crawl import extraction_rejects

    rejected = extraction_rejects(spark, small).select("page_id", "item_pos")
    assert kept.join(rejected, ["page_id", "item_pos"]).count() == 0
    assert kept.count() + rejected.count() == items.count()
    totals = page_health(spark, small).agg(F.sum("items"), F.sum("kept"), F.sum("rejected")).first()
    assert tuple(totals) == (items.count(), kept.count(), rejected.count())


def test_coverage_counts_add_up(spark, small):
    for r in crawl_coverage(spark, small).collect():
        assert r["expected"] - r["fetched"] == r["missing"] == len(r["missing_pages"])
        assert r["missing_pages"] == sorted(r["missing_pages"])


def test_templates_with_odd_ranges(spark):
    import datetime as dt

    added = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    templates = spark.createDataFrame(
        [(1, "s.example", "pc", "https://s.example/s?k=pc&page={}", 5, 3, added),
         (2, "s.example", "pc", "https://s.example/s?k=pc&page={}", 3, 5, added),   # the same template again
         (3, "s.example", "tv", "https://s.example/s?k=tv&page={}", 7, None, added),
         (4, "s.example", "hd", "https://s.example/s?k=hd&page={}", 9, 9, added)],
        "template_id bigint, shop string, keyword string, url_template string, first_page int, last_page int, "
        "added_at timestamp")
    pages = spark.createDataFrame(
        [(10, "https://s.example/s?k=pc&page=4", 200, "<html></html>"),
         (11, "https://s.example/s?k=pc&page=5", 503, None),
         (12, "https://s.example/s?k=hd&page=9", 200, "<html>")],
        "page_id bigint, url string, status int, html string")
    urls = {(r["template_id"], r["page"], r["url"]) for r in ex.expand_templates(templates).collect()}
    assert {(t, p) for t, p, _ in urls} == {(1, 3), (1, 4), (1, 5), (2, 3), (2, 4), (2, 5), (4, 9)}
    assert (4, 9, "https://s.example/s?k=hd&page=9") in urls
    cov = {r["template_id"]: tuple(r)[1:] for r in ex.crawl_coverage(templates, pages).collect()}
    assert cov == {1: (3, 1, 2, [3, 5]), 2: (3, 1, 2, [3, 5]), 3: (0, 0, 0, []), 4: (1, 1, 0, [])}


def test_page_completeness(spark):
    pages = spark.createDataFrame(
        [(1, "u1", 200, "<html><body></body></HTML>\n \t"), (2, "u2", 200, "<html><body><div>cut"),
         (3, "u3", 404, ""), (4, "u4", 503, None)],
        "page_id bigint, url string, status int, html string")
    health = {r["page_id"]: (r["kind"], r["complete"]) for r in ex.page_health(pages, ex.listing_items(pages)).collect()}
    assert health == {1: ("no_items", True), 2: ("no_items", False), 3: ("error", False), 4: ("error", False)}


def test_pages_whose_items_have_no_fields(spark):
    # A made-up page with two result items that carry none of the fields.
    html = '<div data-component-type="s-search-result"></div><div data-component-type="s-search-result"> </div>'
    pages = spark.createDataFrame([(1, "https://s.example/p", 200, html)],
                                  "page_id bigint, url string, status int, html string")
    items = ex.listing_items(pages).orderBy("item_pos").collect()
    assert [(r["item_pos"], r["description"], r["href"], r["prime"]) for r in items] == [(0, None, None, False),
                                                                                        (1, None, None, False)]
    assert [r["reason"] for r in ex.rejects(ex.listing_items(pages)).collect()] == ["no_description_no_link"] * 2


def _by_tokenizer(html):
    parser = html_items._ItemParser(html_items.LISTING_SPEC)
    parser.feed(html)
    parser.close()
    return parser.items


def test_odd_markup_gives_what_the_tokenizer_finds():
    # A made-up page, deliberately corrupted by dropping, doubling and inserting pieces of markup.
    item = ('<div class="x" data-component-type="s-search-result"><h2><a href="/p?a=1&amp;b=2"><span>A &lt; B &egrave;</span></a></h2>'
            '<i class="a-icon-star-small"><span>4,0 su 5 stelle</span></i><i class="a-icon-prime" aria-label></i><br>'
            '<span class="a-price-whole">12<span>,</span></span></div>')
    odd = ["<", ">", "</", "<!-- a > b -->", "<!--", "-->", "<script>'</div><p>'</script>", "<script>", "</SCRIPT >", "<!DOCTYPE html>", "&amp", "&", '"',
           "<title>a</title>", "<textarea><b></textarea>", "<br/>", "<SPAN class=a-price-whole>", "<a href='x' href=\"y\">", "</span >", "<?php ?>", "<![CDATA[x]]>", "= "]
    random = Random(3)
    for _ in range(1500):
        pieces = re.split(r"(?=[<>])", "<html><body>" + item * 3 + "</body></html>")
        for _ in range(random.randrange(5)):
            at = random.randrange(len(pieces))
            pieces[at:at + random.randrange(2)] = [random.choice([*odd, *pieces])]
        html = "".join(pieces)
        assert html_items.extract_items(html, html_items.LISTING_SPEC) == _by_tokenizer(html), html


def test_plain_tags_do_not_need_the_tokenizer(monkeypatch):
    monkeypatch.setattr(html_items.HTMLParser, "parse_starttag", None)
    page = '<!DOCTYPE html><html><div data-component-type="s-search-result"><h2><a href="/p"><span>Borsa</span></a></h2></div></html>'
    assert html_items.extract_items(page, html_items.LISTING_SPEC) == [{"href": "/p", "description": "Borsa"}]
