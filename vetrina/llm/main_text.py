"""The main text of web pages, found by composite text density.

Every element gets a density: its characters per tag, lowered where much of its text is links.
The densities of an element's children are summed, and the element with the largest sum holds
the article.  The lowest density on the path from there up to the body is the threshold: in every
other part of the page that is not less dense, the element with the largest sum belongs to the
article too.  Where the author marked the article that holds such an element, all of it is taken,
and nothing outside marked articles; elsewhere, the headings right before the article come with it.
Menus, which are lists of links apart from any paragraph, are dropped outside marked articles.
Elements that are never article text (forms, notices, comments and the like) are left out before the
densities are computed, unless they are wrappers around all of the page's marked articles or, on a
page without any, around most of its text.

Null and empty pages give an empty text.  Repeated rows give equal rows, extra columns are not
used, and an empty table gives an empty table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.session import ship_package
from vetrina.sources.tables import read_table

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that never hold article text.
LEFT_OUT = frozenset("""
    aside button canvas datalist dialog footer head header iframe menu nav noscript object option
    script select style svg template textarea title video audio math""".split())

#: Elements that stand on lines of their own.
BLOCKS = frozenset("""
    address article blockquote body caption center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hgroup hr html legend li main ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())

#: Open elements that a new element of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

#: So many links, with more than this share of a block's text, make it a menu if no paragraph stands beside it.
LINK_LIST, LINK_SHARE = 3, 0.8

#: Words in class, id or role that mark parts around an article.
AROUND = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal"
    r"|newsletter|subscribe|share|social|comments?|commentlist|disqus|replies|respond|sidebar|side|widget"
    r"|menu|nav|navbar|navigation|breadcrumbs?|toolbar|masthead|footer|header|related|recommended"
    r"|complementary|contentinfo|search|login|pagination|pager|skip)(?=$|[\s_-])")


HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())


class Element:
    __slots__ = ("tag", "parent", "content", "skipped", "named", "prose", "marks", "titles", "chars", "links", "tags", "link_tags",
                 "density", "total", "densest", "marked")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False):
        self.tag, self.parent, self.skipped, self.named = tag, parent, skipped, False
        self.content: list[Element | str] = []


class PageTree(HTMLParser):
    """The elements of a page, with the end tags that HTML lets authors leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.at.content.append(Element(tag, self.at))
            return
        if tag in BLOCKS:
            self.end({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self.end(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        marks = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        around = hidden or bool(marks) and tag not in ("html", "body", "article", "main") and AROUND.search(marks)
        child = Element(tag, self.at, tag == "form" or bool(around))
        child.named = bool(around) and any(AROUND.fullmatch(word) for word in marks.split())
        self.at.content.append(child)
        self.at = child

    def end(self, tags: set[str], border: set[str] | frozenset[str]) -> None:
        """End the innermost open element of ``tags``, if none of ``border`` lies inside it."""
        element = self.at
        while element.parent and element.tag not in tags and element.tag not in border:
            element = element.parent
        if element.tag in tags and element.parent:
            self.at = element.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        element = self.at
        while element.parent and element.tag != tag:
            element = element.parent
        if element.parent:
            self.at = element.parent

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)


def below(root: Element, keep: Callable[[Element], bool]) -> list[Element]:
    """``root`` and all elements below it, parents before their children, without those not to ``keep``."""
    kept = [root]
    for element in kept:
        element.content = [c for c in element.content if isinstance(c, str) or keep(c)]
        kept += [c for c in element.content if not isinstance(c, str)]
    return kept


def kept_elements(root: Element) -> list[Element]:
    """All elements that can hold article text, parents before their children.

    A class such as ``has-sidebar`` or a form may enclose the whole article.  So an element with all
    marked articles of the page is never left out.  Without marked articles, the same goes for one with
    most of the text outside links and no main heading outside it, unless it is plainly named for what it holds.
    """
    for element in reversed(below(root, lambda e: e.tag not in LEFT_OUT)):
        inner = [c for c in element.content if not isinstance(c, str)]
        element.prose = 0 if element.tag == "a" else own_chars(element) + sum(c.prose for c in inner)
        element.marks = (element.tag in ("article", "main")) + sum(c.marks for c in inner)
        element.titles = (element.tag == "h1") + sum(c.titles for c in inner if not c.named)

    def wraps(element: Element) -> bool:
        if root.marks:
            return element.marks == root.marks
        return not element.named and 2 * element.prose > root.prose and (element.tag != "form" or element.titles == root.titles)

    return below(root, lambda e: not e.skipped or wraps(e))


def measure(elements: list[Element]) -> None:
    """Set each element's composite text density, the sum of the densities of its children and of
    its own text, and the element below it with the largest sum."""
    for element in reversed(elements):
        inner = [c for c in element.content if not isinstance(c, str)]
        element.chars = own_chars(element) + sum(c.chars for c in inner)
        element.tags = len(inner) + sum(c.tags for c in inner)
        element.links = element.chars if element.tag == "a" else sum(c.links for c in inner)
        element.link_tags = sum(c.link_tags + (c.tag == "a") for c in inner)
    page = elements[0]
    share = page.links / max(page.chars, 1)

    def density(chars: int, tags: int, links: int, link_tags: int) -> float:
        weight = math.log(math.e + max(links, 1) * chars / max(chars - links, 1) + share * chars)
        ratio = chars * max(tags, 1) / (max(links, 1) * max(link_tags, 1))
        return chars / max(tags, 1) * max(math.log(ratio) / math.log(weight + 1), 0) if chars else 0.0

    for element in reversed(elements):
        inner = [c for c in element.content if not isinstance(c, str)]
        own = 0 if element.tag == "a" else own_chars(element)
        element.density = density(element.chars, element.tags, element.links, element.link_tags)
        element.total = sum(c.density for c in inner) + (density(own, 1, 0, 0) if own else 0)
        element.densest = max([element, *(c.densest for c in inner)], key=lambda e: e.total)


def own_chars(element: Element) -> int:
    return sum(len(c) - c.count(" ") for c in element.content if isinstance(c, str))


def articles(elements: list[Element]) -> list[Element]:
    """The elements that hold the article, in page order and none inside another."""
    page = elements[0]
    for element in elements:
        element.marked = element if element.tag in ("article", "main") else element.parent and element.parent.marked
        element.skipped = element.skipped or bool(element.parent and element.parent.skipped)
    best = page.densest
    if best.marks and not best.marked:  # a short article beside other text: the author's mark is more exact
        best = max((e for e in elements if e.marked and e.chars and not e.skipped), key=lambda e: e.total, default=best)
    path = [best]
    while path[-1].tag != "body" and path[-1].parent and path[-1].parent is not page:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    held = {best.marked or best} | (set() if best.marked else headings_before(best))
    dense = [c for c in (path[-1].parent or page).content if not isinstance(c, str)]
    for element in dense:
        if element.chars and element.density >= threshold:
            if element.densest.marked or not best.marked:
                held.add(element.densest.marked or element.densest)
            dense += [c for c in element.content if not isinstance(c, str)]
    found, waiting = [], [page]
    while waiting:
        element = waiting.pop()
        if element in held:
            found.append(element)
        else:
            waiting += [c for c in reversed(element.content) if not isinstance(c, str)]
    return found


def headings_before(element: Element) -> set[Element]:
    """The headings that directly precede an element or what it lies in, up to the body."""
    found = set()
    while element.parent and element.tag != "body":
        before = element.parent.content[:element.parent.content.index(element)]
        while before and (before[-1].tag in HEADINGS if isinstance(before[-1], Element) else not before[-1].strip()):
            if isinstance(before[-1], Element):
                found.add(before[-1])
            before.pop()
        element = element.parent
    return found


def is_menu(element: Element) -> bool:
    """Whether a block outside marked articles has several links, little other text and no paragraph beside it."""
    if element.marked and element.marked.tag == "article" or element.tag not in BLOCKS:
        return False
    if element.link_tags < LINK_LIST or element.links <= LINK_SHARE * element.chars:
        return False
    beside = [] if element.parent.tag in ("body", "main") else element.parent.content
    return not any(isinstance(c, Element) and c.tag == "p" and c is not element and own_chars(c) > c.links for c in beside)


def blocks(element: Element) -> list[str]:
    """The text of each block, in page order, with single spaces."""
    found: list[list[str]] = [[]]
    open_parts: list[tuple[Element, Iterator[Element | str]]] = [(element, iter(element.content))]
    while open_parts:
        holder, parts = open_parts[-1]
        part = next(parts, None)
        if part is None:
            open_parts.pop()
            if holder.tag in BLOCKS:
                found.append([])
        elif isinstance(part, str):
            found[-1].append(part)
        elif part.tag == "br":
            found[-1].append(" ")
        elif not is_menu(part):
            if part.tag in BLOCKS:
                found.append([])
            open_parts.append((part, iter(part.content)))
    texts = (" ".join("".join(pieces).split()) for pieces in found)
    return [text for text in texts if text]


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by empty lines."""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    elements = kept_elements(tree.root)
    measure(elements)
    return "\n\n".join(text for element in articles(elements) for text in blocks(element))


def extracted(html: Column) -> Column:
    """The main text of a column of pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(F.coalesce(html, F.lit("")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length in code points for every page."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", extracted(pages["html"]).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, folder, "pages"))
