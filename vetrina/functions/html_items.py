"""Finding result items and their fields in stored HTML pages.

A selector spec, given as data, names the item elements and, per field, a path of steps from
the item down to the element holding the value:

    {"item": {"tag": "div", "attr": "data-component-type", "op": "eq", "value": "s-search-result"},
     "fields": {"title": {"path": [{"tag": "h2"}, {"tag": "a", "axis": "child"},
                                   {"tag": "span", "axis": "child"}], "out": "text"}}}

A step matches an element by tag and optionally by one attribute (``op`` 'eq' for equality,
'contains' for a substring, 'exists' for presence).  The first step is a descendant of the
item; later steps are children of the previous one (``axis`` 'child') or descendants
(``axis`` 'desc').  ``out`` is 'text' (the first text node directly inside the element),
'attr:NAME' (the first value of that attribute) or 'has:NAME' ('true' when some matching
element carries the attribute).  Every field takes its first match in document order.

Parsing follows the standard library's tolerant HTML tokenizer, which itself reads all but plain tags: entities are decoded, script and
style content and comments are not markup, void elements never open, an end tag closes the
innermost open element of its name, and whatever is still open at the end of the page closes
there.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())

_OWN_RULES = "script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext"
_ATTRIBUTE = r' [a-z][a-z0-9-]*(?:="[^"]*")?'

#: Text and a tag in its plainest spelling, which every tokenizer reads alike.
PLAIN_TAG = re.compile(rf"([^<]*)<(?:/([a-z][a-z0-9]*)>|(?!(?:{_OWN_RULES})\b)([a-z][a-z0-9]*)((?:{_ATTRIBUTE})*)>)")
#: Text and markup whose content has rules of its own, up to its end.
OTHER_MARKUP = re.compile(rf"(?is)[^<]*<(?:!--.*?-->|!doctype[^>]*>|({_OWN_RULES})\b.*?</\s*\1\s*>)")
PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9-]*)(?:="([^"]*)")?')

LISTING_SPEC = {
    "item": {"tag": "div", "attr": "data-component-type", "op": "eq", "value": "s-search-result"},
    "fields": {
        "description": {"path": [{"tag": "h2"}, {"tag": "a", "axis": "child"}, {"tag": "span", "axis": "child"}],
                        "out": "text"},
        "href": {"path": [{"tag": "h2"}, {"tag": "a", "axis": "child"}], "out": "attr:href"},
        "prime": {"path": [{"tag": "i", "attr": "class", "op": "contains", "value": "a-icon-prime"}],
                  "out": "has:aria-label"},
        "stars_text": {"path": [{"tag": "i", "attr": "class", "op": "contains", "value": "a-icon-star-small"},
                                {"tag": "span", "axis": "child"}], "out": "text"},
        "price_text": {"path": [{"tag": "span", "attr": "class", "op": "eq", "value": "a-price-whole"}],
                       "out": "text"},
    },
}


def _step_matches(step: dict, tag: str, attrs: dict) -> bool:
    if step.get("tag") not in (None, "*", tag):
        return False
    name = step.get("attr")
    if name is None:
        return True
    value = attrs.get(name)
    op = step.get("op", "exists")
    if op == "exists":
        return name in attrs
    if value is None:
        return False
    if op == "eq":
        return value == step.get("value")
    if op == "contains":
        return step.get("value", "") in value
    raise ValueError(f"unknown selector operator {op!r}")


def _path_matches(path: list[dict], chain: list[tuple[str, dict]]) -> bool:
    """Does the last element of ``chain`` (elements below the item, outermost first) end ``path``?"""
    def match(si: int, ci: int) -> bool:
        step = path[si]
        if not _step_matches(step, *chain[ci]):
            return False
        if si == 0:
            return True
        if step.get("axis", "desc") == "child":
            return ci > 0 and match(si - 1, ci - 1)
        return any(match(si - 1, cj) for cj in range(ci - 1, -1, -1))

    return bool(chain) and match(len(path) - 1, len(chain) - 1)


@lru_cache(maxsize=1024)
def _plain_attributes(written: str) -> dict[str, str]:
    """The attributes of a plain tag; most tags of a shop's pages repeat those of others."""
    attrs: dict[str, str] = {}
    for name, value in PLAIN_ATTRIBUTE.findall(written):
        attrs.setdefault(name, unescape(value))
    return attrs


class _ItemParser(HTMLParser):
    def __init__(self, spec: dict):
        super().__init__(convert_charrefs=True)
        self.spec = spec
        self.fields = {kind: [(name, field["path"], field["out"], field["path"][-1].get("tag")) for name, field in spec["fields"].items()
                              if field["out"].startswith(kind)] for kind in ("attr", "has", "text")}
        self.stack: list[tuple[str, dict]] = []
        self.open_items: list[tuple[int, int]] = []  # (stack depth of the item, item index)
        self.items: list[dict] = []

    def read(self, html: str) -> None:
        """Parse a whole page: plain tags here, which is several times faster, and all else by the tokenizer."""
        at = 0
        while True:
            if plain := PLAIN_TAG.match(html, at):
                text, closed, tag, written = plain.groups()
                if text and self.open_items:
                    self.handle_data(unescape(text))
                if closed:
                    self.handle_endtag(closed)
                else:
                    self._open(tag, _plain_attributes(written))
                at = plain.end()
            elif other := OTHER_MARKUP.match(html, at):
                self.feed(other.group())
                at = other.end()
                if self.rawdata or self.cdata_elem:  # not at its end yet
                    break
            else:
                break
        self.feed(html[at:])
        self.close()

    def _record(self, kind: str, value_of) -> None:
        tag = self.stack[-1][0]
        for name, path, out, last in self.fields[kind]:
            if last not in (None, "*", tag):
                continue
            for depth, index in self.open_items:
                found = self.items[index]
                if found.get(name) is None and _path_matches(path, self.stack[depth + 1:]):
                    value = value_of(out)
                    if value is not None:
                        found[name] = value

    def handle_starttag(self, tag, attrs):
        attr_map = {}
        for k, v in attrs:
            attr_map.setdefault(k, "" if v is None else v)
        self._open(tag, attr_map)

    def _open(self, tag: str, attr_map: dict[str, str]) -> None:
        self.stack.append((tag, attr_map))
        if self.open_items:
            self._record("attr", lambda out: attr_map.get(out[5:]))
            self._record("has", lambda out: "true" if out[4:] in attr_map else None)
        if _step_matches(self.spec["item"], tag, attr_map):
            self.open_items.append((len(self.stack) - 1, len(self.items)))
            self.items.append({})
        if tag in VOID_ELEMENTS:
            self._close_to(len(self.stack) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.stack and self.stack[-1][0] == tag and tag not in VOID_ELEMENTS:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        if self.open_items and data:
            self._record("text", lambda out: data)

    def _close_to(self, depth: int) -> None:
        del self.stack[depth:]
        while self.open_items and self.open_items[-1][0] >= depth:
            self.open_items.pop()


def extract_items(html: str | None, spec: dict) -> list[dict]:
    """Items of one page in document order, each a dict of its found field values."""
    if not html:
        return []
    parser = _ItemParser(spec)
    parser.read(html)
    return parser.items
