"""Minimal HTML tree and the few lookups the page extractors need.

Built on the standard library's ``html.parser`` so executors need nothing
beyond Python itself. The tree follows the lenient rules pages are written
for: tag and attribute names are lower-case, entities are decoded, void
elements close themselves, an end tag closes the most recent open element of
its name (and is ignored when there is none), and nothing is implied: a
missing ``</td>`` leaves the cell open and no ``tbody`` is invented.

Text of an element is all of its descendant text, without comments and
without the contents of ``script``, ``style`` and ``template`` elements.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content, so their start tag also closes them.
VOID_ELEMENTS = frozenset(
    [
        "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame", "hr",
        "image", "img", "input", "isindex", "keygen", "link", "menuitem", "meta", "nextid",
        "param", "source", "spacer", "track", "wbr",
    ]
)

# Elements whose text content is not page text.
NON_TEXT_ELEMENTS = frozenset(["script", "style", "template"])


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def iter(self):
        """Descendant elements in document order (the element itself excluded)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find(self, tag: str) -> Element | None:
        for node in self.iter():
            if node.tag == tag:
                return node
        return None

    def find_all(self, tag: str) -> list[Element]:
        return [node for node in self.iter() if node.tag == tag]

    def find_class(self, token: str) -> Element | None:
        for node in self.iter():
            if token in node.classes():
                return node
        return None

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.open: list[Element] = [self.root]

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.open[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def cell(td: Element) -> dict:
    """A table cell: its text, the title of each span, first link target and first image source."""
    first_a = td.find("a")
    first_img = td.find("img")
    return {
        "text": td.text(),
        "span_titles": [s.attrs.get("title") for s in td.find_all("span")],
        "href": first_a.attrs.get("href") if first_a is not None else None,
        "img_src": first_img.attrs.get("src") if first_img is not None else None,
    }


def results_table_rows(root: Element) -> tuple[list[dict] | None, str | None]:
    """Rows of the first tbody of the first element with class 'table', or an error text."""
    table = root.find_class("table")
    if table is None:
        return None, "no element with class 'table'"
    tbody = table.find("tbody")
    if tbody is None:
        return None, "results table has no tbody"
    rows = [
        {"row_pos": pos, "cells": [cell(td) for td in tr.find_all("td")]}
        for pos, tr in enumerate(tbody.find_all("tr"))
    ]
    return rows, None


def infobox_link_text(root: Element) -> tuple[str | None, str | None]:
    """Text of the first link inside the first element with class 'infobox-text'."""
    box = root.find_class("infobox-text")
    if box is None:
        return None, "no element with class 'infobox-text'"
    link = box.find("a")
    if link is None:
        return None, "infobox has no link"
    return link.text(), None


def list_tables(root: Element) -> list[list[list[dict]]]:
    """For every table element: the cells of each of its rows after the first."""
    return [[[cell(td) for td in tr.find_all("td")] for tr in table.find_all("tr")[1:]] for table in root.find_all("table")]
