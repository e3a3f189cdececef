"""Visible text of web pages, laid out as a reader sees it.

A tolerant parser builds the element tree, adding the tags that HTML lets authors
leave out; a renderer then writes every visible text with blank lines between
paragraphs, bullets and numbers in lists, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set(
    "head title script style template noscript iframe object audio video canvas datalist svg math".split()
)
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | set(
    "html body div section article aside header footer nav main address form fieldset legend details summary "
    "dialog li dt dd hr figcaption option caption tr td th thead tbody tfoot center menu".split()
)
# A start tag ends open elements of these kinds, up to the given boundary.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "option", "caption", "tr", "td", "th", "thead", "tbody", "tfoot", "legend"}
PARAGRAPH_SCOPE = {"td", "th", "table", "button", "caption", "object", "template", "noscript"}
IN_HEAD = set("base basefont bgsound link meta title script style template noscript noframes head".split())
PLAIN = set("script style title textarea iframe noembed noframes xmp".split())
MAX_LAYERS = 20  # lists and tables nested deeper keep their text, but not their indentation
MAX_WIDTH = 60  # of a table column
MAX_START = 4000  # columns further to the right start there
_NAME = re.compile(r"[a-zA-Z][^ \t\n\r\f/>]*")
# Name and value of the next attribute; without a name, what leads to the end of the tag.
_ATTRIBUTE = re.compile(
    r"""[ \t\n\r\f/]*+(?:([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)"""
    r"""(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+(?:"([^"]*+)"|'([^']*+)'|([^ \t\n\r\f>"'][^ \t\n\r\f>]*+)))?+)?+"""
)
_COMMENT_END = re.compile("--!?>")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)


@dataclass
class Element:
    tag: str
    attrs: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)

    def visible(self) -> bool:
        if self.tag in HIDDEN or "hidden" in self.attrs:
            return False
        if self.tag == "dialog" and "open" not in self.attrs:
            return False
        return not _INVISIBLE.search(self.attrs.get("style") or "")


class TreeBuilder:
    """Builds ``root`` from the tags and texts of a page."""

    def __init__(self):
        self.root = Element("html")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # in ``open``, by tag

    def _nearest(self, tags: set[str]) -> int:
        """Place of the innermost open element of these kinds; 0 if there is none."""
        return max((places[-1] for tag in tags if (places := self.places.get(tag))), default=0)

    def _end(self, tags: set[str], boundary: set[str]) -> None:
        """Close the innermost element of these kinds, with all inside, if no boundary is nearer."""
        place = self._nearest(tags)
        if place and (place == len(self.open) - 1 or place >= self._nearest(boundary)):
            while len(self.open) > place:
                self.places[self.open.pop().tag].pop()

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, PARAGRAPH_SCOPE)
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self._add(Element("tr"))
        self._add(Element(tag, attrs))

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self._end({"head"}, set())

    def _add(self, element: Element) -> None:
        self.open[-1].children.append(element)
        if element.tag not in VOID:
            self.places[element.tag].append(len(self.open))
            self.open.append(element)

    def end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end({tag}, {"table"} - {tag})
        elif tag in HIDDEN:  # with all that is still open inside
            self._end({tag}, set())
        else:
            self._end({tag}, BLOCKS)

    def text(self, data: str) -> None:
        if _SPACE.sub("", data):
            self._leave_head()
        self.open[-1].children.append(data)


def parse(page: str) -> Element:
    """The element tree of a page, which is read once from start to end.

    As in browsers, a tag or comment that never ends hides the rest of the page.
    """
    builder, at = TreeBuilder(), 0
    while at < len(page):
        mark = page.find("<", at)
        mark = len(page) if mark < 0 else mark
        if mark > at:
            builder.text(unescape(page[at:mark]))
        closing = page.startswith("/", mark + 1)
        name = _NAME.match(page, mark + 1 + closing)
        if name:
            tag, attrs, at = name[0].lower(), {}, name.end()
            while (part := _ATTRIBUTE.match(page, at)) and part[1]:
                attrs.setdefault(part[1].lower(), unescape(part[2] or part[3] or part[4] or ""))
                at = part.end()
            at = part.end()
            if not page.startswith(">", at):
                break
            at += 1
            if closing:
                builder.end_tag(tag)
                continue
            builder.start_tag(tag, attrs)
            if tag in PLAIN:  # nothing but its own end tag counts inside
                end = re.compile(rf"</{tag}(?=[ \t\n\r\f/>])", re.I).search(page, at)
                inner = page[at : end.start() if end else len(page)]
                builder.text(unescape(inner) if tag in ("title", "textarea") else inner)
                at += len(inner)
        elif page.startswith("<!--", mark):
            end = _COMMENT_END.search(page, mark + 2)
            at = end.end() if end else len(page)
        elif page.startswith(("<!", "<?", "</"), mark) and mark + 2 < len(page):
            end = page.find(">", mark)
            at = end + 1 if end > 0 else len(page)
        else:
            builder.text(page[mark : mark + 1])
            at = mark + 1
    return builder.root


class Lines:
    """Text under construction; asked line breaks collapse to the largest."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def gap(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str, keep_space: bool = False) -> None:
        if not keep_space:
            inner = _SPACE.sub(" ", text)
            text = inner.strip(" ")
            if not text:
                self.space = self.space or bool(inner)
                return
            lead, trail = inner[0] == " ", inner[-1] == " "
        else:
            lead = trail = False
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.space or lead):
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, trail

    def text(self) -> str:
        return "".join(self.parts)


def finished(task: Generator) -> str:
    """The result of ``task``, which yields the tasks it waits for. Elements can be
    nested deeper than Python calls can."""
    waiting, result = [task], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def render(element: Element, pre: bool = False, layer: int = 0) -> Generator:
    """The visible text inside ``element``. ``layer`` counts the lists, tables and
    preformatted texts around it that are laid out on their own."""
    out = Lines()
    yield _render(element, out, pre or element.tag == "pre", layer)
    return out.text()


def _render(element: Element, out: Lines, pre: bool, layer: int) -> Generator:
    number = int(start) if (start := element.attrs.get("start") or "").isdecimal() and len(start) < 10 else 1
    closed = element.tag == "details" and "open" not in element.attrs
    for child in element.children:
        if isinstance(child, str):
            if child and not closed:
                out.write(child, keep_space=pre)
            continue
        if not child.visible() or closed and child.tag != "summary":
            continue
        if child.tag == "br":
            out.breaks += 1
            out.space = False
            continue
        margin = 2 if child.tag in SPACED else 1 if child.tag in BLOCKS else 0
        if margin:
            nested = child.tag in ("ul", "ol") and element.tag == "li"
            out.gap(1 if nested else margin)
        if layer >= MAX_LAYERS:
            yield _render(child, out, pre or child.tag == "pre", layer)
        elif child.tag == "li":
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            if body := (yield render(child, pre, layer + 1)):
                out.write(mark + body.replace("\n", "\n" + " " * len(mark)), keep_space=True)
        elif child.tag == "table":
            if body := (yield render_table(child, layer + 1)):
                out.write(body, keep_space=True)
        elif child.tag == "pre":
            if body := (yield render(child, True, layer + 1)).strip("\n"):
                out.write(body, keep_space=True)
        else:
            yield _render(child, out, pre, layer)
        if margin:
            out.gap(1 if nested else margin)


def render_table(table: Element, layer: int) -> Generator:
    """Rows of cells in aligned columns; other content of the table above them."""
    rows, around = [], Lines()
    parts = [iter(table.children)]
    while parts:
        child = next(parts[-1], None)
        if child is None:
            parts.pop()
        elif isinstance(child, str):
            around.write(child)
        elif not child.visible():
            continue
        elif child.tag == "tr":
            cells = []
            for cell in child.children:
                if isinstance(cell, str):
                    around.write(cell)
                elif cell.visible():
                    span = cell.attrs.get("colspan") or ""
                    cells.append((yield render(cell, False, layer)).split("\n"))
                    cells += [[""]] * (min(int(span), 100) - 1 if span.isdecimal() and len(span) < 6 else 0)
            rows.append(cells)
        elif child.tag in ("thead", "tbody", "tfoot"):
            parts.append(iter(child.children))
        else:
            around.gap(1)
            yield _render(Element("div", {}, [child]), around, False, layer)
            around.gap(1)
    lines = [around.text()] if around.parts else []
    return "\n".join(line for line in lines + aligned(rows) if line.strip())


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """Lines of a table from its rows of cells, each cell a list of lines.

    Every column starts at the same place in all rows. A column is as wide as its
    widest cell, up to ``MAX_WIDTH``; behind a wider cell the row goes on in the next line.
    """
    widths: list[int] = []
    for cells in rows:
        widths += [0] * (len(cells) - len(widths))
        for i, cell in enumerate(cells):
            widths[i] = max(widths[i], min(max(map(len, cell)), MAX_WIDTH))
    starts = [min(at, MAX_START) for at in accumulate((w + 2 for w in widths), initial=0)]
    lines = []
    for cells in rows:
        for k in range(max(map(len, cells), default=0)):
            line = ""
            for start, cell in zip(starts, cells):
                if k < len(cell) and cell[k]:
                    if line and len(line) + 2 > start:
                        lines.append(line.rstrip())
                        line = ""
                    line = line.ljust(start) + cell[k]
            lines.append(line.rstrip())
    return lines


def page_text(html: str | None) -> str:
    """Visible text of a page; null and empty pages give an empty text."""
    return finished(render(parse(html or ""))).strip("\n")


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with a column ``out``, the visible text of each whole page.

    Other columns pass through; one named like ``out`` is replaced.
    """

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([page_text(page) for page in column.to_pylist()], pa.string())

    extract.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return pages.withColumn(out, F.arrow_udf(extract, "string")(F.col(html)))
