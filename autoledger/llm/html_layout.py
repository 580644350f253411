"""Visible text of web pages, laid out as a browser would space it.

A tree builder adds the end tags that HTML lets authors leave out. A renderer then walks the tree: it
leaves out what is never shown (scripts, styles, hidden elements), collapses white space except in
preformatted text, sets blocks apart by line breaks and paragraphs by blank lines, marks and indents list
items, and pads table cells so that columns line up. All visible text comes out, menus and footers too.

A null or empty page gives an empty text; broken markup is read as browsers do, tag by tag. Very large tables
in which padding would outweigh the text keep their cells apart without aligning them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object svg canvas audio video select datalist".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div article section nav aside header footer main address form fieldset li dt dd tr caption figcaption details summary".split()
)
#: An opening tag closes an open element of the second set, unless one of the third lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
#: What may stand in the head; anything else ends it.
IN_HEAD = frozenset("title meta link base basefont bgsound script style noscript noframes template".split())
CELL_GAP = "  "
#: Columns are padded to at most this width, and only in tables that padding makes at most so many times longer.
WIDEST = 80
MOST_PADDING = 8
#: Elements nested deeper than this are read as siblings, as browsers do.
DEEPEST = 400


class Node:
    __slots__ = ("tag", "hidden", "start", "span", "inner", "parts")

    def __init__(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.tag = tag
        style = re.sub(r"\s", "", attrs.get("style") or "").lower()
        self.hidden = tag in UNSEEN or "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
        start = attrs.get("start") or ""
        self.start = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        span = attrs.get("colspan") or ""
        self.span = min(1000, max(1, int(span))) if re.fullmatch(r"[0-9]{1,9}", span) else 1
        self.inner = False  # a list within a list item, which no blank line sets apart
        self.parts: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the element tree with implied end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and any(n.tag == tag for n in self.open[1:]) or tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            if tag == "head":
                return
            self.open.pop()
        if tag in BLOCKS:
            self._close({"p"}, {"td", "th", "table", "li", "div"} if tag != "p" else {"td", "th", "table"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        node = Node(tag, dict(attrs))
        node.inner = tag in ("ul", "ol") and any(n.tag == "li" for n in self.open)
        self.open[-1].parts.append(node)
        if tag not in VOID and len(self.open) < DEEPEST:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def parse_html_declaration(self, i: int) -> int:
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)  # an unknown declaration is a comment
        return super().parse_html_declaration(i)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"td", "th", "table"} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "td", "th", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.open.pop()
        self.open[-1].parts.append(data)


class Lines:
    """Output lines; blank lines between paragraphs are held back until text follows."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0
        self.space = False

    def text(self, text: str, pre: bool) -> None:
        if pre:
            first, *rest = text.split("\n")
            self._put(first)
            for line in rest:
                self.break_line(1, forced=True)
                self._put(line)
            return
        words = re.split(r"[ \t\n\r\f]+", text)
        for i, word in enumerate(words):
            self.space |= i > 0
            if word:
                self._put((" " if self.space and self.line else "") + word)
                self.space = False

    def _put(self, text: str) -> None:
        if text:
            if not self.line:
                self.lines += [""] * (self.gap if self.lines else 0)
                self.gap = 0
            self.line.append(text)

    def break_line(self, kind: int, forced: bool = False) -> None:
        """End the line; ``kind`` 2 also asks for a blank line before the next text."""
        if self.line or forced:
            self.lines += [""] * (self.gap if self.lines and not self.line else 0)
            self.lines.append("".join(self.line).rstrip())
            self.line, self.gap = [], 0
        self.space = False
        self.gap = max(self.gap, kind - 1)

    def done(self) -> list[str]:
        self.break_line(1)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _block(node: Node, pre: bool = False) -> list[str]:
    out = Lines()
    _render(node, out, pre)
    return out.done()


def _indented(out: Lines, lines: list[str], mark: str) -> None:
    for i, line in enumerate(lines or [""]):
        out.break_line(1)
        out._put((mark if i == 0 else " " * len(mark) if line else "") + line)
        if not line and i:
            out.break_line(1, forced=True)
    out.break_line(1)


def _rows(node: Node) -> Iterator[Node]:
    for part in node.parts:
        if isinstance(part, Node) and not part.hidden:
            if part.tag == "tr":
                yield part
            elif part.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(part)


def _table(node: Node, out: Lines) -> None:
    for part in node.parts:  # captions and stray text come before the rows
        if isinstance(part, str):
            out.text(part, False)
        elif part.tag not in ("tr", "thead", "tbody", "tfoot", "colgroup", "col") and not part.hidden:
            _element(part, out, False)
    rows: list[list[tuple[int, int, list[str]]]] = []  # of each cell: first column, columns, lines
    for row in _rows(node):
        cells, column = [], 0
        for part in row.parts:
            if isinstance(part, str):
                out.text(part, False)
            elif not part.hidden:
                cells.append((column, part.span, _block(part) or [""]))
                column += part.span
        rows.append(cells)
    for line in _table_lines(rows):
        out.break_line(1)
        out._put(line)
    out.break_line(1)


def _table_lines(rows: list[list[tuple[int, int, list[str]]]]) -> Iterator[str]:
    widths: dict[int, int] = {}
    for row in rows:
        for column, span, lines in row[:-1]:  # the last cell of a row needs no padding
            if span == 1:
                widths[column] = min(WIDEST, max(widths.get(column, 0), *map(len, lines)))
    heights = [max((len(lines) for _, _, lines in row), default=0) for row in rows]
    size = sum(len(line) + 1 for row in rows for _, _, lines in row for line in lines)
    if sum(heights) * sum(widths.values()) > MOST_PADDING * size + 1000:
        widths = {}
    for row, height in zip(rows, heights):
        room = [sum(widths[c] + len(CELL_GAP) * (c > column) for c in range(column, column + span) if c in widths) for column, span, _ in row]
        for k in range(height):
            cells = [(lines[k] if k < len(lines) else "").ljust(n) for n, (_, _, lines) in zip(room, row)]
            yield CELL_GAP.join(cells if widths or not k else filter(None, cells)).rstrip()


def _element(node: Node, out: Lines, pre: bool) -> None:
    tag = node.tag
    if node.hidden:
        return
    if tag == "br":
        out.break_line(1, forced=True)
        return
    kind = 2 if tag in PARAGRAPHS and not node.inner else 1 if tag in BLOCKS else 0
    if kind:
        out.break_line(kind)
    if tag == "table":
        _table(node, out)
    elif tag in ("ul", "ol"):
        number = node.start
        for part in node.parts:
            if isinstance(part, Node) and part.tag == "li" and not part.hidden:
                _indented(out, _block(part), f"{number}. " if tag == "ol" else "- ")
                number += 1
            elif isinstance(part, str):
                out.text(part, pre)
            else:
                _element(part, out, pre)
    else:
        _render(node, out, pre or tag == "pre")
    if kind:
        out.break_line(kind)


def _render(node: Node, out: Lines, pre: bool) -> None:
    for part in node.parts:
        if isinstance(part, str):
            out.text(part, pre)
        else:
            _element(part, out, pre)


def page_title(root: Node) -> str:
    """The text of the first title element."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.tag == "title":
            return " ".join("".join(p for p in node.parts if isinstance(p, str)).split())
        if node.tag != "svg":  # a drawing has titles of its own
            stack += [p for p in reversed(node.parts) if isinstance(p, Node)]
    return ""


def render(html: str | None) -> tuple[str, str]:
    """(title, visible text) of a page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return page_title(builder.root), "\n".join(_block(builder.root))


def render_pages(pages: DataFrame) -> DataFrame:
    """Columns: page_id, url, title, text."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([render(h) for h in batch], columns=["title", "text"])

    rendered = F.pandas_udf(texts, "title string, text string")("html")
    return pages.select("page_id", "url", rendered.alias("page")).select("page_id", "url", "page.title", "page.text")
