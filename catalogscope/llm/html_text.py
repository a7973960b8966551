"""The visible text of HTML pages, laid out as a reader sees it.

A page becomes a tree in which left-out tags are implied as browsers do. Rendering
the tree skips what isn't shown, separates blocks, marks list items and aligns the
cells of tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

_TOKEN = re.compile(r"<(?:!--.*?(?:-->|$)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[!?/][^>]*>)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that browsers don't show.
UNSEEN = frozenset("head script style template noscript iframe noembed noframes datalist object audio video canvas svg math".split())
#: Elements that can stand in a head; anything else ends it.
IN_HEAD = frozenset("head html base basefont bgsound link meta title noscript noframes style script template".split())
#: Elements that start a new line, and those that also keep a blank line around them.
BLOCK = frozenset("address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html legend li main menu nav ol option optgroup section summary table tbody tfoot thead tr ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr p pre".split())
#: For an opening tag: the elements that it ends, and those beyond which it ends nothing.
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("td", "th", "tr"))
_IMPLIED_END = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (_CELLS, frozenset(("tr", "table"))),
    "th": (_CELLS, frozenset(("tr", "table"))),
    "tr": (_ROWS, frozenset(("table",))),
    "thead": (_ROWS | {"thead", "tbody", "tfoot"}, frozenset(("table",))),
    "tbody": (_ROWS | {"thead", "tbody", "tfoot"}, frozenset(("table",))),
    "tfoot": (_ROWS | {"thead", "tbody", "tfoot"}, frozenset(("table",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    "body": (frozenset(("head",)), frozenset()),
}
_PARAGRAPH_LIMIT = frozenset(("table", "td", "th", "button", "caption", "object"))
#: Columns are padded to their widest cell, but not beyond this.
WIDEST_COLUMN = 60


class _Node:
    __slots__ = ("children", "hidden", "number", "span", "tag")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.children, self.hidden, self.span, self.number = tag, [], tag in UNSEEN, 1, None
        if attributes and not attributes.isspace():
            for name, double, single, bare in _ATTRIBUTE.findall(attributes):
                name, value = name.lower(), double or single or bare
                if name == "hidden" or name == "style" and _UNSEEN_STYLE.search(unescape(value)):
                    self.hidden = True
                elif name == "colspan" and value.isdecimal():
                    self.span = min(max(1, int(value[:4])), 1000)
                elif name in ("start", "value") and tag in ("ol", "li") and value.isdecimal():
                    self.number = int(value[:9])


def parse(html: str) -> _Node:
    """The page's tree; text nodes are strings. Unclosed and stray tags never fail."""
    root = _Node("#root")
    stack, at, size = [root], 0, len(html)

    def end(tags: frozenset[str], limits: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
            elif stack[i].tag in limits:
                return

    def add(text: str) -> None:
        text = unescape(text) if "&" in text else text
        if stack[-1].tag == "head" and _SPACES.sub("", text):
            stack.pop()
        stack[-1].children.append(text)

    open_tags: dict[str, int] = {}
    while at < size:
        token = _TOKEN.search(html, at)
        if token is None:
            add(html[at:])
            break
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if open_tags.get(tag):
                limits = frozenset(("table",)) if tag not in ("table", "body", "html") else frozenset()
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == tag:
                        del stack[i:]
                        break
                    if stack[i].tag in limits:
                        break
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in _IMPLIED_END:
            end(*_IMPLIED_END[tag])
        if (tag in BLOCK or tag in SPACED) and open_tags.get("p"):
            end(frozenset(("p",)), _PARAGRAPH_LIMIT)
        node = _Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            node.children.append(unescape(html[at : close.start() if close else size]))
            at = close.end() if close else size
        elif tag not in VOID:
            stack.append(node)
            open_tags[tag] = open_tags.get(tag, 0) + 1
    return root


class _Flow:
    """Text that grows line by line; spaces collapse and blocks keep their distance."""

    __slots__ = ("cells", "counter", "gap", "line", "lines", "rows")

    def __init__(self) -> None:
        self.lines, self.line, self.gap = [], [], 0
        self.rows, self.cells, self.counter = [], [], 0

    def text(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, blank: int = 0) -> None:
        if self.line:
            line = "".join(self.line).rstrip(" ")
            self.line = []
            if line:
                self.add([line])
        self.gap = max(self.gap, blank)

    def add(self, lines: list[str]) -> None:
        if self.lines:
            self.lines.extend([""] * self.gap)
        self.gap = 0
        self.lines.extend(lines)


def _table(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """One line for each row, columns two spaces apart; a table of one column is its cells' blocks."""
    if all(len(row) < 2 for row in rows):
        return [line for row in rows for _, cell in row for line in cell]
    texts = [[(span, " ".join(line for line in cell if line)) for span, cell in row] for row in rows]
    widths: dict[int, int] = {}
    for row in texts:
        column = 0
        for span, text in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), min(len(text), WIDEST_COLUMN))
            column += span
    lines = []
    for row in texts:
        column, parts = 0, []
        for span, text in row:
            parts.append(text.ljust(sum(widths.get(c, 0) for c in range(column, column + span)) + 2 * (span - 1)))
            column += span
        lines.append("  ".join(parts).rstrip())
    return [line for line in lines if line]


def render(html: str | None) -> str:
    """All visible text of a page. Null, empty and invisible pages give an empty text."""
    flows = [_Flow()]
    todo: list[tuple[_Node | str, bool]] = [(parse(html or ""), False)]
    keep_spaces = 0
    while todo:
        node, leaving = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if keep_spaces:
                first, *more = node.replace("\r\n", "\n").split("\n")
                flow.line.append(first)
                for line in more:
                    flow.add(["".join(flow.line).rstrip()])
                    flow.line = [line]
            else:
                flow.text(node)
            continue
        tag = node.tag
        if not leaving:
            if node.hidden or tag == "title":
                continue
            if tag == "br":
                if flow.line:
                    flow.end_line()
                else:
                    flow.gap = max(flow.gap, 1)
                continue
            if tag in SPACED or tag in BLOCK:
                flow.end_line(tag in SPACED or tag == "table" or tag in ("ul", "ol") and len(flows) == 1)
            if tag in ("li", "td", "th", "table", "ul", "ol", "menu"):
                flows.append(_Flow())
                flows[-1].counter = (node.number or 1) - 1 if tag == "ol" else -1
            keep_spaces += tag in ("pre", "textarea")
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
            continue
        keep_spaces -= tag in ("pre", "textarea")
        if tag in ("li", "td", "th", "table", "ul", "ol", "menu"):
            flow.end_line()
            flows.pop()
            outer = flows[-1]
            if tag == "li":
                marker = "- "
                if outer.counter >= 0:
                    outer.counter = node.number if node.number is not None else outer.counter + 1
                    marker = f"{outer.counter}. "
                if flow.lines:
                    outer.add([marker + flow.lines[0], *((" " * len(marker) + line if line else line) for line in flow.lines[1:])])
            elif tag in ("td", "th"):
                outer.cells.append((node.span, flow.lines))
            else:
                if flow.cells:
                    flow.rows.append(flow.cells)
                lines = flow.lines + _table(flow.rows)
                if lines:
                    outer.add(lines)
                outer.gap = max(outer.gap, int(tag == "table" or len(flows) == 1))
        elif tag == "tr":
            flow.end_line()
            if flow.cells:
                flow.rows.append(flow.cells)
                flow.cells = []
        elif tag in SPACED or tag in BLOCK:
            flow.end_line(tag in SPACED)
    flows[0].end_line()
    return "\n".join(flows[0].lines)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add column ``out``, each page's visible text; a column of that name is replaced and the others pass through.

    A null, empty or invisible page gives an empty text. Repeated pages each keep their row.
    """
    kept = [c for c in pages.columns if c not in (out, html)]
    schema = pages.select(*kept).schema.add(out, StringType())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                texts = pa.array([render(page) for page in part.column(html).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), texts], [*kept, out])

    return pages.select(*kept, html).mapInArrow(extract, schema)
