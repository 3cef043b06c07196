"""Visible text of web pages, laid out as a browser would stack it."""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MARKUP = re.compile(r"<(?:!--|!\[CDATA\[|[!?]|(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*+))")
ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*))?""")
HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
UNSEEN = {"head", "script", "style", "title", "noscript", "iframe", "template", "datalist", "object"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "fieldset"}
BLOCKS = PARAGRAPHS | {
    "address", "article", "aside", "body", "caption", "dd", "details", "dialog", "div", "dt", "figcaption", "footer",
    "form", "header", "hr", "li", "main", "menu", "nav", "option", "section", "summary",
}
# What an opening tag ends, and the elements beyond which it ends nothing.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
SCOPES = {"table", "td", "th", "caption", "html", "body"}
WIDEST_COLUMN = 40
WIDEST_SPAN, TALLEST_SPAN = 1000, 65534  # As in browsers.
# Lists within more lists are indented no further; tables within more tables are plain blocks.
DEEPEST_INDENT = 20
DEEPEST_TABLE = 20

Cell = tuple[str, int, int]


class Element:
    __slots__ = ("tag", "hidden", "span", "children")

    def __init__(self, tag: str, hidden: bool = False, span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.span, self.children = tag, hidden, span, []


def hides(attributes: str) -> bool:
    """Whether an attribute named ``hidden`` or the value of ``style`` hides the element."""
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or name.lower() == "style" and HIDING_STYLE.search(unescape(value.strip("\"'"))):
            return True
    return False


def cell_span(attributes: str) -> tuple[int, int]:
    """How many columns and rows a table cell covers; a ``rowspan`` of 0 covers all that follow."""
    said = {name.lower(): value.strip("\"' ") for name, value in ATTRIBUTE.findall(attributes)}
    columns, rows = (int(v[:6]) if v.isascii() and v.isdigit() else 1 for v in (said.get("colspan", ""), said.get("rowspan", "")))
    return min(columns or 1, WIDEST_SPAN), min(rows or TALLEST_SPAN, TALLEST_SPAN)


class OpenElements:
    """The elements that are open, and at which depths those of each tag are."""

    def __init__(self, root: Element):
        self.stack, self.depths = [root], {}

    def push(self, element: Element) -> None:
        self.depths.setdefault(element.tag, []).append(len(self.stack))
        self.stack.append(element)

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost element of ``tags``, unless one of ``within`` lies inside it."""
        depth = self._innermost(tags)
        if depth and depth >= self._innermost(within):
            while len(self.stack) > depth:
                self.depths[self.stack.pop().tag].pop()

    def _innermost(self, tags: set[str]) -> int:
        depth = 0
        for tag in tags:
            if (there := self.depths.get(tag)) and there[-1] > depth:
                depth = there[-1]
        return depth


def build_tree(html: str) -> Element:
    """Parse a page leniently: missing end tags are implied, stray ones ignored.

    Markup that never ends is text, but for a comment, which hides the rest. If a quote inside a
    tag never closes, the tags before that quote end at their next ``>``.
    """
    root = Element("html")
    open_, at = OpenElements(root), 0
    # Known once, so that no search for a missing mark is repeated.
    last_end, last_data_end, unclosed_quote = html.rfind(">"), html.rfind("]]>"), -1
    text_from = 0
    while found := MARKUP.search(html, at):
        start, at = found.span()
        data, attributes = None, ""
        if found[0] == "<!--":
            end = html.find("-->", at)
            end = end + 3 if end >= 0 else len(html)
        elif at > last_end:
            # Nothing but a comment can still begin.
            at = html.find("<!--", at)
            if at < 0:
                break
            continue
        elif found[0] == "<![CDATA[" and at <= last_data_end:
            end = html.index("]]>", at) + 3
            data = html[at:end - 3]
        else:
            end = html.index(">", at) + 1
            if found["tag"] and start > unclosed_quote:
                stop = ATTRIBUTES.match(html, at).end()
                if html[stop:stop + 1] == ">":
                    end = stop + 1
                else:
                    unclosed_quote = stop
            attributes = html[at:end - 1]
        if start > text_from:
            open_.stack[-1].children.append(unescape(html[text_from:start]))
        at = text_from = end
        if data is not None:
            open_.stack[-1].children.append(data)
        tag = (found["tag"] or "").lower()
        if not tag or tag == "html":
            continue
        if found["close"]:
            open_.end({tag}, set() if tag in SCOPES else SCOPES)
            continue
        if tag in IMPLIED_END:
            open_.end(*IMPLIED_END[tag])
        elif tag in BLOCKS:
            open_.end({"p"}, SCOPES)
            open_.end({"head"}, SCOPES)
        span = cell_span(attributes) if tag in ("td", "th") else (1, 1)
        element = Element(tag, tag in UNSEEN or hides(attributes), span)
        open_.stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(html, at, last_end + 1)
            inside = html[at:end.start()] if end else html[at:]
            element.children.append(unescape(inside) if tag == "textarea" else inside)
            at = text_from = end.end() if end else len(html)
        elif tag not in VOID:
            open_.push(element)
    open_.stack[-1].children.append(unescape(html[text_from:]))
    return root


class Canvas:
    """Collects text; line breaks and blanks are held back until more text follows."""

    def __init__(self):
        self.out: list[str] = []
        self.breaks, self.blank, self.marker, self.depth = 0, False, "", 0

    def gap(self, lines: int) -> None:
        self.breaks, self.blank = max(self.breaks, lines), False

    def put(self, text: str) -> None:
        if self.breaks or not self.out:
            self.out.append("\n" * self.breaks if self.out else "")
            self.out.append("  " * min(max(0, self.depth - 1), DEEPEST_INDENT) + (self.marker or ("  " if self.depth else "")))
            self.breaks, self.marker = 0, ""
        elif self.blank:
            self.out.append(" ")
        self.out.append(text)
        self.blank = False

    def flow(self, text: str) -> None:
        words = text.split()
        self.blank |= bool(text) and text[0].isspace()
        if words:
            self.put(" ".join(words))
            self.blank = text[-1].isspace()

    def verbatim(self, text: str) -> None:
        for n, line in enumerate(text.split("\n")):
            self.breaks += n > 0
            if line.strip():
                self.put(line.rstrip())

    def text(self) -> str:
        return "".join(self.out)


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, str]]]:
    """Each row's cells as (first column, column after the last, text), beside the cells of
    earlier rows that reach down to it."""
    reach: dict[int, int] = {}
    placed = []
    for n, row in enumerate(rows):
        column, cells = 0, []
        for text, columns, height in row:
            while reach.get(column, 0) > n:
                column += 1
            cells.append((column, column + columns, text))
            if height > 1:
                reach.update(dict.fromkeys(range(column, column + columns), n + height))
            column += columns
        placed.append(cells)
    return placed


def _table_text(rows: list[list[Cell]]) -> str:
    """Rows with their cells in columns; a cell that holds several lines makes a layout table,
    whose cells follow each other."""
    if any("\n" in text for r in rows for text, *_ in r):
        return "\n".join(text for r in rows for text, *_ in r if text)
    placed = [r for r in _placed(rows) if any(text for *_, text in r)]
    # Columns in which no cell begins take no room.
    number = {c: n for n, c in enumerate(sorted({start for r in placed for start, *_ in r}))}
    begins = list(number)
    widths = [0] * len(begins)
    rows_ = [[(number[a], bisect_left(begins, b), text) for a, b, text in r] for r in placed]
    for a, b, text in sorted((cell for r in rows_ for cell in r), key=lambda cell: cell[1] - cell[0]):
        before = sum(widths[a:b - 1]) + 2 * (b - 1 - a)
        widths[b - 1] = max(widths[b - 1], min(len(text), WIDEST_COLUMN) - before)
    lines = []
    for row in rows_:
        parts, at = [], 0
        for a, b, text in row:
            parts += [" " * w for w in widths[at:a]]
            parts.append(text.ljust(sum(widths[a:b]) + 2 * (b - 1 - a)))
            at = b
        lines.append("  ".join(parts).rstrip())
    return "\n".join(lines)


def visible_text(html: str | None) -> str:
    """The text a reader sees: paragraphs apart by an empty line, other blocks by a line break,
    list items with their marks, table cells in columns."""
    canvases, tables, lists, verbatim, beyond = [Canvas()], [], [], 0, 0
    todo: list[tuple[Element | str, bool]] = [(build_tree(html or ""), True)]
    while todo:
        node, entering = todo.pop()
        canvas = canvases[-1]
        if isinstance(node, str):
            if verbatim:
                canvas.verbatim(node)
            elif not (tables and len(canvases) == len(tables)):
                canvas.flow(node)
            continue
        tag = node.tag
        if entering:
            if node.hidden:
                continue
            todo.append((node, False))
            todo += [(child, True) for child in reversed(node.children)]
        if tag == "table" and (beyond or len(tables) == DEEPEST_TABLE and entering):
            beyond += 1 if entering else -1
            canvas.gap(1)
            continue
        if beyond and tag in ("tr", "td", "th"):
            canvas.gap(1)
            continue
        if tag == "br" and entering:
            canvas.breaks, canvas.blank = canvas.breaks + 1, False
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol") and len(lists) > (0 if entering else 1)
            canvas.gap(2 if tag in PARAGRAPHS and not nested else 1)
        if tag in ("ul", "ol"):
            lists.append([tag, 0]) if entering else lists.pop()
            canvas.depth += 1 if entering else -1
        elif tag == "li" and entering and lists:
            lists[-1][1] += 1
            canvas.marker = f"{lists[-1][1]}. " if lists[-1][0] == "ol" else "- "
        elif tag == "pre":
            verbatim += 1 if entering else -1
        elif tag == "table":
            if entering:
                tables.append([])
                canvases.append(Canvas())
            else:
                loose, rows = canvases.pop().text(), tables.pop()
                for part in filter(None, (loose, _table_text(rows))):
                    for line in part.split("\n"):
                        canvases[-1].gap(1)
                        if line:
                            canvases[-1].put(line)
                canvases[-1].gap(2)
        elif tag == "tr" and tables and entering:
            tables[-1].append([])
        elif tag in ("td", "th") and tables:
            if entering:
                canvases.append(Canvas())
            else:
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append((canvases.pop().text(), *node.span))
    return canvases[0].text()


@F.pandas_udf(StringType())
def page_text(html: pd.Series) -> pd.Series:
    return pd.Series([None if h is None else visible_text(h) for h in html], dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of ``pages(page_id, url, html)``.

    A null page has a null text; one without visible text, an empty one. Broken markup is read
    as far as it can be. Repeated rows are each returned.
    """
    return pages.select("page_id", "url", page_text("html").alias("text"))
