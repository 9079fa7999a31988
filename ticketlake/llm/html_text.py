"""The visible text of HTML pages, laid out as a reader sees it.

A page becomes a tree: tags that HTML lets authors leave out are implied, void
elements never hold anything, and what stands between a table's cells goes before
the table, as in browsers.  The tree is then rendered: blocks on
lines of their own, list items with their marks, and table cells in aligned
columns, also where cells span several rows or columns.  Long cells are wrapped, so
columns stay narrow and a page's text grows with the page.  Scripts, styles, and whatever is marked as hidden are left out; all
other text stays, navigation and footers included.
"""

from __future__ import annotations

import re
import textwrap
from bisect import bisect_left
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"datalist", "head", "noscript", "script", "style", "template", "title"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
          "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "ul"}
#: Blocks with an empty line before and after.
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}
#: A start tag ends the open elements named here, up to the nearest element of the second set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
BETWEEN_CELLS = {"table", "tr"} | ROW_GROUPS
#: A part of a table ends all open elements up to the nearest one named here.
PLACES = {
    "td": {"tr", "table"} | ROW_GROUPS, "th": {"tr", "table"} | ROW_GROUPS, "tr": {"table"} | ROW_GROUPS,
    "thead": {"table"}, "tbody": {"table"}, "tfoot": {"table"}, "caption": {"table"}, "colgroup": {"table"},
    "col": {"colgroup", "table"},
}
#: All that these elements can hold; anything else ends them.
HOLDS = {
    "head": {"base", "link", "meta", "noscript", "script", "style", "template", "title"}, "colgroup": {"col", "template"},
}
#: An end tag ends the nearest element of its name, but none outside these; other tags' wall is the table.
WALLS = {"table": set(), "body": set(), "html": set(), "li": {"ul", "ol", "menu", "table"}}
#: Cells beside others are wrapped at spaces to lines of this many characters.
CELL_WIDTH = 60
#: Most blanks in front of a cell; what stands further right, behind empty cells, is no longer aligned.
MAX_BLANKS = 240
#: The largest spans that HTML allows.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534
_HIDDEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")


class _Node:
    """An element; ``lines`` is the finished layout of a table."""

    __slots__ = ("tag", "children", "hidden", "values", "lines")

    def __init__(self, tag: str, hidden: bool = False, values: dict | None = None) -> None:
        self.tag, self.hidden, self.values, self.children, self.lines = tag, hidden, values, [], []

    def number(self, name: str, default: int | None) -> int | None:
        found = _NUMBER.match((self.values or {}).get(name) or "")
        return int(found[1]) if found else default


class _Tree(HTMLParser):
    """``open`` holds the open elements, ``places`` where those of each name stand in it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)

    def _push(self, node: _Node) -> None:
        self.places[node.tag].append(len(self.open))
        self.open.append(node)

    def _cut(self, at: int) -> None:
        """End the open elements from ``at`` on."""
        while len(self.open) > at:
            self.places[self.open.pop().tag].pop()

    def _nearest(self, tags: set[str]) -> int:
        """Where the innermost open element of ``tags`` stands, or 0."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _close(self, tags: set[str], within: set[str]) -> None:
        # Several may be open: go on to the outermost one.
        while (at := self._nearest(tags)) and at > self._nearest(within):
            self._cut(at)

    def _add(self, item: _Node | str) -> None:
        """Put ``item`` into the open element, or before the table if it stands between a table's cells."""
        if self.open[-1].tag in BETWEEN_CELLS and (isinstance(item, str) or item.tag not in PLACES):
            at = len(self.open) - 1
            while self.open[at].tag in BETWEEN_CELLS - {"table"}:
                at -= 1
            if self.open[at].tag == "table":
                # An open table is the last child of its parent.
                self.open[at - 1].children.insert(-1, item)
                return
        self.open[-1].children.append(item)

    def _make_room(self, tag: str) -> None:
        """End the elements that cannot hold ``tag``, and begin the row that a cell needs."""
        if self.open[-1].tag in HOLDS and tag not in HOLDS[self.open[-1].tag]:
            self._cut(len(self.open) - 1)
        if tag in PLACES:
            if at := self._nearest(PLACES[tag]):
                self._cut(at + 1)
                if tag in ("td", "th") and self.open[at].tag != "tr":
                    self._push(_Node("tr"))
                    self.open[at].children.append(self.open[-1])
        elif tag == "table" and self.open[-1].tag in BETWEEN_CELLS:
            # Only a cell can hold another table.
            self.handle_endtag("table")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._make_room(tag)
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        elif tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"} | {"td", "th"})
        values = dict(attrs)
        hidden = tag in UNSEEN or "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style") or ""))
        node = _Node(tag, hidden, values if tag in ("ol", "li", "td", "th") else None)
        # A form between a table's cells holds nothing: the cells go on in their row.
        holds = tag not in VOID and not (tag == "form" and self.open[-1].tag in BETWEEN_CELLS)
        self._add(node)
        if holds:
            self._push(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = self._nearest({tag})
        if at and at > self._nearest(WALLS.get(tag, {"table"}) - {tag}):
            self._cut(at)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._make_room("")
            self._add(data)
        else:
            self.open[-1].children.append(data)


class _Page:
    """Lines under construction; white space collapses and empty lines come singly."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, spaced: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text:
            self.put([text])
        self.gap |= spaced

    def put(self, lines: list[str]) -> None:
        if not lines:
            return
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def _cells(node: _Node) -> list[list[_Node]]:
    """The visible rows of a table, without those of tables inside it."""
    rows = []
    for child in node.children:
        if isinstance(child, _Node) and not child.hidden:
            if child.tag == "tr":
                rows.append([c for c in child.children if isinstance(c, _Node) and c.tag in ("td", "th") and not c.hidden])
            elif child.tag in ROW_GROUPS:
                rows += _cells(child)
    return rows


def _columns(rows: list[list[_Node]]) -> list[list[tuple[int, int]]]:
    """The first column of each cell and the one after its last, around the cells that reach down from rows above."""
    placed, above = [], []
    for r, row in enumerate(rows):
        above = [span for span in above if span[2] >= r]
        column, at, found, reaching = 0, 0, [], []
        for cell in row:
            while at < len(above) and above[at][0] <= column:
                column = max(column, above[at][1])
                at += 1
            end = column + min(max(cell.number("colspan", 1), 1), MAX_COLSPAN)
            last = r + min(cell.number("rowspan", 1), MAX_ROWSPAN) - 1
            if last > r and reaching and reaching[-1][1:] == [column, last]:
                reaching[-1][1] = end
            elif last > r:
                reaching.append([column, end, last])
            found.append((column, end))
            column = end
        placed.append(found)
        if reaching:
            above = sorted(above + reaching)
    return placed


def _aligned(rows: list[list[_Node]]) -> list[str]:
    """The lines of a table's rows."""
    placed = _columns(rows)
    starts = sorted({start for row in placed for start, _ in row})
    if len(starts) < 2:
        # Nothing to align: cells keep their own lines.
        return [line for row in rows for cell in row for line in _lines(cell.children)]
    texts = [[textwrap.wrap(" ".join(_lines(cell.children)), CELL_WIDTH, break_long_words=False, break_on_hyphens=False)
              for cell in row] for row in rows]
    # A column begins two blanks after the widest cell that ends before it; words wider than a cell don't count.
    ending = defaultdict(dict)
    for row, cells in zip(placed, texts):
        for (start, end), lines in zip(row, cells):
            first, width = bisect_left(starts, start), min(max(map(len, lines), default=0), CELL_WIDTH)
            cells_ending = ending[bisect_left(starts, end)]
            cells_ending[first] = max(width, cells_ending.get(first, 0))
    offsets = [0]
    for column in range(1, len(starts)):
        offsets.append(max([offsets[-1], *(offsets[first] + width + 2 for first, width in ending[column].items())]))
    out = []
    for row, cells in zip(placed, texts):
        parts, sizes = defaultdict(list), defaultdict(int)
        for (start, _), lines in zip(row, cells):
            offset = offsets[bisect_left(starts, start)]
            for i, text in enumerate(lines):
                blanks = min(max(offset - sizes[i], 2 if sizes[i] else 0), MAX_BLANKS)
                parts[i].append(" " * blanks + text)
                sizes[i] += blanks + len(text)
        out += ["".join(parts[i]) for i in sorted(parts)]
    return out


def _lay_out_tables(root: _Node) -> None:
    """Give every visible table its ``lines``, inner tables first."""
    tables, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag == "table":
            tables.append(node)
        stack += [c for c in node.children if isinstance(c, _Node) and not c.hidden]
    for table in reversed(tables):
        page = _Page()
        for child in table.children:
            if not (isinstance(child, _Node) and child.tag in ROW_GROUPS | {"tr", "colgroup"}):
                _render(page, [child])
                page.end_line()
        page.put(_aligned(_cells(table)))
        table.lines = page.lines


def _render(page: _Page, children: list) -> None:
    """Walk the tree with a stack of its own, so deep nesting is no limit."""
    stack: list = [iter(children)]
    after: list = [None]
    counts: list[int | None] = []
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            tag = after.pop()
            if tag in BLOCKS:
                page.end_line(tag in SPACED)
            if tag in ("ol", "ul", "menu"):
                counts.pop()
        elif isinstance(child, str):
            page.write(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            page.end_line()
        elif child.tag == "pre":
            page.end_line(True)
            page.put("".join(_texts(child)).strip("\n").split("\n"))
            page.gap = True
        elif child.tag == "table":
            page.end_line(True)
            page.put(child.lines)
            page.gap = True
        else:
            if child.tag in BLOCKS:
                page.end_line(child.tag in SPACED and not (child.tag in ("ol", "ul", "menu") and counts))
            if child.tag in ("ol", "ul", "menu"):
                counts.append(child.number("start", 1) if child.tag == "ol" else None)
            elif child.tag == "li":
                number = child.number("value", counts[-1]) if counts and counts[-1] is not None else None
                page.line.append("  " * (len(counts) - 1) + ("- " if number is None else f"{number}. "))
                if number is not None:
                    counts[-1] = number + 1
            elif child.tag in ("td", "th", "option"):
                page.write(" ")
            stack.append(iter(child.children))
            after.append(child.tag)


def _texts(node: _Node) -> list[str]:
    out, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif not item.hidden:
            out += ["\n"] * (item.tag == "br")
            stack += reversed(item.children)
    return out


def _lines(children: list) -> list[str]:
    page = _Page()
    _render(page, children)
    page.end_line()
    return page.lines


def visible_text(html: str | None) -> str:
    """The text of one page; null, empty and all-hidden pages give an empty text.  Long pages are read whole."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _lay_out_tables(tree.root)
    return "\n".join(_lines(tree.root.children))


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``html_col`` in place of it.

    Another column named ``out_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, out_col)]

    def extract(batches):
        for batch in batches:
            texts = [visible_text(html.as_py()) for html in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, out_col])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema]
    return pages.select(*kept, html_col).mapInArrow(extract, ", ".join([*fields, f"`{out_col}` string"]))
