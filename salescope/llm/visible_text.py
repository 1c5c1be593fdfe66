"""The visible text of web pages, laid out roughly as a browser shows it."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = frozenset("head script style template noscript title datalist object audio video canvas iframe desc metadata annotation annotation-xml".split())
#: Elements that can stand in a head; any other, and text, ends it.
HEAD_CONTENT = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure form fieldset".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption center dd details dialog div dt figcaption footer header html legend li main nav "
    "optgroup option search section summary tbody td text tfoot th thead tr mtr".split()
)
#: Blocks whose rows are laid out by the table around them.
TABLE_PARTS = frozenset("table tbody thead tfoot tr".split())
#: Open elements that a start tag ends, as far up as the elements named second.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
ENDS |= {tag: ENDS["tbody"] for tag in ("thead", "tfoot")}
NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")
SPACE = re.compile(r"[ \t\n\r\f]+")
#: Characters up to which a cell widens its column.
WIDEST_CELL = 1000


def number(text: str | None, default: int) -> int:
    """The whole number that an attribute begins with."""
    found = NUMBER.match(text or "")
    return int(found[1]) if found else default


@dataclass
class Cell:
    """Finished lines of a table cell, and how many columns and rows it covers."""

    lines: list[str]
    columns: int = 1
    rows: int = 1


@dataclass
class Block:
    """Finished lines of a block element, and the line being filled."""

    tag: str
    widest: int | None
    preformatted: bool = False
    items: int = 0
    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    rows: list[list[Cell]] = field(default_factory=list)

    def end_line(self, keep_empty: bool = False) -> None:
        text = "".join(self.line)
        text = text if self.preformatted else text.strip(" ")
        if text or keep_empty:
            self.place_rows()
            self.lines.extend(text.split("\n"))
        self.line.clear()

    def place_rows(self) -> None:
        """Lay out rows that no table holds, below what is there."""
        if self.rows and self.tag not in TABLE_PARTS:
            self.lines.extend(aligned(self.rows, self.widest))
            self.rows.clear()

    def add(self, lines: list[str], apart: bool) -> None:
        """Put a finished block below what is there, after an empty line if it stands apart."""
        self.end_line()
        self.place_rows()
        if apart and self.lines and self.lines[-1]:
            self.lines.append("")
        self.lines.extend(lines)
        if apart and lines:
            self.lines.append("")


@dataclass
class Open:
    """An element that has not ended yet."""

    tag: str
    block: Block
    attrs: dict[str, str | None] = field(default_factory=dict)
    #: Not laid out at all, with everything inside.
    removed: bool = False
    #: Keeps its place but shows nothing; elements inside can be visible again.
    unseen: bool = False
    preformatted: bool = False
    in_item: bool = False
    #: Details that are closed: only their first summary shows.
    folded: bool = False


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Each row's cells with the columns they begin in, beside cells that reach down from rows above."""
    covered: dict[int, int] = {}
    found = []
    for i, row in enumerate(rows):
        at, cells = 0, []
        for cell in row:
            while covered.get(at, 0) > i:
                at += 1
            cells.append((at, cell))
            if cell.rows > 1:
                covered.update(dict.fromkeys(range(at, at + cell.columns), i + cell.rows))
            at += cell.columns
        found.append(cells)
    return found


def aligned(rows: list[list[Cell]], widest: int | None) -> list[str]:
    """Table rows as lines whose cells begin in the same place in each column."""
    table = placed(rows)
    columns = sorted({at for row in table for at, _ in row})
    widths = [0] * len(columns)
    wide = []
    for row in table:
        for at, cell in row:
            first, end = bisect_left(columns, at), bisect_left(columns, at + cell.columns)
            width = max((len(line) for line in cell.lines if widest is None or len(line) <= widest), default=0)
            if end - first > 1:
                wide.append((first, end, width))
            else:
                widths[first] = max(widths[first], width)
    for first, end, width in wide:
        widths[end - 1] += max(0, width - sum(widths[first:end]) - 2 * (end - first - 1))
    begins = dict(zip(columns, accumulate((width + 2 for width in widths), initial=0)))
    lines = []
    for row in table:
        for k in range(max((len(cell.lines) for _, cell in row), default=0)):
            parts, length = [], 0
            for at, cell in row:
                if k < len(cell.lines) and cell.lines[k]:
                    gap = max(begins[at] - length, 2 if length else 0)
                    parts += [" " * gap, cell.lines[k]]
                    length += gap + len(cell.lines[k])
            lines.append("".join(parts).rstrip())
    return lines


class Layout(HTMLParser):
    """Builds the element tree with implied tags, and lays each block out as it ends."""

    def __init__(self, widest_cell: int | None = WIDEST_CELL) -> None:
        super().__init__(convert_charrefs=True)
        self.widest = widest_cell
        self.open = [Open("", Block("", widest_cell))]

    def _end(self, tags: set[str], limit: set[str]) -> None:
        """End the outermost open element of ``tags`` that is inside the nearest of ``limit``."""
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in limit:
                break
            if self.open[i].tag in tags:
                found = i
        while found is not None and len(self.open) > found:
            self._close()

    def _close(self) -> None:
        element = self.open.pop()
        block, outer = element.block, self.open[-1].block
        if block is outer:
            return
        block.end_line()
        if element.tag not in ("td", "th") and outer.tag in TABLE_PARTS and block.tag not in TABLE_PARTS and not element.removed:
            outer.rows.extend(block.rows)
            block.rows.clear()
        block.place_rows()
        while block.lines and not block.lines[-1]:
            block.lines.pop()
        lines = block.lines
        if element.tag == "table":
            lines = lines + aligned(block.rows, self.widest)
        if element.removed:
            return
        if element.tag in TABLE_PARTS and outer.tag not in TABLE_PARTS:
            outer.end_line()
        if element.tag in ("td", "th"):
            columns, rows = (number(element.attrs.get(name), 1) for name in ("colspan", "rowspan"))
            outer.rows.append([Cell(lines, min(max(columns, 1), 1000), rows if rows > 0 else 1 << 16)])
        elif element.tag == "tr":
            outer.rows.append([cell for row in block.rows for cell in row])
            outer.lines.extend(lines)
        elif element.tag in ("tbody", "thead", "tfoot"):
            for i, row in enumerate(block.rows):
                for cell in row:
                    cell.rows = min(cell.rows, len(block.rows) - i)
            outer.rows.extend(block.rows)
            outer.lines.extend(lines)
        else:
            if element.tag == "li":
                outer.items = number(element.attrs.get("value"), outer.items + 1)
                mark = f"{outer.items}. " if outer.tag == "ol" else "- "
                shown = not element.unseen
                lines = [(mark if i == 0 and shown else " " * len(mark) if line else "") + line for i, line in enumerate(lines)]
            nested = element.tag in ("ul", "ol") and element.in_item
            outer.add(lines, element.tag in PARAGRAPHS and not nested)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self._close()
        if tag in BLOCKS and tag not in ("html", "body", "text", "mtr"):
            self._end({"p"}, {"table", "td", "th", "li", "blockquote", "div"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        outer = self.open[-1]
        if tag in VOID:
            if tag == "br" and not (outer.removed or outer.unseen or outer.folded):
                outer.block.end_line(keep_empty=True)
            elif tag == "hr":
                outer.block.end_line()
            return
        if tag in ("td", "th") and outer.tag != "tr":
            self.handle_starttag("tr", [])
            outer = self.open[-1]
        if tag == "mtd" and outer.block.line and not (outer.removed or outer.unseen):
            outer.block.line.append(" ")
        given = dict(attrs)
        style = given.get("style") or ""
        removed = outer.removed or outer.folded or tag in INVISIBLE or "hidden" in given or bool(NO_DISPLAY.search(style))
        if outer.folded and tag == "summary" and "summary" not in outer.attrs:
            outer.attrs["summary"] = None
            removed = outer.removed
        visibility = VISIBILITY.findall(style)
        unseen = visibility[-1].lower() != "visible" if visibility else outer.unseen
        preformatted = outer.preformatted or tag in ("pre", "textarea")
        block = outer.block
        if tag in BLOCKS:
            block = Block(tag, self.widest, preformatted, number(given.get("start"), 1) - 1 if tag == "ol" else 0)
        folded = tag == "details" and "open" not in given
        self.open.append(Open(tag, block, given, removed, unseen, preformatted, outer.in_item or tag == "li", folded))

    def handle_endtag(self, tag: str) -> None:
        limit = {"table"} if tag != "table" and tag in BLOCKS else {"td", "th"} if tag not in BLOCKS else set()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self._close()
                return
            if self.open[i].tag in limit:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self._close()
        element = self.open[-1]
        if element.removed or element.unseen or element.folded:
            return
        line = element.block.line
        if element.preformatted:
            line.append(data.removeprefix("\n") if element.tag == "pre" and not line and not element.block.lines else data)
            return
        data = SPACE.sub(" ", data)
        if data[0] == " " and (not line or line[-1].endswith(" ")):
            data = data[1:]
        if data:
            line.append(data)

    def text(self) -> str:
        while len(self.open) > 1:
            self._close()
        root = self.open[0].block
        root.end_line()
        root.place_rows()
        return "\n".join(root.lines).strip("\n")


def render(html: str | None, widest_cell: int | None = WIDEST_CELL) -> str:
    """The visible text of one page."""
    layout = Layout(widest_cell)
    layout.feed(html or "")
    layout.close()
    return layout.text()


def _rendered(widest_cell: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [render(page.as_py(), widest_cell) for page in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return run


def extract_text(pages: DataFrame, widest_cell: int | None = WIDEST_CELL) -> DataFrame:
    """All text that a browser would show of each page, with its layout.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row
    per input row: ``page_id``, ``url`` and ``text``. Blocks are on lines of their own with an
    empty line around paragraphs, list items carry their mark and are indented by level, and
    table cells are aligned in columns, also beside cells that cover several columns or rows.
    A cell's line of more than ``widest_cell`` characters does not widen its column, which
    bounds the spaces added to a page; with None every line does. Preformatted text keeps its
    line breaks. Tags that HTML lets authors leave out are implied. Formulas and the labels of
    drawings are text too. Scripts, styles, the head, comments, the content of closed details
    and elements hidden by attribute or inline style are left out. A null or empty page has an empty text, and an empty table gives no rows.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_rendered(widest_cell), "page_id long, url string, text string")
