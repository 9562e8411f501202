"""Render web pages as plain text the way a browser lays them out.

Tags build a tree with the elements that HTML implies; what a browser hides
is left out, and all other text is kept. Blocks stand on lines of their own,
lists get markers and indents, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Comments, declarations, end tags and start tags; each may run to the end of the page.
#: A comment may close at once, as in <!--> and <!--->.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|</(?P<end>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"""
    r"""|<(?P<start>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)""",
    re.S,
)
#: A name with its value in double, single or no quotes.
ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*)(?:[ \t\n\r\f]*=[ \t\n\r\f]*(?:"([^"]*)"?|'([^']*)'?|([^ \t\n\r\f>]*)))?""")
SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
NUMBER = re.compile(r"\s*(\d{1,4})")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head title script style template noscript iframe noembed noframes datalist object audio video canvas svg".split())
#: Elements that may stand in a head; any other ends it, as text does.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements in which, as in themselves, a slash at the end of a start tag closes it.
FOREIGN = ("svg", "math")
#: Elements on lines of their own, with the blank lines around them.
MARGIN = dict.fromkeys("address article aside body caption center details dd div dt fieldset figcaption figure footer form header html legend li main nav option section summary".split(), 0)
MARGIN |= dict.fromkeys("blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split(), 1)
#: Elements inside which nothing outside is closed by implication.
SCOPE = frozenset("table td th caption button ul ol dl".split())
#: Open elements that a start tag ends.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "body": ("head",)}
TABLE_PARTS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "thead": ("thead", "tbody", "tfoot"), "tbody": ("thead", "tbody", "tfoot"), "tfoot": ("thead", "tbody", "tfoot")}
#: A longer line in a cell is running text: it doesn't widen its column, and the next cell follows it.
LONG_LINE = 1000
#: Characters of text that a task hands over at a time, and one page more.
HANDED_OVER = 1 << 24


def read_attributes(rest: str) -> dict[str, str]:
    """The attributes of a start tag by name; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, double, single, bare in ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), unescape(double or single or bare))
    return found


def closes_itself(rest: str) -> bool:
    """Whether a start tag ends in a slash that is not part of a value."""
    return rest.endswith("/") and max((part.end() for part in ATTRIBUTE.finditer(rest)), default=0) < len(rest)


def is_removed(tag: str, attributes: dict[str, str], style: dict[str, str]) -> bool:
    """Whether an element is not laid out, and so nothing inside it is shown."""
    return tag in UNSEEN or "hidden" in attributes or style.get("display") == "none" or tag == "dialog" and "open" not in attributes


def read_style(attributes: dict[str, str]) -> dict[str, str]:
    """The values of ``display`` and ``visibility`` that hold for an element."""
    found = SHOWING.findall(STYLE_COMMENT.sub(" ", attributes.get("style", "")))
    return {name.lower(): value.lower() for name, value, _ in sorted(found, key=lambda d: d[2] != "")}


def number(text: str | None, default: int) -> int:
    found = NUMBER.match(text or "")
    return int(found[1]) if found else default


class Canvas:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.indents: list[str] = []
        self.marker = ""
        self.gap = 0
        self.space = False

    def write(self, text: str, kept: bool) -> None:
        if kept:
            first, *more = text.split("\n")
            self.parts.append(first)
            for line in more:
                self.end_line(True)
                self.parts.append(line)
            return
        words = SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space = True
            words = words[1:]
        if words:
            if self.space and self.parts:
                self.parts.append(" ")
            self.space = words[-1] == " "
            self.parts.append(words[:-1] if self.space else words)

    def end_line(self, always: bool = False) -> None:
        text = "".join(self.parts)
        self.parts, self.space = [], False
        if text or always:
            self.put(text)

    def put(self, line: str) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        indent = "".join(self.indents)
        if self.marker:
            indent, self.marker = indent[: -len(self.marker)] + self.marker, ""
        self.lines.append((indent + line).rstrip())

    def block(self, margin: int) -> None:
        self.end_line()
        self.gap = max(self.gap, margin)


class Element:
    """An open element and what its layout needs.

    ``unseen`` holds for all inside; what is ``veiled`` has a place but can't
    be read, and elements inside may be visible again. Of a ``shut`` element
    only the summary is shown. A table knows for how many rows each column is
    ``taken`` by a cell above.
    """

    __slots__ = ("tag", "unseen", "veiled", "kept", "shut", "count", "rows", "taken", "across", "down")

    def __init__(self, tag: str, unseen: bool = False, veiled: bool = False, kept: bool = False, shut: bool = False):
        self.tag, self.unseen, self.veiled, self.kept, self.shut = tag, unseen, veiled, kept, shut
        self.count, self.rows, self.taken, self.across, self.down = 0, None, [], 1, 1

    def add_row(self) -> None:
        self.rows.append([])
        self.taken = [max(0, n - 1) for n in self.taken]

    def add_cell(self, lines: list[str], across: int, down: int) -> None:
        """Put a cell into the first free columns of the last row."""
        row = self.rows[-1]
        while len(row) < len(self.taken) and self.taken[len(row)]:
            row.append([])
        self.taken += [0] * (len(row) + across - len(self.taken))
        self.taken[len(row) : len(row) + across] = [down] * across
        row += [lines] + [[] for _ in range(across - 1)]


class Page:
    """Builds the tree of a page and draws each element as it closes."""

    def __init__(self) -> None:
        self.canvases = [Canvas()]
        self.stack = [Element("")]
        self.scopes: list[Counter] = [Counter()]
        self.opened: Counter = Counter()
        self.tables: list[Element] = []

    def open(self, tag: str, rest: str) -> bool:
        """Add an element; tell whether what follows is inside it."""
        if self.stack[-1].tag == "head" and tag not in HEAD_PARTS:
            self.pop()
        if (tag in FOREIGN or any(self.opened[f] for f in FOREIGN)) and closes_itself(rest):
            return False
        scope = self.scopes[-1]
        if tag in MARGIN and scope["p"]:
            self.close("p")
        if tag in TABLE_PARTS:
            if not self.tables:
                return False
            self.close_cells(tag)
            if tag in ("td", "th") and self.stack[-1].tag != "tr":
                self.open("tr", "")
        for other in ENDS.get(tag, ()):
            if self.scopes[-1][other]:
                self.close(other)
        top = self.stack[-1]
        attributes = read_attributes(rest) if rest else {}
        style = read_style(attributes) if "style" in attributes else {}
        unseen = top.unseen or is_removed(tag, attributes, style)
        veiled = style["visibility"] != "visible" if "visibility" in style else top.veiled
        if top.shut:
            unseen = unseen or tag != "summary" or top.count > 0
            top.count += tag == "summary"
        canvas = self.canvases[-1]
        if tag in VOID:
            if not unseen and not veiled and tag == "br":
                canvas.end_line(True)
            elif not unseen and not veiled and tag == "hr":
                canvas.block(1)
            return False
        element = Element(tag, unseen, veiled, top.kept or tag in ("pre", "textarea"), tag == "details" and "open" not in attributes)
        self.stack.append(element)
        self.opened[tag] += 1
        self.scopes[-1][tag] += 1
        if tag in SCOPE:
            self.scopes.append(Counter())
        if tag == "table":
            element.rows = []
            self.tables.append(element)
        if unseen:
            return True
        if tag in MARGIN:
            nested = tag in ("ul", "ol") and bool(canvas.indents)
            canvas.block(0 if nested else MARGIN[tag])
        if tag == "ol":
            element.count = number(attributes.get("start"), 1) - 1
        elif tag == "li":
            top.count += 1
            marker = f"{top.count}. " if top.tag == "ol" else "* "
            canvas.indents.append(" " * len(marker))
            canvas.marker = "" if veiled else marker
        elif tag in ("blockquote", "dd"):
            canvas.indents.append("    ")
        elif tag == "tr":
            self.tables[-1].add_row()
        elif tag in ("td", "th"):
            element.across = max(1, min(number(attributes.get("colspan"), 1), 1000))
            element.down = number(attributes.get("rowspan"), 1) or 1 << 30
            self.canvases.append(Canvas())
        return True

    def close_cells(self, tag: str) -> None:
        """End the cells, rows and groups that a new part of the same table ends."""
        depth = len(self.stack) - 1
        while self.stack[depth].tag != "table":
            depth -= 1
        inside = [e.tag for e in self.stack[depth + 1 : depth + 5]]
        for at, part in enumerate(inside):
            if part in TABLE_PARTS[tag] or (part in ("tr", "td", "th", "caption") and tag not in ("td", "th")) or part == "caption":
                while len(self.stack) > depth + 1 + at:
                    self.pop()
                return

    def close(self, tag: str) -> None:
        if self.scopes[-1][tag] or (self.opened[tag] and (tag in SCOPE or tag in TABLE_PARTS or tag in ("li", "body", "html", "div"))):
            if not self.scopes[-1][tag] and tag not in SCOPE and tag not in TABLE_PARTS and self.tables:
                return
            while self.stack[-1].tag != tag:
                self.pop()
            self.pop()

    def pop(self) -> None:
        element = self.stack.pop()
        tag = element.tag
        if tag in SCOPE:
            self.scopes.pop()
        self.opened[tag] -= 1
        self.scopes[-1][tag] -= 1
        if tag == "table":
            self.tables.pop()
        if element.unseen:
            return
        canvas = self.canvases[-1]
        if tag in ("td", "th"):
            canvas.end_line()
            self.canvases.pop()
            self.tables[-1].add_cell(canvas.lines, element.across, element.down)
            return
        if tag in MARGIN:
            nested = tag in ("ul", "ol") and bool(canvas.indents)
            if tag == "pre":
                while canvas.parts and not canvas.parts[-1]:
                    canvas.parts.pop()
            if tag == "li" and canvas.marker and not canvas.parts:
                canvas.marker = ""
            canvas.block(0 if nested else MARGIN[tag])
        if tag in ("li", "blockquote", "dd"):
            canvas.indents.pop()
        elif tag == "table":
            for line in table_lines(element.rows):
                canvas.put(line)
            canvas.block(1)

    def text(self, raw: str) -> None:
        if self.stack[-1].tag == "head" and raw.strip(" \t\n\r\f"):
            self.pop()
        top = self.stack[-1]
        if not (top.unseen or top.veiled or top.shut):
            self.canvases[-1].write(unescape(raw) if "&" in raw else raw, top.kept)


def table_lines(rows: list[list[list[str]]]) -> Iterator[str]:
    """Rows of cells as lines whose columns begin at the same place.

    Columns are as wide as their widest line of up to ``LONG_LINE`` characters,
    however many rows there are. The last cell with text on a line needs no padding.
    """
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], 0, *(len(line) for line in cell if len(line) <= LONG_LINE))
    for row in rows:
        for at in range(max(map(len, row), default=0)):
            line = [cell[at] if at < len(cell) else "" for cell in row]
            while line and not line[-1].rstrip():
                line.pop()
            yield "  ".join([*(text.ljust(w) for text, w in zip(line[:-1], widths)), *line[-1:]]).rstrip()


def render(html: str) -> str:
    """All visible text of a page; markup that is cut off or misplaced is read as browsers do."""
    page, at = Page(), 0
    end = len(html)
    while at < end:
        found = MARKUP.search(html, at)
        if not found:
            page.text(html[at:])
            break
        if found.start() > at:
            page.text(html[at : found.start()])
        at = found.end()
        if found["end"]:
            page.close(found["end"].lower())
        elif found["start"]:
            tag = found["start"].lower()
            if page.open(tag, found["rest"]) and tag in RAW:
                stop = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                page.text(html[at : stop.start() if stop else end])
                at = stop.start() if stop else end
    while len(page.stack) > 1:
        page.pop()
    page.canvases[0].end_line()
    return "\n".join(page.canvases[0].lines).strip("\n")


def page_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Return ``id_col`` and ``text`` of every page.

    Null and empty pages have empty text; very long ones are read whole, and
    repeated rows give repeated texts. Further input columns are ignored.
    """
    rows = pages.select(pages[id_col].alias("id"), pages[html_col].alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, held, first = [], 0, 0
            for at, html in enumerate(batch.column(1), 1):
                texts.append(render(html.as_py() or ""))
                held += len(texts[-1])
                if held > HANDED_OVER or len(texts) == 500 or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(texts, pa.string())], names=[id_col, "text"])
                    texts, held, first = [], 0, at

    return rows.mapInArrow(run, f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, text string")
