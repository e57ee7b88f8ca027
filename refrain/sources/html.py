"""Tables of stored HTML pages.

Stored pages are messy (unclosed ``<br>``, entities, nested tags), so the
JVM's XML functions cannot read them. Each page is parsed by a small
``html.parser`` helper inside ``mapInPandas``: Spark spreads the pages over
tasks in Arrow batches, and the helper only turns one page into plain table
cells. Everything after that (choosing fetches, decoding codes, exploding
rows) is done by the calling job in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass
class Cell:
    tag: str
    attrs: dict[str, str]
    parts: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.parts).strip()


@dataclass
class Row:
    section: str | None
    attrs: dict[str, str]
    cells: list[Cell] = field(default_factory=list)


@dataclass
class Table:
    classes: list[str]
    rows: list[Row] = field(default_factory=list)


class _TableParser(HTMLParser):
    """Collects every table with its rows and cells; nested tables stay separate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[Table] = []
        self._stack: list[tuple[Table, str | None, Row | None, Cell | None]] = []

    def _top(self):
        return self._stack[-1] if self._stack else None

    def handle_starttag(self, tag, attrs):
        values = {k.lower(): (v if v is not None else "") for k, v in attrs}
        if tag == "table":
            table = Table(classes=values.get("class", "").split())
            self.tables.append(table)
            self._stack.append((table, None, None, None))
            return
        top = self._top()
        if top is None:
            return
        table, section, row, cell = top
        if tag in ("thead", "tbody", "tfoot"):
            self._stack[-1] = (table, tag, None, None)
        elif tag == "tr":
            row = Row(section=section, attrs=values)
            table.rows.append(row)
            self._stack[-1] = (table, section, row, None)
        elif tag in ("td", "th"):
            if row is None:
                row = Row(section=section, attrs={})
                table.rows.append(row)
            cell = Cell(tag=tag, attrs=values)
            row.cells.append(cell)
            self._stack[-1] = (table, section, row, cell)
        elif tag == "a" and cell is not None and "href" in values:
            cell.links.append(values["href"])

    def handle_endtag(self, tag):
        top = self._top()
        if top is None:
            return
        table, section, row, cell = top
        if tag == "table":
            self._stack.pop()
        elif tag in ("thead", "tbody", "tfoot"):
            self._stack[-1] = (table, None, None, None)
        elif tag == "tr":
            self._stack[-1] = (table, section, None, None)
        elif tag in ("td", "th"):
            self._stack[-1] = (table, section, row, None)

    def handle_data(self, data):
        top = self._top()
        if top is not None and top[3] is not None:
            top[3].parts.append(data)


def parse_tables(html: str | None) -> list[Table]:
    """Every table of a page in document order (empty for NULL or table-less pages)."""
    if not html:
        return []
    parser = _TableParser()
    parser.feed(html)
    parser.close()
    return parser.tables


def tables_with_class(html: str | None, css_class: str) -> list[Table]:
    return [t for t in parse_tables(html) if css_class in t.classes]
