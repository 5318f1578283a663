"""Cells and links of landed HTML pages.

HTML is the one input that Spark's built-in functions cannot read (its
``xpath`` needs well-formed XML), so a small stdlib ``html.parser`` helper
runs inside ``mapInArrow``: each task streams pages through it and emits one row per page, in
which nested arrays hold its tables or links beside the page's other columns. Everything after that
(table choice, line items, periods) is ordinary DataFrame work on those arrays, and no join is
needed to put a table back together. A page that cannot be parsed comes back with an ``error`` and
stops nothing.

Parsing rules, close to what browsers and common table readers do:

* elements styled ``display:none`` are skipped with everything inside them,
  so a hidden table gets no number and a hidden row no row number;
* tables are numbered from 0 in document order of their start tags, nested
  tables included; a nested table's text also counts in the outer cell;
* a table's header is its ``thead`` rows, or else its leading rows made only
  of ``th`` cells; the other rows are body rows, numbered from 0;
* ``colspan`` (up to 1,000, as in browsers) and ``rowspan`` repeat the cell's text over every slot,
  within the cell's section;
* links count in hidden elements as well;
* an end tag without its start in the same cell is ignored;
* cell text is kept as written (entities decoded); jobs collapse or strip
  white space as they need;
* missing end tags of cells and rows are implied by the next cell or row.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
         "meta", "param", "source", "track", "wbr"}
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
_SKIP_TEXT = {"script", "style"}
_TITLE = re.compile(r"<title[^>]*>(.*?)</title>", re.I | re.S)


# Open elements that the start of another one ends, as far as they belong to the same table.
_CELLS = {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot"}
_ENDS = {"td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"}} | dict.fromkeys(_SECTIONS, _CELLS | _SECTIONS | {"tr"})


class _Table:
    def __init__(self, number: int):
        self.number = number
        # (section, number of the section, cells) of each row
        self.rows: list[tuple[str, int, list[tuple[bool, str, int, int]]]] = []
        self.row: list | None = None
        self.section = ""
        self.section_no = 0
        self.cell: list | None = None  # [is_th, text parts, colspan, rowspan]

    def open_section(self, name: str):
        self.close_row()
        self.section = name
        self.section_no += 1

    def open_row(self):
        self.close_row()
        self.row = []
        self.rows.append((self.section, self.section_no, self.row))

    def close_cell(self):
        if self.cell is not None:
            cell, self.cell = self.cell, None
            if self.row is None:
                self.open_row()
            is_th, parts, cs, rs = cell
            self.row.append((is_th, "".join(parts), cs, rs))

    def close_row(self):
        self.close_cell()
        self.row = None


def _span(v: str | None, most: int) -> int:
    try:
        return min(max(int(v), 1), most) if v is not None else 1
    except ValueError:
        return 1


class PageParser(HTMLParser):
    """Collects the tables and links of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool]] = []  # open elements: tag, td of class ctg
        self.hidden_depth = 0  # depth in ``stack`` where hiding started, 0 = visible
        self.tables: list[_Table] = []
        self.open_tables: list[_Table] = []
        self.links: list[list] = []  # [href, text parts, inside a td of class ctg]
        self.open_link: list | None = None
        self.skip_text = 0

    def parse_marked_section(self, i, report=1):
        """``<![...]>`` has no meaning in a page: browsers skip it up to the next '>'."""
        return self.parse_bogus_comment(i)

    def _within_table(self, tags: set[str]) -> int | None:
        """Index of the outermost open element of ``tags`` in the innermost open table."""
        found = None
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == "table":
                break
            if self.stack[k][0] in tags:
                found = k
        return found

    def _pop_from(self, index: int):
        while len(self.stack) > index:
            depth = len(self.stack)
            tag, _ = self.stack.pop()
            if tag == "a":
                self.open_link = None
            if not self.hidden_depth:
                self._close(tag)
            elif depth == self.hidden_depth:
                self.hidden_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            return
        a = dict(attrs)
        if tag in _ENDS and (k := self._within_table(_ENDS[tag])) is not None:
            self._pop_from(k)
        self.stack.append((tag, tag == "td" and "ctg" in (a.get("class") or "").split()))
        if tag == "a":  # links count in hidden elements as well
            self.open_link = [a.get("href") or "", [], any(ctg for _, ctg in self.stack)]
            self.links.append(self.open_link)
        if self.hidden_depth:
            return
        if _HIDDEN.search(a.get("style") or ""):
            self.hidden_depth = len(self.stack)
            return
        if tag in _SKIP_TEXT:
            self.skip_text += 1
        t = self.open_tables[-1] if self.open_tables else None
        if tag == "table":
            self.open_tables.append(_Table(len(self.tables)))
            self.tables.append(self.open_tables[-1])
        elif t is not None and tag in _SECTIONS:
            t.open_section(tag)
        elif t is not None and tag == "tr":
            t.open_row()
        elif t is not None and tag in _CELLS:
            t.close_cell()
            t.cell = [tag == "th", [], _span(a.get("colspan"), 1_000), _span(a.get("rowspan"), 65_534)]

    def handle_endtag(self, tag):
        """Close the innermost open ``tag``, unless it lies outside the open cell or table."""
        limits = {"table"} if tag in _ENDS else _CELLS | {"table"}
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                self._pop_from(k)
                return
            if tag != "table" and self.stack[k][0] in limits:
                return

    def _close(self, tag):
        if tag in _SKIP_TEXT:
            self.skip_text = max(0, self.skip_text - 1)
        t = self.open_tables[-1] if self.open_tables else None
        if t is None:
            return
        if tag == "table":
            t.close_row()
            self.open_tables.pop()
        elif tag in _CELLS:
            t.close_cell()
        elif tag == "tr":
            t.close_row()
        elif tag in _SECTIONS:
            t.open_section("")

    def handle_data(self, data):
        if self.skip_text:
            return
        if self.open_link is not None:
            self.open_link[1].append(data)
        if self.hidden_depth:
            return
        for t in self.open_tables:
            if t.cell is not None:
                t.cell[1].append(data)

    def finish(self):
        self.close()
        self._pop_from(0)


def _grid(rows):
    """Expand spans: rows of (section, its number, cells) to (row, col, is_th, text) slots.

    A span of rows ends with its section.
    """
    last = {number: r for r, (_, number, _) in enumerate(rows)}
    taken: dict[tuple[int, int], tuple[bool, str]] = {}
    out = []
    for r, (_, number, cells) in enumerate(rows):
        c = 0
        for is_th, text, cs, rs in cells:
            while (r, c) in taken:
                c += 1
            for dr in range(min(rs, last[number] - r + 1)):
                for dc in range(cs):
                    taken[(r + dr, c + dc)] = (is_th, text)
            c += cs
    for (r, c), (is_th, text) in taken.items():
        out.append((r, c, is_th, text))
    out.sort()
    return out


def table_cells(body: str) -> list[tuple[int, str, int, int, bool, str]]:
    """All cells of a page: (table_no, part, row_no, col_no, is_th, text).

    ``part`` is 'header' or 'body'; rows are numbered within their part.
    """
    p = PageParser()
    p.feed(body)
    p.finish()
    out = []
    for t in p.tables:
        rows = [r for r in t.rows if r[2]]
        if not rows:
            continue
        slots = _grid(rows)
        by_row: dict[int, list] = {}
        for r, c, is_th, text in slots:
            by_row.setdefault(r, []).append((c, is_th, text))
        if any(sec == "thead" for sec, _, _ in rows):
            header = {i for i, (sec, _, _) in enumerate(rows) if sec == "thead"}
        else:
            header = set()
            for i in range(len(rows)):
                if by_row.get(i) and all(th for _, th, _ in by_row[i]):
                    header.add(i)
                else:
                    break
        h = b = 0
        for i in range(len(rows)):
            if i in header:
                part, n = "header", h
                h += 1
            else:
                part, n = "body", b
                b += 1
            for c, is_th, text in by_row.get(i, []):
                out.append((t.number, part, n, c, is_th, text))
    return out


def page_links(body: str) -> list[tuple[int, str, str, bool]]:
    """All links of a page: (link_no, href, text, inside a td of class ctg).

    Text is the link's raw text; callers clean it.
    """
    p = PageParser()
    p.feed(body)
    p.finish()
    return [(i, href, "".join(parts), ctg) for i, (href, parts, ctg) in enumerate(p.links)]


def page_tables(body: str) -> list[dict]:
    """All tables of a page, each as rows of texts by column; a slot without a cell is None."""
    tables: dict[int, dict] = {}
    for number, part, row, col, _, text in table_cells(body):
        rows = tables.setdefault(number, {"table_no": number, "header": [], "body": []})[part]
        rows.extend([] for _ in range(row + 1 - len(rows)))
        rows[row].extend([None] * (col - len(rows[row])))
        rows[row].append(text)
    return list(tables.values())


_ROWS = pa.list_(pa.list_(pa.string()))
_TABLES = pa.list_(pa.struct([("table_no", pa.int32()), ("header", _ROWS), ("body", _ROWS)]))
_LINKS = pa.list_(pa.struct([("link_no", pa.int32()), ("href", pa.string()), ("text", pa.string()), ("in_ctg", pa.bool_())]))
TABLES = "array<struct<table_no: int, header: array<array<string>>, body: array<array<string>>>>"
LINKS = "array<struct<link_no: int, href: string, text: string, in_ctg: boolean>>"
PAGES_AT_ONCE = 16


def _parsed(pages: DataFrame, parse: Callable[[str], list], name: str, ddl: str, kind: pa.DataType) -> DataFrame:
    """``pages`` with ``name``, what ``parse`` finds in the body, and ``error`` in place of ``body``."""
    kept = [f for f in pages.schema if f.name != "body"]
    schema = StructType([*kept, StructField(name, DataType.fromDDL(ddl)), StructField("error", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                found, errors = [], []
                for body in batch["body"].to_pylist():
                    try:
                        found.append(parse(body or ""))
                        errors.append(None)
                    except Exception as e:  # whatever is wrong with a page, the others go on
                        found.append(None)
                        errors.append(f"{type(e).__name__}: {e}")
                yield pa.RecordBatch.from_arrays(
                    [*(batch[f.name] for f in kept), pa.array(found, kind), pa.array(errors, pa.string())],
                    names=[*(f.name for f in kept), name, "error"])

    return pages.select(*[f.name for f in kept], "body").mapInArrow(run, schema)


def _titles_batches(batches):
    for batch in batches:
        found = [_TITLE.search(body or "") for body in batch.column("body").to_pylist()]
        titles = [html.unescape(m[1]) if m else "" for m in found]
        yield pa.RecordBatch.from_arrays([batch.column("ticker"), pa.array(titles, pa.string())],
                                         names=["ticker", "title"])


# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def html_tables(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` with ``tables`` and ``error`` in place of ``body``. One of the two is NULL."""
    return _parsed(pages, page_tables, "tables", TABLES, _TABLES)


def html_links(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` with ``links`` and ``error`` in place of ``body``. One of the two is NULL."""
    def links(body: str) -> list[dict]:
        return [dict(zip(("link_no", "href", "text", "in_ctg"), x)) for x in page_links(body)]

    return _parsed(pages, links, "links", LINKS, _LINKS)


def html_titles(pages: DataFrame) -> DataFrame:
    """``ticker`` and ``title`` of every page in ``pages`` (ticker, body): the text of its first
    <title> element with entities decoded, '' when there is none."""
    return pages.select("ticker", "body").mapInArrow(_titles_batches, "ticker string, title string")
