"""HTML extraction, member lists and their thresholds."""

import datetime as dt
import random

from finpanel.operators import universe as U
from finpanel.sources.html import page_links, table_cells
from finpanel.sources.tables import Tables

AT = dt.datetime(2025, 9, 30, 12, tzinfo=dt.timezone.utc)


def test_spans_hidden_and_implied_closes():
    html = ("<table><tr><th rowspan=2>a</th><th colspan=2>B</th></tr>"
            "<tr><th>x<th>y</tr><tr style='display:none'><td>h<td>1<td>2</tr>"
            "<tr><td> r\n s <td>1<td>2</table>"
            "<table style='DISPLAY: none'><tr><td>hidden</td></tr></table>"
            "<table><tr><td>next</td></tr></table>")
    cells = table_cells(html)
    assert (0, "header", 1, 0, True, "a") in cells
    assert (0, "header", 0, 2, True, "B") in cells
    assert (0, "body", 0, 0, False, " r\n s ") in cells
    assert not any(c[5] in ("h", "hidden") for c in cells)
    assert (1, "body", 0, 0, False, "next") in cells


def test_round_trip_random_tables():
    rnd = random.Random(7)
    for _ in range(30):
        n_rows, n_cols = rnd.randint(1, 6), rnd.randint(1, 5)
        grid = [[f"v{r}_{c}{rnd.choice(['', ' &amp; x', ','])}" for c in range(n_cols)]
                for r in range(n_rows)]
        head = "".join(f"<th>h{c}</th>" for c in range(n_cols))
        body = "".join("<tr>" + "".join(f"<td>{v}</td>" for v in row) + "</tr>" for row in grid)
        cells = table_cells(f"<p>x</p><table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>")
        got = {(r, c): t for _, part, r, c, _, t in cells if part == "body"}
        want = {(r, c): v.replace("&amp;", "&") for r, row in enumerate(grid) for c, v in enumerate(row)}
        assert got == want


def test_links_know_their_cell_class():
    links = page_links('<td class="x ctg"><a href="/a?code=000001"> A  B </a></td>'
                       '<td class="other"><a href="/b">b</a></td><a href="/c">c</a>')
    assert links == [(0, "/a?code=000001", " A  B ", True), (1, "/b", "b", False),
                     (2, "/c", "c", False)]


def _listing(codes):
    cells = "".join(f'<tr><td class="ctg"><a href="/item?code={c}"> N {c} </a></td></tr>'
                    for c in codes)
    return f"<table>{cells}<tr><td class='ctg'><a href='/x?code=AB1'>bad</a></td></tr></table>"


def test_listing_stops_at_first_empty_page(spark, tables_dir):
    raw = [(1, "member_links", None, 1, 200, AT, _listing(["000001", "000002"])),
           (2, "member_links", None, 2, 200, AT, _listing(["000003", "000001"])),
           (3, "member_links", None, 3, 200, AT, "<table></table>"),
           (4, "member_links", None, 4, 200, AT, _listing(["000009"]))]
    t = Tables(spark, tables_dir(raw_pages=raw))
    pages = sorted(tuple(r) for r in U.listing_pages_used(t.raw_pages()).collect())
    assert pages == [(1, 3, 2), (2, 3, 2)]
    members = {r.ticker: r.name for r in U.kr_listing_members(t.raw_pages()).collect()}
    assert members == {"000001": "N000001", "000002": "N000002", "000003": "N000003"}


def test_cache_replaces_a_short_listing_and_names_are_filled(spark, tables_dir):
    scraped = [f"{i:06d}" for i in range(1, 180)]
    raw = [(1, "member_links", None, 1, 200, AT, _listing(scraped)),
           (2, "profile", "900001", 1, 200, AT, "<title> Cached Co : quotes</title>")]
    cache = [("1",), ("900001",), ("900001",)]
    t = Tables(spark, tables_dir(raw_pages=raw, code_cache=cache))
    members = {r.ticker: r.name for r in U.kr_members(t.raw_pages(), t.code_cache()).collect()}
    assert members == {"000001": "N000001", "900001": "Cached Co"}
    # With 180 scraped codes the listing is used as it is.
    full = U.kr_members(t.raw_pages(), t.code_cache(), min_scraped=179)
    assert full.count() == 179


def test_us_members_from_first_table_only(spark, tables_dir):
    page = ("<table><thead><tr><th>Symbol</th><th>Name</th></tr></thead><tbody>"
            "<tr><td><a href='#'> ab.c </a></td><td>x</td></tr><tr><td>ZQ\n</td><td>y</td></tr>"
            "<tr><td>ZQ</td><td>y</td></tr><tr><td> </td><td>z</td></tr></tbody></table>"
            "<table><tr><th>Symbol</th></tr><tr><td>GONE</td></tr></table>")
    t = Tables(spark, tables_dir(raw_pages=[(1, "member_table", None, 1, 200, AT, page)]))
    assert sorted(r.ticker for r in U.us_members(t.raw_pages()).collect()) == ["AB-C", "ZQ"]
