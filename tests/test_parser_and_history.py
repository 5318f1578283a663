"""Odd page markup, refreshes into a new store, and the history of panel versions (all input made up)."""

import datetime as dt

from finpanel.operators import history, universe
from finpanel.plans import refresh
from finpanel.sources.html import page_links, table_cells
from finpanel.sources.store import PanelStore
from finpanel.sources.tables import PANEL_VERSIONS, RAW_PAGES, STORED_CELLS, Tables

NOW = dt.datetime(2024, 1, 1)


def texts(html):
    return [(part, row, col, text) for _, part, row, col, _, text in table_cells(html)]


def test_long_row_span_keeps_its_text():
    html = "<table><tr><td rowspan=1200>x<td>a</tr>" + "<tr><td>b</tr>" * 1199 + "</table>"
    cells = texts(html)
    assert len(cells) == 2400 and ("body", 1199, 0, "x") in cells


def test_stray_end_tag_leaves_the_table_open():
    assert texts("<div><table><tr><td>a</div></td><td>b</table></div>") == [("body", 0, 0, "a"), ("body", 0, 1, "b")]


def test_hidden_row_without_end_tag_ends_at_the_next_row():
    assert texts("<table><tr style='display:none'><td>h<tr><td>c</table>") == [("body", 0, 0, "c")]


def test_row_span_ends_with_its_section():
    html = "<table><thead><tr><th rowspan=3>H</thead><tbody><tr><td>1<td>2</table>"
    assert texts(html) == [("header", 0, 0, "H"), ("body", 0, 0, "1"), ("body", 0, 1, "2")]


def test_nested_and_hidden_member_links():
    html = ("<table><tr><td class='ctg'><table><tr><td><a href=x>A</a></table><td><a href=n>N</a>"
            "<tr style='display:none'><td class=ctg><a href=y>B</a></table>")
    assert [(h, t, c) for _, h, t, c in page_links(html)] == [("x", "A", True), ("n", "N", False), ("y", "B", True)]


def test_title_entities_are_decoded(spark):
    pages = spark.createDataFrame([(1, "profile", "000001", 1, 200, NOW, "<title> A&amp;B Foods : x</title>"),
                                   (2, "profile", "000002", 1, 200, NOW, None)], RAW_PAGES)
    assert {tuple(r) for r in universe.profile_names(pages).collect()} == {("000001", "A&B Foods"), ("000002", "")}


def records(spark):
    return spark.createDataFrame([("aaa", "Annual", dt.date(2023, 12, 31), 0.5)], "ticker string, freq string, period_end date, roe double")


def test_first_refresh_and_stopped_refresh(spark, tmp_path):
    members = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    new = spark.createDataFrame([("Annual", "ROE", "aaa", "2023", 0.5)], "freq string, ratio string, ticker string, label string, value double")
    none = spark.createDataFrame([("BBB", "B", "no table")], "ticker string, name string, error string")
    store = PanelStore(spark, str(tmp_path / "store"))
    store.prepare(spark.createDataFrame([], STORED_CELLS))  # a run that stopped before it published
    assert store.versions() == [] and store.read_latest() is None
    done = refresh._refresh(store, None, "US", members, new, records(spark), none)
    assert {tuple(r) for r in done.panel.collect()} == {("Annual", "ROE", "AAA", "2023", 0.5), ("Annual", "ROE", "BBB", "2023", None)}
    assert done.failures.count() == 1 and len(store.versions()) == 1
    assert done.summary.collect()[0].asDict() == {"freq": "Annual", "ratio": "ROE", "members": 2, "records": 1, "failures": 1,
                                                  "tickers": 2, "labels": 1, "filled": 1}
    assert history.version_changes(store.history()).select("cells", "filled", "newly_filled").collect() == [(2, 1, 1)]


def test_absent_stored_cells_read_as_empty(spark, tmp_path):
    assert Tables(spark, str(tmp_path)).stored_cells().count() == 0


def test_history_of_two_versions(spark):
    a, b = NOW, NOW + dt.timedelta(days=1)
    nan = float("nan")
    rows = [(a, "US", "Annual", "ROE", "A", "2022", 1.0), (a, "US", "Annual", "ROE", "A", "2023", nan),
            (a, "US", "Annual", "ROE", "B", "2022", 2.0), (b, "US", "Annual", "ROE", "A", "2022", 3.0),
            (b, "US", "Annual", "ROE", "A", "2023", 4.0), (b, "US", "Annual", "ROE", "C", "2022", None)]
    versions = spark.createDataFrame(rows, PANEL_VERSIONS)
    got = {tuple(r)[2:] for r in history.version_changes(versions).collect()}
    assert got == {(2, 2, 3, 2, 2, 0, 0), (2, 2, 3, 2, 1, 1, 1)}
    moved = {(r.run_at, r.ticker, r.change) for r in history.member_history(versions).collect()}
    assert moved == {(b, "B", "leaver"), (b, "C", "joiner")}
