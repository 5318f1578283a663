"""Pages that cannot be read fail alone, and unchanged pages are parsed once. All pages are made up for the test."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from finpanel.operators import universe
from finpanel.operators.reported import reported_failures
from finpanel.operators.summary import latest_summaries, summary_line_items
from finpanel.sources import html
from finpanel.sources.tables import Tables

AT = dt.datetime(2025, 9, 30, 12, tzinfo=dt.timezone.utc)


def summary_page(roe, extra=""):
    return (f"<p>{extra}<table><thead><tr><th rowspan=2>x<th colspan=2>Annual<th>Net Quarter</tr><tr><th>2023/12<th>2024/12<th>2024/12</tr></thead>"
            f"<tr><td>ROE<td>{roe}<td>2<td>3</tr><tr><td>EPS<td>4<td>5<td>6</tr></table>")


def test_one_bad_page_gives_one_error(spark):
    def parse(body):
        if "bad" in body:
            raise AssertionError("cannot read this")
        return html.page_tables(body)

    pages = spark.createDataFrame([(1, "<table><tr><td>a</table>"), (2, "bad"), (3, None)], "fetch_id long, body string").coalesce(1)
    got = {r.fetch_id: (r.tables, r.error) for r in html._parsed(pages, parse, "tables", html.TABLES, html._TABLES).collect()}
    assert got[1][0][0].body == [["a"]] and got[1][1] is None
    assert got[2] == (None, "AssertionError: cannot read this") and got[3] == ([], None)


def test_unreadable_summary_is_a_failure_and_the_others_go_on(spark, tables_dir):
    raw = [(k, "summary", c, 1, 200, AT, summary_page(k)) for k, c in enumerate(["000001", "000002", "000003"])]
    t = Tables(spark, tables_dir(raw_pages=raw))
    summaries = latest_summaries(t.raw_pages())
    broken = F.col("ticker") == "000002"
    summaries = summaries.withColumns({"error": F.when(broken, "odd markup"), "table": F.when(~broken, F.col("table"))})
    members = spark.createDataFrame([(c, "n") for c in ("000001", "000002", "000003", "000004")], "ticker string, name string")
    got = {r.ticker: r.error for r in reported_failures(members, t.raw_pages(), summaries).collect()}
    assert got == {"000002": "summary page cannot be read: odd markup", "000004": "no summary page"}
    assert summary_line_items(summaries).select("ticker").distinct().count() == 2


def test_unknown_marked_sections_are_skipped():
    assert html.page_tables("<![foo[x]]><table><tr><td>a<![if x]>b<![endif]></td></table>") == [{"table_no": 0, "header": [], "body": [["ab"]]}]


def test_huge_spans_are_bounded():
    table, = html.page_tables("<table><tr><td colspan=100000000>x<td rowspan=100000000>y<tr><td>z</table>")
    assert [len(row) for row in table["body"]] == [1001, 1001] and table["body"][1][1000] == "y"


def test_unreadable_member_page_stops_the_refresh(spark):
    parsed = spark.createDataFrame([(1, None), (2, "odd markup")], "page_no int, error string")
    with pytest.raises(universe.UnreadablePage):
        universe.require_readable(parsed, "member_table")


def test_unchanged_pages_are_not_parsed_again(spark, tables_dir, tmp_path):
    first = [(1, "summary", "000001", 1, 200, AT, summary_page(1)), (2, "summary", "000002", 1, 200, AT, summary_page(2)),
             (3, "summary", "000003", 1, 200, AT, "no table"), (4, "summary", "000004", 1, 200, AT, None)]
    later = AT + dt.timedelta(days=1)
    second = first + [(5, "summary", "000001", 1, 200, later, summary_page(1)), (6, "summary", "000002", 1, 200, later, summary_page(9))]
    folder = str(tmp_path / "parsed")
    schema = Tables(spark, tables_dir()).raw_pages().schema

    def run(rows):
        raw = spark.createDataFrame(rows, schema)
        got = sorted(map(tuple, latest_summaries(raw, folder).collect()), key=repr)
        assert got == sorted(map(tuple, latest_summaries(raw).collect()), key=repr) and len(got) == 4
        return sum(spark.read.parquet(f).count() for f in glob.glob(f"{folder}/*/*.parquet"))

    assert run(first) == 4
    assert run(second) == 5


def test_sector_is_that_of_the_first_row(spark, tables_dir):
    page = ("<table><tr><th>Symbol<th>Sector</tr><tr><td>a.b<td> Health \n Care<tr><td>C<td></tr><tr><td>A.B<td>Other</table>")
    plain = "<table><tr><th>Symbol</tr><tr><td>D<tr><td>C</table>"
    t = Tables(spark, tables_dir(raw_pages=[(1, "member_table", None, 1, 200, AT, page), (2, "member_table", None, 2, 200, AT, plain)]))
    assert {tuple(r) for r in universe.us_sectors(t.raw_pages()).collect()} == {("A-B", "Health Care"), ("C", ""), ("D", "")}
