"""Hand-worked cases for derived ratios, reported ratios and the merge."""

import datetime as dt
import math
from zoneinfo import ZoneInfo

from finpanel.operators import panel as P
from finpanel.operators.ratios import derived_ratio_records
from finpanel.plans.refresh import reported_batch
from finpanel.sources.tables import Tables

UTC = dt.timezone.utc
NY = "America/New_York"


def _ny_midnight(y, m, d, hh=0, mm=0):
    """New York wall-clock time as a UTC instant."""
    return dt.datetime(y, m, d, hh, mm, tzinfo=ZoneInfo(NY)).astimezone(UTC)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


def test_derived_ratios(spark, tables_dir):
    st = []
    periods = [("Annual", "2021-12-31", 50, 500, 2000, 1, 1.1),
               ("Annual", "2022-12-31", 100, 500, 2000, 2, 2.1),
               ("Annual", "2023-12-31 00:00:00", 120, 0, 2400, None, 9.9),
               ("Quarterly", "2024-12-31", -20, 400, 1600, -0.5, -0.5),
               ("Quarterly", "2025-03-31", 10, 400, 1000, 0.25, 0.3)]
    for freq, period, ni, eq, assets, dil, basic in periods:
        st += [("AAA", freq, "income", "Net Income", period, float(ni)),
               ("AAA", freq, "balance", "Stockholders Equity", period, float(eq)),
               ("AAA", freq, "balance", "Total Assets", period, float(assets)),
               ("AAA", freq, "income", "Diluted EPS", period,
                None if dil is None else float(dil)),
               ("AAA", freq, "income", "Basic EPS", period, float(basic))]
    st.append(("AAA", "Annual", "income", "Net Income", "TTM", 1.0))
    st.append(st[0])  # an exact repeated row
    prices = [("AAA", _ny_midnight(2022, 12, 30), 1, 40.0, NY),
              ("AAA", _ny_midnight(2023, 12, 29), 1, 60.0, NY),
              ("AAA", _ny_midnight(2024, 12, 31), 1, 30.0, NY),
              ("AAA", _ny_midnight(2025, 3, 28), 1, 35.0, NY),
              ("AAA", _ny_midnight(2025, 3, 31), 1, None, NY)]
    shares = [("AAA", _ny_midnight(2022, 6, 30), 1, 50.0, NY),
              ("AAA", _ny_midnight(2023, 6, 30), 1, 40.0, NY),
              ("AAA", _ny_midnight(2024, 12, 31, 9, 30), 1, 99.0, NY)]
    t = Tables(spark, tables_dir(statements=st, prices=prices, shares=shares))
    got = {(r.freq, r.period_end): r for r in
           derived_ratio_records(t.statements(), t.prices(), t.shares()).collect()}
    want = {("Annual", dt.date(2022, 12, 31)): (0.2, 4.0, 20.0, 0.05, 2.0),
            ("Annual", dt.date(2023, 12, 31)): (None, None, 20.0, 0.05, 3.0),
            ("Quarterly", dt.date(2024, 12, 31)): (-0.05, 3.0, -15.0, -0.0125, -0.5),
            ("Quarterly", dt.date(2025, 3, 31)): (0.025, None, None, 0.01, 0.25)}
    assert set(got) == set(want)
    for k, vals in want.items():
        r = got[k]
        for name, v in zip(["roe", "pbr", "per", "roa", "eps"], vals):
            assert _close(r[name], v), (k, name, r[name], v)


def _summary_page():
    rows = [("당기순이익", ["1,200", "1,500", "300", "310"]),
            ("당기순이익(지배)", ["999", "999", "999", "999"]),
            ("자산총계", ["24,000", "25,000", "30,000", "30,500"]),
            ("ROA(%)", ["-", "6.0", "4.1", "4.0"]),
            ("ROE(%)", ["8.5%", "9.0", "N/A", "8.0"]),
            ("EPS(원)", ["2,500", "3,000", "500", "520"]),
            ("PER(배)", ["11.0", "10.0", "-", "-"]),
            ("PBR(배)", ["1.1", "1.0", "0.9", "0.9"])]
    body = "".join(f"<tr><th> {label} </th>" + "".join(f"<td>{v}</td>" for v in vals) + "</tr>"
                   for label, vals in rows)
    decoy = ("<table><thead><tr><th rowspan=2>x</th><th colspan=2>Annual</th>"
             "<th colspan=2>Net Quarter</th></tr><tr><th>2023/12</th><th>2024/12</th>"
             "<th>2024/09</th><th>2024/12</th></tr></thead>"
             "<tbody><tr><th>배당</th><td>1</td><td>1</td><td>1</td><td>1</td></tr></tbody></table>")
    return ("<html><body><table><tr><td>현재가</td><td>1</td></tr></table>" + decoy +
            "<table><thead><tr><th rowspan=2>항목</th><th colspan=2> Annual </th>"
            "<th colspan=2>Net Quarter</th></tr><tr><th>2023/12</th><th>2024/12(E)</th>"
            "<th>2024/09</th><th>2024/12(P)</th></tr></thead><tbody>"
            "<tr style=\"display: none\"><th>당기순이익(연결)</th><td>0</td><td>0</td>"
            "<td>0</td><td>0</td></tr>" + body + "</tbody></table></body></html>")


def test_reported_ratios(spark, tables_dir):
    # Made-up pages for the test: one listing page, one summary page, one feed.
    at = dt.datetime(2025, 9, 30, 12, tzinfo=UTC)
    listing = '<table><tr><td class="ctg"><a href="/item?code=000123">Acme Corp</a></td></tr></table>'
    feed = ('<chart><item data="20231228|1|2|3|30000|9" /><item data="20240927|1|2|3|39000|9" />'
            '<item data="20240927|1|2|3|40000|9" /><item data="20240930|1|2|3|-|9" /></chart>')
    raw = [(1, "member_links", None, 1, 200, at, listing),
           (2, "member_links", None, 2, 200, at, "<table></table>"),
           (3, "summary", "000123", 1, 200, at, _summary_page()),
           (4, "summary", "000123", 1, 500, at - dt.timedelta(hours=1), None),
           (5, "price_feed", "000123", 1, 200, at, feed)]
    t = Tables(spark, tables_dir(raw_pages=raw, code_cache=[("123",), ("000777",)]))
    b = reported_batch(t)
    recs = {(r.freq, r.period_end): r for r in b.records.collect()}
    want = {("Annual", dt.date(2023, 12, 31)): (8.5, 1.1, 11.0, 5.0, 2500.0),
            ("Quarterly", dt.date(2024, 9, 30)): (None, 0.9, 20.0, 4.1, 500.0)}
    assert set(recs) == set(want)
    for k, vals in want.items():
        for name, v in zip(["roe", "pbr", "per", "roa", "eps"], vals):
            assert _close(recs[k][name], v), (k, name, recs[k][name], v)
    assert recs[("Annual", dt.date(2023, 12, 31))].name == "AcmeCorp"
    fails = {r.ticker: r.error for r in b.failures.collect()}
    assert set(fails) == {"000777"} and "no summary page" in fails["000777"]


def test_merge_preserve_case(spark):
    stored = spark.createDataFrame(
        [("Annual", "ROE", " aaa", "2022", 1.0), ("Annual", "ROE", " aaa", "2023", None),
         ("Annual", "ROE", "BBB", "2022", 5.0), ("Annual", "ROE", "OLD", "2021", 7.0)],
        "freq string, ratio string, ticker string, label string, value double")
    stored = P.normalized_store(stored.selectExpr("'US' AS market", "*")).drop("market")
    new = spark.createDataFrame(
        [("Annual", "ROE", "AAA", "2022", 9.0), ("Annual", "ROE", "AAA", "2023", 2.0),
         ("Annual", "ROE", "AAA", "2024", 3.0)],
        "freq string, ratio string, ticker string, label string, value double")
    members = spark.createDataFrame([("AAA",), ("BBB",), ("NEW",)], "ticker string")
    got = {(r.ticker, r.label): r.value for r in P.merge_preserve(stored, new, members).collect()}
    want = {("AAA", "2021"): None, ("AAA", "2022"): 1.0, ("AAA", "2023"): 2.0, ("AAA", "2024"): 3.0,
            ("BBB", "2021"): None, ("BBB", "2022"): 5.0, ("BBB", "2023"): None, ("BBB", "2024"): None,
            ("NEW", "2021"): None, ("NEW", "2022"): None, ("NEW", "2023"): None, ("NEW", "2024"): None}
    assert got == want
    # Merging the same batch again changes nothing.
    again = {(r.ticker, r.label): r.value for r in
             P.merge_preserve(P.merge_preserve(stored, new, members), new, members).collect()}
    assert again == want


def test_merge_with_empty_sides(spark):
    schema = "freq string, ratio string, ticker string, label string, value double"
    empty = spark.createDataFrame([], schema)
    members = spark.createDataFrame([("AAA",)], "ticker string")
    new = spark.createDataFrame([("Annual", "EPS", "AAA", "2024", 1.0),
                                 ("Annual", "PER", "AAA", "2024", None)], schema)
    got = sorted((r.ratio, r.label, r.value) for r in P.merge_preserve(empty, new, members).collect())
    # A (freq, ratio) whose batch has no value adds no labels.
    assert got == [("EPS", "2024", 1.0)]
    assert P.merge_preserve(empty, empty, members).count() == 0


def test_densify_pairs_keys_with_their_labels(spark):
    keys = spark.createDataFrame([("Annual", "ROE", f"T{i}") for i in range(7)] +
                                 [("Quarterly", "EPS", "T1"), ("Monthly", "EPS", "T1")],
                                 "freq string, ratio string, ticker string")
    axis = spark.createDataFrame([("Annual", "2023"), ("Annual", "2024"), ("Quarterly", "2024Q1")],
                                 "freq string, label string")
    got = sorted(map(tuple, P.densify(keys, axis, ["freq"]).collect()))
    assert got == sorted([("Annual", "ROE", f"T{i}", y) for i in range(7) for y in ("2023", "2024")]
                         + [("Quarterly", "EPS", "T1", "2024Q1")])
