"""Ranks, daily valuations, origins of values and sheets as history, on small made-up rows."""

import datetime as dt

from finpanel.operators import history, panel, standing
from finpanel.sources.store import PanelStore
from finpanel.sources.tables import PANEL_VERSIONS, STORED_CELLS, Tables

UTC = dt.timezone.utc


def cells(*rows):
    return [("US", "Annual", "ROE", *r) for r in rows]


def test_ranks_with_ties_and_the_year_before(spark):
    rows = cells(("A", "2023", 5.0), ("A", "2024", 1.0), ("B", "2024", 1.0), ("C", "2024", -2.0), ("D", "2024", 7.0),
                 ("E", "2024", None), ("A", "n/a", 1.0))
    rows += [("KR", "Quarterly", "ROE", "A", "2023Q2", 3.0), ("KR", "Quarterly", "ROE", "A", "2024Q2", 4.0)]
    got = {(r.market, r.ticker, r.label): (r["rank"], r.companies, r.year_ago)
           for r in standing.ratio_standing(spark.createDataFrame(rows, STORED_CELLS)).collect()}
    assert got == {("US", "A", "2023"): (1, 1, None), ("US", "A", "2024"): (2, 4, 5.0), ("US", "B", "2024"): (2, 4, None),
                   ("US", "C", "2024"): (1, 4, None), ("US", "D", "2024"): (4, 4, None), ("US", "A", "n/a"): (1, 1, None),
                   ("KR", "A", "2023Q2"): (1, 1, None), ("KR", "A", "2024Q2"): (1, 1, 3.0)}


def test_daily_valuations(spark, tables_dir):
    at = lambda m, d, h=0: dt.datetime(2024, m, d, h, tzinfo=UTC)
    item = lambda name, kind, period, value: ("AAA", "Annual", kind, name, period, value)
    statements = [item("Net Income", "income", "2024-01-31", 20.0), item("Stockholders Equity", "balance", "2024-01-31", 100.0),
                  item("Net Income", "income", "2024-03-31", 40.0), item("Stockholders Equity", "balance", "2024-03-31", 0.0)]
    prices = [("AAA", at(1, 30), 1, 9.0, "UTC"), ("AAA", at(1, 31), 1, 8.0, "UTC"), ("AAA", at(2, 1, 9), 1, 5.0, "UTC"),
              ("AAA", at(2, 1, 9), 2, 6.0, "UTC"), ("AAA", at(2, 1, 10), 1, None, "UTC"), ("AAA", at(4, 1), 1, 12.0, "UTC")]
    t = Tables(spark, tables_dir(statements=statements, prices=prices, shares=[("AAA", at(1, 1), 1, 10.0, "UTC")]))
    got = {r.trade_date: (r.close, r.period_end, r.per, r.pbr)
           for r in standing.daily_valuations(t.statements(), t.prices(), t.shares()).collect()}
    day = dt.date
    assert got == {day(2024, 1, 31): (8.0, day(2024, 1, 31), 4.0, 0.8), day(2024, 2, 1): (6.0, day(2024, 1, 31), 3.0, 0.6),
                   day(2024, 4, 1): (12.0, day(2024, 3, 31), 3.0, None)}


def test_origins_start_anew_after_a_break(spark, tmp_path):
    runs = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    values = {"kept": (1.0, 1.0, 1.0), "changed": (1.0, 2.0, 2.0), "back": (1.0, None, 1.0), "gone": (1.0, 1.0, float("nan"))}
    rows = [(runs[k], *cells((t, "2023", v))[0]) for t, x in values.items() for k, v in enumerate(x) if v is not None]
    got = {r.ticker: (r.since, r.versions) for r in history.value_origins(spark.createDataFrame(rows, PANEL_VERSIONS)).collect()}
    assert got == {"kept": (runs[0], 3), "changed": (runs[1], 2), "back": (runs[2], 1)}
    store = PanelStore(spark, str(tmp_path))
    for value in (1.0, 1.0):
        store.write(spark.createDataFrame(cells(("A", "2023", value)), STORED_CELLS))
    assert [r.versions for r in history.value_origins(store.history()).collect()] == [2]


def test_sheets_come_back_unchanged(spark, tmp_path):
    rows = cells(("NA", "2023", 0.1), ("NA", "2024", None), (" b ", "2023", 1e-17), (" b ", "2024", -3.0))
    panel.export_wide(spark.createDataFrame(rows, STORED_CELLS), str(tmp_path / "sheets"))
    assert sorted(map(tuple, panel.read_sheets(spark, str(tmp_path / "sheets"), "US").collect()), key=repr) == sorted(rows, key=repr)
    assert panel.read_sheets(spark, str(tmp_path / "sheets"), "KR").count() == 0


def test_bodies_stay_where_they_are_read(spark, tables_dir):
    """Only the short list of fetch ids moves, also when Spark cannot know its length from the plan."""
    from finpanel.operators.pages import bodies, latest_of_kind
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    raw = Tables(spark, tables_dir(raw_pages=[(k, "summary", f"{k:06}", 1, 200, at, "x" * 9_000 + str(k)) for k in range(300)])).raw_pages()
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "6000")
    try:
        found = bodies(raw, latest_of_kind(raw, ["summary"]), "summary")
        assert found.count() == 300
        assert "BroadcastHashJoin" in found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(name, before)
