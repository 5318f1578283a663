"""File formats: the cached code list as CSV and wide sheets round trip."""

import datetime as dt
import os

from pyspark.sql import functions as F

from finpanel.operators import panel as P
from finpanel.operators.prices import latest_price_date, price_history_window
from finpanel.operators.universe import code_cache_members
from finpanel.sources.tables import STORED_CELLS, Tables, read_code_cache_csv


def test_code_cache_csv_keeps_leading_zeros(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("Code\n005930\n000660\n123\n005930\n")
    got = sorted(r.ticker for r in code_cache_members(read_code_cache_csv(spark, str(path))).collect())
    assert got == ["000123", "000660", "005930"]
    assert read_code_cache_csv(spark, str(tmp_path / "absent.csv")).count() == 0


def test_wide_sheets_round_trip(spark, data_root, tmp_path):
    stored = P.normalized_store(Tables(spark, os.path.join(data_root, "sf0.01")).stored_cells())
    out = str(tmp_path / "sheets")
    P.export_wide(stored, out)
    for market, ratio, freq in [("US", "ROE", "Annual"), ("KR", "EPS", "Quarterly")]:
        sheet = P.read_wide_csv(spark, f"{out}/{market}/{ratio}/{freq}")
        part = stored.filter((F.col("market") == market) & (F.col("ratio") == ratio)
                             & (F.col("freq") == freq))
        labels = part.select("label").distinct()
        tickers = part.select("ticker").distinct()
        dense = tickers.crossJoin(labels).join(part.select("ticker", "label", "value"),
                                               ["ticker", "label"], "left")
        a = sorted(map(tuple, sheet.select("ticker", "label", "value").collect()), key=repr)
        b = sorted(map(tuple, dense.select("ticker", "label", "value").collect()), key=repr)
        assert a == b and len(a) > 0


def test_labels_and_empty_sheets_come_back_as_written(spark, tmp_path):
    rows = [("AAA", label, float(k)) for k, label in enumerate(["TTM", "ttm", "", "2023", "a,b", "x y"])] + [("Ticker", "TTM", None)]
    cells = spark.createDataFrame([("US", "Annual", "ROE", *r) for r in rows], STORED_CELLS)
    P.export_wide(cells, str(tmp_path / "sheets"))
    back = P.read_sheets(spark, str(tmp_path / "sheets"), "US")
    assert {(r.ticker, r.label, r.value) for r in back.filter("value is not null").collect()} == {r for r in rows if r[2] is not None}
    assert back.count() == 12


def test_history_window_without_prices_keeps_share_counts(spark, tables_dir):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    t = Tables(spark, tables_dir(shares=[("AAA", at, 1, 5.0, "UTC")]))
    got = price_history_window(t.prices(), t.shares(), latest_price_date(t.prices())).collect()
    assert [(r.source, r.value) for r in got] == [("shares", 5.0)]
