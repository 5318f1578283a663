"""Trailing years, backtest, sectors, peers and packed history on small made-up rows."""

import datetime as dt
import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from finpanel.operators import backtest, history, standing
from finpanel.sources.tables import PANEL_VERSIONS, Tables

UTC = dt.timezone.utc
DAY = dt.date


def at(y, m, d):
    return dt.datetime(y, m, d, tzinfo=UTC)


def statement(ticker, freq, period, **values):
    names = {"ni": ("income", "Net Income"), "equity": ("balance", "Stockholders Equity"), "assets": ("balance", "Total Assets"), "eps": ("income", "Diluted EPS")}
    return [(ticker, freq, *names[k], period, v) for k, v in values.items()]


def test_trailing_year_needs_four_quarters_in_a_row(spark, tables_dir):
    rows = []
    for ticker, ends in {"AAA": ["2023-03-31", "2023-06-30", "2023-09-30", "2023-12-31", "2024-03-31"],
                         "GAP": ["2023-03-31", "2023-06-30", "2023-09-30", "2024-03-31"]}.items():
        for k, end in enumerate(ends):
            rows += statement(ticker, "Quarterly", end, ni=10.0 * (k + 1), equity=200.0, assets=0.0, eps=None if k == 1 else 1.0)
    t = Tables(spark, tables_dir(statements=rows, prices=[("AAA", at(2023, 12, 31), 1, 50.0, "UTC")], shares=[("AAA", at(2023, 6, 1), 1, 10.0, "UTC")]))
    got = {(r.ticker, r.period_end): tuple(r)[2:] for r in backtest.trailing_ratios(t.statements(), t.prices(), t.shares()).collect()}
    assert got == {("AAA", DAY(2023, 12, 31)): (100.0, 5.0, 0.5, None, 10.0), ("AAA", DAY(2024, 3, 31)): (140.0, 5.0, 0.7, None, 10.0)}


def test_backtest_uses_published_figures_and_the_next_month(spark, tables_dir):
    tickers = {"A": 1.0, "B": 2.0, "C": 2.0, "D": -3.0, "E": None}
    rows, prices = [], []
    for n, (ticker, ni) in enumerate(tickers.items()):
        rows += statement(ticker, "Annual", "2022-12-31", ni=ni, equity=10.0, assets=10.0)
        rows += statement(ticker, "Annual", "2023-03-31", ni=9.0 - n, equity=10.0, assets=10.0)
        prices += [(ticker, at(2023, 4, 3), 1, 10.0, "UTC"), (ticker, at(2023, 5, 31), 1, 11.0 + n, "UTC"), (ticker, at(2023, 7, 3), 1, 99.0, "UTC")]
    t = Tables(spark, tables_dir(statements=rows, prices=prices))
    got = {(r.month, r.ratio, r.group): (r.companies, round(r.mean_return, 9))
           for r in backtest.ratio_backtest(t.statements(), t.prices(), t.shares()).collect()}
    # April's return only; June has no close, so May and July have none. Figures are those of 2022, without E.
    want = {1: (1, 0.4), 2: (1, 0.1), 3: (2, 0.25)}
    assert got == {(DAY(2023, 4, 1), ratio, g): v for ratio in ("ROE", "ROA") for g, v in want.items()}


def test_sectors_carry_the_latest_close_on(spark):
    days = spark.createDataFrame([("a", DAY(2024, 1, 1), 10.0, None, 50.0, 2.0, 1.0), ("a", DAY(2024, 1, 3), 20.0, None, 50.0, 2.0, 1.0),
                                  ("B", DAY(2024, 1, 2), 5.0, None, None, 10.0, -1.0), ("OUT", DAY(2024, 1, 4), 1.0, None, 1.0, 1.0, 1.0)],
                                 "ticker string, trade_date date, close double, period_end date, equity double, shares double, eps double")
    sectors = spark.createDataFrame([("A", "x"), ("B", "")], "member string, sector string")
    got = {(r.trade_date.day, r.level, r.sector): tuple(r)[3:] for r in standing.sector_valuations(days, sectors).collect()}
    assert got == {(1, "index", ""): (1, 20.0, 10.0, 0.4), (1, "sector", "x"): (1, 20.0, 10.0, 0.4),
                   (2, "index", ""): (2, 70.0, -8.75, 0.4), (2, "sector", "x"): (1, 20.0, 10.0, 0.4), (2, "sector", ""): (1, 50.0, -5.0, None),
                   (3, "index", ""): (2, 90.0, -11.25, 0.8), (3, "sector", "x"): (1, 40.0, 20.0, 0.8), (3, "sector", ""): (1, 50.0, -5.0, None)}


@pytest.mark.parametrize("block", [2, 1_000])
def test_peers_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(standing, "BLOCK", block)
    r = random.Random(5)
    points = {("US", "2023", f"t{k}"): [r.randrange(4) for _ in range(4)] for k in range(12)} | {("KR", "2023", "only"): [1, 1, 1, 1]}
    rows = [(*key[:2], "Annual", ratio, key[2], rank) for key, x in points.items() for ratio, rank in zip(("ROE", "PBR", "PER", "ROA"), x)]
    rows.append(("US", "2023", "Annual", "ROE", "lacks others", 1))
    df = spark.createDataFrame(rows, "market string, label string, freq string, ratio string, ticker string, rank long")
    want = set()
    for key, x in points.items():
        others = sorted((sum((a - b) ** 2 for a, b in zip(x, y)), o[2]) for o, y in points.items() if o[:2] == key[:2] and o != key)
        want |= {(*key, n + 1, peer, far) for n, (far, peer) in enumerate(others[:5])}
    assert {tuple(r) for r in standing.company_peers(df).collect()} == want


def test_every_version_comes_back_from_the_packed_table(spark):
    r = random.Random(2)
    runs = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [(run, m, "Annual", "ROE", t, "2023", r.choice([1.0, 1.0, 2.0, None, float("nan")]))
            for run, m, t in product(runs, ("US", "KR"), "abcdef") if r.random() < 0.8]
    packed = history.packed(spark.createDataFrame(rows, PANEL_VERSIONS)).cache()
    assert packed.count() < len(rows)
    for run, market in product(runs, ("US", "KR")):
        want = {(x[4], None if x[6] != x[6] else x[6]) for x in rows if x[0] == run and x[1] == market}
        assert {(x.ticker, x.value) for x in history.version_at(packed, market, run).collect()} == want


def test_peers_of_many_companies_stay_small_in_memory():
    """Made-up ranks: the search equals all pairs, and holds far less than an object for each company of each block."""
    r = np.random.default_rng(3)
    n, blocks = 4_000, 40
    ranks = np.stack([r.permutation(n) + 1 for _ in range(4)], axis=1)
    ranks[:50] = ranks[0]
    companies = [{"ticker": f"t{k:05}", "ranks": x} for k, x in enumerate(ranks.tolist())]
    one = pa.array([companies])
    own = pa.array([companies[k::n // 20] for k in range(blocks)])
    batch = pa.RecordBatch.from_pydict({"market": ["US"] * blocks, "label": ["2024"] * blocks, "own": own, "everyone": pa.concat_arrays([one] * blocks)})
    tracemalloc.start()
    got = [x for b in standing.nearest(iter([batch]), 5) for x in b.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(got) == 5 * sum(len(x) for x in own) and peak < 20e6
    found = {}
    for x in got:
        found.setdefault(int(x["ticker"][1:]), []).append((x["distance"], int(x["peer"][1:])))
    for k, near in found.items():
        far = ((ranks - ranks[k]) ** 2).sum(axis=1)
        assert near == sorted((int(d), j) for j, d in enumerate(far) if j != k)[:5]
