"""As-of matching against brute force, plan shape, and refresh idempotence."""

import datetime as dt
import os
import random

from hypothesis import given, settings, strategies as st

from finpanel.operators.asof import asof_join
from finpanel.plans import refresh as R
from finpanel.sources.store import PanelStore
from finpanel.sources.tables import Tables

BASE = dt.datetime(2024, 1, 1)


def _brute(probes, obs):
    out = {}
    for key, day in probes:
        bound = dt.datetime.combine(day, dt.time())
        cands = [o for o in obs if o[0] == key and o[1] <= bound]
        best = max(cands, key=lambda o: (o[1], o[2]), default=None)
        out[(key, day)] = (best[1], best[3]) if best else (None, None)
    return out


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_asof_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    obs = []
    for _ in range(rnd.randint(0, 40)):
        t = BASE + dt.timedelta(days=rnd.randint(0, 20), minutes=rnd.choice([0, 0, 570, 1439]))
        k, seq = rnd.choice("ab"), rnd.randint(0, 3)
        # Rows sharing (key, time, seq) are copies, so the value follows from them.
        v = [None, 1.0, 2.5, -3.0][(ord(k) + t.day + t.minute + seq) % 4]
        obs.append((k, t, seq, v))
    obs += obs[:3]  # repeated rows
    probes = sorted({(rnd.choice("abc"), (BASE + dt.timedelta(days=rnd.randint(0, 22))).date())
                     for _ in range(10)})
    o = spark.createDataFrame(obs, "k string, t timestamp_ntz, seq long, v double")
    p = spark.createDataFrame(probes, "k string, d date")
    got = {(r.k, r.d): (r.t, r.v) for r in asof_join(p, o, ["k"], "d", "t", ["seq"], ["v"]).collect()}
    assert got == _brute(probes, obs)


def test_asof_plan_has_no_cartesian_or_python(spark):
    o = spark.createDataFrame([("a", BASE, 1, 1.0)], "k string, t timestamp_ntz, seq long, v double")
    p = spark.createDataFrame([("a", BASE.date())], "k string, d date")
    plan = asof_join(p, o, ["k"], "d", "t", ["seq"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan
    # Observations are reduced where they are read, before the first exchange above the join with the intervals.
    below = plan.split("partial_max")[1]
    assert "Window" in plan and "BroadcastHashJoin" in below and "Exchange hashpartitioning" not in below.split("BroadcastHashJoin")[0]


def test_refresh_twice_keeps_first_values(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    store = PanelStore(spark, str(tmp_path / "store"))
    first = R.refresh_derived(t, store, seed=t.stored_cells())
    a = sorted(map(tuple, first.panel.collect()), key=repr)
    # Leave an unfinished version behind: readers must ignore it.
    os.makedirs(str(tmp_path / "store" / "v-99999999T000000000000-dead"))
    second = R.refresh_derived(t, store)
    b = sorted(map(tuple, second.panel.collect()), key=repr)
    assert a == b
    assert len(store.versions()) == 2


def test_reported_refresh_twice_keeps_first_values(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    store = PanelStore(spark, str(tmp_path / "kr-store"))
    first = R.refresh_reported(t, store, seed=t.stored_cells())
    a = sorted(map(tuple, first.panel.collect()), key=repr)
    second = R.refresh_reported(t, store)
    b = sorted(map(tuple, second.panel.collect()), key=repr)
    assert a == b and len(a) > 0
    assert first.failures.count() == second.failures.count()


def test_empty_member_list_is_refused(spark):
    import pytest
    from finpanel.operators.universe import EmptyUniverse, require_members
    with pytest.raises(EmptyUniverse):
        require_members(spark.createDataFrame([], "ticker string"), "US")


def test_colliding_stored_keys_fail_the_refresh(spark, tables_dir, tmp_path):
    import pytest
    from finpanel.operators.panel import KeyCollision
    at = dt.datetime(2025, 9, 30, 12, tzinfo=dt.timezone.utc)
    page = ("<table><tr><th>Symbol</th></tr><tr><td>AAA</td></tr></table>")
    stored = [("US", "Annual", "ROE", " aaa", "2022", 1.0),
              ("US", "Annual", "ROE", "AAA", "2023", 2.0)]
    t = Tables(spark, tables_dir(raw_pages=[(1, "member_table", None, 1, 200, at, page)],
                                 stored_cells=stored))
    with pytest.raises(KeyCollision):
        R.refresh_derived(t, PanelStore(spark, str(tmp_path / "s")), seed=t.stored_cells())


def test_coverage_keeps_no_table_of_all_times(spark):
    from finpanel.operators.prices import price_coverage
    from finpanel.sources.tables import PRICES, SHARES
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    prices = spark.createDataFrame([("A", at, 1, 5.0, "UTC"), ("A", at, 1, 5.0, "UTC"), ("A", at, 2, None, "UTC")], PRICES)
    found = price_coverage(prices, spark.createDataFrame([], SHARES))
    assert tuple(found.first())[:4] == ("A", 2, 1, 1)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert not [x for x in plan.splitlines() if "HashAggregate(keys=[ticker" in x and "local_time" in x.split("functions=")[0]]
