"""Invariants of the KR jobs on the landed test tables."""

import os

import pytest
from pyspark.sql import functions as F

from finpanel.plans import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _unique(df, keys):
    return df.count() == df.select(*keys).distinct().count()


def test_record_and_cell_keys_are_unique(spark, sf):
    assert _unique(jobs.reported_ratio_records(spark, sf), ["ticker", "freq", "period_end"])
    assert _unique(jobs.summary_cells(spark, sf), ["ticker", "row_no", "col_no"])
    cells = jobs.reported_panel_cells(spark, sf)
    assert _unique(cells, ["freq", "ratio", "ticker", "label"])
    # Every (freq, ratio) present has at least one value.
    assert cells.groupBy("freq", "ratio").agg(F.count("value").alias("n")) \
        .filter(F.col("n") == 0).count() == 0


def test_line_items_and_window(spark, sf):
    items = jobs.summary_line_items(spark, sf)
    assert items.groupBy("ticker").count().filter(F.col("count") > 7).count() == 0
    win = jobs.feed_history_window(spark, sf)
    per = win.groupBy("ticker").agg(F.min("bar").alias("lo"), F.max("bar").alias("hi"),
                                    F.count(F.lit(1)).alias("n"))
    assert per.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n"))
                      | (F.col("n") > 3000)).count() == 0


def test_failures_and_members_agree(spark, sf):
    members = jobs.kr_members(spark, sf)
    fails = jobs.reported_failures(spark, sf)
    assert fails.join(members, "ticker", "left_anti").count() == 0
    assert fails.filter(F.col("error").isNull() | (F.col("error") == "")).count() == 0
    recs = jobs.reported_ratio_records(spark, sf)
    assert recs.join(fails, "ticker", "left_semi").count() == 0
