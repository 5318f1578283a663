"""Plan checks: no job pairs rows by a cartesian or nested-loop join, and no
Python runs on executors except the HTML extractor and the search for peers."""

import inspect
import os

import pytest

from finpanel.plans import jobs

BATCH_JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_")
              and n != "members_by_market" and list(inspect.signature(f).parameters) == ["spark", "data_dir"]]
# Jobs that parse pages run the extractor in Python, and company_peers measures distances with numpy; no other job may.
PYTHON_JOBS = {"company_peers", "sector_valuations", "html_table_cells", "us_members", "listing_pages_used", "kr_listing_members",
             "kr_members", "profile_names", "member_source", "member_changes", "summary_table_pick",
             "summary_cells", "summary_line_items", "summary_period_columns",
             "reported_failures", "reported_ratio_records", "asof_valid_close",
             "reported_gap_sources", "reported_panel_cells", "derived_panel_cells",
             "period_labels", "stored_aligned_to_members", "refresh_derived_panels",
             "refresh_reported_panels", "run_summary_derived", "run_summary_reported",
             "filled_gaps", "ignored_restatements", "ratio_cross_section_approx",
             "panel_wide_export"}


def _plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, data_root, name):
    text = _plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in text
    assert "NestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    if name not in PYTHON_JOBS:
        assert "MapInArrow" not in text and "PythonMapInArrow" not in text
