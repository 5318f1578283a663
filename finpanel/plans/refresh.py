"""The two refresh jobs: a batch of new ratio cells merged into the stored
panel of one market, written as a new store version.

US: members from the member table page, ratios derived from statements,
prices and share counts. KR: members from listing pages (or the cached
list), ratios as reported on summary pages with gaps filled from feeds;
codes whose pages cannot be used are quarantined into a failures table
and the run goes on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finpanel.functions.columns import FREQ_ANNUAL, RATIOS, normalize_key, normalize_us_key
from finpanel.operators import panel as P
from finpanel.operators.feeds import price_feed_rows
from finpanel.operators.ratios import ANNUAL_START, QUARTERLY_START, derived_ratio_records
from finpanel.operators.reported import (RECORD_COLUMNS, fill_reported, reported_failures,
                                         reported_inputs)
from finpanel.operators.summary import latest_summaries
from finpanel.operators.universe import (KR_MIN_SCRAPED, kr_members, require_members,
                                         us_members)
from finpanel.session import materialize
from finpanel.sources.store import PanelStore
from finpanel.sources.tables import STORED_CELLS, Tables


@dataclass
class RefreshResult:
    panel: DataFrame      # freq, ratio, ticker, label, value (as written)
    summary: DataFrame    # run summary, one row per (freq, ratio)
    failures: DataFrame   # ticker, name, error
    version: str          # path of the written store version


# ---------------------------------------------------------------- US batch
def member_records_us(records: DataFrame, members: DataFrame) -> DataFrame:
    """Records of current members under their normalised keys."""
    keyed = records.withColumn("ticker", normalize_us_key("ticker"))
    return keyed.join(members.select(normalize_us_key("ticker").alias("ticker")), "ticker", "left_semi")


def derived_panel_cells(tables: Tables, members: DataFrame | None = None,
                        annual_start: dt.date = ANNUAL_START,
                        quarterly_start: dt.date = QUARTERLY_START) -> DataFrame:
    """The US batch as panel cells of current members, before the merge."""
    if members is None:
        members = us_members(tables.raw_pages())
    recs = derived_ratio_records(tables.statements(), tables.prices(), tables.shares(),
                                 annual_start, quarterly_start)
    return P.panel_cells(materialize(member_records_us(recs, members)), "period_end")


# ---------------------------------------------------------------- KR batch
@dataclass
class ReportedBatch:
    members: DataFrame
    failures: DataFrame
    inputs: DataFrame     # reported values, close and sources per record

    @property
    def records(self) -> DataFrame:
        return fill_reported(self.inputs).select(*RECORD_COLUMNS)


def reported_batch(tables: Tables, min_scraped: int = KR_MIN_SCRAPED, remembered: str | None = None) -> ReportedBatch:
    """Members, failures and reported values; ``remembered`` is a folder for parsed pages (see latest_summaries)."""
    raw = tables.raw_pages()
    members = kr_members(raw, tables.code_cache(), min_scraped)
    summaries = latest_summaries(raw, remembered)
    failures = materialize(reported_failures(members, raw, summaries))
    inputs = materialize(reported_inputs(members, failures, summaries, price_feed_rows(raw)))
    return ReportedBatch(members, failures, inputs)


def reported_panel_cells(batch: ReportedBatch) -> DataFrame:
    """The KR batch as panel cells, first non-null value in page column order."""
    recs = fill_reported(batch.inputs)
    return P.panel_cells(recs, "col_no")


# ---------------------------------------------------------------- refresh
def stored_cells_of(store: PanelStore, seed: DataFrame | None, market: str) -> DataFrame:
    """The latest store version, the seed cells when the store is empty, or no cells."""
    latest = store.read_latest()
    cells = latest if latest is not None else seed
    if cells is None:
        return store.spark.createDataFrame([], STORED_CELLS)
    return cells.filter(F.col("market") == market)


SUMMARY = "freq string, ratio string, members long, records long, failures long, tickers long, labels long, filled long"
PANELS = [(freq, ratio) for freq in P.FREQS for ratio in RATIOS]


def panel_counts() -> list[Column]:
    """Rows and values of each (freq, ratio) of a panel that is being written, named by its place in PANELS."""
    out = []
    for k, (freq, ratio) in enumerate(PANELS):
        own = (F.col("freq") == freq) & (F.col("ratio") == ratio)
        out += [F.count_if(own).alias(f"cells{k}"), F.count_if(own & F.col("value").isNotNull()).alias(f"filled{k}")]
    return out


def run_summary(spark: SparkSession, counts: dict[str, int], n_members: int, records: DataFrame,
                n_failures: int) -> DataFrame:
    """Counts describing one refresh, per (freq, ratio) of the merged panel.

    Every member has a cell for every label of a merged panel, so its cells tell how many labels it has.
    """
    per_freq = {r["freq"]: r["count"] for r in records.groupBy("freq").count().collect()}
    rows = [(freq, ratio, n_members, per_freq.get(freq, 0), n_failures, n_members, counts[f"cells{k}"] // n_members, counts[f"filled{k}"])
            for k, (freq, ratio) in enumerate(PANELS) if counts[f"cells{k}"]]
    return spark.createDataFrame(rows, SUMMARY)


def _refresh(store: PanelStore, seed: DataFrame | None, market: str, members: DataFrame,
             new_cells: DataFrame, records: DataFrame, failures: DataFrame) -> RefreshResult:
    require_members(members, market)
    raw_stored = stored_cells_of(store, seed, market)
    P.require_no_collisions(raw_stored)
    stored = P.normalized_store(raw_stored)
    key = normalize_key(F.lit(market), F.col("ticker")).alias("ticker")
    members = materialize(members.select(key).distinct())
    merged = P.merge_preserve(stored, new_cells.withColumn("ticker", key), members)
    counts = Observation()
    version = store.prepare(merged.select(F.lit(market).alias("market"), *P.CELL_KEY, "value"), counts, panel_counts())
    cells = store.cells(version).select(*P.CELL_KEY, "value")
    failures.write.parquet(f"{version}/failures")
    failures = store.spark.read.schema(failures.schema).parquet(f"{version}/failures")
    summary = run_summary(store.spark, counts.get, members.count(), records, failures.count())
    summary.write.parquet(f"{version}/summary")
    store.publish(version)
    return RefreshResult(cells, store.spark.read.schema(summary.schema).parquet(f"{version}/summary"), failures, version)


def refresh_derived(tables: Tables, store: PanelStore, seed: DataFrame | None = None,
                    annual_start: dt.date = ANNUAL_START,
                    quarterly_start: dt.date = QUARTERLY_START, records: DataFrame | None = None) -> RefreshResult:
    """Whole US refresh into ``store`` (seeded from ``seed`` when empty).

    ``records`` are ratio records that are already there, as from a stream that keeps up with the landed
    tables; without them, they are derived from all statements, prices and share counts.
    """
    members = us_members(tables.raw_pages())
    recs = records if records is not None else derived_ratio_records(
        tables.statements(), tables.prices(), tables.shares(), annual_start, quarterly_start)
    mrecs = materialize(member_records_us(recs, members))
    new = P.panel_cells(mrecs, "period_end")
    spark = tables.spark
    no_failures = spark.createDataFrame([], "ticker string, name string, error string")
    return _refresh(store, seed, "US", members, new, mrecs, no_failures)


def refresh_reported(tables: Tables, store: PanelStore, seed: DataFrame | None = None,
                     min_scraped: int = KR_MIN_SCRAPED) -> RefreshResult:
    """Whole KR refresh into ``store``; failed codes add nothing and are listed.

    Summary pages that have not changed since an earlier refresh into ``store`` are not parsed again.
    """
    batch = reported_batch(tables, min_scraped, f"{store.root}/parsed-summaries")
    new = reported_panel_cells(batch)
    return _refresh(store, seed, "KR", batch.members, new, batch.records, batch.failures)


__all__ = ["RefreshResult", "refresh_derived", "refresh_reported", "derived_panel_cells",
           "reported_batch", "reported_panel_cells", "run_summary", "FREQ_ANNUAL", "RATIOS"]
