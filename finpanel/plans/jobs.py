"""Ready-to-run jobs over a folder of landed tables.

Each function takes a Spark session and the folder holding the landed
tables (``raw_pages``, ``statements``, ``prices``, ``shares``,
``code_cache``, ``stored_cells``, one Parquet dataset each) and returns a
DataFrame. Jobs that write (the refreshes, the wide export) write under the
session's shared work folder (``spark.checkpoint.dir``), each run to a new
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finpanel.functions.columns import collapse_space, period_label
from finpanel.operators import backtest as B
from finpanel.operators import history as H
from finpanel.operators import panel as P
from finpanel.operators import prices as PR
from finpanel.operators import standing as S
from finpanel.operators import statements as ST
from finpanel.operators.feeds import feed_history_window as _feed_window
from finpanel.operators.feeds import feed_quality as _feed_quality
from finpanel.operators.feeds import price_feed_rows as _price_feed_rows
from finpanel.operators.pages import failed_fetches as _failed_fetches
from finpanel.operators.pages import latest_pages as _latest_pages
from finpanel.operators.ratios import asof_close as _asof_close
from finpanel.operators.ratios import asof_shares as _asof_shares
from finpanel.operators.ratios import derived_ratio_records as _derived_records
from finpanel.operators.ratios import eps_sources as _eps_sources
from finpanel.operators.ratios import asof_staleness as _asof_staleness
from finpanel.operators.reported import fill_reported
from finpanel.operators.summary import latest_summaries
from finpanel.operators.summary import summary_cells as _summary_cells
from finpanel.operators.summary import summary_line_items as _line_items
from finpanel.operators.summary import summary_period_columns as _period_columns
from finpanel.operators.summary import summary_table_pick as _table_pick
from finpanel.operators import universe as U
from finpanel.plans import refresh as R
from finpanel.session import materialize, new_work_path
from finpanel.sources.html import html_tables
from finpanel.sources.store import PanelStore
from finpanel.sources.tables import Tables

# ------------------------------------------------------------------ pages


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch that counts for every landed page."""
    return _latest_pages(Tables(spark, data_dir).raw_pages())


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose latest fetch failed."""
    return _failed_fetches(Tables(spark, data_dir).raw_pages())


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of every landed page (fetches that did not fail) as cells,
    with the header texts above each column. A column without body cells has one
    row with no row number and text, so tables of header rows only are listed too. A page that cannot
    be read has one row with its ``error``."""
    raw = Tables(spark, data_dir).raw_pages().filter((F.col("status") < 400) & F.col("body").isNotNull())
    meta = ["fetch_id", "kind", "ticker", "page_no", "error"]
    tables = html_tables(raw.select("fetch_id", "kind", "ticker", "page_no", "body"))
    tables = (tables.select(*meta, F.explode_outer("tables").alias("t")).filter("t is not null or error is not null")
              .select(*meta, "t.table_no", "t.header", "t.body"))
    cell = lambda row, col, text: F.struct(row.cast("int").alias("row_no"), col.alias("col_no"), text.alias("text"))
    body = F.flatten(F.transform("body", lambda row, r: F.transform(row, lambda text, c: cell(r, c, text))))
    width = F.array_max(F.transform("header", F.size))
    bare = F.filter(F.when(width > 0, F.sequence(F.lit(0), width - 1)), lambda c: ~F.exists("body", lambda row: F.get(row, c).isNotNull()))
    found = F.concat(F.filter(body, lambda x: x["text"].isNotNull()),
                     F.coalesce(F.transform(bare, lambda c: cell(F.lit(None), c, F.lit(None).cast("string"))), F.array()))
    texts = F.filter(F.transform("header", lambda row: collapse_space(F.get(row, F.col("x.col_no")))), lambda t: t.isNotNull())
    return (tables.withColumn("x", F.explode_outer(found)).filter("x is not null or error is not null")
            .select(*meta[:-1], "table_no", "x.row_no", "x.col_no", F.when(F.size(texts) > 0, texts).alias("headers"),
                    collapse_space("x.text").alias("text"), "error"))


# ------------------------------------------------------------------ members


def us_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current US index members as vendor symbols."""
    return U.us_members(Tables(spark, data_dir).raw_pages())


def listing_pages_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """KR listing pages before the first page without member links."""
    return U.listing_pages_used(Tables(spark, data_dir).raw_pages())


def kr_listing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """KR codes and names scraped from the kept listing pages."""
    return U.kr_listing_members(Tables(spark, data_dir).raw_pages())


def code_cache_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fallback KR member list in six-digit form."""
    return U.code_cache_members(Tables(spark, data_dir).code_cache())


def profile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names from the latest profile page titles."""
    return U.profile_names(Tables(spark, data_dir).raw_pages())


def kr_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KR member list a refresh uses."""
    t = Tables(spark, data_dir)
    return U.kr_members(t.raw_pages(), t.code_cache())


def member_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each market's member list was obtained."""
    t = Tables(spark, data_dir)
    return U.member_source(t.raw_pages(), t.code_cache())


def members_by_market(t: Tables) -> DataFrame:
    us = U.us_members(t.raw_pages()).select(F.lit("US").alias("market"), "ticker")
    kr = U.kr_members(t.raw_pages(), t.code_cache()).select(F.lit("KR").alias("market"), "ticker")
    return us.unionByName(kr)


def member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joiners and leavers per market against the stored panel."""
    t = Tables(spark, data_dir)
    return P.member_changes(P.normalized_store(t.stored_cells()), members_by_market(t))


def panel_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel version with its cell counts and what it changed."""
    return H.version_changes(Tables(spark, data_dir).read("panel_versions"))


def packed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All panel versions packed into one table that is written and read back."""
    path = new_work_path(spark, "packed-history")
    rows = H.packed(Tables(spark, data_dir).read("panel_versions"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def value_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh that each value of the latest panels dates from."""
    return H.value_origins(Tables(spark, data_dir).read("panel_versions"))


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members that joined and left with each refresh."""
    return H.member_history(Tables(spark, data_dir).read("panel_versions"))


# ------------------------------------------------------------------ US inputs


def statement_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed US statement cells."""
    return ST.statement_cells(Tables(spark, data_dir).statements())


def picked_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line item supplying each concept per US ticker and frequency."""
    return ST.picked_line_items(Tables(spark, data_dir).statements())


def aligned_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The US period spine with the four picked values."""
    return ST.aligned_statements(Tables(spark, data_dir).statements())


def wall_clock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """US prices at exchange wall-clock time."""
    return PR.wall_clock_prices(Tables(spark, data_dir).prices())


def wall_clock_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """US share counts at exchange wall-clock time."""
    return PR.wall_clock_shares(Tables(spark, data_dir).shares())


def asof_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last price at or before each US period end (no cutoff)."""
    t = Tables(spark, data_dir)
    return _asof_close(ST.aligned_statements(t.statements()), t.prices())


def asof_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last share count at or before each US period end (no cutoff)."""
    t = Tables(spark, data_dir)
    return _asof_shares(ST.aligned_statements(t.statements()), t.shares())


def price_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and share rows a refresh may see, as of the latest price date."""
    t = Tables(spark, data_dir)
    as_of = PR.latest_price_date(t.prices())
    return PR.price_history_window(t.prices(), t.shares(), as_of)


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent valid close per US ticker."""
    return PR.latest_quotes(Tables(spark, data_dir).prices())


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and completeness of each US ticker's price and share history."""
    t = Tables(spark, data_dir)
    return PR.price_coverage(t.prices(), t.shares())


def derived_ratio_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """US ratio records derived from statements, prices and share counts."""
    t = Tables(spark, data_dir)
    return _derived_records(t.statements(), t.prices(), t.shares())


def eps_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each US record's EPS was reported, computed or missing."""
    t = Tables(spark, data_dir)
    return _eps_sources(t.statements(), t.prices(), t.shares(),
                        ST.picked_line_items(t.statements()))


def asof_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in days of the price and share count matched to each US record."""
    t = Tables(spark, data_dir)
    return _asof_staleness(t.statements(), t.prices(), t.shares())


def daily_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """PER and PBR of every US ticker and trading day from the latest annual figures."""
    t = Tables(spark, data_dir)
    return S.daily_valuations(t.statements(), t.prices(), t.shares())


def sector_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PER and PBR of the US index and of each sector."""
    t = Tables(spark, data_dir)
    return S.sector_valuations(S.valued_days(t.statements(), t.prices(), t.shares()), U.us_sectors(t.raw_pages()))


def trailing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """US ratios over the last four quarters at every quarter end."""
    t = Tables(spark, data_dir)
    return B.trailing_ratios(t.statements(), t.prices(), t.shares())


def ratio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's average return of US companies grouped by their latest published annual ratios."""
    t = Tables(spark, data_dir)
    return B.ratio_backtest(t.statements(), t.prices(), t.shares())


def derived_panel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The US batch as panel cells of current members."""
    return R.derived_panel_cells(Tables(spark, data_dir))


def daily_ticker_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers with a valid close per local trading date.

    HyperLogLog++ sketches are merged map-side, so no task ever holds a
    date's full ticker set.
    """
    obs = PR.price_observations(Tables(spark, data_dir).prices())
    return (obs.filter(F.col("close").isNotNull())
            .groupBy(F.to_date("local_time").alias("trade_date"))
            .agg(F.approx_count_distinct("ticker", rsd=0.01).alias("tickers")))


# ------------------------------------------------------------------ KR inputs


def summary_table_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which table of each code's latest summary page is the summary table."""
    return _table_pick(latest_summaries(Tables(spark, data_dir).raw_pages()))


def summary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen summary tables as long cells."""
    return _summary_cells(latest_summaries(Tables(spark, data_dir).raw_pages()))


def summary_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary row supplying each of the seven concepts per code."""
    return _line_items(latest_summaries(Tables(spark, data_dir).raw_pages()))


def summary_period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, period end and use of every summary value column."""
    return _period_columns(latest_summaries(Tables(spark, data_dir).raw_pages()))


def price_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """KR daily closes from each code's latest price feed."""
    return _price_feed_rows(Tables(spark, data_dir).raw_pages())


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable, dropped and replaced feed records per code."""
    return _feed_quality(Tables(spark, data_dir).raw_pages())


def feed_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's most recent 3,000 trading dates of valid closes."""
    return _feed_window(_price_feed_rows(Tables(spark, data_dir).raw_pages()), 3000)


def reported_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """KR member codes whose pages cannot be used in this run."""
    return R.reported_batch(Tables(spark, data_dir)).failures


def reported_ratio_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """KR ratio records as reported, with ROA and PER gaps filled."""
    return R.reported_batch(Tables(spark, data_dir)).records


def asof_valid_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last valid feed close on or before each KR record's period end."""
    b = R.reported_batch(Tables(spark, data_dir))
    return b.inputs.select("ticker", "freq", "period_end", "trade_date", "close")


def reported_gap_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each KR record's ROA and PER were reported or computed."""
    b = R.reported_batch(Tables(spark, data_dir))
    return fill_reported(b.inputs).select("ticker", "freq", "period_end",
                                          "roa_source", "per_source")


def reported_panel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KR batch as panel cells."""
    return R.reported_panel_cells(R.reported_batch(Tables(spark, data_dir)))


# ------------------------------------------------------------------ records


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar label of every US and KR record and its rank within the label."""
    t = Tables(spark, data_dir)
    us = _derived_records(t.statements(), t.prices(), t.shares()) \
        .select(F.lit("US").alias("market"), "ticker", "freq", "period_end")
    kr = R.reported_batch(t).records.select(F.lit("KR").alias("market"), "ticker", "freq",
                                            "period_end")
    recs = us.unionByName(kr).withColumn("label", period_label("freq", "period_end"))
    w = Window.partitionBy("market", "ticker", "freq", "label").orderBy("period_end")
    return recs.select("market", "ticker", "freq", "period_end", "label",
                       F.row_number().over(w).cast("int").alias("rank"))


# ------------------------------------------------------------------ store


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel of both markets with canonical keys."""
    return P.normalized_store(Tables(spark, data_dir).stored_cells())


def store_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tickers that collide after normalising."""
    return P.key_collisions(Tables(spark, data_dir).stored_cells())


def label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period order of each stored panel's labels."""
    return P.label_order(Tables(spark, data_dir).stored_cells())


def stored_aligned_to_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel reshaped to current membership (an empty batch merged)."""
    t = Tables(spark, data_dir)
    stored = P.normalized_store(t.stored_cells())
    empty = stored.limit(0)
    return P.merge_by_market(stored, empty, members_by_market(t))


def wide_panel_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panels exported as wide sheets and read back as long cells,
    empty cells kept: one row per (market, freq, ratio, ticker, label) of
    each sheet."""
    sheets = new_work_path(spark, "sheets")
    P.export_wide(P.normalized_store(Tables(spark, data_dir).stored_cells()), sheets)
    return P.read_sheets(spark, sheets, "US").unionByName(P.read_sheets(spark, sheets, "KR"))


# ------------------------------------------------------------------ refresh


def _store(spark: SparkSession, market: str) -> PanelStore:
    return PanelStore(spark, new_work_path(spark, f"panel-store-{market.lower()}"))


def _refresh_us(spark: SparkSession, data_dir: str) -> R.RefreshResult:
    t = Tables(spark, data_dir)
    return R.refresh_derived(t, _store(spark, "US"), seed=t.stored_cells())


def _refresh_kr(spark: SparkSession, data_dir: str) -> R.RefreshResult:
    t = Tables(spark, data_dir)
    return R.refresh_reported(t, _store(spark, "KR"), seed=t.stored_cells())


def refresh_derived_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole US refresh: the merged panel as written to a new store version."""
    return _refresh_us(spark, data_dir).panel


def refresh_reported_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole KR refresh: the merged panel as written to a new store version."""
    return _refresh_kr(spark, data_dir).panel


def run_summary_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts describing one US refresh."""
    return _refresh_us(spark, data_dir).summary


def run_summary_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts describing one KR refresh."""
    return _refresh_kr(spark, data_dir).summary


def _refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    us = _refresh_us(spark, data_dir).panel.select(F.lit("US").alias("market"), "*")
    kr = _refresh_kr(spark, data_dir).panel.select(F.lit("KR").alias("market"), "*")
    return us.unionByName(kr)


def refresh_from_sheets(spark: SparkSession, data_dir: str, sheets_dir: str) -> DataFrame:
    """Refresh both markets with the wide sheets below ``sheets_dir`` as their history.

    The merged panels are written as wide sheets to a new folder and returned as long cells.
    """
    t = Tables(spark, data_dir)
    us = R.refresh_derived(t, _store(spark, "US"), seed=P.read_sheets(spark, sheets_dir, "US")).panel
    kr = R.refresh_reported(t, _store(spark, "KR"), seed=P.read_sheets(spark, sheets_dir, "KR")).panel
    merged = us.select(F.lit("US").alias("market"), "*").unionByName(kr.select(F.lit("KR").alias("market"), "*"))
    P.export_wide(merged, new_work_path(spark, "wide-export"))
    return merged


def ratio_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every refreshed ratio within its market and period, and its value a year earlier."""
    return S.ratio_standing(_refreshed(spark, data_dir))


def company_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five companies most like each one, per market and year, by their ranks in four ratios."""
    return S.company_peers(S.ratio_standing(_refreshed(spark, data_dir)))


def filled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged cells that new data filled because the store had no value."""
    stored = P.normalized_store(Tables(spark, data_dir).stored_cells())
    return P.filled_gaps(_refreshed(spark, data_dir), stored)


def ignored_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member cells where new data disagrees with a stored value."""
    t = Tables(spark, data_dir)
    stored = P.normalized_store(t.stored_cells())
    us = R.derived_panel_cells(t).select(F.lit("US").alias("market"), "*")
    kr = R.reported_panel_cells(R.reported_batch(t)).select(F.lit("KR").alias("market"), "*")
    return P.ignored_restatements(stored, us.unionByName(kr), members_by_market(t))


def ratio_cross_section_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each ratio across
    companies per period label of the refreshed panels, with exact counts."""
    cells = _refreshed(spark, data_dir).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], 10000)
    return (cells.groupBy("market", "freq", "ratio", "label")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("market", "freq", "ratio", "label", "n",
                    F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def panel_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each market's refreshed panels as wide CSV sheets (one per market,
    frequency and ratio; labels in period order; rows by ticker) and return
    them combined: one row per sheet row, one column per label."""
    merged = _refreshed(spark, data_dir)
    out = new_work_path(spark, "wide-export")
    return P.export_wide(merged, out)
