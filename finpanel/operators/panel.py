"""Panels: ratio records as long (freq, ratio, ticker, label, value) cells,
and the history-preserving merge into a stored panel.

A panel is kept long. Its two axes, tickers and labels, are part of the
result: a label with no values and a member with no data both appear as
rows with NULL values. Wide sheets exist only on export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.columns import (FREQ_ANNUAL, FREQ_QUARTERLY, RATIOS, normalize_key, period_label,
                                        period_sort_key, ustrip)
from finpanel.session import materialize
from finpanel.sources.tables import STORED_CELLS, path_exists

CELL_KEY = ["freq", "ratio", "ticker", "label"]
FREQS = (FREQ_ANNUAL, FREQ_QUARTERLY)


class KeyCollision(RuntimeError):
    """Stored keys that become equal after normalising."""


def densify(keys: DataFrame, axis: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pair every row of ``keys`` with every ``axis`` row sharing ``on``.

    This is how a dense panel gets its empty cells. The axis (period labels) is first gathered to one
    row per ``on`` group, which the time span bounds; each key row is joined with its group's row
    and exploded in place.
    """
    on = list(on)
    extra = [c for c in axis.columns if c not in on]
    gathered = axis.groupBy(*on).agg(F.collect_list(F.struct(*extra)).alias("_axis"))
    return (keys.join(gathered, on).withColumn("_axis", F.explode("_axis"))
            .select(*keys.columns, *[F.col(f"_axis.{c}").alias(c) for c in extra]))


def ratio_cells(records: DataFrame, order_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Records (ticker, freq, period_end, roe..eps, ``order_col``) as long
    labelled cells (freq, ratio, ticker, label, ord, value), NULLs and the columns ``keep`` kept."""
    renamed = records.select(*keep, "ticker", "freq", "period_end",
                             F.col(order_col).alias("ord"),
                             *[F.col(r.lower()).alias(r) for r in RATIOS])
    long = renamed.unpivot([*keep, "ticker", "freq", "period_end", "ord"], RATIOS, "ratio", "value")
    return long.withColumn("label", period_label("freq", "period_end"))


def panel_cells(records: DataFrame, order_col: str) -> DataFrame:
    """A batch of records as panel cells.

    For each (freq, ratio, ticker, label) the value is the first non-null
    value in ``order_col`` order among records with that label; each ratio
    is chosen on its own. Rows: per (freq, ratio), every ticker with a
    non-null value crossed with every label of that freq among all records.
    """
    cells = ratio_cells(records, order_col)
    vals = (cells.filter(F.col("value").isNotNull())
            .groupBy(*CELL_KEY).agg(F.min_by("value", "ord").alias("value")))
    labels = records.select("freq", period_label("freq", "period_end").alias("label")).distinct()
    tickers = vals.select("freq", "ratio", "ticker").distinct()
    grid = densify(tickers, labels, on=["freq"])
    return grid.join(vals, CELL_KEY, "left").select(*CELL_KEY, "value")


def normalized_store(stored_cells: DataFrame) -> DataFrame:
    """Stored cells with canonical keys: tickers normalised per market, labels
    stripped, NaN read as NULL."""
    v = F.col("value")
    return stored_cells.select(
        "market", "freq", "ratio",
        normalize_key(F.col("market"), F.col("ticker")).alias("ticker"),
        ustrip("label").alias("label"),
        F.when(~F.isnan(v), v).alias("value"))


def key_collisions(stored_cells: DataFrame) -> DataFrame:
    """(market, normalised ticker) keys that come from several raw tickers."""
    return (stored_cells.select("market", "ticker",
                                normalize_key(F.col("market"), F.col("ticker")).alias("key"))
            .groupBy("market", "key")
            .agg(F.count_distinct("ticker").alias("variants"))
            .filter(F.col("variants") > 1)
            .select("market", F.col("key").alias("ticker"), "variants"))


def require_no_collisions(stored_cells: DataFrame) -> None:
    bad = key_collisions(stored_cells).limit(5).collect()
    if bad:
        raise KeyCollision(f"stored tickers collide after normalising: {[tuple(r) for r in bad]}")


def label_order(stored: DataFrame) -> DataFrame:
    """Position of each stored label within (market, freq), in period order."""
    labels = stored.select("market", "freq", ustrip("label").alias("label")).distinct()
    w = Window.partitionBy("market", "freq").orderBy(period_sort_key(F.col("label")))
    return labels.select("market", "freq", "label",
                         (F.row_number().over(w) - 1).cast("int").alias("position"))


def _dedup_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One value per key; a non-null value wins over NULL."""
    return cells.groupBy(*keys).agg(F.max("value").alias("value"))


def merge_preserve(stored: DataFrame, new: DataFrame, members: DataFrame) -> DataFrame:
    """Cell-wise upsert of ``new`` into ``stored`` (both long, canonical keys).

    Labels of a (freq, ratio) are its stored labels plus, when the batch has
    a non-null value there, all of the batch's labels; they are gathered
    before non-members are dropped. Rows: every member crossed with those
    labels. A stored non-null value wins, else the new value, else NULL.
    """
    stored = _dedup_cells(stored.select(*CELL_KEY, "value"), CELL_KEY)
    new = _dedup_cells(new.select(*CELL_KEY, "value"), CELL_KEY)
    live = new.filter(F.col("value").isNotNull()).select("freq", "ratio").distinct()
    new_labels = new.join(live, ["freq", "ratio"], "left_semi").select("freq", "ratio", "label")
    labels = stored.select("freq", "ratio", "label").unionByName(new_labels).distinct()
    panels = F.array(*[F.struct(F.lit(f).alias("freq"), F.lit(r).alias("ratio")) for f in FREQS for r in RATIOS])
    keys = members.select("ticker").distinct().select("ticker", F.inline(panels))
    grid = densify(keys, labels, on=["freq", "ratio"])
    s = stored.filter(F.col("value").isNotNull()).withColumnRenamed("value", "old")
    n = new.filter(F.col("value").isNotNull()).withColumnRenamed("value", "fresh")
    vals = s.join(n, CELL_KEY, "full_outer") \
        .select(*CELL_KEY, F.coalesce("old", "fresh").alias("value"))
    return grid.join(vals, CELL_KEY, "left").select(*CELL_KEY, "value")


def merge_by_market(stored: DataFrame, new: DataFrame, members: DataFrame) -> DataFrame:
    """:func:`merge_preserve` for several markets at once (a ``market`` column
    on all three inputs); markets never mix."""
    out = None
    for market in ["US", "KR"]:
        m = merge_preserve(stored.filter(F.col("market") == market),
                           new.filter(F.col("market") == market),
                           members.filter(F.col("market") == market))
        m = m.select(F.lit(market).alias("market"), *CELL_KEY, "value")
        out = m if out is None else out.unionByName(m)
    return out


def member_changes(stored: DataFrame, members: DataFrame) -> DataFrame:
    """Joiners (members without stored rows) and leavers (stored tickers that
    are no longer members), per market. Inputs carry ``market``."""
    s = stored.select("market", "ticker").distinct()
    m = members.select("market", "ticker").distinct()
    joiners = m.join(s, ["market", "ticker"], "left_anti").withColumn("change", F.lit("joiner"))
    leavers = s.join(m, ["market", "ticker"], "left_anti").withColumn("change", F.lit("leaver"))
    return joiners.unionByName(leavers)


def filled_gaps(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Merged cells with a value where the store had none. Inputs carry market."""
    keys = ["market"] + CELL_KEY
    had = stored.filter(F.col("value").isNotNull()).select(*keys).distinct()
    return (merged.filter(F.col("value").isNotNull())
            .join(had, keys, "left_anti").select(*keys, "value"))


def ignored_restatements(stored: DataFrame, new: DataFrame, members: DataFrame) -> DataFrame:
    """Member cells where stored and new values are both present and differ."""
    keys = ["market"] + CELL_KEY
    s = _dedup_cells(stored.filter(F.col("value").isNotNull()), keys) \
        .withColumnRenamed("value", "stored_value")
    n = new.filter(F.col("value").isNotNull()).select(*keys, F.col("value").alias("new_value"))
    return (s.join(n, keys)
            .filter(F.col("stored_value") != F.col("new_value"))
            .join(members.select("market", "ticker"), ["market", "ticker"], "left_semi")
            .select(*keys, "stored_value", "new_value"))


def ordered_labels(panel: DataFrame) -> list[str]:
    """Distinct labels of a panel in period order: the columns of its sheet, bounded by the time span."""
    rows = (panel.select(ustrip("label").alias("label")).distinct()
            .orderBy(period_sort_key(F.col("label"))).collect())
    return [r["label"] for r in rows]


def to_wide(panel: DataFrame, ids: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Long cells to one column per label (in the given order), rows sorted by
    ``ids``. Empty cells are NULL."""
    return (panel.groupBy(*ids).pivot("label", list(labels)).agg(F.max("value"))
            .orderBy(*ids))


SHEET_KEY = ["market", "freq", "ratio"]


def export_wide(panel: DataFrame, out_dir: str) -> DataFrame:
    """Write one wide CSV sheet per (market, freq, ratio) of a long panel.

    Each sheet has a ``Ticker`` column and one column per label of that
    sheet in period order; rows are sorted by ticker across the part files.
    Returns all sheets combined (one column per label of any sheet).
    """
    panel = materialize(panel)  # every sheet reads it again
    sheets = panel.select(*SHEET_KEY).distinct().collect()  # at most ten per market
    for s in sheets:
        part = panel.filter((F.col("market") == s["market"]) & (F.col("freq") == s["freq"])
                            & (F.col("ratio") == s["ratio"]))
        labels = ordered_labels(part)
        wide = to_wide(part.select("ticker", "label", "value"), ["ticker"], labels)
        (wide.withColumnRenamed("ticker", "Ticker")
         .write.mode("errorifexists").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
         .csv(f"{out_dir}/{s['market']}/{s['ratio']}/{s['freq']}"))
    return to_wide(panel, SHEET_KEY + ["ticker"], ordered_labels(panel))


def read_wide_csv(spark, path: str) -> DataFrame:
    """Read one exported wide sheet (``Ticker`` and one column per label)
    back as long cells (ticker, label, value), keeping empty cells.

    Columns are read by position and the header line as data, so labels come back as written, whatever
    their case or length.
    """
    header = spark.read.csv(path).first() or ["Ticker"]
    columns = [f"v{k}" for k in range(1, len(header))]
    schema = ", ".join(["ticker string", *(f"{c} double" for c in columns)])
    wide = spark.read.schema(schema).option("header", True).csv(path)
    if not columns:
        return wide.selectExpr("ticker", "'' as label", "cast(null as double) as value").limit(0)
    cells = F.array(*[F.struct(F.lit(label or "").alias("label"), F.col(c).alias("value")) for label, c in zip(header[1:], columns)])
    return wide.select("ticker", F.inline(cells))


def read_sheets(spark, sheets_dir: str, market: str) -> DataFrame:
    """All wide sheets of a market, laid out as :func:`export_wide` does, as stored cells.

    A sheet that is missing adds nothing: that ratio has no history.
    """
    cells = spark.createDataFrame([], STORED_CELLS)
    for freq in FREQS:
        for ratio in RATIOS:
            path = f"{sheets_dir}/{market}/{ratio}/{freq}"
            if path_exists(spark, path):
                cells = cells.unionByName(read_wide_csv(spark, path).select(
                    F.lit(market).alias("market"), F.lit(freq).alias("freq"), F.lit(ratio).alias("ratio"),
                    "ticker", "label", "value"))
    return cells
