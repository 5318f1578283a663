"""KR summary pages: choosing the financial summary table and reading it as
long cells, line items and value columns.

A page stays one row from parsing on: its chosen table is a struct of header and body
rows, from which column expressions take cells, line items and periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.functions.columns import (FREQ_ANNUAL, FREQ_QUARTERLY, collapse_space,
                                        lenient_number, period_month_end, ustrip)
from finpanel.operators.pages import bodies, latest_of_kind
from finpanel.session import materialize, new_work_path, saved
from finpanel.sources.html import TABLES, html_tables
from finpanel.sources.tables import path_exists

# Row-label prefixes of the seven concepts, matched case-sensitively on the
# stripped label: net income, total assets, then the five ratios.
KR_CONCEPT_PREFIXES: list[tuple[str, str]] = [
    ("net_income", "당기순이익"),
    ("assets", "자산총계"),
    ("roe", "ROE"),
    ("roa", "ROA"),
    ("per", "PER"),
    ("pbr", "PBR"),
    ("eps", "EPS"),
]
ANNUAL_SECTION = "Annual"
QUARTER_SECTION = "Net Quarter"


# Part of the folder name of remembered tables. Change it when a rule of parsing or choosing changes.
RULES = "rules-1"


def _is_summary(table: Column) -> Column:
    """Two header rows, the top one naming both sections, and first-column cells that mention ROE and EPS."""
    top = F.transform(F.get(table["header"], F.lit(0)), collapse_space)
    labels = F.transform(table["body"], lambda row: F.get(row, F.lit(0)))
    some = lambda texts, part: F.coalesce(F.exists(texts, lambda t: t.contains(part)), F.lit(False))
    return ((F.size(table["header"]) == 2) & some(top, ANNUAL_SECTION) & some(top, QUARTER_SECTION)
            & some(labels, "ROE") & some(labels, "EPS"))


def summary_tables(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` with ``table`` and ``error`` in place of ``body``.

    ``table`` is the page's first summary table, with white space collapsed in its texts; NULL when
    there is none.
    """
    clean = lambda rows: F.transform(rows, lambda row: F.transform(row, collapse_space))
    found = html_tables(pages).withColumn("table", F.get(F.filter("tables", _is_summary), F.lit(0))).drop("tables")
    t = F.col("table")
    cleaned = F.struct(t["table_no"].alias("table_no"), clean(t["header"]).alias("header"), clean(t["body"]).alias("body"))
    return found.withColumn("table", F.when(t.isNotNull(), cleaned))


def latest_summaries(raw_pages: DataFrame, remembered: str | None = None) -> DataFrame:
    """``ticker``, ``table`` and ``error`` of every code's latest summary page that did not fail.

    With a folder ``remembered``, tables are kept there by a digest of the page's body, and
    a page that has not changed since an earlier run is not parsed again.
    """
    latest = latest_of_kind(raw_pages, ["summary"])
    pages = bodies(raw_pages, latest, "summary").select("fetch_id", "ticker", "body")
    if remembered is None:
        return materialize(summary_tables(pages.drop("fetch_id")).select("ticker", "table", "error"))
    spark, folder = raw_pages.sparkSession, f"{remembered}/{RULES}"
    schema = f"ticker string, digest string, error string, table {TABLES[len('array<'):-1]}"
    digest = F.sha2(F.coalesce("body", F.lit("")).cast("binary"), 256).alias("digest")
    digests = saved(pages.select("fetch_id", "ticker", digest), new_work_path(spark, "page-digests"))
    fresh = digests
    if path_exists(spark, folder):
        known = spark.read.schema(schema).parquet(folder).select("ticker", "digest")
        fresh = digests.join(known, ["ticker", "digest"], "left_anti")
    # Ids are few next to the bodies and of known size, so they are broadcast and bodies stay where they were read.
    unread = pages.drop("ticker").join(fresh, "fetch_id").drop("fetch_id")
    summary_tables(unread).select("ticker", "digest", "error", "table").write.mode("append").parquet(folder)
    return digests.join(spark.read.schema(schema).parquet(folder), ["ticker", "digest"]).select("ticker", "table", "error")


def summary_table_pick(summaries: DataFrame) -> DataFrame:
    """Per ticker, the number of its summary table on the page."""
    return summaries.filter(F.col("table").isNotNull()).select("ticker", F.col("table.table_no").alias("table_no"))


def summary_cells(summaries: DataFrame) -> DataFrame:
    """The summary tables as long cells: one row per body row and value column."""
    rows = (summaries.filter(F.col("table").isNotNull())
            .select("ticker", F.col("table.header").alias("header"), F.posexplode("table.body").alias("row_no", "row")))
    cells = rows.select("ticker", "row_no", "header", F.get("row", F.lit(0)).alias("row_label"),
                        F.posexplode(F.slice("row", 2, F.size("row"))).alias("col_no", "text"))
    above = lambda k: F.get(F.get("header", F.lit(k)), F.col("col_no") + 1)
    return (cells.filter(F.col("text").isNotNull())
            .select("ticker", "row_no", "col_no", "row_label", above(0).alias("section"), above(1).alias("period"),
                    "text", lenient_number("text").alias("value")))


def _line_item(prefix: str) -> Column:
    """The first row of ``table`` with values whose stripped label starts with ``prefix``: row_no, row_label and cells."""
    rows = F.transform("table.body", lambda row, k: F.struct(
        k.alias("row_no"), F.get(row, F.lit(0)).alias("row_label"), row.alias("cells")))
    return F.get(F.filter(rows, lambda r: (F.size(r["cells"]) > 1) & ustrip(r["row_label"]).startswith(prefix)), F.lit(0))


def summary_line_items(summaries: DataFrame,
                       prefixes: Sequence[tuple[str, str]] = KR_CONCEPT_PREFIXES) -> DataFrame:
    """Per ticker and concept, the first row whose stripped label starts with
    the concept's prefix. Concepts go by their prefixes."""
    items = F.array(*[F.struct(F.lit(prefix).alias("concept"), _line_item(prefix).alias("r")) for _, prefix in prefixes])
    return (summaries.select("ticker", F.inline(items)).filter(F.col("r").isNotNull())
            .select("ticker", "concept", "r.row_no", "r.row_label"))


def _value_columns() -> Column:
    """Number and header texts of each column of ``table`` but the first that has body cells."""
    width = F.array_max(F.transform("table.body", F.size))
    used = F.filter(F.when(width > 1, F.sequence(F.lit(1), width - 1)),
                    lambda c: F.exists("table.body", lambda row: F.get(row, c).isNotNull()))
    above = lambda k, c: F.get(F.get("table.header", F.lit(k)), c)
    return F.transform(used, lambda c: F.struct((c - 1).alias("col_no"), above(0, c).alias("section"), above(1, c).alias("period")))


def summary_period_columns(summaries: DataFrame, keep: Sequence[str | Column] = ("ticker",)) -> DataFrame:
    """Each value column's frequency, period end and whether it is kept, beside the columns ``keep``."""
    cols = summaries.filter(F.col("table").isNotNull()).select(*keep, F.inline(_value_columns()))
    sec = F.col("section")
    freq = F.when(sec.contains(ANNUAL_SECTION), F.lit(FREQ_ANNUAL)) \
        .when(sec.contains(QUARTER_SECTION), F.lit(FREQ_QUARTERLY))
    estimate = F.coalesce(F.col("period").contains("(E)"), F.lit(False))
    pe = period_month_end(F.col("period"))
    return cols.select("*", freq.alias("freq"), estimate.alias("estimate"), pe.alias("period_end"),
                       (freq.isNotNull() & pe.isNotNull() & ~estimate).alias("kept"))


def reported_values(summaries: DataFrame, by: Sequence[str] = ("ticker",),
                    prefixes: Sequence[tuple[str, str]] = KR_CONCEPT_PREFIXES) -> DataFrame:
    """Per kept column, the values of the seven concepts' rows.

    One row per (``by``, freq, period_end), where ``by`` tells pages apart: of two columns with the
    same key the leftmost wins. Columns: ``by``, freq, period_end, col_no and one
    column per concept (NULL when unmatched).
    """
    concepts = [c for c, _ in prefixes]
    rows = [_line_item(prefix)["cells"].alias(c) for c, prefix in prefixes]
    cols = summary_period_columns(summaries, [*by, *rows]).filter(F.col("kept"))
    # Leftmost column per key: the smallest col_no carries its values along.
    packed = F.struct("col_no", *[lenient_number(F.get(c, F.col("col_no") + 1)).alias(c) for c in concepts])
    return (cols.groupBy(*by, "freq", "period_end").agg(F.min(packed).alias("r"))
            .select(*by, "freq", "period_end", "r.*"))
