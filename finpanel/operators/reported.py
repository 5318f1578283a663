"""KR ratio records: values as reported on summary pages, with ROA and PER
gaps filled from net income, assets, EPS and the feed close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.columns import FREQ_QUARTERLY, safe_div
from finpanel.operators.asof import asof_join
from finpanel.operators.pages import latest_of_kind
from finpanel.operators.summary import reported_values


def reported_failures(members: DataFrame, raw_pages: DataFrame,
                      summaries: DataFrame) -> DataFrame:
    """Member codes whose data cannot be used: no summary page, a failed latest
    summary fetch, a page that cannot be read or has no summary table, or a failed latest feed fetch."""
    summ = latest_of_kind(raw_pages, ["summary"]).select(
        "ticker", F.col("failed").alias("summary_failed"))
    feed = latest_of_kind(raw_pages, ["price_feed"]).filter(F.col("failed")) \
        .select("ticker", F.lit(True).alias("feed_failed"))
    read = summaries.select("ticker", F.col("table").isNotNull().alias("has_table"), F.col("error").alias("unreadable"))
    j = (members.join(summ, "ticker", "left")
         .join(feed, "ticker", "left")
         .join(read, "ticker", "left"))
    causes = F.concat_ws("; ", F.array(
        F.when(F.col("summary_failed").isNull(), F.lit("no summary page")),
        F.when(F.col("summary_failed"), F.lit("summary fetch failed")),
        F.when(F.col("unreadable").isNotNull(), F.concat(F.lit("summary page cannot be read: "), "unreadable"))
        .when(~F.col("summary_failed") & ~F.coalesce("has_table", F.lit(False)), F.lit("no summary table")),
        F.when(F.col("feed_failed"), F.lit("price feed fetch failed"))))
    return (j.select("ticker", "name", causes.alias("error"))
            .filter(F.col("error") != ""))


def reported_inputs(members: DataFrame, failures: DataFrame, summaries: DataFrame,
                    feed_rows: DataFrame) -> DataFrame:
    """Reported values of every usable member's kept columns, with the last
    valid feed close on or before each period end."""
    ok = members.join(failures, "ticker", "left_anti")
    vals = reported_values(summaries).join(ok, "ticker")
    return asof_join(vals, feed_rows.select("ticker", "trade_date", "close"),
                     ["ticker"], "period_end", "trade_date", [], ["close"])


def fill_reported(inputs: DataFrame) -> DataFrame:
    """ROE, PBR and EPS as reported; ROA and PER reported or computed."""
    k = F.when(F.col("freq") == FREQ_QUARTERLY, F.lit(4.0)).otherwise(F.lit(1.0))
    roa_c = safe_div(F.col("net_income"), F.col("assets")) * F.lit(100.0)
    per_c = safe_div(F.col("close"), F.col("eps") * k)
    return inputs.select(
        "ticker", "name", "freq", "period_end", "col_no",
        "roe", "pbr", F.coalesce(F.col("per"), per_c).alias("per"),
        F.coalesce(F.col("roa"), roa_c).alias("roa"), "eps",
        F.when(F.col("roa").isNotNull(), F.lit("reported"))
        .when(roa_c.isNotNull(), F.lit("computed")).alias("roa_source"),
        F.when(F.col("per").isNotNull(), F.lit("reported"))
        .when(per_c.isNotNull(), F.lit("computed")).alias("per_source"),
        "trade_date", "close")


RECORD_COLUMNS = ["ticker", "name", "freq", "period_end", "roe", "pbr", "per", "roa", "eps"]
