"""What ratios were worth: trailing-year figures and the returns of companies grouped by ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.columns import FREQ_ANNUAL, FREQ_QUARTERLY, safe_div
from finpanel.operators.asof import Stream, asof_join, asof_join_many
from finpanel.operators.prices import price_observations, share_observations
from finpanel.operators.ratios import derived_ratio_records, eps_with_fallback
from finpanel.operators.standing import with_ranks
from finpanel.operators.statements import aligned_statements

RATIOS = ["ROE", "PBR", "PER", "ROA"]
POSITIVE_ONLY = ["PBR", "PER"]
# Days from the first to the last quarter end of a full year; anything else has a quarter missing or doubled.
YEAR_SPAN = (260, 290)


def trailing_ratios(statements: DataFrame, prices: DataFrame, shares: DataFrame) -> DataFrame:
    """ROE, ROA and PER over the last four quarters, per US ticker and quarter end.

    Net income and earnings per share are summed over the four quarters and NULL when one of them is; equity,
    assets and the close are those of the quarter end itself. Quarter ends without a full year have no row.
    """
    quarters = asof_join_many(
        aligned_statements(statements).filter(F.col("freq") == FREQ_QUARTERLY), ["ticker"], "period_end",
        [Stream(price_observations(prices), "local_time", ["seq"], ["close"], "price_time"),
         Stream(share_observations(shares), "local_time", ["seq"], ["shares"], "shares_time")])
    quarters = quarters.withColumn("eps", eps_with_fallback(F.col("eps"), F.col("net_income"), F.col("shares")))
    order = Window.partitionBy("ticker").orderBy("period_end")
    year = order.rowsBetween(-3, 0)
    total = lambda c: F.when(F.count(c).over(year) == 4, F.sum(c).over(year))
    span = F.datediff("period_end", F.lag("period_end", 3).over(order))
    rows = quarters.select("ticker", "period_end", "equity", "assets", "close", span.alias("span"),
                           total("net_income").alias("net_income"), total("eps").alias("eps"))
    return rows.filter(F.col("span").between(*YEAR_SPAN)).select(
        "ticker", "period_end", "net_income", "eps", safe_div(F.col("net_income"), F.col("equity")).alias("roe"),
        safe_div(F.col("net_income"), F.col("assets")).alias("roa"), safe_div(F.col("close"), F.col("eps")).alias("per"))


def ratio_backtest(statements: DataFrame, prices: DataFrame, shares: DataFrame, publication_delay: int = 90,
                   groups: int = 5) -> DataFrame:
    """Average return over the next month of companies grouped by each ratio, per month.

    A company is ranked by the annual figures that were published by the month's end: those of the latest
    fiscal year that ended ``publication_delay`` days before. Group 1 has the smallest figures; equal
    figures share a group. PBR and PER count only above 0.
    """
    month = F.trunc("local_time", "month")
    closes = (price_observations(prices).filter(F.col("close").isNotNull())
              .groupBy("ticker", month.alias("month")).agg(F.max(F.struct("local_time", "seq", "close")).alias("last"))
              .select("ticker", "month", F.col("last.close").alias("close")))
    order = Window.partitionBy("ticker").orderBy("month")
    following = F.when(F.lead("month").over(order) == F.add_months("month", 1), F.lead("close").over(order))
    returns = (closes.withColumn("change", safe_div(following, F.col("close")) - 1).filter(F.col("change").isNotNull())
               .withColumn("known", F.date_sub(F.last_day("month"), publication_delay)))
    figures = (derived_ratio_records(statements, prices, shares, None, None).filter(F.col("freq") == FREQ_ANNUAL)
               .select("ticker", "period_end", *[F.col(r.lower()).alias(r) for r in RATIOS]))
    rows = (asof_join(returns, figures, ["ticker"], "known", "period_end", [], RATIOS, dense=False)
            .unpivot(["month", "change"], RATIOS, "ratio", "figure")
            .filter(F.col("figure").isNotNull() & (~F.col("ratio").isin(*POSITIVE_ONLY) | (F.col("figure") > 0))))
    group = F.expr(f"cast(1 + {groups} * (rank - 1) div companies as int)")
    return (with_ranks(rows, ["month", "ratio"], "figure").groupBy("month", "ratio", group.alias("group"))
            .agg(F.count("*").alias("companies"), F.avg("change").alias("mean_return")))
