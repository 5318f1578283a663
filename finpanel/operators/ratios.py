"""Ratio records: derived from statements (US) or reported on pages (KR).

Every division is ``try_divide``: a NULL operand or a zero divisor gives
NULL, negative values are kept and nothing is rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.functions.columns import FREQ_ANNUAL, FREQ_QUARTERLY, safe_div
from finpanel.operators.asof import Stream, asof_join, asof_join_many
from finpanel.operators.prices import price_observations, share_observations
from finpanel.operators.statements import aligned_statements

ANNUAL_START = dt.date(2022, 1, 1)
QUARTERLY_START = dt.date(2024, 10, 1)


def period_keys(aligned: DataFrame) -> DataFrame:
    return aligned.select("ticker", "freq", "period_end")


def asof_close(aligned: DataFrame, prices: DataFrame) -> DataFrame:
    """Per period, the last price row at or before midnight of period_end.

    A matched row with a NULL close keeps the NULL.
    """
    return asof_join(period_keys(aligned), price_observations(prices), ["ticker"],
                     "period_end", "local_time", ["seq"], ["close"],
                     time_alias="price_time")


def asof_shares(aligned: DataFrame, shares: DataFrame) -> DataFrame:
    """Per period, the last share count at or before midnight of period_end."""
    return asof_join(period_keys(aligned), share_observations(shares), ["ticker"],
                     "period_end", "local_time", ["seq"], ["shares"],
                     time_alias="shares_time")


def after_cutoff(df: DataFrame, annual_start: dt.date | None = ANNUAL_START,
                 quarterly_start: dt.date | None = QUARTERLY_START) -> DataFrame:
    """Keep periods on or after the start date of their frequency; without a date, all of them."""
    def kept(freq: str, start: dt.date | None) -> Column:
        own = F.col("freq") == freq
        return own if start is None else own & (F.col("period_end") >= F.lit(start))

    return df.filter(kept(FREQ_ANNUAL, annual_start) | kept(FREQ_QUARTERLY, quarterly_start))


def eps_with_fallback(eps: Column, ni: Column, shares: Column) -> Column:
    """Reported EPS (0 kept), else net income per as-of share."""
    return F.coalesce(eps, safe_div(ni, shares))


def derived_inputs(statements: DataFrame, prices: DataFrame, shares: DataFrame,
                   annual_start: dt.date | None = ANNUAL_START,
                   quarterly_start: dt.date | None = QUARTERLY_START) -> DataFrame:
    """Picked statement values of kept periods with the as-of close and shares.

    The cutoff is applied to the periods before the as-of join, never to the
    observations, which must reach back before it.
    """
    return inputs_from_observations(statements, price_observations(prices),
                                    share_observations(shares), annual_start, quarterly_start)


def inputs_from_observations(statements: DataFrame, price_obs: DataFrame, share_obs: DataFrame,
                             annual_start: dt.date | None = ANNUAL_START,
                             quarterly_start: dt.date | None = QUARTERLY_START) -> DataFrame:
    """As :func:`derived_inputs`, from observation rows (ticker, local_time,
    seq, close) and (ticker, local_time, seq, shares) at wall-clock time."""
    aligned = after_cutoff(aligned_statements(statements), annual_start, quarterly_start)
    return asof_join_many(
        aligned, ["ticker"], "period_end",
        [Stream(price_obs, "local_time", ["seq"], ["close"], "price_time"),
         Stream(share_obs, "local_time", ["seq"], ["shares"], "shares_time")])


def derive_ratios(inputs: DataFrame) -> DataFrame:
    """The five ratios from net income, equity, assets, EPS, close and shares."""
    ni, equity, assets = F.col("net_income"), F.col("equity"), F.col("assets")
    price, shares = F.col("close"), F.col("shares")
    eps = eps_with_fallback(F.col("eps"), ni, shares)
    annualise = F.when(F.col("freq") == FREQ_QUARTERLY, F.lit(4.0)).otherwise(F.lit(1.0))
    return inputs.select(
        "ticker", "freq", "period_end",
        safe_div(ni, equity).alias("roe"),
        safe_div(price * F.nullif(shares, F.lit(0.0)), equity).alias("pbr"),
        safe_div(price, eps * annualise).alias("per"),
        safe_div(ni, assets).alias("roa"),
        eps.alias("eps"))


def derived_ratio_records(statements: DataFrame, prices: DataFrame, shares: DataFrame,
                          annual_start: dt.date | None = ANNUAL_START,
                          quarterly_start: dt.date | None = QUARTERLY_START) -> DataFrame:
    """US ratio records per (ticker, freq, period_end)."""
    return derive_ratios(derived_inputs(statements, prices, shares,
                                        annual_start, quarterly_start))


def eps_sources(statements: DataFrame, prices: DataFrame, shares: DataFrame,
                picked: DataFrame, annual_start: dt.date | None = ANNUAL_START,
                quarterly_start: dt.date | None = QUARTERLY_START) -> DataFrame:
    """Whether each record's EPS was reported, computed or missing, and the
    EPS alias that was picked."""
    inp = derived_inputs(statements, prices, shares, annual_start, quarterly_start)
    computed = safe_div(F.col("net_income"), F.col("shares"))
    src = F.when(F.col("eps").isNotNull(), F.lit("reported")) \
        .when(computed.isNotNull(), F.lit("computed"))
    eps_item = picked.filter(F.col("concept") == "eps") \
        .select("ticker", "freq", F.col("item").alias("eps_item"))
    return (inp.select("ticker", "freq", "period_end", src.alias("eps_source"))
            .join(eps_item, ["ticker", "freq"], "left"))


def asof_staleness(statements: DataFrame, prices: DataFrame, shares: DataFrame,
                   annual_start: dt.date | None = ANNUAL_START,
                   quarterly_start: dt.date | None = QUARTERLY_START) -> DataFrame:
    """How old the matched price and share count are for each derived record.

    The as-of match has no age limit, so a record can be priced from a
    close months before its period end; this audit shows by how many days.
    Ages are whole days from the observation's wall-clock date to the period
    end, NULL when nothing matched.
    """
    inp = derived_inputs(statements, prices, shares, annual_start, quarterly_start)
    return inp.select(
        "ticker", "freq", "period_end", "price_time",
        F.datediff(F.col("period_end"), F.to_date("price_time")).alias("price_age_days"),
        "shares_time",
        F.datediff(F.col("period_end"), F.to_date("shares_time")).alias("shares_age_days"))
