"""US price and share-count observations: wall-clock times, quality checks,
latest quotes and the history windows a refresh may use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.columns import nan_to_null, wall_clock


def wall_clock_prices(prices: DataFrame) -> DataFrame:
    """One row per distinct (ticker, ts, seq) at exchange wall-clock time.

    Re-landed copies share (ticker, ts, seq) and are equal, so keeping any
    one of them is deterministic. Corrections (larger seq) stay separate.
    """
    return (prices.dropDuplicates(["ticker", "ts", "seq"])
            .select("ticker", wall_clock("ts", "tz").alias("local_time"), "seq",
                    nan_to_null("close").alias("close")))


def wall_clock_shares(shares: DataFrame) -> DataFrame:
    """One row per distinct (ticker, ts, seq) share count at wall-clock time."""
    return (shares.dropDuplicates(["ticker", "ts", "seq"])
            .select("ticker", wall_clock("ts", "tz").alias("local_time"), "seq",
                    nan_to_null("shares").alias("shares")))


def price_observations(prices: DataFrame) -> DataFrame:
    """Price rows for as-of matching, without the de-duplication shuffle.

    The as-of reduction takes a max per key and day, which ignores exact
    copies, so they need not be removed first.
    """
    return prices.select("ticker", wall_clock("ts", "tz").alias("local_time"), "seq",
                         nan_to_null("close").alias("close"))


def share_observations(shares: DataFrame) -> DataFrame:
    return shares.select("ticker", wall_clock("ts", "tz").alias("local_time"), "seq",
                         nan_to_null("shares").alias("shares"))


def latest_quotes(prices: DataFrame) -> DataFrame:
    """Per ticker, the valid close with the greatest (wall-clock time, seq).

    Partial aggregation collapses a dense ticker on the map side, so no
    task receives all of its rows.
    """
    best = F.max(F.struct("local_time", "seq", "close"))
    return (price_observations(prices).filter(F.col("close").isNotNull())
            .groupBy("ticker").agg(best.alias("m"))
            .select("ticker", F.col("m.local_time").alias("price_time"),
                    F.col("m.seq").alias("seq"), F.col("m.close").alias("close")))


def price_coverage(prices: DataFrame, shares: DataFrame) -> DataFrame:
    """Per ticker: bar counts, NULL closes, corrections, span, share rows."""
    # Rows of one (ticker, wall-clock time) are few: sorted, they tell copies and corrections from the rows before
    # them, so a task holds sorted rows, which can spill, and no table of all keys.
    p = prices.select("ticker", "ts", "seq", wall_clock("ts", "tz").alias("local_time"),
                      nan_to_null("close").isNull().alias("no_close"))
    at = Window.partitionBy("ticker", "local_time").orderBy(F.asc_nulls_last("seq"), "ts", F.desc("no_close"))
    before = lambda c: F.lag(c).over(at).eqNullSafe(F.col(c))
    copy = F.coalesce(F.lag(F.lit(True)).over(at), F.lit(False)) & before("seq") & before("ts")
    # Re-landed copies share (ticker, ts, seq) and are equal: count them once. Two instants can share one
    # wall-clock time (the repeated hour when clocks go back).
    rows = p.select("ticker", "local_time", "no_close", copy.alias("copy"),
                    (~F.first("seq").over(at).eqNullSafe(F.col("seq"))).alias("correction"))
    pstats = (rows.filter(~F.col("copy")).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("bars"),
                   F.count_if("no_close").alias("null_closes"),
                   F.count_if("correction").alias("corrections"),
                   F.min("local_time").alias("first_price"),
                   F.max("local_time").alias("last_price")))
    s = wall_clock_shares(shares)
    sstats = (s.groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("share_rows"),
                   F.count_if(F.col("shares") == 0).alias("zero_shares")))
    j = pstats.join(sstats, "ticker", "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "ticker",
        F.coalesce(F.col("bars").cast("bigint"), zero).alias("bars"),
        F.coalesce(F.col("null_closes").cast("bigint"), zero).alias("null_closes"),
        F.coalesce(F.col("corrections").cast("bigint"), zero).alias("corrections"),
        "first_price", "last_price",
        F.coalesce(F.col("share_rows").cast("bigint"), zero).alias("share_rows"),
        F.coalesce(F.col("zero_shares").cast("bigint"), zero).alias("zero_shares"))


def latest_price_date(prices: DataFrame) -> dt.date | None:
    """The latest wall-clock date among price rows: one scalar to the Spark driver."""
    row = price_observations(prices).agg(F.max(F.to_date("local_time")).alias("d")).first()
    return row["d"] if row else None


def price_history_window(prices: DataFrame, shares: DataFrame, as_of: dt.date | None,
                         price_years: int = 10,
                         shares_since: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Observations a refresh may see: prices from ``as_of`` minus ``price_years``
    calendar years (at 00:00), share counts from ``shares_since``. Without a date,
    as when there are no prices, all prices count."""
    # A coarse bound on the stored instant (two days of slack covers any
    # zone offset) lets the Parquet scan skip older row groups; the exact
    # wall-clock bound follows.
    slack = dt.timedelta(days=2)
    p = prices
    if as_of:
        coarse = dt.datetime(as_of.year - price_years, as_of.month, 1, tzinfo=dt.timezone.utc) - slack
        p = p.filter(F.col("ts") >= F.lit(coarse))
    p = wall_clock_prices(p)
    if as_of:
        p = p.filter(F.col("local_time") >= F.add_months(F.lit(as_of), -12 * price_years).cast("timestamp_ntz"))
    shares_coarse = dt.datetime.combine(shares_since, dt.time(), dt.timezone.utc) - slack
    s = (wall_clock_shares(shares.filter(F.col("ts") >= F.lit(shares_coarse)))
         .filter(F.col("local_time") >= F.lit(shares_since).cast("timestamp_ntz")))
    return (p.select(F.lit("prices").alias("source"), "ticker", "local_time", "seq", F.col("close").alias("value"))
            .unionByName(s.select(F.lit("shares").alias("source"), "ticker", "local_time", "seq", F.col("shares").alias("value"))))
