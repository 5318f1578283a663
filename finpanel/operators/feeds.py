"""KR price feeds: daily closes parsed from each code's latest feed page.

Parsing is all built-in: ``regexp_extract_all`` finds the records, ``split``
cuts them into fields, and the checks are column expressions, so the work
stays in the JVM even for large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.columns import compact_date, lenient_number
from finpanel.operators.pages import bodies, latest_of_kind

# A record is a data="..." attribute value starting with eight digits and '|'.
_RECORD = r"""\sdata="(\d{8}\|[^"]*)\""""


def parse_feeds(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Every record of every feed page (``keys`` and ``body``), in text order
    (pos), with its parsed date and close (NULL when invalid)."""
    recs = pages.select(*keys, F.posexplode(
        F.regexp_extract_all(F.coalesce(F.col("body"), F.lit("")), F.lit(_RECORD), F.lit(1))
    ).alias("pos", "record"))
    parts = F.split(F.col("record"), r"\|")
    ok_shape = F.size(parts) >= 5
    trade_date = F.when(ok_shape, compact_date(F.get(parts, 0)))
    close = F.when(ok_shape, lenient_number(F.get(parts, 4)))
    return recs.select(*keys, "pos", trade_date.alias("trade_date"), close.alias("close"))


def daily_closes(records: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and trade date, the close of the last valid record."""
    return (_valid(records).groupBy(*keys, "trade_date")
            .agg(F.max_by("close", "pos").alias("close")))


def feed_records(raw_pages: DataFrame) -> DataFrame:
    """Records of every code's latest price feed that did not fail."""
    latest = latest_of_kind(raw_pages, ["price_feed"])
    return parse_feeds(bodies(raw_pages, latest, "price_feed").select("ticker", "body"), ["ticker"])


def _valid(recs: DataFrame) -> DataFrame:
    return recs.filter(F.col("trade_date").isNotNull() & F.col("close").isNotNull())


def price_feed_rows(raw_pages: DataFrame) -> DataFrame:
    """One close per (ticker, trade_date): the last valid record of that date."""
    return daily_closes(feed_records(raw_pages), ["ticker"])


def feed_quality(raw_pages: DataFrame) -> DataFrame:
    """Per code with a usable latest feed: records, dropped, replaced, days,
    first and last kept dates."""
    latest = latest_of_kind(raw_pages, ["price_feed"])
    feeds = bodies(raw_pages, latest, "price_feed").select("ticker").distinct()
    recs = feed_records(raw_pages)
    valid = F.col("trade_date").isNotNull() & F.col("close").isNotNull()
    stats = (recs.groupBy("ticker")
             .agg(F.count(F.lit(1)).alias("records"),
                  F.count_if(~valid).alias("dropped"),
                  F.count_if(valid).alias("kept"),
                  F.count_distinct(F.when(valid, F.col("trade_date"))).alias("days"),
                  F.min(F.when(valid, F.col("trade_date"))).alias("first_date"),
                  F.max(F.when(valid, F.col("trade_date"))).alias("last_date")))
    zero = F.lit(0).cast("bigint")
    return (feeds.join(stats, "ticker", "left")
            .select("ticker",
                    F.coalesce("records", zero).alias("records"),
                    F.coalesce("dropped", zero).alias("dropped"),
                    F.coalesce(F.col("kept") - F.col("days"), zero).alias("replaced"),
                    F.coalesce("days", zero).alias("days"),
                    "first_date", "last_date"))


def feed_history_window(rows: DataFrame, n: int = 3000) -> DataFrame:
    """Each code's ``n`` most recent trading dates, numbered from 1 (latest).

    The rank filter lets Spark keep only the top rows per code while
    sorting; a code's rows are bounded by the number of trading days.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    return (rows.withColumn("bar", F.row_number().over(w))
            .filter(F.col("bar") <= n)
            .select("ticker", "trade_date", "close", F.col("bar").cast("int").alias("bar")))
