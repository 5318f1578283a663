"""US statement cells: typing, line-item choice and the period spine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finpanel.functions.columns import nan_to_null

# Line items that supply each concept, per statement, in priority order.
# Matching is exact and case-sensitive.
US_LINE_ITEMS: list[tuple[str, str, list[str]]] = [
    ("net_income", "income", ["Net Income"]),
    ("equity", "balance", ["Stockholders Equity", "Total Stockholder Equity",
                           "Common Stock Equity"]),
    ("assets", "balance", ["Total Assets"]),
    ("eps", "income", ["Diluted EPS", "Basic EPS"]),
]
CONCEPTS = [c for c, _, _ in US_LINE_ITEMS]


def alias_table(spark: SparkSession,
                line_items: Sequence[tuple[str, str, list[str]]] = US_LINE_ITEMS) -> DataFrame:
    rows = [(concept, stmt, item, prio)
            for concept, stmt, items in line_items
            for prio, item in enumerate(items)]
    return spark.createDataFrame(rows, "concept string, statement string, item string, priority int")


def _alias_items(line_items) -> list[str]:
    return sorted({i for _, _, items in line_items for i in items})


def period_end_of(period) -> F.Column:
    """'yyyy-MM-dd' or 'yyyy-MM-dd 00:00:00' to a date; anything else NULL."""
    p = F.col(period) if isinstance(period, str) else period
    return F.when(p.rlike(r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"),
                  F.try_to_date(F.substring(p, 1, 10), "yyyy-MM-dd"))


def statement_cells(statements: DataFrame) -> DataFrame:
    """One row per (ticker, freq, statement, item, period_end) with a valid date.

    NaN values read as NULL; exact repeated rows count once.
    """
    return (statements
            .select("ticker", "freq", "statement", "item",
                    period_end_of("period").alias("period_end"),
                    nan_to_null("value").alias("value"))
            .filter(F.col("period_end").isNotNull())
            .groupBy("ticker", "freq", "statement", "item", "period_end")
            .agg(F.max("value").alias("value")))


def picked_line_items(statements: DataFrame,
                      line_items: Sequence[tuple[str, str, list[str]]] = US_LINE_ITEMS) -> DataFrame:
    """Per (ticker, freq, concept), the first alias that exists in any row.

    The choice is per row, not per cell: a later alias never fills gaps of
    an earlier one.
    """
    spark = statements.sparkSession
    aliases = F.broadcast(alias_table(spark, line_items))
    present = (statements.filter(F.col("item").isin(_alias_items(line_items)))
               .select("ticker", "freq", "statement", "item"))
    best = (present.join(aliases, ["statement", "item"])
            .groupBy("ticker", "freq", "concept")
            .agg(F.min("priority").alias("priority")))
    # The alias name comes back from the literal table, so the aggregate
    # carries only an int and runs as a hash aggregate.
    return (best.join(aliases.select("concept", "priority", "item"), ["concept", "priority"])
            .select("ticker", "freq", "concept", "item"))


def aligned_statements(statements: DataFrame,
                       line_items: Sequence[tuple[str, str, list[str]]] = US_LINE_ITEMS) -> DataFrame:
    """The period spine: per (ticker, freq, period_end) of any picked row, the
    value of each concept's picked row (NULL when absent).

    One pass over the statements: a window per (ticker, freq, concept)
    finds the first alias present in any row (whatever its period), rows
    of that alias with a valid period date are kept, and one aggregation
    builds the spine. Repeated rows collapse in the aggregation.
    """
    spark = statements.sparkSession
    aliases = F.broadcast(alias_table(spark, line_items))
    rows = (statements.filter(F.col("item").isin(_alias_items(line_items)))
            .join(aliases, ["statement", "item"]))
    first = F.min("priority").over(Window.partitionBy("ticker", "freq", "concept"))
    picked = (rows.withColumn("first", first)
              .filter(F.col("priority") == F.col("first"))
              .select("ticker", "freq", "concept",
                      period_end_of("period").alias("period_end"),
                      nan_to_null("value").alias("value"))
              .filter(F.col("period_end").isNotNull()))
    concepts = [c for c, _, _ in line_items]
    return (picked.groupBy("ticker", "freq", "period_end")
            .agg(*[F.max(F.when(F.col("concept") == c, F.col("value"))).alias(c)
                   for c in concepts]))
