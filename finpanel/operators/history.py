"""What successive refreshes changed, from panel versions kept side by side.

A version is all rows (freq, ratio, ticker, label, value) of one ``market`` and ``run_at``. Each is
compared with the same market's version before it; the first has nothing before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.columns import nan_to_null

VERSION = ["market", "run_at"]
CELL = ["freq", "ratio", "ticker", "label"]


def run_pairs(versions: DataFrame) -> DataFrame:
    """Each market's runs with the run ``before`` and the run ``after``; there are few runs."""
    order = Window.partitionBy("market").orderBy("run_at")
    return versions.select(*VERSION).distinct().select(
        *VERSION, F.lag("run_at").over(order).alias("before"), F.lead("run_at").over(order).alias("after"))


def _beside_previous(rows: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Every key of a version or of the one before it, with ``is_now``, ``was`` and both values.

    Each row counts for its own run and, as what was before, for the next one, so one aggregation
    compares all versions.
    """
    own = rows.withColumns({"is_now": F.lit(True), "was": F.lit(False)})
    next_run = (rows.join(runs.filter(F.col("after").isNotNull()).select(*VERSION, "after"), VERSION)
                .withColumn("run_at", F.col("after")).drop("after")
                .withColumns({"is_now": F.lit(False), "was": F.lit(True)}))
    return (own.unionByName(next_run).groupBy(*VERSION, *keys)
            .agg(F.bool_or("is_now").alias("is_now"), F.bool_or("was").alias("was"),
                 F.max(F.when(F.col("is_now"), F.col("value"))).alias("value"),
                 F.max(F.when(F.col("was"), F.col("value"))).alias("old")))


def version_changes(versions: DataFrame) -> DataFrame:
    """Per version: its tickers, labels, cells and filled cells, and how many cells were newly
    filled, changed and lost since the version before. NaN is an empty cell."""
    cells = versions.select(*VERSION, *CELL, nan_to_null("value").alias("value"))
    both = _beside_previous(cells, run_pairs(versions), CELL)
    now = lambda c: F.when(F.col("is_now"), F.col(c))
    has, had = F.col("value").isNotNull(), F.col("old").isNotNull()
    return both.groupBy(*VERSION).agg(
        F.count_distinct(now("ticker")).alias("tickers"), F.count_distinct(now("label")).alias("labels"),
        F.count_if("is_now").alias("cells"), F.count("value").alias("filled"),
        F.count_if(has & ~had).alias("newly_filled"),
        F.count_if(has & had & (F.col("value") != F.col("old"))).alias("changed"),
        F.count_if(had & ~has).alias("lost"))


def member_history(versions: DataFrame) -> DataFrame:
    """Tickers that joined or left with each version but a market's first."""
    members = versions.select(*VERSION, "ticker").distinct().withColumn("value", F.lit(None).cast("double"))
    runs = run_pairs(versions)
    later = runs.filter(F.col("before").isNotNull()).select(*VERSION)
    return (_beside_previous(members, runs, ["ticker"]).filter(F.col("is_now") != F.col("was"))
            .join(later, VERSION, "left_semi")
            .select(*VERSION, "ticker", F.when(F.col("is_now"), "joiner").otherwise("leaver").alias("change")))


def value_origins(versions: DataFrame) -> DataFrame:
    """For every value in a market's latest version, the run ``since`` which it has stood unchanged.

    Versions count back from the latest, 1. Those that hold a value in a cell without a break are the
    ones whose number equals their place among all versions with that value there.
    """
    back = Window.partitionBy("market").orderBy(F.desc("run_at"))
    runs = versions.select(*VERSION).distinct().withColumn("age", F.row_number().over(back))
    held = (versions.select(*VERSION, *CELL, nan_to_null("value").alias("value")).filter(F.col("value").isNotNull())
            .join(runs, VERSION))
    place = F.dense_rank().over(Window.partitionBy("market", *CELL, "value").orderBy("age"))
    return (held.withColumn("place", place).filter(F.col("place") == F.col("age"))
            .groupBy("market", *CELL, "value")
            .agg(F.min("run_at").alias("since"), F.max("age").cast("long").alias("versions")))


def packed(versions: DataFrame) -> DataFrame:
    """All versions in one table that holds each unchanged value once, with its first and last run.

    A row stands for successive versions that all hold the cell with the same value; empty cells (NULL or NaN)
    are kept like values. A version without the cell ends the stretch. Versions are few, so a cell's
    window is small.
    """
    numbers = versions.select(*VERSION).distinct().withColumn("no", F.row_number().over(Window.partitionBy("market").orderBy("run_at")))
    cells = versions.select(*VERSION, *CELL, nan_to_null("value").alias("value")).join(numbers, VERSION)
    order = Window.partitionBy("market", *CELL).orderBy("no")
    goes_on = (F.lag("no").over(order) == F.col("no") - 1) & F.lag("value").over(order).eqNullSafe(F.col("value"))
    stretch = F.count_if(~F.coalesce("goes_on", F.lit(False))).over(order)
    return (cells.withColumn("goes_on", goes_on).withColumn("stretch", stretch)
            .groupBy("market", *CELL, "stretch")
            .agg(F.max("value").alias("value"), F.min("run_at").alias("first_run"), F.max("run_at").alias("last_run"))
            .drop("stretch"))


def version_at(history: DataFrame, market: str, run_at: dt.datetime) -> DataFrame:
    """The cells of one version, read back from a table that :func:`packed` made."""
    return (history.filter((F.col("market") == market) & F.lit(run_at).between(F.col("first_run"), F.col("last_run")))
            .select("market", *CELL, "value"))
