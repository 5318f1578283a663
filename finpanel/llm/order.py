"""Row numbers over tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.batches import written


def numbered(df: DataFrame, order: Sequence[str | Column], group: str | None = None) -> DataFrame:
    """``df`` with ``position``: 0, 1, 2, ... by ``order``, starting anew in each group.

    ``df`` is read twice and should be a written table. Rows are sorted in ranges, and a running
    sum over the ranges gives where each one starts, so no task sees a whole group. ``group`` must
    not be NULL. Rows that are equal in all of ``order`` are numbered as they come, once.
    """
    keys = [group] if group else []
    ranges = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # The upper bits of these numbers are the range, the lower ones count its rows.
    rows = written(ranges.withColumn("at", F.monotonically_increasing_id()), "ranges").withColumn("range", F.shiftright("at", 33))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, "range").agg(F.count("*").alias("rows"), F.min("at").alias("start"))
              .withColumn("shift", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("start")))
    return (rows.join(starts.drop("rows", "start"), [*keys, "range"])
            .withColumn("position", F.col("at") + F.col("shift")).select(*df.columns, "position"))
