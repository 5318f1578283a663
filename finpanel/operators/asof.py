"""Backward as-of join: for each probe date, the latest observation at or
before midnight starting that date.

Spark has no public as-of join, and an inequality join would emit every
(probe, observation) pair. Instead:

1. The dates of all probes, few next to the observations, cut time into intervals. Each
   observation belongs to the one it can serve: the first probe date whose midnight it does not pass.
2. Observations are reduced to the greatest ``(time, *order)`` row per key and interval. Each task does
   so for its own rows first, so only a few rows per key are shuffled, however dense the series is.
3. Probes and the reduced observations are unioned and scanned by one
   window per key in day order, carrying the last observation forward.

The carried struct keeps its value fields even when they are NULL, so a
matched observation with a missing value stays missing; filter the
observations first to skip such rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.session import materialize


_MATCH = "_asof_match"
_DAY = "_asof_day"
_SIDE = "_asof_side"


def serving_day(t: Column) -> Column:
    """First date whose midnight is at or after ``t`` (timestamp_ntz or date)."""
    d = F.to_date(t)
    at_midnight = t.cast("timestamp_ntz") == d.cast("timestamp_ntz")
    return F.when(at_midnight, d).otherwise(F.date_add(d, 1))


def reduce_to_days(obs: DataFrame, by: Sequence[str], time_col: str,
                   order: Sequence[str], values: Sequence[str],
                   match: str = _MATCH) -> DataFrame:
    """Per key and serving day, the observation with the greatest (time, *order).

    The result holds the key columns, the serving day and a struct ``match``
    with the observation's time, order column and values. Values of the
    winning row are kept even when NULL.

    Rows are shuffled once, by (key, serving day), so a key with dense intraday data is spread over
    its days. A task then sorts its rows and keeps each day's last one, which needs no table of all days in memory.
    """
    if len(order) > 1:
        raise ValueError("at most one tie-breaking column is supported")
    fields = [time_col, *order, *values]
    last = F.lead(F.lit(True)).over(Window.partitionBy(*by, _DAY).orderBy(*fields)).isNull()
    return (obs.select(*by, serving_day(F.col(time_col)).alias(_DAY), *fields).withColumn("_last", last)
            .filter("_last").select(*by, _DAY, F.struct(*fields).alias(match)))


def reduce_to_intervals(obs: DataFrame, by: Sequence[str], time_col: str, order: Sequence[str], values: Sequence[str],
                        ends: Sequence[dt.date], match: str = _MATCH) -> DataFrame:
    """As :func:`reduce_to_days`, with one row per key and interval between the sorted dates ``ends``.

    An interval goes by its last day. Observations after the last of ``ends`` are left out. Intervals are looked
    up by day in a broadcast table, which has one row for each calendar day they cover.
    """
    spark = obs.sparkSession
    spans = spark.createDataFrame([(a or b, b) for a, b in zip([None, *ends], ends)], "after date, until date")
    first = F.when(F.col("after") < F.col("until"), F.date_add("after", 1)).otherwise(F.col("until"))
    days = spans.select(F.explode(F.sequence(first, "until")).alias("_day"), F.col("until").alias(_DAY))
    day = F.greatest(serving_day(F.col(time_col)), F.lit(ends[0] if ends else None).cast("date"))
    best = F.max(F.struct(time_col, *order, *values)).alias(match)
    return obs.withColumn("_day", day).join(F.broadcast(days), "_day").groupBy(*by, _DAY).agg(best)


class Stream:
    """One observation series for :func:`asof_join_many`.

    obs: rows with the key columns, a timestamp_ntz or date ``time_col``,
        tie breakers ``order`` (greater wins) and the ``values`` to carry.
    time_alias: output name of the matched observation time.
    dense: whether a key has more observations than there are probe dates. A sparse series is
        reduced to days only, which needs no look at the probes first.
    """

    def __init__(self, obs: DataFrame, time_col: str, order: Sequence[str],
                 values: Sequence[str], time_alias: str | None = None, dense: bool = True):
        self.obs = obs
        self.time_col = time_col
        self.order = list(order)
        self.values = list(values)
        self.time_alias = time_alias or time_col
        self.dense = dense


def asof_join_many(probes: DataFrame, by: Sequence[str], probe_date: str,
                   streams: Sequence[Stream]) -> DataFrame:
    """Left backward as-of join of ``probes`` against several series at once.

    All series and the probes go through a single shuffle by key and a
    single window. Every probe column is kept, one output row per probe
    row; each stream adds its time alias and value columns, all NULL when
    no observation qualifies.
    """
    probe_cols = probes.columns
    ends: list[dt.date] = []
    if any(s.dense for s in streams):
        probes = materialize(probes)
        # Distinct dates, as many as the time span has at most.
        ends = sorted(r[0] for r in probes.select(probe_date).distinct().collect() if r[0])
    parts = [probes.select(*[F.col(c) for c in probe_cols],
                           F.col(probe_date).alias(_DAY),
                           F.lit(1).alias(_SIDE))]
    for i, s in enumerate(streams):
        args = (s.obs, by, s.time_col, s.order, s.values)
        match = f"{_MATCH}{i}"
        reduced = reduce_to_intervals(*args, ends, match) if s.dense else reduce_to_days(*args, match)
        parts.append(reduced.withColumn(_SIDE, F.lit(0)))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p, allowMissingColumns=True)
    w = (Window.partitionBy(*by).orderBy(F.col(_DAY), F.col(_SIDE))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for i in range(len(streams)):
        m = f"{_MATCH}{i}"
        both = both.withColumn(m, F.last(F.col(m), ignorenulls=True).over(w))
    out = both.filter(F.col(_SIDE) == 1)
    cols = [F.col(c) for c in probe_cols]
    for i, s in enumerate(streams):
        m = f"{_MATCH}{i}"
        cols.append(F.col(f"{m}.{s.time_col}").alias(s.time_alias))
        cols.extend(F.col(f"{m}.{v}").alias(v) for v in s.values)
    return out.select(*cols)


def asof_join(probes: DataFrame, obs: DataFrame, by: Sequence[str], probe_date: str,
              time_col: str, order: Sequence[str], values: Sequence[str],
              time_alias: str | None = None, dense: bool = True) -> DataFrame:
    """Left backward as-of join of ``probes`` against one series ``obs``."""
    return asof_join_many(probes, by, probe_date,
                          [Stream(obs, time_col, order, values, time_alias, dense)])
