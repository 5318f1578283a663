"""Packed ordering keys for "latest row" selections.

A row's position in (time, seq) order is packed into one decimal(38,0):
(microseconds since 1970 + 10^17) * 10^20 + (seq + 2^63). ``max`` and
``max_by`` over such a key run as hash aggregates with a map-side partial
step, whereas a max over a struct would force a sort-based aggregate.
Times within about 3,000 years of 1970 and any bigint seq fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "decimal(38,0)"
_TIME_OFFSET = 10 ** 17
_SEQ_SHIFT = 10 ** 20
_SEQ_OFFSET = 2 ** 63


def _dec(n: int) -> Column:
    return F.lit(str(n)).cast(KEY_TYPE)


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(t: Column) -> Column:
    """Microseconds since 1970 of a timestamp_ntz or date, with no zone."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), t.cast("timestamp_ntz"))


def order_key(micros: Column, seq: Column | None = None) -> Column:
    """Pack (micros, seq) into a key that sorts like the pair."""
    hi = (micros.cast(KEY_TYPE) + _dec(_TIME_OFFSET)) * _dec(_SEQ_SHIFT)
    lo = _dec(0) if seq is None else seq.cast(KEY_TYPE) + _dec(_SEQ_OFFSET)
    return (hi + lo).cast(KEY_TYPE)


def key_micros(key: Column) -> Column:
    return (F.floor(key / _dec(_SEQ_SHIFT)) - _dec(_TIME_OFFSET)).cast("bigint")


def key_seq(key: Column) -> Column:
    return (F.pmod(key, _dec(_SEQ_SHIFT)) - _dec(_SEQ_OFFSET)).cast("bigint")


def micros_to_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def micros_to_instant(micros: Column) -> Column:
    """Back to a timestamp instant (session-independent)."""
    return F.timestamp_micros(micros)
