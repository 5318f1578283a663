"""A bit table of bounded size that tells most rows without a partner apart before a join.

It is small enough to go into the plan as a constant. A table filled by very many values lets
more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS, MOST_BITS = 1 << 20, 1 << 23


def bits_for(values: int) -> int:
    """The length of a table that lets few rows through by chance, up to MOST_BITS."""
    return min(MOST_BITS, max(FILTER_BITS, 1 << (16 * values).bit_length()))


def bit_table(df: DataFrame, column: str, size: int = FILTER_BITS) -> Column:
    """``size`` bits, a power of two, as an array of numbers, two set for each hash in ``column``."""
    bit = F.explode(F.array(*[F.shiftrightunsigned(column, s).bitwiseAND(F.lit(size - 1)) for s in (0, 32)]))
    rows = (df.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).collect())
    table = [0] * (size // 64)
    for r in rows:
        table[r["at"]] = r["bits"]
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def may_have(table: Column, hashed: Column, size: int = FILTER_BITS) -> Column:
    """False only if ``hashed`` is not in the column that the table of ``size`` bits was made from."""
    tests = []
    for s in (0, 32):
        bit = F.shiftrightunsigned(hashed, s).bitwiseAND(F.lit(size - 1))
        word = F.get(table, F.shiftright(bit, 6).cast("int"))
        tests.append(F.getbit(word, bit.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return tests[0] & tests[1]
