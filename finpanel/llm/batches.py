"""Helpers for tasks that read texts as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from finpanel.session import new_work_path, saved

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text, so that what a task
    holds in Python follows the size of a slice and not of a whole Arrow batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; NULL becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return pc.fill_null(column.cast(kind), b"").to_pylist()


def word_hashes(raw: bytes) -> np.ndarray:
    """A hash for each word between ASCII white space, A-Z taken as a-z; the same in every process."""
    words = raw.translate(LOWER).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values. Sorting hashes is much faster than numpy.unique, which puts them in a hash table."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per array, without making Python objects of the elements."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """The rows of a sorted partition by their integer keys; a group may span several batches."""
    kept: dict[str, np.ndarray] = {}
    for b in batches:
        if not b.num_rows:
            continue
        columns = {c: b[c].to_numpy(zero_copy_only=False) for c in b.schema.names}
        if kept:
            columns = {c: np.concatenate([kept[c], x]) for c, x in columns.items()}
        cuts = np.flatnonzero(np.any([np.diff(columns[k]) != 0 for k in keys], axis=0)) + 1
        starts = [0, *cuts.tolist()]
        for a, z in zip(starts, starts[1:]):
            yield tuple(int(columns[k][a]) for k in keys), {c: x[a:z] for c, x in columns.items()}
        kept = {c: x[starts[-1]:] for c, x in columns.items()}
    if kept:
        yield tuple(int(kept[k][0]) for k in keys), kept


def merged(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """Small batches put together, so that each one sent to Spark is worth its cost."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        held.append(b)
        if len(held) >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Later steps then start from committed files, whichever executors are lost.
    """
    path = new_work_path(df.sparkSession, name)
    table = saved(df, path)
    if (made := _made.get()) is not None:
        made.append(path)
    return table


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``written`` makes inside this block when it ends.

    Nothing that is still to be computed from them may leave the block; write a result before.
    """
    token = _made.set([])
    try:
        yield
    finally:
        for path in _made.get():
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        _made.reset(token)
