"""Drawing the documents that look most like a target set, by importance resampling.

Words are dealt by hash into buckets. How much more frequent a bucket is in the target texts than
in all documents is its gain; a document weighs the mean gain of its words. Gumbel noise
added to the weights turns the highest scores into a draw without replacement.

The draw needs the k-th highest score, not a sorted table: random pivots split the rows that are
still in question, exact counts tell which part holds the k-th row, and the next pivots come
from that part. Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from finpanel.llm.batches import small_batches, utf8, written
from finpanel.llm.order import numbered

# a-z, 0-9 and all of UTF-8 beyond ASCII make words, with A-Z taken as a-z; the rest parts them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
PIVOTS = 24


@dataclass(frozen=True)
class Draw:
    """Which share of the documents with at least ``min_words`` words is drawn, and how."""

    percent: int = 10
    min_words: int = 20
    run_words: int = 1
    buckets: int = 10_000
    seed: int = 2024


def feature_buckets(raw: bytes, draw: Draw) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of each run of 1 to ``run_words`` words."""
    words = raw.translate(WORD_BYTES).split()
    runs = [words] + [[b" ".join(words[k:k + n]) for k in range(len(words) - n + 1)] for n in range(2, draw.run_words + 1)]
    return len(words), np.fromiter((crc32(w) for run in runs for w in run), np.int64) % draw.buckets


def bucket_counts(df: DataFrame, text_column: str, draw: Draw) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(draw.buckets, np.int64)
        for b in small_batches(batches, "text"):
            for raw in utf8(b["text"]):
                total += np.bincount(feature_buckets(raw, draw)[1], minlength=draw.buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    rows = (df.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(draw.buckets, np.int64)
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    all_s, all_t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_s + n) / ((s + 1) * (all_t + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(key: object, seed: int) -> int:
    """Gumbel noise in thousandths, the same for a key in every run."""
    h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scores(df: DataFrame, gain: np.ndarray, draw: Draw, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            rows = []
            for key, raw in zip(b["id"].to_pylist(), utf8(b["text"])):
                n_words, found = feature_buckets(raw, draw)
                weight = int(gain[found].sum()) // len(found) if len(found) else 0
                rows.append((n_words, len(found), weight, weight + noise(key, draw.seed)))
            yield pa.RecordBatch.from_arrays([b["id"], *map(pa.array, np.array(rows, np.int64).T)],
                                             names=["id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long, score long")


def literal(key: Row, like: DataFrame) -> Column:
    """``key`` as a constant of the type it has in ``like``."""
    return F.struct(*map(F.lit, key)).cast(like.schema["key"].dataType)


def kth_key(rows: DataFrame, k: int) -> Row:
    """The ``k``-th smallest ``key`` of ``rows``, counted from 1. Keys are distinct.

    Each pass counts the rows at every pivot and in every gap between two, and takes random rows
    from each gap as the pivots of the next pass. The gap that holds the k-th row shrinks about
    PIVOTS times in a pass.
    """
    inside, pivots = rows, []
    while True:
        # Even places are gaps, odd ones the pivots themselves.
        place = F.lit(0)
        for p in pivots:
            at = literal(p, rows)
            place = place + F.when(F.col("key") > at, 2).when(F.col("key") == at, 1).otherwise(0)
        chance = F.xxhash64("row")
        parts = (inside.groupBy(place.alias("place"), F.pmod(chance, F.lit(PIVOTS)).alias("pick"))
                 .agg(F.count("*").alias("n"), F.min_by("key", chance).alias("key")).collect())
        for at in range(2 * len(pivots) + 1):
            here = sum(r["n"] for r in parts if r["place"] == at)
            if k <= here:
                break
            k -= here
        if at % 2:
            return pivots[at // 2]
        if at > 0:
            inside = inside.filter(F.col("key") > literal(pivots[at // 2 - 1], rows))
        if at < 2 * len(pivots):
            inside = inside.filter(F.col("key") < literal(pivots[at // 2], rows))
        pivots = sorted((r["key"] for r in parts if r["place"] == at), key=lambda p: (p["score"], p["id"] is not None, p["id"], p["row"]))


def resample(df: DataFrame, target: DataFrame, draw: Draw = Draw(), id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text") -> DataFrame:
    """Draw the documents of ``df`` that are most like the texts of ``target``.

    Returns ``id_column``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, one row for
    each input row. ``rank`` counts the drawn documents from 1, best first, ties by smaller id, and is
    NULL for the others. NULL and wordless texts weigh 0 and are drawn only if ``min_words`` is 0. Rows with
    equal ids have the same noise and count one by one. An empty table gives an empty result.
    """
    gain = gains(bucket_counts(df, text_column, draw), bucket_counts(target, target_column, draw))
    scored = scores(df, gain, draw, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
    # The order of the draw: high scores first, then small ids; the row number settles repeated rows.
    rows = written(scored, "scores").withColumn("key", F.struct((-F.col("score")).alias("score"), "id", "row"))
    able = rows.filter(F.col("n_words") >= draw.min_words)
    k = able.count() * draw.percent // 100
    out = [F.col("id").alias(id_column), "n_words", "n_features", "weight", "score"]
    if not k:
        return rows.select(*out, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= draw.min_words) & (F.col("key") <= literal(kth_key(able, k), rows))
    winners = numbered(rows.filter(drawn).drop("key"), [F.desc("score"), "id", "row"])
    return (rows.filter(~drawn).select(*out, F.lit(None).cast("long").alias("rank"))
            .unionByName(winners.select(*out, (F.col("position") + 1).alias("rank"))))
