"""Quality rules judged per document and per host.

Each document is measured and checked against rules. Failures are added up by host (domain or
source). A host's failure rate is shrunk towards the rate of all hosts with a beta prior that is
fitted to the hosts themselves, so that a handful of bad pages does not condemn a small host. A
host whose shrunk rate is too high is rejected with all of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.llm.batches import small_batches, utf8, written

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    """Limits of the rules. The first two reject a document by themselves; the others only
    count against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_dup_line_percent: int = 50
    max_symbol_percent: int = 10
    word_length: tuple[float, float] = (2.0, 15.0)
    max_host_rate: float = 0.9


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    windows = (h[:-2] * a + h[1:-1]) * b + h[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    start = np.zeros(len(words), bool)
    start[order[1:][same]] = True
    start[order[:-1][same]] = True
    hit = start.copy()
    hit[1:] |= start[:-1]
    hit[2:] |= start[:-2]
    return int(hit.sum())


def measure_text(raw: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text in UTF-8. Words end at ASCII white space."""
    words = raw.split()
    joined = b"".join(words)
    letters = len(joined.decode())
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), letters, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), repeated_words(words))


def measure(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            host_column: str = "source") -> DataFrame:
    """``id``, ``host`` and the MEASURES of every row; a NULL text has no words."""
    docs = df.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"),
                     F.col(text_column).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    out = f"id {kinds['id']}, host {kinds['host']}, " + ", ".join(f"{m} long" for m in MEASURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            values = np.array([measure_text(raw) for raw in utf8(b["text"])], np.int64)
            yield pa.RecordBatch.from_arrays([b["id"], b["host"], *map(pa.array, values.T)],
                                             names=["id", "host", *MEASURES])

    return docs.mapInArrow(run, out)


def base_failed(rules: Rules) -> Column:
    return ((F.col("n_words") < rules.min_words)
            | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))


def any_failed(rules: Rules) -> Column:
    low, high = rules.word_length
    return (base_failed(rules)
            | (100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines"))
            | (100 * F.col("n_symbols") > rules.max_symbol_percent * F.col("word_chars"))
            | (F.col("word_chars") < low * F.col("n_words"))
            | (F.col("word_chars") > high * F.col("n_words")))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution with the mean and spread of the hosts' failure rates.

    By moments: the spread that sampling alone gives is taken off first. Hosts that
    differ no more than by chance give a strong prior, of the weight of all their documents.
    """
    m = hosts.agg(F.sum("docs").alias("docs"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                  F.avg(F.col("failed") / F.col("docs")).alias("rate"),
                  F.coalesce(F.var_samp(F.col("failed") / F.col("docs")), F.lit(0.0)).alias("spread"),
                  F.avg(1 / F.col("docs")).alias("share")).first()
    if not m["docs"]:
        return 1.0, 1.0
    mean = min(max(m["rate"], 0.5 / m["docs"]), 1 - 0.5 / m["docs"])
    own = m["spread"] - mean * (1 - mean) * m["share"]
    weight = min(mean * (1 - mean) / own - 1, m["docs"]) if own > 0 else m["docs"]
    weight = max(weight, 1.0)
    return mean * weight, (1 - mean) * weight


def host_verdicts(measured: DataFrame, rules: Rules) -> DataFrame:
    """``host``, ``docs``, ``failed``, ``host_rate`` (shrunk) and ``host_rejected``."""
    hosts = measured.groupBy("host").agg(F.count("*").alias("docs"),
                                         F.count_if(any_failed(rules)).alias("failed"))
    a, b = beta_prior(hosts)
    rate = (F.col("failed") + F.lit(a)) / (F.col("docs") + F.lit(a + b))
    return (hosts.withColumn("host_rate", rate)
            .withColumn("host_rejected", F.col("host_rate") > rules.max_host_rate))


def judge(df: DataFrame, rules: Rules = Rules(), id_column: str = "doc_id", text_column: str = "text",
          host_column: str = "source") -> DataFrame:
    """Measures and verdict of every document.

    Returns ``id_column``, the MEASURES, ``base_failed``, ``host_rate`` and ``kept``. One row for
    each input row. Rows without a host are judged together as one host. An empty table gives
    an empty result; further columns of ``df`` are ignored.
    """
    measured = written(measure(df, id_column, text_column, host_column), "measures")
    verdicts = host_verdicts(measured, rules).select(F.col("host").alias("judged"), "host_rate", "host_rejected")
    return (measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged")), "left")
            .withColumn("base_failed", base_failed(rules))
            .select(F.col("id").alias(id_column), *MEASURES, "base_failed", "host_rate",
                    (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept")))
