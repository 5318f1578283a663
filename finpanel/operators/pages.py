"""Landed fetches: which fetch counts per page, and which pages failed.

Only the small metadata columns are read to pick the latest fetch; page
bodies are read afterwards for the chosen fetches alone, so stale retries
are never parsed and the body column is never shuffled by page key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.ordering import key_micros, key_seq, micros_to_instant, order_key
from finpanel.session import new_work_path, saved

FAILED_STATUS = 400


class FetchFailed(RuntimeError):
    """A page the job depends on failed on its latest fetch."""


def latest_pages(raw_pages: DataFrame) -> DataFrame:
    """One row per (kind, ticker, page_no): its latest fetch.

    Latest is the greatest fetched_at, ties broken by the greater fetch_id.
    A NULL ticker is a group of its own. ``failed`` is status >= 400.
    """
    key = order_key(F.unix_micros("fetched_at"), F.col("fetch_id"))
    g = (raw_pages.select("kind", "ticker", "page_no", "status", key.alias("k"))
         .groupBy("kind", "ticker", "page_no")
         .agg(F.max("k").alias("k"), F.max_by("status", "k").alias("status")))
    return g.select("kind", "ticker", "page_no",
                    key_seq(F.col("k")).alias("fetch_id"),
                    F.col("status"),
                    micros_to_instant(key_micros(F.col("k"))).alias("fetched_at"),
                    (F.col("status") >= FAILED_STATUS).alias("failed"))


def failed_fetches(raw_pages: DataFrame) -> DataFrame:
    """Pages whose latest fetch failed."""
    return (latest_pages(raw_pages).filter(F.col("failed"))
            .select("kind", "ticker", "page_no", "status", "fetched_at"))


def latest_of_kind(raw_pages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return latest_pages(raw_pages.filter(F.col("kind").isin(list(kinds))))


def bodies(raw_pages: DataFrame, latest: DataFrame, kind: str) -> DataFrame:
    """Bodies of the given latest fetches of one ``kind`` that did not fail.

    The fetch ids are few next to the bodies. They are written first, so that Spark knows how few
    before it plans the join and broadcasts them; bodies then stay where they were read.
    """
    ids = saved(latest.filter(~F.col("failed")).select("fetch_id"), new_work_path(raw_pages.sparkSession, "fetch-ids"))
    return (raw_pages.filter((F.col("kind") == kind) & (F.col("status") < FAILED_STATUS))
            .select("fetch_id", "kind", "ticker", "page_no", "body")
            .join(ids, "fetch_id", "left_semi"))


def require_no_failure(latest: DataFrame, what: str) -> None:
    """Raise when any of the given latest fetches failed."""
    bad = latest.filter(F.col("failed")).select("kind", "ticker", "page_no").limit(5).collect()
    if bad:
        raise FetchFailed(f"{what}: latest fetch failed for {[tuple(r) for r in bad]}")
