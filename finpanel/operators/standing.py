"""Where companies stand: ranks within a market's panel, peers, and daily valuations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.columns import FREQ_ANNUAL, safe_div
from finpanel.operators.asof import asof_join
from finpanel.operators.prices import price_observations, share_observations
from finpanel.operators.ratios import eps_with_fallback
from finpanel.operators.statements import aligned_statements
from finpanel.session import materialize

PEERS = ["market", "freq", "ratio", "label"]
# Companies whose peers one task looks for at a time.
BLOCK = 5_000
# How many companies on each side, by first rank, a search for peers starts with.
NEAR = 500


def with_ranks(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """``rows`` with ``rank`` (1 and the number of smaller values) and ``companies``, the size of the group.

    All values are sorted over the cluster by range; a rank is the number of the group's values in
    earlier ranges plus the rank within its own, so no task needs to hold a whole group. Equal values
    always fall into one range.
    """
    ranged = materialize(rows.repartitionByRange(*group, value).withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranged.groupBy(*group, "part").agg(F.count("*").alias("n"))
             .select(*group, "part", F.sum("n").over(whole).alias("companies"),
                     F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("smaller")))
    local = F.rank().over(Window.partitionBy(*group, "part").orderBy(value))
    return (ranged.withColumn("local", local).join(sizes, [*group, "part"])
            .select(*rows.columns, (F.col("smaller") + F.col("local")).alias("rank"), "companies"))


def ratio_standing(panel: DataFrame) -> DataFrame:
    """Rank of every value among its (market, freq, ratio, label), with the value of a year earlier.

    Equal values share a rank and the next one is skipped.
    """
    cells = materialize(panel.filter(F.col("value").isNotNull()).select(*PEERS, "ticker", "value"))
    year = F.when(F.col("label").rlike(r"^[0-9]{4}(Q[1-4])?\z"), F.substring("label", 1, 4).try_cast("int"))
    before = F.concat(F.lpad((year - 1).cast("string"), 4, "0"), F.substring("label", 5, 2))
    ranked = with_ranks(cells, PEERS, "value").withColumn("label_before", before)
    old = cells.select("market", "freq", "ratio", "ticker", F.col("label").alias("label_before"),
                       F.col("value").alias("year_ago"))
    return (ranked.join(old, ["market", "freq", "ratio", "ticker", "label_before"], "left")
            .select("market", "freq", "ratio", "ticker", "label", "value", "rank", "companies", "year_ago"))


def valued_days(statements: DataFrame, prices: DataFrame, shares: DataFrame) -> DataFrame:
    """Every ticker and trading day: the day's last close beside the figures of the last fiscal year that ended
    on or before it, with the share count known at that year's end (0 as NULL) and earnings per share.

    Days before the first fiscal year end are left out.
    """
    closes = (price_observations(prices).filter(F.col("close").isNotNull())
              .groupBy("ticker", F.to_date("local_time").alias("trade_date"))
              .agg(F.max(F.struct("local_time", "seq", "close")).alias("last"))
              .select("ticker", "trade_date", F.col("last.close").alias("close")))
    annual = aligned_statements(statements).filter(F.col("freq") == FREQ_ANNUAL)
    records = asof_join(annual.select("ticker", "period_end", "net_income", "equity", "eps"), share_observations(shares),
                        ["ticker"], "period_end", "local_time", ["seq"], ["shares"], "shares_time")
    valued = asof_join(closes, records, ["ticker"], "trade_date", "period_end", [],
                       ["net_income", "equity", "eps", "shares"], dense=False).filter(F.col("period_end").isNotNull())
    return valued.select("ticker", "trade_date", "close", "period_end", "equity", F.nullif("shares", F.lit(0.0)).alias("shares"),
                         eps_with_fallback(F.col("eps"), F.col("net_income"), F.col("shares")).alias("eps"))


def daily_valuations(statements: DataFrame, prices: DataFrame, shares: DataFrame) -> DataFrame:
    """PER and PBR of every ticker and trading day: the day's last close against the latest annual figures."""
    return valued_days(statements, prices, shares).select(
        "ticker", "trade_date", "close", "period_end", safe_div(F.col("close"), F.col("eps")).alias("per"),
        safe_div(F.col("close") * F.col("shares"), F.col("equity")).alias("pbr"))


def sector_valuations(days: DataFrame, sectors: DataFrame) -> DataFrame:
    """PER and PBR of the index and of each sector, per date, from its members' combined values.

    ``days`` is what :func:`valued_days` returns, ``sectors`` has each member's upper-case ``member``
    symbol and its ``sector``. A member without a close on a date counts with its latest one before. A
    ratio sums over the members that have both of its operands.
    """
    own = materialize(days.join(sectors, F.upper("ticker") == F.col("member")).select(
        "ticker", "sector", "trade_date", (F.col("close") * F.col("shares")).alias("value"),
        (F.col("eps") * F.col("shares")).alias("earnings"), F.col("equity").alias("book")))
    # Dates are numbered, one row for each trading day there is; a member's row holds until its next one.
    dates = own.select("trade_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("trade_date")))
    end = dates.count() + 1
    until = F.coalesce(F.lead("day").over(Window.partitionBy("ticker").orderBy("day")), F.lit(end)) - 1
    held = (own.join(dates, "trade_date").withColumn("until", until).drop("trade_date")
            .withColumn("day", F.explode(F.sequence("day", "until"))))
    both = lambda part, other: F.sum(F.when(F.col(part).isNotNull() & F.col(other).isNotNull(), F.col(part)))
    sums = {"market_value": F.sum("value"), "earned_value": both("value", "earnings"), "earned": both("earnings", "value"),
            "booked_value": both("value", "book"), "booked": both("book", "value")}
    by_sector = held.groupBy("day", "sector").agg(F.count("*").alias("companies"), *[c.alias(k) for k, c in sums.items()])
    levels = by_sector.select(F.explode(F.array(
        F.struct(F.lit("index").alias("level"), F.lit("").alias("group")),
        F.struct(F.lit("sector").alias("level"), F.col("sector").alias("group")))).alias("g"), "*")
    return (levels.groupBy("day", "g").agg(F.sum("companies").alias("companies"), *[F.sum(k).alias(k) for k in sums])
            .join(dates, "day")
            .select("trade_date", "g.level", F.col("g.group").alias("sector"), "companies", "market_value",
                    safe_div(F.col("earned_value"), F.col("earned")).alias("per"),
                    safe_div(F.col("booked_value"), F.col("booked")).alias("pbr")))


def nearest(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    """For each of ``own``, the ``places`` nearest others in ``everyone`` by squared distance of their points.

    ``everyone`` is in ticker order, which settles equal distances. Companies are sorted by their first rank, and
    those around a company are looked at until all others are farther away in that rank alone.
    """
    def points(companies: pa.StructArray) -> np.ndarray:
        return companies.field("ranks").flatten().to_numpy().reshape(len(companies), -1)

    for batch in batches:
        for i in range(batch.num_rows):
            own, everyone = batch["own"][i].values, batch["everyone"][i].values
            tickers, n = everyone.field("ticker"), len(everyone)
            order = np.argsort(points(everyone)[:, 0], kind="stable")
            ranks = np.ascontiguousarray(points(everyone)[order].T)
            k = min(places + 1, n)
            mine, peers, far = [], [], []
            for me, x in zip(pc.index_in(own.field("ticker"), tickers).to_pylist(), points(own)):
                middle, reach = int(np.searchsorted(ranks[0], x[0])), NEAR
                while True:
                    low, high = max(0, middle - reach), min(n, middle + reach)
                    d = sum((r[low:high] - v) ** 2 for r, v in zip(ranks, x))
                    limit = np.partition(d, k - 1)[k - 1] if len(d) >= k else np.inf
                    if (low == 0 or (x[0] - ranks[0, low - 1]) ** 2 > limit) and (high == n or (ranks[0, high] - x[0]) ** 2 > limit):
                        break
                    reach *= 4
                close = np.flatnonzero(d <= limit)
                at = order[low + close]
                found = np.lexsort((at, d[close]))
                found = found[at[found] != me][:places]
                mine.append(np.full(len(found), me))
                peers.append(at[found])
                far.append(d[close][found])
            sizes = [len(p) for p in peers]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(batch["market"][i], sum(sizes)), pa.repeat(batch["label"][i], sum(sizes)),
                 tickers.take(pa.array(np.concatenate(mine))), pa.array(np.concatenate([np.arange(1, s + 1) for s in sizes])),
                 tickers.take(pa.array(np.concatenate(peers))), pa.array(np.concatenate(far))],
                names=["market", "label", "ticker", "place", "peer", "distance"])


def company_peers(standing: DataFrame, places: int = 5, ratios: Sequence[str] = ("ROE", "PBR", "PER", "ROA")) -> DataFrame:
    """The ``places`` companies of the same market and year whose ranks are nearest, for every company that has
    all ``ratios``. Distance is the sum of squared differences of ranks; ties go by ticker.

    Companies are compared in blocks against all companies of their market and year, of which there is one row
    each; pairs are never written out. Blocks are dealt out one by one, so a task gets few copies of that row at a time.
    """
    own = standing.filter((F.col("freq") == FREQ_ANNUAL) & F.col("ratio").isin(*ratios))
    ranks = F.array(*[F.max(F.when(F.col("ratio") == r, F.col("rank"))) for r in ratios])
    points = (own.groupBy("market", "label", "ticker").agg(ranks.alias("ranks"))
              .filter(~F.exists("ranks", lambda r: r.isNull())))
    points = materialize(points)
    one = F.struct("ticker", "ranks")
    everyone = points.groupBy("market", "label").agg(F.array_sort(F.collect_list(one)).alias("everyone"))
    sizes = everyone.select("market", "label", F.expr(f"1 + size(everyone) div {BLOCK}").alias("blocks"))
    blocks = (points.join(sizes, ["market", "label"])
              .groupBy("market", "label", F.pmod(F.xxhash64("ticker"), "blocks").alias("block")).agg(F.collect_list(one).alias("own")))
    return (blocks.join(everyone, ["market", "label"]).repartition("market", "label", "block").select("market", "label", "own", "everyone")
            .mapInArrow(lambda b: nearest(b, places), "market string, label string, ticker string, place long, peer string, distance long")
            .withColumn("place", F.col("place").cast("int")))
