"""Near copies by the exact Jaccard similarity of word shingles.

Every pair of documents whose shingle sets are similar enough is linked, and none but those:

1. Documents fall into bands by the size of their set; similar sets lie in the same band or in
   neighbouring ones. For each band the shingles are dealt by hash into one part more than two
   similar sets of that size can differ in. At least one part is then the same in both, so
   documents with a common part are the candidates.
2. Each candidate is first compared with the smallest document of its part only. In a
   group of near copies, that already connects nearly all of them, without making pairs.
3. Parts whose documents are still not connected are compared in full, in tiles. A tile with few pairs that may be
   similar returns those. One with more pairs than documents returns the documents; their texts are then compared in
   the tile, where each link found spares the pairs that it connects. So no tile returns more rows than it reads.
4. A bitmap of each set, as long as the band needs, bounds the overlap of every candidate pair from above by
   counting bits. For pairs that may reach the threshold, the sorted shingle arrays are
   intersected for the true similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.batches import MIX, distinct, groups, merged, small_batches, utf8, word_hashes, written
from finpanel.llm.bits import bit_table, may_have
from finpanel.llm.components import components

# The most documents, and about the most shingles, on each side of a tile.
TILE, TILE_SHINGLES = 2_000, 5_000_000
# Documents that one text is compared with in one place.
PARTNERS = 500


def shingles(raw: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    h = word_hashes(raw)
    if not len(h):
        return h
    n = min(words, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        out = (out ^ h[k:len(h) - n + 1 + k]) * MIX
        out ^= out >> np.uint64(29)
    return distinct(out)


def band(size: int, percent: int) -> int:
    """The size band; sets ``percent`` similar are at most one band apart."""
    return int(math.log(size) / math.log(100 / percent) + 1e-9)


def parts(own: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each part of the set, in its own band and in the next. Similar sets have at least one in common."""
    out = []
    differ = (100 - percent) / (100 + percent)  # of the sum of two similar sets' sizes, at most
    for level in (band(len(own), percent), band(len(own), percent) + 1):
        largest = (100 / percent) ** (level + 1) + 1
        most = int(2 * largest * differ)
        count = most + most // 32 + 2
        part = (own >> np.uint64(16)) % np.uint64(count)
        order = np.argsort(part, kind="stable")
        part = part[order]
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        mixed = own[order] * MIX
        mixed ^= mixed >> np.uint64(31)
        sums = np.add.reduceat(mixed * MIX, first)
        out.append((sums ^ (part[first] + np.uint64(level << 40))) * MIX)
        if len(first) <= (len(own) + min(len(own) * 100 / percent, largest)) * differ:
            # So few parts have shingles that all may differ. What a similar set then has in common is an
            # empty part, and it has as few parts itself.
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), part[first])
            out.append((empty + np.uint64((level << 40) + (1 << 39))) * MIX)
    return np.concatenate(out).view(np.int64)


def bitmap(own: np.ndarray) -> bytes:
    """A bit for each hash value modulo the length, set if an odd number of shingles has it."""
    size = max(64, 1 << max(0, len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def open_rows(tile: dict[str, np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of ``tile``, each with the later ones that are not connected with it and may be similar by sizes and bitmaps.

    Rows have ``component``, ``n``, ``bits`` and ``side``: pairs have one row of each side, or two
    of side 2. Components may be changed in place meanwhile.
    """
    order = np.argsort(tile["n"], kind="stable")
    n, bits, side = (tile[c][order] for c in ("n", "bits", "side"))
    component = tile["component"]
    sizes = np.fromiter(map(len, bits), np.int64, len(bits))
    for size in np.unique(sizes):
        # Bitmaps of this length against those as long or longer, which are folded to it.
        near = np.flatnonzero((sizes >= size) & (n <= n[sizes == size].max() * 100 / percent))
        flat = np.array([np.bitwise_xor.reduce(np.frombuffer(bits[k], np.uint8).reshape(-1, size), axis=0)
                         if sizes[k] > size else np.frombuffer(bits[k], np.uint8) for k in near]).view(np.uint64)
        ends = np.searchsorted(n[near], n[near] * 100 / percent + 1e-6, "right")
        for k in np.flatnonzero((sizes[near] == size) & (ends > np.arange(len(near)) + 1)):
            me, them = near[k], near[k + 1:ends[k]]
            open_pairs = (component[order[them]] != component[order[me]]) & ((side[them] != side[me]) | (side[me] == 2))
            if not open_pairs.any():
                continue
            differ = np.bitwise_count(flat[k + 1:ends[k]] ^ flat[k]).sum(axis=1, dtype=np.int64)
            ok = open_pairs & similar((n[them] + n[me] - differ) // 2, n[them], n[me], percent)
            if ok.any():
                yield int(order[me]), order[them[ok]]


def tile_links(tile: dict[str, np.ndarray], words: int, percent: int) -> list[tuple[int, int]]:
    """Similar pairs that connect all that is similar in ``tile``, whose rows have ``id``, ``component``, ``side`` and ``text``."""
    own = [shingles(raw, words) for raw in tile["text"]]
    bits = np.empty(len(own), object)
    bits[:] = [bitmap(x) for x in own]
    component = tile["component"].copy()
    found = []
    for k, others in open_rows({**tile, "component": component, "n": np.array([*map(len, own)]), "bits": bits}, percent):
        for m in others.tolist():
            if component[m] != component[k] and similar(
                    len(np.intersect1d(own[k], own[m], assume_unique=True)), len(own[k]), len(own[m]), percent):
                component[component == component[m]] = component[k]
                found.append((int(tile["id"][k]), int(tile["id"][m])))
    return found


def may_be_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps allow them to be similar. ``sets`` has ``key``, ``n`` and ``bits``."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for n, m, x, y in zip(*(b[c].to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b"))):
                x, y = (np.frombuffer(v, np.uint8) for v in (x, y))
                size = min(len(x), len(y))
                x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
                keep.append(bool(similar((n + m - int(np.bitwise_count(x ^ y).sum())) // 2, n, m, percent)))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: sets.select(F.col("key").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(bound, "a long, b long")


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar by their whole shingle sets. ``docs`` has ``key`` and ``text``.

    The texts of a's partners come to where a's text is, PARTNERS or so at a time, so a text that many are
    compared with is in several places and no task holds more than one text and its next partner.
    """
    pairs = written(pairs, "candidates")
    sizes = pairs.groupBy("a").agg(F.expr(f"1 + count(*) div {PARTNERS}").alias("places"))
    placed = pairs.join(sizes, "a").withColumn("place", F.pmod(F.xxhash64("b"), "places"))
    where = written(placed.select(F.col("b").alias("key"), "a", "place", F.lit(1).alias("side")).unionByName(
        placed.select(F.col("a").alias("key"), "a", "place", F.lit(0).alias("side")).distinct()), "places")
    table = bit_table(where.select(F.xxhash64("key").alias("hash")), "hash")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = np.empty(0, np.uint64)
        for b in small_batches(batches, "text"):
            found = []
            for a, side, key, raw in zip(*(b[c].to_pylist() for c in ("a", "side", "key")), utf8(b["text"])):
                own = shingles(raw, words)
                if side == 0:
                    mine = own
                elif similar(len(np.intersect1d(mine, own, assume_unique=True)), len(mine), len(own), percent):
                    found.append((a, key))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    texts = docs.filter(may_have(table, F.xxhash64("key"))).join(where, "key")
    return (texts.repartition("a", "place").sortWithinPartitions("a", "place", "side")
            .select("a", "side", "key", "text").mapInArrow(compare, "a long, b long").distinct())


def near_copies(df: DataFrame, words: int = 4, percent: int = 85, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``percent`` or more.

    Returns ``id_column`` (an integer), ``n_shingles``, ``component_id`` (the smallest id that links lead to),
    ``text_hash`` (Spark's xxhash64 of the text) and ``stays``, true for the one row of each group with the
    smallest id. One row for each input row. NULL and wordless texts have no shingles, are linked with
    nothing and stay. Rows with equal ids but different texts are documents of their own; of rows equal in
    both, all or none stay. A row without an id links like any other but lends its group no name; alone
    it has none.
    """
    own_id = F.col(id_column).cast("long")
    repeated = df.groupBy(own_id.alias("id")).count().filter("count > 1")
    table = bit_table(repeated.select(F.xxhash64("id").alias("hash")), "hash")
    text_hash = F.xxhash64(text_column)
    # Rows are told apart by their id, and by the text as well where the id may not be enough.
    key = F.when(own_id.isNull() | may_have(table, F.xxhash64(own_id)), F.xxhash64(own_id, text_hash)).otherwise(own_id)
    docs = df.select(own_id.alias("id"), text_hash.alias("text_hash"), key.alias("key"), F.col(text_column).alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            own = [shingles(raw, words) for raw in utf8(b["text"])]
            yield pa.RecordBatch.from_pydict({
                "id": b["id"], "text_hash": b["text_hash"], "key": b["key"], "n": pa.array(map(len, own), pa.int64()),
                "set_hash": pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in own], pa.binary()),
                "bits": pa.array([bitmap(x) if len(x) else None for x in own], pa.binary())})

    sets = written(docs.mapInArrow(summarise, "id long, text_hash long, key long, n long, set_hash binary, bits binary"), "sets")

    # Equal sets are one class, named by its smallest key; the others of a class take no further part.
    classes = sets.filter("n > 0").groupBy("set_hash").agg(F.min("key").alias("node"))
    nodes = written(sets.select("id", "text_hash", "key", "n", "set_hash").join(classes, "set_hash", "left")
                    .select("id", "text_hash", "key", "n", F.coalesce("node", "key").alias("node")), "nodes")
    copies = written(nodes.filter("key != node or n = 0").select("key").distinct(), "copies")
    single = docs.select("key", "text").join(copies, "key", "left_anti")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            dealt = [parts(shingles(raw, words), percent) for raw in utf8(b["text"])]
            keys = np.repeat(b["key"].to_numpy(), [len(x) for x in dealt])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(dealt)), pa.array(keys)], names=["part", "key"])

    group = Window.partitionBy("part")
    shared = written(single.mapInArrow(deal, "part long, key long")
                     .select("part", "key", F.min("key").over(group).alias("first"), F.max("key").over(group).alias("last"))
                     .filter("first != last").drop("last"), "shared")
    bits = sets.select("key", "n", "bits").dropDuplicates(["key"])
    near = shared.filter("key != first").select(F.col("first").alias("a"), F.col("key").alias("b")).distinct()
    links = written(verified(may_be_similar(near, bits, percent), docs, words, percent), "links")
    connected = written(components(links), "connected")

    member = (shared.join(connected.withColumnRenamed("node", "key"), "key", "left")
              .select("part", "key", F.coalesce("component", "key").alias("component")))
    # Many parts have the same documents; one of them is enough.
    open_parts = (member.groupBy("part").agg(F.count("*").alias("docs"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("who"),
                                             F.min("component").alias("low"), F.max("component").alias("high"))
                  .filter("low != high").groupBy("who", "docs").agg(F.min("part").alias("part")))
    opened = written(member.join(open_parts.select("part"), "part").join(bits, "key"), "open-parts")
    sizes = opened.groupBy("part").agg(F.ceil(F.greatest(F.count("*") / TILE, F.sum("n") / TILE_SHINGLES)).alias("tiles"))
    rows = (opened.join(sizes, "part").withColumn("tile", F.pmod(F.xxhash64("key"), "tiles"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .select("part", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), F.col("key").alias("id"), "component",
                    F.when(F.col("tile") == F.col("other"), 2).when(F.col("tile") < F.col("other"), 0).otherwise(1).alias("side"), "n", "bits"))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs (id, other), or documents without ``other`` where there are more pairs than documents."""
        for _, tile in groups(batches, ["part", "i", "j"]):
            chosen, pairs, total = np.zeros(len(tile["id"]), bool), [], 0
            for k, others in open_rows(tile, percent):
                chosen[k] = chosen[others] = True
                total += len(others)
                if total <= len(chosen):
                    pairs.append((np.full(len(others), k), others))
            if not total:
                continue
            few = total <= chosen.sum()
            one, two = map(np.concatenate, zip(*pairs)) if few else (np.flatnonzero(chosen), None)
            own = {c: pa.array(tile[c][one]) for c in ("part", "i", "j", "id", "component", "side")}
            yield pa.RecordBatch.from_pydict({**own, "other": pa.array(tile["id"][two]) if few else pa.nulls(len(one), pa.int64())})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groups(batches, ["part", "i", "j"]):
            if found := tile_links(tile, words, percent):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    def tiled(rows: DataFrame) -> DataFrame:
        return rows.repartition("part", "i", "j").sortWithinPartitions("part", "i", "j")

    chosen = written(tiled(rows).mapInArrow(lambda b: merged(picked(b)),
                                            "part long, i long, j long, id long, component long, side int, other long"), "chosen")
    pairs = chosen.filter("other is not null").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    crowded = chosen.filter("other is null").drop("other")
    table = bit_table(crowded.select(F.xxhash64("id").alias("hash")), "hash")
    texts = (docs.filter(may_have(table, F.xxhash64("key"))).select(F.col("key").alias("id"), F.col("text").cast("binary").alias("text"))
             .dropDuplicates(["id"]))
    more = tiled(crowded.join(texts, "id")).mapInArrow(lambda b: merged(compared(b)), "a long, b long")
    more = written(more.unionByName(verified(pairs, docs, words, percent)).distinct(), "more-links")
    if not more.isEmpty():
        connected = components(connected.toDF("a", "b").unionByName(more))
    found = (nodes.join(connected, "node", "left")
             .select("id", "text_hash", "n", F.coalesce("component", "node").alias("component")))
    named = found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("least"))
    stays = (F.col("n") == 0) | (F.col("id").eqNullSafe(F.col("least.id")) & (F.col("text_hash") == F.col("least.text_hash")))
    return (found.join(named, "component")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("least.id").alias("component_id"),
                    "text_hash", stays.alias("stays")))
