"""Placing rows on shards with a weighted hash tree.

Shards hang in racks, racks in regions. A row goes down from the root: at each node every child
draws a number from the row's key and the child's name, scaled by the child's weight, and the
smallest draw wins. The share of rows below a child follows its weight. A draw depends on its own
child only, so when weights change, rows move to or from the subtrees whose weights changed and
nowhere else. New capacity comes as a region of its own and takes rows from the others evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.batches import written

# Children of each node, with their weights; a node without children is a shard.
Tree = dict[str, dict[str, float]]
LEVELS = 3
ROWS_PER_RANGE = 50_000


def regular_tree(shards: int, per_rack: int = 4, racks_per_region: int = 3) -> Tree:
    """``shards`` shards of weight 1, named by their numbers, in full racks and regions."""
    tree: Tree = {"": {}}
    for shard in range(shards):
        rack = shard // per_rack
        region = f"region{rack // racks_per_region}"
        tree.setdefault(region, {}).setdefault(f"rack{rack}", 0.0)
        tree.setdefault(f"rack{rack}", {})[str(shard)] = 1.0
        tree[region][f"rack{rack}"] += 1.0
        tree[""][region] = tree[""].get(region, 0.0) + 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, in a rack and a region of its own."""
    region, rack = f"region of {shard}", f"rack of {shard}"
    return {**tree, "": {**tree[""], region: weight}, region: {rack: weight}, rack: {str(shard): weight}}


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number for ``key``. A NULL key has a place as well."""
    children = F.create_map(*[x for node, below in tree.items() for x in (
        F.lit(node), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight"))
                               for name, w in below.items()]))])
    text = F.coalesce(key.cast("string"), F.lit(""))

    def draw(child: Column) -> Column:
        # A uniform number in (0, 1) from the upper 53 bits of the hash.
        u = (F.shiftrightunsigned(F.xxhash64(text, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(LEVELS):
        node = F.array_min(F.transform(children[node], draw))["name"]
    return node.cast("int")


def place(df: DataFrame, tree: Tree, grown: Tree, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard of every row, its place in the shard, and its shard once the tree has grown.

    Returns ``id_column``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32``, ``shard``,
    ``slot`` (0, 1, ... in each shard without gaps) and ``grown_shard``. A NULL text counts as
    empty. Rows with the same id share a shard and have slots of their own.

    Slots are counted per range of hash values, and a running sum over the ranges gives where each
    one starts, so no task sees a whole shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    ranges = max(1, df.count() // (ROWS_PER_RANGE * sum(not n.isdigit() for n in tree)))
    placed = written(df.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        crc.alias("text_crc32"), shard_of(F.col(id_column), tree).alias("shard"),
        shard_of(F.col(id_column), grown).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(id_column), crc), F.lit(ranges)).alias("range")), "placed")
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "range").agg(F.count("*").alias("rows"))
              .withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows"))
    within = Window.partitionBy("shard", "range").orderBy("id", "text_crc32", "size")
    return (placed.join(starts, ["shard", "range"])
            .withColumn("slot", F.col("first") + F.row_number().over(within) - 1)
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot", "grown_shard"))
