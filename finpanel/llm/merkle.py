"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

The rows of every group (source, partition, ...) are the leaves of a tree, in the order of their ids.
On each level up to 16 neighbours, a run, are hashed into their parent until one node is left. These
subroots are the leaves of a last tree, whose top is the root of the whole table. A row is proven by its
siblings on the way up: whoever holds the root can check a single row without the others.

Siblings come from lag and lead columns at fixed offsets, and the first row of each run hashes the
parent. The largest table on each level holds a sixteenth of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.batches import written
from finpanel.llm.order import numbered

RUN = 16
PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row in hex: of each value its length in UTF-8 bytes, a colon and the value, or a dash for NULL."""
    parts = []
    for v in values:
        text = (F.col(v) if isinstance(v, str) else v).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``run``, ``slot`` and the digests of the run's other nodes, ``before`` and ``after`` each one.

    Nodes have ``tree``, ``position``, ``nodes`` (how many the tree has on this level) and ``digest``.
    """
    nodes = nodes.withColumn("run", F.expr(f"position div {RUN}")).withColumn("slot", F.col("position") % RUN)
    length = F.least(F.lit(RUN), F.col("nodes") - F.col("run") * RUN)
    order = Window.partitionBy("tree", "run").orderBy("position")
    lags = [F.when(F.col("slot") >= k, F.lag("digest", k).over(order)) for k in range(RUN - 1, 0, -1)]
    leads = [F.when(F.col("slot") + k < length, F.lead("digest", k).over(order)) for k in range(1, RUN)]
    return nodes.withColumn("before", F.concat_ws("", *lags)).withColumn("after", F.concat_ws("", *leads))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, leaves first. A tree is on no level above its top."""
    out = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        first = with_siblings(out[-1].filter("nodes > 1")).filter("slot = 0")
        out.append(written(first.select("tree", F.col("run").alias("position"), F.expr(f"(nodes + {RUN - 1}) div {RUN}").alias("nodes"),
                                        F.sha2(F.concat("digest", "after").cast("binary"), 256).alias("digest")), "level"))
        most = -(-most // RUN)
    return out


def with_paths(trees: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``trees`` with ``subroot``, the top of their tree, and ``path``, their siblings from the bottom up.

    ``tops`` has ``level``, ``tree``, ``subroot`` and ``path``, which goes on from the top of the tree.
    """
    above = None
    for level in range(len(trees) - 1, -1, -1):
        own = tops.filter(F.col("level") == level).drop("level")
        found = trees[level].filter("nodes = 1").join(own, "tree")
        if above is not None:
            step = F.array(F.struct("before", "after"))
            below = (with_siblings(trees[level].filter("nodes > 1")).join(above, ["tree", "run"])
                     .withColumn("path", F.concat(step, "path")))
            found = found.unionByName(below.select(found.columns))
        if level:
            above = written(found.select("tree", F.col("position").alias("run"), "subroot", "path"), "paths")
    return found


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row with the digest ``leaf`` leads to, given its siblings."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]).cast("binary"), 256))


def manifest(df: DataFrame, leaf: Column, id_column: str = "doc_id", group_column: str = "source",
             found: Column | None = None) -> DataFrame:
    """Every row's proof in the manifest of ``df``.

    ``leaf`` is the digest of a row, ``found`` optionally the digest of the same row as it was met
    later; it takes no part in the tree. Returns ``id_column``, ``leaf``, ``found``, ``subroot``,
    ``root`` and ``path``, one row for each input row; ``fold`` leads from a digest and a path
    to a root. Groups are ordered by name; rows without a group form the first one. Rows with equal ids
    are ordered by digest, rows without an id come first. An empty table has no root and gives no
    rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    rows = written(df.select(F.col(id_column).alias("id"), group.alias("tree"), leaf.alias("digest"),
                             (leaf if found is None else found).alias("found")), "leaves")
    sizes = rows.groupBy("tree").agg(F.count("*").alias("nodes"))
    leaves = written(numbered(rows, ["id", "digest"], "tree").join(sizes, "tree"), "leaves")
    trees = levels(leaves)

    subroots = None
    for k, nodes in enumerate(trees):
        tops = nodes.filter("nodes = 1").select(F.lit(k).alias("level"), F.col("tree").alias("group"), "digest")
        subroots = tops if subroots is None else subroots.unionByName(tops)
    subroots = written(subroots, "subroots")
    last = levels(numbered(subroots, ["group"]).withColumn("tree", F.lit("")).withColumn("nodes", F.lit(subroots.count())))
    top = last[-1].select(F.lit(len(last) - 1).alias("level"), "tree", F.col("digest").alias("subroot"), F.array().cast(PATH).alias("path"))
    root = top.first()
    tops = with_paths(last, top).select("level", F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path")
    return with_paths(trees, written(tops, "tops")).select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "found", "subroot",
        F.lit(root["subroot"] if root else None).cast("string").alias("root"), "path")
