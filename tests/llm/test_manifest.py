"""The Merkle manifest against a plain one built in memory. All rows are made up for the test."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from finpanel.llm import merkle, order

SCHEMA = "doc_id long, source string, text string, tree string, path string, position long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(digests):
    """Top and path of every leaf."""
    paths, own = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for k, p in enumerate(own):
            first = p // 16 * 16
            paths[k].append(("".join(digests[first:p]), "".join(digests[p + 1:first + 16])))
            own[k] = p // 16
        digests = [sha("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
    return digests[0], paths


def plain_manifest(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(((r[0] is not None, r[0], leaf_of(r)), r))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda x: x[0])
        trees[g] = plain_tree([k[2] for k, _ in groups[g]])
    root, above = plain_tree([trees[g][0] for g in names])
    return Counter((r[0], k[2], trees[g][0], root, tuple(p + above[n]))
                   for n, g in enumerate(names) for (k, r), p in zip(groups[g], trees[g][1]))


def made_rows():
    rows = [(k, "big", f"text {k}", "clash", None, 1) for k in range(300)]
    rows += [(1000 + k, f"s{k}", None if k % 3 else "é" * k, None, None, None) for k in range(20)]
    rows += [(5000 + k, "seventeen", "", None, None, None) for k in range(17)]
    return rows + [(7, None, "no source", None, None, None), (8, "", "empty source", None, None, None),
                   (None, "big", None, None, None, None), (3, "big", "text 3", None, None, None), (3, "big", "other", None, None, None)]


def test_manifest_equals_a_plain_one(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle.manifest(df, merkle.row_digest("doc_id", "source", "text")).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == plain_manifest(rows)


def test_only_changed_rows_fail(spark):
    df = spark.createDataFrame(made_rows(), SCHEMA)
    found = F.when(F.col("doc_id") == 42, "changed").otherwise(F.col("text"))
    proofs = merkle.manifest(df, merkle.row_digest("doc_id", "source", "text"), found=merkle.row_digest("doc_id", "source", found))
    bad = proofs.filter(merkle.fold(F.col("found"), F.col("path")) != F.col("root")).collect()
    assert [r.doc_id for r in bad] == [42]


@pytest.mark.parametrize("count", [0, 1, 2, 16, 17])
def test_small_tables(spark, count):
    rows = [(k, "one", f"t{k}", None, None, None) for k in range(count)]
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA), merkle.row_digest("doc_id", "source", "text")).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == (plain_manifest(rows) if rows else {})


def test_numbers_have_no_gaps(spark):
    df = spark.range(1000).selectExpr("cast(if(id < 700, 0, id % 3) as string) g", "(id * 7919) % 1000 v").repartition(4)
    by_group = defaultdict(list)
    for r in order.numbered(df, ["v"], "g").collect():
        by_group[r.g].append((r.position, r.v))
    for found in by_group.values():
        assert [p for p, _ in sorted(found)] == list(range(len(found)))
        assert sorted(found) == sorted(found, key=lambda x: x[1])
