"""Documents to training tokens: filter, deduplicate, decontaminate, mask secrets, encode.

Every stage takes the documents that the one before kept and, but for the last, returns documents with
the same columns. ``run`` writes each stage's result before the next reads it, so a stage that fails
is repeated from files. Stages tell rows apart by ``doc_id`` and text, so documents that share an id, or have
none, are judged one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm import bpe, decontaminate, host_rules, secrets, shingle_join
from finpanel.llm.batches import passing_tables, written
from finpanel.llm.bits import bit_table, bits_for, may_have
from finpanel.session import new_work_path


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, which tells documents apart: id and a hash of the text."""
    return docs.withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def without(docs: DataFrame, rows: DataFrame, how: str = "left_anti") -> DataFrame:
    """``docs`` without those named by ``rows`` (doc_id, text_hash), or only those (``how`` left_semi).

    Only documents that a bit table of the names lets through are joined, so the other texts are never shuffled.
    """
    found = written(rows.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct(), "found")
    size = bits_for(found.count())
    name = lambda doc_id, text_hash: F.xxhash64(doc_id.cast("string"), text_hash)
    table = bit_table(found.select(name(F.col("found_id"), "found_hash").alias("name")), "name", size)
    named = may_have(table, name(docs["doc_id"], F.xxhash64(docs["text"])), size)
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    joined = docs.filter(named).join(found, same, how)
    return joined if how == "left_semi" else docs.filter(~named).unionByName(joined)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does."""
    verdicts = host_rules.judge(with_row(docs), id_column="row")
    return without(docs, verdicts.filter(~F.col("kept")).select("row.*"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, which share 80 percent of their five-word shingles, the document with the smallest id, once."""
    found = written(shingle_join.near_copies(docs, words=5, percent=80), "near-copies")
    rows = found.groupBy("doc_id", "text_hash").agg(F.every("stays").alias("stays"), F.max("n_shingles").alias("n"), F.count("*").alias("times"))
    again = F.col("stays") & (F.col("n") > 0) & (F.col("times") > 1)
    return (without(docs, rows.filter(~F.col("stays") | again))
            .unionByName(without(docs, rows.filter(again), "left_semi").dropDuplicates(["doc_id", "text"])))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontaminate.contamination(with_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="row")
    return without(docs, found.filter("n_hit > 0").select("row.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the tables folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        with passing_tables(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
