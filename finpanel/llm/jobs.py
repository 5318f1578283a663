"""The corpus operations applied to whole tables.

Every function takes a session and a tables folder that holds ``documents``, ``benchmark`` and
``pages``, and returns one row per document or page: digests and counts that two runs, or two
systems, can be compared by. The operators themselves return ids, texts, places and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm import (bpe, chat, decontaminate, host_rules, interpolation, merkle, notices, passages, resampling, secrets,
                          sharding, shingle_join)

SHARDS = 24


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def joined(items: Column, separator: str = ",") -> Column:
    return F.array_join(items, separator)


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = bpe.encode(table(spark, tables_dir, "documents"), path, decode=True)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         digest(joined(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                         digest(F.col("decoded")).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words from benchmark items."""
    found = decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest(joined(F.col("items"))).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a bigram model of the training documents."""
    return interpolation.score(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, now and with one more shard, and its slot in the shard."""
    tree = sharding.regular_tree(SHARDS)
    placed = sharding.place(table(spark, tables_dir, "documents"), tree, sharding.with_new_region(tree, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, small changes allowed."""
    return passages.shared_passages(table(spark, tables_dir, "documents"), min_words=50)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it and its source pass the quality rules."""
    return host_rules.judge(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return shingle_join.near_copies(table(spark, tables_dir, "documents"), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and where the first and last plain mention starts."""
    found = notices.find_notices(table(spark, tables_dir, "documents"))
    plain = F.filter("notices", lambda x: x["errors"] < 0)
    labels = lambda of: joined(F.array_sort(F.array_distinct(of["label"])))
    return found.withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min(F.col("plain")["first_word"]).alias("first_word"),
        F.array_max(F.col("plain")["first_word"]).alias("last_word"),
        labels(F.col("plain")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts and a digest of the plain ones, and the spans of all."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    plain = F.filter("secrets", lambda x: ~x["encoded"])
    spans = lambda of: joined(F.transform(of, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    count = lambda kind: F.size(F.filter("plain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("plain", plain).select(
        "doc_id", *map(count, secrets.KINDS), digest(spans(F.col("plain"))).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"))


def manifest_proofs(found: DataFrame) -> DataFrame:
    """Proof of every document in the manifest of all, checked against the text that was found later.

    ``found`` has the columns of ``documents`` and ``found_text``.
    """
    leaf = lambda text: merkle.row_digest("doc_id", "source", "lang", "n_chars", text)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return (merkle.manifest(found, leaf("text"), found=leaf("found_text"))
            .withColumn("folded_root", merkle.fold(F.col("found"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def formatted_chats(records: DataFrame) -> DataFrame:
    """Turns and trained texts of every chat, read back from its formatted text.

    ``records`` has ``conv_id`` and ``record``, a JSON object in any known layout.
    """
    chats = chat.format_turns(chat.to_turns(records, "conv_id"), id_column="conv_id")
    back = chat.read_turns(chats.select("conv_id", "formatted", "loss_spans"), id_column="conv_id")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("loss_texts", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(lines, "")).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), digest(trained).alias("loss_sha256"),
                       F.col("chars").alias("formatted_chars"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("n_words")
