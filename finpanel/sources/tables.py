"""Typed scans of the landed tables.

Every table is read with a fixed schema, so a drifted file fails loudly
instead of being re-inferred, and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_PAGES = _schema(("fetch_id", LongType()), ("kind", StringType()),
                    ("ticker", StringType()), ("page_no", IntegerType()),
                    ("status", IntegerType()), ("fetched_at", TimestampType()),
                    ("body", StringType()))
STATEMENTS = _schema(("ticker", StringType()), ("freq", StringType()),
                     ("statement", StringType()), ("item", StringType()),
                     ("period", StringType()), ("value", DoubleType()))
PRICES = _schema(("ticker", StringType()), ("ts", TimestampType()),
                 ("seq", LongType()), ("close", DoubleType()), ("tz", StringType()))
SHARES = _schema(("ticker", StringType()), ("ts", TimestampType()),
                 ("seq", LongType()), ("shares", DoubleType()), ("tz", StringType()))
CODE_CACHE = _schema(("code", StringType()))
STORED_CELLS = _schema(("market", StringType()), ("freq", StringType()),
                       ("ratio", StringType()), ("ticker", StringType()),
                       ("label", StringType()), ("value", DoubleType()))
PANEL_VERSIONS = _schema(("run_at", TimestampType()), *((f.name, f.dataType) for f in STORED_CELLS))

SCHEMAS: dict[str, StructType] = {
    "raw_pages": RAW_PAGES,
    "statements": STATEMENTS,
    "prices": PRICES,
    "shares": SHARES,
    "code_cache": CODE_CACHE,
    "stored_cells": STORED_CELLS,
    "panel_versions": PANEL_VERSIONS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Tables:
    """The landed tables under one folder, each read with its fixed schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.root, name))

    def raw_pages(self) -> DataFrame:
        return self.read("raw_pages")

    def statements(self) -> DataFrame:
        return self.read("statements")

    def prices(self) -> DataFrame:
        return self.read("prices")

    def shares(self) -> DataFrame:
        return self.read("shares")

    def code_cache(self) -> DataFrame:
        return self.read("code_cache")

    def stored_cells(self) -> DataFrame:
        """The stored panel; only an absent one reads as empty."""
        if not path_exists(self.spark, table_path(self.root, "stored_cells")):
            return self.spark.createDataFrame([], STORED_CELLS)
        return self.read("stored_cells")


def read_code_cache_csv(spark: SparkSession, path: str) -> DataFrame:
    """A fallback code list kept as a CSV file with a ``Code`` header.

    Codes are read as strings (inference would drop leading zeros). A
    missing file means there is no fallback: the result is empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], CODE_CACHE)
    return (spark.read.schema("Code string").option("header", True).csv(path)
            .select(F.col("Code").alias("code")))
