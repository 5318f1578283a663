"""A versioned panel store.

Each refresh writes a complete new version and never rewrites an old one: reading a Parquet path and
overwriting it in the same plan would delete the input before it is read. The cells of all versions
lie in one table partitioned by version, so one scan reads any number of them; run summary and
failures have a folder per version. A version counts only once it is published: everything else is
written first, then one marker file. A run that stops half-way leaves files that readers ignore, and
rerunning yields the same store as one clean run. Version names sort by creation time.

Paths go through Hadoop's FileSystem API, so the root can be any file
system the cluster can reach. A single writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from finpanel.sources.tables import PANEL_VERSIONS, STORED_CELLS

_PREFIX = "v-"
_MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class PanelStore:
    """Versions of long panel cells (market, freq, ratio, ticker, label, value)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        """Complete versions, oldest first."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _MARKER)):
                    out.append(name)
        return sorted(out)

    def latest_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/{v[-1]}" if v else None

    def read_latest(self) -> DataFrame | None:
        """The newest complete version, or None for an empty store.

        An unreadable version raises rather than reading as empty.
        """
        path = self.latest_path()
        if path is None:
            return None
        return self.cells(path)

    def history(self) -> DataFrame:
        """The cells of all published versions with ``run_at``, the time each was begun, in one scan."""
        names = self.versions()
        if not names:
            return self.spark.createDataFrame([], PANEL_VERSIONS)
        begun = F.split_part("version", F.lit("-"), F.lit(2))
        run_at = F.to_timestamp(F.concat(begun, F.lit("+0000")), "yyyyMMdd'T'HHmmssSSSSSSZ")
        return (self._all_cells().filter(F.col("version").isin(names))
                .select(run_at.alias("run_at"), *STORED_CELLS.fieldNames()))

    def _all_cells(self) -> DataFrame:
        """Cells of all versions, published or not; a filter on ``version`` reads only those folders."""
        return self.spark.read.schema(StructType([*STORED_CELLS, StructField("version", StringType())])).parquet(f"{self.root}/cells")

    def cells(self, version: str) -> DataFrame:
        return (self._all_cells().filter(F.col("version") == version.rpartition("/")[2])
                .select(*STORED_CELLS.fieldNames()))

    def write(self, cells: DataFrame) -> str:
        """Write ``cells`` as a new version, publish it and return its path."""
        path = self.prepare(cells)
        self.publish(path)
        return path

    def publish(self, version: str) -> None:
        """Make a prepared version the latest one."""
        fs, p = _fs(self.spark, f"{version}/{_MARKER}")
        fs.create(p, False).close()

    def prepare(self, cells: DataFrame, counts: Observation | None = None, metrics: Sequence[Column] = ()) -> str:
        """Write ``cells`` as a version that readers don't see yet and return its path.

        ``metrics`` are aggregated into ``counts`` by the tasks that write, so no second scan is needed.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.root}/{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
        # Spread by ticker as well, so no task writes a whole sheet; sorted
        # input lets each task keep one open file per partition folder.
        rows = (cells.select(*STORED_CELLS.fieldNames())
                .repartition("market", "freq", "ratio", "ticker")
                .sortWithinPartitions("market", "freq", "ratio", "ticker", "label"))
        if counts is not None:
            rows = rows.observe(counts, *metrics)
        (rows.write.mode("errorifexists")
         .partitionBy("market", "freq", "ratio")
         .parquet(f"{self.root}/cells/version={path.rpartition('/')[2]}"))
        return path
