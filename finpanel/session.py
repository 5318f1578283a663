"""Session settings and the shared work folder.

The library reads the shared folder from ``spark.checkpoint.dir``; jobs
write their stores, stream checkpoints and lineage cuts under it, so they
survive the loss of an executor. Only a local session (tests, a laptop)
gets a fresh folder of its own when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for. AQE re-plans joins from measured
# sizes: a side under the broadcast threshold is broadcast, others use a
# sort-merge join, and skewed partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Page bodies can be large: bound the Arrow batches sent to the HTML
    # parser by bytes as well as by rows.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "67108864",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "finpanel", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf`` (for example
    ``spark.checkpoint.dir``, which must be set before the session starts)."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder as its
    checkpoint folder (the setting itself cannot change at run time); a
    cluster session without it is an error.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="finpanel-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared work folder.

    Used where a result feeds several later steps or checks on the Spark driver, so
    that expensive upstream work (HTML parsing above all) runs once, and a
    lost executor does not force it to be redone.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet to ``path`` and read it back.

    Spark then plans joins from its real size, where a checkpoint keeps the estimate made before it ran.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")
