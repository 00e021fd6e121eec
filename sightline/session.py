"""Session settings and the shared working folder.

Jobs that write (ingest, loads, mart rebuilds, streams) put their files under the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared by every executor, so a lost executor's
work can be redone from it, and it is also where long lineages are cut by writing intermediate
tables (``materialize``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package assumes: UTC session time, adaptive execution with skew-join
# splitting, and a window-limit threshold high enough for the 10,000-document fetch cap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}
# Thousands of small folders are listed by so many tasks per core, not by one task each.
LISTING_TASKS_PER_CORE = 4


def apply_conf(spark: SparkSession) -> None:
    """Set the session-level SQL options the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    listing_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(listing_tasks))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local fallback would not survive executor loss on a
    cluster, so the caller must configure one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output and checkpoints"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet into a fresh folder of the shared checkpoint root and return it
    read back: the lineage is cut, later steps and a lost executor start from the files, and
    unlike ``DataFrame.checkpoint()`` the plan is computed only once."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
