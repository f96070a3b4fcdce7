"""Session helpers: recommended settings and the shared working folder.

Layer tables and streaming checkpoints live under the folder the cluster names
in ``spark.checkpoint.dir``.  It must be shared storage (HDFS, object store,
NFS) so that any executor, and a restarted driver, can read what was written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins at run
# time (a join side only becomes a broadcast when its measured size is below
# the threshold), splits skewed shuffle partitions and coalesces small ones
# towards the advisory size.  Scans split files into pieces of at most
# ``maxPartitionBytes``.  ``spark.sql.shuffle.partitions`` is left to the
# cluster: set it to the largest shuffle's size over the advisory size (for a
# 100 TB scan about 20,000 to 50,000) and adaptive execution coalesces it.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
}

# For finding the many small files of the feeds: few listing tasks instead of one for
# each file, and no block locations, which say little about files that are read at once.
# Up to 1,000 folders (one for each day) or files are listed where the stream runs: it
# needs all file names anyway, and tasks would send them there for every listing.
FILE_LISTING: dict[str, str] = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    "spark.sql.sources.ignoreDataLocality": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    folder is made and registered as the checkpoint directory.  On a cluster an
    unset value is an error: a machine-local folder would be lost with its host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="aislehouse-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/aislehouse/{name}-{uuid.uuid4().hex[:12]}"
