"""Helpers that read how the caller's session is set up.

The library never changes the caller's session.  Work files (model directories
written for loading, stream checkpoints, intermediate tables) go under the
shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor sees them and they outlive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when its row count is known to be at most this.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session in local mode without one gets a fresh temporary folder, as
    every task then runs on this machine.  On a cluster an unset
    ``spark.checkpoint.dir`` is an error: a machine-local folder would not be
    seen by the executors nor survive their loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabforest-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor "
            "can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/tabforest-{name}-{uuid.uuid4().hex}"


def spread(df: DataFrame, min_partitions: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Spread rows over at least the session's parallelism before heavy per-row work.

    A source with fewer partitions than that (a small file written as one
    row group, say) is round-robin repartitioned, which balances rows
    whatever their keys; a source that already has enough partitions, as
    any large table does, is left as it is, with no shuffle.  ``source`` is the
    table from which ``df`` has its partitions, if it is not ``df`` itself.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if (source or df).rdd.getNumPartitions() < target else df
