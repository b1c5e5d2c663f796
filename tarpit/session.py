"""Session settings and the shared working folder.

Jobs that write intermediate tables (archive versions, stream sinks,
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be on shared storage. The library
reads that setting and never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins
# into broadcasts when a side proves small, coalesces small shuffle
# partitions and splits skewed ones (a hot scanner address or session).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


# Most partitions that a shuffle of a growing table is cut into before adaptive execution merges small ones again.
MOST_PARTITIONS = 1000
# Most that one task reads of a table's files; events take up to thirty times as much memory as they take in a file.
MOST_READ = 16 << 20
# About what one task reads of a shuffle. Events take some eight times as much memory while a task sorts them or hands them on.
MOST_SHUFFLED = 16 << 20


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Lets scans and shuffles planned and run inside grow by more tasks, not by larger ones.

    With a fixed number of partitions each task sorts a share of the table that
    grows with it, until it spills. Adaptive execution merges small partitions
    but cuts large ones in joins only, so it is given many to begin with, and
    merges them to a small size. In a join, the partition of a busy key is cut
    to that size too. A task that reads files holds all it hands on to so many
    partitions, so it is given few files.
    """
    adaptive = "spark.sql.adaptive."
    shuffles = adaptive + "coalescePartitions.initialPartitionNum"
    bounds = {
        "spark.sql.files.maxPartitionBytes": MOST_READ,
        adaptive + "advisoryPartitionSizeInBytes": MOST_SHUFFLED,
        adaptive + "skewJoin.skewedPartitionThresholdInBytes": 2 * MOST_SHUFFLED,
    }
    before = {name: spark.conf.get(name, None) for name in (shuffles, *bounds)}
    most = max(MOST_PARTITIONS, int(before[shuffles] or 0), int(spark.conf.get("spark.sql.shuffle.partitions")))
    for name, value in {shuffles: most, **bounds}.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tarpit/{name}-{uuid.uuid4().hex[:12]}"
