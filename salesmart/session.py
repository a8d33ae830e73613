"""Session-level settings and the shared folder that jobs write to.

Jobs that store tables, save stream progress or cut lineage write under the
folder named by the session's ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor can reach.  Where the setting is absent,
:func:`shared_dir` takes a new folder in the session's warehouse.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions.
# Broadcast joins are chosen only from sizes measured at run time (the static
# planner's estimate comes from compressed file sizes and can be far too low),
# so no side that grows with the data is broadcast on a guess.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on the adaptive-execution settings the jobs are designed around."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


# Bytes of a source table's compressed files, some 1.5 million invoice lines, whose rows one task sorts or joins.
PART_BYTES = 8 * 1024 * 1024


# Shuffled bytes that one task takes: rows of ids pack so well that 64 MB of them fill most of a gigabyte.
TASK_BYTES = "16MB"
ADVISED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_START = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions the session's shuffles start with."""
    return int(spark.conf.get(SHUFFLE_START, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def spread_shuffles(spark: SparkSession, source_bytes: int) -> None:
    """Let shuffles start with a partition per ``PART_BYTES`` of the source, if that is more than the session has.

    With a fixed number of partitions a task's memory grows with the tables.  Adaptive
    execution joins small partitions again, but cannot split those of a plain shuffle.
    It joins them up to ``TASK_BYTES``, unless the session says otherwise.
    """
    if spark.conf.get(ADVISED, None) is None:
        spark.conf.set(ADVISED, TASK_BYTES)
    if (needed := -(-source_bytes // PART_BYTES)) > shuffle_partitions(spark):
        spark.conf.set(SHUFFLE_START, str(needed))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream progress.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, a new
    folder in the session's warehouse is registered as the checkpoint folder:
    stored tables go there too, so all executors can reach it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    own = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/salesmart-{uuid.uuid4().hex[:12]}"
    spark.conf.set("spark.checkpoint.dir", own)
    spark.sparkContext.setCheckpointDir(own)
    return own


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    What follows neither repeats its work nor depends on the executors that did it.
    """
    path = f"{shared_dir(df.sparkSession)}/salesmart/kept/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scoped_name(prefix: str, source_root: str) -> str:
    """A catalog-safe name tied to one input folder, e.g. ``star_sf0_01_1a2b3c``."""
    base = re.sub(r"[^0-9A-Za-z]+", "_", os.path.basename(source_root.rstrip("/")))
    digest = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:6]
    return f"{prefix}_{base}_{digest}".lower()


def workspace(spark: SparkSession, prefix: str, source_root: str) -> tuple[str, str]:
    """(database name, folder) where jobs over ``source_root`` store tables."""
    name = scoped_name(prefix, source_root)
    return name, f"{shared_dir(spark)}/salesmart/{name}"
