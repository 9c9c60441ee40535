"""Session settings for running the jobs on a cluster.

``cluster_settings`` sizes shuffles and input splits from the volume of the largest input, so that a
shuffle partition holds about ``target_partition_bytes`` and fits in an executor's memory; AQE then
coalesces small partitions and splits skewed ones at run time.  ``build_session`` applies them.  The
checkpoint folder is taken from the cluster (``spark.checkpoint.dir``) and only set when given.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession


def cluster_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings for jobs whose largest input is ``input_bytes`` on ``total_cores`` cores."""
    partitions = max(total_cores * 2, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
        # Broadcast only small sides; Spark checks the estimated size against this bound.
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        # Landed files are parsed one file per row: keep Arrow batches to a few hundred files.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    }


def build_session(app: str, input_bytes: int, total_cores: int, checkpoint_dir: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for k, v in cluster_settings(input_bytes, total_cores).items():
        builder = builder.config(k, v)
    # A running session does not accept the folder any more, and one that the cluster names stays.
    if checkpoint_dir and not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
