"""Session settings for running the jobs on a large cluster.

The jobs never change the caller's session on their own. ``scale_settings`` gives
the settings they are designed for, sized from the input volume, and
``apply_settings`` sets them on a session (all are runtime SQL settings).
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1 << 20


def scale_settings(
    input_bytes: int, total_cores: int, partition_bytes: int = 256 * MIB
) -> dict[str, str]:
    """Settings for reading ``input_bytes`` of Parquet on ``total_cores`` cores.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each, so a task's
    data fits in executor memory; adaptive execution coalesces small shuffle
    partitions and splits skewed join partitions at run time. Per-group limits of
    up to 5000 rows (scatter points) are applied before the shuffle.
    """
    shuffle_partitions = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
        "spark.sql.parquet.filterPushdown": "true",
        # min/max/count of a column (such as the largest stored id) from file footers.
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set every entry of ``settings`` on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
