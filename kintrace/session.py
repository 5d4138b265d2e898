"""Session settings and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans are written for.  AQE re-plans joins and coalesces shuffle
# partitions at run time and splits skewed join partitions; NTZ timestamps keep
# the session time zone away from day boundaries.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Every join key starts with `site`; over `site=`-partitioned extracts, dynamic
    # partition pruning would nest a pruning subquery into every scan of every join,
    # and the plans grow without bound while pruning nothing (all sites are read).
    # Filters on `site` itself still prune folders statically.
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
    # Stream de-duplication keeps every key seen; RocksDB keeps that state on local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Target size of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings sized for a run reading `input_bytes` on `cores` executor cores.

    The initial shuffle partition count is generous (AQE coalesces small ones to
    the advisory size) so that the largest shuffle, that of the observation table,
    has partitions of about the advisory size and no task spills excessively.
    """
    partitions = max(cores * 2, -(-input_bytes // ADVISORY_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * ADVISORY_PARTITION_BYTES),
    }


def configure(spark: SparkSession, input_bytes: int | None = None, cores: int | None = None) -> SparkSession:
    """Applies the settings the plans are written for, and sizes shuffles when the input
    size is known.  Set it before the first streaming query of a checkpoint folder."""
    conf = dict(RECOMMENDED_CONF)
    if input_bytes is not None:
        conf.update(scale_conf(input_bytes, cores or spark.sparkContext.defaultParallelism))
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Where none is set, a folder beside the warehouse's tables serves, since all
    executors reach the warehouse too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Rows that one task holds at once after `spread`.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deals `df` out by `keys` to tasks of about `ROWS_PER_TASK` rows.

    More rows make more tasks, not larger ones, whatever number of shuffle
    partitions the session has.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def reliable(df: DataFrame) -> DataFrame:
    """Checkpoints `df` to the shared checkpoint folder, computing it once.

    The result no longer depends on its lineage, so a lost executor rereads the
    checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
