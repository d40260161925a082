"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated input size from which spreading a few splits over all cores pays
# for the extra shuffle (cleaning costs on the order of 100 microseconds a row).
SPREAD_MIN_BYTES = 4 * 1024 * 1024


def spread(df: DataFrame, min_bytes: int = SPREAD_MIN_BYTES) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    Cleaning costs CPU per row; a large input already arrives in many splits
    and is left alone, while a single large file would otherwise be cleaned
    by one task. Inputs the optimizer estimates below ``min_bytes`` (a small
    micro-batch) are not worth a shuffle. Streaming frames are returned as
    they are (their sources set the parallelism, e.g. Kafka ``minPartitions``).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(estimate)) < min_bytes:
        return df
    return df.repartition(cores)
