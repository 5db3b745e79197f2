"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over all cores when its scan yields fewer partitions than cores.

    A large input arrives in many splits and is left as it is; a small input
    stored as one row group would otherwise run every CPU-heavy step (text
    parsing, repeated aggregation) in a single task.  Only planning is
    needed to count the partitions; no job runs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: A cached partition of the 45 feature columns then takes about 100 MB.
CACHED_ROWS = 250_000


def balanced(df: DataFrame, rows: int, rows_per_partition: int = CACHED_ROWS) -> DataFrame:
    """Deal a frame of about `rows` rows evenly into partitions that do not grow with it.

    For frames that are cached: a later task reads a cached partition whole.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-rows // rows_per_partition)))
