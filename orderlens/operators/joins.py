"""Join helpers: dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, dim: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Left-join a dimension to a fact table on equal keys.

    Adaptive execution measures the dimension in bytes while the query runs
    and broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``; a larger
    one meets the facts in a shuffled join, whose skewed partitions it splits.
    Null keys never match, as in SQL.
    """
    return facts.join(dim, on=on, how=how)
