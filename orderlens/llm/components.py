"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.intermediate import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    `links` has two columns, the ends of each link in any order. In every round
    each node joins its smallest neighbour, and links move to the joined nodes.
    At least half of the nodes that still have links vanish, so there are at
    most log2(nodes) rounds; stars take one or two. A node with many links is
    only met by grouping and by joins that can split it.
    """
    first, second = links.columns
    links = stored(
        links.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
        .filter("a < b")
        .distinct(),
        "links",
    )
    found = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        joined = stored(
            ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
                "node", F.least("node", "least").alias("parent")
            ),
            "parents",
        )
        if found is None:
            found = joined.withColumnRenamed("parent", "component")
        else:
            next_step = joined.select(F.col("node").alias("component"), "parent")
            found = stored(
                found.join(next_step, "component", "left").select(
                    "node", F.coalesce("parent", "component").alias("component")
                ),
                "components",
            )
        to = lambda end: joined.select(F.col("node").alias(end), F.col("parent").alias(f"new_{end}"))
        links = stored(
            links.join(to("a"), "a")
            .join(to("b"), "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .filter("a < b")
            .distinct(),
            "links",
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) if found is None else found
