"""Exact and approximate percentiles that scale past one task's memory.

Spark's ``percentile`` aggregate keeps every distinct value of a column in a
single buffer, which breaks on key-like columns of very large tables.
:func:`exact_percentiles` instead finds the values at the needed ranks with a
distributed prefix sum:

1. count rows per (column, value) with partial aggregation;
2. range-partition the counts by (column, value) and store them, so that
   partition ids stay fixed if a task is retried;
3. total each partition (a few rows per partition) and turn the totals into
   offsets;
4. inside each partition, a running sum plus the partition's offset gives the
   global cumulative count of every value;
5. keep only the values whose rank interval holds a wanted rank, and
   interpolate linearly between the two ranks around ``p * (n - 1)``.

No step holds more than one range partition in a task, and only a handful of
rows per column and percentile reach the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.intermediate import stored


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot columns into (column_name, value double), dropping null and NaN."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return (
        df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, value)")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def exact_percentiles(
    long: DataFrame, probs: list[float], partitions: int | None = None
) -> DataFrame:
    """Exact linearly interpolated percentiles of every column of a long table.

    ``long`` has (column_name, value) rows.  Returns (column_name, p, n,
    value) with one row per column and probability; ``value`` is the
    percentile at position ``p * (n - 1)`` of the sorted values.
    """
    spark = long.sparkSession
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(nparts, "column_name", "value").withColumn("pid", F.spark_partition_id())
    ranged = stored(ranged, "value-counts")
    totals = ranged.groupBy("column_name", "pid").agg(F.sum("cnt").alias("part_total"))
    by_column = Window.partitionBy("column_name")
    offsets = totals.select(
        "column_name",
        "pid",
        (F.sum("part_total").over(by_column.orderBy("pid")) - F.col("part_total")).alias("offset"),
        F.sum("part_total").over(by_column).alias("n"),
    )
    in_part = Window.partitionBy("pid", "column_name").orderBy("value")
    cum = ranged.select(
        "column_name", "pid", "value", "cnt", F.sum("cnt").over(in_part).alias("cum_in_part")
    ).join(F.broadcast(offsets), ["column_name", "pid"])
    cum = cum.select(
        "column_name",
        "value",
        "n",
        (F.col("offset") + F.col("cum_in_part") - F.col("cnt")).alias("first_rank"),
        (F.col("offset") + F.col("cum_in_part") - 1).alias("last_rank"),
    )
    # Ranks (0-based) around each position p * (n - 1).
    wanted = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("p"),
                    F.floor(F.lit(p) * (F.col("n") - 1)).alias("lo"),
                    (F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))).alias(
                        "frac"
                    ),
                )
                for p in probs
            ]
        )
    )
    hits = cum.select("*", wanted.alias("w")).select(
        "column_name",
        "n",
        "value",
        "first_rank",
        "last_rank",
        F.col("w.p").alias("p"),
        F.col("w.lo").alias("lo"),
        F.col("w.frac").alias("frac"),
    )
    lo_hit = (F.col("first_rank") <= F.col("lo")) & (F.col("lo") <= F.col("last_rank"))
    hi_rank = F.least(F.col("lo") + 1, F.col("n") - 1)
    hi_hit = (F.col("first_rank") <= hi_rank) & (hi_rank <= F.col("last_rank"))
    picked = hits.where(lo_hit | hi_hit).groupBy("column_name", "p", "n").agg(
        F.max(F.when(lo_hit, F.col("value"))).alias("v_lo"),
        F.max(F.when(hi_hit, F.col("value"))).alias("v_hi"),
        F.first("frac").alias("frac"),
    )
    return picked.select(
        "column_name",
        "p",
        "n",
        (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
    )


def percentile_cutoffs(
    df: DataFrame, columns: list[str], probs: list[float], approx_accuracy: int | None = None
) -> dict[tuple[str, float], float | None]:
    """Percentiles of a few columns as plain numbers (a handful of values).

    With ``approx_accuracy`` the cut-offs come from ``percentile_approx``
    (rank error at most ``1 / accuracy``); otherwise they are exact.
    """
    out: dict[tuple[str, float], float | None] = {(c, p): None for c in columns for p in probs}
    if approx_accuracy:
        aggs = []
        for i, c in enumerate(columns):
            v = F.col(c).cast("double")
            v = F.when(~F.isnan(v), v)
            aggs.append(F.percentile_approx(v, probs, approx_accuracy).alias(f"q{i}"))
        row = df.agg(*aggs).first()
        for i, c in enumerate(columns):
            vals = row[f"q{i}"]
            if vals is not None:
                for p, v in zip(probs, vals):
                    out[(c, p)] = v
        return out
    for r in exact_percentiles(long_values(df, columns), probs).collect():
        out[(r.column_name, r.p)] = r.value
    return out
