"""How raw sales become reported revenue, step by step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_date
from orderlens.functions.numeric import to_money
from orderlens.operators.dimensions import geography_hierarchy
from orderlens.operators.joins import lookup_join
from orderlens.sources.schema import LINE_KEY

STEPS = ["raw", "null_order_id", "null_order_date", "unreadable_order_date", "staged", "repeated", "star_extra", "star"]
_PLACE = ["order_city", "order_country", "order_region"]


def _step(name: str, lines: Column, sales: Column) -> list[Column]:
    return [
        F.lit(STEPS.index(name) + 1).alias("step_no"),
        F.coalesce(lines, F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(sales, F.lit(0)).cast("decimal(20,2)").alias("sales"),
    ]


def sales_reconciliation(raw: DataFrame) -> DataFrame:
    """Lines and sales of each step from the raw table to the star fact.

    Each dropped line counts under the first reason that applies. Lines of the
    star fact are counted from how many locations share a line's city, country
    and region; the fact itself is not built.
    """
    readable = parse_date(F.col("order_date_dateorders")).isNotNull()
    fate = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("order_date_dateorders").isNull(), "null_order_date")
        .when(~readable, "unreadable_order_date")
        .otherwise("staged")
    )
    lines = raw.select(*LINE_KEY, *_PLACE, to_money(F.col("sales")).alias("sales"), fate.alias("fate"))
    staged = lines.where("fate = 'staged'")

    fates = lines.groupBy("fate").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
    of = lambda column, name: F.sum(F.when(F.col("fate") == name, F.col(column)))
    kept = [fates.agg(*_step(name, of("lines", name), of("sales", name))) for name in STEPS[1:5]]
    whole = fates.agg(*_step("raw", F.sum("lines"), F.sum("sales")))

    copies = staged.where(" AND ".join(f"{c} IS NOT NULL" for c in LINE_KEY)).groupBy(*LINE_KEY).agg(
        (F.count(F.lit(1)) - 1).alias("lines"), (F.sum("sales") - F.max("sales")).alias("sales")
    )
    repeated = copies.where("lines > 0").agg(*_step("repeated", F.sum("lines"), F.sum("sales")))

    locations = geography_hierarchy(raw).groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("matches")).where("matches > 1")
    places = staged.groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
    more = lookup_join(places, locations, _PLACE, "inner").withColumn("more", F.col("matches") - 1)
    extra = more.agg(*_step("star_extra", F.sum(F.col("lines") * F.col("more")), F.sum(F.col("sales") * F.col("more"))))
    star = kept[3].union(extra).agg(*_step("star", F.sum("lines"), F.sum("sales")))

    steps = whole
    for step in (*kept, repeated, extra, star):
        steps = steps.union(step)
    names = F.array(*map(F.lit, STEPS))
    return steps.select("step_no", names[F.col("step_no") - 1].alias("step"), "lines", "sales").orderBy("step_no")
