"""Model features derived from the wide fact.

Every feature is a column expression or a join of an aggregate back to the
lines; nothing iterates over rows in Python.  Statistics (percentiles,
per-customer and per-region means) default to the whole fact, and can be
taken from a separate frame (e.g. a training split) to avoid leaking labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import is_weekend
from orderlens.functions.rules import flag
from orderlens.operators.joins import lookup_join
from orderlens.operators.partitioning import spread
from orderlens.operators.quantiles import percentile_cutoffs
from orderlens.sources.intermediate import stored

MONEY = ("sales", "order_profit_per_order", "benefit_per_order")

FACT_FEATURE_COLUMNS = [
    "order_id", "order_item_id", "order_date", "customer_id", "order_year", "order_month",
    "order_quarter", "order_day", "days_for_shipping_real", "days_for_shipment_scheduled",
    "shipping_delay_days", "late_delivery_risk", "delivery_status", "order_region",
    "order_country", "market", "sales", "order_profit_per_order", "benefit_per_order",
    "is_on_time", "is_profitable", "performance_score",
]

DERIVED_FEATURE_COLUMNS = [
    "is_weekend", "days_since_year_start", "is_end_of_month", "is_beginning_of_month",
    "revenue_per_shipping_day", "profit_margin", "is_high_value_order", "is_low_value_order",
    "is_highly_profitable", "delay_vs_scheduled", "is_severe_delay", "delivery_status_encoded",
    "market_encoded", "order_region_encoded", "performance_score_encoded",
    "customer_total_orders", "customer_total_sales", "customer_avg_order_value",
    "customer_late_delivery_rate", "region_late_delivery_rate", "region_avg_sales",
    "high_value_late_risk", "market_season_interaction",
]

CODED_COLUMNS = ("delivery_status", "market", "order_region", "performance_score")


def fact_base(fact: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 22 fact columns the features start from, with money as double."""
    return fact.select(
        *[F.col(c).cast("double").alias(c) if c in MONEY else F.col(c) for c in FACT_FEATURE_COLUMNS], *keep
    )


def temporal_features(df: DataFrame) -> DataFrame:
    """Weekend flag, day of year (1 January is 1), end-of-month (day > 25) and start (day <= 5)."""
    d = F.col("order_date")
    return df.withColumns(
        {
            "is_weekend": is_weekend(d),
            "days_since_year_start": F.dayofyear(d).cast("int"),
            "is_end_of_month": flag(F.dayofmonth(d) > 25),
            "is_beginning_of_month": flag(F.dayofmonth(d) <= 5),
        }
    )


def financial_features(df: DataFrame) -> DataFrame:
    """Revenue per shipping day and profit margin in percent (0 when undefined)."""
    sales = F.col("sales").cast("double")
    profit = F.col("order_profit_per_order").cast("double")
    real = F.col("days_for_shipping_real").cast("double")
    return df.withColumns(
        {
            "revenue_per_shipping_day": F.try_divide(sales, real + 1),
            "profit_margin": F.coalesce(F.try_divide(profit, sales) * 100, F.lit(0.0)),
        }
    )


def quantile_cuts(
    stats_source: DataFrame, approx_accuracy: int | None = None
) -> dict[str, float | None]:
    """Sales 25th/75th and profit 75th percentiles (exact unless an accuracy is given)."""
    src = stats_source.select(
        F.col("sales").cast("double").alias("sales"),
        F.col("order_profit_per_order").cast("double").alias("order_profit_per_order"),
    )
    cuts = percentile_cutoffs(src, ["sales", "order_profit_per_order"], [0.25, 0.75], approx_accuracy)
    return {
        "sales_p25": cuts[("sales", 0.25)],
        "sales_p75": cuts[("sales", 0.75)],
        "profit_p75": cuts[("order_profit_per_order", 0.75)],
    }


def quantile_flags(
    df: DataFrame,
    stats_source: DataFrame | None = None,
    approx_accuracy: int | None = None,
    keep_cutoffs: bool = False,
) -> DataFrame:
    """High-value (> sales p75), low-value (< sales p25) and highly profitable (> profit p75).

    The three cut-offs are a handful of numbers, computed first and applied
    as literals, so the flags need no join.  Comparisons are strict and a
    null value gives 0.
    """
    cuts = quantile_cuts(stats_source if stats_source is not None else df, approx_accuracy)
    return with_quantile_flags(df, cuts, keep_cutoffs)


def with_quantile_flags(df: DataFrame, cuts: dict[str, float | None], keep_cutoffs: bool = False) -> DataFrame:
    """The three flags from given cut-offs."""
    lit = {k: F.lit(v).cast("double") for k, v in cuts.items()}
    sales = F.col("sales").cast("double")
    profit = F.col("order_profit_per_order").cast("double")
    out = df.withColumns(
        {
            "is_high_value_order": flag(sales > lit["sales_p75"]),
            "is_low_value_order": flag(sales < lit["sales_p25"]),
            "is_highly_profitable": flag(profit > lit["profit_p75"]),
        }
    )
    if keep_cutoffs:
        out = out.withColumns(lit)
    return out


def delay_features(df: DataFrame) -> DataFrame:
    """Delay relative to scheduled days, and a severe-delay flag (delay > 7)."""
    delay = F.col("shipping_delay_days").cast("double")
    sched = F.col("days_for_shipment_scheduled").cast("double")
    return df.withColumns(
        {
            "delay_vs_scheduled": F.try_divide(delay, sched + 1),
            "is_severe_delay": flag(F.col("shipping_delay_days") > 7),
        }
    )


def first_appearance_codes(df: DataFrame, column: str) -> DataFrame:
    """Codes 0, 1, 2, ... for the distinct non-null values of a column.

    Lines are ordered by order id, then line id (nulls last), then the value;
    values are numbered in order of their first line.  Only one row per
    distinct value is ever numbered, so the ordering window is small.
    """
    first_seen = F.min(
        F.struct(
            F.col("order_id").isNull().alias("a"),
            F.col("order_id").alias("b"),
            F.col("order_item_id").isNull().alias("c"),
            F.col("order_item_id").alias("d"),
        )
    )
    firsts = df.where(F.col(column).isNotNull()).groupBy(column).agg(first_seen.alias("_first"))
    order = Window.orderBy(F.col("_first"), F.col(column))
    return firsts.select(column, (F.row_number().over(order) - 1).cast("int").alias(f"{column}_encoded"))


def category_codes(
    df: DataFrame, columns: tuple[str, ...] = CODED_COLUMNS, codes_source: DataFrame | None = None
) -> DataFrame:
    """Add ``<col>_encoded`` for each column; null and unseen values get -1."""
    src = codes_source if codes_source is not None else df
    for c in columns:
        codes = first_appearance_codes(src, c)
        df = lookup_join(df, codes, [c])
        df = df.withColumn(f"{c}_encoded", F.coalesce(F.col(f"{c}_encoded"), F.lit(-1)).cast("int"))
    return df


def _exact_sales(src: DataFrame) -> tuple[Column, Column]:
    """Sum and mean of sales that do not depend on row order or partitioning.

    Decimal sales are summed exactly and divided once; double sales are
    summed as decimals of 2 places (money), so the result is the same for any
    partitioning of the input.
    """
    sales = F.col("sales")
    if dict(src.dtypes)["sales"].startswith("decimal"):
        exact = sales
    else:
        exact = sales.cast("decimal(20,2)")
    total = F.sum(exact)
    return total.cast("double"), F.try_divide(total, F.count(exact)).cast("double")


def customer_statistics(src: DataFrame) -> DataFrame:
    """Per customer: line count, sales total and mean, and mean late flag."""
    total, mean = _exact_sales(src)
    return (
        src.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("customer_total_orders"),
            F.coalesce(total, F.lit(0.0)).alias("customer_total_sales"),
            mean.alias("customer_avg_order_value"),
            F.avg(F.col("late_delivery_risk").cast("double")).alias("customer_late_delivery_rate"),
        )
    )


def customer_features(df: DataFrame, stats_source: DataFrame | None = None) -> DataFrame:
    """The customer statistics, joined back to every line.

    The aggregate has one row per customer and is stored before the join back.
    Both sides then reach the join straight from their shuffles, so adaptive
    execution can split a customer that holds a large share of lines.  A line
    without a customer gets nulls.
    """
    stats = customer_statistics(stats_source if stats_source is not None else df)
    return df.join(stored(stats, "customer-statistics"), "customer_id", "left")


def region_statistics(src: DataFrame) -> DataFrame:
    """Per region: mean late flag and mean sales."""
    _, mean = _exact_sales(src)
    return (
        src.where(F.col("order_region").isNotNull())
        .groupBy("order_region")
        .agg(
            F.avg(F.col("late_delivery_risk").cast("double")).alias("region_late_delivery_rate"),
            mean.alias("region_avg_sales"),
        )
    )


def region_features(df: DataFrame, stats_source: DataFrame | None = None) -> DataFrame:
    """The region statistics, joined back to every line (regions are few)."""
    return lookup_join(df, region_statistics(stats_source if stats_source is not None else df), ["order_region"])


class KnownStatistics:
    """What the features of new lines take from lines known before: computed once, then read."""

    def __init__(self, base: DataFrame):
        self.cuts = quantile_cuts(base)
        self.codes = {c: stored(first_appearance_codes(base, c), f"{c}-codes") for c in CODED_COLUMNS}
        self.customers = stored(customer_statistics(base), "customer-statistics")
        self.regions = stored(region_statistics(base), "region-statistics")

    def features(self, df: DataFrame) -> DataFrame:
        """Add all derived features to rows of :func:`fact_base`; unknown categories get -1, unknown keys null."""
        df = with_quantile_flags(df.transform(temporal_features).transform(financial_features), self.cuts)
        df = delay_features(df)
        for c, codes in self.codes.items():
            df = lookup_join(df, codes, [c]).withColumn(f"{c}_encoded", F.coalesce(F.col(f"{c}_encoded"), F.lit(-1)).cast("int"))
        df = lookup_join(lookup_join(df, self.customers, ["customer_id"]), self.regions, ["order_region"])
        return interaction_features(df)


def interaction_features(df: DataFrame) -> DataFrame:
    """High-value flag times late flag; market code times order quarter."""
    return df.withColumns(
        {
            "high_value_late_risk": (
                F.col("is_high_value_order").cast("bigint") * F.col("late_delivery_risk")
            ),
            "market_season_interaction": (F.col("market_encoded") * F.col("order_quarter")).cast("int"),
        }
    )


def feature_table(fact: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """The 45-column feature table: 22 fact columns and 23 derived features.

    All statistics come from the whole fact.  The result does not depend on
    how the input is partitioned.  The fact is read by several statistics
    (percentiles, codes, customer and region aggregates), so its feature
    base is stored once instead of being recomputed for each of them.
    """
    base = stored(spread(fact_base(fact)), "feature-base")
    df = (
        base.transform(temporal_features)
        .transform(financial_features)
        .transform(lambda d: quantile_flags(d, approx_accuracy=approx_accuracy))
        .transform(delay_features)
        .transform(category_codes)
        .transform(customer_features)
        .transform(region_features)
        .transform(interaction_features)
    )
    return df.select(*FACT_FEATURE_COLUMNS, *DERIVED_FEATURE_COLUMNS)
