"""Data-quality checks and gates.

A check returns its failing rows or a summary; a gate evaluates checks and
raises ``ValueError`` on failure.  Checks that summarise a whole relation
share one aggregation pass, so a suite costs a few scans, not one per rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import parse_time
from orderlens.operators.joins import lookup_join
from orderlens.sources.schema import DELIVERY_STATUSES, LINE_KEY, REQUIRED_RAW_COLUMNS

DEFAULT_AS_OF = dt.date(2024, 1, 1)
DATE_FAILURE_LIMIT = 0.01


def _names(df: DataFrame) -> list[str]:
    return [c.strip() for c in df.columns]


def check_required_columns(df: DataFrame, required: list[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """One row per required column name: is it present (names trimmed, case kept)?"""
    present = set(_names(df))
    rows = [(name, name in present) for name in required]
    schema = T.StructType(
        [T.StructField("column_name", T.StringType()), T.StructField("present", T.BooleanType())]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def missing_columns(df: DataFrame, required: list[str] = REQUIRED_RAW_COLUMNS) -> list[str]:
    """Required names absent from a DataFrame (schema only; no data is read)."""
    present = set(_names(df))
    return [c for c in required if c not in present]


def check_null_keys(raw: DataFrame, keys: list[str] = LINE_KEY) -> DataFrame:
    """Rows whose composite key has a null part, counted per part and overall."""
    a, b = keys
    n_key = F.count_if(F.col(a).isNull() | F.col(b).isNull())
    return raw.agg(
        F.count_if(F.col(a).isNull()).alias(f"null_{a}"),
        F.count_if(F.col(b).isNull()).alias(f"null_{b}"),
        n_key.alias("null_key_rows"),
    ).withColumn("passed", F.col("null_key_rows") == 0)


def check_duplicate_keys(raw: DataFrame, keys: list[str] = LINE_KEY) -> DataFrame:
    """Composite keys occurring more than once, with surplus copies and sameness.

    First a hash aggregation counts rows per key; only the rows of repeated
    keys (a small share) are then compared whole: ``identical`` holds when
    the smallest and largest row of a key, as structs where null equals null
    and NaN equals NaN, are the same.
    """
    keyed = raw.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    rows = lookup_join(keyed, repeated, keys, how="inner")
    row = F.struct(*[F.col(c) for c in raw.columns])
    return (
        rows.groupBy(*keys)
        .agg(F.first("n").alias("n"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .select(
            *keys,
            "n",
            (F.col("n") - 1).alias("surplus"),
            (F.col("_lo") == F.col("_hi")).alias("identical"),
        )
    )


def _unparsed(col: str) -> Column:
    return parse_time(F.col(col)).isNull()


def check_date_parse_rate(
    raw: DataFrame,
    columns: tuple[str, ...] = ("order_date_dateorders", "shipping_date_dateorders"),
    limit: float = DATE_FAILURE_LIMIT,
) -> DataFrame:
    """Share of date texts per column that do not parse (null counts as failed)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(_unparsed(c)).alias(f"f{i}") for i, c in enumerate(columns)
    ]
    stats = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', f{i}" for i, c in enumerate(columns))
    long = stats.selectExpr("rows", f"stack({len(columns)}, {stack}) AS (column_name, failed)")
    rate = F.try_divide(F.col("failed").cast("double"), F.col("rows"))
    return long.select(
        "column_name",
        "rows",
        "failed",
        rate.alias("rate"),
        F.coalesce(rate <= limit, F.lit(True)).alias("passed"),
    )


def check_non_negative(raw: DataFrame, columns: tuple[str, ...] = ("sales", "order_item_total")) -> DataFrame:
    """Negative values per column (null and NaN pass) and the smallest value."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count_if(v < 0).alias(f"n{i}"), F.min(v).cast("double").alias(f"m{i}")]
    stack = ", ".join(f"'{c}', n{i}, m{i}" for i, c in enumerate(columns))
    return raw.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {stack}) AS (column_name, negative, minimum)"
    ).withColumn("passed", F.col("negative") == 0)


def _null_counts(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)
    ]
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"'{relation}' AS relation", "rows", f"stack({len(columns)}, {stack}) AS (column_name, null_rows)"
    )


def check_not_null(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Null counts of the declared not-null columns of the raw and staged relations."""
    staged_cols = ["order_id", "order_date", "customer_id", "sales", "delivery_status"]
    both = _null_counts(raw, "raw", ["order_id"]).unionByName(
        _null_counts(staged, "staged", staged_cols)
    )
    return both.select(
        "relation", "column_name", "rows", "null_rows", (F.col("null_rows") == 0).alias("passed")
    )


def repeated_values(df: DataFrame, column: str = "order_id") -> DataFrame:
    """Non-null values occurring on two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_unique(raw: DataFrame, staged: DataFrame, column: str = "order_id") -> DataFrame:
    """Warning-level uniqueness check of order ids in the raw and staged relations."""
    r = repeated_values(raw, column).select(F.lit("raw").alias("relation"), column, "n")
    s = repeated_values(staged, column).select(F.lit("staged").alias("relation"), column, "n")
    return r.unionByName(s)


def check_accepted_values(
    staged: DataFrame,
    accepted: dict[str, list] | None = None,
) -> DataFrame:
    """Values outside the accepted sets, one row per column and bad value.

    Matching is exact (case and white space count); nulls pass.
    """
    accepted = accepted or {"late_delivery_risk": [0, 1], "delivery_status": DELIVERY_STATUSES}
    parts = []
    for col, values in accepted.items():
        parts.append(
            staged.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(F.col(col).cast("string").alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(col).alias("column_name"), "bad_value", "n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_range(staged: DataFrame, column: str = "sales", minimum: float = 0) -> DataFrame:
    """Staged lines whose amount is below the minimum (null passes)."""
    return staged.where(F.col(column) < minimum).select("order_id", "order_item_id", column)


def check_future_dates(staged: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staged lines dated strictly after the run date."""
    return staged.where(F.col("order_date") > F.lit(as_of)).select("order_id", "order_date")


def check_delivery_days(staged: DataFrame) -> DataFrame:
    """Staged lines with a negative real or scheduled day count (null passes)."""
    real, sched = F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")
    return staged.where((real < 0) | (sched < 0)).select(
        "order_id", "order_item_id", "days_for_shipping_real", "days_for_shipment_scheduled"
    )


def check_not_empty(df: DataFrame) -> DataFrame:
    """No rows when the relation has rows; one row with ``row_count`` 0 when it is empty."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") == 0)


def recency_check(
    staged: DataFrame, as_of: dt.date = DEFAULT_AS_OF, max_days: int = 7
) -> DataFrame:
    """Is the newest staged order date at most ``max_days`` before the run date?"""
    newest = staged.agg(F.max("order_date").alias("newest_order_date"))
    days = F.datediff(F.lit(as_of), F.col("newest_order_date")).cast("int")
    return newest.select(
        "newest_order_date",
        days.alias("days_old"),
        F.coalesce(days <= max_days, F.lit(False)).alias("passed"),
    )


# Raw gate -------------------------------------------------------------------

RAW_RULES = [
    (1, "missing_columns"),
    (2, "null_keys"),
    (3, "duplicate_keys"),
    (4, "order_date_unparsed"),
    (5, "shipping_date_unparsed"),
    (6, "negative_amounts"),
]


def raw_gate(raw: DataFrame, limit: float = DATE_FAILURE_LIMIT) -> DataFrame:
    """The six raw-load rules with failure counts and verdicts, in order.

    Rules 2, 4, 5 and 6 come from one aggregation; rule 3 needs one shuffle
    on the line key.  Rule 1 reads the schema only.  The date rules pass at
    a failure rate up to ``limit``; every other rule needs zero failures.
    """
    missing = missing_columns(raw)
    spark = raw.sparkSession
    schema = "rows bigint, rule_no int, failures bigint"
    if missing:
        counts = spark.createDataFrame([(None, no, None) for no in (2, 3, 4, 5, 6)], schema)
    else:
        a, b = LINE_KEY
        keyed = F.col(a).isNotNull() & F.col(b).isNotNull()
        negative = (F.col("sales") < 0) | (F.col("order_item_total") < 0)
        main = raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~keyed).alias("r2"),
            F.count_if(_unparsed("order_date_dateorders")).alias("r4"),
            F.count_if(_unparsed("shipping_date_dateorders")).alias("r5"),
            F.count_if(F.coalesce(negative, F.lit(False))).alias("r6"),
        ).selectExpr("rows", "stack(4, 2, r2, 4, r4, 5, r5, 6, r6) AS (rule_no, failures)")
        surplus = (
            raw.where(keyed)
            .groupBy(a, b)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failures"))
            .select(F.lit(None).cast("bigint").alias("rows"), F.lit(3).alias("rule_no"), "failures")
        )
        counts = main.unionByName(surplus)
    first = spark.createDataFrame([(None, 1, len(missing))], schema)
    names = F.create_map(*[x for no, name in RAW_RULES for x in (F.lit(no), F.lit(name))])
    long = first.unionByName(counts).withColumn("rule", names[F.col("rule_no")])
    is_date_rule = F.col("rule_no").isin(4, 5)
    rate = F.when(is_date_rule, F.try_divide(F.col("failures").cast("double"), F.col("rows")))
    passed = F.when(is_date_rule, (F.col("failures") == 0) | (rate <= limit)).otherwise(
        F.col("failures") == 0
    )
    report = long.select(
        F.col("rule_no").cast("int").alias("rule_no"),
        "rule",
        F.col("failures").cast("bigint").alias("failures"),
        rate.alias("rate"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )
    everyone = Window.partitionBy()
    return report.withColumn("gate_passed", F.min("passed").over(everyone)).orderBy("rule_no")


class GateError(ValueError):
    """Data that must not go on to the next step."""


def enforce_gate(report: DataFrame, name: str = "raw gate") -> None:
    """Raise :class:`GateError` when a gate report has a failed row (the report is tiny)."""
    rows = report.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise GateError(f"{name} failed: {failed}")


# Feature gate ---------------------------------------------------------------


def feature_gate(features: DataFrame, required: list[str], limit: float = 0.01) -> DataFrame:
    """Presence and missing/NaN/infinite share of each required feature column.

    All present columns are checked in one aggregation.
    """
    types = dict(features.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(required):
        if c not in types:
            aggs.append(F.lit(None).cast("bigint").alias(f"b{i}"))
            continue
        col = F.col(c)
        bad = col.isNull()
        if types[c] in ("double", "float"):
            bad = bad | F.isnan(col) | (F.abs(col) == float("inf"))
        aggs.append(F.count_if(bad).alias(f"b{i}"))
    stack = ", ".join(f"'{c}', {str(c in types).lower()}, b{i}" for i, c in enumerate(required))
    long = features.agg(*aggs).selectExpr(
        "rows", f"stack({len(required)}, {stack}) AS (column_name, present, bad)"
    )
    rate = F.try_divide(F.col("bad").cast("double"), F.col("rows"))
    passed = F.col("present") & F.coalesce(rate <= limit, F.col("bad").isNull() | (F.col("bad") == 0))
    report = long.select("column_name", "present", "bad", rate.alias("rate"), passed.alias("passed"))
    return report.withColumn("gate_passed", F.min("passed").over(Window.partitionBy()))


# Quality suite --------------------------------------------------------------

SUITE_CHECKS = [
    (1, "raw", "order_id_not_null", "error"),
    (2, "raw", "order_id_unique", "warn"),
    (3, "staged", "order_id_not_null", "error"),
    (4, "staged", "order_date_not_null", "error"),
    (5, "staged", "customer_id_not_null", "error"),
    (6, "staged", "sales_not_null", "error"),
    (7, "staged", "delivery_status_not_null", "error"),
    (8, "staged", "order_id_unique", "warn"),
    (9, "staged", "sales_non_negative", "error"),
    (10, "staged", "late_delivery_risk_accepted_values", "error"),
    (11, "staged", "delivery_status_accepted_values", "error"),
    (12, "staged", "no_future_order_dates", "error"),
    (13, "staged", "delivery_days_non_negative", "error"),
    (14, "predictions", "predictions_not_empty", "error"),
]


def _repeated_count(df: DataFrame, check_no: int) -> DataFrame:
    return repeated_values(df).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check_no).alias("check_no"), "failures"
    )


def quality_suite(
    raw: DataFrame, staged: DataFrame, predictions: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Evaluate the fourteen declared checks and grade each pass, warn or error.

    Each relation is summarised by one aggregation (plus one grouping for the
    uniqueness checks); the results are stacked into one row per check.
    """
    raw_part = raw.agg(F.count_if(F.col("order_id").isNull()).alias("c1")).selectExpr(
        "stack(1, 1, c1) AS (check_no, failures)"
    )
    st = F.col
    real, sched = st("days_for_shipping_real"), st("days_for_shipment_scheduled")
    staged_part = staged.agg(
        F.count_if(st("order_id").isNull()).alias("c3"),
        F.count_if(st("order_date").isNull()).alias("c4"),
        F.count_if(st("customer_id").isNull()).alias("c5"),
        F.count_if(st("sales").isNull()).alias("c6"),
        F.count_if(st("delivery_status").isNull()).alias("c7"),
        F.count_if(st("sales") < 0).alias("c9"),
        F.countDistinct(
            F.when(~st("late_delivery_risk").isin(0, 1), st("late_delivery_risk"))
        ).alias("c10"),
        F.countDistinct(
            F.when(~st("delivery_status").isin(DELIVERY_STATUSES), st("delivery_status"))
        ).alias("c11"),
        F.count_if(st("order_date") > F.lit(as_of)).alias("c12"),
        F.count_if((real < 0) | (sched < 0)).alias("c13"),
    ).selectExpr(
        "stack(10, 3, c3, 4, c4, 5, c5, 6, c6, 7, c7, 9, c9, 10, c10, 11, c11, 12, c12, 13, c13)"
        " AS (check_no, failures)"
    )
    pred_part = predictions.agg(
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint").alias("failures")
    ).select(F.lit(14).alias("check_no"), "failures")
    parts = [raw_part, _repeated_count(raw, 2), staged_part, _repeated_count(staged, 8), pred_part]
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    meta = {no: (rel, name, sev) for no, rel, name, sev in SUITE_CHECKS}

    def lookup(i: int) -> Column:
        expr = None
        for no, values in meta.items():
            expr = (F.when if expr is None else expr.when)(F.col("check_no") == no, values[i])
        return expr

    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(lookup(2) == "warn", "warn")
        .otherwise("error")
    )
    report = results.select(
        F.col("check_no").cast("int").alias("check_no"),
        lookup(0).alias("relation"),
        lookup(1).alias("check_name"),
        lookup(2).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        status.alias("status"),
    )
    suite_ok = F.min(F.col("status") != "error").over(Window.partitionBy())
    return report.withColumn("suite_passed", suite_ok).orderBy("check_no")
