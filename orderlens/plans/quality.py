"""Data-quality jobs over the raw order lines and their staged form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import quality
from orderlens.plans.warehouse import AS_OF, raw_lines, staged, wide_fact
from orderlens.sources import warehouse_io

SUITE_TABLE = "analytics.quality_report"


def raw_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six raw-load rules with counts and verdicts."""
    return quality.raw_gate(raw_lines(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of the nine required raw columns."""
    return quality.check_required_columns(raw_lines(spark, data_dir))


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a null key part."""
    return quality.check_null_keys(raw_lines(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys occurring more than once."""
    return quality.check_duplicate_keys(raw_lines(spark, data_dir))


def check_date_parse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unparseable order and ship date texts."""
    return quality.check_date_parse_rate(raw_lines(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative sales and line totals."""
    return quality.check_non_negative(raw_lines(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in the declared not-null columns."""
    return quality.check_not_null(raw_lines(spark, data_dir), staged(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one row (a warning)."""
    return quality.check_unique(raw_lines(spark, data_dir), staged(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late flags and delivery statuses outside their accepted sets."""
    return quality.check_accepted_values(staged(spark, data_dir))


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with negative sales."""
    return quality.check_accepted_range(staged(spark, data_dir))


def check_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines dated after the run date."""
    return quality.check_future_dates(staged(spark, data_dir), AS_OF)


def check_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with negative day counts."""
    return quality.check_delivery_days(staged(spark, data_dir))


def recency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the newest staged order recent enough?"""
    return quality.recency_check(staged(spark, data_dir), AS_OF)


def quality_suite_run(spark: SparkSession, data_dir: str, table: str = SUITE_TABLE) -> DataFrame:
    """Run the declared checks, replace the report table and return it.

    The suite runs before features and training. Every line of the wide fact
    gets a prediction later on, so one line of it tells that there will be some.
    """
    to_predict = wide_fact(spark, data_dir).limit(1)
    report = quality.quality_suite(raw_lines(spark, data_dir), staged(spark, data_dir), to_predict, AS_OF)
    warehouse_io.replace_table(report, table)
    return spark.table(table).orderBy("check_no")
