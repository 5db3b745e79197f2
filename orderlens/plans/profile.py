"""Profiling jobs over the raw order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import kpis, profiling
from orderlens.plans.warehouse import raw_lines


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column types."""
    return profiling.profile_shape(raw_lines(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column, exact quartiles."""
    return profiling.profile_numeric(raw_lines(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric column."""
    return profiling.approx_numeric_quartiles(raw_lines(spark, data_dir))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count and most frequent value of every text column."""
    return profiling.profile_categorical(raw_lines(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column."""
    return profiling.profile_nulls(raw_lines(spark, data_dir))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per column."""
    return profiling.profile_distinct(raw_lines(spark, data_dir))


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per column."""
    return profiling.approx_profile_distinct(raw_lines(spark, data_dir))


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of raw sales."""
    return profiling.sales_histogram(raw_lines(spark, data_dir))


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of raw sales on 200 points."""
    return profiling.sales_density(raw_lines(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of late-delivery flag values."""
    return profiling.class_distribution(raw_lines(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of five numeric columns."""
    return profiling.correlation_matrix(raw_lines(spark, data_dir))


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full profile as one long table."""
    raw = raw_lines(spark, data_dir)
    return profiling.raw_table_profile(raw, kpis.sales_by_region(raw))
