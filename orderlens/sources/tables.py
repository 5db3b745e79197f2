"""Reading input tables from a data folder and writing warehouse tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (lazily; columns are pruned later)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line table."""
    return read_table(spark, data_dir, "order_lines")


def read_line_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line messages received after the main extract."""
    return read_table(spark, data_dir, "line_arrivals")


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of CSV extract files."""
    return read_table(spark, data_dir, "extract_lines")
