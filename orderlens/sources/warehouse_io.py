"""Writing warehouse tables: full replacement, full-refresh loads and read-back counts.

Tables are Parquet folders below the session's warehouse, registered in the
catalog as external tables over a fixed location (``<db>.db/<table>``).
The files outlive a session even when the catalog does not, so a later run
finds and replaces its earlier output instead of failing on it.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database part of ``db.table`` when it is missing."""
    if "." in table:
        db = table.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def table_location(spark: SparkSession, table: str) -> str:
    """The fixed folder of a table below the warehouse."""
    db, name = table.split(".", 1) if "." in table else ("default", table)
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return posixpath.join(root, f"{db}.db", name)


def _quoted(table: str) -> str:
    return ".".join(f"`{p}`" for p in table.split("."))


def _register(spark: SparkSession, table: str, path: str) -> None:
    """(Re)create the catalog entry of a table over its folder."""
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(table)}")
    spark.sql(f"CREATE TABLE {_quoted(table)} USING parquet LOCATION '{path}'")


def _drop_managed(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
        spark.sql(f"DROP TABLE {_quoted(table)}")


def replace_table(df: DataFrame, table: str) -> None:
    """Replace a table's rows and schema with a frame's."""
    spark = df.sparkSession
    ensure_database(spark, table)
    _drop_managed(spark, table)
    path = table_location(spark, table)
    df.write.mode("overwrite").parquet(path)
    _register(spark, table, path)


def _existing_files(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def full_refresh_load(df: DataFrame, table: str) -> int:
    """Empty the target and append all rows, keeping an existing table's definition.

    A table already in the catalog, or left in the warehouse by an earlier
    run, keeps its columns: the load overwrites it through ``insertInto``
    with the columns in table order.  A new table is created from the
    frame.  Returns the number of rows written, counted while writing.
    """
    spark = df.sparkSession
    ensure_database(spark, table)
    path = table_location(spark, table)
    if not spark.catalog.tableExists(table) and _existing_files(spark, path):
        _register(spark, table, path)
    obs = Observation("load")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if spark.catalog.tableExists(table):
        target_cols = spark.table(table).columns
        missing = [c for c in target_cols if c not in df.columns]
        if missing:
            raise ValueError(f"load into {table} lacks columns {missing}")
        observed.select(*target_cols).write.insertInto(table, overwrite=True)
    else:
        observed.write.mode("overwrite").parquet(path)
        _register(spark, table, path)
    return int(obs.get["rows"])


def read_back_count(spark: SparkSession, table: str) -> int:
    """Rows now stored in a table, read from the table itself."""
    spark.catalog.refreshTable(table)
    return spark.table(table).count()
