"""Reading raw order-line CSV files with Spark's CSV reader.

Every field is read as text first, header names are trimmed, and the 58
source columns are then picked by name and typed.  Missing-value tokens
become null. A row with too many or too few fields, or with a number that
cannot be read, is marked as malformed and keeps its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.csv_extract import DOUBLE_PATTERN, MISSING_TOKENS, is_bigint, trimmed
from orderlens.sources.schema import RAW_COLUMNS


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def read_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """All fields as text, header names trimmed (no type inference).

    ``wrong_length`` holds the whole line where it has more or fewer fields
    than the header. Files of one path must have equal headers; others raise.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    fields = reader.csv(path).schema.add("wrong_length", "string")
    reader = reader.option("columnNameOfCorruptRecord", "wrong_length").option("columnPruning", False)
    return trim_headers(reader.option("enforceSchema", False).schema(fields).csv(path))


def read_order_line_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Typed raw order lines from CSV files, with a ``malformed`` flag per row.

    Malformed rows keep all their fields as JSON in ``malformed_text``.
    Columns missing from the header come out null; the raw gate reports them.
    """
    text = read_csv_text(spark, path, encoding)
    present = set(text.columns)
    cols, bad = [], F.col("wrong_length").isNotNull()
    for name, kind in RAW_COLUMNS:
        if name not in present:
            cols.append(F.lit(None).cast(kind).alias(name))
            continue
        v = F.when(~F.col(f"`{name}`").isin(MISSING_TOKENS), F.col(f"`{name}`"))
        if kind == "string":
            cols.append(v.alias(name))
            continue
        readable = is_bigint(trimmed(v)) if kind == "bigint" else trimmed(v).rlike(DOUBLE_PATTERN)
        bad = bad | F.coalesce(v.isNotNull() & ~readable, F.lit(False))
        cols.append(F.when(readable, trimmed(v).try_cast(kind)).alias(name))
    return text.select(*cols, bad.alias("malformed"), F.when(bad, F.to_json(F.struct("*"))).alias("malformed_text"))
