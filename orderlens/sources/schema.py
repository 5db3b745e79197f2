"""The raw order-line schema and the column groups the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 columns of a raw order-line extract, in source order, with their types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("type", "string"),
    ("days_for_shipping_real", "bigint"),
    ("days_for_shipment_scheduled", "bigint"),
    ("benefit_per_order", "double"),
    ("sales_per_customer", "double"),
    ("delivery_status", "string"),
    ("late_delivery_risk", "bigint"),
    ("category_id", "bigint"),
    ("category_name", "string"),
    ("customer_city", "string"),
    ("customer_country", "string"),
    ("customer_email", "string"),
    ("customer_fname", "string"),
    ("customer_id", "bigint"),
    ("customer_lname", "string"),
    ("customer_password", "string"),
    ("customer_segment", "string"),
    ("customer_state", "string"),
    ("customer_street", "string"),
    ("customer_zipcode", "double"),
    ("department_id", "bigint"),
    ("department_name", "string"),
    ("latitude_src", "double"),
    ("longitude_src", "double"),
    ("market", "string"),
    ("order_city", "string"),
    ("order_country", "string"),
    ("order_customer_id", "bigint"),
    ("order_date_dateorders", "string"),
    ("order_id", "bigint"),
    ("order_item_cardprod_id", "bigint"),
    ("order_item_discount", "double"),
    ("order_item_discount_rate", "double"),
    ("order_item_id", "bigint"),
    ("order_item_product_price", "double"),
    ("order_item_profit_ratio", "double"),
    ("order_item_quantity", "bigint"),
    ("sales", "double"),
    ("order_item_total", "double"),
    ("order_profit_per_order", "double"),
    ("order_region", "string"),
    ("order_state", "string"),
    ("order_status", "string"),
    ("order_zipcode", "double"),
    ("product_card_id", "bigint"),
    ("product_category_id", "bigint"),
    ("product_image", "string"),
    ("product_name", "string"),
    ("product_price", "double"),
    ("product_status", "bigint"),
    ("shipping_date_dateorders", "string"),
    ("shipping_mode", "string"),
    ("order_country_en", "string"),
    ("order_state_en", "string"),
    ("order_city_en", "string"),
    ("latitude_dest", "double"),
    ("longitude_dest", "double"),
    ("address_dest", "string"),
]

RAW_COLUMN_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}

RAW_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in RAW_COLUMNS]
)

# Columns a raw load cannot do without: the line key, both timestamps, the
# customer and destination country, and the three money columns checked on load.
REQUIRED_RAW_COLUMNS: list[str] = [
    "order_id",
    "order_item_id",
    "order_date_dateorders",
    "shipping_date_dateorders",
    "order_customer_id",
    "order_country",
    "sales",
    "order_item_total",
    "order_profit_per_order",
]

LINE_KEY: list[str] = ["order_id", "order_item_id"]

# The four delivery outcomes a source system may report.
DELIVERY_STATUSES: list[str] = [
    "Advance shipping",
    "Late delivery",
    "Shipping canceled",
    "Shipping on time",
]

# Line-arrival messages carry three envelope columns before the 58 line columns.
ARRIVAL_ENVELOPE: list[tuple[str, str]] = [
    ("arrival_id", "bigint"),
    ("arrived_at", "timestamp"),
    ("batch_id", "bigint"),
]

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)


def numeric_columns(schema: T.StructType) -> list[str]:
    """Names of the bigint/int/double columns of a schema, in order."""
    kinds = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)
    return [f.name for f in schema.fields if isinstance(f.dataType, kinds)]


def string_columns(schema: T.StructType) -> list[str]:
    """Names of the string columns of a schema, in order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def double_columns(schema: T.StructType) -> list[str]:
    """Names of the floating-point columns of a schema, in order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
