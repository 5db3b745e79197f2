"""Past demand replayed day by day against reorder points."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.planning import up_to

#: Days of demand that one order brings.
ORDER_DAYS = 28
#: Products that are replayed side by side.
PRODUCTS = 500
#: What a reorder point may exceed a whole number by without being rounded up.
ROUNDING = 1e-6


def replay(demand: np.ndarray, reorder_at: np.ndarray, order_size: np.ndarray, lead_days: np.ndarray) -> dict[str, np.ndarray]:
    """Run all products (rows of `demand`) through all days (its columns) at once.

    Each day orders due arrive, demand takes what is there, and an order lifts
    stock and orders under way to their first level once they are down to the
    reorder point.
    """
    products, days = demand.shape
    rows, full = np.arange(products), reorder_at + order_size
    due = np.zeros((products, days + 1), np.int64)  # the last column holds what comes after the period
    stock, coming = full.copy(), np.zeros(products, np.int64)
    lost, empty_days, orders, held = np.zeros((4, products), np.int64)
    for day in range(days):
        stock += due[:, day]
        coming -= due[:, day]
        missing = demand[:, day] - np.minimum(demand[:, day], np.maximum(stock, 0))
        stock -= demand[:, day] - missing
        short = np.where(stock + coming <= reorder_at, full - stock - coming, 0)
        due[rows, np.minimum(day + lead_days, days)] += short
        coming += short
        lost += missing
        empty_days += missing > 0
        orders += short > 0
        held += stock
    return {"lost_units": lost, "stockout_days": empty_days, "orders_placed": orders, "avg_stock": held / days}


def _replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), PRODUCTS):
            part = batch.iloc[start : start + PRODUCTS]
            days = int(part["days"].iloc[0])
            demand = np.zeros((len(part), days), np.int64)
            for row, sold in enumerate(part["sold"]):
                for day in sold:
                    demand[row, day["day"]] = day["units"]
            total = demand.sum(axis=1)
            result = replay(
                demand,
                np.ceil(part["reorder_point"].to_numpy() - ROUNDING).astype(np.int64),
                np.maximum(-(-ORDER_DAYS * total // days), 1),
                np.maximum(np.ceil(part["avg_lead_days"].to_numpy()), 1).astype(np.int64),
            )
            yield part[["market", "product_card_id"]].assign(demand_units=total, **result)


def stock_replay(staged: DataFrame, points: DataFrame, run_date: dt.date) -> DataFrame:
    """Per market and product, how past demand would have fared with the given reorder points.

    Products without a reorder point are left out. Days on which more units
    came back than went out count as days without demand. A product enters a
    task as one row with its days of demand, however many lines it has.
    """
    lines = up_to(staged, run_date)
    period = lines.agg(F.min("order_date").alias("first"), (F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("days"))
    sold = lines.groupBy("market", "product_card_id", "order_date").agg(F.sum("order_item_quantity").cast("bigint").alias("units"))
    sold = sold.join(F.broadcast(period)).withColumn("day", F.datediff("order_date", "first"))  # one row
    sold = sold.groupBy("market", "product_card_id", "days").agg(
        F.collect_list(F.when(F.col("units") > 0, F.struct("day", "units"))).alias("sold")
    )
    known = points.where("reorder_point IS NOT NULL").select(
        F.col("market").alias("m"), F.col("product_card_id").alias("p"), "reorder_point", "avg_lead_days"
    )
    same = F.col("market").eqNullSafe(F.col("m")) & F.col("product_card_id").eqNullSafe(F.col("p"))
    found = sold.join(known, same).drop("m", "p").mapInPandas(
        _replayed,
        "market string, product_card_id bigint, demand_units bigint, lost_units bigint, stockout_days bigint, orders_placed bigint, avg_stock double",
    )
    sold_share = 1 - F.try_divide("lost_units", "demand_units")
    return found.withColumn("fill_rate", sold_share)
