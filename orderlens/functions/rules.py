"""Business classifications as ``CASE WHEN`` chains; the first matching rule wins.

A comparison with null is false, so a null input falls through to the last
branch of every chain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delay_category(delay: Column) -> Column:
    """On Time (<= 0), Slightly Late (1-3), Late (4-7), else Very Late (null too)."""
    return (
        F.when(delay <= 0, "On Time")
        .when(delay.between(1, 3), "Slightly Late")
        .when(delay.between(4, 7), "Late")
        .otherwise("Very Late")
    )


def delay_profit_score(delay: Column, profit: Column) -> Column:
    """Score of a line from its delay and profit, used by the wide fact and KPIs."""
    return (
        F.when((delay <= 0) & (profit > 0), "Excellent")
        .when((delay <= 3) & (profit > 0), "Good")
        .when((delay <= 7) | (profit > 0), "Average")
        .otherwise("Poor")
    )


def delay_score(delay: Column) -> Column:
    """Score of a line from its delay alone, used by the star fact."""
    return (
        F.when(delay <= -2, "Excellent")
        .when(delay <= 0, "Good")
        .when(delay <= 3, "Average")
        .when(delay <= 7, "Poor")
        .otherwise("Critical")
    )


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("int")


def customer_tier(total_orders: Column, avg_order_value: Column) -> Column:
    """Customer tier from distinct orders and mean line sales."""
    return (
        F.when((total_orders >= 10) & (avg_order_value > 500), "VIP")
        .when((total_orders >= 5) & (avg_order_value > 300), "High Value")
        .when(total_orders >= 3, "Regular")
        .when(total_orders >= 2, "Occasional")
        .otherwise("New")
    )


def customer_status(days_since_last_order: Column) -> Column:
    """Active (<= 90 days), At Risk (<= 180), else Inactive (null too)."""
    return (
        F.when(days_since_last_order <= 90, "Active")
        .when(days_since_last_order <= 180, "At Risk")
        .otherwise("Inactive")
    )


def delivery_risk_level(late_rate: Column) -> Column:
    """High Risk above 0.3, Medium Risk above 0.15, else Low Risk."""
    return (
        F.when(late_rate > 0.3, "High Risk")
        .when(late_rate > 0.15, "Medium Risk")
        .otherwise("Low Risk")
    )


def shipping_class(mode: Column) -> Column:
    """Service class by case-sensitive substring of the shipping mode."""
    return (
        F.when(mode.contains("Same Day"), "Express")
        .when(mode.contains("First Class"), "Priority")
        .when(mode.contains("Second Class"), "Standard")
        .when(mode.contains("Standard"), "Economy")
        .otherwise("Other")
    )


def delivery_status_simple(status: Column) -> Column:
    """Short label of an exact delivery status; anything else is Unknown."""
    return (
        F.when(status == "Shipping on time", "On Time")
        .when(status == "Advance shipping", "Early")
        .when(status == "Late delivery", "Late")
        .when(status == "Shipping canceled", "Canceled")
        .otherwise("Unknown")
    )


def abc_class(total_sales: Column, p80: Column, p50: Column) -> Column:
    """A at or above the 80th percentile of sales, B at or above the median, else C."""
    return F.when(total_sales >= p80, "A").when(total_sales >= p50, "B").otherwise("C")
