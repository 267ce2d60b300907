"""Orders of the nested export, with repeated purchase events merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.schemas import NOT_SET, REVENUE_TYPE


def _differs(column: str) -> Column:
    """Whether a group holds several values of a column, NULL being one."""
    some_null = (F.count(column) > 0) & (F.count(column) < F.count(F.lit(1)))
    return some_null | F.coalesce(F.min(column) != F.max(column), F.lit(False))


def build_orders(export: DataFrame) -> DataFrame:
    """One row per order id; purchases without an id stay orders of their own.

    An order has its earliest time, smallest customer id and greatest revenue.
    ``conflicting`` tells that its events disagree on customer or revenue.
    """
    order_id = F.col("ecommerce.transaction_id")
    bought = export.where("event_name = 'purchase'").select(
        F.when(order_id != NOT_SET, order_id).alias("transaction_id"),
        F.timestamp_micros("event_timestamp").alias("order_time"),
        F.col("user_pseudo_id").alias("customer_id"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
    )
    merged = bought.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(
        F.min("order_time").alias("order_time"),
        F.min("customer_id").alias("customer_id"),
        F.max("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("purchase_events"),
        (_differs("customer_id") | _differs("revenue")).alias("conflicting"),
    )
    single = bought.where("transaction_id IS NULL").withColumns({"revenue": F.col("revenue").cast(REVENUE_TYPE), "purchase_events": F.lit(1).cast("long"), "conflicting": F.lit(False)})
    return merged.unionByName(single)
