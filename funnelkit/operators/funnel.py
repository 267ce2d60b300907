"""Funnel measures shared by the grouped reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.ratios import exact_ratio, pct
from funnelkit.schemas import MONEY_SUM_TYPE


def funnel_aggs(with_starts: bool = False) -> list:
    """Sessions (non-NULL ids), summed stage flags and summed revenue over fact rows."""
    starts = [F.sum("is_session_start").alias("session_starts")] if with_starts else []
    return [
        F.count("session_id").alias("total_sessions"),
        *starts,
        F.sum("is_view_item").alias("view_item"),
        F.sum("is_add_to_cart").alias("add_to_cart"),
        F.sum("is_begin_checkout").alias("begin_checkout"),
        F.sum("is_purchase").alias("purchases"),
        F.sum("session_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
    ]


def with_conversion(df: DataFrame) -> DataFrame:
    """Add ``conversion_rate_pct`` = 100 * purchases / total_sessions."""
    return df.withColumn("conversion_rate_pct", pct("purchases", "total_sessions"))


def grouped_funnel(fact: DataFrame, keys: list) -> DataFrame:
    """Funnel measures per group of ``keys`` (NULLs are groups)."""
    out = fact.groupBy(*keys).agg(*funnel_aggs())
    return with_conversion(out).select(
        *keys,
        "total_sessions",
        "view_item",
        "add_to_cart",
        "begin_checkout",
        "purchases",
        "conversion_rate_pct",
        "total_revenue",
    )


def value_measures(joined: DataFrame, keys: list, weight: str = "session") -> DataFrame:
    """Customer-value measures per group over customers left-joined to sessions.

    ``joined`` is one row per customer holding that customer's pre-aggregated
    sessions (``rows``, ``sessions``, summed flags and revenue; NULL when the
    customer has none). Each customer weighs once per joined session row, or once if
    it has none, exactly as averaging over the row-level left join would. With
    ``weight='customer'`` every customer weighs once.
    """
    if weight not in ("session", "customer"):
        raise ValueError("weight must be 'session' or 'customer'")
    weight = F.coalesce(F.col("rows"), F.lit(1)) if weight == "session" else F.lit(1)
    out = joined.groupBy(*keys).agg(
        F.sum(F.col("lifetime_value") * weight).alias("_ltv_sum"),
        F.sum(F.col("total_orders") * weight).alias("_orders_sum"),
        F.sum(weight).alias("_weight"),
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("total_sessions"),
        F.sum("is_view_item").alias("view_item"),
        F.sum("is_add_to_cart").alias("add_to_cart"),
        F.sum("is_begin_checkout").alias("begin_checkout"),
        F.sum("is_purchase").alias("purchases"),
        F.sum("session_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
    )
    return out.select(
        *keys,
        exact_ratio("_ltv_sum", "_weight").alias("avg_ltv"),
        exact_ratio("_orders_sum", "_weight").alias("avg_total_orders"),
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        F.col("view_item").cast("bigint").alias("view_item"),
        F.col("add_to_cart").cast("bigint").alias("add_to_cart"),
        F.col("begin_checkout").cast("bigint").alias("begin_checkout"),
        F.col("purchases").cast("bigint").alias("purchases"),
        pct("purchases", "total_sessions").alias("conversion_rate_pct"),
        "total_revenue",
        exact_ratio("total_revenue", "purchases").alias("avg_order_value"),
    )
