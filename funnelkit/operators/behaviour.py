"""How customers arrive, move through the funnel and come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.ratios import exact_ratio, pct
from funnelkit.operators.cohorts import property_date
from funnelkit.operators.funnel import with_conversion
from funnelkit.operators.joins import with_traffic
from funnelkit.operators.marts import build_customers, build_traffic, session_measures
from funnelkit.operators.segments import global_row_number
from funnelkit.schemas import FUNNEL_STAGES, MONEY_SUM_TYPE

MICROS_PER_DAY = 86_400_000_000


def _present_first(*columns: str) -> list[Column]:
    """Sort fields that put a column's values in order and its NULLs last."""
    return [field for c in columns for field in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]


def revenue_by_channel_week(staged: DataFrame, week_start: str = "2026-03-01") -> DataFrame:
    """Sessions, purchases and revenue per week and channel.

    Weeks count from ``week_start`` in property time. Sessions are built from one week's
    events, so one that spans two weeks counts in both; events without a time are a week
    of their own, NULL.
    """
    week = F.floor(F.datediff(property_date(), F.lit(dt.date.fromisoformat(week_start))) / 7).cast("int")
    sessions = staged.withColumn("week", week).groupBy("week", "session_id").agg(*session_measures())
    # Channels are few: sum per key first, so the join sees a handful of rows a week.
    sums = sessions.groupBy("week", "traffic_sk").agg(F.count("session_id").alias("total_sessions"), F.sum("is_purchase").alias("purchases"), F.sum("session_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"))
    out = with_conversion(with_traffic(sums, build_traffic(staged)))
    return out.select("week", "traffic_source", "traffic_medium", "total_sessions", "purchases", "conversion_rate_pct", "total_revenue")


def acquisition_channel_value(staged: DataFrame) -> DataFrame:
    """Customers, buyers and lifetime value per channel of each customer's first event.

    Among a customer's events of the same time, the smallest source and then medium
    counts; events without a time come last. Events without a user are one customer.
    """
    first = F.min(F.struct(*_present_first("event_time", "traffic_source", "traffic_medium"))).alias("first")
    orders = F.count_if(F.col("event_name") == "purchase").alias("orders")
    customers = staged.groupBy("user_pseudo_id").agg(first, orders, F.sum("purchase_revenue").alias("value"))
    out = customers.groupBy("first.traffic_source", "first.traffic_medium").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 1).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        F.sum("value").cast(MONEY_SUM_TYPE).alias("total_value"),
    )
    return out.withColumn("avg_ltv", exact_ratio("total_value", "customers"))


def repeat_purchase_interval(staged: DataFrame) -> DataFrame:
    """Mean and median days from a customer's first to second purchase, per main country.

    Purchases of a customer at the same time are one. The median comes from a
    distributed row number, so no country has to fit into one task.
    """
    bought = staged.where("event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND event_time IS NOT NULL").select(F.col("user_pseudo_id").alias("customer_id"), F.unix_micros("event_time").alias("at")).distinct()
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("at"))
    pairs = bought.withColumn("place", place).where("place <= 2").groupBy("customer_id").agg((F.max("at") - F.min("at")).alias("gap"), F.count(F.lit(1)).alias("n"))
    gaps = pairs.where("n = 2").join(build_customers(staged).select("customer_id", "main_country"), "customer_id").select("main_country", "gap", "customer_id")

    numbered = global_row_number(gaps, ["main_country", "gap", "customer_id"])
    per = numbered.groupBy(F.col("main_country").alias("country")).agg(F.count(F.lit(1)).alias("customers"), F.min("row_number").alias("low"), F.avg("gap").alias("mean"))
    rank = F.col("row_number") - F.col("low")
    middle = (2 * rank >= F.col("customers") - 2) & (2 * rank <= F.col("customers"))
    medians = numbered.join(per, F.col("main_country").eqNullSafe(F.col("country")) & middle)
    return medians.groupBy("main_country").agg(F.first("customers").alias("customers"), (F.first("mean") / MICROS_PER_DAY).alias("avg_days"), (F.avg("gap") / MICROS_PER_DAY).alias("median_days"))


def funnel_paths(staged: DataFrame) -> DataFrame:
    """Sessions and revenue per order in which sessions first reach the funnel stages.

    A session is a user with a session id. Stages reached at the same time follow the
    funnel's order; stages without any time come last.
    """
    reached = []
    for number, stage in enumerate(FUNNEL_STAGES):
        is_stage = F.col("event_name") == stage
        at = F.min(F.when(is_stage, F.col("event_time")))
        step = F.struct(at.isNull().alias("untimed"), at.alias("at"), F.lit(number).alias("number"), F.lit(stage).alias("stage"))
        reached.append(F.when(F.count_if(is_stage) > 0, step))
    steps = F.sort_array(F.array_compact(F.array(*reached)))
    path = F.array_join(F.transform(steps, lambda s: s["stage"]), " > ").alias("path")
    sessions = staged.where("session_id IS NOT NULL").groupBy("user_pseudo_id", "session_id").agg(path, F.sum("purchase_revenue").alias("revenue"))
    out = sessions.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"), F.sum("revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"))
    # Five stages allow 326 paths at most, so one task can add them up.
    return out.select("path", "sessions", pct("sessions", F.sum("sessions").over(Window.partitionBy())).alias("share_pct"), "total_revenue")
