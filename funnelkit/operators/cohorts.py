"""Behaviour over time: weekly cohorts, carried-over carts, value-band migration, period funnels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.ratios import pct
from funnelkit.operators.analyses import slice_measures
from funnelkit.operators.funnel import grouped_funnel, with_conversion
from funnelkit.operators.joins import with_traffic
from funnelkit.operators.marts import build_customers, build_sessions, build_traffic
from funnelkit.schemas import MONEY_SUM_TYPE

# Property time is UTC-5; property dates are event times shifted by this many hours.
PROPERTY_UTC_OFFSET_HOURS = -5


def property_date(time_col: str = "event_time", offset_hours: int = PROPERTY_UTC_OFFSET_HOURS):
    """The calendar date of an event in property time."""
    return F.to_date(F.col(time_col) + F.make_interval(hours=F.lit(offset_hours)))


def weekly_cohorts(raw: DataFrame, week_start: str = "2026-03-01",
                   offset_hours: int = PROPERTY_UTC_OFFSET_HOURS) -> DataFrame:
    """Users by week of first event, with the share active and buying in each later week.

    Week ``w`` is floor((property date - week_start) / 7) and may be negative. The
    activity is first reduced to one row per (user, week); the cohort is the least
    week per user, found with a window over those few rows per user.
    """
    start = _dt.date.fromisoformat(week_start)
    days = F.datediff(property_date("event_time", offset_hours), F.lit(start))
    week = F.floor(days / 7).cast("int")
    uw = (
        raw.where(F.col("user_pseudo_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_pseudo_id", week.alias("week"))
        .agg(F.max(F.when(F.col("event_name") == "purchase", 1).otherwise(0)).alias("bought"))
    )
    uw = uw.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_pseudo_id")))
    active = uw.groupBy("cohort_week", (F.col("week") - F.col("cohort_week")).alias("week_offset")).agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("bought").cast("bigint").alias("buyers")
    )
    sizes = uw.where(F.col("week") == F.col("cohort_week")).groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    out = active.join(sizes, "cohort_week")
    return out.select(
        "cohort_week",
        F.col("week_offset").cast("int").alias("week_offset"),
        "cohort_size",
        "active_users",
        "buyers",
        pct("active_users", "cohort_size").alias("active_pct"),
    ).orderBy("cohort_week", "week_offset")


def cart_carryover(raw: DataFrame) -> DataFrame:
    """Checkouts without a cart in the session but with a cart in an earlier session of the user.

    A session is a (user, session id) pair starting at its least event time. A
    checkout-without-cart session is carried when the user's earliest cart session
    starts before it. Only per-user minima are joined back (no per-user window), so
    a user with a very large number of sessions stays cheap.
    """
    ev = raw.where(
        F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull() & F.col("event_time").isNotNull()
    )
    sessions = ev.groupBy("user_pseudo_id", "session_id").agg(
        F.min("event_time").alias("start"),
        F.max(F.when(F.col("event_name") == "begin_checkout", 1).otherwise(0)).alias("checkout"),
        F.max(F.when(F.col("event_name") == "add_to_cart", 1).otherwise(0)).alias("cart"),
    )
    first_cart = sessions.where(F.col("cart") == 1).groupBy("user_pseudo_id").agg(F.min("start").alias("first_cart"))
    candidates = sessions.where((F.col("checkout") == 1) & (F.col("cart") == 0))
    joined = candidates.join(first_cart, "user_pseudo_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("checkout_no_cart"),
        F.count_if(F.col("first_cart") < F.col("start")).alias("carried"),
    )


def band_migration(before: DataFrame, after: DataFrame, new_label: str = "New") -> DataFrame:
    """Customers per (segment before, segment after); absent before is ``new_label``.

    Both inputs hold one row per customer id (NULL id included) with ``ltv_segment``
    and ``ltv_sort``; ids are matched null-safely.
    """
    b = before.select(F.col("customer_id").alias("b_id"), F.col("ltv_segment").alias("before_segment"),
                      F.col("ltv_sort").alias("before_sort"))
    a = after.select("customer_id", F.col("ltv_segment").alias("after_segment"), F.col("ltv_sort").alias("after_sort"))
    joined = a.join(b, a["customer_id"].eqNullSafe(b["b_id"]), "left")
    out = joined.groupBy(
        F.coalesce(F.col("before_segment"), F.lit(new_label)).alias("before_segment"),
        F.coalesce(F.col("before_sort"), F.lit(0)).alias("before_sort"),
        "after_segment",
        "after_sort",
    ).agg(F.count(F.lit(1)).alias("customers"))
    return out.orderBy("before_sort", "after_sort").select("before_segment", "after_segment", "customers")


def daily_funnel(staged: DataFrame) -> DataFrame:
    """Funnel measures per property date, sessions built from that date's events only."""
    per_day = (
        staged.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "session_id")
        .agg(
            *[F.max(F.when(F.col("event_name") == s, 1).otherwise(0)).alias(f) for s, f in _STAGES],
            F.sum("purchase_revenue").cast(MONEY_SUM_TYPE).alias("session_revenue"),
        )
    )
    out = per_day.groupBy("event_date").agg(
        F.count("session_id").alias("total_sessions"),
        F.sum("is_view_item").alias("view_item"),
        F.sum("is_add_to_cart").alias("add_to_cart"),
        F.sum("is_begin_checkout").alias("begin_checkout"),
        F.sum("is_purchase").alias("purchases"),
        F.sum("session_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
    )
    return with_conversion(out).select(
        "event_date", "total_sessions", "view_item", "add_to_cart", "begin_checkout", "purchases",
        "conversion_rate_pct", "total_revenue",
    ).orderBy("event_date")


_STAGES = (
    ("view_item", "is_view_item"),
    ("add_to_cart", "is_add_to_cart"),
    ("begin_checkout", "is_begin_checkout"),
    ("purchase", "is_purchase"),
)


def slice_funnel(staged: DataFrame, start_date: int | None = None, end_date: int | None = None,
                 device: str | None = None, by: list[str] | None = None, **filters) -> DataFrame:
    """Funnel measures for a period, in one row or grouped by session attributes.

    Sessions are built from the period's events only (the date filter reaches the
    scan). ``device``, ``filters`` and ``by`` apply to sessions; they may name any
    column of the fact, ``traffic_source``, ``traffic_medium`` and ``main_country``.
    A session's country is that of its customer over all of ``staged``.
    """
    ev = staged
    if start_date is not None:
        ev = ev.where(F.col("event_date") >= F.lit(start_date))
    if end_date is not None:
        ev = ev.where(F.col("event_date") <= F.lit(end_date))
    fact = build_sessions(ev)
    if device is not None:
        filters["device_category"] = device
    named = {*filters, *(by or [])}
    if named & {"traffic_source", "traffic_medium"}:
        fact = with_traffic(fact, build_traffic(staged))
    if "main_country" in named:
        fact = fact.join(build_customers(staged).select("customer_id", "main_country"), "customer_id", "left")
    for col, value in filters.items():
        fact = fact.where(F.col(col) == F.lit(value))
    return grouped_funnel(fact, by) if by else slice_measures(fact)
