"""Funnel, channel, country, segment and customer analyses over the three marts.

Inputs are the session fact (``fact``), the customer dimension (``cust``) and the
traffic dimension (``traffic``). Ratios are exact and rounded half away from zero
to two places, NULL on a zero or NULL divisor; rates above 100 % are kept because
the funnel is unordered (a session may check out without a cart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.ratios import exact_ratio, pct
from funnelkit.operators.funnel import funnel_aggs, grouped_funnel, value_measures
from funnelkit.operators.joins import sessions_per_customer, with_traffic
from funnelkit.operators.segments import ltv_segments
from funnelkit.schemas import FUNNEL_STAGES, MONEY_SUM_TYPE, STAGE_FLAGS


def funnel_counts(fact: DataFrame) -> DataFrame:
    """Sessions at each of the five stages; the row of events without a session id is none."""
    names = ("sessions", "viewed_item", "added_to_cart", "began_checkout", "purchased")
    known = F.col("session_id").isNotNull()
    return fact.agg(*(F.count_if(known & (F.col(flag) == 1)).alias(name) for flag, name in zip(STAGE_FLAGS, names)))


def conversion_by_source(fact: DataFrame, traffic: DataFrame) -> DataFrame:
    """Sessions, purchases and a four-place conversion fraction per source, best first."""
    per_channel = fact.groupBy("traffic_sk").agg(F.count("session_id").alias("n"), F.sum("is_purchase").alias("bought"))
    out = with_traffic(per_channel, traffic).groupBy("traffic_source").agg(F.sum("n").alias("total_sessions"), F.sum("bought").alias("purchases"))
    out = out.withColumn("cvr", exact_ratio("purchases", "total_sessions", places=4))
    return out.orderBy(F.col("cvr").desc_nulls_last(), F.col("traffic_source").asc_nulls_first())


def repeat_buyers(cust: DataFrame, min_orders: int = 2, k: int = 20) -> DataFrame:
    """The ``k`` highest lifetime values among customers with at least ``min_orders`` orders."""
    return (
        cust.where((F.col("total_orders") >= min_orders) & F.col("customer_id").isNotNull())
        .orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def skipped_stage(fact: DataFrame, reached: str = "is_begin_checkout", skipped: str = "is_add_to_cart",
                  name: str = "sessions_checkout_no_cart") -> DataFrame:
    """Count session rows that reached one stage without the other (the NULL-id row included)."""
    return fact.agg(F.count_if((F.col(reached) == 1) & (F.col(skipped) == 0)).alias(name))


def funnel_summary(fact: DataFrame) -> DataFrame:
    """One row: stage totals, revenue, step rates and overall conversion."""
    return summary_of_totals(fact.agg(*funnel_aggs(with_starts=True)))


def summary_of_totals(totals: DataFrame) -> DataFrame:
    """Add step rates and overall conversion to summed funnel measures."""
    return totals.select(
        "total_sessions",
        "session_starts",
        "view_item",
        "add_to_cart",
        "begin_checkout",
        "purchases",
        pct("view_item", "total_sessions").alias("view_rate_pct"),
        pct("add_to_cart", "view_item").alias("add_to_cart_rate_pct"),
        pct("begin_checkout", "add_to_cart").alias("checkout_rate_pct"),
        pct("purchases", "begin_checkout").alias("purchase_rate_pct"),
        pct("purchases", "total_sessions").alias("overall_conversion_pct"),
        "total_revenue",
    )


def channel_device_funnel(fact: DataFrame, traffic: DataFrame) -> DataFrame:
    """Funnel measures per source, medium and device, most sessions first."""
    keys = ["traffic_source", "traffic_medium", "device_category"]
    out = grouped_funnel(with_traffic(fact, traffic), keys)
    return out.orderBy(F.col("total_sessions").desc(), *[F.col(k).asc_nulls_first() for k in keys])


def _customers_with_sessions(cust: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per customer with its pre-aggregated sessions (NULL when it has none)."""
    return cust.join(sessions_per_customer(fact), "customer_id", "left")


def country_value(cust: DataFrame, fact: DataFrame, weight: str = "session") -> DataFrame:
    """Funnel, revenue, order value and average customer value per main country.

    Averages run over customers left-joined to their sessions, so a customer weighs
    once per session (once if it has none), or always once with ``weight='customer'``.
    Highest revenue first, NULL last.
    """
    out = value_measures(_customers_with_sessions(cust, fact), ["main_country"], weight)
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("main_country").asc_nulls_first())


def segment_value(cust: DataFrame, fact: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """The country-value measures per lifetime-value segment, in segment order."""
    seg = segments if segments is not None else ltv_segments(cust)
    out = value_measures(_customers_with_sessions(seg, fact), ["ltv_segment", "ltv_sort"])
    return out.orderBy("ltv_sort")


def top_customers(cust: DataFrame, fact: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` highest-value customers with their sessions, purchases, revenue and conversion.

    The top ``k`` are chosen first (a bounded top-k), then only their sessions are
    aggregated: the broadcast side is at most ``k`` ids.
    """
    top = cust.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last()).limit(k)
    ids = top.select("customer_id").where(F.col("customer_id").isNotNull())
    theirs = fact.join(F.broadcast(ids), "customer_id", "left_semi")
    per = theirs.groupBy("customer_id").agg(
        F.count("session_id").alias("total_sessions"),
        F.sum("is_purchase").alias("total_purchases"),
        F.sum("session_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
    )
    out = top.join(per, "customer_id", "left").select(
        "customer_id",
        "main_country",
        "lifetime_value",
        "total_orders",
        F.coalesce(F.col("total_sessions"), F.lit(0)).alias("total_sessions"),
        "total_purchases",
        "total_revenue",
        pct("total_purchases", "total_sessions").alias("conversion_rate_pct"),
    )
    return out.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc_nulls_last())


def kpis(fact: DataFrame) -> DataFrame:
    """Revenue, sessions, purchases, conversion, order value and revenue per session."""
    t = fact.agg(
        F.sum("session_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
        F.count("session_id").alias("total_sessions"),
        F.sum("is_purchase").alias("purchases"),
    )
    return t.select(
        "total_revenue",
        "total_sessions",
        "purchases",
        pct("purchases", "total_sessions").alias("conversion_rate_pct"),
        exact_ratio("total_revenue", "purchases").alias("avg_order_value"),
        exact_ratio("total_revenue", "total_sessions").alias("revenue_per_session"),
    )


def funnel_stages(fact: DataFrame) -> DataFrame:
    """One row per stage: sessions, share of session starts, drop from the stage before."""
    sums = fact.agg(*[F.sum(f).alias(f) for f in STAGE_FLAGS])
    stack = ", ".join(f"'{s}', {i}, {f}" for i, (s, f) in enumerate(zip(FUNNEL_STAGES, STAGE_FLAGS), start=1))
    rows = sums.selectExpr(f"stack({len(STAGE_FLAGS)}, {stack}) as (stage, stage_order, sessions)")
    # Five rows: an un-partitioned window over them is trivially small.
    w = Window.partitionBy().orderBy("stage_order")
    starts = F.first(F.when(F.col("stage_order") == 1, F.col("sessions")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prev = F.lag("sessions").over(w)
    return rows.select(
        "stage",
        F.col("stage_order").cast("int").alias("stage_order"),
        F.col("sessions").cast("bigint").alias("sessions"),
        pct("sessions", starts).alias("pct_of_starts"),
        pct(prev - F.col("sessions"), prev).alias("drop_pct"),
    ).orderBy("stage_order")


def device_breakdown(fact: DataFrame) -> DataFrame:
    """Conversion, purchase share and revenue share per device (NULL a group)."""
    per = fact.groupBy("device_category").agg(
        F.count("session_id").alias("total_sessions"),
        F.sum("is_purchase").alias("purchases"),
        F.sum("session_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
    )
    # One row per device value: the totals window spans a handful of rows.
    everything = Window.partitionBy()
    return per.select(
        "device_category",
        "total_sessions",
        "purchases",
        "total_revenue",
        pct("purchases", "total_sessions").alias("conversion_rate_pct"),
        pct("purchases", F.sum("purchases").over(everything)).alias("purchase_share_pct"),
        pct("total_revenue", F.sum("total_revenue").over(everything)).alias("revenue_share_pct"),
    ).orderBy(F.col("total_sessions").desc(), F.col("device_category").asc_nulls_first())


def revenue_by_country(country_rows: DataFrame) -> DataFrame:
    """Countries ranked by revenue, with revenue share and cumulative share.

    ``country_rows`` is the output of :func:`country_value`, one row per country, so
    the windows below span the (small, fixed) country vocabulary.
    """
    order = [F.col("total_revenue").desc_nulls_last(), F.col("main_country").asc_nulls_last()]
    ranked = Window.partitionBy().orderBy(F.col("total_revenue").desc_nulls_last())
    running = Window.partitionBy().orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    rev0 = F.coalesce(F.col("total_revenue"), F.lit(0).cast(MONEY_SUM_TYPE))
    return country_rows.select(
        "main_country",
        "total_revenue",
        F.rank().over(ranked).cast("int").alias("revenue_rank"),
        pct("total_revenue", F.sum("total_revenue").over(everything)).alias("revenue_share_pct"),
        pct(F.sum(rev0).over(running), F.sum("total_revenue").over(everything)).alias("cumulative_share_pct"),
    ).orderBy(*order)


def channel_conversion(fact: DataFrame, traffic: DataFrame) -> DataFrame:
    """Sessions, purchases, conversion and revenue per source and medium."""
    joined = with_traffic(fact, traffic)
    out = joined.groupBy("traffic_source", "traffic_medium").agg(
        F.count("session_id").alias("total_sessions"),
        F.sum("is_purchase").alias("purchases"),
        F.sum("session_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
    )
    return out.select(
        "traffic_source",
        "traffic_medium",
        "total_sessions",
        "purchases",
        pct("purchases", "total_sessions").alias("conversion_rate_pct"),
        "total_revenue",
    ).orderBy(F.col("total_sessions").desc(), "traffic_source", "traffic_medium")


def channel_device_matrix(fact: DataFrame, traffic: DataFrame, devices=("desktop", "mobile", "tablet")) -> DataFrame:
    """Cross-tab of channel against device: non-NULL sessions per device column.

    Conditional counts in one aggregation instead of ``pivot`` (which would first scan
    for the distinct device values); devices outside the list go to ``other_sessions``.
    """
    joined = with_traffic(fact, traffic)
    dev = F.col("device_category")
    sid = F.col("session_id")
    cols = [F.count(F.when(dev == F.lit(d), sid)).alias(f"{d}_sessions") for d in devices]
    other = F.count(F.when(dev.isNull() | ~dev.isin(*devices), sid)).alias("other_sessions")
    return joined.groupBy("traffic_source", "traffic_medium").agg(*cols, other).orderBy("traffic_source", "traffic_medium")


def ltv_distribution(segments: DataFrame) -> DataFrame:
    """Customers, total value and value share per segment."""
    per = segments.groupBy("ltv_segment", "ltv_sort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").cast(MONEY_SUM_TYPE).alias("total_value"),
    )
    return per.select(
        "ltv_segment",
        "ltv_sort",
        "customers",
        "total_value",
        pct("total_value", F.sum("total_value").over(Window.partitionBy())).alias("value_share_pct"),
    ).orderBy("ltv_sort")


def ltv_by_orders(cust: DataFrame) -> DataFrame:
    """Customers and min / average / max lifetime value per order count."""
    per = cust.groupBy("total_orders").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("lifetime_value").alias("min_ltv"),
        F.sum("lifetime_value").alias("_sum"),
        F.count("lifetime_value").alias("_n"),
        F.max("lifetime_value").alias("max_ltv"),
    )
    return per.select(
        "total_orders", "customers", "min_ltv", exact_ratio("_sum", "_n").alias("avg_ltv"), "max_ltv"
    ).orderBy("total_orders")


def segment_mix(segments: DataFrame, fact: DataFrame, traffic: DataFrame | None = None, by: str = "channel") -> DataFrame:
    """Segments crossed with channel (``by='channel'``) or session device (``by='device'``).

    Sessions are first aggregated per (customer, channel key or device), which
    collapses a hot customer to a few rows, then joined one-to-one to the customer's
    segment.
    """
    attr = "traffic_sk" if by == "channel" else "device_category"
    per = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", attr)
        .agg(
            F.count("session_id").alias("total_sessions"),
            F.sum("is_purchase").alias("purchases"),
            F.sum("session_revenue").alias("total_revenue"),
        )
    )
    seg = segments.select("customer_id", "ltv_segment", "ltv_sort")
    joined = per.join(seg, "customer_id")
    keys = ["ltv_segment", "device_category"]
    if by == "channel":
        joined = with_traffic(joined, traffic)
        keys = ["ltv_segment", "traffic_source", "traffic_medium"]
    out = joined.groupBy("ltv_sort", *keys).agg(
        F.sum("total_sessions").cast("bigint").alias("total_sessions"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("total_revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
    )
    return out.orderBy("ltv_sort", *[F.col(k).asc_nulls_first() for k in keys[1:]]).select(
        *keys, "total_sessions", "purchases", "total_revenue"
    )


def segment_country_mix(segments: DataFrame) -> DataFrame:
    """Customers, value and orders per (segment, main country)."""
    out = segments.groupBy("ltv_sort", "ltv_segment", "main_country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").cast(MONEY_SUM_TYPE).alias("total_value"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
    )
    return out.orderBy("ltv_sort", F.col("main_country").asc_nulls_first()).select(
        "ltv_segment", "main_country", "customers", "total_value", "total_orders"
    )


def threshold_distribution(segments: DataFrame) -> DataFrame:
    """Customers and total value per threshold segment."""
    return segments.groupBy("ltv_segment", "ltv_sort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").cast(MONEY_SUM_TYPE).alias("total_value"),
    ).orderBy("ltv_sort")


def zero_conversion_markets(country_rows: DataFrame) -> DataFrame:
    """Countries with at least one session and no purchasing session."""
    return country_rows.where((F.col("total_sessions") >= 1) & (F.col("purchases") == 0)).select(
        "main_country", "total_sessions", "total_revenue"
    )


def high_value_niches(country_rows: DataFrame, min_avg_ltv: float = 50.0, max_sessions: int = 1000) -> DataFrame:
    """Small countries (few sessions) with a high average customer value."""
    return (
        country_rows.where(
            (F.col("avg_ltv") >= F.lit(min_avg_ltv)) & F.col("total_sessions").between(1, max_sessions)
        )
        .select("main_country", "avg_ltv", "total_sessions", "purchases", "avg_order_value")
        .orderBy(F.col("avg_ltv").desc(), F.col("main_country").asc_nulls_first())
    )


def customer_kpis(cust: DataFrame, fact: DataFrame) -> DataFrame:
    """Session count, purchase frequency and order value for every customer."""
    joined = _customers_with_sessions(cust, fact)
    return joined.select(
        "customer_id",
        F.coalesce(F.col("sessions"), F.lit(0)).alias("total_sessions"),
        F.coalesce(F.col("is_purchase"), F.lit(0)).cast("bigint").alias("purchasing_sessions"),
        pct(F.coalesce(F.col("is_purchase"), F.lit(0)), F.col("sessions")).alias("purchase_rate_pct"),
        "lifetime_value",
        "total_orders",
        exact_ratio("lifetime_value", "total_orders").alias("avg_order_value"),
    )


def view_to_purchase(fact: DataFrame, traffic: DataFrame) -> DataFrame:
    """View-to-purchase and session-to-purchase conversion per channel."""
    joined = with_traffic(fact, traffic)
    viewed = F.col("is_view_item") == 1
    out = joined.groupBy("traffic_source", "traffic_medium").agg(
        F.count_if(viewed).alias("viewing_sessions"),
        F.count_if(viewed & (F.col("is_purchase") == 1)).alias("view_buyers"),
        F.sum("is_purchase").alias("_purchases"),
        F.count("session_id").alias("_sessions"),
    )
    return out.select(
        "traffic_source",
        "traffic_medium",
        "viewing_sessions",
        "view_buyers",
        pct("view_buyers", "viewing_sessions").alias("view_to_purchase_pct"),
        pct("_purchases", "_sessions").alias("session_to_purchase_pct"),
    ).orderBy("traffic_source", "traffic_medium")


def funnel_cube(fact: DataFrame, traffic: DataFrame) -> DataFrame:
    """Funnel measures for every grouping of (device, source): both, each alone, neither.

    ``grouping_level`` is ``grouping_id``: 0 both kept, 1 source rolled up, 2 device
    rolled up, 3 grand total. A rolled-up column is NULL; the level tells it apart
    from a NULL group value.
    """
    joined = with_traffic(fact, traffic)
    out = joined.cube("device_category", "traffic_source").agg(
        F.grouping_id("device_category", "traffic_source").cast("int").alias("grouping_level"),
        *funnel_aggs(),
    )
    return out.select(
        "device_category",
        "traffic_source",
        "grouping_level",
        "total_sessions",
        "view_item",
        "add_to_cart",
        "begin_checkout",
        "purchases",
        pct("purchases", "total_sessions").alias("conversion_rate_pct"),
        "total_revenue",
    ).orderBy("grouping_level", "device_category", "traffic_source")


def slice_measures(fact: DataFrame) -> DataFrame:
    """One-row funnel measures with conversion, for an already sliced fact."""
    return fact.agg(*funnel_aggs()).select(
        "total_sessions",
        "view_item",
        "add_to_cart",
        "begin_checkout",
        "purchases",
        pct("purchases", "total_sessions").alias("conversion_rate_pct"),
        "total_revenue",
    )
