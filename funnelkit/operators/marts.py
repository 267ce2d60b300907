"""The star schema: session fact, customer dimension and traffic dimension.

Each mart is one ``groupBy().agg()`` over staged events, so Spark runs a partial
(map-side) aggregation before the shuffle. That keeps hot keys cheap: the NULL
session id, a crawler user or a dominant country collapse to one partial row per
task before anything moves across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.cleaning import traffic_key
from funnelkit.schemas import FACT_COLUMNS, FUNNEL_STAGES, MONEY_SUM_TYPE, STAGE_FLAGS


def stage_flags(stages=FUNNEL_STAGES, flags=STAGE_FLAGS, column: str = "event_name") -> list:
    """One 0/1 aggregate per stage: did an event with that exact name occur (in any order)."""
    return [
        F.max(F.when(F.col(column) == F.lit(stage), F.lit(1)).otherwise(F.lit(0))).alias(flag)
        for stage, flag in zip(stages, flags)
    ]


def session_measures(with_customer: bool = True) -> list:
    """Aggregates shared by every session build: attributes, flags and revenue."""
    customer = [F.min("user_pseudo_id").alias("customer_id")] if with_customer else []
    return [
        *customer,
        F.min(traffic_key()).alias("traffic_sk"),
        F.max("device_category").alias("device_category"),
        *stage_flags(),
        F.sum("purchase_revenue").cast(MONEY_SUM_TYPE).alias("session_revenue"),
    ]


def build_sessions(staged: DataFrame, by_user: bool = False) -> DataFrame:
    """The session fact: one row per session id (all NULL ids form one row).

    ``customer_id`` is the smallest user id, ``traffic_sk`` the smallest key over the
    session's events, ``device_category`` the greatest device; each chosen on its own.
    With ``by_user`` the grain is (user, session id) so sessions shared by several
    users stay apart and ``customer_id`` is that user.
    """
    if by_user:
        out = staged.groupBy("user_pseudo_id", "session_id").agg(*session_measures(with_customer=False))
        out = out.withColumnRenamed("user_pseudo_id", "customer_id")
        return out.select(*FACT_COLUMNS)
    return staged.groupBy("session_id").agg(*session_measures()).select(*FACT_COLUMNS)


def build_customers(staged: DataFrame, country: str = "max") -> DataFrame:
    """The customer dimension: one row per user id (NULL ids form one row).

    ``main_country`` is the greatest country in binary order (``country='max'``) or the
    most frequent one with ties to the smallest value (``country='mode'``);
    ``lifetime_value`` sums revenue over all events; ``total_orders`` counts events
    named ``purchase``, repeated rows included.
    """
    if country == "max":
        return staged.groupBy("user_pseudo_id").agg(
            F.max("country").alias("main_country"),
            F.sum("purchase_revenue").cast(MONEY_SUM_TYPE).alias("lifetime_value"),
            F.count_if(F.col("event_name") == F.lit("purchase")).alias("total_orders"),
        ).withColumnRenamed("user_pseudo_id", "customer_id")
    if country != "mode":
        raise ValueError("country must be 'max' or 'mode'")
    # Two-level aggregation: per (user, country) first, so a user with a huge number of
    # events still contributes only one row per country to the second shuffle.
    per_country = staged.groupBy("user_pseudo_id", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("purchase_revenue").alias("rev"),
        F.count_if(F.col("event_name") == F.lit("purchase")).alias("orders"),
    )
    ranked = F.when(F.col("country").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("country").alias("c")))
    return per_country.groupBy("user_pseudo_id").agg(
        F.min(ranked)["c"].alias("main_country"),
        F.sum("rev").cast(MONEY_SUM_TYPE).alias("lifetime_value"),
        F.sum("orders").cast("bigint").alias("total_orders"),
    ).withColumnRenamed("user_pseudo_id", "customer_id")


def build_traffic(staged: DataFrame) -> DataFrame:
    """The traffic dimension: distinct cleaned (source, medium) pairs with their key."""
    pairs = staged.select("traffic_source", "traffic_medium").distinct()
    return pairs.select(traffic_key().alias("traffic_sk"), "traffic_source", "traffic_medium")
