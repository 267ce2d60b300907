"""Credit for purchases, spread over the channels of the visits that led to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.schemas import MONEY_SUM_TYPE

CHANNEL = ("traffic_source", "traffic_medium")


def _running(rows: DataFrame, order: list[Column], sums: dict[str, Column], latest: dict[str, Column] | None = None, backwards: bool = False) -> DataFrame:
    """Running sums, and running greatest values, over each user's rows.

    The rows of a user are added up day by day and the few daily results are carried on, so
    a user with very many visits is spread over as many tasks as days.
    """
    latest = latest or {}
    within = Window.partitionBy("user_pseudo_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_pseudo_id").orderBy(F.desc("day") if backwards else F.asc("day")).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumns({name: F.sum(value).over(within) for name, value in sums.items()} | {name: F.max(value).over(within) for name, value in latest.items()})
    days = rows.groupBy("user_pseudo_id", "day").agg(*(F.sum(value).alias(f"{name}_before") for name, value in sums.items()), *(F.max(value).alias(f"{name}_before") for name, value in latest.items()))
    carried = {f"{name}_before": F.coalesce(F.sum(f"{name}_before").over(earlier), F.lit(0)) for name in sums} | {f"{name}_before": F.max(f"{name}_before").over(earlier) for name in latest}
    joined = inside.join(days.withColumns(carried), ["user_pseudo_id", "day"])
    whole = {name: F.col(name) + F.col(f"{name}_before") for name in sums} | {name: F.coalesce(name, f"{name}_before") for name in latest}
    return joined.withColumns(whole).drop(*(f"{name}_before" for name in whole))


def user_visits(staged: DataFrame) -> DataFrame:
    """One row per user and session id (NULL is one too): start and the channel of the first event.

    Among events of the same time, the smallest source and then medium counts, NULL last.
    """
    first = F.min(F.struct("event_time", *(field for c in CHANNEL for field in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))).alias("first")
    visits = staged.groupBy("user_pseudo_id", "session_id").agg(first)
    return visits.select("user_pseudo_id", "session_id", F.col("first.event_time").alias("at"), *(F.col(f"first.{c}").alias(c) for c in CHANNEL))


def revenue_attribution(staged: DataFrame) -> DataFrame:
    """Purchase revenue per channel: by last visit, shared by all visits, and purchases assisted.

    A purchase's path is every visit of its user that had started by then. Visits and purchases are
    put in order once, so the work grows with their number and not with pairs of them. Events
    without a user or a time take no part.
    """
    events = staged.where("user_pseudo_id IS NOT NULL AND event_time IS NOT NULL")
    visits = user_visits(events)
    purchases = events.where("event_name = 'purchase'").groupBy("user_pseudo_id", F.col("event_time").alias("at")).agg(F.count(F.lit(1)).alias("purchases"), F.sum("purchase_revenue").cast(MONEY_SUM_TYPE).alias("revenue"))
    # Most users never buy; their visits matter only for the list of channels.
    led = visits.join(purchases.select("user_pseudo_id"), "user_pseudo_id", "left_semi")

    steps = led.withColumn("is_visit", F.lit(1)).unionByName(purchases.withColumn("is_visit", F.lit(0)), allowMissingColumns=True)
    steps = steps.withColumns({"day": F.to_date("at"), "no_session": F.col("session_id").isNull()})
    # A visit that starts with a purchase belongs to its path, so visits come first.
    order = [F.col("at"), F.desc("is_visit"), F.col("no_session"), F.col("session_id")]
    visit = F.when(F.col("is_visit") == 1, F.struct("at", "no_session", "session_id", *CHANNEL))
    placed = _running(steps, order, {"path_length": F.col("is_visit")}, {"last_visit": visit})
    bought = placed.where("is_visit = 0")

    back = [F.desc("at"), F.col("is_visit"), F.desc("no_session"), F.desc("session_id")]
    share = F.when(F.col("is_visit") == 0, F.col("revenue").cast("double") / F.col("path_length"))
    followed = _running(placed.drop("last_visit"), back, {"later_share": F.coalesce(share, F.lit(0.0)), "later_purchases": F.coalesce("purchases", F.lit(0))}, backwards=True)
    # A channel takes part in all purchases that follow its first visit.
    credited = followed.where("is_visit = 1").groupBy("user_pseudo_id", *CHANNEL).agg(F.sum("later_share").alias("shared"), F.max("later_purchases").alias("paths"))

    nothing = {"revenue": F.lit(0).cast(MONEY_SUM_TYPE), "shared": F.lit(0.0), "paths": F.lit(0).cast("bigint")}
    parts = [
        visits.select(*CHANNEL).distinct().withColumns(nothing),
        bought.select(*(F.col(f"last_visit.{c}").alias(c) for c in CHANNEL), "revenue", nothing["shared"].alias("shared"), (-F.col("purchases")).alias("paths")),
        credited.select(*CHANNEL, nothing["revenue"].alias("revenue"), "shared", "paths"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*CHANNEL).agg(
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("last_touch_revenue"),
        F.sum("shared").alias("shared_revenue"),
        F.sum("paths").alias("assisted_purchases"),
    )
