"""Reports on the pages of the nested export: entry pages, and pages seen by the same users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.params import event_param_int, event_param_text
from funnelkit.functions.ratios import pct

#: Users with more pages than this count as busy; the busiest, one for each bit of a number, are handled apart.
BUSY_PAGES, MOST_BUSY = 200, 63


def page_address() -> Column:
    """The page of an exported event without query and fragment; NULL if there is none."""
    address = F.substring_index(F.substring_index(event_param_text("page_location"), "?", 1), "#", 1)
    return F.when(address != "", address)


def landing_page_conversion(export: DataFrame) -> DataFrame:
    """Sessions, sessions that view products, and purchases per landing page.

    A session is a user with a session id. It lands on the page of its earliest event that has
    one; among events of the same time, on the smallest. Sessions without pages form the NULL row.
    """
    events = export.select("user_pseudo_id", event_param_int().alias("session_id"), "event_timestamp", "event_name", page_address().alias("page"))
    sessions = events.where("user_pseudo_id IS NOT NULL AND session_id IS NOT NULL").groupBy("user_pseudo_id", "session_id").agg(
        F.min(F.when(F.col("page").isNotNull(), F.struct("event_timestamp", "page")))["page"].alias("landing_page"),
        F.max(F.coalesce(F.col("event_name") == "view_item", F.lit(False))).alias("viewed"),
        F.max(F.coalesce(F.col("event_name") == "purchase", F.lit(False))).alias("bought"),
    )
    out = sessions.groupBy("landing_page").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("viewed").alias("viewing_sessions"), F.count_if("bought").alias("purchases"))
    return out.withColumn("conversion_rate_pct", pct("purchases", "sessions"))


def _first(rows: DataFrame, key: str, count: int) -> DataFrame:
    """For each key, its first rows by shared viewers and then by page, with their ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("shared_viewers"), "related_page")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _bit_of(users: list[str]) -> Column:
    """The bit that stands for a row's user; 0 for users who are not listed."""
    place = F.array_position(F.array(*map(F.lit, users)).cast("array<string>"), F.col("user_pseudo_id"))
    return F.when(place > 0, F.pow(F.lit(2), place - 1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def also_viewed(export: DataFrame, count: int = 10) -> DataFrame:
    """For each product page, the other pages that most of its viewers also viewed.

    A crawler sees nearly every page, and pairing all its pages would cost more than all other
    users together. So each page keeps one bit for each of the busiest users instead. Pages with
    equal bits share the same busy viewers, and only the first few of them can be among
    the results through busy users alone. Nothing is left out by this.
    """
    viewed = export.where("event_name = 'view_item' AND user_pseudo_id IS NOT NULL")
    views = viewed.select("user_pseudo_id", page_address().alias("page")).where("page IS NOT NULL").distinct()
    per_user = views.groupBy("user_pseudo_id").count().where(F.col("count") > BUSY_PAGES)
    busy = [row[0] for row in per_user.orderBy(F.desc("count"), "user_pseudo_id").limit(MOST_BUSY).collect()]
    bits = _bit_of(busy)
    pages = views.groupBy("page").agg(F.count(F.lit(1)).alias("viewers"), F.bit_or(bits).alias("busy"))

    others = views.where(bits == 0)
    pairs = others.join(others.withColumnRenamed("page", "related_page"), "user_pseudo_id").where("page < related_page").groupBy("page", "related_page").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.join(pages.select("page", "busy"), "page").join(pages.select(F.col("page").alias("related_page"), F.col("busy").alias("related_busy")), "related_page")
    shared = both.select("page", "related_page", (F.col("n") + F.bit_count(F.col("busy").bitwiseAND(F.col("related_busy")))).alias("shared_viewers"))
    shared = shared.unionByName(shared.select(F.col("related_page").alias("page"), F.col("page").alias("related_page"), "shared_viewers"))

    # One more than asked for, because a page is no result of its own.
    kinds = pages.where("busy != 0").select("busy", F.col("page").alias("related_page"), F.lit(0).alias("shared_viewers"))
    members = _first(kinds, "busy", count + 1).select(F.col("busy").alias("related_busy"), "related_page")
    users = lambda name: F.explode(F.filter(F.sequence(F.lit(0), F.lit(MOST_BUSY - 1)), lambda i: F.getbit(F.col(name), i) == 1)).alias("user")
    kind = kinds.select("busy").distinct()
    alike = kind.select("busy", users("busy")).join(kind.select(F.col("busy").alias("related_busy")).select("related_busy", users("related_busy")), "user")
    alike = alike.groupBy("busy", "related_busy").agg(F.count(F.lit(1)).alias("shared_viewers"))
    through_busy = _first(alike.join(members, "related_busy"), "busy", count + 1)
    found = pages.where("busy != 0").join(through_busy, "busy").where("page != related_page").select("page", "related_page", "shared_viewers")

    best = shared.unionByName(found).groupBy("page", "related_page").agg(F.max("shared_viewers").alias("shared_viewers"))
    ranked = _first(best, "page", count).join(pages.select("page", "viewers"), "page")
    return ranked.select("page", "related_page", "rank", "shared_viewers", pct("shared_viewers", "viewers").alias("share_pct"))
