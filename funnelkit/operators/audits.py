"""Audits of raw events and the export: mappings, late loads, repeats, parameters, collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.cleaning import normalize_medium, normalize_source, traffic_key
from funnelkit.functions.params import session_param_stats
from funnelkit.schemas import MONEY_SUM_TYPE, RAW_COLUMNS


def traffic_mapping_audit(raw: DataFrame) -> DataFrame:
    """Each raw (source, medium) pair with its cleaned labels, key and event count."""
    pairs = raw.groupBy("traffic_source", "traffic_medium").agg(F.count(F.lit(1)).alias("events"))
    clean = pairs.withColumns(
        {"clean_source": normalize_source("traffic_source"), "clean_medium": normalize_medium("traffic_medium")}
    )
    return clean.select(
        "traffic_source",
        "traffic_medium",
        "clean_source",
        "clean_medium",
        traffic_key("clean_source", "clean_medium").alias("traffic_sk"),
        "events",
    ).orderBy(F.col("events").desc(), "traffic_source", "traffic_medium")


def load_marks(raw: DataFrame, load_col: str = "load_id", time_col: str = "event_time") -> DataFrame:
    """Per load: its rows, latest time, and the high-water mark before it.

    The mark before a load is the greatest time of all loads with a smaller id. The
    output has one row per load, so the window over it is small.
    """
    per = raw.groupBy(load_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(time_col).isNull()).alias("null_time_rows"),
        F.max(time_col).alias("max_time"),
    )
    before = Window.partitionBy().orderBy(load_col).rowsBetween(Window.unboundedPreceding, -1)
    return per.withColumn("mark", F.max("max_time").over(before))


def late_rows_report(raw: DataFrame) -> DataFrame:
    """Per load, rows a strict high-water-mark load would drop: late, equal-time, NULL-time."""
    marks = load_marks(raw)
    rows = raw.select("load_id", "event_time").join(marks.select("load_id", "mark"), "load_id")
    counts = rows.groupBy("load_id").agg(
        F.count_if(F.col("event_time") < F.col("mark")).alias("late_rows"),
        F.count_if(F.col("event_time") == F.col("mark")).alias("equal_rows"),
    )
    return marks.join(counts, "load_id").select(
        "load_id", "rows", "late_rows", "equal_rows", "null_time_rows", "mark"
    ).orderBy("load_id")


def raw_duplicate_rows(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Events delivered more than once: all columns equal (NULL equals NULL).

    Two-level aggregation: per (event, load) first, then per event, so the distinct
    load count never needs a per-group set.
    """
    cols = list(columns)
    per_load = raw.groupBy(*cols, "load_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_load.groupBy(*cols).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("loads")
    )
    return out.where(F.col("copies") >= 2)


def session_param_audit(export: DataFrame, key: str = "ga_session_id") -> DataFrame:
    """Per shard date: events whose session parameter is missing, repeated or conflicting."""
    stats = session_param_stats(key)
    has_array = F.col("event_params").isNotNull()
    return export.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~has_array).alias("no_params"),
        F.count_if(has_array & (stats["occurrences"] == 0)).alias("missing_id"),
        F.count_if(has_array & (stats["occurrences"] >= 2)).alias("repeated_id"),
        F.count_if(has_array & (stats["distinct_ints"] >= 2)).alias("conflicting_id"),
    ).orderBy("event_date")


def session_collisions(raw: DataFrame) -> DataFrame:
    """Session ids carried by two or more distinct users, with their users and events.

    Aggregated per (session, user) first so the distinct-user count is a plain count.
    """
    per_user = raw.where(F.col("session_id").isNotNull()).groupBy("session_id", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_user.groupBy("session_id").agg(
        F.count("user_pseudo_id").alias("users"),
        F.sum("n").cast("bigint").alias("events"),
        F.min("user_pseudo_id").alias("min_user"),
        F.max("user_pseudo_id").alias("max_user"),
    )
    return out.where(F.col("users") >= 2).orderBy("session_id")


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Period, events, distinct sessions and users, purchase events and revenue."""
    profile = raw.agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchase_events"),
        F.sum("purchase_revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
    )
    # Each id is made distinct on its own; several distinct counts at once would multiply every event.
    for column, name in (("session_id", "sessions"), ("user_pseudo_id", "users")):
        profile = profile.crossJoin(raw.select(column).distinct().agg(F.count(column).alias(name)))
    return profile.select("first_date", "last_date", "first_time", "last_time", "events", "sessions", "users", "purchase_events", "revenue")


def approx_dataset_profile(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact events and HyperLogLog++ estimates of distinct sessions and users.

    The sketches merge map-side, so one pass and a tiny shuffle suffice at any scale.
    """
    return raw.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("session_id", rsd).alias("approx_sessions"),
        F.approx_count_distinct("user_pseudo_id", rsd).alias("approx_users"),
    ).orderBy("event_date")
