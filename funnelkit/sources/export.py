"""The nested daily event export: scan a shard range and flatten it to raw columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.params import event_param_int
from funnelkit.schemas import EXPORT_SCHEMA, FUNNEL_STAGES, REVENUE_TYPE


def read_export(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Export rows whose shard date (``yyyymmdd`` text) lies in ``[start, end]``.

    The comparison is on ``event_date`` text, so when the export is laid out in
    ``event_date=...`` folders Catalyst prunes the folders outside the range, and for
    flat files the bound is pushed to the Parquet reader as a row-group filter.
    """
    df = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(str(start)))
    if end is not None:
        df = df.where(F.col("event_date") <= F.lit(str(end)))
    return df


def flatten_export(df: DataFrame, names=FUNNEL_STAGES, session_key: str = "ga_session_id") -> DataFrame:
    """Keep the funnel events and project the 13 raw columns; nothing is cleaned or trimmed.

    ``session_id`` is the int value of the first parameter entry keyed ``session_key``
    in array order (NULL if absent or the array is NULL); times are epoch
    microseconds; revenue is rounded half-up to cents. Repeated rows stay repeated.
    """
    kept = df.where(F.col("event_name").isin(*names))
    return kept.select(
        F.col("event_date").cast("int").alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_time"),
        "event_name",
        "user_pseudo_id",
        event_param_int(session_key).alias("session_id"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("geo.country").alias("country"),
        F.col("geo.city").alias("city"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("ecommerce.purchase_revenue").cast(REVENUE_TYPE).alias("purchase_revenue"),
        F.col("ecommerce.total_item_quantity").cast("int").alias("total_item_quantity"),
    )
