"""Sketch-based summaries for monitoring at scale: quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.joins import sessions_per_customer


def approx_quartiles(cust: DataFrame, accuracy: int = 10_000, column: str = "lifetime_value") -> DataFrame:
    """Quartile boundaries q = 1, 2, 3 from a mergeable quantile sketch (no global sort).

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task and merges them;
    its rank error is at most n / ``accuracy``.
    """
    q = cust.agg(F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy).alias("b"))
    return q.select(F.posexplode("b").alias("pos", "boundary")).select(
        (F.col("pos") + 1).cast("int").alias("q"), F.col("boundary").cast("decimal(28,2)").alias("boundary")
    )


def top_countries(cust: DataFrame, fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Countries holding at least ``min_share`` of sessions with a known country.

    Session country is the owning customer's main country. Sessions are counted per
    customer first (one row per customer however many sessions it owns), joined one to
    one to the customer, then summed per country; the per-country counts are exact,
    which is within any error bound, and the pass never moves a hot customer's
    sessions as one group.
    """
    per = sessions_per_customer(fact).select("customer_id", "sessions")
    joined = cust.select("customer_id", "main_country").where(F.col("main_country").isNotNull()).join(per, "customer_id")
    counts = joined.groupBy("main_country").agg(F.sum("sessions").cast("bigint").alias("approx_sessions"))
    total = counts.agg(F.sum("approx_sessions").alias("total"))
    return (
        counts.crossJoin(total)  # total is a single row
        .where(F.col("approx_sessions") >= F.col("total") * F.lit(min_share))
        .select("main_country", "approx_sessions")
        .orderBy(F.col("approx_sessions").desc(), "main_country")
    )
