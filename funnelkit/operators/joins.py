"""Joins between the marts, written to stay safe when one key is very hot.

* Dimension lookups are plain joins: adaptive execution broadcasts a dimension whose
  measured size allows it and splits skewed partitions otherwise.
* Customer-level reports first aggregate sessions per customer, then join one row
  to one row, so a customer owning a large share of all sessions never becomes a
  single oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.schemas import STAGE_FLAGS

def with_traffic(fact: DataFrame, traffic: DataFrame, how: str = "inner") -> DataFrame:
    """Sessions with their traffic source and medium (join on ``traffic_sk``)."""
    dim = traffic.withColumnRenamed("traffic_sk", "_dim_key")
    return fact.join(dim, F.col("traffic_sk") == F.col("_dim_key"), how).drop("_dim_key")


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows without a parent row; a NULL key never has a parent."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.join(keys, child[key] == keys["__parent_key"], "left_anti")


def sessions_per_customer(fact: DataFrame) -> DataFrame:
    """Session rows aggregated per non-NULL customer id (the pre-join aggregation).

    ``rows`` counts fact rows (the NULL-session row included), ``sessions`` counts
    non-NULL session ids; flags and revenue are summed.
    """
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("session_id").alias("sessions"),
            *[F.sum(f).alias(f) for f in STAGE_FLAGS],
            F.sum("session_revenue").alias("session_revenue"),
        )
    )


def customer_sessions(cust: DataFrame, fact: DataFrame, columns=None) -> DataFrame:
    """Every customer with each of their sessions; customers without one get one NULL row.

    Written as an inner join plus the customers that have no session, instead of a
    single left join: adaptive execution can split a hot customer's partition for an
    inner join, but not on the non-preserved side of an outer join. The anti join's
    right side is first reduced to distinct customer ids.
    """
    session_cols = list(columns or fact.columns)
    session_cols = [c for c in session_cols if c != "customer_id"]
    matched = cust.join(fact.where(F.col("customer_id").isNotNull()), "customer_id", "inner")
    owners = fact.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    lonely = cust.join(owners, "customer_id", "left_anti")
    for c in session_cols:
        lonely = lonely.withColumn(c, F.lit(None).cast(fact.schema[c].dataType))
    out_cols = list(cust.columns) + session_cols
    return matched.select(*out_cols).unionByName(lonely.select(*out_cols))
