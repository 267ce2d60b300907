"""Model-building jobs: staging, the three marts, full refresh and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators.analyses import customer_kpis
from funnelkit.operators.marts import build_customers, build_sessions, build_traffic
from funnelkit.operators.staging import stage_events
from funnelkit.plans.common import marts_of, raw_events, refresh_all, run_dir
from funnelkit.sources.tables import write_bucketed, write_table


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw event into the staged table, replacing it completely."""
    staged = stage_events(raw_events(spark, data_dir))
    return write_table(staged, f"{run_dir(spark, 'staging')}/stg_events")


def build_fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session id with customer, channel key, device, stage flags and revenue."""
    fact = build_sessions(stage_events(raw_events(spark, data_dir)))
    return write_table(fact, f"{run_dir(spark, 'fact')}/fact_sessions")


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: greatest country, total revenue and number of purchase events."""
    cust = build_customers(stage_events(raw_events(spark, data_dir)))
    return write_table(cust, f"{run_dir(spark, 'customers')}/dim_customers")


def build_dim_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned source and medium pairs with their surrogate key."""
    traffic = build_traffic(stage_events(raw_events(spark, data_dir)))
    return write_table(traffic, f"{run_dir(spark, 'traffic')}/dim_traffic")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and all marts from the whole raw table; returns the session fact."""
    return refresh_all(raw_events(spark, data_dir), f"{run_dir(spark, 'full_refresh')}/marts")


# Buckets of the customer-keyed fact layout.
FACT_CUSTOMER_BUCKETS = 16


def fact_for_customer_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session fact saved bucketed and sorted by customer id, for shuffle-free joins."""
    fact = marts_of(raw_events(spark, data_dir)).fact
    folder = run_dir(spark, "fact_by_customer")
    table = "fact_sessions_by_customer_" + folder.rsplit("-", 1)[-1]
    return write_bucketed(fact, table, "customer_id", FACT_CUSTOMER_BUCKETS, f"{folder}/table",
                          sort_by=["customer_id", "session_id"])


def store_by_customer(spark: SparkSession, data_dir: str, buckets: int = FACT_CUSTOMER_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Customers and session fact, both saved in as many buckets by customer id.

    Reports that bring them together, or group either by customer, shuffle nothing. Choose
    ``buckets`` so that a bucket of the fact suits one task; all sessions of a customer share one.
    """
    built = marts_of(raw_events(spark, data_dir))
    folder = run_dir(spark, "by_customer")
    run = folder.rsplit("-", 1)[-1]
    return tuple(
        write_bucketed(table, f"{name}_by_customer_{run}", "customer_id", buckets, f"{folder}/{name}")
        for name, table in (("customers", built.cust), ("sessions", built.fact))
    )


def stored_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, purchase rate and order value of every customer, from marts stored by customer."""
    return customer_kpis(*store_by_customer(spark, data_dir))


def build_fact_sessions_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session fact keyed by (user, session id), so shared session ids stay apart."""
    return build_sessions(stage_events(raw_events(spark, data_dir)), by_user=True)


def customer_mode_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with each user's most frequent country (ties to the smallest)."""
    return build_customers(stage_events(raw_events(spark, data_dir)), country="mode")


CUSTOMER_MODE_COUNTRY_SQL = """WITH counts AS (
  SELECT user_pseudo_id, country, count(*) AS n FROM staged WHERE country IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT user_pseudo_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY n DESC, country) AS rn FROM counts
  ) WHERE rn = 1
),
base AS (
  SELECT user_pseudo_id, CAST(sum(purchase_revenue) AS DECIMAL(28,2)) AS lifetime_value,
    CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS total_orders
  FROM staged GROUP BY user_pseudo_id
)
SELECT b.user_pseudo_id AS customer_id, m.country AS main_country, b.lifetime_value, b.total_orders
FROM base b LEFT JOIN best m ON b.user_pseudo_id IS NOT DISTINCT FROM m.user_pseudo_id"""
