"""Data-quality jobs over staged events and the marts built from the whole raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import quality as Q
from funnelkit.plans.common import SEGMENTS_SQL, finish_with_csv, marts, refresh_all, run_dir, stored_marts, table_path
from funnelkit.session import apply_job_conf
from funnelkit.sources.export import flatten_export, read_export
from funnelkit.sources.tables import export_csv, write_table

# Fixed run time stamped on reports produced by the standard jobs; pass your own
# to :func:`funnelkit.operators.quality.quality_report` for scheduled runs.
DEFAULT_RUN_AT = "2026-04-01 00:00:00"


def schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 declared tests over staged events and the three marts, one row each.

    The models are built once into a run folder and the tests read the stored tables.
    """
    _, m = stored_marts(spark, data_dir, "schema_tests")
    tables = {"stg_events": m.staged, "fact_sessions": m.fact, "dim_customers": m.cust, "dim_traffic": m.traffic}
    return Q.schema_tests(tables)


def quality_report(spark: SparkSession, data_dir: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """The 24-row graded report of scripted checks over freshly built marts; also as CSV."""
    raw, m = stored_marts(spark, data_dir, "quality_report")
    return finish_with_csv(Q.quality_report(raw, m.fact, m.cust, m.traffic, run_at), "quality_report")


def quality_gate(spark: SparkSession, data_dir: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """PASS / WARN / FAIL totals of the quality report and whether the run fails.

    The returned row carries ``run_failed``; callers that must stop on failure pass
    it to :func:`funnelkit.operators.quality.enforce_gate`, which raises.
    """
    raw, m = stored_marts(spark, data_dir, "quality_gate")
    return Q.quality_gate(Q.quality_report(raw, m.fact, m.cust, m.traffic, run_at))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session revenue against revenue summed over purchase events."""
    m = marts(spark, data_dir)
    return Q.revenue_reconciliation(m.staged, m.fact)


REVENUE_RECONCILIATION_SQL = SEGMENTS_SQL + """,
ev AS (
  SELECT CAST(sum(purchase_revenue) FILTER (WHERE event_name = 'purchase') AS DECIMAL(28,2)) AS p,
    CAST(sum(purchase_revenue) AS DECIMAL(28,2)) AS a FROM staged
),
se AS (SELECT CAST(sum(session_revenue) AS DECIMAL(28,2)) AS s FROM fact)
SELECT p AS purchase_event_revenue, a AS all_event_revenue, s AS session_revenue,
  CAST(s - p AS DECIMAL(29,2)) AS difference, CASE WHEN s - p = 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM ev, se"""


SCHEMA_TESTS_SQL = SEGMENTS_SQL + """,
t AS (
  SELECT 0 AS i, 'stg_events' AS model, 'session_id' AS column_name, 'not_null' AS test, 'warn' AS severity,
    (SELECT count(*) FROM staged WHERE session_id IS NULL) AS failures
  UNION ALL SELECT 1, 'stg_events', 'user_pseudo_id', 'not_null', 'error', (SELECT count(*) FROM staged WHERE user_pseudo_id IS NULL)
  UNION ALL SELECT 2, 'stg_events', 'event_name', 'not_null', 'error', (SELECT count(*) FROM staged WHERE event_name IS NULL)
  UNION ALL SELECT 3, 'stg_events', 'event_name', 'accepted_values', 'error', (SELECT count(*) FROM staged
    WHERE event_name NOT IN ('session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase'))
  UNION ALL SELECT 4, 'stg_events', 'device_category', 'accepted_values', 'error', (SELECT count(*) FROM staged
    WHERE device_category NOT IN ('mobile', 'desktop', 'tablet'))
  UNION ALL SELECT 5, 'fact_sessions', 'session_id', 'unique', 'error', (SELECT count(*) FROM (SELECT session_id FROM fact
    WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1))
  UNION ALL SELECT 6, 'fact_sessions', 'session_id', 'not_null', 'error', (SELECT count(*) FROM fact WHERE session_id IS NULL)
  UNION ALL SELECT 7, 'fact_sessions', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM fact WHERE customer_id IS NULL)
  UNION ALL SELECT 8, 'fact_sessions', 'customer_id', 'relationships', 'error', (SELECT count(*) FROM fact f
    WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = f.customer_id))
  UNION ALL SELECT 9, 'fact_sessions', 'traffic_sk', 'not_null', 'error', (SELECT count(*) FROM fact WHERE traffic_sk IS NULL)
  UNION ALL SELECT 10, 'fact_sessions', 'traffic_sk', 'relationships', 'error', (SELECT count(*) FROM fact f
    WHERE f.traffic_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM traffic t WHERE t.traffic_sk = f.traffic_sk))
  UNION ALL SELECT 11, 'fact_sessions', 'device_category', 'accepted_values', 'error', (SELECT count(*) FROM fact
    WHERE device_category NOT IN ('mobile', 'desktop', 'tablet'))
  UNION ALL SELECT 12, 'fact_sessions', 'is_session_start', 'accepted_values', 'error', (SELECT count(*) FROM fact WHERE is_session_start NOT IN (0, 1))
  UNION ALL SELECT 13, 'fact_sessions', 'is_view_item', 'accepted_values', 'error', (SELECT count(*) FROM fact WHERE is_view_item NOT IN (0, 1))
  UNION ALL SELECT 14, 'fact_sessions', 'is_add_to_cart', 'accepted_values', 'error', (SELECT count(*) FROM fact WHERE is_add_to_cart NOT IN (0, 1))
  UNION ALL SELECT 15, 'fact_sessions', 'is_begin_checkout', 'accepted_values', 'error', (SELECT count(*) FROM fact WHERE is_begin_checkout NOT IN (0, 1))
  UNION ALL SELECT 16, 'fact_sessions', 'is_purchase', 'accepted_values', 'error', (SELECT count(*) FROM fact WHERE is_purchase NOT IN (0, 1))
  UNION ALL SELECT 17, 'fact_sessions', 'session_revenue', 'not_null', 'error', (SELECT count(*) FROM fact WHERE session_revenue IS NULL)
  UNION ALL SELECT 18, 'dim_customers', 'customer_id', 'unique', 'error', (SELECT count(*) FROM (SELECT customer_id FROM customers
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 19, 'dim_customers', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM customers WHERE customer_id IS NULL)
  UNION ALL SELECT 20, 'dim_customers', 'lifetime_value', 'not_null', 'error', (SELECT count(*) FROM customers WHERE lifetime_value IS NULL)
  UNION ALL SELECT 21, 'dim_customers', 'total_orders', 'not_null', 'error', (SELECT count(*) FROM customers WHERE total_orders IS NULL)
  UNION ALL SELECT 22, 'dim_traffic', 'traffic_sk', 'unique', 'error', (SELECT count(*) FROM (SELECT traffic_sk FROM traffic
    WHERE traffic_sk IS NOT NULL GROUP BY traffic_sk HAVING count(*) > 1))
  UNION ALL SELECT 23, 'dim_traffic', 'traffic_sk', 'not_null', 'error', (SELECT count(*) FROM traffic WHERE traffic_sk IS NULL)
  UNION ALL SELECT 24, 'dim_traffic', 'traffic_source', 'not_null', 'error', (SELECT count(*) FROM traffic WHERE traffic_source IS NULL)
  UNION ALL SELECT 25, 'dim_traffic', 'traffic_medium', 'not_null', 'error', (SELECT count(*) FROM traffic WHERE traffic_medium IS NULL)
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM t ORDER BY i"""


def export_to_marts(spark: SparkSession, data_dir: str, start: str = "20260301", end: str = "20260330", run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """From the nested export to tested marts; returns the session fact.

    Writes the raw table, staged events, the three marts, the schema tests' results and
    the quality report (as CSV). Failed checks are reported and withhold no rows.
    """
    target = run_dir(spark, "export_to_marts")
    apply_job_conf(spark)
    raw = write_table(flatten_export(read_export(spark, table_path(data_dir, "ga_export"), start, end)), f"{target}/raw_events")
    fact = refresh_all(raw, target)
    staged, cust, traffic = (spark.read.parquet(f"{target}/{name}") for name in ("stg_events", "dim_customers", "dim_traffic"))
    write_table(Q.schema_tests({"stg_events": staged, "fact_sessions": fact, "dim_customers": cust, "dim_traffic": traffic}), f"{target}/schema_tests")
    export_csv(Q.quality_report(raw, fact, cust, traffic, run_at).coalesce(1), f"{target}/quality_report_csv")
    return fact
