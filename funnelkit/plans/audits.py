"""Audit and profiling jobs over raw events and the nested export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import audits as U
from funnelkit.operators.cohorts import cart_carryover as cart_carryover_op
from funnelkit.operators.cohorts import weekly_cohorts as weekly_cohorts_op
from funnelkit.plans.common import raw_events, read_input, sql_pct
from funnelkit.schemas import EXPORT_SCHEMA


def traffic_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw source/medium pair is normalised, its key and its event count."""
    return U.traffic_mapping_audit(raw_events(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, rows a strict high-water-mark load would drop as late or equal-time."""
    return U.late_rows_report(raw_events(spark, data_dir))


LATE_ROWS_REPORT_SQL = """
WITH per AS (
  SELECT load_id, count(*) AS rows, count(*) FILTER (WHERE event_time IS NULL) AS null_time_rows,
    max(event_time) AS max_time FROM raw_events GROUP BY load_id
),
marks AS (
  SELECT *, max(max_time) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM per
)
SELECT m.load_id, m.rows,
  (SELECT count(*) FROM raw_events r WHERE r.load_id = m.load_id AND r.event_time < m.mark) AS late_rows,
  (SELECT count(*) FROM raw_events r WHERE r.load_id = m.load_id AND r.event_time = m.mark) AS equal_rows,
  m.null_time_rows, m.mark
FROM marks m"""


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events delivered more than once, within a load or across loads."""
    return U.raw_duplicate_rows(raw_events(spark, data_dir))


RAW_DUPLICATE_ROWS_SQL = """
SELECT event_date, event_time, event_name, user_pseudo_id, session_id, device_category, operating_system, country,
  city, traffic_source, traffic_medium, purchase_revenue, total_item_quantity,
  count(*) AS copies, count(DISTINCT load_id) AS loads
FROM raw_events
GROUP BY ALL HAVING count(*) >= 2"""


def session_param_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard date: events whose session parameter is missing, repeated or conflicting."""
    export = read_input(spark, data_dir, "ga_export", EXPORT_SCHEMA)
    return U.session_param_audit(export)


SESSION_PARAM_AUDIT_SQL = """
WITH ev AS (
  SELECT event_date, event_params IS NULL AS no_params,
    list_filter(event_params, lambda p: p.key = 'ga_session_id') AS m
  FROM ga_export
)
SELECT event_date, count(*) AS events,
  count(*) FILTER (WHERE no_params) AS no_params,
  count(*) FILTER (WHERE NOT no_params AND len(m) = 0) AS missing_id,
  count(*) FILTER (WHERE NOT no_params AND len(m) >= 2) AS repeated_id,
  count(*) FILTER (WHERE NOT no_params AND
    len(list_distinct(list_filter(list_transform(m, lambda p: p.value.int_value), lambda v: v IS NOT NULL))) >= 2)
    AS conflicting_id
FROM ev GROUP BY event_date"""


def session_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids shared by several users, with user and event counts."""
    return U.session_collisions(raw_events(spark, data_dir))


SESSION_COLLISIONS_SQL = """
SELECT session_id, count(DISTINCT user_pseudo_id) AS users, count(*) AS events,
  min(user_pseudo_id) AS min_user, max(user_pseudo_id) AS max_user
FROM raw_events WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT user_pseudo_id) >= 2"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period, events, sessions, users and revenue of the loaded events."""
    return U.dataset_profile(raw_events(spark, data_dir))


DATASET_PROFILE_SQL = """
SELECT min(event_date) AS first_date, max(event_date) AS last_date, min(event_time) AS first_time,
  max(event_time) AS last_time, count(*) AS events, count(DISTINCT session_id) AS sessions,
  count(DISTINCT user_pseudo_id) AS users, count(*) FILTER (WHERE event_name = 'purchase') AS purchase_events,
  CAST(sum(purchase_revenue) AS DECIMAL(28,2)) AS revenue
FROM raw_events"""


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: exact events and sketch estimates of distinct sessions and users."""
    return U.approx_dataset_profile(raw_events(spark, data_dir))


def weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts by week of first event with the share active and buying in later weeks."""
    return weekly_cohorts_op(raw_events(spark, data_dir))


WEEKLY_COHORTS_SQL = f"""
WITH ev AS (
  SELECT user_pseudo_id AS u,
    CAST(floor(date_diff('day', DATE '2026-03-01',
      CAST((event_time AT TIME ZONE 'UTC') - INTERVAL 5 HOUR AS DATE)) / 7) AS INTEGER) AS w,
    event_name
  FROM raw_events WHERE user_pseudo_id IS NOT NULL AND event_time IS NOT NULL
),
uw AS (SELECT u, w, max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS bought FROM ev GROUP BY u, w),
coh AS (SELECT u, min(w) AS c FROM uw GROUP BY u),
sizes AS (SELECT c, count(*) AS n FROM coh GROUP BY c)
SELECT coh.c AS cohort_week, CAST(uw.w - coh.c AS INTEGER) AS week_offset, sizes.n AS cohort_size,
  count(*) AS active_users, CAST(sum(uw.bought) AS BIGINT) AS buyers,
  {sql_pct('count(*)', 'sizes.n')} AS active_pct
FROM uw JOIN coh ON uw.u = coh.u JOIN sizes ON coh.c = sizes.c
GROUP BY coh.c, uw.w - coh.c, sizes.n"""


def cart_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts without a cart whose user had a cart in an earlier session."""
    return cart_carryover_op(raw_events(spark, data_dir))


CART_CARRYOVER_SQL = """
WITH s AS (
  SELECT user_pseudo_id AS u, session_id, min(event_time) AS start,
    max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS co,
    max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS cart
  FROM raw_events
  WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT count(*) AS checkout_no_cart,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s o WHERE o.u = s.u AND o.cart = 1 AND o.start < s.start)) AS carried
FROM s WHERE co = 1 AND cart = 0"""
