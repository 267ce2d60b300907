"""Report jobs over the marts built from the whole raw event table.

Each ``job(spark, data_dir)`` builds staging and the marts lazily from
``raw_events`` and returns one report. The ``*_SQL`` constants state the same
results in DuckDB SQL over a ``raw_events`` view; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import analyses as A
from funnelkit.operators.approx import approx_quartiles, top_countries
from funnelkit.operators.cohorts import daily_funnel as daily_funnel_op
from funnelkit.operators.cohorts import slice_funnel as slice_funnel_op
from funnelkit.operators.joins import customer_sessions as customer_sessions_op
from funnelkit.operators.joins import with_traffic
from funnelkit.operators.segments import ltv_segments as ltv_segments_op
from funnelkit.operators.segments import threshold_segments
from funnelkit.operators.cohorts import band_migration
from funnelkit.plans.common import (
    SEGMENTS_SQL,
    finish_with_csv,
    marts,
    marts_of,
    raw_events,
    sql_pct,
    sql_ratio,
    sql_value_measures,
)

# ----------------------------------------------------------------- funnel reports


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions reaching each of the five funnel stages."""
    return A.funnel_counts(marts(spark, data_dir).fact)


def checkout_without_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that began checkout without any add-to-cart event."""
    return A.skipped_stage(marts(spark, data_dir).fact)


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row funnel with step rates and overall conversion; also written as CSV."""
    return finish_with_csv(A.funnel_summary(marts(spark, data_dir).fact), "funnel_summary")


FUNNEL_SUMMARY_SQL = SEGMENTS_SQL + f"""
SELECT count(session_id) AS total_sessions, CAST(sum(is_session_start) AS BIGINT) AS session_starts,
  CAST(sum(is_view_item) AS BIGINT) AS view_item, CAST(sum(is_add_to_cart) AS BIGINT) AS add_to_cart,
  CAST(sum(is_begin_checkout) AS BIGINT) AS begin_checkout, CAST(sum(is_purchase) AS BIGINT) AS purchases,
  {sql_pct('sum(is_view_item)', 'count(session_id)')} AS view_rate_pct,
  {sql_pct('sum(is_add_to_cart)', 'sum(is_view_item)')} AS add_to_cart_rate_pct,
  {sql_pct('sum(is_begin_checkout)', 'sum(is_add_to_cart)')} AS checkout_rate_pct,
  {sql_pct('sum(is_purchase)', 'sum(is_begin_checkout)')} AS purchase_rate_pct,
  {sql_pct('sum(is_purchase)', 'count(session_id)')} AS overall_conversion_pct,
  CAST(sum(session_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact"""


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline revenue, sessions, purchases, conversion, order value, revenue per session."""
    return A.kpis(marts(spark, data_dir).fact)


KPIS_SQL = SEGMENTS_SQL + f"""
SELECT CAST(sum(session_revenue) AS DECIMAL(28,2)) AS total_revenue, count(session_id) AS total_sessions,
  CAST(sum(is_purchase) AS BIGINT) AS purchases,
  {sql_pct('sum(is_purchase)', 'count(session_id)')} AS conversion_rate_pct,
  {sql_ratio('sum(session_revenue)', 'sum(is_purchase)')} AS avg_order_value,
  {sql_ratio('sum(session_revenue)', 'count(session_id)')} AS revenue_per_session
FROM fact"""


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stage with sessions, share of starts and drop from the stage before."""
    return A.funnel_stages(marts(spark, data_dir).fact)


FUNNEL_STAGES_SQL = SEGMENTS_SQL + f""",
sums AS (
  SELECT sum(is_session_start) AS s1, sum(is_view_item) AS s2, sum(is_add_to_cart) AS s3,
    sum(is_begin_checkout) AS s4, sum(is_purchase) AS s5 FROM fact
),
stages AS (
  SELECT 'session_start' AS stage, 1 AS stage_order, s1 AS sessions, NULL AS prev, s1 AS starts FROM sums
  UNION ALL SELECT 'view_item', 2, s2, s1, s1 FROM sums
  UNION ALL SELECT 'add_to_cart', 3, s3, s2, s1 FROM sums
  UNION ALL SELECT 'begin_checkout', 4, s4, s3, s1 FROM sums
  UNION ALL SELECT 'purchase', 5, s5, s4, s1 FROM sums
)
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, CAST(sessions AS BIGINT) AS sessions,
  {sql_pct('sessions', 'starts')} AS pct_of_starts,
  {sql_pct('prev - sessions', 'prev')} AS drop_pct
FROM stages ORDER BY stage_order"""


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion, purchase share and revenue share per device."""
    return A.device_breakdown(marts(spark, data_dir).fact)


DEVICE_BREAKDOWN_SQL = SEGMENTS_SQL + f""",
per AS (
  SELECT device_category, count(session_id) AS total_sessions, CAST(sum(is_purchase) AS BIGINT) AS purchases,
    CAST(sum(session_revenue) AS DECIMAL(28,2)) AS total_revenue
  FROM fact GROUP BY device_category
)
SELECT device_category, total_sessions, purchases, total_revenue,
  {sql_pct('purchases', 'total_sessions')} AS conversion_rate_pct,
  {sql_pct('purchases', '(SELECT sum(purchases) FROM per)')} AS purchase_share_pct,
  {sql_pct('total_revenue', '(SELECT sum(total_revenue) FROM per)')} AS revenue_share_pct
FROM per"""


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per property date with sessions built from that day's events only."""
    return daily_funnel_op(marts(spark, data_dir).staged)


DAILY_FUNNEL_SQL = f"""WITH per_day AS (
  SELECT event_date, session_id,
    max(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS v,
    max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
    max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS b,
    max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p,
    sum(purchase_revenue) AS r
  FROM staged WHERE event_date IS NOT NULL GROUP BY event_date, session_id
)
SELECT event_date, count(session_id) AS total_sessions, CAST(sum(v) AS BIGINT) AS view_item,
  CAST(sum(c) AS BIGINT) AS add_to_cart, CAST(sum(b) AS BIGINT) AS begin_checkout,
  CAST(sum(p) AS BIGINT) AS purchases, {sql_pct('sum(p)', 'count(session_id)')} AS conversion_rate_pct,
  CAST(sum(r) AS DECIMAL(28,2)) AS total_revenue
FROM per_day GROUP BY event_date"""


# Period and device of the standard slice.
SLICE_START, SLICE_END, SLICE_DEVICE = 20260308, 20260314, "mobile"


def slice_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel for one week of mobile sessions, built from that week's events."""
    return slice_funnel_op(marts(spark, data_dir).staged, SLICE_START, SLICE_END, device=SLICE_DEVICE)


SLICE_FUNNEL_SQL = f"""WITH period AS (SELECT * FROM staged WHERE event_date BETWEEN {SLICE_START} AND {SLICE_END}),
fact AS (
  SELECT session_id, max(device_category) AS device_category,
    max(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS v,
    max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
    max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS b,
    max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p,
    sum(purchase_revenue) AS r
  FROM period GROUP BY session_id
)
SELECT count(session_id) AS total_sessions, CAST(sum(v) AS BIGINT) AS view_item,
  CAST(sum(c) AS BIGINT) AS add_to_cart, CAST(sum(b) AS BIGINT) AS begin_checkout,
  CAST(sum(p) AS BIGINT) AS purchases, {sql_pct('sum(p)', 'count(session_id)')} AS conversion_rate_pct,
  CAST(sum(r) AS DECIMAL(28,2)) AS total_revenue
FROM fact WHERE device_category = '{SLICE_DEVICE}'"""


# ----------------------------------------------------------------- channel reports


def conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, purchases and four-place conversion per source; also written as CSV."""
    m = marts(spark, data_dir)
    return finish_with_csv(A.conversion_by_source(m.fact, m.traffic), "conversion_by_source")


def channel_device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per source, medium and device, most sessions first; also written as CSV."""
    m = marts(spark, data_dir)
    return finish_with_csv(A.channel_device_funnel(m.fact, m.traffic), "channel_device_funnel")


CHANNEL_DEVICE_FUNNEL_SQL = SEGMENTS_SQL + f"""
SELECT t.traffic_source, t.traffic_medium, f.device_category, count(f.session_id) AS total_sessions,
  CAST(sum(is_view_item) AS BIGINT) AS view_item, CAST(sum(is_add_to_cart) AS BIGINT) AS add_to_cart,
  CAST(sum(is_begin_checkout) AS BIGINT) AS begin_checkout, CAST(sum(is_purchase) AS BIGINT) AS purchases,
  {sql_pct('sum(is_purchase)', 'count(f.session_id)')} AS conversion_rate_pct,
  CAST(sum(session_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact f JOIN traffic t ON f.traffic_sk = t.traffic_sk
GROUP BY t.traffic_source, t.traffic_medium, f.device_category"""


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, purchases, conversion and revenue per source and medium."""
    m = marts(spark, data_dir)
    return A.channel_conversion(m.fact, m.traffic)


CHANNEL_CONVERSION_SQL = SEGMENTS_SQL + f"""
SELECT t.traffic_source, t.traffic_medium, count(f.session_id) AS total_sessions,
  CAST(sum(is_purchase) AS BIGINT) AS purchases,
  {sql_pct('sum(is_purchase)', 'count(f.session_id)')} AS conversion_rate_pct,
  CAST(sum(session_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact f JOIN traffic t ON f.traffic_sk = t.traffic_sk
GROUP BY t.traffic_source, t.traffic_medium"""


def channel_device_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per device column for each source and medium."""
    m = marts(spark, data_dir)
    return A.channel_device_matrix(m.fact, m.traffic)


CHANNEL_DEVICE_MATRIX_SQL = SEGMENTS_SQL + """
SELECT t.traffic_source, t.traffic_medium,
  count(f.session_id) FILTER (WHERE f.device_category = 'desktop') AS desktop_sessions,
  count(f.session_id) FILTER (WHERE f.device_category = 'mobile') AS mobile_sessions,
  count(f.session_id) FILTER (WHERE f.device_category = 'tablet') AS tablet_sessions,
  count(f.session_id) FILTER (WHERE f.device_category IS NULL
    OR f.device_category NOT IN ('desktop', 'mobile', 'tablet')) AS other_sessions
FROM fact f JOIN traffic t ON f.traffic_sk = t.traffic_sk
GROUP BY t.traffic_source, t.traffic_medium"""


def view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """View-to-purchase and session-to-purchase conversion per channel."""
    m = marts(spark, data_dir)
    return A.view_to_purchase(m.fact, m.traffic)


VIEW_TO_PURCHASE_SQL = SEGMENTS_SQL + f"""
SELECT t.traffic_source, t.traffic_medium,
  count(*) FILTER (WHERE is_view_item = 1) AS viewing_sessions,
  count(*) FILTER (WHERE is_view_item = 1 AND is_purchase = 1) AS view_buyers,
  {sql_pct('count(*) FILTER (WHERE is_view_item = 1 AND is_purchase = 1)', 'count(*) FILTER (WHERE is_view_item = 1)')}
    AS view_to_purchase_pct,
  {sql_pct('sum(is_purchase)', 'count(f.session_id)')} AS session_to_purchase_pct
FROM fact f JOIN traffic t ON f.traffic_sk = t.traffic_sk
GROUP BY t.traffic_source, t.traffic_medium"""


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel for every grouping of device and source, with subtotals and grand total."""
    m = marts(spark, data_dir)
    return A.funnel_cube(m.fact, m.traffic)


FUNNEL_CUBE_SQL = SEGMENTS_SQL + f"""
SELECT f.device_category, t.traffic_source, CAST(grouping(f.device_category, t.traffic_source) AS INTEGER) AS grouping_level,
  count(f.session_id) AS total_sessions, CAST(sum(is_view_item) AS BIGINT) AS view_item,
  CAST(sum(is_add_to_cart) AS BIGINT) AS add_to_cart, CAST(sum(is_begin_checkout) AS BIGINT) AS begin_checkout,
  CAST(sum(is_purchase) AS BIGINT) AS purchases,
  {sql_pct('sum(is_purchase)', 'count(f.session_id)')} AS conversion_rate_pct,
  CAST(sum(session_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact f JOIN traffic t ON f.traffic_sk = t.traffic_sk
GROUP BY CUBE (f.device_category, t.traffic_source)"""


def sessions_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session fact with its traffic source and medium."""
    m = marts(spark, data_dir)
    return with_traffic(m.fact, m.traffic)


SESSIONS_WITH_CHANNEL_SQL = SEGMENTS_SQL + """
SELECT f.*, t.traffic_source, t.traffic_medium FROM fact f JOIN traffic t ON f.traffic_sk = t.traffic_sk"""


# ----------------------------------------------------------------- customer reports


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-value customers with at least two purchase events."""
    return A.repeat_buyers(marts(spark, data_dir).cust)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 highest-value customers with sessions, purchases, revenue and conversion."""
    m = marts(spark, data_dir)
    return finish_with_csv(A.top_customers(m.cust, m.fact), "top_customers")


TOP_CUSTOMERS_SQL = SEGMENTS_SQL + f""",
top AS (SELECT * FROM customers ORDER BY lifetime_value DESC, customer_id ASC NULLS LAST LIMIT 200)
SELECT c.customer_id, c.main_country, c.lifetime_value, c.total_orders,
  count(f.session_id) AS total_sessions, CAST(sum(f.is_purchase) AS BIGINT) AS total_purchases,
  CAST(sum(f.session_revenue) AS DECIMAL(28,2)) AS total_revenue,
  {sql_pct('sum(f.is_purchase)', 'count(f.session_id)')} AS conversion_rate_pct
FROM top c LEFT JOIN fact f ON c.customer_id = f.customer_id
GROUP BY c.customer_id, c.main_country, c.lifetime_value, c.total_orders"""


def country_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel, revenue, order value and average customer value per country; also as CSV."""
    m = marts(spark, data_dir)
    return finish_with_csv(A.country_value(m.cust, m.fact), "country_value")


COUNTRY_VALUE_SQL = SEGMENTS_SQL + f"""
SELECT main_country, {sql_value_measures('main_country')}"""


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count, purchase frequency and order value for every customer."""
    m = marts(spark, data_dir)
    return A.customer_kpis(m.cust, m.fact)


CUSTOMER_KPIS_SQL = SEGMENTS_SQL + f"""
SELECT c.customer_id, coalesce(p.sessions, 0) AS total_sessions,
  CAST(coalesce(p.is_purchase, 0) AS BIGINT) AS purchasing_sessions,
  {sql_pct('coalesce(p.is_purchase, 0)', 'p.sessions')} AS purchase_rate_pct,
  c.lifetime_value, c.total_orders,
  {sql_ratio('c.lifetime_value', 'c.total_orders')} AS avg_order_value
FROM customers c LEFT JOIN per_customer p ON c.customer_id = p.customer_id"""


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with each of their sessions, customers without one kept."""
    m = marts(spark, data_dir)
    return customer_sessions_op(m.cust, m.fact, ["session_id", "is_purchase", "session_revenue"])


CUSTOMER_SESSIONS_SQL = SEGMENTS_SQL + """
SELECT c.customer_id, c.main_country, c.lifetime_value, c.total_orders, f.session_id, f.is_purchase, f.session_revenue
FROM customers c LEFT JOIN fact f ON c.customer_id = f.customer_id"""


def zero_conversion_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with traffic and no purchasing session."""
    m = marts(spark, data_dir)
    return A.zero_conversion_markets(A.country_value(m.cust, m.fact))


ZERO_CONVERSION_MARKETS_SQL = SEGMENTS_SQL + f""",
cv AS (SELECT main_country, {sql_value_measures('main_country')})
SELECT main_country, total_sessions, total_revenue FROM cv WHERE total_sessions >= 1 AND purchases = 0"""


# Thresholds of the niche report.
NICHE_MIN_AVG_LTV, NICHE_MAX_SESSIONS = 50.0, 1000


def high_value_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with at most 1000 sessions and an average customer value of 50 or more."""
    m = marts(spark, data_dir)
    return A.high_value_niches(A.country_value(m.cust, m.fact), NICHE_MIN_AVG_LTV, NICHE_MAX_SESSIONS)


HIGH_VALUE_NICHES_SQL = SEGMENTS_SQL + f""",
cv AS (SELECT main_country, {sql_value_measures('main_country')})
SELECT main_country, avg_ltv, total_sessions, purchases, avg_order_value FROM cv
WHERE avg_ltv >= {NICHE_MIN_AVG_LTV} AND total_sessions BETWEEN 1 AND {NICHE_MAX_SESSIONS}
ORDER BY avg_ltv DESC, main_country"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by revenue with share and cumulative share."""
    m = marts(spark, data_dir)
    return A.revenue_by_country(A.country_value(m.cust, m.fact))


REVENUE_BY_COUNTRY_SQL = SEGMENTS_SQL + f""",
cv AS (SELECT main_country, {sql_value_measures('main_country')}),
tot AS (SELECT sum(total_revenue) AS s FROM cv),
ranked AS (
  SELECT main_country, total_revenue,
    CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
    sum(coalesce(total_revenue, 0)) OVER (ORDER BY total_revenue DESC NULLS LAST, main_country ASC NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM cv
)
SELECT main_country, total_revenue, revenue_rank,
  {sql_pct('total_revenue', '(SELECT s FROM tot)')} AS revenue_share_pct,
  {sql_pct('running', '(SELECT s FROM tot)')} AS cumulative_share_pct
FROM ranked"""


def approx_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries holding at least 1 % of sessions with a known country."""
    m = marts(spark, data_dir)
    return top_countries(m.cust, m.fact, 0.01)


# ----------------------------------------------------------------- value segments


def ltv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers split into four equal-count lifetime-value quartiles."""
    return ltv_segments_op(marts(spark, data_dir).cust)


LTV_SEGMENTS_SQL = SEGMENTS_SQL + """
SELECT customer_id, main_country, lifetime_value, total_orders, ltv_sort, ltv_segment FROM segmented"""


def segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-value measures per lifetime-value segment; also written as CSV."""
    m = marts(spark, data_dir)
    return finish_with_csv(A.segment_value(m.cust, m.fact), "segment_value")


SEGMENT_VALUE_SQL = SEGMENTS_SQL + f"""
SELECT ltv_segment, ltv_sort, {sql_value_measures('ltv_segment, ltv_sort')}"""


def ltv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, total value and value share per segment."""
    return A.ltv_distribution(ltv_segments_op(marts(spark, data_dir).cust))


LTV_DISTRIBUTION_SQL = SEGMENTS_SQL + f""",
per AS (
  SELECT ltv_segment, ltv_sort, count(*) AS customers, CAST(sum(lifetime_value) AS DECIMAL(28,2)) AS total_value
  FROM segmented GROUP BY ltv_segment, ltv_sort
)
SELECT ltv_segment, ltv_sort, customers, total_value,
  {sql_pct('total_value', '(SELECT sum(total_value) FROM per)')} AS value_share_pct FROM per"""


def ltv_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and min / mean / max lifetime value per order count."""
    return A.ltv_by_orders(marts(spark, data_dir).cust)


LTV_BY_ORDERS_SQL = SEGMENTS_SQL + f"""
SELECT total_orders, count(*) AS customers, min(lifetime_value) AS min_ltv,
  {sql_ratio('sum(lifetime_value)', 'count(lifetime_value)')} AS avg_ltv, max(lifetime_value) AS max_ltv
FROM customers GROUP BY total_orders"""


def segment_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-value segments crossed with traffic channel."""
    m = marts(spark, data_dir)
    return A.segment_mix(ltv_segments_op(m.cust), m.fact, m.traffic, by="channel")


SEGMENT_CHANNEL_MIX_SQL = SEGMENTS_SQL + """
SELECT s.ltv_segment, t.traffic_source, t.traffic_medium, count(f.session_id) AS total_sessions,
  CAST(sum(f.is_purchase) AS BIGINT) AS purchases, CAST(sum(f.session_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact f JOIN segmented s ON f.customer_id = s.customer_id JOIN traffic t ON f.traffic_sk = t.traffic_sk
GROUP BY s.ltv_segment, t.traffic_source, t.traffic_medium"""


def segment_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-value segments crossed with session device."""
    m = marts(spark, data_dir)
    return A.segment_mix(ltv_segments_op(m.cust), m.fact, by="device")


SEGMENT_DEVICE_MIX_SQL = SEGMENTS_SQL + """
SELECT s.ltv_segment, f.device_category, count(f.session_id) AS total_sessions,
  CAST(sum(f.is_purchase) AS BIGINT) AS purchases, CAST(sum(f.session_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact f JOIN segmented s ON f.customer_id = s.customer_id
GROUP BY s.ltv_segment, f.device_category"""


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-value segments crossed with customer main country."""
    return A.segment_country_mix(ltv_segments_op(marts(spark, data_dir).cust))


SEGMENT_COUNTRY_MIX_SQL = SEGMENTS_SQL + """
SELECT ltv_segment, main_country, count(*) AS customers, CAST(sum(lifetime_value) AS DECIMAL(28,2)) AS total_value,
  CAST(sum(total_orders) AS BIGINT) AS total_orders
FROM segmented GROUP BY ltv_segment, main_country"""


# Upper bounds of the Low, Mid and High threshold segments.
LTV_THRESHOLDS = (0, 100, 500)


def ltv_threshold_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and value per segment of explicit lifetime-value thresholds."""
    seg = threshold_segments(marts(spark, data_dir).cust, LTV_THRESHOLDS)
    return A.threshold_distribution(seg)


LTV_THRESHOLD_SEGMENTS_SQL = SEGMENTS_SQL + f""",
th AS (
  SELECT *, CASE WHEN lifetime_value <= {LTV_THRESHOLDS[0]} THEN 1 WHEN lifetime_value <= {LTV_THRESHOLDS[1]} THEN 2
    WHEN lifetime_value <= {LTV_THRESHOLDS[2]} THEN 3 ELSE 4 END AS s FROM customers
)
SELECT CASE s WHEN 1 THEN 'Low' WHEN 2 THEN 'Mid' WHEN 3 THEN 'High' ELSE 'VIP' END AS ltv_segment,
  CAST(s AS INTEGER) AS ltv_sort, count(*) AS customers, CAST(sum(lifetime_value) AS DECIMAL(28,2)) AS total_value
FROM th GROUP BY s"""


def approx_ltv_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartile boundaries of customer lifetime value from a quantile sketch."""
    return approx_quartiles(marts(spark, data_dir).cust)


# Last property date of the "before" view in the value-band migration.
FIRST_HALF_END = 20260315


def ltv_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between quartiles from the first half of the month to the whole month."""
    raw = raw_events(spark, data_dir)
    before = ltv_segments_op(marts_of(raw.where(F.col("event_date") <= FIRST_HALF_END)).cust)
    after = ltv_segments_op(marts_of(raw).cust)
    return band_migration(before, after)


LTV_BAND_MIGRATION_SQL = f"""WITH cust_all AS (
  SELECT user_pseudo_id AS customer_id, sum(purchase_revenue) AS v FROM staged GROUP BY user_pseudo_id
),
cust_before AS (
  SELECT user_pseudo_id AS customer_id, sum(purchase_revenue) AS v FROM staged WHERE event_date <= {FIRST_HALF_END}
  GROUP BY user_pseudo_id
),
qa AS (SELECT customer_id, ntile(4) OVER (ORDER BY v, customer_id NULLS FIRST) AS q FROM cust_all),
qb AS (SELECT customer_id, ntile(4) OVER (ORDER BY v, customer_id NULLS FIRST) AS q FROM cust_before)
SELECT CASE qb.q WHEN 1 THEN 'Low' WHEN 2 THEN 'Mid' WHEN 3 THEN 'High' WHEN 4 THEN 'VIP' ELSE 'New' END
    AS before_segment,
  CASE qa.q WHEN 1 THEN 'Low' WHEN 2 THEN 'Mid' WHEN 3 THEN 'High' ELSE 'VIP' END AS after_segment,
  count(*) AS customers
FROM qa LEFT JOIN qb ON qa.customer_id IS NOT DISTINCT FROM qb.customer_id
GROUP BY 1, 2"""
