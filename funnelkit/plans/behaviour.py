"""Jobs on channels over time, repeat purchases, funnel paths, slices and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import attribution, behaviour, pages, propensity
from funnelkit.operators.analyses import country_value
from funnelkit.operators.cohorts import slice_funnel
from funnelkit.operators.orders import build_orders
from funnelkit.plans.common import marts, raw_events, read_input, run_dir
from funnelkit.schemas import EXPORT_SCHEMA
from funnelkit.sources.tables import write_table


def revenue_by_channel_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue and conversion per channel, to see what campaigns do."""
    return behaviour.revenue_by_channel_week(marts(spark, data_dir).staged)


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which first-touch channels bring customers who buy, buy again and spend most."""
    return behaviour.acquisition_channel_value(marts(spark, data_dir).staged)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between first and second purchase per main country."""
    return behaviour.repeat_purchase_interval(marts(spark, data_dir).staged)


def funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which sessions pass the funnel stages."""
    return behaviour.funnel_paths(marts(spark, data_dir).staged)


def country_value_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country value with averages that count each customer once."""
    m = marts(spark, data_dir)
    return country_value(m.cust, m.fact, weight="customer")


def grouped_slice_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half a month of one channel and country, per device."""
    return slice_funnel(marts(spark, data_dir).staged, 20260301, 20260315, by=["device_category"], traffic_source="google", traffic_medium="organic", main_country="United States")


def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table from the whole export."""
    orders = build_orders(read_input(spark, data_dir, "ga_export", EXPORT_SCHEMA))
    return write_table(orders, f"{run_dir(spark, 'orders')}/fact_orders")


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credited to the channels of the visits before each purchase, to steer the budget."""
    return attribution.revenue_attribution(marts(spark, data_dir).staged)


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which entry pages bring sessions that view products and buy."""
    return pages.landing_page_conversion(read_input(spark, data_dir, "ga_export", EXPORT_SCHEMA))


def also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product page, the ten other pages most often viewed by the same users."""
    return pages.also_viewed(read_input(spark, data_dir, "ga_export", EXPORT_SCHEMA))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recent visitor's chance to purchase in the next ten days."""
    return propensity.purchase_propensity(raw_events(spark, data_dir))
