"""Behaviour reports, slices and orders against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from funnelkit.operators import behaviour
from funnelkit.operators.analyses import country_value
from funnelkit.operators.cohorts import slice_funnel
from funnelkit.operators.orders import build_orders
from funnelkit.operators.staging import stage_events
from funnelkit.schemas import EXPORT_SCHEMA, RAW_SCHEMA
from tests.test_edge_cases import EVENTS


@pytest.fixture(scope="module")
def staged(spark):
    rows = [(20201101, at, name, user, session, device, None, country, None, source, medium, revenue and D(revenue), None)
            for _, at, name, user, session, device, country, source, medium, revenue in EVENTS]
    return stage_events(spark.createDataFrame(rows, RAW_SCHEMA))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_revenue_by_channel_week(staged):
    assert rows(behaviour.revenue_by_channel_week(staged, "2020-11-08")) == {
        (-1, "google", "cpc", 3, 1, 33.33, D("52.50")),
        (-1, "Direct", "Unknown", 1, 0, 0.0, D("0.00")),
        (-1, "Unknown", "referral", 1, 1, 100.0, D("25.00")),
        (-1, None, None, 0, 0, None, D("0.00")),
    }


def test_acquisition_channel_value(staged):
    assert rows(behaviour.acquisition_channel_value(staged)) == {
        ("google", "organic", 1, 1, 1, D("50.50"), 50.5),
        ("google", "cpc", 2, 0, 0, D("2.00"), 1.0),
        ("Direct", "Unknown", 1, 0, 0, D("0.00"), 0.0),
        ("Unknown", "referral", 1, 0, 0, D("0.00"), 0.0),
        ("Unknown", "Unknown", 1, 1, 0, D("25.00"), 25.0),
        (None, None, 1, 0, 0, D("0.00"), 0.0),
    }


def test_repeat_purchase_interval(spark):
    start = dt.datetime(2026, 3, 1)
    # Days of purchases per user; the repeated day is one purchase.
    days = {"a": [0, 0, 1, 9], "b": [0, 2], "c": [3, 9], "d": [5], "e": [0, 4], "f": [1, 2]}
    country = {"e": None, "f": None}
    made = [(20260301, start + dt.timedelta(days=d), "purchase", u, 1, None, None, country.get(u, "Peru"), None, None, None, D(1), 1) for u, ds in days.items() for d in ds]
    found = behaviour.repeat_purchase_interval(spark.createDataFrame(made, RAW_SCHEMA))
    assert rows(found) == {("Peru", 3, 3.0, 2.0), (None, 2, 2.5, 2.5)}


def test_funnel_paths(staged):
    assert rows(behaviour.funnel_paths(staged)) == {
        ("session_start > view_item > add_to_cart > begin_checkout > purchase", 1, 16.67, D("50.50")),
        ("view_item > session_start > begin_checkout", 1, 16.67, D("0.00")),
        ("session_start", 1, 16.67, D("0.00")),
        ("purchase", 1, 16.67, D("25.00")),
        ("view_item", 2, 33.33, D("2.00")),
    }


def test_slice_by_channel_and_country(staged):
    found = slice_funnel(staged, 20201101, 20201101, by=["device_category"], traffic_source="google", main_country="Peru")
    assert rows(found) == {("desktop", 2, 2, 0, 0, 0, 0.0, D("2.00"))}
    by_country = slice_funnel(staged, by=["main_country"], device="desktop")
    assert {(r.main_country, r.total_sessions) for r in by_country.collect()} == {("Spain", 1), ("Peru", 2)}
    assert slice_funnel(staged, 20201102, by=["traffic_medium"]).count() == 0


def test_country_value_per_customer(spark):
    cust = spark.createDataFrame([("a", "Peru", D(10), 2), ("b", "Peru", D(0), 1), (None, "Peru", D(5), 0)], "customer_id string, main_country string, lifetime_value decimal(28,2), total_orders long")
    flags = "is_session_start int, is_view_item int, is_add_to_cart int, is_begin_checkout int, is_purchase int"
    fact = spark.createDataFrame([(i, "a", 1, 1, 0, 0, 0, D(3)) for i in range(3)], f"session_id long, customer_id string, {flags}, session_revenue decimal(28,2)")
    (each,) = country_value(cust, fact, weight="customer").collect()
    (weighted,) = country_value(cust, fact).collect()
    assert (each.avg_ltv, each.avg_total_orders, weighted.avg_ltv) == (5.0, 1.0, 7.0)
    assert each.total_sessions == weighted.total_sessions == 3


def test_orders_merge_repeated_purchases(spark):
    def event(user, order, revenue, at=1, name="purchase"):
        return ("20260301", at, name, user, None, None, None, None, order and (revenue, 1, order))

    made = [event("u", "T1", 1.005, 9), event("u", "T1", 1.005, 4), event("v", "T2", 5.0), event("u", "T2", None),
            event("u", "(not set)", 2.0), event("u", "(not set)", 2.0), event("w", None, None), event("u", "T3", 1.0, name="page_view")]
    found = build_orders(spark.createDataFrame(made, EXPORT_SCHEMA)).collect()
    got = sorted((str(r.transaction_id), r.customer_id, str(r.revenue), r.purchase_events, r.conflicting) for r in found)
    assert [g[:2] + g[3:] for g in got] == [("None", "u", 1, False), ("None", "u", 1, False), ("None", "w", 1, False), ("T1", "u", 2, False), ("T2", "u", 2, True)]
    assert {g[2] for g in got if g[0] == "T2"} == {"5.00"}
