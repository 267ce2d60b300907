"""Hand-built events that exercise every cleaning, mart and quality rule.

All rows are made up for the test: fourteen events on one day, in two batches,
covering shared session ids, a NULL session id, placeholders, normalised
channels, negative and missing revenue, and late or equal-time rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import analyses as A
from funnelkit.operators.marts import build_customers, build_sessions, build_traffic
from funnelkit.operators.segments import ltv_segments
from funnelkit.operators.staging import stage_events
from funnelkit.schemas import RAW_COLUMNS, RAW_LOAD_SCHEMA
from funnelkit.sources.tables import write_table

D = dt.datetime(2020, 11, 1)


def t(h, m):
    return D.replace(hour=h, minute=m)


# (batch, time, event, user, session, device, country, source, medium, revenue)
EVENTS = [
    (1, t(10, 0), "session_start", "u1", 100, "desktop", "Canada", "google", "organic", None),
    (1, t(10, 5), "view_item", "u1", 100, "desktop", "Canada", "google", "organic", None),
    (1, t(10, 10), "add_to_cart", "u1", 100, "desktop", "Canada", "google", "organic", None),
    (1, t(11, 0), "session_start", "u2", 200, "mobile", "(not set)", "(direct)", "(none)", None),
    (1, t(11, 5), "begin_checkout", "u2", 200, "mobile", "(not set)", "(direct)", "(none)", None),
    (1, t(11, 30), "session_start", "u3", 300, "tablet", "India", "<Other>", "referral", None),
    (1, t(12, 0), "purchase", "u4", 300, "mobile", "India", "(data deleted)", "(data deleted)", "25.00"),
    (2, t(12, 10), "begin_checkout", "u1", 100, "desktop", "Canada", "google", "organic", None),
    (2, t(12, 15), "purchase", "u1", 100, "desktop", "Spain", "google", "cpc", "40.00"),
    (2, t(12, 20), "purchase", "u1", 100, "desktop", "Canada", "google", "organic", "10.50"),
    (2, t(12, 0), "view_item", "u5", None, "(not set)", "Peru", None, None, None),
    (2, t(9, 0), "view_item", "u2", 200, "mobile", "(not set)", "(direct)", "(none)", None),
    (2, t(12, 30), "view_item", "u6", 400, "desktop", "Peru", "google", "cpc", "-5.00"),
    (2, t(12, 40), "view_item", "u7", 500, "desktop", "Peru", "google", "cpc", "7.00"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (20201101, ts, ev, u, s, dev, "(not set)", c, "(not set)", src, med,
         None if rev is None else Decimal(rev), None, b)
        for b, ts, ev, u, s, dev, c, src, med, rev in EVENTS
    ]
    return spark.createDataFrame(rows, RAW_LOAD_SCHEMA)


@pytest.fixture(scope="module")
def marts(raw):
    staged = stage_events(raw)
    return staged, build_sessions(staged), build_customers(staged), build_traffic(staged)


def test_staging_cleans_and_keeps_every_row(marts):
    staged = marts[0]
    rows = staged.collect()
    assert len(rows) == 14
    assert {r.traffic_source for r in rows} == {"google", "Direct", "Unknown", None}
    assert {r.traffic_medium for r in rows} == {"organic", "cpc", "Unknown", "referral", None}
    assert all(r.city is None and r.operating_system is None for r in rows)
    assert staged.where(F.col("purchase_revenue").isNull()).count() == 0


def test_session_fact(marts):
    fact = {r.session_id: r for r in marts[1].collect()}
    assert set(fact) == {100, 200, 300, 400, 500, None}
    s100 = fact[100]
    assert (s100.customer_id, s100.device_category, s100.session_revenue) == ("u1", "desktop", Decimal("50.50"))
    assert [s100[f] for f in ("is_session_start", "is_view_item", "is_add_to_cart", "is_begin_checkout", "is_purchase")] == [1, 1, 1, 1, 1]
    assert fact[300].customer_id == "u3" and fact[300].device_category == "tablet"
    assert fact[None].customer_id == "u5" and fact[None].device_category is None
    assert fact[200].session_revenue == Decimal("0.00")


def test_traffic_keys_match_known_vectors(spark):
    from funnelkit.functions.cleaning import traffic_key

    df = spark.createDataFrame([("google", "organic"), ("Direct", "Unknown")], "traffic_source string, traffic_medium string")
    keys = [r[0] for r in df.select(traffic_key()).collect()]
    assert keys == ["b5abf8bccbd611e523d598fae754a8fb", "74ec940a339ccaac6f472c882d98e696"]


def test_session_channel_is_smallest_key(marts, spark):
    fact = {r.session_id: r for r in marts[1].collect()}
    traffic = {r.traffic_sk: (r.traffic_source, r.traffic_medium) for r in marts[3].collect()}
    assert traffic[fact[100].traffic_sk] == ("google", "cpc")
    assert traffic[fact[200].traffic_sk] == ("Direct", "Unknown")
    assert traffic[fact[300].traffic_sk] == ("Unknown", "referral")
    assert traffic[fact[None].traffic_sk] == (None, None)


def test_customers_max_and_mode(marts):
    staged = marts[0]
    by_max = {r.customer_id: r for r in marts[2].collect()}
    by_mode = {r.customer_id: r for r in build_customers(staged, country="mode").collect()}
    assert (by_max["u1"].main_country, by_mode["u1"].main_country) == ("Spain", "Canada")
    assert by_max["u1"].lifetime_value == Decimal("50.50") and by_max["u1"].total_orders == 2
    assert by_max["u2"].main_country is None and by_mode["u2"].main_country is None
    assert by_max["u4"].lifetime_value == Decimal("25.00") and by_max["u4"].total_orders == 1
    assert by_max["u6"].lifetime_value == Decimal("-5.00")


def test_segments(marts):
    seg = {r.customer_id: r.ltv_segment for r in ltv_segments(marts[2], partitions=3).collect()}
    assert seg == {"u6": "Low", "u2": "Low", "u3": "Mid", "u5": "Mid", "u7": "High", "u4": "High", "u1": "VIP"}


def test_top_customers_small_k(marts):
    rows = A.top_customers(marts[2], marts[1], k=3).collect()
    assert [r.customer_id for r in rows] == ["u1", "u4", "u7"]
    u4 = rows[1]
    assert (u4.total_sessions, u4.total_purchases, u4.total_revenue, u4.conversion_rate_pct) == (0, None, None, None)
    assert rows[0].conversion_rate_pct == 100.0


def test_raw_columns_order():
    assert RAW_COLUMNS[0] == "event_date" and RAW_COLUMNS[-1] == "total_item_quantity" and len(RAW_COLUMNS) == 13


def test_stage_and_source_counts(marts):
    fact, traffic = marts[1], marts[3]
    assert tuple(A.funnel_counts(fact).first()) == (3, 4, 1, 2, 2)
    found = {r.traffic_source: (r.total_sessions, r.purchases) for r in A.conversion_by_source(fact, traffic).collect()}
    assert sum(n for n, _ in found.values()) == 5 and sum(p for _, p in found.values()) == 2


def test_replacing_a_table_leaves_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "parts")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    write_table(spark.range(4).withColumn("p", F.col("id") % 4), path, ["p"])
    assert write_table(spark.range(1).withColumn("p", F.lit(9)), path, ["p"]).count() == 1
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
