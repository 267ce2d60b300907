"""Jobs without reference SQL, checked against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelkit.operators.segments import global_row_number, ltv_segments
from funnelkit.plans import audits, reports
from funnelkit.schemas import RAW_COLUMNS
from tests.conftest import duck, normalise
from tests.plain_marts import RENAMED, channel_key, plain_marts

# ---------------------------------------------------------------- CSV extracts

_TIME = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})? UTC$")


def _split(line: str):
    """Fields of one CSV line as (text, quoted) pairs, or None when malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("".join(buf), True))
            j += 1
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            text = line[i:] if j < 0 else line[i:j]
            if '"' in text:
                return None
            fields.append((text, False))
            if j < 0:
                return fields
            i = j + 1


def _convert(text, quoted, kind):
    if text == "" and not quoted:
        return True, None
    try:
        if kind in ("event_date", "total_item_quantity"):
            return True, int(text)
        if kind == "session_id":
            return True, int(text)
        if kind == "purchase_revenue":
            return True, Decimal(text).quantize(Decimal("0.01"))
        if kind == "event_time":
            m = _TIME.match(text)
            if not m:
                return False, None
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
            frac = (m.group(2) or ".0")[1:].ljust(6, "0")
            return True, base.replace(microsecond=int(frac))
    except (ValueError, InvalidOperation):
        return False, None
    return True, text


def python_extract_load(lines: pd.DataFrame):
    accepted, rejected = [], {}
    for name, group in lines.groupby("file_name"):
        rows, bad = [], None
        for _, r in group.sort_values("line_no").iterrows():
            line = r["line"]
            if line.endswith("\r"):
                line = line[:-1]
            if r["line_no"] == 1 or line == "":
                continue
            fields = _split(line)
            ok = fields is not None and len(fields) == 13
            values = []
            if ok:
                for (text, quoted), col in zip(fields, RAW_COLUMNS):
                    good, value = _convert(text, quoted, col)
                    ok = ok and good
                    values.append(value)
            if not ok:
                bad = r["line_no"] if bad is None else min(bad, r["line_no"])
            rows.append(tuple(values))
        if bad is None:
            accepted.extend(rows)
        else:
            rejected[name] = bad
    return accepted, rejected


# ---------------------------------------------------------------- quartiles


def test_distributed_row_number_equals_global_window(spark):
    rnd = random.Random(7)
    rows = [(None if i == 0 else f"c{i:05d}", Decimal(rnd.choice([0, 0, 0, 5, 12, 30]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id string, lifetime_value decimal(28,2)")
    ours = global_row_number(df, ["lifetime_value", "customer_id"], partitions=7, name="rn")
    plain = df.withColumn("rn", F.row_number().over(Window.orderBy("lifetime_value", "customer_id")))
    assert sorted(map(tuple, ours.drop("__total").collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13, 101])
def test_quartiles_equal_plain_ntile(spark, n):
    rows = [(f"c{i:04d}", Decimal(i % 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, lifetime_value decimal(28,2)")
    ours = {r.customer_id: r.ltv_sort for r in ltv_segments(df, partitions=4).collect()}
    plain = df.withColumn("q", F.ntile(4).over(Window.orderBy("lifetime_value", "customer_id")))
    assert ours == {r.customer_id: r.q for r in plain.collect()}


# ---------------------------------------------------------------- loads, customers, channels


def test_repeat_buyers_and_skipped_carts(spark, sf001):
    marts = plain_marts(sf001)
    buyers = [c for c in marts["customers"].to_pylist() if c["customer_id"] is not None and c["total_orders"] >= 2]
    buyers.sort(key=lambda c: (-c["lifetime_value"], c["customer_id"]))
    assert [r.customer_id for r in reports.repeat_buyers(spark, sf001).collect()] == [c["customer_id"] for c in buyers[:20]]
    skipped = sum(s["is_begin_checkout"] > s["is_add_to_cart"] for s in marts["fact"].to_pylist())
    assert reports.checkout_without_cart(spark, sf001).first()[0] == skipped > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_traffic_mapping_covers_every_raw_channel(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = Counter((e["traffic_source"], e["traffic_medium"]) for e in pq.read_table(f"{path}/raw_events.parquet", columns=["traffic_source", "traffic_medium"]).to_pylist())
    wanted = []
    for pair, n in events.items():
        cleaned = [RENAMED[column].get(name, name) for column, name in zip(("traffic_source", "traffic_medium"), pair)]
        wanted.append((*pair, *cleaned, channel_key(*cleaned), n))
    assert normalise(audits.traffic_mapping_audit(spark, path).collect()) == normalise(wanted)


# ---------------------------------------------------------------- approximations


def test_approx_dataset_profile_within_bounds(spark, sf01):
    approx = {r.event_date: r for r in audits.approx_dataset_profile(spark, sf01).collect()}
    _, exact = duck(sf01, """SELECT event_date, count(*), count(DISTINCT session_id), count(DISTINCT user_pseudo_id)
                             FROM raw_events WHERE event_date IS NOT NULL GROUP BY 1""")
    good = 0
    for d, events, sessions, users in exact:
        a = approx[d]
        assert a.events == events
        good += abs(a.approx_sessions - sessions) <= 0.05 * sessions and abs(a.approx_users - users) <= 0.05 * users
    assert good >= 0.95 * len(exact)


def test_approx_ltv_quartiles_rank_bound(spark, sf01):
    _, values = duck(sf01, "SELECT lifetime_value FROM customers")
    vals = sorted(float(v[0]) for v in values)
    n = len(vals)
    for r in reports.approx_ltv_quartiles(spark, sf01).collect():
        b = float(r.boundary)
        lo = sum(v < b for v in vals) + 1
        hi = sum(v <= b for v in vals)
        target = r.q * n / 4
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_countries_bounds(spark, sf01):
    _, exact = duck(sf01, """
        SELECT c.main_country, count(f.session_id) FROM fact f JOIN customers c ON f.customer_id = c.customer_id
        WHERE c.main_country IS NOT NULL GROUP BY 1""")
    total = sum(n for _, n in exact)
    got = {r.main_country: r.approx_sessions for r in reports.approx_top_countries(spark, sf01).collect()}
    for country, n in exact:
        if n >= 0.01 * total:
            assert country in got
        if n < 0.005 * total:
            assert country not in got
        if country in got:
            assert abs(got[country] - n) <= 0.005 * total
