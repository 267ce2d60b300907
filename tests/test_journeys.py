"""Attribution, page reports, recovered session ids, propensity and customer history against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal as D
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from funnelkit.operators import history, pages
from funnelkit.operators.attribution import revenue_attribution
from funnelkit.operators.propensity import purchase_propensity
from funnelkit.plans import behaviour
from funnelkit.schemas import RAW_COLUMNS, RAW_SCHEMA
from tests.plain_marts import plain_marts

MINUTE = 60_000_000


def last(value):
    return (value is None, value or "")


def percent(part, whole):
    return float(int(Fraction(10_000 * part, whole) + Fraction(1, 2))) / 100


def plain_attribution(staged):
    """Every purchase against every visit of its user."""
    events = [e for e in staged if e["user_pseudo_id"] is not None and e["event_time"] is not None]
    visits = defaultdict(dict)
    for e in events:
        first = (e["event_time"], last(e["traffic_source"]), last(e["traffic_medium"]), (e["traffic_source"], e["traffic_medium"]))
        session = visits[e["user_pseudo_id"]]
        session[e["session_id"]] = min(session.get(e["session_id"], first), first, key=lambda f: f[:3])
    credit = {v[3]: [D(0), 0.0, 0] for user in visits.values() for v in user.values()}
    for e in events:
        if e["event_name"] == "purchase":
            path = sorted((v[0], session is None, session or 0, v[3]) for session, v in visits[e["user_pseudo_id"]].items() if v[0] <= e["event_time"])
            channels = [step[3] for step in path]
            credit[channels[-1]][0] += e["purchase_revenue"]
            for channel in channels:
                credit[channel][1] += float(e["purchase_revenue"]) / len(path)
            for channel in set(channels) - {channels[-1]}:
                credit[channel][2] += 1
    return {channel: (float(a), pytest.approx(b, abs=1e-6), c) for channel, (a, b, c) in credit.items()}


def by_channel(df):
    return {(r[0], r[1]): (float(r[2]), r[3], r[4]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_attribution_of_stored_events(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert by_channel(behaviour.revenue_attribution(spark, data)) == plain_attribution(plain_marts(data)["staged"].to_pylist())


def test_attribution_with_ties_and_missing_values(spark):
    pick = random.Random(5)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    made = []
    for _ in range(400):
        row = dict.fromkeys(RAW_COLUMNS)
        row |= {"event_time": pick.choice([None, *[start + dt.timedelta(hours=7 * h) for h in range(12)]]), "event_name": pick.choice(["view_item", "purchase"]),
                "user_pseudo_id": pick.choice(["a", "b", "c", "d", None]), "session_id": pick.choice([None, *range(9)]), "traffic_source": pick.choice(["x", "y", None]),
                "traffic_medium": pick.choice(["m", None]), "purchase_revenue": D(pick.randrange(-300, 9000)) / 100, "total_item_quantity": 1}
        made.append(row)
    staged = spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS) for row in made], RAW_SCHEMA)
    assert by_channel(revenue_attribution(staged)) == plain_attribution(made)
    assert revenue_attribution(staged.limit(0)).count() == 0


def parameter(event, key, kind):
    return next((p["value"] and p["value"][kind] for p in event["event_params"] or [] if p["key"] == key), None)


def page_of(event):
    address = parameter(event, "page_location", "string_value")
    return address and address.split("?")[0].split("#")[0] or None


def export_rows(data):
    return pq.read_table(os.path.join(data, "ga_export.parquet")).to_pylist()


def plain_also_viewed(events, count=10):
    viewers = defaultdict(set)
    for e in events:
        if e["event_name"] == "view_item" and e["user_pseudo_id"] is not None and page_of(e):
            viewers[page_of(e)].add(e["user_pseudo_id"])
    out = set()
    for page, users in viewers.items():
        shared = sorted((-len(users & others), other) for other, others in viewers.items() if other != page and users & others)
        out |= {(page, other, rank, -n, percent(-n, len(users))) for rank, (n, other) in enumerate(shared[:count], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("busy", [(200, 63), (2, 5), (0, 2), (10**9, 1)])
def test_pages_viewed_by_the_same_users(spark, folder, busy, request, monkeypatch):
    monkeypatch.setattr(pages, "BUSY_PAGES", busy[0])
    monkeypatch.setattr(pages, "MOST_BUSY", busy[1])
    data = request.getfixturevalue(folder)
    assert {tuple(r) for r in behaviour.also_viewed(spark, data).collect()} == plain_also_viewed(export_rows(data))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_pages(spark, folder, request):
    data = request.getfixturevalue(folder)
    sessions = defaultdict(list)
    for e in export_rows(data):
        key = (e["user_pseudo_id"], parameter(e, "ga_session_id", "int_value"))
        if None not in key:
            sessions[key].append(e)
    found = defaultdict(lambda: [0, 0, 0])
    for events in sessions.values():
        names = {e["event_name"] for e in events}
        page = min(((e["event_timestamp"], page_of(e)) for e in events if page_of(e)), default=(0, None))[1]
        found[page] = [a + b for a, b in zip(found[page], (1, "view_item" in names, "purchase" in names))]
    wanted = {(page, *counts, percent(counts[2], counts[0])) for page, counts in found.items()}
    assert {tuple(r) for r in behaviour.landing_page_conversion(spark, data).collect()} == wanted


def plain_recovery(rows, events):
    known = defaultdict(set)
    for user, at, session in events:
        if user is not None and session is not None:
            known[user].add((at, session))
    out = []
    for user, at, session in rows:
        near = min(((abs(at - t), t, s) for t, s in known[user] if abs(at - t) <= 30 * MINUTE), default=None) if session is None else None
        out.append((user, at, near[2] if near else session, near is not None))
    return Counter(out)
