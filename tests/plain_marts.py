"""Staged events and marts built row by row in plain Python, to hold the Spark jobs against."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal
from functools import lru_cache
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq

from funnelkit.schemas import FUNNEL_STAGES, RAW_COLUMNS, STAGE_FLAGS

UNSET = {"(not set)": None}
RENAMED = {
    **dict.fromkeys(("device_category", "operating_system", "country", "city"), UNSET),
    "traffic_source": {"(data deleted)": "Unknown", "<Other>": "Unknown", "(direct)": "Direct"},
    "traffic_medium": {"(data deleted)": "Unknown", "<Other>": "Unknown", "(none)": "Unknown"},
}
MONEY = pa.decimal128(28, 2)
FACT = pa.schema([("session_id", pa.int64()), ("customer_id", pa.string()), ("traffic_sk", pa.string()), ("device_category", pa.string()), *((flag, pa.int32()) for flag in STAGE_FLAGS), ("session_revenue", MONEY)])
CUSTOMERS = pa.schema([("customer_id", pa.string()), ("main_country", pa.string()), ("lifetime_value", MONEY), ("total_orders", pa.int64())])
TRAFFIC = pa.schema([(name, pa.string()) for name in ("traffic_sk", "traffic_source", "traffic_medium")])


def clean(event: dict) -> dict:
    """One staged event."""
    staged = {name: RENAMED.get(name, {}).get(event[name], event[name]) for name in RAW_COLUMNS}
    return staged | {"purchase_revenue": event["purchase_revenue"] or Decimal(0), "total_item_quantity": event["total_item_quantity"] or 0}


def channel_key(source: str | None, medium: str | None) -> str:
    """The surrogate key of a channel; a missing name is spelled out."""
    return md5("-".join("_dbt_utils_surrogate_key_null_" if name is None else name for name in (source, medium)).encode()).hexdigest()


def sessions(staged: list[dict], *keys: str) -> list[dict]:
    """One row for each session id, or for each combination of ``keys``."""
    groups = defaultdict(list)
    for event in staged:
        groups[tuple(event[key] for key in keys or ("session_id",))].append(event)
    out = []
    for events in groups.values():
        names = {event["event_name"] for event in events}
        out.append({
            "session_id": events[0]["session_id"],
            "customer_id": min((e["user_pseudo_id"] for e in events if e["user_pseudo_id"] is not None), default=None),
            "traffic_sk": min(channel_key(e["traffic_source"], e["traffic_medium"]) for e in events),
            "device_category": max((e["device_category"] for e in events if e["device_category"] is not None), default=None),
            **{flag: int(stage in names) for stage, flag in zip(FUNNEL_STAGES, STAGE_FLAGS)},
            "session_revenue": sum(e["purchase_revenue"] for e in events),
        })
    return out


def customers(staged: list[dict]) -> list[dict]:
    """One row for each user id."""
    groups = defaultdict(list)
    for event in staged:
        groups[event["user_pseudo_id"]].append(event)
    return [{
        "customer_id": user,
        "main_country": max((e["country"] for e in events if e["country"] is not None), default=None),
        "lifetime_value": sum(e["purchase_revenue"] for e in events),
        "total_orders": sum(e["event_name"] == "purchase" for e in events),
    } for user, events in groups.items()]


@lru_cache(maxsize=4)
def plain_marts(data_dir: str) -> dict[str, pa.Table]:
    """Tables ``staged``, ``fact``, ``by_user``, ``customers`` and ``traffic`` of a data folder."""
    raw = pq.read_table(os.path.join(data_dir, "raw_events.parquet"))
    staged = [clean(event) for event in raw.to_pylist()]
    pairs = {(e["traffic_source"], e["traffic_medium"]) for e in staged}
    return {
        "staged": pa.Table.from_pylist(staged, raw.select(RAW_COLUMNS).schema),
        "fact": pa.Table.from_pylist(sessions(staged), FACT),
        "by_user": pa.Table.from_pylist(sessions(staged, "user_pseudo_id", "session_id"), FACT),
        "customers": pa.Table.from_pylist(customers(staged), CUSTOMERS),
        "traffic": pa.Table.from_pylist([dict(zip(TRAFFIC.names, (channel_key(*pair), *pair))) for pair in pairs], TRAFFIC),
    }
