"""Cleaning rules for event attributes and the traffic surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.schemas import MEDIUM_UNKNOWN, NOT_SET, SOURCE_MAP, SURROGATE_NULL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_placeholder(c, placeholder: str = NOT_SET) -> Column:
    """NULL where the value is exactly the placeholder; otherwise unchanged."""
    return F.nullif(_col(c), F.lit(placeholder))


def normalize_source(c, mapping: dict | None = None) -> Column:
    """Map deleted/other/direct source labels to common names; keep anything else, NULL too."""
    mapping = SOURCE_MAP if mapping is None else mapping
    col = _col(c)
    expr = None
    for raw, clean in mapping.items():
        expr = F.when(col == raw, F.lit(clean)) if expr is None else expr.when(col == raw, F.lit(clean))
    return col if expr is None else expr.otherwise(col)


def normalize_medium(c, unknown: tuple = MEDIUM_UNKNOWN, label: str = "Unknown") -> Column:
    """Map deleted/none/other medium labels to ``Unknown``; keep anything else, NULL too."""
    col = _col(c)
    return F.when(col.isin(*unknown), F.lit(label)).otherwise(col)


def surrogate_key(*cols, null_text: str = SURROGATE_NULL) -> Column:
    """Lower-case hex MD5 of the values joined by '-', each NULL replaced by ``null_text``.

    ``concat_ws`` skips NULLs, so every part is coalesced first; the key is case
    and space sensitive, as the values are.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def traffic_key(source="traffic_source", medium="traffic_medium") -> Column:
    """Surrogate key of a cleaned (source, medium) pair."""
    return surrogate_key(source, medium)
