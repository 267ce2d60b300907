"""Lookups in the export's ``event_params`` array of key/value structs.

The array plays the role of a map, but keys may repeat, so ``map_from_entries``
(which rejects repeated keys) is not usable. A higher-order ``filter`` keeps the
lookup inside the JVM without exploding or joining.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _matches(params: str, key: str) -> Column:
    return F.filter(F.col(params), lambda p: p["key"] == F.lit(key))


def event_param_int(key: str = "ga_session_id", params: str = "event_params") -> Column:
    """``value.int_value`` of the first entry with the exact key, in array order; NULL if none."""
    return F.try_element_at(_matches(params, key), F.lit(1))["value"]["int_value"]


def event_param_text(key: str, params: str = "event_params") -> Column:
    """``value.string_value`` of the first entry with the exact key, in array order; NULL if none."""
    return F.try_element_at(_matches(params, key), F.lit(1))["value"]["string_value"]


def session_param_stats(key: str = "ga_session_id", params: str = "event_params") -> dict[str, Column]:
    """Per-row facts about one parameter key: how often it occurs and how many distinct ints it holds."""
    matches = _matches(params, key)
    ints = F.filter(F.transform(matches, lambda p: p["value"]["int_value"]), lambda v: v.isNotNull())
    return {
        "occurrences": F.size(matches),
        "distinct_ints": F.size(F.array_distinct(ints)),
    }
