"""Column functions: pure expressions that run inside whole-stage code generation."""

from funnelkit.functions.cleaning import (
    clean_placeholder,
    normalize_medium,
    normalize_source,
    surrogate_key,
    traffic_key,
)
from funnelkit.functions.params import event_param_int, session_param_stats
from funnelkit.functions.ratios import exact_ratio, pct

__all__ = [
    "clean_placeholder",
    "normalize_source",
    "normalize_medium",
    "surrogate_key",
    "traffic_key",
    "event_param_int",
    "session_param_stats",
    "exact_ratio",
    "pct",
]
