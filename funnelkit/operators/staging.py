"""Staging: clean raw events in one projection, dropping and deduplicating nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.cleaning import clean_placeholder, normalize_medium, normalize_source
from funnelkit.schemas import RAW_COLUMNS

PLACEHOLDER_COLUMNS = ("device_category", "operating_system", "country", "city")


def stage_events(raw: DataFrame) -> DataFrame:
    """Cleaned events with the 13 raw columns, one output row per input row.

    ``(not set)`` becomes NULL in device, OS, country and city; deleted/other/direct
    sources and deleted/none/other media are normalised; NULL revenue and quantity
    become 0. Matches are exact and case sensitive; nothing is trimmed.
    """
    exprs = []
    for c in RAW_COLUMNS:
        if c in PLACEHOLDER_COLUMNS:
            exprs.append(clean_placeholder(c).alias(c))
        elif c == "traffic_source":
            exprs.append(normalize_source(c).alias(c))
        elif c == "traffic_medium":
            exprs.append(normalize_medium(c).alias(c))
        elif c == "purchase_revenue":
            exprs.append(F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")).alias(c))
        elif c == "total_item_quantity":
            exprs.append(F.coalesce(F.col(c), F.lit(0)).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs)
