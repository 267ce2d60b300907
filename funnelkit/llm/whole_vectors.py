"""Vectors of whole numbers and their exact inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: str) -> Column:
    """Whether a vector is there and holds neither NULL nor a non-finite component."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))


def scaled_vector(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; one that does not fit a long fails the job."""

    def whole(v: Column) -> Column:
        scaled = F.lit(float(scale)) * v.cast("double")
        return F.when(F.abs(scaled) < float(2**63), F.floor(scaled).cast("long")).otherwise(F.raise_error(F.lit("a scaled vector component does not fit 64 bits")).cast("long"))

    return F.transform(vector, whole)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` for 64-bit integers, without rounding or wrapping.

    Products that stay below 2**53 are computed in floating point, larger ones in
    unbounded integers; a result beyond 64 bits raises OverflowError.
    """
    largest = float(np.abs(left.astype(float)).max(initial=0)) * float(np.abs(right.astype(float)).max(initial=0))
    if left.shape[-1] * largest < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return np.array(left.astype(object) @ right.astype(object), dtype=object).astype(np.int64)
