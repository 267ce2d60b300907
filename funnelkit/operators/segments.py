"""Lifetime-value segments.

Exact quartiles need a global row number over all customers. ``ntile`` over an
un-partitioned window would move every customer into one task, so the row number
is built in a distributed way instead:

1. range-partition customers on the sort key ``(lifetime_value, customer_id)`` (the
   id breaks ties, so even a huge block of zero values is split across tasks);
2. sort within each partition and number rows locally;
3. checkpoint that result, so the partition boundaries and numbering are fixed;
4. count rows per partition (one row per partition), turn the counts into offsets,
   and add the offset of each row's partition to its local number.

The per-partition table has as many rows as there are partitions, so broadcasting
it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.schemas import SEGMENT_NAMES


def global_row_number(df: DataFrame, order_cols: list, partitions: int | None = None, name: str = "row_number") -> DataFrame:
    """Add a 1-based row number in the order of ``order_cols`` without a single-task sort.

    ``order_cols`` must make the order total (end with a unique key) for the numbering
    to be deterministic. Ascending order puts NULLs first.
    """
    from funnelkit.session import reliable_checkpoint

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id = (partition index << 33) + position in partition
    ordered = ordered.withColumn("__local", F.col("__local") - F.shiftleft(F.col("__part").cast("bigint"), 33))
    ordered = reliable_checkpoint(ordered)
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    prior = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(prior), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"),
    )
    numbered = ordered.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, F.col("__offset") + F.col("__local") + F.lit(1)).drop("__part", "__local", "__offset")


def tile_of(row_number, total, tiles: int = 4):
    """Tile (1..tiles) of a 1-based row number among ``total`` rows, as SQL ``ntile``.

    The first ``total mod tiles`` tiles take one row more than the others.
    """
    r = F.col(row_number) if isinstance(row_number, str) else row_number
    n = F.col(total) if isinstance(total, str) else total
    base = F.floor(n / tiles)
    rem = n - base * tiles
    big = rem * (base + 1)
    first = F.floor((r - 1) / (base + 1)) + 1
    rest = rem + F.floor((r - big - 1) / F.greatest(base, F.lit(1))) + 1
    return F.when(r <= big, first).otherwise(rest).cast("int")


def ltv_segments(cust: DataFrame, names=SEGMENT_NAMES, partitions: int | None = None) -> DataFrame:
    """Customers with ``ltv_sort`` (1..4) and ``ltv_segment`` (Low, Mid, High, VIP).

    Customers are ordered by lifetime value, then id with NULL first; quartile q takes
    the next floor(n/4) customers plus one if q <= n mod 4, so equal values may fall
    into different quartiles.
    """
    numbered = global_row_number(cust, ["lifetime_value", "customer_id"], partitions, name="__rn")
    tiles = len(names)
    out = numbered.withColumn("ltv_sort", tile_of("__rn", "__total", tiles))
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("ltv_sort"))
    return out.withColumn("ltv_segment", label).drop("__rn", "__total")


def threshold_segments(cust: DataFrame, thresholds=(0, 100, 500), names=SEGMENT_NAMES) -> DataFrame:
    """Segments by explicit upper bounds: value <= t1 is the first, <= t2 the second, and so on."""
    if len(names) != len(thresholds) + 1:
        raise ValueError("need one more name than thresholds")
    v = F.col("lifetime_value")
    sort = None
    for i, t in enumerate(thresholds, start=1):
        cond = v <= F.lit(t).cast("decimal(28,2)")
        sort = F.when(cond, F.lit(i)) if sort is None else sort.when(cond, F.lit(i))
    sort = sort.otherwise(F.lit(len(names)))
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("ltv_sort"))
    return cust.withColumn("ltv_sort", sort.cast("int")).withColumn("ltv_segment", label)
