"""How customers stood after every load, kept as a dated history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.operators.marts import build_customers
from funnelkit.operators.staging import stage_events
from funnelkit.schemas import CUSTOMER_COLUMNS, MONEY_SUM_TYPE
from funnelkit.sources.versions import CommitLog, store

ADDED = "customer_id string, main_country string, lifetime_value decimal(28,2), total_orders bigint, load_id bigint"


class CustomerHistory:
    """Customers' country, value and orders with the loads between which they held.

    Each of these values is a maximum or a sum. So a load stores one row for each of its customers
    with what it adds, and how a customer stood follows from the rows up to then. No load reads
    what earlier ones stored, however long the history is. Loads come in ascending order; a
    load that was applied before does nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/commits")

    def _added(self) -> DataFrame:
        paths = [f"{self.root}/added/version={version}" for version in self.log.versions]
        return self.spark.read.schema(ADDED).parquet(*paths) if paths else self.spark.createDataFrame([], ADDED)

    def apply(self, batch: DataFrame, load_id: int) -> bool:
        """Extend the history by a load's raw events; False if it had been applied before."""
        if self.log.holds(load_id):
            return False
        added = build_customers(stage_events(batch)).select(*CUSTOMER_COLUMNS, F.lit(load_id).cast("bigint").alias("load_id"))
        folder = f"{self.root}/added/version={self.log.next_version}"
        store(added, folder)
        self.log.add(load_id, self.spark.read.schema(ADDED).parquet(folder).agg(F.count(F.lit(1)).alias("stored_rows")))
        return True

    def history(self) -> DataFrame:
        """One row for each state of a customer, with ``valid_from`` and ``valid_to``, the loads that began and ended it."""
        in_order = Window.partitionBy("customer_id").orderBy("load_id")
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        stood = self._added().select(
            "customer_id",
            F.max("main_country").over(so_far).alias("main_country"),
            F.sum("lifetime_value").over(so_far).cast(MONEY_SUM_TYPE).alias("lifetime_value"),
            F.sum("total_orders").over(so_far).alias("total_orders"),
            "load_id",
        )
        state = F.struct(*CUSTOMER_COLUMNS[1:])
        changed = stood.withColumn("before", F.lag(state).over(in_order)).where(F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
        return changed.select(*CUSTOMER_COLUMNS, F.col("load_id").alias("valid_from"), F.lead("load_id").over(in_order).alias("valid_to"))

    def as_of(self, load_id: int) -> DataFrame:
        """The customer table as it stood after a load."""
        held = self.history().where((F.col("valid_from") <= load_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > load_id)))
        return held.select(*CUSTOMER_COLUMNS)
