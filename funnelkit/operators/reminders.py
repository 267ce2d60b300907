"""Checkouts that no purchase followed within a day, kept current as loads arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.sources.versions import CommitLog, store

DAY_SECONDS = 86_400
PAIR = ["user_pseudo_id", "session_id"]
#: A pair's first checkout (no day), or a user's first and last purchase of a day.
MOMENTS = "user_pseudo_id string, session_id bigint, day bigint, first timestamp, last timestamp"
REPORTED = "user_pseudo_id string, session_id bigint, checkout_time timestamp, version int"


def _day(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / DAY_SECONDS)


def checkout_moments(events: DataFrame) -> DataFrame:
    """What matters of raw events: first checkouts of (user, session) and each user's purchases by day."""
    buys = F.col("event_name") == "purchase"
    known = events.where("user_pseudo_id IS NOT NULL AND event_time IS NOT NULL AND event_name IN ('begin_checkout', 'purchase')")
    keyed = known.select("user_pseudo_id", F.when(~buys, F.col("session_id")).alias("session_id"), F.when(buys, _day(F.col("event_time"))).alias("day"), "event_time")
    return keyed.groupBy(*PAIR, "day").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))


def abandoned(moments: DataFrame, latest: Column) -> DataFrame:
    """Checkouts a day or more before ``latest`` whose user bought nothing in the 24 hours from then on.

    These hours lie within two days. On the first, only the user's last purchase can decide,
    and on the second only the first one, so each checkout meets two rows at most.
    """
    day_later = F.col("checkout_time") + F.expr("INTERVAL 24 HOURS")
    checkouts = moments.where("day IS NULL").groupBy(*PAIR).agg(F.min("first").alias("checkout_time")).where(day_later <= latest)
    bought = moments.where("day IS NOT NULL").groupBy("user_pseudo_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    same_day = bought.select("user_pseudo_id", "day", "last")
    next_day = bought.select("user_pseudo_id", (F.col("day") - 1).alias("day"), "first")
    met = checkouts.withColumn("day", _day(F.col("checkout_time"))).join(same_day, ["user_pseudo_id", "day"], "left").join(next_day, ["user_pseudo_id", "day"], "left")
    followed = (F.col("last") >= F.col("checkout_time")) | (F.col("first") <= day_later)
    return met.where(~F.coalesce(followed, F.lit(False))).select(*PAIR, "checkout_time")


class AbandonedCheckouts:
    """The report as it stands after every load, with late rows put right.

    A load stores its own moments and then only the report rows that it changes: new ones, moved
    ones, and withdrawn ones with no time. It looks again at the users whom it brings moments of
    and at checkouts whose day has passed since the load before. Rows count by their event time,
    and a load that was applied before does nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/commits")

    def _read(self, name: str, schema: str, versions: list[int]) -> DataFrame:
        paths = [f"{self.root}/{name}/version={version}" for version in versions]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def apply(self, batch: DataFrame, load_id: int) -> bool:
        """Bring the report up to date with a load's raw events; False if it had been applied before."""
        if self.log.holds(load_id):
            return False
        version = self.log.next_version
        store(checkout_moments(batch), f"{self.root}/moments/version={version}")
        clocks = [row["latest"] for row in self.log.rows if row["latest"] is not None]
        before = max(clocks, default=None)
        newest = batch.agg(F.unix_micros(F.max("event_time"))).first()[0]
        latest = max([*clocks, *([] if newest is None else [newest])], default=None)

        moments = self._read("moments", MOMENTS, [*self.log.versions, version])
        at = F.timestamp_micros(F.lit(latest).cast("bigint"))
        day_later = F.col("first") + F.expr("INTERVAL 24 HOURS")
        due = F.col("day").isNull() & (day_later <= at)
        if before is not None:
            due &= day_later > F.timestamp_micros(F.lit(before))
        users = self._read("moments", MOMENTS, [version]).select("user_pseudo_id").union(moments.where(due).select("user_pseudo_id")).distinct()
        now = abandoned(moments.join(users, "user_pseudo_id", "left_semi"), at).withColumnRenamed("checkout_time", "now")
        told = self.report().join(users, "user_pseudo_id", "left_semi").withColumnRenamed("checkout_time", "told")
        both = now.unionByName(told, allowMissingColumns=True).groupBy(*PAIR).agg(F.max("now").alias("checkout_time"), F.max("told").alias("told"))
        changed = both.where(~F.col("checkout_time").eqNullSafe(F.col("told")))
        store(changed.select(*PAIR, "checkout_time", F.lit(version).alias("version")), f"{self.root}/reported/version={version}")
        self.log.add(load_id, self.spark.createDataFrame([(newest,)], "latest bigint"))
        return True

    def report(self) -> DataFrame:
        """Abandoned checkouts as known now: ``user_pseudo_id``, ``session_id``, ``checkout_time``."""
        latest = F.max(F.struct("version", "checkout_time")).getField("checkout_time").alias("checkout_time")
        return self._read("reported", REPORTED, self.log.versions).groupBy(*PAIR).agg(latest).where("checkout_time IS NOT NULL")
