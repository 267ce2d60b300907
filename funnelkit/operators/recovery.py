"""Session ids for exported events that lost theirs, taken from the visit around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.params import event_param_int
from funnelkit.schemas import RAW_COLUMNS


def recover_session_ids(rows: DataFrame, export: DataFrame, minutes: int = 30) -> DataFrame:
    """Raw columns of ``rows`` with missing session ids filled in, and ``recovered``.

    A row without an id takes that of its user's nearest event in ``export`` that has one, if it is at
    most ``minutes`` away. Among equally near events the earlier one counts, then the smallest id.
    Time is cut into spans of that length, so only events of three neighbouring spans meet, and a very
    busy user is spread over many tasks.
    """
    span = minutes * 60_000_000
    at = F.unix_micros("event_time")
    lost = rows.where("session_id IS NULL AND user_pseudo_id IS NOT NULL AND event_time IS NOT NULL").select("user_pseudo_id", at.alias("at")).distinct()
    around = lambda c: F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: F.floor(F.col(c) / F.lit(span)) + i)).alias("span")

    events = export.select("user_pseudo_id", F.col("event_timestamp").alias("at"), event_param_int().alias("session_id")).where("session_id IS NOT NULL")
    # Few events lose their id, so most others need not be moved at all.
    near = events.withColumn("span", F.floor(F.col("at") / F.lit(span))).join(lost.select("user_pseudo_id", around("at")), ["user_pseudo_id", "span"], "left_semi")
    known = near.select("user_pseudo_id", around("at"), "at", "session_id").groupBy("user_pseudo_id", "span", "at").agg(F.min("session_id").alias("session_id"))

    asked = lost.withColumn("span", F.floor(F.col("at") / F.lit(span)))
    both = known.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    event = F.when(~F.col("asks"), F.struct("at", "session_id"))
    one_span = Window.partitionBy("user_pseudo_id", "span")
    upto = one_span.orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    onwards = one_span.orderBy(F.desc("at"), "asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.select("*", F.max(event).over(upto).alias("earlier"), F.min(event).over(onwards).alias("later")).where("asks")
    options = [F.when(F.abs(F.col(c)["at"] - F.col("at")) <= span, F.struct(F.abs(F.col(c)["at"] - F.col("at")).alias("away"), F.col(c)["at"].alias("at"), F.col(c)["session_id"].alias("session_id"))) for c in ("earlier", "later")]
    ids = found.select("user_pseudo_id", F.timestamp_micros("at").alias("event_time"), F.array_min(F.array(*options))["session_id"].alias("found_id")).where("found_id IS NOT NULL")

    whole = rows.where("session_id IS NOT NULL").select(*RAW_COLUMNS, F.lit(False).alias("recovered"))
    filled = rows.where("session_id IS NULL").join(ids, ["user_pseudo_id", "event_time"], "left")
    return whole.unionByName(filled.withColumn("session_id", F.col("found_id")).select(*RAW_COLUMNS, F.col("found_id").isNotNull().alias("recovered")))
