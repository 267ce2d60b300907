"""The refresh as a restartable Structured Streaming job over raw load files.

Raw loads arrive as new Parquet files in a folder. A file stream picks them up in
order of arrival; each micro-batch is applied with ``foreachBatch``:

* its rows are staged in a folder of their own, and its sessions are merged into the
  days of the session fact that it touches;
* a commit written last makes it count, so a micro-batch replayed after a restart is
  either done already or starts anew;
* running summaries replace what they hold for the touched days, so the work for a
  micro-batch depends on the micro-batch and not on all history.

Late and equal-time rows are kept: the stream tracks files, not a time mark.
Sessions have no end marker, so no unbounded per-session state is kept in the
stream itself; all state lives in the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.operators.incremental import SessionStore
from funnelkit.operators.reminders import AbandonedCheckouts
from funnelkit.schemas import RAW_LOAD_SCHEMA
from funnelkit.sources.versions import PartedTable


def _run(stream_df: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw load files under ``source`` as a stream with the declared raw schema."""
    reader = spark.readStream.schema(RAW_LOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_refresh(spark: SparkSession, source: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Refresh staging and the session fact from new load files; rebuild the dimensions.

    Stopping at any point and calling again with the same ``target`` and
    ``checkpoint`` resumes where it stopped, with no row staged twice or missed.
    """
    store = SessionStore(spark, target)

    def handle(batch: DataFrame, epoch: int) -> None:
        store.apply_batch(batch, int(epoch))

    _run(raw_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    store.rebuild_dimensions()
    return store.fact()


def stream_funnel_summary(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the one-row funnel summary current as loads stream in; returns the latest row."""
    store = SessionStore(spark, target)
    summary_path = f"{target.rstrip('/')}/funnel_summary"

    def handle(batch: DataFrame, epoch: int) -> None:
        store.apply_batch(batch, int(epoch))
        store.summary().write.mode("overwrite").parquet(summary_path)

    _run(raw_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return spark.read.parquet(summary_path)


SEEN = "event_date int, event_name string, kind string, id string, events bigint, revenue decimal(28,2)"
COUNTS = "event_date int, event_name string, events bigint, sessions bigint, users bigint, revenue decimal(28,2)"


def seen_ids(events: DataFrame) -> DataFrame:
    """Events and revenue for each session id and for each user id of a date and event name."""
    ids = F.explode(F.create_map(F.lit("session"), F.col("session_id").cast("string"), F.lit("user"), F.col("user_pseudo_id"))).alias("kind", "id")
    found = events.select("event_date", "event_name", "purchase_revenue", ids)
    return found.groupBy("event_date", "event_name", "kind", "id").agg(F.count(F.lit(1)).alias("events"), F.sum("purchase_revenue").cast("decimal(28,2)").alias("revenue"))


def count_seen(seen: DataFrame) -> DataFrame:
    """Running counts of each date and event name from its distinct ids."""
    by_session = F.col("kind") == "session"
    return seen.groupBy("event_date", "event_name").agg(
        F.sum(F.when(by_session, F.col("events"))).alias("events"),
        F.count(F.when(by_session, F.col("id"))).alias("sessions"),
        F.count(F.when(~by_session, F.col("id"))).alias("users"),
        F.sum(F.when(by_session, F.col("revenue"))).cast("decimal(28,2)").alias("revenue"),
    )


def stream_event_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running events, distinct sessions and users, and revenue per (date, event name).

    Each date keeps its distinct ids, not its events. A micro-batch merges its own ids into the
    dates it touches and counts these dates anew, so late rows update their own date and a
    replayed micro-batch does not count twice.
    """
    date = F.col("event_date")
    seen = PartedTable(spark, f"{target.rstrip('/')}/seen_ids", StructType.fromDDL(SEEN), date)
    counts = PartedTable(spark, f"{target.rstrip('/')}/event_counts", StructType.fromDDL(COUNTS), date)

    def handle(batch: DataFrame, epoch: int) -> None:
        touched = seen.parts_of(batch)
        if not seen.log.holds(epoch):
            keys = ["event_date", "event_name", "kind", "id"]
            merged = seen_ids(batch).unionByName(seen.read(touched)).groupBy(*keys)
            seen.replace(epoch, merged.agg(F.sum("events").alias("events"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
        if not counts.log.holds(epoch):
            counts.replace(epoch, count_seen(seen.read(touched)))

    _run(raw_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return counts.read()


def stream_abandoned_checkouts(spark: SparkSession, source: str, target: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Checkouts without a purchase in the 24 hours after them, reported while loads stream in.

    Late rows correct what was reported before; a replayed micro-batch changes nothing.
    """
    checkouts = AbandonedCheckouts(spark, target)

    def handle(batch: DataFrame, epoch: int) -> None:
        checkouts.apply(batch, int(epoch))

    _run(raw_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    return checkouts.report()
