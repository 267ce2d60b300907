"""Reading and writing the stored tables (Parquet folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.schemas import RAW_COLUMNS, RAW_LOAD_SCHEMA


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw event table: the 13 raw columns plus the ``load_id`` that delivered each row."""
    return spark.read.schema(RAW_LOAD_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Replace a table completely and return it read back from storage."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by=("event_date",)) -> None:
    """Append rows to a table; appending the same rows twice stores them twice."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_raw(df: DataFrame, path: str) -> None:
    """Append the 13 raw columns to the raw table, partitioned by event date.

    The rows of a date are brought together first, so a date gets few files; a date too
    large for one task is split into files of even size.
    """
    append_table(df.select(*RAW_COLUMNS).hint("rebalance", "event_date"), path, ("event_date",))


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str, sort_by=None) -> DataFrame:
    """Save ``df`` as a table hash-bucketed and sorted on ``key``.

    Later joins on ``key`` with a table bucketed the same way need no shuffle of it,
    the role secondary indexes play in a database.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (
        df.write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(*(sort_by or [key]))
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small result or report as headed CSV (NULL as an empty field)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
