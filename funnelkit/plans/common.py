"""Shared pieces of the runnable jobs: inputs, marts, run folders, CSV results.

Every job has the signature ``job(spark, data_dir) -> DataFrame``: ``data_dir`` holds
the input tables as ``<name>.parquet`` (``raw_events``, ``ga_export``,
``extract_lines``). Jobs that must write do so under a fresh folder below the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators.marts import build_customers, build_sessions, build_traffic
from funnelkit.operators.staging import stage_events
from funnelkit.session import apply_job_conf, new_work_dir, reliable_checkpoint
from funnelkit.schemas import FACT_COLUMNS
from funnelkit.sources.tables import export_csv, read_raw_events, write_table


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """An input table of ``data_dir`` with its declared schema, times handled in UTC."""
    apply_job_conf(spark)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table of ``data_dir`` with its declared schema."""
    apply_job_conf(spark)
    return read_raw_events(spark, table_path(data_dir, "raw_events"))


@dataclass
class Marts:
    """Staged events and the three marts, defined lazily over one raw table."""

    staged: DataFrame
    fact: DataFrame
    cust: DataFrame
    traffic: DataFrame


def marts_of(raw: DataFrame) -> Marts:
    """Lazily defined staging and marts over ``raw``; nothing runs until an action."""
    staged = stage_events(raw)
    return Marts(staged, build_sessions(staged), build_customers(staged), build_traffic(staged))


def marts(spark: SparkSession, data_dir: str) -> Marts:
    """Marts over the whole raw event table of ``data_dir``."""
    return marts_of(raw_events(spark, data_dir))


def refresh_all(raw: DataFrame, target: str) -> DataFrame:
    """Rebuild staging and the three marts under ``target``, each replaced whole.

    Staging is written once and the marts are built from the stored staging, so
    the raw table is cleaned a single time for all three marts. Returns the fact.
    """
    staged = write_table(stage_events(raw), f"{target}/stg_events")
    fact = write_table(build_sessions(staged), f"{target}/fact_sessions")
    write_table(build_customers(staged), f"{target}/dim_customers")
    write_table(build_traffic(staged), f"{target}/dim_traffic")
    return fact.select(*FACT_COLUMNS)


def stored_marts(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, Marts]:
    """Build the three marts once into a run folder; the raw table and the marts read back.

    Staged events stay a lazy projection of the raw table (checks only aggregate over
    them), so the raw data is not copied; each mart is computed once and every check
    reads the stored mart.
    """
    raw = raw_events(spark, data_dir)
    lazy = marts_of(raw)
    target = run_dir(spark, label)
    fact = write_table(lazy.fact, f"{target}/fact_sessions")
    cust = write_table(lazy.cust, f"{target}/dim_customers")
    traffic = write_table(lazy.traffic, f"{target}/dim_traffic")
    return raw, Marts(lazy.staged, fact, cust, traffic)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job."""
    return new_work_dir(spark, label)


def finish_with_csv(df: DataFrame, label: str) -> DataFrame:
    """Compute a (small) result once, write it as headed CSV, and return it.

    The result is checkpointed to the shared folder first, so writing the CSV and
    returning the rows do not compute it twice.
    """
    spark = df.sparkSession
    done = reliable_checkpoint(df)
    export_csv(done.coalesce(1), f"{run_dir(spark, label)}/result_csv")
    return done


# ------------------------------------------------------------------ reference SQL
#
# DuckDB SQL stating what a report returns, over the input tables and over ``staged`` events,
# the session ``fact``, ``customers`` and ``traffic``.
# Ratios are computed with whole numbers so they round half away from zero exactly.


def sql_ratio(num: str, den: str, times: int = 1, places: int = 2) -> str:
    """round(times * num / den, places), half away from zero, NULL on a 0 or NULL divisor."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    scale = times * 10**places
    return (
        f"(CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))) AS DOUBLE) "
        f"/ {float(10**places)} END)"
    )


def sql_pct(num: str, den: str) -> str:
    """100 * num / den rounded half away from zero to two places."""
    return sql_ratio(num, den, times=100)


SEGMENTS_SQL = """WITH segments AS (
  SELECT *, CAST(ntile(4) OVER (ORDER BY lifetime_value, customer_id NULLS FIRST) AS INTEGER) AS ltv_sort
  FROM customers
),
segmented AS (
  SELECT *, CASE ltv_sort WHEN 1 THEN 'Low' WHEN 2 THEN 'Mid' WHEN 3 THEN 'High' ELSE 'VIP' END AS ltv_segment
  FROM segments
),
per_customer AS (
  SELECT customer_id, count(*) AS rows, count(session_id) AS sessions,
    sum(is_session_start) AS is_session_start, sum(is_view_item) AS is_view_item,
    sum(is_add_to_cart) AS is_add_to_cart, sum(is_begin_checkout) AS is_begin_checkout,
    sum(is_purchase) AS is_purchase, sum(session_revenue) AS session_revenue
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
),
joined_rows AS (
  SELECT c.*, f.session_id, f.is_view_item, f.is_add_to_cart, f.is_begin_checkout, f.is_purchase,
    f.session_revenue
  FROM segmented c LEFT JOIN fact f ON c.customer_id = f.customer_id
)"""


def sql_value_measures(keys: str) -> str:
    """The country-value measure list over ``joined_rows`` grouped by ``keys``."""
    return f"""
    {sql_ratio('sum(lifetime_value)', 'count(*)')} AS avg_ltv,
    {sql_ratio('sum(total_orders)', 'count(*)')} AS avg_total_orders,
    count(session_id) AS total_sessions,
    CAST(sum(is_view_item) AS BIGINT) AS view_item,
    CAST(sum(is_add_to_cart) AS BIGINT) AS add_to_cart,
    CAST(sum(is_begin_checkout) AS BIGINT) AS begin_checkout,
    CAST(sum(is_purchase) AS BIGINT) AS purchases,
    {sql_pct('sum(is_purchase)', 'count(session_id)')} AS conversion_rate_pct,
    CAST(sum(session_revenue) AS DECIMAL(28,2)) AS total_revenue,
    {sql_ratio('sum(session_revenue)', 'sum(is_purchase)')} AS avg_order_value
  FROM joined_rows GROUP BY {keys}"""
