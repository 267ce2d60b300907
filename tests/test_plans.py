"""Physical plans: pruning reaches the scan, work stays in the JVM, no single-task sorts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import analyses as A
from funnelkit.operators.segments import ltv_segments
from funnelkit.plans import models, reports
from funnelkit.operators.audits import dataset_profile
from funnelkit.plans.common import marts, raw_events, table_path
from funnelkit.sources.export import flatten_export, read_export
from tests.conftest import normalise


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(A.funnel_summary(marts(spark, sf001).fact))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    for line in read_schemas:
        schema = line.split("ReadSchema:")[1]
        assert "city" not in schema and "operating_system" not in schema and "load_id" not in schema


def test_export_range_and_event_filter_are_pushed_down(spark, sf001):
    df = flatten_export(read_export(spark, table_path(sf001, "ga_export"), "20260301", "20260330"))
    plan = plan_of(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "event_date" in pushed and "event_name" in pushed
    assert "ReadSchema" in plan and "transaction_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "job",
    [reports.channel_device_funnel, reports.country_value, reports.funnel_cube, reports.segment_channel_mix,
     reports.customer_kpis, reports.top_customers],
)
def test_no_python_in_report_plans(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quartiles_use_range_partitioning_not_one_task(spark, sf001):
    seg = ltv_segments(marts(spark, sf001).cust)
    plan = seg._jdf.queryExecution().optimizedPlan().toString()
    # The numbered customers come from a checkpoint that was range partitioned; the only
    # un-partitioned window runs over per-partition counts.
    assert "LogicalRDD" in plan


def test_planning_a_channel_report_runs_no_job(spark, sf001):
    m = marts(spark, sf001)
    spark.sparkContext.setJobGroup("planning", "planning")
    A.channel_conversion(m.fact, m.traffic)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_counts_do_not_multiply_rows(spark, sf001):
    m = marts(spark, sf001)
    for report in (A.funnel_counts(m.fact), dataset_profile(raw_events(spark, sf001))):
        assert "Expand" not in plan_of(report)


def test_country_value_joins_one_row_per_customer(spark, sf001):
    m = marts(spark, sf001)
    out = A.country_value(m.cust, m.fact)
    text = out._jdf.queryExecution().optimizedPlan().toString()
    # Sessions are aggregated per customer before the join with customers.
    join_at = text.find("Join LeftOuter")
    assert join_at >= 0 and "Aggregate [customer_id" in text[join_at:]
    assert out.where(F.col("main_country").isNull()).count() <= 1


def test_marts_stored_by_customer_join_without_a_shuffle(spark, sf001):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for customers too many to broadcast
    try:
        report = models.stored_customer_kpis(spark, sf001)
        assert "Join" in plan_of(report) and "Exchange" not in plan_of(report)
        assert normalise(report.collect()) == normalise(reports.customer_kpis(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
