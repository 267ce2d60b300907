"""Tables that loads change: nothing is lost by a stop, nothing is stored twice, little is read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.analyses import funnel_summary
from funnelkit.schemas import RAW_COLUMNS, RAW_SCHEMA
from funnelkit.sources.tables import load_raw
from tests.conftest import normalise
from tests.test_edge_cases import raw

DAY = 86_400


@pytest.fixture(scope="module")
def events(raw):
    """The hand-built events over several days, with a load that holds late rows and rows without a date."""
    late = raw.where("load_id = 1").withColumn("load_id", F.lit(3).cast("bigint")).withColumn("event_time", F.expr("event_time + INTERVAL 1 DAY"))
    rows = raw.unionAll(late).withColumn("event_date", F.when(F.col("user_pseudo_id") != "u3", F.col("event_date") + F.col("load_id").cast("int") % 2))
    return rows.withColumn("session_id", F.expr(f"session_id * {DAY} div 200")).cache()


def load(events, number):
    return events.where(F.col("load_id") == number).select(*RAW_COLUMNS)


def test_raw_rows_loaded_twice_are_stored_twice_in_few_files(spark, events, tmp_path):
    path = tmp_path / "raw"
    for _ in range(2):
        load_raw(events.repartition(8), str(path))
    stored = spark.read.schema(RAW_SCHEMA).parquet(str(path)).select(*RAW_COLUMNS)
    assert normalise(stored.collect()) == sorted(normalise(events.select(*RAW_COLUMNS).collect()) * 2, key=lambda r: [(x is None, str(type(x)), str(x)) for x in r])
    assert {len(list(day.glob("*.parquet"))) for day in path.glob("event_date=*")} == {2}
