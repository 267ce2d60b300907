"""Abandoned checkouts over loads that bring late, repeated and incomplete rows, against a plain count."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from funnelkit.operators.reminders import AbandonedCheckouts
from tests.conftest import normalise

START, DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
COLUMNS = "user_pseudo_id string, session_id bigint, event_name string, event_time timestamp"


def plainly(rows):
    """The expected report, user by user."""
    rows = [r for r in rows if r[3]]
    latest, first = max((r[3] for r in rows), default=None), {}
    for user, session, name, time in rows:
        if user and name == "begin_checkout":
            first[user, session] = min(time, first.get((user, session), time))
    bought = [(user, time) for user, _, name, time in rows if name == "purchase"]
    return [(u, s, t) for (u, s), t in first.items() if t + DAY <= latest and not any(v == u and t <= p <= t + DAY for v, p in bought)]


@pytest.fixture(scope="module")
def loads():
    """Made-up events on a grid of six hours, so that purchases often fall on a bound; every load holds late rows."""
    draw, found = random.Random(3), []
    for number in range(3):
        rows = []
        for _ in range(60):
            time = START + dt.timedelta(hours=6 * draw.randint(0, 12 + 8 * number))
            name = draw.choice(["begin_checkout", "begin_checkout", "purchase", "page_view", "Purchase", None])
            rows.append((draw.choice([*"abcdefghijklmnop", None]), draw.choice([1, 2, None]), name, draw.choice([time] * 9 + [None])))
        found.append(rows + rows[:5])
    return [*found, [(None, None, None, None)], [("a", 1, "page_view", START + 30 * DAY)]]


def test_every_load_leaves_the_right_report(spark, loads, tmp_path):
    root, seen = str(tmp_path / "kept"), []
    for number, rows in enumerate(loads):
        seen += rows
        assert AbandonedCheckouts(spark, root).apply(spark.createDataFrame(rows, COLUMNS), number)
        assert normalise(AbandonedCheckouts(spark, root).report().collect()) == normalise(plainly(seen))
    assert plainly(seen)
    assert not AbandonedCheckouts(spark, root).apply(spark.createDataFrame(loads[0], COLUMNS), 0)


def test_a_stop_before_any_write_loses_nothing(spark, loads, tmp_path, monkeypatch):
    write = DataFrameWriter.parquet
    for step in range(3):
        root = str(tmp_path / str(step))
        AbandonedCheckouts(spark, root).apply(spark.createDataFrame(loads[0], COLUMNS), 0)
        left = [step]

        def stopping(self, path, *args, **kwargs):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(KeyboardInterrupt):
            AbandonedCheckouts(spark, root).apply(spark.createDataFrame(loads[1], COLUMNS), 1)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        assert normalise(AbandonedCheckouts(spark, root).report().collect()) == normalise(plainly(loads[0]))
        assert AbandonedCheckouts(spark, root).apply(spark.createDataFrame(loads[1], COLUMNS), 1)
        assert normalise(AbandonedCheckouts(spark, root).report().collect()) == normalise(plainly(loads[0] + loads[1]))
