"""The chance that a recent visitor purchases soon, learned from the days before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.cohorts import property_date

ACTIONS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def _between(first: dt.date, days: int) -> Column:
    return F.col("day").between(first, first + dt.timedelta(days=days - 1))


def user_activity(events: DataFrame, first: dt.date, days: int) -> DataFrame:
    """One row per user with an event in the period, and ``features`` of what the user did in it."""
    last = first + dt.timedelta(days=days - 1)
    # Most rows per user and session disappear here, before ids are counted.
    per_session = events.where(_between(first, days)).groupBy("user_pseudo_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("day").alias("day"), *(F.count_if(F.col("event_name") == a).alias(a) for a in ACTIONS)
    )
    users = per_session.groupBy("user_pseudo_id").agg(
        F.log1p(F.count("session_id")).alias("sessions"),
        F.log1p(F.sum("events")).alias("events"),
        F.datediff(F.lit(last), F.max("day")).cast("double").alias("days_since"),
        *(F.log1p(F.sum(a)).alias(a) for a in ACTIONS),
    )
    names = [c for c in users.columns if c != "user_pseudo_id"]
    return VectorAssembler(inputCols=names, outputCol="features").transform(users).select("user_pseudo_id", "features")


def _buyers(events: DataFrame, first: dt.date, days: int) -> DataFrame:
    bought = events.where(_between(first, days) & (F.col("event_name") == "purchase"))
    return bought.select("user_pseudo_id").distinct().withColumn("bought", F.lit(1))


def purchase_propensity(raw: DataFrame, first: str = "2026-03-01", days: int = 10) -> DataFrame:
    """Score every visitor of the second period for a purchase in the third.

    Three periods of ``days`` days follow each other from ``first``. A logistic regression learns from what
    users did in the first period whether they purchased in the second, and is applied to what
    users did in the second. ``bought`` says whether they really purchased in the third, which
    the scores never see. Without any user in the first period every score is 0.
    """
    start = dt.date.fromisoformat(first)
    second, third = start + dt.timedelta(days=days), start + dt.timedelta(days=2 * days)
    events = raw.where("user_pseudo_id IS NOT NULL AND event_time IS NOT NULL").select("user_pseudo_id", "session_id", "event_name", property_date().alias("day"))
    outcome = lambda users, since: users.join(_buyers(events, since, days), "user_pseudo_id", "left").fillna(0, ["bought"])

    taught = outcome(user_activity(events, start, days), second)
    asked = outcome(user_activity(events, second, days), third)
    if taught.isEmpty():
        return asked.select("user_pseudo_id", F.lit(0.0).alias("propensity"), "bought")
    model = LogisticRegression(labelCol="bought", regParam=1e-3).fit(taught)
    return model.transform(asked).select("user_pseudo_id", F.get(vector_to_array("probability"), F.lit(1)).alias("propensity"), "bought")
