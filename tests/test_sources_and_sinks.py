"""Readers and writers: the multi-path index scan, Kafka options, topic publishing, the console sink,
time-range filters and bucket aggregates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidings.functions.timefmt import utc_date
from tidings.operators.aggregates import avg_by, count_by, filter_time_range


def test_time_range_bounds(spark):
    t0 = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(t0 - dt.timedelta(seconds=1), 1), (t0, 2), (t0 + dt.timedelta(days=1), 3), (None, 4)]
    df = spark.createDataFrame(rows, "event_time timestamp, id int").withColumn("event_date", utc_date(F.col("event_time")))
    end = t0 + dt.timedelta(days=1)
    pick = lambda **kw: sorted(r["id"] for r in filter_time_range(df, t0, end, **kw).collect())
    assert pick() == [2]
    assert pick(include_start=False) == []
    assert pick(include_end=True) == [2, 3]
    assert pick(include_end=True, date_col="event_date") == [2, 3]
    assert sorted(r["id"] for r in filter_time_range(df, None, t0).collect()) == [1]


def test_count_and_avg_by(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 4), (None, 9)], "chat string, x int")
    assert {(r["chat"], r["n"]) for r in count_by(df, ["chat"]).collect()} == {("a", 2), ("b", 1)}
    got = {r["chat"]: (r["n"], r["avg_x"]) for r in avg_by(df, ["chat"], ["x"]).collect()}
    assert got == {"a": (2, 1.0), "b": (1, 4.0)}
