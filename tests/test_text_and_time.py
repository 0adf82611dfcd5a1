"""The analyser, the extractive summary, code-point lengths and the event-time helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidings.functions.text import (
    STOP_WORDS,
    analysed_terms,
    code_points,
    content_tokens,
    extractive_summary,
    word_tokens,
)
from tidings.functions.timefmt import (
    event_time_from_epoch,
    iso_local_string,
    local_date,
    utc_date,
    zone_month_bounds,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,terms",
    [
        ("The cat and the CAT", ["cat"]),
        ("No text", ["text"]),
        ("Don't e-mail bob@ex.com, v3.14 costs 1,000", ["don't", "e", "mail", "bob", "ex.com", "v3.14", "costs", "1,000"]),
        ("Città è già", ["città", "è", "già"]),
        ("the of and", []),
        ("a1" * 2048, ["a1" * 2048]),
        ("x:y 3;4 a.1 1.a __init__", ["x:y", "3;4", "1", "__init__"]),
    ],
)
def test_analysed_terms(spark, text, terms):
    assert one(spark, text, analysed_terms) == terms


def test_tokens_keep_order_repeats_and_nulls(spark):
    assert one(spark, "The cat and THE dog", word_tokens) == ["the", "cat", "and", "the", "dog"]
    assert one(spark, "The cat and THE dog", lambda c: content_tokens(word_tokens(c))) == ["cat", "dog"]
    assert one(spark, None, word_tokens) is None
    assert one(spark, "  !? ", word_tokens) == []


def test_stop_word_list():
    assert len(STOP_WORDS) == 33 and len(set(STOP_WORDS)) == 33


def test_code_points(spark):
    assert one(spark, "a😀é", code_points) == 3
    assert one(spark, None, code_points) is None


def test_extractive_summary_whole_text(spark):
    text = "w " * 3000
    assert one(spark, text, lambda c: extractive_summary(c, 30)) == " ".join(["w"] * 30)


@pytest.mark.parametrize(
    "epoch,rome,utc",
    [
        (1704067200.0, "2024-01-01T01:00:00.000+01", dt.datetime(2024, 1, 1, 0, 0, 0)),
        (1724781829.811, "2024-08-27T20:03:49.000+02", dt.datetime(2024, 8, 27, 18, 3, 49)),
        (1711846800.0, "2024-03-31T03:00:00.000+02", dt.datetime(2024, 3, 31, 1, 0, 0)),
        (1729989000.0, "2024-10-27T02:30:00.000+02", dt.datetime(2024, 10, 27, 0, 30, 0)),
        (1729992600.0, "2024-10-27T02:30:00.000+01", dt.datetime(2024, 10, 27, 1, 30, 0)),
        (-0.5, None, None),
        (float("nan"), None, None),
        (1e300, None, None),
        (None, None, None),
    ],
)
def test_event_time_and_rome_string(spark, epoch, rome, utc):
    df = spark.createDataFrame([(epoch,)], "e double").select(event_time_from_epoch(F.col("e")).alias("t"))
    row = df.select(
        F.unix_seconds("t").alias("s"), iso_local_string(F.col("t")).alias("rome"), utc_date(F.col("t")).alias("d")
    ).first()
    assert row["rome"] == rome
    if utc is None:
        assert row["s"] is None and row["d"] is None
    else:
        assert row["s"] == int(utc.replace(tzinfo=dt.timezone.utc).timestamp())
        assert row["d"] == utc.date()


def test_time_helpers_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1729992600.0,), (1704067199.0,)], "e double")
            t = event_time_from_epoch(F.col("e"))
            rows = df.select(
                iso_local_string(t).alias("r"), utc_date(t).alias("u"), local_date(t).alias("l"), F.unix_seconds(t).alias("s")
            ).collect()
            results.append([tuple(r) for r in rows])
        assert results[0] == results[1] == results[2]
        assert results[0][1][1] == dt.date(2023, 12, 31) and results[0][1][2] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_zone_month_bounds():
    start, end = zone_month_bounds(2024, 4)
    assert start == dt.datetime(2024, 3, 31, 22, tzinfo=dt.timezone.utc)
    assert end == dt.datetime(2024, 4, 30, 22, tzinfo=dt.timezone.utc)
    start, end = zone_month_bounds(2024, 12)
    assert (start.month, end.year, end.month) == (11, 2024, 12)
