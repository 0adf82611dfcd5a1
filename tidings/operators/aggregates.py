"""Bucket aggregates of the dashboard panels: documents per key and means per key."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per combination of non-null ``keys`` (null keys form no bucket)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def avg_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "n") -> DataFrame:
    """Rows and the mean of each of ``cols`` (ignoring nulls) per combination of non-null ``keys``."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    aggs = [F.count(F.lit(1)).alias(name)] + [F.avg(c).alias(f"avg_{c}") for c in cols]
    return df.where(present).groupBy(*keys).agg(*aggs)


def filter_time_range(
    df: DataFrame,
    start: _dt.datetime | None,
    end: _dt.datetime | None,
    include_start: bool = True,
    include_end: bool = False,
    time_col: str = "event_time",
    date_col: str | None = None,
) -> DataFrame:
    """Rows whose ``time_col`` lies between ``start`` and ``end`` (aware datetimes; None leaves a side open).

    The reply poller uses a strict lower bound (``include_start=False``); the dashboard picker is
    ``[start, end)``. Give ``date_col`` for tables whose UTC date column is derived from ``time_col`` (the
    index folders written here), and the same range on the date prunes whole partitions.
    """
    t = F.col(time_col)
    cond = t.isNotNull()
    if start is not None:
        cond = cond & ((t >= F.lit(start)) if include_start else (t > F.lit(start)))
    if end is not None:
        cond = cond & ((t <= F.lit(end)) if include_end else (t < F.lit(end)))
    if date_col is not None:
        d = F.col(date_col)
        if start is not None:
            cond = cond & (d >= F.lit(start.astimezone(_dt.timezone.utc).date()))
        if end is not None:
            cond = cond & (d <= F.lit(end.astimezone(_dt.timezone.utc).date()))
    return df.where(cond)
