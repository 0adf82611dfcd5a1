"""Keyset paging over the index in ``(event_time, id_chat, id_message)`` order.

A strict timestamp cursor skips rows tied with the last row of a page and every late row; a composite
cursor over the whole key never skips anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.ranking import with_global_position

PAGE_KEY = ("event_time", "id_chat", "id_message")


def after_cursor(key: Sequence[str], cursor: Sequence[Any]) -> Column:
    """Row key strictly greater than ``cursor`` in lexicographic order."""
    cond = None
    for i in range(len(key) - 1, -1, -1):
        here = F.col(key[i]) > F.lit(cursor[i])
        if cond is not None:
            here = here | ((F.col(key[i]) == F.lit(cursor[i])) & cond)
        cond = here
    return cond


def key_not_null(key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return cond


def page_after(df: DataFrame, cursor: Sequence[Any], size: int = 10, key: Sequence[str] = PAGE_KEY) -> DataFrame:
    """The next ``size`` rows after ``cursor``, oldest first (a top-k, not a global sort)."""
    rows = df.where(key_not_null(key) & after_cursor(key, cursor))
    return rows.orderBy(*[F.asc(c) for c in key]).limit(size)


def page_through(df: DataFrame, size: int = 10, key: Sequence[str] = PAGE_KEY) -> DataFrame:
    """Every distinct key with its page and 1-based position, as walking pages of ``size`` would give.

    Walking with a keyset cursor assigns the i-th key in order to page ``(i - 1) // size + 1``, so the walk
    is computed at once with distributed global positions instead of one query per page.
    """
    keys = df.where(key_not_null(key)).select(*key).distinct()
    ranked = with_global_position(keys, [F.asc(c) for c in key], name="pos")
    return ranked.select(
        (F.floor((F.col("pos") - 1) / size) + 1).cast("bigint").alias("page"),
        F.col("pos").cast("bigint").alias("pos"),
        *key,
    )
