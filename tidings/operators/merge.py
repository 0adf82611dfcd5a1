"""Merge newly enriched message-log rows into the index by ``(id_chat, id_message)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.schemas import INDEX_COLUMNS

MERGE_KEY = ["id_chat", "id_message"]
# What tells a record of the message log from all others.
LOG_POSITION = ["topic", "partition", "offset"]


def not_merged(records: DataFrame, merged: DataFrame) -> DataFrame:
    """The log records whose position is not in ``merged``; only positions are compared, before any record is parsed."""
    return records.join(merged.select(*LOG_POSITION), LOG_POSITION, "left_anti")


def upsert_index(index: DataFrame, updates: DataFrame) -> DataFrame:
    """The index after merging ``updates`` (index columns plus ``partition, offset``).

    Keyed rows collapse to one per key: a log row beats index rows, and among log rows the greatest
    ``(partition, offset)`` wins; a key only in the index keeps one of its rows. Rows with a null key part
    pass through unchanged. The winner is chosen by ``max_by`` in a partially aggregated ``groupBy``, so a
    key with many copies is combined map-side.
    """
    ranked = index.select(
        *INDEX_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("int").alias("_p"), F.lit(None).cast("bigint").alias("_o")
    ).unionByName(
        updates.select(*INDEX_COLUMNS, F.lit(1).alias("_src"), F.col("partition").alias("_p"), F.col("offset").alias("_o"))
    )
    keyed = F.col("id_chat").isNotNull() & F.col("id_message").isNotNull()
    winners = (
        ranked.where(keyed)
        .groupBy(*MERGE_KEY)
        .agg(F.max_by(F.struct(*INDEX_COLUMNS), F.struct("_src", "_p", "_o")).alias("_row"))
        .select("_row.*")
    )
    return winners.unionByName(ranked.where(~keyed).select(*INDEX_COLUMNS))
