"""Audits of the message log: records out of time order, and payloads published more than once.

Both are written for a log whose single partition may hold most records: nothing is windowed over a whole
log partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import ensure_checkpoint_dir

# Offsets per block of the two-level running maximum.
OFFSET_BLOCK = 1 << 20


def out_of_order(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose ``event_time`` is earlier than the latest one seen before them in their partition.

    ``records`` has ``partition, offset, event_time`` (plus anything else, kept; select only what you need,
    since the windowed rows are checkpointed). The running maximum is
    computed in two levels: within blocks of ``block`` consecutive offsets (a window per block, so no task
    holds more than one block), and across blocks from the per-block maxima (one small row per block).
    ``max_before`` = greatest earlier ``event_time``; null times neither appear nor count.
    """
    timed = records.where(F.col("event_time").isNotNull()).withColumn("_block", F.floor(F.col("offset") / block))
    within = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ensure_checkpoint_dir(records.sparkSession)
    # The windowed rows are narrow; checkpointing them lets both branches below read them without parsing
    # the records upstream a second time.
    local = timed.withColumn("_local_max", F.max("event_time").over(within)).checkpoint(eager=True)
    block_max = local.groupBy("partition", "_block").agg(F.max("event_time").alias("_block_max"))
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("partition", "_block", F.max("_block_max").over(earlier).alias("_carry"))
    joined = local.join(carried, ["partition", "_block"])
    max_before = F.greatest(F.col("_local_max"), F.col("_carry"))
    return (
        joined.withColumn("max_before", max_before)
        .where(F.col("event_time") < F.col("max_before"))
        .withColumn("lag_seconds", F.unix_seconds("max_before") - F.unix_seconds("event_time"))
        .drop("_block", "_local_max", "_carry")
    )


def replays(records: DataFrame) -> DataFrame:
    """Records whose value equals, byte for byte, the value of an earlier-offset record in the same partition.

    Output ``partition, offset, first_offset, copies``. A 64-bit hash with the value length first narrows
    the search to hash groups with more than one record, so only suspected copies - not the whole log - are
    shuffled with their payload; the exact grouping on the bytes then decides.
    """
    hashed = records.select(
        "partition", "offset", "value", F.xxhash64("value").alias("_h"), F.length("value").alias("_len")
    )
    suspects = (
        hashed.groupBy("partition", "_h", "_len").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).drop("_c")
    )
    candidates = hashed.join(suspects, ["partition", "_h", "_len"], "left_semi")
    groups = candidates.groupBy("partition", "value").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies")
    )
    return (
        candidates.join(groups, ["partition", "value"])
        .where(F.col("offset") > F.col("first_offset"))
        .select("partition", "offset", "first_offset", "copies")
    )
