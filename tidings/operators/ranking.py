"""Distributed global positions (1, 2, 3, ...) in a total order, without funnelling rows into one task.

The rows are range-partitioned on the order and sorted within each partition; each row takes its partition
index and its index within the partition from ``monotonically_increasing_id``. The rows are checkpointed so
every later read sees the same partition assignment, per-partition counts are prefix-summed (one row per
partition, broadcast back), and position = partition offset + local index + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import ensure_checkpoint_dir, kept

_LOCAL_BITS = 33


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order`` (which must be total)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    with kept(df) as rows:
        tagged = (
            rows.repartitionByRange(parts, *order)
            .sortWithinPartitions(*order)
            .withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
            .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
            .drop("_mid")
            .checkpoint(eager=True)
        )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    prefix = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(prefix), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )
