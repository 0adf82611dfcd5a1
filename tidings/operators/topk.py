"""Top-k buckets, flat and nested.

Every bucket is ranked by its metric, largest first (null metrics last), ties by the bucket value
ascending; null bucket values and buckets outside the top k vanish.

Nested top-k works level by level. Level 1 ranks over all rows (``TakeOrderedAndProject``). Each deeper
level aggregates only the rows under surviving parents (at most ``k**depth`` keys, materialised once per
level, see :func:`restrict_to_keys`) and ranks children within their parent with ``row_number() <= k``,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle. A parent's metric counts rows whose deeper
fields are null, so this is not a flat multi-key top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Most surviving keys of a nested top-k level that are collected and broadcast; larger sets are joined.
BROADCAST_KEY_LIMIT = 1000


def rank_order(metric: str, key: str) -> list[Column]:
    return [F.desc_nulls_last(metric), F.asc(key)]


def top_k(df: DataFrame, key: str, metric: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by ``key`` ascending, in that order."""
    return df.orderBy(*rank_order(metric, key)).limit(k)


def count_top_k(df: DataFrame, key: str, k: int, name: str = "n") -> DataFrame:
    """Rows per non-null ``key``; the ``k`` largest counts."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return top_k(counts, key, name, k)


def with_share(df: DataFrame, n: str = "n", name: str = "pct") -> DataFrame:
    """``name`` = 100 * n / sum(n) over ``df``, rounded half up to 2 decimals, exactly (integer arithmetic).

    Meant for the k rows of a top-k, so the global window is tiny.
    """
    hundredths = F.expr(f"(`{n}` * 20000 + sum(`{n}`) OVER ()) div (2 * sum(`{n}`) OVER ())")
    return df.withColumn(name, (hundredths / F.lit(100.0)).cast("double"))


def with_font_weight(df: DataFrame, n: str = "n", name: str = "weight", low: float = 18.0, high: float = 72.0) -> DataFrame:
    """Scale ``n`` linearly to ``[low, high]`` over ``df``; the midpoint when all counts are equal."""
    w = Window.partitionBy()
    lo, hi = F.min(n).over(w), F.max(n).over(w)
    scaled = F.lit(low) + F.lit(high - low) * (F.col(n) - lo) / (hi - lo)
    return df.withColumn(name, F.when(hi == lo, F.lit((low + high) / 2)).otherwise(scaled).cast("double"))


def restrict_to_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str], max_keys: int) -> DataFrame:
    """Rows whose ``on`` values appear in ``keys``, a DataFrame known to hold at most ``max_keys`` rows.

    Small key sets (at most :data:`BROADCAST_KEY_LIMIT`) are collected once: they become per-column ``IN``
    filters that reach the Parquet scan (row groups without a surviving value are skipped) plus an exact
    broadcast semi join on an in-memory copy, so the plan that produced them is not re-run. Larger key sets
    (wide values such as message texts) stay distributed: a semi join whose strategy adaptive execution picks
    from their measured size.
    """
    spark = rows.sparkSession
    on = list(on)
    if max_keys > BROADCAST_KEY_LIMIT:
        return rows.join(keys.select(*on), on=on, how="left_semi")
    types = {f.name: f.dataType for f in keys.schema.fields}
    timestamps = [c for c in on if isinstance(types[c], (T.TimestampType, T.TimestampNTZType))]
    encoded = keys.select(*[F.unix_micros(c).alias(c) if c in timestamps else F.col(c) for c in on])
    found = encoded.collect()
    local = spark.createDataFrame(found, encoded.schema).select(
        *[F.timestamp_micros(c).alias(c) if c in timestamps else F.col(c) for c in on]
    )
    restricted = rows
    for i, c in enumerate(on):
        values = sorted({r[i] for r in found})
        literals = [F.timestamp_micros(F.lit(v)) if c in timestamps else F.lit(v) for v in values]
        restricted = restricted.where(F.col(c).isin(*literals)) if literals else restricted.where(F.lit(False))
    if len(on) == 1:
        return restricted
    return restricted.join(F.broadcast(local), on=on, how="left_semi")


def nested_top_k(
    df: DataFrame,
    levels: Sequence[str],
    k: int | Sequence[int],
    score: Column,
    leaf_aggs: Sequence[Column] = (),
    score_name: str = "score",
    level_column: str | None = None,
) -> DataFrame:
    """One row per kept leaf: the level values, the leaf's ``score`` and ``leaf_aggs``.

    ``score`` is an aggregate expression (e.g. ``count(1)`` or ``avg(x)``) evaluated per bucket over the
    rows of the bucket. ``k`` is the size of every level, or one size per level.

    With ``level_column`` the rows are partial aggregates kept for each level: those of level d hold its number there and
    the first d level values. A level then reads its own rows only, and of these the ones under surviving parents.
    """
    sizes = [k] * len(levels) if isinstance(k, int) else list(k)
    of_level = lambda depth, rows: rows if level_column is None else df.where(F.col(level_column) == depth)
    rows = of_level(1, df)
    ranked = None
    bound = 1
    for depth in range(1, len(levels) + 1):
        k = sizes[depth - 1]
        bound *= k
        path = list(levels[:depth])
        level = levels[depth - 1]
        last = depth == len(levels)
        aggs = [score.alias(score_name)] + (list(leaf_aggs) if last else [])
        buckets = rows.where(F.col(level).isNotNull()).groupBy(*path).agg(*aggs)
        if depth == 1:
            ranked = top_k(buckets, level, score_name, k)
        else:
            w = Window.partitionBy(*path[:-1]).orderBy(*rank_order(score_name, level))
            ranked = buckets.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
        if not last:
            rows = restrict_to_keys(of_level(depth + 1, rows), ranked, path, bound)
    return ranked


def top_k_long_values(
    df: DataFrame,
    key: str,
    k: int,
    aggs: Sequence[Column] = (),
    name: str = "n",
    widths: Sequence[int] = (4, 32, 256),
) -> DataFrame:
    """Exact top ``k`` values of a long string column by row count, without shuffling every value.

    Rows are first counted per ``(xxhash64(value), length)`` - twelve bytes a row instead of the value. A
    hash group's count is at least the count of any value in it, so after exact counts for the values in the
    leading ``w * k`` groups, any value outside them occurs at most as often as the next group. When the k-th
    exact count beats that bound the answer is certified; otherwise ``w`` grows, and past the last width the
    values are counted exactly in one pass. ``aggs`` are extra aggregates computed for the kept values.
    """
    spark = df.sparkSession
    rows = df.where(F.col(key).isNotNull()).withColumn("_h", F.xxhash64(key)).withColumn("_len", F.length(key))
    groups = rows.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n"))
    ranked_groups = groups.orderBy(F.desc("_n"), "_h", "_len")
    for width in widths:
        lead = ranked_groups.limit(width * k + 1).collect()
        candidates = lead[: width * k]
        bound = lead[-1]["_n"] if len(lead) > width * k else 0
        keys = spark.createDataFrame(candidates, "_h bigint, _len int, _n bigint").select("_h", "_len")
        exact = (
            rows.join(F.broadcast(keys), ["_h", "_len"], "left_semi")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(name), *aggs)
        )
        best = top_k(exact, key, name, k).collect()
        if len(best) < k and bound == 0:
            return spark.createDataFrame(best, exact.schema)
        if len(best) == k and best[-1][name] > bound:
            return spark.createDataFrame(best, exact.schema)
    return top_k(rows.groupBy(key).agg(F.count(F.lit(1)).alias(name), *aggs), key, name, k)
