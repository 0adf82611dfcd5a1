"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

A vector is turned by pseudo-random rotations (sign flips and fast Hadamard transforms) and hashed to the signed axis
nearest to it. Every table turns it differently. A query probes the axes nearest to it in each table, and every vector
found there is ranked by its exact inner product.

Vectors of unequal length get one more coordinate that makes them equally long, so the nearest axis follows the inner
product and not the angle alone. Of identical vectors only the smallest ids can be among the nearest, so only these are
indexed. Large cells are split, and their queries go to each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.session import ensure_checkpoint_dir, ship_package
from tidings.sources.tables import read_table

TABLES = 8
PROBES = 20
CELL_ROWS = 4096


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """The coordinates along both directions of each axis after the rotations of ``table``."""
    size = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng([7919, table, size])
    for _ in range(3):
        turned *= rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = turned.reshape(len(vectors), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(vectors), size)
            half *= 2
        turned /= np.sqrt(size)
    return np.concatenate([turned, -turned], 1)


def _matrix(column: pa.Array, longest: float) -> np.ndarray:
    """Equally long vectors as rows; shorter ones are lifted to the length ``longest`` where that is set."""
    x = np.asarray(column.flatten(), float).reshape(len(column), -1)
    if longest:
        x = np.column_stack([x, np.sqrt(np.maximum(0, longest - (x * x).sum(1)))])
    return x


def _ranked(cell: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest vectors of one cell for each query that probes it, by exact inner products."""
    asks, has = cell[cell["query"]], cell[~cell["query"]]
    out = [np.zeros((0, 3))]
    if len(asks) and len(has):
        ids, members = has["id"].to_numpy(), np.stack(has["vector"]).astype(float)
        for query, vector in zip(asks["id"], asks["vector"]):
            q = np.asarray(vector, float)
            rough = members @ q
            rough[ids == query] = -np.inf
            least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            near = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least))) & (ids != query)) if least > -np.inf else np.flatnonzero(ids != query)
            score = (members[near] * q).sum(1)  # the same order of additions in every cell
            best = np.lexsort((ids[near], -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat([x for x in out[1:]]) if len(out) > 1 else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """For each row of ``queries`` the k nearest other rows found in ``vectors``: query_id, rank, vec_id and score.

    Both tables have ``vec_id`` (whole numbers) and ``embedding`` (an array). Ties go to the smaller vec_id, and a
    query's own vec_id never answers it. A query probes more cells than ``probes`` where these hold fewer than k
    vectors, so it gets k answers whenever there are so many. Vectors that are null, all zero, or hold a null or
    non-finite component take no part, and vectors of different dimensions never meet. Repeated rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    number = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    usable = lambda rows: (
        rows.select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", number).alias("vector"))
        .withColumn("length", length)
        .filter(F.col("id").isNotNull() & (F.col("length") > 0) & (F.col("length") < float("inf")) & ~F.isnan("length"))
    )
    same = Window.partitionBy("vector").orderBy("id")
    indexed = usable(vectors).distinct().withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
    rows = indexed.select("id", "vector", "length", F.lit(False).alias("query")).unionByName(usable(queries).distinct().withColumn("query", F.lit(True))).checkpoint()
    low, high = rows.filter(~F.col("query")).agg(F.min("length"), F.max("length")).first()
    longest = high if high and low < high * (1 - 1e-5) else 0.0

    def hashed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, int, int, np.ndarray]]:
        """For each dimension and table: row numbers, which of them are queries, both numbers, and the axes."""
        sizes, query = np.asarray(batch.column(1).value_lengths()), np.asarray(batch.column(2).to_numpy(zero_copy_only=False))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            x = _matrix(batch.column(1).take(pa.array(at)), longest)
            if longest:
                x[query[at], -1] = 0  # a query keeps its direction
            for table in range(tables):
                yield at, query[at], int(size), table, signed_axes(x, table)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, query, size, table, axes in hashed(batch):
                cell, n = np.unique(axes[~query].argmax(1), return_counts=True)
                yield pa.RecordBatch.from_pydict({"size": np.full(len(n), size), "table": np.full(len(n), table), "axis": cell, "n": n})

    held = rows.select("id", "vector", "query")
    counts = held.mapInArrow(cells, "size long, table long, axis long, n long").groupBy("size", "table", "axis").agg(F.sum("n"))
    full = {(s, t, a): n for s, t, a, n in counts.collect()}  # two for each dimension and table at most

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, query, size, table, axes in hashed(batch):
                held_by = np.array([full.get((size, table, a), 0) for a in range(axes.shape[1])])
                parts = -(-held_by // CELL_ROWS)
                home = axes[~query].argmax(1)
                salt = at[~query] % np.maximum(1, parts[home])
                order = np.argsort(-axes[query], 1, kind="stable")
                before = np.cumsum(held_by[order], 1) - held_by[order]
                asks, nth = np.nonzero((np.arange(axes.shape[1]) < probes) | (before <= k))
                axis = order[asks, nth]
                copies = parts[axis]
                asks, part = np.repeat(asks, copies), np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                who = np.concatenate([at[~query], at[query][asks]])
                cell = np.concatenate([home, np.repeat(axis, copies)])
                for i in range(0, len(who), 20_000):
                    some = pa.array(who[i : i + 20_000])
                    keys = [np.full(len(some), size), np.full(len(some), table), cell[i : i + 20_000], np.concatenate([salt, part])[i : i + 20_000]]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, keys), *[batch.column(c).take(some) for c in range(3)]], names=["size", "table", "axis", "part", "id", "vector", "query"])

    spread = held.mapInArrow(dealt, "size long, table long, axis long, part long, id long, vector array<double>, query boolean")
    found = spread.groupBy("size", "table", "axis", "part").applyInPandas(lambda cell: _ranked(cell, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest stored vectors for every twentieth vector id."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
