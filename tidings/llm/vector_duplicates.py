"""Near-duplicate vectors: all pairs under one label by cosine, through products of 8-bit codes.

Unit vectors are rounded to 8-bit codes, and what the rounding of a vector took away is measured. These lengths bound the
error of every product of codes, so most pairs are surely below or surely above the threshold. Only the pairs in between
are computed again in double precision. The result is that of comparing all pairs in double precision.

The vectors of a label are dealt to blocks, and a task compares two blocks: a tile. A tile returns no pairs. It returns
the number of links of each of its vectors, and for each linked vector the smallest one that it reaches inside the tile, so
a large group of near copies takes no more room than its members. Identical vectors are compared as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.session import ensure_checkpoint_dir, ship_package
from tidings.sources.tables import read_table

THRESHOLD = 0.93
BLOCK_ROWS = 16384
STRIP_ROWS = 512
RECHECKED_PAIRS = 1 << 16
BROADCAST_LABELS = 100_000

_ROUNDING = 1e-9  # more than double precision loses in a product of unit vectors


class Codes:
    """Unit vectors as 8-bit codes, with the scale of each and the length of what rounding took away."""

    def __init__(self, units: np.ndarray):
        self.units = units
        self.scale = np.abs(units).max(1) / 127
        whole = np.rint(units / self.scale[:, None])
        self.error = np.linalg.norm(units - whole * self.scale[:, None], axis=1)
        self.codes = whole.astype(np.int8)

    def __getitem__(self, rows) -> Codes:
        part = object.__new__(Codes)
        part.units, part.scale, part.error, part.codes = self.units[rows], self.scale[rows], self.error[rows], self.codes[rows]
        return part


def linked(a: Codes, b: Codes, threshold: float) -> np.ndarray:
    """For each vector of ``a`` and of ``b`` whether their cosine reaches ``threshold``."""
    exact = np.float32 if a.codes.shape[1] * 127**2 < 1 << 24 else np.float64  # holds every product of codes exactly
    rough = (a.codes.astype(exact) @ b.codes.T.astype(exact)) * a.scale[:, None] * b.scale
    slack = a.error[:, None] * (1 + b.error) + (b.error + _ROUNDING)
    above = rough - slack >= threshold
    one, two = np.nonzero((rough + slack >= threshold) & ~above)
    for i in range(0, len(one), RECHECKED_PAIRS):
        r, c = one[i : i + RECHECKED_PAIRS], two[i : i + RECHECKED_PAIRS]
        above[r, c] = (a.units[r] * b.units[c]).sum(1) >= threshold
    return above


def _merge(root: np.ndarray, rows: np.ndarray, columns: np.ndarray, links: np.ndarray) -> None:
    """Let linked rows and columns have the same, smallest root."""
    while True:
        apart = links & (root[rows][:, None] != root[columns])
        at = np.flatnonzero(apart.any(1))
        if not len(at):
            return
        a, b = root[rows[at]], root[columns[apart[at].argmax(1)]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _tile(table: pa.Table, threshold: float) -> pa.Table:
    """``id``, ``links`` and ``least`` for the linked vectors of one tile."""
    ids, first = np.unique(table["id"].to_numpy(), return_index=True)
    table = table.take(first)
    vectors = np.asarray(table["vector"].combine_chunks().flatten(), float).reshape(len(ids), -1)
    vectors = vectors / np.abs(vectors).max(1)[:, None]  # keeps squares in range
    codes, copies, home = Codes(vectors / np.linalg.norm(vectors, axis=1)[:, None]), table["copies"].to_numpy(), table["home"].to_numpy()
    rows, columns = np.flatnonzero(home == table["a"][0].as_py()), np.flatnonzero(home == table["b"][0].as_py())
    same = table["a"][0] == table["b"][0]
    count, root, right = np.zeros(len(ids), np.int64), np.arange(len(ids)), codes[columns]
    for i in range(0, len(rows), STRIP_ROWS):
        strip = rows[i : i + STRIP_ROWS]
        links = linked(codes[strip], right, threshold)
        if same:
            links[np.arange(len(strip)), i + np.arange(len(strip))] = False
        else:
            count[columns] += copies[strip] @ links
        count[strip] += links @ copies[columns]
        _merge(root, strip, columns, links)
    at = np.flatnonzero(count)
    return pa.table({"id": ids[at], "links": count[at], "least": ids[root[at]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for each distinct vec_id that is not null.

    ``vectors`` has ``vec_id`` (whole numbers), ``embedding`` (an array) and ``label``. Two vectors are linked if their
    labels are equal and their cosine is at least ``threshold``; identical vectors always are. ``component_id`` is the
    smallest vec_id that links lead to, the vector's own if it has none. Vectors without a label, and those that are null,
    all zero, or hold a null or non-finite component, have no links; vectors of different dimensions never link. Of rows
    that repeat a vec_id one counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    largest = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(F.coalesce(x.cast("double"), F.lit(float("nan"))))))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector")).filter("id is not null")
    usable = (largest > 0) & (largest < float("inf"))  # NaN is greater than any number
    rows = rows.select("id", "vector", F.when(usable, F.col("label")).alias("label"), *[F.xxhash64(F.lit(k), F.size("vector"), "vector").alias(c) for k, c in enumerate("xy")])
    every = rows.groupBy("id").agg(F.min(F.struct("label", "x", "y")).alias("kind")).select("id", "kind.*").checkpoint()
    kind = ["label", "x", "y"]
    classes = every.filter("label is not null").groupBy(*kind).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    large = classes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")).filter("blocks > 1").checkpoint()
    few = large.count() <= BROADCAST_LABELS
    placed = classes.join(F.broadcast(large) if few else large, "label", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    held = rows.join(placed, ["id", *kind]).withColumn("home", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tiles = held.select("id", "label", "copies", "vector", "home", F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = tiles.withColumn("a", F.least("home", "other")).withColumn("b", F.greatest("home", "other")).drop("other")
    found = tiles.groupBy("label", "size", "a", "b").applyInArrow(lambda tile: _tile(tile, threshold), "id long, links long, least long").checkpoint()
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    ends = classes.join(links, "id", "left").join(joined, "id", "left").select(
        *kind, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    return every.join(ends, kind, "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )


def vector_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each stored vector, and whether it is the one of its group to keep."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
