"""Sort messages into topics by their words: k-means over sparse vectors that stay tables.

A message is one row for each of its terms, and a centre is one row for each term with a weight for every topic. Distances and
means are joins and sums over these rows, so neither the vocabulary nor a topic has to fit into one process. The search
starts from centres that a bounded sample of messages gives; from there on every step uses all messages.

The terms of a message stay together on one executor during the search. A step brings the centres to them, and only sums for each
term travel back; a vocabulary too large for that is joined by term instead.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import analysed_terms
from tidings.session import ensure_checkpoint_dir, kept

SAMPLE = 2000
RESTARTS = 8
# The search ends when a step moves fewer messages than this share to another topic.
SETTLED = 0.005
# Tables with one row for each term are sent to every executor up to this many terms (about 100 MB of centres).
BROADCAST_TERMS = 1_000_000
_KEY = ["id_chat", "id_message", "text"]


def _sample_centres(vectors: np.ndarray, topics: int, seed: int = 7) -> np.ndarray:
    """The best centres of several runs on a few unit vectors; fewer than ``topics`` if fewer vectors differ."""
    rng = np.random.default_rng(seed)
    best, least = vectors[:0], np.inf
    for _ in range(RESTARTS):
        centres = vectors[rng.integers(len(vectors), size=1)]
        while len(centres) < topics:  # far vectors are likelier to become centres
            far = np.maximum(0, 2 - 2 * (vectors @ centres.T).max(1))
            far[far < 1e-6] = 0
            if not far.any():
                break
            centres = np.vstack([centres, vectors[rng.choice(len(vectors), p=far / far.sum())]])
        before = None
        while True:
            distance = (centres**2).sum(1) - 2 * vectors @ centres.T
            nearest = distance.argmin(1)
            if before is not None and (nearest == before).all():
                break
            before = nearest
            centres = np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        if distance.min(1).sum() < least:
            best, least = centres, distance.min(1).sum()
    return best


def _search(vectors: DataFrame, topics: int, nearby: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame] | None:
    """``id, topic`` of every vector and the means ``t, c`` of the topics, both checkpointed; None without vectors."""
    spark = vectors.sparkSession
    chosen = vectors.select("id").distinct().orderBy(F.xxhash64("id")).limit(SAMPLE)
    sample = vectors.join(F.broadcast(chosen), "id", "left_semi").toPandas()
    if sample.empty:
        return None
    sampled_terms, column = np.unique(sample["t"], return_inverse=True)
    ids, row = np.unique(sample["id"], return_inverse=True)
    matrix = np.zeros((len(ids), len(sampled_terms)), np.float32)
    matrix[row, column] = sample["w"]
    start = _sample_centres(matrix, topics).astype(float)
    topics = len(start)
    centres = spark.createDataFrame([(int(t), c.tolist()) for t, c in zip(sampled_terms, start.T)], "t long, c array<double>")

    def nearest(centres: DataFrame) -> DataFrame:
        """``id`` and ``topic``: the nearest centre of every vector."""
        norms = centres.agg(*[F.sum(F.col("c")[k] ** 2) for k in range(topics)]).first()
        dots = vectors.join(nearby(centres), "t", "left").groupBy("id").agg(*[F.sum(F.col("w") * F.coalesce(F.col("c")[k], F.lit(0.0))).alias(f"dot{k}") for k in range(topics)])
        distance = F.array(*[F.lit(norms[k]) - 2 * F.col(f"dot{k}") for k in range(topics)])
        return dots.select("id", (F.array_position(distance, F.array_min(distance)) - 1).cast("int").alias("topic")).persist()

    placed = nearest(centres)
    while True:
        sizes = {r["topic"]: r["count"] for r in placed.groupBy("topic").count().collect()}  # one row for each topic
        sums = [F.sum(F.when(F.col("topic") == k, F.col("w") / sizes.get(k, 1)).otherwise(0.0)) for k in range(topics)]
        centres = vectors.join(placed.hint("shuffle_hash"), "id").groupBy("t").agg(F.array(*sums).alias("c")).checkpoint()
        again = nearest(centres)
        moved = again.join(placed.withColumnRenamed("topic", "before").hint("shuffle_hash"), "id").where("topic <> before").count()
        if moved <= SETTLED * sum(sizes.values()):
            break
        placed.unpersist()
        placed = again
    settled = placed.checkpoint()
    placed.unpersist()
    again.unpersist()
    return settled, centres


def message_topics(messages: DataFrame, topics: int = 10) -> DataFrame:
    """``id_chat, id_message, text`` of each distinct message with its ``topic`` (from 0) and the topic's ``label``.

    A term weighs the more, the fewer messages hold it; vectors have length 1. ``label`` is the term with the greatest weight in
    the mean of the topic's messages. Messages without terms, or only with terms that all messages hold, have no topic.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    distinct = messages.select(*_KEY).dropna().distinct()
    rows = distinct.select("*", F.monotonically_increasing_id().alias("id")).checkpoint()  # fixes the ids
    held = rows.select("id", F.explode(analysed_terms(F.col("text"))).alias("term"))
    total = rows.count()
    terms = held.groupBy("term").agg(F.log(F.lit(float(total)) / F.count(F.lit(1))).alias("weight")).where(F.col("weight") > 0)
    terms = terms.select("*", F.monotonically_increasing_id().alias("t")).checkpoint()
    nearby = F.broadcast if terms.count() <= BROADCAST_TERMS else lambda by_term: by_term
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("id")))
    weighted = held.join(nearby(terms), "term").select("id", "t", (F.col("weight") / length).alias("w"))
    with kept(weighted) as vectors:  # dealt out by id, which every step of the search relies on
        found = _search(vectors, topics, nearby)
    if found is None:
        return rows.select(*_KEY, F.lit(None).cast("int").alias("topic"), F.lit(None).cast("string").alias("label"))
    placed, centres = found

    heaviest = centres.join(nearby(terms), "t").select("term", F.posexplode("c").alias("topic", "share"))
    labels = heaviest.groupBy("topic").agg(F.min(F.struct(-F.col("share"), "term"))["term"].alias("label"))
    return rows.join(placed, "id", "left").join(F.broadcast(labels), "topic", "left").select(*_KEY, "topic", "label")
