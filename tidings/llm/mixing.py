"""Mix sources to target weights: draw documents from every source until it fills its share of the words.

Every source is cut into blocks by a hash of its documents, and each block is drawn whole, in a random order that a
seed fixes, until the source's target is reached; only the last block is drawn in part and only the last document of
it is cut. A source drawn more than once starts over, so no document repeats before all of its source was used. The
drawn blocks are dealt to the output shards by a splitting tree: at each node a multivariate hypergeometric draw
divides the exact number of blocks of every source between the two halves. Every shard is thus a random sample of the
mix, and shuffling inside each shard finishes the job without a global sort.

What the driver holds is one row for each block, ``BLOCKS`` for each source at most: the caller's weights name the
sources, so their number is small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.sources.tables import read_table

BLOCKS = 512
SHARDS = 64
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0

_BLANKS = "[\\x20\\x09-\\x0D]"
_PLAN = "source string, block int, source_size long, target double, draws array<struct<shard:int,words:long>>"


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; null and empty text have none."""
    pieces = F.size(F.split(text, f"{_BLANKS}+", -1))
    edges = (text.rlike(f"^{_BLANKS}") | (text == "")).cast("int") + text.rlike(f"{_BLANKS}\\z").cast("int")
    return F.coalesce(pieces - edges, F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Split ``share`` of all words by weight; a source stops at ``most`` times its size and the others take the rest."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, left = np.zeros(len(size)), share * size.sum()
    open_ = size > 0
    while open_.any() and left > 0:
        fair = np.where(open_, weight * left / weight[open_].sum(), 0)
        full = open_ & (fair >= most * size)
        if not full.any():
            return np.where(open_, fair, target)
        target[full] = most * size[full]
        left -= target[full].sum()
        open_ &= ~full
    return target


def split_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks out to ``shards`` of equal size: rows are shards, columns are sources."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_blocks(part, left, rng), split_blocks(quotas - part, shards - left, rng)])


def _draws(sizes: list[tuple[str | None, int, int]], weights, share, most, shards, seed) -> list[tuple]:
    """The plan: for each block of each source, the shards that take it and how many of its words (null: all)."""
    blocks: dict[str | None, dict[int, int]] = {}
    for source, block, words in sizes:
        blocks.setdefault(source, {})[block] = words
    sources = sorted(blocks, key=lambda s: (s is None, s or ""))
    totals = [sum(blocks[s].values()) for s in sources]
    targets = source_targets(totals, [weights[i % len(weights)] for i in range(len(sources))], share, most)
    rng = np.random.default_rng(seed)
    drawn = []
    for source, total, target in zip(sources, totals, targets):
        order, left, taken = rng.permutation(sorted(blocks[source])), round(target), []
        while left > 0 and total:
            for block in order:
                words = blocks[source][block]
                if left > 0 and words:
                    taken.append((int(block), None if words <= left else left))
                    left -= min(words, left)
        drawn.append(taken)
    quotas = split_blocks(np.array([len(d) for d in drawn], np.int64), shards, rng) if drawn else []
    plan = []
    for i, (source, total, target) in enumerate(zip(sources, totals, targets)):
        owners = rng.permutation(np.repeat(np.arange(shards), quotas[:, i]))
        by_block: dict[int, list] = {b: [] for b in blocks[source]}
        for (block, words), shard in zip(drawn[i], owners):
            by_block[block].append((int(shard), words))
        plan += [(source, block, total, float(target), draws) for block, draws in by_block.items()]
    return plan


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    shards: int = SHARDS,
    seed: int = 11,
) -> DataFrame:
    """One row for each document: ``row`` (its columns), ``size``, ``source_size``, ``target`` and ``draws``.

    ``draws`` lists the shards that take the document and the words each takes; it is empty for a document left out.
    ``weights`` go to the sources in code point order, a null source last, and repeat. ``share`` is the size of the
    mix over the size of all documents. Null or empty texts have size 0 and are never drawn. Repeated rows are
    separate documents. No rows in, no rows out.
    """
    sized = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        docs["source"].alias("source"),
        word_count(docs["text"]).alias("size"),
        F.xxhash64(docs["doc_id"], docs["text"], F.lit(seed)).alias("draw"),
    ).withColumn("block", F.pmod("draw", F.lit(BLOCKS)).cast("int"))
    totals = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).collect()
    plan = _draws(sorted(map(tuple, totals), key=repr), weights, share, most, shards, seed)
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, _PLAN).withColumnRenamed("source", "of").withColumnRenamed("block", "in"))
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).drop("of", "in")
    cut = F.exists("draws", lambda d: d["words"].isNotNull())
    before = F.sum("size").over(Window.partitionBy("source", "block").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1))
    room = lambda d: F.when(d["words"].isNull(), F.col("size")).otherwise(F.greatest(F.lit(0), F.least(F.col("size"), d["words"] - F.col("before"))))
    rows = dealt.filter(~cut).withColumn("before", F.lit(0).cast("long")).unionByName(dealt.filter(cut).withColumn("before", F.coalesce(before, F.lit(0))))
    draws = F.transform("draws", lambda d: F.struct(d["shard"].alias("shard"), room(d).alias("words")))
    return rows.select("row", "size", "source_size", "target", F.filter(draws, lambda d: d["words"] > 0).alias("draws"))


def mixed_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 11, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row for each draw, grouped by shard and shuffled inside it.

    A document drawn twice appears twice. A document drawn in part keeps its first words, joined by single spaces.
    """
    first = F.array_join(F.slice(F.filter(F.split("row.text", f"{_BLANKS}+", -1), lambda w: w != ""), 1, F.col("draw.words").cast("int")), " ")
    drawn = plan_mix(docs, shards=shards, seed=seed, **options).select("row", "size", F.explode("draws").alias("draw"))
    text = F.when(F.col("draw.words") < F.col("size"), first).otherwise(F.col("row.text"))
    return (
        drawn.select("row", text.alias("text"), F.col("draw.shard").alias("shard"), F.xxhash64("row.doc_id", "draw", F.lit(seed)).alias("place"))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "place")
        .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"])
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select("row.doc_id", "size", "source_size", "target", taken.alias("taken"))
