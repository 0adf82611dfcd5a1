"""The trie of conversation prefixes: which openings conversations share, and what storing each once would save.

A node is a distinct sequence of first turns, told by two 64-bit hashes. Spark counts the conversations of every node.
What is summed over subtrees is summed by tables: a table takes whole conversations, gives each of their distinct prefixes
a slot by a minimal perfect hash, scatters the counts into flat arrays, and adds every slot to its parent's, deepest first.
A node's own counts enter one table only, that of the smallest conversation that holds it, so the sums of all tables add
up to those of the whole trie. Tables are bounded in size and none needs a whole subtree: an opening that a third of all
conversations share is spread over all of them.

Only ids, hashes and word counts of turns are moved; texts stay where they are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.bpe import PerfectHash
from tidings.llm.hashing import mixed, signed
from tidings.session import ensure_checkpoint_dir, ship_package

TABLE_ROWS = 500_000

_WORD = r"[^\x20\x09-\x0D]+"
_PREFIX = "conv_id long, depth long, x long, y long, words long, last boolean"
_PARTIAL = "table long, depth long, x long, y long, px long, py long, own boolean, n_children long, n_leaves long, saved_tokens long"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every prefix of the conversations, from turns in order; each conversation starts with its empty prefix."""
    conv, depth, sums, held = None, 0, [np.uint64(0)] * 2, None  # where the last batch stopped, and its last prefix
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, words = batch.column(0).to_numpy(), batch.column(3)
        fresh = np.concatenate([[ids[0] != conv], ids[1:] != ids[:-1]])
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))
        carried = (np.cumsum(fresh) == 0).astype(np.int64)  # rows that go on with the last batch's conversation
        turn = words.is_valid().to_numpy(zero_copy_only=False)
        count = np.cumsum(turn)
        at = count - (count - turn)[start] + carried * depth
        hashes = []
        for k in range(2):
            one = np.where(turn, mixed(batch.column(1 + k).fill_null(0).to_numpy().view(np.uint64) ^ mixed(at.astype(np.uint64) + np.uint64(k << 40))), np.uint64(0))
            total = np.cumsum(one, dtype=np.uint64)
            hashes.append(total - (total - one)[start] + carried.astype(np.uint64) * sums[k])
        conv, depth, sums = ids[-1], int(at[-1]), [h[-1] for h in hashes]
        # an empty prefix goes before the first row of each conversation; rows without a turn add none
        source = np.repeat(np.arange(len(ids)), fresh.astype(int) + turn)
        empty = np.zeros(len(source), bool)
        empty[(np.cumsum(fresh.astype(int) + turn) - fresh - turn)[fresh]] = True
        pick = lambda values: np.where(empty, np.zeros(1, values.dtype), values[source])
        columns = [ids[source], pick(at), *[pick(h).view(np.int64) for h in hashes], pick(words.fill_null(0).to_numpy())]
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held, columns)]
        if len(columns[0]):
            held = [c[-1:] for c in columns]
            yield _marked([c[:-1] for c in columns], columns[0][1:] != columns[0][:-1])
    if held is not None:
        yield _marked(held, np.ones(1, bool))


def _marked(columns: list[np.ndarray], last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(last)], names=["conv_id", "depth", "x", "y", "words", "last"])


def _table(number: int, conv: np.ndarray, depth: np.ndarray, x: np.ndarray, y: np.ndarray, own: np.ndarray, leaf: np.ndarray, saved: np.ndarray) -> pa.RecordBatch:
    """The subtree sums of whole conversations, given by their prefixes in order; ``own`` marks those counted here."""
    turn = 0
    while True:  # the two hashes as one key; another mix if two different prefixes get the same
        keys = mixed(x.view(np.uint64) + np.uint64(turn)) ^ y.view(np.uint64)
        distinct, first = np.unique(keys, return_index=True)
        slots = PerfectHash(distinct)
        slot = slots.slots(keys)
        entry = np.empty(len(distinct), np.int64)
        entry[slots.slots(distinct)] = first
        if (x[entry[slot]] == x).all() and (y[entry[slot]] == y).all():
            break
        turn += 1
    above = np.concatenate([[-1], slot[:-1]])
    above[depth == 0] = -1
    parent = above[entry]
    sums = np.zeros((3, len(entry)), np.int64)
    np.add.at(sums[0], above[own & (depth > 0)], 1)
    sums[1, slot[own]], sums[2, slot[own]] = leaf[own], saved[own]
    order = np.argsort(-depth[entry], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[entry][order])) + 1):
        if parent[level[0]] >= 0:
            for total in sums[1:]:
                np.add.at(total, parent[level], total[level])
    mine = np.zeros(len(entry), bool)
    mine[slot[own]] = True
    up = np.where(parent < 0, 0, entry[parent])
    columns = [np.full(len(entry), number), depth[entry], x[entry], y[entry], x[up], y[up], mine, *sums]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _PARTIAL.split(", ")])


def _tables(batches: Iterator[pa.RecordBatch], table_rows: int) -> Iterator[pa.RecordBatch]:
    """One table after another from prefixes in order, where the count of a node follows its prefix in one conversation."""
    number, parts, held, limit = TaskContext.get().partitionId() << 32, [], 0, table_rows
    for batch in batches:
        parts.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        held += batch.num_rows
        if held > limit:
            rows = [np.concatenate(c) for c in zip(*parts)]
            end = int(np.searchsorted(rows[0], rows[0][-1]))  # the last conversation may go on
            yield from _filled(number, [c[:end] for c in rows])
            number, parts, held = number + 1, [[c[end:] for c in rows]], held - end
            limit = max(table_rows, 2 * held)
    if held:
        yield from _filled(number, [np.concatenate(c) for c in zip(*parts)])


def _filled(number: int, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    conv, depth, x, y, counted, leaf, saved = columns
    if not len(conv):
        return
    own = np.concatenate([counted[1:], [False]])  # the next row counts this prefix
    leaf, saved = np.concatenate([leaf[1:], [0]]), np.concatenate([saved[1:], [0]])
    starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
    owns = np.repeat(np.add.reduceat(own.astype(int), starts) > 0, np.diff(np.append(starts, len(conv))))
    keep = ~counted & owns  # conversations that other ones cover add nothing
    if keep.any():
        yield _table(number, *(c[keep] for c in (conv, depth, x, y, own, leaf, saved)))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the conversations that end at each node, read in order and never held together."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple[int, int, str]] = []
    for node, ends in groupby(rows, lambda row: row[:2]):
        digest = hashlib.sha256(str(next(ends)[2]).encode())
        for _, _, conv in ends:
            digest.update(b",%d" % conv)
        out.append((*node, digest.hexdigest()))
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names=["x", "y", "ends_sha256"])
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names=["x", "y", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, table_rows: int = TABLE_ROWS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``. Turns go in the order of ``turn``, null
    first; turns of equal number go in a fixed order that their content gives. A null role or text is empty, and a repeated
    turn is one more turn. ``conversations`` may
    name further ``conv_id`` without any turn. Rows without a conv_id are left out; no conversation gives no node.

    ``conv_id`` is the smallest conversation that starts with the sequence and ``n_convs`` their number, ``depth`` the
    number of turns, ``parent_conv_id`` the conv_id of the node one turn up, ``n_children`` the nodes one turn down,
    ``n_leaves`` the nodes without children from here on, and ``saved_tokens`` the words that need not be stored again: for
    every node from here on, those of its last turn times the conversations after the first. ``ends_sha256`` digests the
    conversations that end here, in decimal and ascending order with commas between.
    """
    spark = turns.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(k), role, text).alias(c) for k, c in enumerate("ab")]
    id_ = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(id_, "turn", *hashes, F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(id_), allowMissingColumns=True)
    ordered = rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "a", "b")
    prefixes = ordered.select("conv_id", "a", "b", "words").mapInArrow(_prefixes, _PREFIX).checkpoint()
    nodes = prefixes.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("here")
    ).checkpoint()

    place = ["conv_id", "depth", "x", "y"]
    none = F.lit(0).cast("long")
    paths = prefixes.select(*place, F.lit(False).alias("counted"), none.alias("leaf"), none.alias("saved"))
    counts = nodes.select(*place, F.lit(True), (F.col("here") == F.col("n_convs")).cast("long"), (F.col("n_convs") - 1) * F.col("words"))
    dealt = paths.union(counts).repartition("conv_id").sortWithinPartitions("conv_id", "depth", "counted")
    partial = dealt.mapInArrow(lambda batches: _tables(batches, table_rows), _PARTIAL).checkpoint()

    # Each table asks once for the conv_id of a node, so a parent of very many nodes is not looked up by all of them.
    answers = partial.select("table", "x", "y").join(nodes.select("x", "y", F.col("conv_id").alias("parent_conv_id")), ["x", "y"])
    asked = partial.filter("own and depth > 0").select("table", F.col("x").alias("of_x"), F.col("y").alias("of_y"), F.col("px").alias("x"), F.col("py").alias("y"))
    parents = asked.join(answers, ["table", "x", "y"]).select(F.col("of_x").alias("x"), F.col("of_y").alias("y"), "parent_conv_id")
    last = prefixes.filter("last").select("x", "y", "conv_id").repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
    ends = last.mapInArrow(_end_digests, "x long, y long, ends_sha256 string")

    sums = ["n_children", "n_leaves", "saved_tokens"]
    parts = nodes.select(*place, "n_convs")
    for part in (partial.select("x", "y", *sums), parents, ends):
        parts = parts.unionByName(part, allowMissingColumns=True)
    single = ["conv_id", "depth", "parent_conv_id", "n_convs"]
    digest = F.coalesce(F.max("ends_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return parts.groupBy("x", "y").agg(*[F.max(c).alias(c) for c in single], *[F.sum(c).alias(c) for c in sums], digest).drop("x", "y")
