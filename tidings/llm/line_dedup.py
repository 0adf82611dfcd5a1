"""Line de-duplication: align overlapping documents pair by pair and delete their common blocks from the later one.

A line that several documents share leads each of them to the first that holds it. Rare and common lines alike cost
one link for each document, so no line is too frequent to be used. Each pair of documents found in this way is aligned
by patience diff on line hashes: lines that occur once in both anchor the alignment, the longest increasing run of
anchors is kept, and each anchor grows over equal neighbours.

An alignment leaves out blocks that stand in another order, and blocks that only a document without a link holds. These
are found by their shortest runs of lines that are long enough to go: each run that an earlier document holds is deleted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import ensure_checkpoint_dir, ship_package
from tidings.sources.tables import read_table

LEAST_CHARS = 40


def patience_blocks(early: list[int], late: list[int]) -> list[tuple[int, int]]:
    """The ranges of ``late`` that the alignment matches with ``early``, as (first line, end)."""
    blocks, todo = [], [(0, len(early), 0, len(late))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        if a >= a_end or b >= b_end:
            continue
        once = {line for line, n in Counter(early[a:a_end]).items() if n == 1}
        place = {early[i]: i for i in range(a, a_end) if early[i] in once}
        times = Counter(late[b:b_end])
        common = [(place[late[j]], j) for j in range(b, b_end) if late[j] in place and times[late[j]] == 1]
        if not common:
            start = b
            while a < a_end and b < b_end and early[a] == late[b]:
                a, b = a + 1, b + 1
            blocks += [(start, b)] if b > start else []
            end = b_end
            while a < a_end and b < b_end and early[a_end - 1] == late[b_end - 1]:
                a_end, b_end = a_end - 1, b_end - 1
            blocks += [(b_end, end)] if end > b_end else []
            continue
        tops: list[int] = []  # the smallest end of an increasing run, by its length
        runs: list[tuple] = []
        for i, j in common:
            n = bisect_left(tops, i)
            run = (i, j, runs[n - 1] if n else None)
            tops[n : n + 1], runs[n : n + 1] = [i], [run]
        run, anchors = runs[-1], []
        while run:
            anchors.append(run[:2])
            run = run[2]
        for i, j in reversed(anchors):
            if j < b:
                continue  # an earlier anchor grew over it
            first_i, first_j = i, j
            while first_i > a and first_j > b and early[first_i - 1] == late[first_j - 1]:
                first_i, first_j = first_i - 1, first_j - 1
            todo.append((a, first_i, b, first_j))
            a, b = i + 1, j + 1
            while a < a_end and b < b_end and early[a] == late[b]:
                a, b = a + 1, b + 1
            blocks.append((first_j, b))
        todo.append((a, a_end, b, b_end))
    return blocks


def shortest_runs(chars: list[int], least_chars: int) -> set[tuple[int, int]]:
    """The runs of lines (first line, end) that lose ``least_chars`` characters if their first or their last line is left out.

    For each line there is the shortest run that starts with it and the shortest that ends with it. Together they cover
    every line of every block that is long enough. Runs that start or end with an empty line are left out, as shorter ones do.
    """
    total = np.concatenate([[0], np.cumsum(chars)])
    ends = np.searchsorted(total, total[:-1] + least_chars)
    starts = np.searchsorted(total, total[1:] - least_chars, "right") - 1
    runs = {(i, int(end)) for i, end in enumerate(ends) if chars[i] and end <= len(chars)}
    return runs | {(int(start), i + 1) for i, start in enumerate(starts) if chars[i] and start >= 0}


def shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id`` and ``gone``: the numbers (from 0) of the lines that an earlier document makes redundant."""
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.xxhash64(F.trim(line)).alias("hash"), F.length(F.trim(line)).alias("chars")))
    held = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), lines.alias("lines"))
    held = held.dropDuplicates(["doc_id"]).checkpoint()
    single = held.select("doc_id", F.explode(F.array_distinct("lines")).alias("line")).filter("line.chars > 0").select("doc_id", "line.hash")
    first = single.groupBy("hash").agg(F.min("doc_id").alias("early"), F.max("doc_id").alias("last")).filter("early < last").drop("last")
    pairs = single.join(first, "hash").filter("doc_id > early").select("doc_id", "early").distinct()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = []
            for early, late, chars in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                total = np.concatenate([[0], np.cumsum(chars)])
                gone.append([n for start, end in patience_blocks(early, late) if total[end] - total[start] >= least_chars for n in range(start, end)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(gone, pa.list_(pa.int32()))], names=["doc_id", "gone"])

    early = held.select(F.col("doc_id").alias("early"), F.col("lines.hash").alias("before"))
    both = pairs.join(early, "early").join(held, "doc_id").select("doc_id", "before", F.col("lines.hash").alias("own"), F.col("lines.chars").alias("chars"))
    aligned = both.mapInArrow(align, "doc_id long, gone array<int>").select("doc_id", F.explode("gone").alias("line"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, own, chars in zip(*(column.to_pylist() for column in batch.columns)):
                runs = sorted(shortest_runs(chars, least_chars))
                columns = [[doc_id] * len(runs), [start for start, _ in runs], [own[start:end] for start, end in runs]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.list_(pa.int64())))], names=["doc_id", "start", "run"])

    runs = held.select("doc_id", "lines.hash", "lines.chars").mapInArrow(cut, "doc_id long, start int, run array<long>")
    runs = runs.select("doc_id", "start", F.size("run").alias("size"), F.xxhash64("run").alias("run"))
    holder = runs.groupBy("run").agg(F.min("doc_id").alias("early"), F.max("doc_id").alias("last")).filter("early < last").drop("last")
    again = runs.join(holder, "run").filter("doc_id > early").select("doc_id", F.explode(F.sequence("start", F.expr("start + size - 1"))).alias("line"))
    found = aligned.union(again)
    return found.groupBy("doc_id").agg(F.collect_set("line").alias("gone"))


def without_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with the common blocks deleted from ``text``, and all other columns as they were.

    Lines are compared without the blanks around them. A block goes if its lines have ``least_chars`` characters or
    more; of two documents the one with the larger doc_id loses it. Null texts stay null, a text that loses all its
    lines becomes empty, and rows without a doc_id are kept as they are. Rows that share a doc_id must share the text.
    """
    gone = shared_lines(docs, least_chars).select(F.col("doc_id").alias("of"), F.map_from_arrays("gone", "gone").alias("gone"))
    rows = docs.join(gone, docs["doc_id"] == gone["of"], "left")
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.map_contains_key(gone["gone"], i)), "\n")
    text = F.when(gone["gone"].isNull(), docs["text"]).otherwise(kept).alias("text")
    return rows.select(*[text if c == "text" else docs[f"`{c}`"] for c in docs.columns])


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document without the lines that align with earlier ones, and its number of lines before and after."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    kept = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return without_shared_lines(docs).select("doc_id", "n_lines", F.coalesce(kept, F.lit(0)).alias("n_kept"), "text")
