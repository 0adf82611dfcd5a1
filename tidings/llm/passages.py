"""Substring de-duplication: remove passages of ``WINDOW`` words or more that an earlier document holds too.

Seed and extend. The seeds are winnowed anchors: in each window of 50 words the run of ``SEED`` words with the smallest
hash. Equal windows have equal anchors, so only text around anchors that several documents share can repeat. Every
stretch of text that owns such an anchor is extended both ways to whole windows:

* a stretch that an earlier document holds in full is a repeat as it stands, whatever the number of copies;
* one copy of each different stretch is compared window by window with the others at its anchor.

The repeated windows of a document are joined into maximal repeats and cut out. Documents are compared through counts
and minima for each hash, so a passage in a third of all documents costs no more than one row for each of them.

Texts are compressed before they are shuffled: each is moved twice, and makes up most of what is moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.hashing import prefix_sums, range_hashes, sequence_hashes, signed, word_slices
from tidings.session import ensure_checkpoint_dir, ship_package
from tidings.sources.tables import read_table

WINDOW = 50
SEED = 10


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def stretches(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: the row, the anchor, the first window and the number of windows."""
    count = np.maximum(0, np.diff(bounds) - window + 1)
    if not count.sum():
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    anchor = _smallest(sequence_hashes(words, SEED), window - SEED + 1)
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    anchor = anchor[bounds[row] + place]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    return row[first], anchor[first], place[first], np.diff(np.append(first, len(row)))


def _packed(texts: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed ``text``; a null stays null."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [compress(t.as_py().encode()) if t.is_valid else None for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "text"])

    return texts.mapInArrow(pack, "doc_id long, text binary")


def _unpacked(texts: pa.Array) -> Iterator[str]:
    """The texts of a compressed column, one at a time; a null is empty."""
    expand = zstandard.ZstdDecompressor().decompress
    return (expand(t.as_py()).decode() if t.is_valid else "" for t in texts)


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``ranges``: the (first word, end) of each stretch that a document with a smaller id holds too."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, bounds, words in word_slices(batch.column(1)):
                row, anchor, place, count = stretches(words, bounds, window)
                whole = range_hashes(prefix_sums(words), bounds[row] + place, count + window - 1)
                ids = batch.column(0).take(pa.array(first_row + row))
                yield pa.RecordBatch.from_arrays(
                    [ids, signed(anchor), signed(whole), pa.array(place.astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["doc_id", "anchor", "whole", "place", "n"],
                )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, bounds, words in word_slices(pa.array(_unpacked(batch.column(1)), pa.large_string())):
                open_ = batch.column(2).slice(first_row, len(bounds) - 1)
                row = np.repeat(np.arange(len(open_)), open_.value_lengths())
                place, n, anchor = (open_.flatten().field(f).to_numpy() for f in ("place", "n", "anchor"))
                at = np.repeat(place - np.cumsum(n) + n, n) + np.arange(n.sum())
                row = np.repeat(row, n)
                own = range_hashes(prefix_sums(words), bounds[row] + at, window)
                ids = batch.column(0).take(pa.array(first_row + row))
                part = [ids, pa.array(np.repeat(anchor, n)), signed(own), pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(part, names=["doc_id", "anchor", "whole", "place"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    found = texts.mapInArrow(anchors, "doc_id long, anchor long, whole long, place int, n int")
    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    shared = found.groupBy("anchor").agg(*ends).filter("first < last").select("anchor")
    held = found.join(shared, "anchor").checkpoint()
    kinds = held.groupBy("anchor", "whole").agg(*ends)
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    kinds = kinds.join(several, "anchor", "left").filter("first < last or kinds > 1")
    known = held.join(kinds, ["anchor", "whole"])
    copies = known.filter("doc_id > first").select("doc_id", "place", (F.col("place") + F.col("n") + window - 1).alias("end"))
    open_ = known.filter("doc_id = first and kinds > 1").groupBy("doc_id").agg(F.collect_list(F.struct("place", "n", "anchor")).alias("open"))
    single = _packed(texts).join(open_, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(windows, "doc_id long, anchor long, whole long, place int").checkpoint()
    earlier = single.groupBy("anchor", "whole").agg(*ends).filter("first < last")
    extended = single.join(earlier, ["anchor", "whole"]).filter("doc_id > first").select("doc_id", "place", (F.col("place") + window).alias("end"))
    ranges = copies.unionByName(extended).groupBy("doc_id").agg(F.collect_set(F.struct("place", "end")).alias("ranges"))
    return ranges


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words left, joined by single spaces.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a smaller doc_id; runs are
    judged on the input. Words lie between ASCII blanks and are compared as they are. Null and empty texts have no
    words; rows without a doc_id are kept whole and are nobody's earlier document. Rows that share a doc_id must share
    the text, and each is returned.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, ranges in zip(_unpacked(batch.column(1)), batch.column(2)):
                words = text.encode().split()
                total.append(len(words))
                if ranges.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    np.add.at(change, ranges.values.field("place").to_numpy(), 1)
                    np.add.at(change, ranges.values.field("end").to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    rows = _packed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).join(repeated_ranges(docs, window), "doc_id", "left")
    return rows.select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    rows = without_repeats(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
