"""Near-duplicate documents by word shingles: fast similarity sketches, banding, and exact verification.

A sketch fills its coordinates in rounds. Each round throws every shingle of a document into a bin by a new hash, and
a bin keeps the smallest value of the first round that reached it; after as many rounds as bins, each bin is reached
directly. All coordinates get filled, however small the set, and the share of equal coordinates is as concentrated
around the Jaccard similarity as for independent hash functions. Documents that agree in a whole band of coordinates
are compared by their full shingle sets.

With 60 bands of 8 coordinates, a pair of similarity 0.8 is missed with a chance of 2 in 100,000, and of the pairs that
share a common passage but have a similarity of 0.3, one in 250 is compared.

Groups of copies never become all their pairs. Equal sets are one class. In each band, classes are first compared with
the smallest of them only; those still in different components afterwards are compared with each other. Parity bitmaps
keep that from becoming a flood of full comparisons: a bit that differs between two bitmaps stands for at least one
shingle that only one of the sets holds, so a pair with too many such bits can't be similar enough and is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.llm.hashing import Words, mixed, prefix_sums, range_hashes, signed, word_slices
from tidings.session import ensure_checkpoint_dir, ship_package
from tidings.sources.tables import read_table

BANDS = 60
ROWS = 8
PARITY_WORDS = 8
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(slice_: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, sorted, and where each row's end; short texts are one shingle."""
    words = np.diff(slice_.bounds)
    count = np.where(words < size, np.minimum(words, 1), words - size + 1)
    row = np.repeat(np.arange(len(count)), count)
    ends = np.cumsum(count)
    start = slice_.bounds[row] + np.arange(len(row)) - (ends - count)[row]
    found = range_hashes(prefix_sums(slice_.hashes), start, np.minimum(words[row], size))
    for begin, end in zip(ends - count, ends):
        found[begin:end].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[fresh], np.concatenate([[0], np.cumsum(np.bincount(row[fresh], minlength=len(count)))])


def sketches(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` filled coordinates for each set; rows of empty sets stay blank."""
    out = np.full((len(bounds) - 1, size), _EMPTY)
    flat, row = out.reshape(-1), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for turn in range(2 * size):
        thrown = mixed(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, row * size + at, np.uint64(turn << 48) | (thrown & np.uint64(2**48 - 1)))
        short = (out == _EMPTY).any(1)[row]
        if not short.any():
            break
        shingles, row = shingles[short], row[short]
    return out


def parity_bitmaps(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, ``PARITY_WORDS`` integers whose bits say whether an odd number of its shingles fell on them."""
    out = np.zeros((len(bounds) - 1) * PARITY_WORDS, np.uint64)
    thrown = mixed(shingles)
    at = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * PARITY_WORDS + ((thrown >> np.uint64(6)) % np.uint64(PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(out, at, np.uint64(1) << (thrown & np.uint64(63)))
    return out


def _features(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, the set's size, two checksums that identify it, and one key for each band."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for slice_ in word_slices(batch.column(1), lower=True):
                found, bounds = shingle_sets(slice_, size)
                n = np.diff(bounds)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(found ^ np.uint64(k)))]) for k in (1, 2)]
                keys = mixed((sketches(found, bounds, bands * rows).reshape(-1, bands, rows) * weights).sum(2, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands), signed(keys.reshape(-1)))
                part = [batch.column(0).slice(slice_.first_row, len(n)), pa.array(n), *[signed(s[bounds[1:]] - s[bounds[:-1]]) for s in sums], lists]
                yield pa.RecordBatch.from_arrays(part, names=["doc_id", "n", "x", "y", "keys"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n long, x long, y long, keys array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_ in word_slices(batch.column(1), lower=True):
                found, bounds = shingle_sets(slice_, size)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), signed(found))
                ends = pa.array(np.arange(len(bounds), dtype=np.int32) * PARITY_WORDS)
                parity = pa.ListArray.from_arrays(ends, signed(parity_bitmaps(found, bounds)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(slice_.first_row, len(bounds) - 1), lists, parity], names=["id", "shingles", "parity"])

    return docs.select("doc_id", "text").mapInArrow(collect, "id long, shingles array<long>, parity array<long>")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each distinct doc_id that is not null.

    Words lie between ASCII blanks, with A-Z in lower case. Documents are linked where their sets of ``size``-word
    shingles share at least ``percent`` of their union; ``component_id`` is the smallest doc_id that links lead to, the
    document's own if it has none. A text of fewer words is one shingle. Null, empty and blank texts have no shingles and
    no links. Of rows that repeat a doc_id one counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    every = _features(texts, size, bands, rows).dropDuplicates(["doc_id"]).checkpoint()
    classes = every.filter("n > 0").groupBy("n", "x", "y").agg(F.min(F.struct("doc_id", "keys")).alias("least"))
    members = classes.select(F.col("least.doc_id").alias("id"), "n", F.posexplode("least.keys").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.min(F.struct("id", "n")).alias("hub"), F.count(F.lit(1)).alias("held")).filter("held > 1")
    near = members.join(shared.drop("held"), ["band", "key"]).checkpoint()
    sets = _sets(texts.join(near.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), size).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        both = pairs.distinct().join(a, "a").join(b, "b").select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("both"), (F.size("of_a") + F.size("of_b")).alias("sum"))
        return both.filter(F.col("both") * 100 >= percent * (F.col("sum") - F.col("both"))).select("a", "b")

    alike = lambda m, n: F.least(m, n) * 100 >= F.greatest(m, n) * percent  # else the larger set alone is too large
    stars = connected_components(linked(near.filter((F.col("id") != F.col("hub.id")) & alike(F.col("n"), F.col("hub.n"))).select(F.col("id").alias("a"), F.col("hub.id").alias("b"))))
    placed = near.join(stars, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = placed.groupBy("band", "key", "component").agg(F.count(F.lit(1)).alias("held"))
    split = counts.groupBy("band", "key").agg(F.max(F.struct("held", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    placed = placed.filter(F.col("id") != F.col("hub.id")).join(split.drop("parts"), ["band", "key"]).select("band", "key", "id", "n", "component", "main")
    placed = placed.join(sets.select("id", "parity"), "id").checkpoint()
    rest = placed.filter("component != main").select("band", "key", F.col("id").alias("a"), F.col("n").alias("m"), F.col("component").alias("part"), F.col("parity").alias("odd"))
    apart = sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("parity")[i])) for i in range(PARITY_WORDS))  # at most the shingles held by one alone
    close = apart * (100 + percent) <= (F.col("m") + F.col("n")) * (100 - percent)
    across = rest.join(placed, ["band", "key"]).filter((F.col("part") != F.col("component")) & alike(F.col("m"), F.col("n")) & close)
    more = linked(across.select(F.greatest("a", "id").alias("a"), F.least("a", "id").alias("b")))
    joined = connected_components(stars.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))
    of_class = classes.select("n", "x", "y", F.col("least.doc_id").alias("id")).join(joined, "id", "left")
    return every.join(of_class.select("n", "x", "y", F.coalesce("component", "id").alias("root")), ["n", "x", "y"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each stored document by word pairs, and whether it is the one of its group to keep."""
    found = near_duplicates(read_table(spark, folder, "documents"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
