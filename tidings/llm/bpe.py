"""Byte-level BPE: encode texts to token ids and decode them again, by a public rank file.

Every match of the split pattern is looked up in two tiers. A minimal perfect hash over the vocabulary resolves
pieces that are tokens already; the others are merged pair by pair, lowest rank first, with a heap over a linked list
of their bytes. Pieces repeat a lot, so each Python worker remembers the ids of recent ones.

The rank file has one token a line: the token's bytes in base64, a blank, and its id. It is read once on Spark's
driver and sent to the executors, which need no file of their own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.hashing import mixed
from tidings.session import ship_package
from tidings.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The public split pattern that the rank file goes with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1_200_000
CHUNK_CHARS = 1 << 20

_PLACE = (1 << 40) - 1


def _keys(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, pieces), np.int64, len(pieces)).view(np.uint64)


class PerfectHash:
    """A minimal perfect hash: each of n distinct keys gets its own slot from 0 to n - 1.

    Level by level, keys that meet no other key in a bit array are placed there and the rest go on to the next level.
    A key's slot is the number of set bits before its own. Other keys get any slot or -1, so callers compare the entry.
    """

    def __init__(self, keys: np.ndarray, spread: float = 2.0):
        self.levels, before = [], 0
        while len(keys):
            size = max(64, int(len(keys) * spread))
            at = self._place(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append((alone, before + np.cumsum(alone) - 1))
            before += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, slot) in enumerate(self.levels):
            at = self._place(keys[left], level, len(alone))
            out[left[alone[at]]] = slot[at[alone[at]]]
            left = left[~alone[at]]
        return out


class BytePairCodec:
    """Encode and decode with one vocabulary; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = list(ranks)
        self._hash = PerfectHash(_keys(tokens))
        self._tokens: list[bytes] = [b""] * len(tokens)
        for slot, token in zip(self._hash.slots(_keys(tokens)), tokens):
            self._tokens[slot] = token
        self._bytes = {i: t for t, i in ranks.items()}
        self._single = [ranks[bytes([b])] for b in range(256)]
        self._joined = {
            (ranks[t[:i]], ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        self._split = regex.compile(PATTERN).findall
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Matches never cross a blank that a letter follows, so blanks cut off plain words without the slow pattern."""
        head, *words = text.split(" ")
        known, split = self._known, self._split
        if len(known) > REMEMBERED:
            known.clear()
        new = [w for w in set(words) if w not in known]
        if any(not w or w[0].isspace() for w in new):  # such blanks belong to runs, which are cut as a whole
            return list(chain.from_iterable(self._lookup(split(text))))
        cuts = [[" " + w] if w.isalpha() else split(" " + w) for w in new]
        start = split(head)
        ids = iter(self._lookup([*start, *chain.from_iterable(cuts)]))
        first = list(chain.from_iterable(islice(ids, len(start))))
        for word, cut in zip(new, cuts):
            known[word] = next(ids) if len(cut) == 1 else tuple(chain.from_iterable(islice(ids, len(cut))))
        first.extend(chain.from_iterable(map(known.__getitem__, words)))
        return first

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))

    def _lookup(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """The ids of each piece: its own where it is a token, else those of its merged bytes."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        slots = self._hash.slots(_keys(raw)).tolist()
        return [(self.ranks[p],) if s >= 0 and self._tokens[s] == p else self.merge(p) for p, s in zip(raw, slots)]

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Join the neighbours of lowest rank, leftmost first, until no two neighbours form a token."""
        joined, end = self._joined.get, len(data)
        part = [*map(self._single.__getitem__, data), -1]  # by a part's first byte: its id, which is its rank
        after, before = [*range(1, end + 2)], [*range(-1, end)]
        pair = [joined(p, -1) for p in zip(part, part[1:])]  # the rank of a part joined to the next, or -1
        heap = [r << 40 | i for i, r in enumerate(pair) if r >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            rank, i = top >> 40, top & _PLACE
            if pair[i] != rank:
                continue  # one of the two parts has been joined to another since
            gone = after[i]
            part[i], part[gone], pair[gone] = rank, -1, -1
            after[i] = j = after[gone]
            pair[i] = -1
            if j < end:
                before[j] = i
                if (r := joined((rank, part[j]), -1)) >= 0:
                    pair[i] = r
                    heappush(heap, r << 40 | i)
            if i:
                h = before[i]
                pair[h] = r = joined((part[h], rank), -1)
                if r >= 0:
                    heappush(heap, r << 40 | h)
        return tuple([p for p in part if p >= 0])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_CODECS: dict[str, BytePairCodec] = {}


def encoded(docs: DataFrame, rank_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row, ``ids`` (the text's token ids) and ``decoded`` (the bytes that they stand for).

    Texts are encoded whole; a null or empty text has no ids. Every input row gives one row, repeated rows too, and
    other columns than ``keep`` are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _CODECS.get(rank_file) or _CODECS.setdefault(rank_file, BytePairCodec(ranks.value))
        for batch in batches:
            texts, row = batch.column(len(keep)), 0
            while row < len(batch):
                ids, start, chars = [], row, 0
                while row < len(batch) and chars < CHUNK_CHARS:
                    text = texts[row].as_py() or ""
                    ids.append(np.array(codec.encode(text), np.int32))
                    chars, row = chars + len(text), row + 1
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                part = [batch.column(i).slice(start, row - start) for i in range(len(keep))]
                part.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
                part.append(pa.array([codec.decode(x.tolist()) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(part, names=[*keep, "ids", "decoded"])

    rows = docs.select(*keep, F.col("text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(encode, f"{kinds}, ids array<int>, decoded binary")


def token_digests(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` and ``decoded`` by the number of ids and SHA-256 digests of both."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    others = [c for c in rows.columns if c not in ("ids", "decoded")]
    return rows.select(*others, F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; ``TOKENIZER_DIR`` names the folder that holds the rank file."""
    docs = read_table(spark, folder, "documents")
    return token_digests(encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))
