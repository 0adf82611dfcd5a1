"""Find secrets in texts: three fixed patterns, and novel strings beside words that announce a secret.

The patterns give the ``assign``, ``access`` and ``hex`` spans. The ``novel`` spans come from compression: zstandard is
primed with common identifiers, and each candidate is measured by the bytes that it adds to its compressed
surroundings. Names, paths and words from nearby cost little; random keys cost about as many bytes as they have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import ship_package
from tidings.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
AROUND = 200
NEAR = 60
NOVELTY = 0.75
PART = 64

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Long strings, and the short last line of a key block.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}|(?<=\n)[A-Za-z0-9+/=]+(?=\r?\n-----END)")
# Words that announce a secret in code, settings, headers and logs.
_SENSITIVE = re.compile(r"passw|secret|token|credential|authorization|bearer|signature|(?:api|private|access)[\x20_-]?key|client[\x20_-]?id")
# What may stand between the parts of one secret, such as line ends, quotes and dots.
_JOINT = re.compile(r"[^A-Za-z0-9]{0,12}")
# Identifiers that are common in code and settings, so that they do not count as novel.
_IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0123456789abcdef 1234567890 "
    "https://www.example.com/index.html http://localhost:8080/api/v1/users application/json charset=utf-8 "
    "username password secret token api_key access_key private_key client_id client_secret credential authorization "
    "bearer signature session_id request_id timestamp created_at updated_at configuration environment development "
    "production staging database connection_string timeout_seconds max_retries default_value description version "
    "string integer boolean function return import public static void class interface self this null true false "
    "your_api_key_here changeme placeholder example xxxxxxxxxxxxxxxxxxxxxxxx 00000000000000000000 "
    "January February March April May June July August September October November December 2020 2021 2022 2023 2024"
).encode()
# Plain prose that fills up short surroundings, so that the letters of ordinary words are cheap there as well.
_PROSE = (
    "When the rain had stopped, people went back to their gardens and looked at what was left of the old wall. Nobody could "
    "say how long it had been there, but most of them thought that a mason from another village built it for his brother. "
    "In summer children used to climb over it, quickly and without noise, to pick a few plums; later the whole family would "
    "sit down by the river, share bread and cheese, and tell each other stories until night fell."
).encode()


class NoveltyMeter:
    """Compressed bytes that a string adds to its surroundings, for each byte of the string."""

    def __init__(self) -> None:
        primer = zstandard.ZstdCompressionDict(_IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._size = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False, write_dict_id=False)

    def __call__(self, text: str, start: int, end: int, first: int, last: int) -> float:
        """The novelty of text[start:end] in the surroundings of text[first:last], the whole secret that it is a part of.

        Random strings make their like cheaper, so long ones are measured in parts, each without the others.
        """
        around = (text[max(0, first - AROUND) : first] + text[last : last + AROUND]).encode("utf-8", "replace")
        around = _PROSE[: max(0, 2 * AROUND - len(around))] + around
        plain = len(self._size.compress(around))
        parts = [text[i : min(i + PART, end)].encode() for i in range(start, end, PART)]
        return sum(len(self._size.compress(around + part)) - plain for part in parts) / (end - start)


def find_secrets(text: str, novelty: NoveltyMeter) -> list[tuple[int, int, int]]:
    """Spans (start, number of the kind, end) in code points, in order; one kind's spans never overlap."""
    low = text.lower()
    found = []
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if _SENSITIVE.search(low):
        fixed, groups = sorted((start, end) for start, _, end in found), []
        for m in _CANDIDATE.finditer(text):
            if groups and _JOINT.fullmatch(text, groups[-1][-1][1], m.start()):
                groups[-1].append(m.span())
            elif _SENSITIVE.search(text[max(0, m.start() - NEAR) : m.start()].lower()):
                groups.append([m.span()])
        for group in groups:
            for start, end in group:
                known = any(s < end and start < e for s, e in fixed)
                if not known and novelty(text, start, end, group[0][0], group[-1][1]) >= NOVELTY:
                    found.append((start, 3, end))
    return sorted(found)


def with_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row.

    Spans are in code points with the end exclusive, ordered by start and then as in ``KINDS``. Null and empty texts
    have none. Repeated rows are each scanned.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = NoveltyMeter()
        for batch in batches:
            found = [[(KINDS[k], s, e) for s, k, e in find_secrets(t.as_py() or "", novelty)] for t in batch.column(1)]
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "secrets"])

    of = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {of}, secrets array<struct<kind:string,start:int,end:int>>")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the number of secrets of each fixed pattern, a digest of their spans, and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return with_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
