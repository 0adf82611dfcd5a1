"""Language identification by cross-parsing entropy.

A suffix automaton of sample text is built for every language. A text is parsed greedily into the longest phrases that
occur in the sample; the language whose sample needs the fewest phrases for each letter describes the text best.

The samples are bounded: ``SAMPLE_DOCS`` labelled documents and ``SAMPLE_CHARS`` letters for each language at most. The
automata are stored as transition tables, so that numpy parses thousands of pieces of text side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.session import ship_package
from tidings.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_DOCS = 64
SAMPLE_CHARS = 24_000
ALL_SAMPLES = 600_000
LETTERS = 40
OTHERS = 8
PIECE = 512
SLICE_CHARS = 1 << 20

_WIDTH = 1 + LETTERS + OTHERS + 1  # gap, frequent letters, groups of other letters, padding


def letter_codes(samples: list[str]) -> np.ndarray:
    """A small code for every code point: 0 for what is no letter, else one of the frequent letters or a group."""
    common = Counter(c for text in samples for c in text.lower() if c.isalpha() and ord(c) < 0x10000)
    rank = {c: i + 1 for i, (c, _) in enumerate(sorted(common.items(), key=lambda x: (-x[1], x[0]))[:LETTERS])}
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()[0]
            codes[point] = rank.get(low) or 1 + LETTERS + ord(low) % OTHERS
    return codes


def encode_texts(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all texts in a row, with each run of other characters as one gap, and where each text ends."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    coded = codes[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum(lengths)
    keep = coded > 0
    keep[1:] |= coded[:-1] > 0
    first = ends - lengths
    first = first[first < len(coded)]
    keep[first] = coded[first] > 0
    return coded[keep], np.concatenate([[0], np.cumsum(keep)])[ends]


def transition_table(sample: np.ndarray) -> np.ndarray:
    """The suffix automaton of ``sample`` as one flat table over (state, code).

    An entry is the offset of the next state; where the phrase ends it is the complement of the offset reached by
    starting a new phrase with this code.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in sample.tolist():
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in follow[state]:
            follow[state][code] = new
            state = link[state]
        if state >= 0:
            target = follow[state][code]
            if length[state] + 1 != length[target]:
                twin = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and follow[state].get(code) == target:
                    follow[state][code] = twin
                    state = link[state]
                link[target] = twin
                target = twin
            link[new] = target
        last = new
    table = np.zeros((len(follow), _WIDTH), np.int32)
    for code, state in follow[0].items():
        table[0, code] = state * _WIDTH
    table[:] = ~table[0]
    for state, moves in enumerate(follow):
        table[state, list(moves)] = np.fromiter(moves.values(), np.int32, len(moves)) * _WIDTH
    table[:, -1] = 0  # padding ends the text without a phrase
    return table.ravel()


def phrase_counts(coded: np.ndarray, ends: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The phrases that each text needs by each table; texts are parsed in pieces of ``PIECE`` codes."""
    starts = np.concatenate([[0], ends[:-1]])
    pieces = -(-(ends - starts) // PIECE)
    owner = np.repeat(np.arange(len(ends)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = starts[owner] + nth * PIECE
    size = np.minimum(ends[owner] - begin, PIECE)
    order = np.argsort(-size, kind="stable")
    begin, size, owner = begin[order], size[order], owner[order]
    out = np.zeros((len(ends), len(tables)))
    alive = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
    states = [np.zeros(len(begin), np.int32) for _ in tables]
    counts = [np.zeros(len(begin), np.int32) for _ in tables]
    for step, n in enumerate(alive):
        codes = coded[begin[:n] + step]
        for table, state, count in zip(tables, states, counts):
            reached = table[state[:n] + codes]
            ended = reached >> 31
            count[:n] -= ended
            state[:n] = reached ^ ended
    for i, count in enumerate(counts):
        out[:, i] = np.bincount(owner, count + (size > 0), len(ends))
    return out


def language_samples(docs: DataFrame) -> dict[str, list[str]]:
    """Some documents of each language, chosen by a hash of their ids: the same ones in every run."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("lang", "doc_id").withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= SAMPLE_DOCS)
    rows = labelled.join(chosen.select("lang", "doc_id", "nth"), ["lang", "doc_id"]).select("lang", "nth", F.substring("text", 1, SAMPLE_CHARS // 8)).distinct().collect()
    samples: dict[str, list[str]] = {}
    for lang, _, text in sorted(rows):
        samples.setdefault(lang, []).append(text)
    return samples


def identified(docs: DataFrame, labelled: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row of ``docs``, with ``lang_pred`` and ``score``, learned from ``labelled``.

    ``lang_pred`` is one of the languages in ``labelled``, or ``und`` with score 0 where a text is null or has no
    letter. The score is the phrases of the runner-up as a share of both: 0.5 for a tie, which goes to the language
    first in the alphabet, and 1 where only one language is known. Without labelled rows every text is ``und``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    samples = language_samples(labelled)
    names = sorted(samples)
    codes = letter_codes([t for n in names for t in samples[n]])
    room = min(SAMPLE_CHARS, ALL_SAMPLES // max(1, len(names)))
    tables = [transition_table(encode_texts([t + "\n" for t in samples[n]], codes)[0][:room]) for n in names]
    model = spark.sparkContext.broadcast((names, codes, tables))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, codes, tables = model.value
        for batch in batches:
            row = 0
            while row < len(batch):
                start, texts, chars = row, [], 0
                while row < len(batch) and chars < SLICE_CHARS:
                    texts.append(batch.column(len(keep))[row].as_py() or "")
                    chars, row = chars + len(texts[-1]), row + 1
                coded, ends = encode_texts(texts, codes)
                letters = np.concatenate([[0], np.cumsum(coded > 0)])
                known = letters[ends] > letters[np.concatenate([[0], ends[:-1]])]
                need = phrase_counts(coded, ends, tables) if names else np.zeros((len(texts), 0))
                picked = need.argmin(1) if names else np.zeros(len(texts), int)
                two = np.sort(need, 1)[:, :2]
                score = two[:, 1] / np.maximum(two.sum(1), 1) if len(names) > 1 else np.full(len(texts), float(bool(names)))
                known &= bool(names)
                part = [batch.column(i).slice(start, row - start) for i in range(len(keep))]
                part.append(pa.array([names[p] if k else UNKNOWN for p, k in zip(picked, known)], pa.string()))
                part.append(pa.array(np.where(known, score, 0.0)))
                yield pa.RecordBatch.from_arrays(part, names=[*keep, "lang_pred", "score"])

    rows = docs.select(*keep, "text")
    found = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return rows.mapInArrow(identify, T.StructType(rows.schema.fields[:-1] + found))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them, chosen by a checksum of their ids, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return identified(docs, docs.filter(~F.col("held_out")), ("doc_id", "held_out"))
