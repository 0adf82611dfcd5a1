"""Spelling variants: words of a corpus that differ by one letter, and the commoner spelling each of them leads to.

The vocabulary is held in a minimal acyclic acceptor, an automaton whose states merge wherever the same endings follow.
Composed with a transducer that makes exactly one edit, and with the acceptor again, it accepts the pairs of words that
are one edit apart. These pairs are enumerated without testing pairs that are not.

One edit leaves the first or the last half of the shorter word as it is. Words are therefore dealt by their halves, and
each half is one initial state: the automaton behind it holds what the words with this half have besides it. No task
needs the whole vocabulary, and a beginning that many words share is split by the length and half of each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import ensure_checkpoint_dir, ship_package

SHORTEST = 6
FEWEST = 5
RATIO = 5
COUNTER_WORDS = 500_000
ACCEPTOR_WORDS = 100_000

_NO_PAIRS = np.zeros((0, 2), np.int64)
_BOTH_EMPTY = np.zeros((1, 2), np.int64)


class Acceptor:
    """Minimal automata over sorted word lists, sharing all states that accept the same endings.

    The endings of a state are numbered in order, so a pair of them is a pair of numbers.
    """

    def __init__(self) -> None:
        self._known: dict[tuple, int] = {}
        self._arcs: list[dict[str, tuple[int, int]]] = []  # by letter: the next state and the endings before its own
        self._final: list[bool] = []
        self._size: list[int] = []
        self._common: dict[tuple[int, int], np.ndarray] = {}
        self._edited: dict[int, np.ndarray] = {}

    def add(self, words: list[str], low: int = 0, high: int | None = None, at: int = 0) -> int:
        """The state that accepts ``words[low:high]``, sorted and distinct, from their letter ``at`` on."""
        high = len(words) if high is None else high
        final = len(words[low]) == at
        arcs, i = {}, low + final
        while i < high:
            letter, j = words[i][at], i + 1
            while j < high and words[j][at] == letter:
                j += 1
            arcs[letter] = (self.add(words, i, j, at + 1), i - low)
            i = j
        kind = (final, *((letter, state) for letter, (state, _) in arcs.items()))
        if kind not in self._known:
            self._known[kind] = len(self._arcs)
            self._arcs.append(arcs)
            self._final.append(final)
            self._size.append(high - low)
        return self._known[kind]

    def _shared(self, p: int, q: int) -> np.ndarray:
        """The endings that both states accept, by their numbers in each: what is left to read after the edit."""
        if p == q:
            return np.repeat(np.arange(self._size[p]), 2).reshape(-1, 2)
        if (p, q) not in self._common:
            found = [_BOTH_EMPTY] if self._final[p] and self._final[q] else []
            for letter in self._arcs[p].keys() & self._arcs[q].keys():
                (one, i), (other, j) = self._arcs[p][letter], self._arcs[q][letter]
                found.append(self._shared(one, other) + (i, j))
            self._common[p, q] = np.concatenate(found) if found else _NO_PAIRS
        return self._common[p, q]

    def one_edit_apart(self, state: int) -> np.ndarray:
        """The pairs of endings of ``state`` that differ by one edit, each pair once.

        The edit is made where the two first differ: here, or behind one of the arcs.
        """
        if state not in self._edited:
            arcs, found = self._arcs[state], []
            for letter, (one, i) in arcs.items():
                found.append(self.one_edit_apart(one) + i)
                if self._final[state] and self._final[one]:  # the letter is added at the end
                    found.append(_BOTH_EMPTY + (0, i))
                for after in self._arcs[one].keys() & arcs.keys() - {letter}:  # the letter is added before another
                    (short, j), (long, k) = arcs[after], self._arcs[one][after]
                    found.append(self._shared(short, long) + (j, i + k))
                for other, (two, j) in arcs.items():  # the letter is replaced
                    if letter < other:
                        found.append(self._shared(one, two) + (i, j))
            found = [pairs for pairs in found if len(pairs)]
            self._edited[state] = np.concatenate(found) if found else _NO_PAIRS
        return self._edited[state]


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n``: every run of Latin letters in ``text`` of at least ``shortest`` letters that occurs ``fewest`` times.

    A-Z count as a-z; other capitals stay as they are. Null texts hold no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}").findall
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(runs((text.as_py() or "").encode().lower().decode()))
                if len(held) > COUNTER_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= fewest)


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has any: ``n_near``, the number of words one edit away, and ``best``, the one of largest n.

    ``words`` has distinct ``word`` and ``n``. ``best`` holds ``-n`` and the word; ties go to the first in code-point order.
    """
    size = F.char_length("word")
    keys = []
    for shorter in (size, size - 1):  # the length of the shorter word of a pair
        half = F.floor(shorter / 2).cast("int")
        rest = shorter - half
        keys.append(F.struct(shorter.alias("shorter"), F.lit(False).alias("ends"), F.substr("word", F.lit(1), half).alias("half"), F.substr("word", half + 1).alias("other")))
        keys.append(F.struct(shorter.alias("shorter"), F.lit(True).alias("ends"), F.substr("word", size - rest + 1).alias("half"), F.substr("word", F.lit(1), size - rest).alias("other")))
    by_half = ["shorter", "ends", "half"]
    dealt = words.select("n", F.explode(F.array(*keys)).alias("key")).select("key.*", "n")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor, held = Acceptor(), 0
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (shorter, ends, half), group in groupby(rows, itemgetter(0, 1, 2)):
            others, counts = zip(*((row[3], row[4]) for row in group))
            if len(others) == 1:
                continue
            held += len(others)
            if held > ACCEPTOR_WORDS:
                acceptor, held = Acceptor(), len(others)
            one, two = acceptor.one_edit_apart(acceptor.add(others)).T
            size = np.fromiter(map(len, others), int, len(others)) + len(half)
            fits = np.minimum(size[one], size[two]) == shorter
            if ends:  # words that also begin alike meet by their beginnings
                start = np.array([(o + half)[: shorter // 2] for o in others])
                fits &= start[one] != start[two]
            one, two = np.concatenate([one[fits], two[fits]]), np.concatenate([two[fits], one[fits]])
            if not len(one):
                continue
            words = [o + half if ends else half + o for o in others]
            order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
            place = np.empty(len(words), int)
            place[order] = np.arange(len(words))
            first = np.full(len(words), len(words))
            np.minimum.at(first, one, place[two])
            near = np.bincount(one, minlength=len(words))
            at = np.flatnonzero(near)
            best = [order[i] for i in first[at]]
            columns = [[words[i] for i in at], near[at], [-counts[i] for i in best], [words[i] for i in best]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "near", "minus_n", "form"])

    spread = dealt.repartition(*by_half).sortWithinPartitions(*by_half, "other")
    found = spread.mapInArrow(pairs, "word string, near long, minus_n long, form string")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best"))


def spelling_forms(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, ratio: int = RATIO) -> DataFrame:
    """Every word of ``text`` with the commoner spelling it leads to: word, form, root, n, n_near and form_n.

    Words are counted as in :func:`word_counts`. ``form`` is the near word of largest n if that is at least ``ratio``
    times the word's own n, else null; ``root`` is where the forms lead to in the end, the word itself without a form.
    Other columns are ignored; an empty table gives no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    words = word_counts(docs, shortest, fewest).checkpoint()
    common = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.minus_n")).alias("form_n")
    ).checkpoint()
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the way; every form is several times as frequent, so ways are short
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = further.select("word", "root")
        if further.filter("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
