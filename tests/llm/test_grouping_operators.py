"""Spelling variants, near-duplicate vectors and the prefix trie against plain versions of themselves, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidings.llm.prefix_trie import prefix_trie
from tidings.llm.spellings import Acceptor, near_words, spelling_forms
from tidings.llm.vector_duplicates import Codes, linked, near_duplicate_vectors


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_forms(texts: list, shortest: int, fewest: int) -> dict:
    upper = re.compile("[A-Z]")
    counts = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", upper.sub(lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= fewest}
    near = {w: sorted((v for v in n if one_edit_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: vs[0] if vs and n[vs[0]] >= 5 * n[w] else None for w, vs in near.items()}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def test_endings_one_edit_apart():
    words = sorted({"".join(random.Random(i).choices("ab", k=i % 6)) for i in range(300)})
    acceptor = Acceptor()
    found = [(words[i], words[j]) for i, j in acceptor.one_edit_apart(acceptor.add(words))]
    pairs = {frozenset((a, b)) for a in words for b in words if a != b and one_edit_apart(a, b)}
    assert len(found) == len(pairs) and {frozenset(p) for p in found} == pairs


def test_spelling_forms(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("aeinorsté", k=rng.randint(5, 11))) for _ in range(40)]
    words = []
    for i, stem in enumerate(stems):
        spoilt = stem[: i % 5] + "x" + stem[i % 5 + 1 :]
        words += [stem] * 60 + [spoilt.upper()] * 10 + [spoilt[:-1]] * 2 + [stem[::-1]] * (i % 4)
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) + "...\n" for i in range(0, len(words), 50)] + [None, "", "÷×÷×÷×", "É" * 2000, "日本語"]
    docs = spark.createDataFrame([(t, -1, "other") for t in texts], "text string, n int, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(docs, fewest=2).collect()}
    assert found == plain_forms(texts, 6, 2) and any(f[0] and f[0] != f[1] for f in found.values())
    assert spelling_forms(docs.limit(0)).count() == 0


def test_crowded_beginning(spark):
    """Many words with one beginning, and ties between them."""
    words = sorted({"gemein" + "".join(random.Random(i).choices("abc", k=i % 5)) for i in range(400)})
    rows = [(w, 7 + i % 3) for i, w in enumerate(words)]
    n = dict(rows)
    expected = {}
    for w in words:
        near = [v for v in words if one_edit_apart(w, v)]
        if near:
            expected[w] = (len(near), min((-n[v], v) for v in near))
    found = near_words(spark.createDataFrame(rows, "word string, n long"))
    assert {r.word: (r.n_near, tuple(r.best)) for r in found.collect()} == expected


def plain_groups(rows: list, threshold: float) -> dict:
    usable = {}
    for vec_id, vector, label in rows:
        x = np.array([np.nan if v is None else v for v in vector or []], float)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            usable[vec_id] = (label, x / np.linalg.norm(x))
    near = {i: [j for j in usable if j != i and usable[i][0] == usable[j][0] and len(usable[i][1]) == len(usable[j][1]) and usable[i][1] @ usable[j][1] >= threshold] for i in usable}
    out = {}
    for vec_id, *_ in rows:
        seen, todo = {vec_id}, [vec_id]
        while todo:
            fresh = set(near.get(todo.pop(), ())) - seen
            seen |= fresh
            todo += fresh
        out[vec_id] = (len(near.get(vec_id, ())), min(seen))
    return out


@pytest.mark.parametrize("block_rows", [16384, 40])
def test_near_duplicate_vectors(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(240):
        vector = centres[rng.integers(12)] + rng.normal(size=16) * rng.choice([0.05, 0.3])
        rows.append([i * 7 % 240, (vector * rng.choice([1, 1e3])).tolist(), int(rng.choice([1, 1, 2]))])
    rows[:30] = [[r[0], rows[0][1], 1] for r in rows[:30]]  # exact copies
    rows[50][2], rows[51][1], rows[52][1], rows[53][1] = None, None, [0.0] * 16, []
    rows[54][1], rows[55][1], rows[56][1] = [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [float("nan")] + [1.0] * 15
    rows[57][1], rows[58][1] = [1.0, 2.0], [1.0, 2.1]
    table = spark.createDataFrame([(*r, 0, "other") for r in rows + rows[:5]], "vec_id long, embedding array<double>, label int, id int, x string")
    found = near_duplicate_vectors(table, block_rows=block_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_groups(rows, 0.93) and len(found) == len(rows)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_codes_decide_like_double_precision():
    """Pairs on both sides of the threshold, most of them nearer to it than the codes can tell."""
    rng = np.random.default_rng(8)
    base = rng.normal(size=(50, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    off = rng.normal(size=(50, 64))
    off -= (off * base).sum(1)[:, None] * base
    off /= np.linalg.norm(off, axis=1)[:, None]
    cosine = 0.93 + rng.normal(size=(50, 1)) * 1e-3
    other = cosine * base + np.sqrt(1 - cosine**2) * off
    assert (linked(Codes(base), Codes(other), 0.93) == (np.stack([(base * o).sum(1) for o in other], 1) >= 0.93)).all()


def plain_trie(conversations: dict) -> dict:
    """By sequence of turns: all columns of its node."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members[conversations[conv][:d]].append(conv)
        ends[conversations[conv]].append(conv)
    out = []
    for node in members:
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:-1] == m for o in below if o)]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children), len(leaves), saved, digest))
    return sorted(out, key=str)


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("table_rows, batch", [(500_000, 10_000), (20, 7)])
def test_prefix_trie(spark, table_rows, batch):
    rng = random.Random(11)
    talks = {c: tuple((rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no", "", "one two\tthree"])) for _ in range(rng.choice([0, 1, 2, 3, 5, 40]))) for c in range(90)}
    for copy in range(90, 130):  # one conversation many times, and a longer one with the same start
        talks[copy] = talks[7]
    talks[130] = talks[7] + (("user", "more"),)
    rows = [(c, t if t else None, None if t % 2 else "x", role or None, text or None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "x", "user", "of no conversation"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, depth string, role string, text string")
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = prefix_trie(turns, every, table_rows).select(COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found), key=str) == plain_trie(talks)


def test_prefix_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    assert [tuple(r)[:2] for r in prefix_trie(turns, spark.createDataFrame([(4,)], "conv_id long")).select(COLUMNS).collect()] == [(4, 0)]
