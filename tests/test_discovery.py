"""Search, digests, topics, index names, exports and repeated merges, on small made-up rows and against plain versions."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.test_streaming import rows
from tidings.functions.text import STOP_WORDS
from tidings.operators.digest import chat_digest
from tidings.operators.search import search, write_search_index
from tidings.operators import topics
from tidings.operators.topics import message_topics
from tidings.schemas import INDEX_SCHEMA
from tidings.sources.tables import read_index, read_table


def terms(text):
    return [w for w in (text or "").lower().split() if w not in STOP_WORDS]


def test_search_ranks_like_the_formula(spark, scratch_dir):
    texts = ["Friday plans", "friday friday FRIDAY", "plans for the week " + "more " * 30, "nothing", "the", "", None, "Friday plans"]
    stored = [(1 if i % 2 else None, i if i < 7 else 0, t) for i, t in enumerate(texts)]
    write_search_index(spark.createDataFrame(stored, "id_chat long, id_message int, text string"), scratch_dir)
    words = [terms(t) for t in texts if terms(t)]
    mean = sum(map(len, words)) / len(words)

    def score(text):
        total = 0
        for word in {"friday", "plans"}:
            held, n = sum(word in w for w in words), terms(text).count(word)
            total += math.log(1 + (len(words) - held + 0.5) / (held + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len(terms(text)) / mean))
        return total

    expected = sorted(((c, m, t, round(score(t), 9)) for c, m, t in stored if {"friday", "plans"} & set(terms(t))), key=repr)
    found = search(spark, scratch_dir, "the PLANS, friday plans!").collect()
    assert sorted(((*r[:3], round(r.score, 9)) for r in found), key=repr) == expected
    assert search(spark, scratch_dir, "absent").count() == 0 and search(spark, scratch_dir, "the ...").count() == 0


def index_rows(spark, messages):
    """Index rows from ``(id_chat, id_message, text, Summary, hour)``; hours count from a summer midnight in UTC."""
    start = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    made = [(m, t, None, "c", c, "x", s, 1, 1, None if h is None else start + dt.timedelta(hours=h), None) for c, m, t, s, h in messages]
    return spark.createDataFrame(made, INDEX_SCHEMA)


def test_digest_counts_shared_terms(spark):
    vocabulary = ["alpha", "beta", "gamma", "delta", "the"]
    messages = [(i % 2, i, "t", " ".join(vocabulary[j] for j in range(5) if (i * 7 >> j) & 1), i % 40) for i in range(60)]
    messages += [(1, 90, None, "alpha beta", 1), (1, 91, "", "alpha beta", 1), (None, 92, "t", "alpha", 1), (1, 93, "t", "alpha", None), (7, 94, "t", "alone", 3)]
    days = defaultdict(dict)
    for chat, _, text, summary, hour in messages:
        if chat is not None and hour is not None and text and terms(summary):
            day = dt.date(2024, 7, 1) + dt.timedelta(days=(hour + 2) // 24)  # Rome is two hours ahead
            first = days[day, chat].get(summary, hour)
            days[day, chat][summary] = min(first, hour)
    expected = []
    for (day, chat), found in days.items():
        held = Counter(w for s in found for w in set(terms(s)))
        best = sorted((-sum(held[w] - 1 for w in set(terms(s))), hour, s) for s, hour in found.items())[:3]
        expected += [(day, chat, i + 1, s, -score) for i, (score, _, s) in enumerate(best)]
    got = chat_digest(index_rows(spark, messages)).select("day", "id_chat", "rank", "Summary", "score").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_topics_are_settled_and_tight(spark, sf001):
    index = read_index(spark, sf001)
    found = message_topics(index).collect()
    assert len(found) == index.select("id_chat", "id_message", "text").dropna().distinct().count()
    from tidings.functions.text import analysed_terms

    words = {r.text: r.terms for r in index.select("text", analysed_terms(F.col("text")).alias("terms")).dropna().distinct().collect()}
    held = Counter(w for r in found for w in words[r.text])
    column = {w: i for i, w in enumerate(sorted(held))}
    placed = [r for r in found if r.topic is not None]
    assert all(not words[r.text] for r in found if r.topic is None)
    vectors = np.zeros((len(placed), len(column)), np.float32)
    for i, r in enumerate(placed):
        for w in words[r.text]:
            vectors[i, column[w]] = math.log(len(found) / held[w])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    topic = np.array([r.topic for r in placed])
    centres = np.stack([vectors[topic == k].mean(0) for k in range(10)])
    squared = (centres**2).sum(1) - 2 * vectors @ centres.T + 1
    own = squared[np.arange(len(topic)), topic]
    assert (np.sqrt(np.maximum(0, own)) <= np.sqrt(np.maximum(0, squared.min(1))) + 1e-5).mean() >= 0.99
    label = {r.topic: r.label for r in placed}
    assert all(centres[k, column[label[k]]] >= centres[k].max() - 1e-6 for k in range(10))

    def drop(assigned):
        return sum((assigned == k).sum() * (vectors[assigned == k].mean(0) ** 2).sum() for k in set(assigned)) - len(vectors) * (vectors.mean(0) ** 2).sum()

    best = 0
    for seed in range(6):  # plain runs from other starts, as the measure of what ten topics can do
        rng = np.random.default_rng(seed)
        other = vectors[rng.choice(len(vectors), 10, replace=False)]
        for _ in range(25):
            assigned = ((other**2).sum(1) - 2 * vectors @ other.T).argmin(1)
            other = np.stack([vectors[assigned == k].mean(0) if (assigned == k).any() else other[k] for k in range(10)])
        best = max(best, drop(assigned))
    assert drop(topic) >= 0.8 * best


def test_topics_of_few_messages(spark):
    schema = "id_chat long, id_message int, text string"
    few = spark.createDataFrame([(1, 1, "red apple"), (1, 2, "red apple"), (1, 3, "blue sky"), (1, 4, "the"), (1, 5, ""), (1, None, "x"), (1, 3, "blue sky")], schema)
    found = {r.id_message: r.topic for r in message_topics(few).collect()}
    assert set(found) == {1, 2, 3, 4, 5} and found[1] == found[2] != found[3] and found[4] is None and found[5] is None
    assert message_topics(few.limit(0)).count() == 0


def test_topic_steps_leave_the_terms_of_a_message_in_place(spark, sf0001, monkeypatch):
    index = read_index(spark, sf0001)
    kind, plans = type(index), []
    for name in ("persist", "checkpoint"):
        def stored(self, *args, keep=getattr(kind, name), **options):
            if self.columns == ["id", "topic"]:
                plans.append(self._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
            return keep(self, *args, **options)

        monkeypatch.setattr(kind, name, stored)
    near = {tuple(r) for r in message_topics(index).collect()}
    assert len(plans) > 2 and not any("Exchange hashpartitioning(id" in p for p in plans)
    monkeypatch.setattr(topics, "BROADCAST_TERMS", 0)  # as for a vocabulary that is too large to send around
    assert {tuple(r) for r in message_topics(index).collect()} == near
