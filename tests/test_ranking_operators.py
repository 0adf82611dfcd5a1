"""Top-k, nested top-k, shares, font weights, global positions and keyset paging, against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidings.operators.paging import page_after, page_through
from tidings.operators.ranking import with_global_position
from tidings.operators.topk import count_top_k, nested_top_k, with_font_weight, with_share


def brute_nested_counts(rows, levels, k):
    """Reference nested top-k by row count over tuples, written plainly."""
    def rank(groups):
        return sorted(groups.items(), key=lambda kv: (-kv[1], kv[0]))[:k]

    out = []

    def walk(subset, depth, prefix):
        groups = Counter(r[depth] for r in subset if r[depth] is not None)
        for value, n in rank(groups):
            child = [r for r in subset if r[depth] == value]
            if depth == len(levels) - 1:
                out.append(prefix + (value, n))
            else:
                walk(child, depth + 1, prefix + (value,))

    walk(rows, 0, ())
    return sorted(out, key=repr)


def test_nested_top_k_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(600):
        rows.append(
            (
                rnd.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]),
                rnd.choice([None, "a", "b", "B", "c ", "d", "é"]),
                rnd.choice([None] + list(range(14))),
            )
        )
    levels = ["x", "y", "z"]
    df = spark.createDataFrame(rows, "x int, y string, z int")
    for k in (1, 3, 10):
        got = nested_top_k(df, levels, k, F.count(F.lit(1)), score_name="n").select(*levels, "n").collect()
        assert sorted((tuple(r) for r in got), key=repr) == brute_nested_counts(rows, levels, k)


def test_parent_counts_include_rows_with_null_children(spark):
    # "p" has 3 rows but only one non-null child; "q" has 2 rows with children. p must rank first.
    rows = [("p", None), ("p", None), ("p", "c1"), ("q", "c2"), ("q", "c3")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = nested_top_k(df, ["a", "b"], 1, F.count(F.lit(1)), score_name="n").collect()
    assert [(r["a"], r["b"], r["n"]) for r in got] == [("p", "c1", 1)]


def test_share_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7)], "chat string, n bigint")
    got = {r["chat"]: r["pct"] for r in with_share(df).collect()}
    assert got == {"a": 12.5, "b": 87.5}
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 6)], "chat string, n bigint")
    got = {r["chat"]: r["pct"] for r in with_share(df).collect()}
    assert got == {"a": 12.5, "b": 12.5, "c": 75.0}
    df = spark.createDataFrame([("a", 1), ("b", 2)], "chat string, n bigint")
    got = {r["chat"]: r["pct"] for r in with_share(df).collect()}
    assert got == {"a": 33.33, "b": 66.67}


def test_font_weight(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5)], "term string, n bigint")
    assert {r["weight"] for r in with_font_weight(df).collect()} == {45.0}
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 4)], "term string, n bigint")
    got = {r["term"]: r["weight"] for r in with_font_weight(df).collect()}
    assert got == {"a": 72.0, "b": 18.0, "c": 36.0}


def test_count_top_k_ties_by_code_point(spark):
    rows = [("b",), ("B",), ("a",), ("é",), ("e",), (None,), (None,), (None,)]
    df = spark.createDataFrame(rows, "chat string")
    assert [r["chat"] for r in count_top_k(df, "chat", 4).collect()] == ["B", "a", "b", "e"]


def test_global_position_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), rnd.randint(0, 5), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = with_global_position(df, [F.asc("a"), F.asc("b"), F.asc("c")], num_partitions=7).collect()
    expected = {row: i + 1 for i, row in enumerate(sorted(rows))}
    assert {(r["a"], r["b"], r["c"]): r["pos"] for r in got} == expected


def test_paging_never_skips_ties(spark):
    t0 = dt.datetime(2024, 6, 15, 10, tzinfo=dt.timezone.utc)
    same_second = [(t0, -5, i, f"s{i}") for i in range(25)]
    others = [(t0 + dt.timedelta(seconds=s), 1, 1, "x") for s in (1, 2, 3)]
    rows = same_second + others + [(None, 1, 2, "no time"), (t0, None, 3, "no chat"), same_second[0]]
    df = spark.createDataFrame(rows, "event_time timestamp, id_chat bigint, id_message int, Summary string")
    pages = page_through(df, size=10).collect()
    assert len(pages) == 28
    assert sorted(r["pos"] for r in pages) == list(range(1, 29))
    assert max(r["page"] for r in pages) == 3
    walked = []
    cursor = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), -(2**62), -(2**31))
    while True:
        page = page_after(df.dropDuplicates(["event_time", "id_chat", "id_message"]), cursor, size=10).collect()
        if not page:
            break
        walked += [(r["event_time"], r["id_chat"], r["id_message"]) for r in page]
        last = page[-1]
        cursor = (last["event_time"].replace(tzinfo=dt.timezone.utc), last["id_chat"], last["id_message"])
    by_pos = sorted(pages, key=lambda r: r["pos"])
    assert walked == [(r["event_time"], r["id_chat"], r["id_message"]) for r in by_pos]


def test_term_document_frequency_counts_once_per_row(spark):
    from tidings.operators.terms import top_terms

    df = spark.createDataFrame([("cat cat dog",), ("Cat",), (None,), ("the",)], "Summary string")
    assert [tuple(r) for r in top_terms(df, "Summary", 5).collect()] == [("cat", 2), ("dog", 1)]


def test_approx_top_terms_equals_exact_when_certified(spark):
    from tidings.operators.terms import approx_top_terms, top_terms

    rnd = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    weights = [1.0 / (i + 1) for i in range(300)]
    texts = [" ".join(rnd.choices(words, weights, k=12)) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    exact = [tuple(r) for r in top_terms(df, "text", 20).collect()]
    approx = [tuple(r) for r in approx_top_terms(df, "text", 20, support=0.002).collect()]
    assert approx == exact
    # A support too coarse to certify the answer falls back to the exact count.
    fallback = [tuple(r) for r in approx_top_terms(df, "text", 20, support=0.2).collect()]
    assert fallback == exact


def test_group_counts_by_brute_force(spark):
    rows = [("a", 1), ("a", 2), ("b", 1), (None, 3)]
    df = spark.createDataFrame(rows, "chat string, v int")
    brute = defaultdict(int)
    for c, _ in rows:
        if c is not None:
            brute[c] += 1
    assert {r["chat"]: r["n"] for r in count_top_k(df, "chat", 10).collect()} == dict(brute)


def test_nested_top_k_large_key_sets(spark):
    rnd = random.Random(17)
    rows = [(rnd.randint(0, 60), rnd.randint(0, 80), rnd.randint(0, 3)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "x int, y int, z int")
    got = nested_top_k(df, ["x", "y", "z"], 40, F.count(F.lit(1)), score_name="n").collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_nested_counts(rows, ["x", "y", "z"], 40)


def test_nested_top_k_keeps_the_repeated_autumn_hour_apart(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        first = dt.datetime(2024, 10, 27, 0, 30, tzinfo=dt.timezone.utc)
        second = dt.datetime(2024, 10, 27, 1, 30, tzinfo=dt.timezone.utc)
        rows = [(first, "a"), (first, "a"), (second, "b")]
        df = spark.createDataFrame(rows, "event_time timestamp, chat string")
        got = nested_top_k(df, ["event_time", "chat"], 10, F.count(F.lit(1)), score_name="n")
        got = got.select(F.unix_seconds("event_time").alias("s"), "chat", "n").collect()
        assert sorted(tuple(r) for r in got) == [(int(first.timestamp()), "a", 2), (int(second.timestamp()), "b", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_top_k_long_values_matches_exact(spark):
    from tidings.operators.topk import top_k_long_values

    rnd = random.Random(23)
    texts = [f"text {i} " * rnd.randint(1, 30) for i in range(60)]
    rows = [(rnd.choice(texts[: rnd.randint(1, 60)]), rnd.randint(1, 4)) for _ in range(3000)] + [(None, 1)]
    df = spark.createDataFrame(rows, "text string, id_chat int")
    counts = Counter(t for t, _ in rows if t is not None)
    chats = defaultdict(set)
    for t, c in rows:
        if t is not None:
            chats[t].add(c)
    for k, widths in ((10, (4, 32)), (5, (1,)), (60, (1,)), (80, (2,))):
        expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        got = top_k_long_values(df, "text", k, [F.count_distinct("id_chat").alias("chats")], widths=widths).collect()
        assert [(r["text"], r["n"], r["chats"]) for r in got] == [(t, n, len(chats[t])) for t, n in expected]


def test_operators_on_empty_input(spark):
    from tidings.operators.terms import approx_top_terms, top_terms
    from tidings.operators.topk import top_k_long_values

    empty = spark.createDataFrame([], "event_time timestamp, id_chat bigint, id_message int, text string, Summary string")
    assert with_global_position(empty, [F.asc("id_chat")]).count() == 0
    assert page_through(empty).count() == 0
    assert page_after(empty, (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 0, 0)).count() == 0
    levels = ["event_time", "id_chat", "id_message", "text", "Summary"]
    assert nested_top_k(empty, levels, 10, F.count(F.lit(1))).count() == 0
    assert top_k_long_values(empty, "text", 10).count() == 0
    assert top_terms(empty, "Summary").count() == 0
    assert approx_top_terms(empty, "Summary").count() == 0
