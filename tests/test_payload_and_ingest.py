"""JSON payloads (encode, permissive parse, round trip) and shaping bot updates into message records."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidings.functions.payload import parse_message
from tidings.operators.ingest import encode_messages, normalize_updates, parse_records
from tidings.schemas import BOT_UPDATE_SCHEMA

# Payloads below are made up for the test, including the deliberately broken ones.
CASES = [
    ('{"id_message": 1, "text": "x", "sender": {"username": null, "id_sender": 5}, "chat": "c", "id_chat": -1, "timestamp": 1.5}', False),
    ('{"id_message": 1, "text": "x", "timestamp": NaN}', False),
    ("[{\"id_message\": 1}]", True),
    ('{"id_message": 1', True),
    ("", False),
    ("   ", False),
    (None, False),
    ("{}", False),
    ("null", False),
    ('{"id_message": "7", "text": 42}', True),
    ('{"id_message": 3000000000}', True),
    ('{"Text": "a", "text": "b", "edited": true}', False),
    ('{"timestamp": 1e300}', False),
]


def parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(parse_message(F.col("v")).alias("m")).select("m.*").collect()


def test_parse_flags(spark):
    rows = parse(spark, [v for v, _ in CASES])
    assert [r["corrupt"] for r in rows] == [c for _, c in CASES]
    assert rows[0]["sender"]["id_sender"] == 5 and rows[0]["sender"]["username"] is None
    assert math.isnan(rows[1]["timestamp"])
    assert rows[9]["id_message"] is None and rows[9]["text"] == "42"
    assert rows[11]["text"] == "b"
    for r in rows[2:9]:
        assert all(r[c] is None for c in ("id_message", "text", "sender", "chat", "id_chat", "timestamp"))


# Fields as they must come out of deliberately unfitting or oddly written values.
STRICT = [
    ('{"text": true, "chat": "c"}', {"chat": "c"}, True),
    ('{"text": {"a": 1}, "id_message": 3}', {"id_message": 3}, True),
    ('{"text": [1], "chat": false}', {}, True),
    ('{"text": "true", "chat": "[1]"}', {"text": "true", "chat": "[1]"}, False),
    ('{"text": 1.50, "chat": 1e3}', {"text": "1.50", "chat": "1e3"}, False),
    ('{"text": "1.50", "chat": -0}', {"text": "1.50", "chat": "-0"}, False),
    ('{"text": "a"} x', {}, True),
    ('{"text": "a"}}', {}, True),
    ('{"text": "a"} {"text": "b"}', {}, True),
    ('{"text": "a} x", "chat": "{}"} \n', {"text": "a} x", "chat": "{}"}, False),
    ('{"timestamp": "NaN", "text": "a"}', {"text": "a"}, True),
    ('{"sender": {"username": true, "id_sender": 5}, "text": "a"}', {"sender": (None, 5), "text": "a"}, True),
    ('{"sender": {"username": 12.0, "id_sender": 5}}', {"sender": ("12.0", 5)}, False),
    ('{"more": {"text": true, "x": [[], {}]}, "text": "5"}', {"text": "5"}, False),
    ('{"id_message": "7", "text": false, "chat": "c"}', {"chat": "c"}, True),
    ('{"text": "say \\"text\\": true", "chat": 7}', {"text": 'say "text": true', "chat": "7"}, False),
    ('{"text": "' + "a1" * 40_000 + '", "chat": 7}', {"text": "a1" * 40_000, "chat": "7"}, False),
]


def test_parse_is_strict_about_types_and_trailing_text(spark):
    for row, (value, fields, corrupt) in zip(parse(spark, [v for v, *_ in STRICT]), STRICT):
        found = {k: tuple(v) if k == "sender" else v for k, v in row.asDict().items() if v is not None and k != "corrupt"}
        assert (found, row["corrupt"]) == (fields, corrupt), value[:80]


def test_parse_records_keeps_every_record(spark):
    records = spark.createDataFrame(
        [(0, i, None if v is None else v.encode()) for i, (v, _) in enumerate(CASES)], "partition int, offset bigint, value binary"
    )
    out = parse_records(records)
    assert out.count() == len(CASES)
    assert out.columns[:2] == ["partition", "offset"]


names = st.one_of(st.none(), st.text(max_size=20))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
longs = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
times = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(ints, names, names, longs, names, longs, times), min_size=1, max_size=40))
def test_encode_parse_round_trip(spark, rows):
    cols = ["id_message", "text", "username", "id_sender", "chat", "id_chat", "timestamp"]
    df = spark.createDataFrame(
        rows, "id_message int, text string, username string, id_sender bigint, chat string, id_chat bigint, timestamp double"
    )
    encoded = encode_messages(df)
    original = encoded.select([F.col(c).alias(f"in_{c}") for c in cols] + ["value"])
    back = parse_records(original, keep=tuple(f"in_{c}" for c in cols)).collect()
    for r in back:
        assert r["corrupt"] is False
        sender = r["sender"]
        assert (sender["username"], sender["id_sender"]) == (r["in_username"], r["in_id_sender"])
        for c in ("id_message", "text", "chat", "id_chat", "timestamp"):
            assert r[c] == r[f"in_{c}"], c
    for r in encoded.select("value").collect():
        assert set(json.loads(r["value"])) == {"id_message", "text", "sender", "chat", "id_chat", "timestamp"}


def update(uid, text="hi", title="Group", first=None, last=None, with_message=True, username="u"):
    if not with_message:
        return (uid, None)
    chat = (-100, "group" if title else "private", title, first, last)
    return (uid, (7, 1704067200, text, (42, username), chat))


def test_normalize_updates(spark):
    # Made-up updates: a photo (no text), an edit (no message), a private chat, a duplicate delivery.
    rows = [
        update(1),
        update(2, text=None),
        update(3, with_message=False),
        update(4, title=None, first="Ada", last="Lovelace"),
        update(5, title=None, first="Ada"),
        update(6, title=None, first=None, last="Solo"),
        update(7, text="", username=None),
        update(1),
    ]
    df = spark.createDataFrame(rows, BOT_UPDATE_SCHEMA)
    out = {r["update_id"]: r for r in normalize_updates(df).collect()}
    assert sorted(out) == [1, 4, 5, 6, 7]
    assert out[1]["chat"] == "Group" and out[1]["timestamp"] == 1704067200.0
    assert out[4]["chat"] == "Ada Lovelace" and out[5]["chat"] == "Ada" and out[6]["chat"] is None
    assert out[7]["text"] == "" and out[7]["username"] is None


def test_keys_match_case_sensitively(spark):
    rows = parse(
        spark,
        ['{"Text": "a"}', '{"TEXT": "a", "ID_MESSAGE": 5}', '{"Sender": {"username": "u"}}',
         '{"sender": {"Username": "u", "id_sender": 3}}'],
    )
    assert [r["text"] for r in rows[:2]] == [None, None] and rows[1]["id_message"] is None
    assert rows[2]["sender"] is None
    assert rows[3]["sender"]["username"] is None and rows[3]["sender"]["id_sender"] == 3
    assert not any(r["corrupt"] for r in rows)
