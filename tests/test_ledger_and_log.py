"""Reply ledger and delivery, message-log audits and the index merge, on small rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidings.operators.log_audit import out_of_order, replays
from tidings.operators.merge import upsert_index
from tidings.operators.replies import backlog_per_chat, dead_letters, delivery_status, due_replies, reply_feed
from tidings.schemas import INDEX_SCHEMA, REPLY_ATTEMPT_SCHEMA
from tidings.sinks.replies import ReplySender, SendResult, deliver

T0 = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def index_row(chat, msg, seconds, summary="s", text="t"):
    return (msg, text, None, "c", chat, "x", summary, 1, 1, None if seconds is None else at(seconds), None)


def attempt(aid, chat, msg, seconds, ok, code=None):
    return (aid, chat, msg, "s", at(seconds), ok, code, None if ok else "err")


def test_ledger_status_and_dead_letters(spark):
    rows = [attempt(1, 1, 1, 0, False, 429), attempt(2, 1, 1, 5, True)]
    rows += [attempt(10 + i, 1, 2, i, False, 403) for i in range(5)]
    rows += [attempt(20, 1, 3, 0, True), attempt(21, 1, 3, 9, True)]
    rows += [attempt(30, 2, 1, 0, False, 502), attempt(31, 2, 1, 0, False, 400)]
    df = spark.createDataFrame(rows, REPLY_ATTEMPT_SCHEMA)
    status = {(r["chat_id"], r["reply_to_message_id"]): r for r in delivery_status(df).collect()}
    assert status[(1, 1)]["status"] == "delivered" and status[(1, 1)]["first_ok_at"] == at(5).replace(tzinfo=None)
    assert status[(1, 2)]["status"] == "dead" and status[(1, 2)]["failures"] == 5
    assert status[(1, 3)]["resent"] is True and status[(1, 3)]["sends"] == 2
    assert status[(2, 1)]["status"] == "retrying"
    dead = dead_letters(df).collect()
    assert [(r["chat_id"], r["reply_to_message_id"], r["failures"], r["last_error_code"]) for r in dead] == [(1, 2, 5, 403)]
    # Two failures share the latest time: the larger attempt id decides the last error.
    tie = spark.createDataFrame([attempt(40 + i, 3, 3, 0, False, 400 + i) for i in range(5)], REPLY_ATTEMPT_SCHEMA)
    assert dead_letters(tie).first()["last_error_code"] == 404


def test_due_replies_include_late_and_tied_messages(spark):
    index = spark.createDataFrame(
        [
            index_row(1, 1, 10),
            index_row(1, 2, 10),
            index_row(1, 2, 3),
            index_row(1, 3, 10),
            index_row(2, 1, 0),
            index_row(2, 2, None),
            index_row(None, 9, 1),
        ],
        INDEX_SCHEMA,
    )
    attempts = spark.createDataFrame(
        [attempt(1, 1, 3, 0, True)] + [attempt(10 + i, 2, 1, i, False, 403) for i in range(5)], REPLY_ATTEMPT_SCHEMA
    )
    feed = reply_feed(index, attempts).orderBy("seq").collect()
    assert [(r["chat_id"], r["reply_to_message_id"], r["seq"]) for r in feed] == [(1, 2, 1), (1, 1, 2)]
    assert feed[0]["event_time"] == at(3).replace(tzinfo=None)
    backlog = backlog_per_chat(index, attempts).collect()
    assert [(r["chat_id"], r["due"]) for r in backlog] == [(1, 2)]
    assert backlog[0]["oldest"] == at(3).replace(tzinfo=None) and backlog[0]["newest"] == at(10).replace(tzinfo=None)
    assert due_replies(index, attempts).count() == 2


class ScriptedSender(ReplySender):
    """Made-up platform answers for the test: chat 1 message 2 is rate-limited once, message 3 is forbidden."""

    def __init__(self):
        self.calls = 0

    def send(self, chat_id, reply_to_message_id, text):
        key = (chat_id, reply_to_message_id)
        if key == (1, 3):
            return SendResult(False, 403, "forbidden")
        if key == (1, 2):
            self.calls += 1
            if self.calls == 1:
                return SendResult(False, 429, "slow down")
        return SendResult(True)


def test_deliver_retries_and_continues(spark):
    feed = spark.createDataFrame(
        [(1, 1, "s", 1), (1, 2, "s", 2), (1, 3, "s", 3), (1, 4, "s", 4), (2, 1, "s", 5)],
        "chat_id bigint, reply_to_message_id int, text string, seq bigint",
    ).coalesce(1)
    out = deliver(feed, ScriptedSender, backoff_seconds=0.0).collect()
    by_key = {}
    for r in out:
        by_key.setdefault((r["chat_id"], r["reply_to_message_id"]), []).append(r["ok"])
    assert by_key[(1, 2)] == [False, True]
    assert by_key[(1, 3)] == [False]
    assert by_key[(1, 4)] == [True] and by_key[(2, 1)] == [True]
    assert len({r["attempt_id"] for r in out}) == len(out)
    chat1 = [r["reply_to_message_id"] for r in out if r["chat_id"] == 1]
    assert chat1 == sorted(chat1)


def brute_out_of_order(rows):
    out = {}
    by_part = {}
    for p, o, t in rows:
        by_part.setdefault(p, []).append((o, t))
    for p, items in by_part.items():
        best = None
        for o, t in sorted(items):
            if t is None:
                continue
            if best is not None and t < best:
                out[(p, o)] = (best, int((best - t).total_seconds()))
            best = t if best is None or t > best else best
    return out


def test_out_of_order_matches_brute_force_across_blocks(spark):
    rnd = random.Random(5)
    rows = []
    for p in range(3):
        for o in range(400):
            t = None if rnd.random() < 0.05 else at(o * 60 + rnd.choice([0, 0, 0, -600, -7200, 30]))
            rows.append((p, o, t))
    df = spark.createDataFrame(rows, "partition int, offset bigint, event_time timestamp")
    got = {(r["partition"], r["offset"]): (r["max_before"], r["lag_seconds"]) for r in out_of_order(df, block=37).collect()}
    expected = {k: (v[0].replace(tzinfo=None), v[1]) for k, v in brute_out_of_order(rows).items()}
    assert got == expected and expected


def test_replays_match_brute_force(spark):
    rnd = random.Random(9)
    payloads = [b"a", b"b", b"", b"{}", b"\xff\xfe", b"x" * 50]
    rows = [(p, o, rnd.choice(payloads)) for p in range(2) for o in range(200)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = {(r["partition"], r["offset"]): (r["first_offset"], r["copies"]) for r in replays(df).collect()}
    expected = {}
    for p, o, v in rows:
        same = [oo for pp, oo, vv in rows if pp == p and vv == v]
        if min(same) < o:
            expected[(p, o)] = (min(same), len(same))
    assert got == expected


def test_upsert_prefers_log_rows_and_keeps_unkeyed_rows(spark):
    index = spark.createDataFrame(
        [index_row(1, 1, 0, "old"), index_row(1, 1, 0, "old"), index_row(1, 2, 0, "keep"), index_row(None, 5, 0, "n")],
        INDEX_SCHEMA,
    )
    updates = spark.createDataFrame(
        [index_row(1, 1, 0, "new-early"), index_row(1, 1, 0, "new-late"), index_row(1, None, 0, "u")], INDEX_SCHEMA
    )
    updates = updates.withColumn("partition", F.lit(0)).withColumn(
        "offset", F.when(F.col("Summary") == "new-late", F.lit(9)).otherwise(F.lit(1)).cast("bigint")
    )
    merged = upsert_index(index, updates).collect()
    keyed = {(r["id_chat"], r["id_message"]): r["Summary"] for r in merged if r["id_chat"] is not None and r["id_message"] is not None}
    assert keyed == {(1, 1): "new-late", (1, 2): "keep"}
    assert sorted(r["Summary"] for r in merged if r["id_chat"] is None or r["id_message"] is None) == ["n", "u"]


def test_reply_latency_per_chat(spark):
    from tidings.operators.replies import reply_latency

    index = spark.createDataFrame(
        [index_row(1, 1, 0), index_row(1, 1, 50), index_row(1, 2, 10), index_row(2, 1, 0), index_row(1, 3, 0)], INDEX_SCHEMA
    )
    attempts = spark.createDataFrame(
        [attempt(1, 1, 1, 30, False, 429), attempt(2, 1, 1, 60, True), attempt(3, 1, 1, 90, True),
         attempt(4, 1, 2, 40, True), attempt(5, 2, 1, 5, False, 403)],
        REPLY_ATTEMPT_SCHEMA,
    )
    got = {r["chat_id"]: r for r in reply_latency(index, attempts).collect()}
    assert set(got) == {1}
    assert got[1]["delivered"] == 2 and got[1]["mean_latency_seconds"] == 45.0
    assert got[1]["max_latency_seconds"] == 60.0 and got[1]["p50_latency_seconds"] == 30.0


class RefusingSender:
    """Made-up platform for the test: refuses replies in chat 2 for good and accepts all others."""

    def send(self, chat_id, reply_to_message_id, text):
        from tidings.sinks.replies import SendResult

        return SendResult(False, 403, "forbidden") if chat_id == 2 else SendResult(True)


def test_repeated_delivery_runs_share_one_ledger(spark, tmp_path):
    from tidings.plans.replies import deliver_owed_replies
    from tidings.schemas import REPLY_ATTEMPT_SCHEMA

    index = spark.sql(
        "select * from values (1L, 7, 'late', timestamp'2024-01-02'), (1L, 8, 'early', timestamp'2024-01-01'),"
        " (2L, 7, 'refused', timestamp'2024-01-01') as t(id_chat, id_message, Summary, event_time)"
    )
    none = spark.createDataFrame([], REPLY_ATTEMPT_SCHEMA)
    ledger, dead = f"file://{tmp_path}/ledger", f"file://{tmp_path}/dead"
    for turn in range(1, 8):
        logged = deliver_owed_replies(spark, index, none, ledger, RefusingSender, dead).collect()
        sent = sorted((r for r in logged if r.ok), key=lambda r: r.attempted_at)
        assert [r.text for r in sent] == ["early", "late"]
        assert sum(not r.ok for r in logged) == min(turn, 5)
        assert spark.read.parquet(dead).count() == (turn >= 5)
