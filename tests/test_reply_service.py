"""The running service and the retry rounds: every message is answered once, wherever they are stopped and started again."""

import os
import time
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidings.schemas import REPLY_ATTEMPT_SCHEMA
from tidings.sinks.reply_ledger import WAITING_SCHEMA, ReplyLedger, retry_until_settled
from tidings.sinks.replies import SendResult


def platform(folder, refused_attempts=0):
    """A made-up platform that writes a file for each reply it accepts, and refuses the first attempts of every third."""

    class Platform:
        def send_attempt(self, chat_id, reply_to_message_id, text, attempt):
            if reply_to_message_id % 3 == 0 and attempt <= refused_attempts:
                return SendResult(False, 403, "not yet")
            with open(os.path.join(folder, f"{chat_id} {reply_to_message_id} {uuid.uuid4().hex}"), "w") as file:
                file.write(text)
            return SendResult(True)

    return Platform


def accepted(folder):
    return Counter(tuple(map(int, name.split()[:2])) for name in os.listdir(folder))


def attempts_of(spark, rows):
    made = [(i, chat, message, "s", None, ok, None if ok else 502, None) for i, (chat, message, ok) in enumerate(rows)]
    return spark.createDataFrame(made, REPLY_ATTEMPT_SCHEMA).withColumn("attempted_at", F.timestamp_seconds("attempt_id"))


def test_retry_rounds_end_and_are_never_repeated(spark, scratch_dir):
    sent = f"{scratch_dir}/sent"
    os.makedirs(sent)
    earlier = attempts_of(spark, [(1, 1, False), (1, 2, True), (1, 3, False), (1, 6, False), (1, 6, False), *[(1, 9, False)] * 5])
    ledger = ReplyLedger(spark, f"{scratch_dir}/ledger")
    for _ in range(2):
        retry_until_settled(earlier, ledger, platform(sent, refused_attempts=4))
        assert accepted(sent) == {(1, 1): 1, (1, 3): 1, (1, 6): 1}
        assert ledger.attempts().count() == 1 + 4 + 3
        assert ledger.dead_letters().count() == 0
    retry_until_settled(attempts_of(spark, [(2, 3, False)]), ledger, platform(sent, refused_attempts=9))
    assert [(r.chat_id, r.reply_to_message_id, r.failures) for r in ledger.dead_letters().collect()] == [(2, 3, 5)]


def test_interrupted_round_goes_on_where_it_stopped(spark, scratch_dir):
    sent = f"{scratch_dir}/sent"
    os.makedirs(sent)
    replies = spark.createDataFrame([(1, 1, "s", None, 0), (1, 3, "s", None, 4)], WAITING_SCHEMA)
    ledger = ReplyLedger(spark, f"{scratch_dir}/ledger")
    ledger.send(replies, 0, platform(sent, refused_attempts=9), tries=1)
    for table in ("dead_letters", "waiting"):  # as if the round had died after logging its attempts
        os.remove(f"{scratch_dir}/ledger/{table}/round=0/_committed")
    assert ledger.interrupted() and ledger.next_round() == 0
    retry_until_settled(attempts_of(spark, [(1, 3, False)] * 4), ledger, platform(sent))
    assert accepted(sent) == {(1, 1): 1}
    assert [(r.reply_to_message_id, r.failures) for r in ledger.dead_letters().collect()] == [(3, 5)]
