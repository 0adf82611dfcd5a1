"""Reply jobs: the owed-reply feed, the ledger status, dead letters, per-chat backlog and delivery."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.replies import (
    REPLY_KEY,
    attempt_summary,
    backlog_per_chat,
    dead_letters,
    delivery_status,
    reply_feed as owed_reply_feed,
    reply_latency,
    unsettled_replies,
)
from tidings.operators.summarize import ExtractiveSummarizer
from tidings.session import run_dir, shared_dir
from tidings.sinks.replies import DryRunSender, RefusingSender, ReplySender, deliver, read_ledger, record_dead_letters
from tidings.sinks.reply_ledger import ReplyLedger, retry_until_settled
from tidings.sources.tables import read_index, read_table, stream_stored_table
from tidings.streaming.service import ReplyService


def reply_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every summary still owed as a reply, numbered in delivery order; late and tied messages included."""
    return owed_reply_feed(read_index(spark, base_dir), read_table(spark, base_dir, "reply_attempts"))


REPLY_FEED_SQL = """
WITH a AS (
  SELECT chat_id, reply_to_message_id FROM reply_attempts GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE ok) > 0 OR count(*) FILTER (WHERE NOT ok) >= 5
),
k AS (
  SELECT id_chat AS chat_id, id_message AS reply_to_message_id, min(event_time) AS event_time
  FROM message_index WHERE id_chat IS NOT NULL AND id_message IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
),
d AS (
  SELECT * FROM k WHERE NOT EXISTS (
    SELECT 1 FROM a WHERE a.chat_id = k.chat_id AND a.reply_to_message_id = k.reply_to_message_id)
)
SELECT chat_id, reply_to_message_id, timezone('UTC', event_time) AS event_time,
       row_number() OVER (ORDER BY event_time, chat_id, reply_to_message_id) AS seq
FROM d
"""


def dead_letter_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies that failed five times and were never delivered, with the latest error."""
    return dead_letters(read_table(spark, base_dir, "reply_attempts"))


DEAD_LETTER_REPLIES_SQL = """
SELECT chat_id, reply_to_message_id, count(*) AS failures, timezone('UTC', min(attempted_at)) AS first_attempt_at,
       timezone('UTC', max(attempted_at)) AS last_attempt_at,
       arg_max(error_code, (attempted_at, attempt_id)) AS last_error_code
FROM reply_attempts GROUP BY 1, 2
HAVING count(*) FILTER (WHERE ok) = 0 AND count(*) FILTER (WHERE NOT ok) >= 5
"""


def reply_delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target message: attempts, sends, failures, delivered/retrying/dead, first success, resends."""
    return delivery_status(read_table(spark, base_dir, "reply_attempts"))


REPLY_DELIVERY_STATUS_SQL = """
SELECT chat_id, reply_to_message_id, count(*) AS attempts,
       count(*) FILTER (WHERE ok) AS sends, count(*) FILTER (WHERE NOT ok) AS failures,
       CASE WHEN count(*) FILTER (WHERE ok) > 0 THEN 'delivered'
            WHEN count(*) FILTER (WHERE NOT ok) >= 5 THEN 'dead' ELSE 'retrying' END AS status,
       timezone('UTC', min(attempted_at) FILTER (WHERE ok)) AS first_ok_at,
       count(*) FILTER (WHERE ok) > 1 AS resent
FROM reply_attempts GROUP BY 1, 2
"""


def reply_backlog_per_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chat: owed replies and the oldest and newest event time among them."""
    return backlog_per_chat(read_index(spark, base_dir), read_table(spark, base_dir, "reply_attempts"))


REPLY_BACKLOG_PER_CHAT_SQL = """
WITH a AS (
  SELECT chat_id, reply_to_message_id FROM reply_attempts GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE ok) > 0 OR count(*) FILTER (WHERE NOT ok) >= 5
),
k AS (
  SELECT id_chat AS chat_id, id_message AS reply_to_message_id, min(event_time) AS oldest, max(event_time) AS newest
  FROM message_index WHERE id_chat IS NOT NULL AND id_message IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT chat_id, count(*) AS due, timezone('UTC', min(oldest)) AS oldest, timezone('UTC', max(newest)) AS newest FROM k
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.chat_id = k.chat_id AND a.reply_to_message_id = k.reply_to_message_id)
GROUP BY chat_id
"""


def deliver_owed_replies(
    spark: SparkSession,
    index: DataFrame,
    attempts: DataFrame,
    ledger_path: str,
    sender_factory=DryRunSender,
    dead_letter_path: str | None = None,
) -> DataFrame:
    """Send every owed reply (per chat in order), append each attempt to the ledger and return the ledger.

    ``attempts`` are those logged elsewhere before; the ledger's own count too, so a further run on it sends no
    delivered reply again. Each run takes up refused replies once more until they reach the dead-letter limit; with
    ``dead_letter_path`` those are then added to the table there, each once.
    """
    history = attempts.unionByName(read_ledger(spark, ledger_path))
    failures = attempt_summary(history).select(*REPLY_KEY, "failures")
    todo = owed_reply_feed(index, history).join(failures, REPLY_KEY, "left").fillna({"failures": 0})
    deliver(todo, sender_factory).write.mode("append").parquet(ledger_path)
    logged = read_ledger(spark, ledger_path)
    if dead_letter_path:
        tried = logged.select(*REPLY_KEY).distinct()
        record_dead_letters(attempts.unionByName(logged).join(tried, REPLY_KEY, "left_semi"), dead_letter_path)
    return logged


def lasting_ledger(spark: SparkSession, base_dir: str, job: str, sender_factory: type[ReplySender]) -> str:
    """The folder in which ``job`` remembers, over all its runs, what it sent for ``base_dir`` to one platform."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}/{sender_factory.__name__}-{source}"


def deliver_replies(
    spark: SparkSession, base_dir: str, sender_factory: type[ReplySender] = DryRunSender, ledger_path: str | None = None
) -> DataFrame:
    """Deliver owed replies through ``sender_factory`` (a dry run by default) and return the logged attempts.

    The ledger is the same in every run unless ``ledger_path`` names another, so no run repeats a delivered reply.
    """
    out = ledger_path or lasting_ledger(spark, base_dir, "delivered-replies", sender_factory)
    return deliver_owed_replies(
        spark,
        read_index(spark, base_dir),
        read_table(spark, base_dir, "reply_attempts"),
        f"{out}/attempts",
        sender_factory,
        dead_letter_path=f"{out}/dead_letters",
    ).orderBy(F.col("chat_id"), F.col("attempted_at"))


def retry_failed_replies(
    spark: SparkSession, base_dir: str, sender_factory: type[ReplySender] = RefusingSender, ledger_path: str | None = None
) -> DataFrame:
    """Send failed replies again, round after round, until each is delivered or dead; one row per reply taken up.

    By default a rehearsal with a platform that refuses first attempts. The ledger is kept as in :func:`deliver_replies`.
    """
    earlier = read_table(spark, base_dir, "reply_attempts")
    ledger = ReplyLedger(spark, ledger_path or lasting_ledger(spark, base_dir, "retried-replies", sender_factory))
    retry_until_settled(earlier, ledger, sender_factory)
    outcome = delivery_status(earlier.unionByName(ledger.attempts())).select(*REPLY_KEY, "attempts", "status")
    return unsettled_replies(earlier).join(outcome, REPLY_KEY).select(*REPLY_KEY, "text", "attempts", "status")


def updates_to_replies_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole service on the stored bot updates until each message is answered, then stop it; returns the replies.

    A rehearsal: no reply leaves. ``python -m tidings serve`` runs the service for good.
    """
    updates = stream_stored_table(spark, base_dir, "bot_updates")
    service = ReplyService(updates, run_dir(spark, "reply-service"), ExtractiveSummarizer(), DryRunSender, poll="1 second")
    try:
        service.settle()
    finally:
        service.stop()
    return service.delivered()


def reply_latency_per_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chat: delivered replies and how long after the message the first successful reply went out."""
    return reply_latency(read_index(spark, base_dir), read_table(spark, base_dir, "reply_attempts"))


def reply_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed attempts per error code: how many, for how many distinct replies, first and last seen."""
    attempts = read_table(spark, base_dir, "reply_attempts").where(~F.col("ok"))
    return attempts.groupBy("error_code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("chat_id", "reply_to_message_id").alias("replies"),
        F.min("attempted_at").alias("first_seen"),
        F.max("attempted_at").alias("last_seen"),
    )


REPLY_ERROR_SUMMARY_SQL = """
SELECT error_code, count(*) AS failures, count(DISTINCT (chat_id, reply_to_message_id)) AS replies,
       timezone('UTC', min(attempted_at)) AS first_seen, timezone('UTC', max(attempted_at)) AS last_seen
FROM reply_attempts WHERE NOT ok GROUP BY error_code
"""
