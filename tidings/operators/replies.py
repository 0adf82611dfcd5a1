"""The reply ledger: which summaries are owed as replies, which were delivered, retried or given up.

Replies are addressed by ``(chat_id, reply_to_message_id)``, the index's ``(id_chat, id_message)``. A reply
is owed while it has no successful attempt and fewer than ``max_failures`` failed ones; after that many
failures it goes to the dead-letter table. Everything is keyed aggregation plus one anti join, so a hot
chat only costs partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.ranking import with_global_position

REPLY_KEY = ["chat_id", "reply_to_message_id"]
MAX_FAILURES = 5


def build_replies(index: DataFrame, *keep: str) -> DataFrame:
    """``chat_id, reply_to_message_id, text`` from index rows, then the ``keep`` columns."""
    return index.select(
        F.col("id_chat").alias("chat_id"),
        F.col("id_message").alias("reply_to_message_id"),
        F.col("Summary").alias("text"),
        *keep,
    )


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Per reply key: attempts, sends, failures, first and last attempt times, last error and first success."""
    latest = F.max_by(F.struct("attempted_at", "attempt_id", "error_code"), F.struct("attempted_at", "attempt_id"))
    return attempts.groupBy(*REPLY_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ok")).alias("sends"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.min(F.when(F.col("ok"), F.col("attempted_at"))).alias("first_ok_at"),
        latest.alias("_latest"),
    )


def delivery_status(attempts: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Per reply key: ``delivered`` if any send succeeded, else ``dead`` after ``max_failures``, else ``retrying``."""
    s = attempt_summary(attempts)
    status = (
        F.when(F.col("sends") > 0, F.lit("delivered"))
        .when(F.col("failures") >= max_failures, F.lit("dead"))
        .otherwise(F.lit("retrying"))
    )
    return s.select(
        *REPLY_KEY,
        "attempts",
        "sends",
        "failures",
        status.alias("status"),
        "first_ok_at",
        (F.col("sends") > 1).alias("resent"),
    )


def dead_letters(attempts: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Replies never delivered after at least ``max_failures`` failures, with the latest error."""
    s = attempt_summary(attempts).where((F.col("sends") == 0) & (F.col("failures") >= max_failures))
    return s.select(
        *REPLY_KEY,
        "failures",
        "first_attempt_at",
        F.col("_latest.attempted_at").alias("last_attempt_at"),
        F.col("_latest.error_code").alias("last_error_code"),
    )


def settled_keys(attempts: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Reply keys that need no more sending: delivered, or failed ``max_failures`` times."""
    s = attempts.groupBy(*REPLY_KEY).agg(
        F.count_if(F.col("ok")).alias("sends"), F.count_if(~F.col("ok")).alias("failures")
    )
    return s.where((F.col("sends") > 0) | (F.col("failures") >= max_failures)).select(*REPLY_KEY)


def unsettled_replies(attempts: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """``chat_id, reply_to_message_id, text`` of replies that failed but have attempts left, with the text last sent."""
    latest = F.max_by("text", F.struct("attempted_at", "attempt_id")).alias("text")
    texts = attempts.groupBy(*REPLY_KEY).agg(latest)
    return texts.join(settled_keys(attempts, max_failures), REPLY_KEY, "left_anti")


def index_reply_candidates(index: DataFrame) -> DataFrame:
    """One candidate per indexed ``(id_chat, id_message)`` with an event time: earliest time, one summary."""
    rows = index.where(F.col("id_chat").isNotNull() & F.col("id_message").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(
        F.col("id_chat").alias("chat_id"), F.col("id_message").alias("reply_to_message_id")
    ).agg(
        F.min_by("Summary", "event_time").alias("text"),
        F.min("event_time").alias("event_time"),
    )


def due_replies(index: DataFrame, attempts: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Replies still owed: indexed keys without a settled ledger entry. No time cursor is involved."""
    return index_reply_candidates(index).join(settled_keys(attempts, max_failures), REPLY_KEY, "left_anti")


def reply_feed(index: DataFrame, attempts: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Owed replies with ``seq``, their delivery order by (event_time, chat_id, reply_to_message_id)."""
    due = due_replies(index, attempts, max_failures)
    ranked = with_global_position(due, [F.asc("event_time"), F.asc("chat_id"), F.asc("reply_to_message_id")], "seq")
    return ranked.select(*REPLY_KEY, "text", "event_time", F.col("seq").cast("bigint"))


def backlog_per_chat(index: DataFrame, attempts: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Per chat with owed replies: how many, and the earliest and latest event time among their rows."""
    rows = index.where(F.col("id_chat").isNotNull() & F.col("id_message").isNotNull() & F.col("event_time").isNotNull())
    per_key = rows.groupBy(
        F.col("id_chat").alias("chat_id"), F.col("id_message").alias("reply_to_message_id")
    ).agg(F.min("event_time").alias("oldest"), F.max("event_time").alias("newest"))
    due = per_key.join(settled_keys(attempts, max_failures), REPLY_KEY, "left_anti")
    return due.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("due"), F.min("oldest").alias("oldest"), F.max("newest").alias("newest")
    )


def order_for_delivery(feed: DataFrame) -> DataFrame:
    """Cluster owed replies by chat and sort them by ``seq``, ready for per-partition sending; ties go by message id."""
    return feed.repartition("chat_id").sortWithinPartitions("seq", "chat_id", "reply_to_message_id")


def reply_latency(index: DataFrame, attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per chat: replies delivered and seconds from a message's earliest event time to its first success.

    Percentiles are ``percentile_approx`` (a mergeable sketch of bounded size per chat, rank error about
    ``1/accuracy``), so a chat holding most messages never gathers all its latencies in one place.
    """
    firsts = attempts.where(F.col("ok")).groupBy(*REPLY_KEY).agg(F.min("attempted_at").alias("first_ok_at"))
    keys = index_reply_candidates(index).select(*REPLY_KEY, "event_time")
    latency = (F.unix_micros("first_ok_at") - F.unix_micros("event_time")) / F.lit(1e6)
    joined = keys.join(firsts, REPLY_KEY).select("chat_id", latency.alias("latency"))
    return joined.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.avg("latency").alias("mean_latency_seconds"),
        F.percentile_approx("latency", 0.5, accuracy).alias("p50_latency_seconds"),
        F.percentile_approx("latency", 0.9, accuracy).alias("p90_latency_seconds"),
        F.max("latency").alias("max_latency_seconds"),
    )
