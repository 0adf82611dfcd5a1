"""Deliver owed replies to the chat platform and log every attempt.

Replies are clustered by chat and sorted by ``seq`` (see
:func:`tidings.operators.replies.order_for_delivery`), then each partition sends its chats' replies in
order through a sender built once per task. Transient errors (429, 502) are retried with back-off up to the
reply's remaining attempts; a permanent error ends that reply's turn without blocking the next one. Every
attempt becomes one ledger row. Delivery is at-least-once: a task retried after a lost executor may send
again what it already sent, which the ledger shows as a resend.

A chat's replies leave from one task because they must go out in order and the platform rate-limits each chat,
so sending within a chat is sequential whatever the layout; the task streams its rows in Arrow batches, so a
busy chat costs time, not memory, and different chats run in parallel.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib import error, request

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.replies import MAX_FAILURES, REPLY_KEY, dead_letters, order_for_delivery
from tidings.schemas import REPLY_ATTEMPT_SCHEMA
from tidings.session import ship_package
from tidings.sinks.once import path_exists

TRANSIENT_ERRORS = (429, 500, 502, 503, 504)


@dataclass
class SendResult:
    ok: bool
    error_code: int | None = None
    description: str | None = None


class ReplySender:
    """Posts one reply; returns the platform's verdict instead of raising. A sender defines one of its methods."""

    def send(self, chat_id: int, reply_to_message_id: int, text: str) -> SendResult:
        raise NotImplementedError

    def send_attempt(self, chat_id: int, reply_to_message_id: int, text: str, attempt: int) -> SendResult:
        """Post a reply for the ``attempt``-th time, earlier runs included."""
        return self.send(chat_id, reply_to_message_id, text)


class BotApiSender(ReplySender):
    """Posts through the chat platform's HTTP bot API (``sendMessage`` with a reply target)."""

    def __init__(self, token: str, api_url: str = "https://api.telegram.org", timeout: float = 10.0):
        self.url = f"{api_url}/bot{token}/sendMessage"
        self.timeout = timeout

    def send(self, chat_id: int, reply_to_message_id: int, text: str) -> SendResult:
        body = json.dumps({"chat_id": chat_id, "reply_to_message_id": reply_to_message_id, "text": text}).encode()
        req = request.Request(self.url, data=body, headers={"Content-Type": "application/json"})
        try:
            with request.urlopen(req, timeout=self.timeout) as resp:
                payload = json.loads(resp.read().decode() or "{}")
                return SendResult(bool(payload.get("ok", True)))
        except error.HTTPError as exc:
            try:
                detail = json.loads(exc.read().decode()).get("description")
            except ValueError:
                detail = exc.reason
            return SendResult(False, exc.code, str(detail))
        except OSError as exc:
            return SendResult(False, 502, str(exc))


class DryRunSender(ReplySender):
    """Accepts every reply without contacting anything; for rehearsing a delivery run.

    Its ledger rows say so in ``description``. Give a rehearsal its own ledger: a real run on the same one would take
    these replies for delivered.
    """

    def send(self, chat_id: int, reply_to_message_id: int, text: str) -> SendResult:
        return SendResult(True, description="dry run")


class RefusingSender(ReplySender):
    """Refuses the first one to five attempts of every reply, by its message id, without contacting anything.

    For rehearsing retries; see :class:`DryRunSender` on ledgers.
    """

    def send_attempt(self, chat_id: int, reply_to_message_id: int, text: str, attempt: int) -> SendResult:
        if attempt > 1 + reply_to_message_id % 5:
            return SendResult(True, description="rehearsal")
        return SendResult(False, 429, "rehearsed refusal")


def _new_attempt_id() -> int:
    return uuid.uuid4().int >> 65


def _send_partition(
    sender_factory: Callable[[], ReplySender], backoff_seconds: float, max_failures: int, tries: int | None
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = sender_factory()
        post = getattr(sender, "send_attempt", None) or (lambda *reply_and_attempt: sender.send(*reply_and_attempt[:3]))
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                failures = int(r.failures or 0)
                remaining = min(max_failures - failures, tries or max_failures)
                delay = backoff_seconds
                while remaining > 0:
                    failures += 1
                    result = post(int(r.chat_id), int(r.reply_to_message_id), r.text, failures)
                    rows.append(
                        (
                            _new_attempt_id(),
                            int(r.chat_id),
                            int(r.reply_to_message_id),
                            r.text,
                            pd.Timestamp.now(tz="UTC"),
                            result.ok,
                            result.error_code,
                            result.description,
                        )
                    )
                    if result.ok:
                        break
                    remaining -= 1
                    if result.error_code not in TRANSIENT_ERRORS or remaining == 0:
                        break
                    time.sleep(delay)
                    delay *= 2
            yield pd.DataFrame(rows, columns=[f.name for f in REPLY_ATTEMPT_SCHEMA.fields]).astype(
                {"error_code": "Int32"}
            )

    return run


def deliver(
    feed: DataFrame,
    sender_factory: Callable[[], ReplySender],
    backoff_seconds: float = 1.0,
    max_failures: int = MAX_FAILURES,
    tries: int | None = None,
) -> DataFrame:
    """Attempt rows for sending ``feed`` (``chat_id, reply_to_message_id, text, seq``, optional ``failures``).

    A reply is tried until it has failed ``max_failures`` times, earlier ones included, but at most ``tries`` times here.
    The result is lazy; write it to the ledger exactly once, since evaluating it sends the replies.
    """
    ship_package(feed.sparkSession)
    if "failures" not in feed.columns:
        feed = feed.withColumn("failures", F.lit(0).cast("bigint"))
    ordered = order_for_delivery(feed.select("chat_id", "reply_to_message_id", "text", "seq", "failures"))
    return ordered.mapInPandas(_send_partition(sender_factory, backoff_seconds, max_failures, tries), REPLY_ATTEMPT_SCHEMA)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The attempts logged so far; empty when nothing has been logged yet."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], REPLY_ATTEMPT_SCHEMA)
    return spark.read.schema(REPLY_ATTEMPT_SCHEMA).parquet(ledger_path)


def record_dead_letters(attempts: DataFrame, path: str, max_failures: int = MAX_FAILURES) -> None:
    """Append the given-up replies among ``attempts`` to the dead-letter table, each reply once over all runs."""
    dead = dead_letters(attempts, max_failures)
    if path_exists(attempts.sparkSession, path):
        known = attempts.sparkSession.read.schema(dead.schema).parquet(path)
        dead = dead.join(known.select(*REPLY_KEY), REPLY_KEY, "left_anti")
    dead.write.mode("append").parquet(path)
