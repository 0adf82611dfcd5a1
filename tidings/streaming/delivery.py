"""Deliver replies from a streaming outbox and log every attempt to the reply ledger.

Each micro-batch drops replies the ledger has already settled (delivered, or failed the maximum number of
times), takes up those that failed earlier and have attempts left, sends these first and then the new ones, oldest first,
and appends the attempts to the ledger. A batch replayed after a failure therefore skips replies it
already delivered; only a reply whose send succeeded just before a crash, and before its ledger row was
written, can go out twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.replies import MAX_FAILURES, REPLY_KEY, attempt_summary, unsettled_replies
from tidings.sinks.replies import ReplySender, deliver, read_ledger, record_dead_letters


def start_reply_delivery(
    outbox: DataFrame,
    ledger_path: str,
    checkpoint: str,
    sender_factory: Callable[[], ReplySender],
    max_failures: int = MAX_FAILURES,
    backoff_seconds: float = 1.0,
    trigger: dict | None = None,
    dead_letter_path: str | None = None,
) -> StreamingQuery:
    """Send the replies of a streaming outbox (``chat_id, reply_to_message_id, text`` and, for their order, ``event_time``).

    Without an ``event_time`` the message id gives the order within a chat, as a chat numbers its messages. With
    ``dead_letter_path``, replies that have reached ``max_failures`` failures without a success are added to the table
    there, each once. Failed replies are taken up again with the next batch; with no new replies there is none.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ledger = read_ledger(batch.sparkSession, ledger_path)
        seq = F.coalesce(F.unix_micros("event_time"), F.lit(0)) if "event_time" in batch.columns else F.lit(0).cast("bigint")
        fresh = batch.select(*REPLY_KEY, "text", seq.alias("seq")).join(ledger.select(*REPLY_KEY), REPLY_KEY, "left_anti")
        failures = attempt_summary(ledger).select(*REPLY_KEY, "failures")
        again = unsettled_replies(ledger, max_failures).join(failures, REPLY_KEY).withColumn("seq", F.lit(-(2**63)))
        todo = fresh.dropDuplicates(REPLY_KEY).withColumn("failures", F.lit(0).cast("bigint")).unionByName(again)
        deliver(todo, sender_factory, backoff_seconds, max_failures).write.mode("append").parquet(ledger_path)
        if dead_letter_path:
            record_dead_letters(read_ledger(batch.sparkSession, ledger_path), dead_letter_path, max_failures)

    writer = outbox.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
