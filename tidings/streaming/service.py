"""The whole service, from bot updates to replies, as four chained streaming queries that run until stopped.

``publish`` writes each text update to the message topic, ``index`` summarises the topic's messages into the index,
``outbox`` writes one reply for each new message of the index, and ``deliver`` sends them. Each query keeps its own
checkpoint and reads only what the one before has committed, so the service can be stopped or can crash at any stage and
goes on from there: no message is lost or indexed twice. A reply is sent again only if the service dies between sending
it and logging the round.

A query without new input starts no batch, but refused replies must be tried again all the same. ``deliver`` therefore
also reads a clock, which starts a round every few seconds.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.replies import REPLY_KEY, settled_keys
from tidings.operators.summarize import Summarizer
from tidings.schemas import INDEX_SCHEMA
from tidings.sinks.reply_ledger import WAITING_SCHEMA, ReplyLedger
from tidings.sinks.replies import ReplySender
from tidings.sinks.topic import FLUSH_INTERVAL
from tidings.sources.message_log import message_source
from tidings.sources.tables import stream_table
from tidings.streaming.enrich_stream import start_index_stream
from tidings.streaming.outbox import OUTBOX_SCHEMA, start_outbox
from tidings.streaming.publish import start_publish_updates

POLL_INTERVAL = "5 seconds"


class ReplyService:
    """The running queries of one service and the tables under its folder."""

    def __init__(
        self,
        updates: DataFrame,
        home: str,
        summarizer: Summarizer,
        sender_factory: Callable[[], ReplySender],
        kafka: dict[str, str] | None = None,
        poll: str = POLL_INTERVAL,
        tries: int | None = None,
        backoff_seconds: float = 1.0,
    ):
        """Start the service on a stream of bot updates, or go on where an earlier one under ``home`` was stopped.

        With ``kafka`` (options of the source and sink) the topic is a Kafka topic, else a folder of JSON lines. ``poll`` is how
        often each stage looks for new input; ``tries`` and ``backoff_seconds`` are those of :meth:`ReplyLedger.send`.
        """
        self.spark: SparkSession = updates.sparkSession
        self.home = home.rstrip("/")
        self.ledger = ReplyLedger(self.spark, f"{self.home}/ledger")
        self._sender_factory, self._tries, self._backoff = sender_factory, tries, backoff_seconds
        self._stopping, self._round = threading.Event(), threading.Lock()
        self.stages: dict[str, StreamingQuery] = {}
        trigger = {"processingTime": poll}
        topic, index, outbox = (f"{self.home}/{name}" for name in ("topic", "index", "outbox"))
        saved = {name: f"{self.home}/checkpoints/{name}" for name in ("publish", "index", "outbox", "deliver")}
        try:
            # Each query creates the commit log of its output when it starts, and the next one must find it.
            self.stages["publish"] = start_publish_updates(
                updates, saved["publish"], "kafka" if kafka else "text", kafka, topic, {"processingTime": FLUSH_INTERVAL}
            )
            records = message_source(self.spark, "kafka", kafka) if kafka else self.spark.readStream.text(topic)
            self.stages["index"] = start_index_stream(records, summarizer, index, saved["index"], trigger)
            indexed = stream_table(self.spark, index, INDEX_SCHEMA)
            self.stages["outbox"] = start_outbox(indexed, outbox, saved["outbox"], trigger)
            self.stages["deliver"] = self._start_delivery(stream_table(self.spark, outbox, OUTBOX_SCHEMA), saved["deliver"], trigger)
        except BaseException:
            self.stop()
            raise

    def _start_delivery(self, outbox: DataFrame, checkpoint: str, trigger: dict[str, str]) -> StreamingQuery:
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in outbox.schema.fields]
        clock = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(*columns)
        writer = outbox.union(clock).writeStream.queryName(f"deliver {self.home}").foreachBatch(self._deliver)
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        """One round: the new replies of a micro-batch and those that earlier rounds left waiting."""
        with self._round:
            if self._stopping.is_set():
                raise InterruptedError("the service is stopping; this round is run after the next start")
            new = batch.where(F.col("chat_id").isNotNull()).withColumn("failures", F.lit(0).cast(T.LongType()))
            todo = new.select(WAITING_SCHEMA.names).unionByName(self.ledger.waiting(before=batch_id))
            if not todo.isEmpty():
                self.ledger.send(todo, batch_id, self._sender_factory, self._tries, self._backoff)

    def check(self) -> None:
        """Stop everything and raise if a stage has ended by itself."""
        for name, query in self.stages.items():
            if not query.isActive and not self._stopping.is_set():
                error = query.exception()
                self.stop()
                raise RuntimeError(f"stage {name} of the reply service has ended") from error

    def run(self, seconds: float | None = None) -> None:
        """Block until :meth:`stop` is called from another thread, ``seconds`` are over, or a stage fails."""
        end = None if seconds is None else time.monotonic() + seconds
        while not self._stopping.wait(0.5) and (end is None or time.monotonic() < end):
            self.check()

    def stop(self) -> None:
        """Stop all stages; a round that is being sent is finished and logged first."""
        self._stopping.set()
        with self._round:  # no later round gets further than seeing that the service stops
            pass
        for query in self.stages.values():
            query.stop()

    def outbox(self) -> DataFrame:
        """Every reply written so far: ``chat_id, reply_to_message_id, text, event_time``."""
        return self.spark.read.schema(OUTBOX_SCHEMA).parquet(f"{self.home}/outbox")

    def delivered(self) -> DataFrame:
        """The replies that the platform has accepted."""
        accepted = self.ledger.attempts().where("ok").select(*REPLY_KEY).distinct()
        return self.outbox().join(accepted, REPLY_KEY, "left_semi")

    def settle(self) -> None:
        """Block until every update that has arrived is answered or its reply given up."""
        for name in ("publish", "index", "outbox"):
            self.check()
            self.stages[name].processAllAvailable()
        while not self.outbox().join(settled_keys(self.ledger.attempts(), self.ledger.max_failures), REPLY_KEY, "left_anti").isEmpty():
            self.check()
            time.sleep(0.5)
