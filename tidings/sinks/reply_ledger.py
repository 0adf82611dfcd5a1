"""Send replies in rounds, and remember each round: what was to be sent, what was tried, what still waits, what was given up.

A round first writes down the replies it is going to send, then sends them and writes three more tables: the attempts, the
replies that wait for the next round, and those that have failed too often. The next round needs the waiting replies of the
last one only, so its cost follows the backlog and not the history. Every table is written once: a round that is run
again after a crash goes on where it stopped, and sends nothing if its attempts were logged. If the crash came between
sending and logging, it sends its replies once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.operators.replies import MAX_FAILURES, REPLY_KEY, attempt_summary, unsettled_replies
from tidings.schemas import REPLY_ATTEMPT_SCHEMA, REPLY_SCHEMA
from tidings.sinks.once import committed_folders, write_parquet_once
from tidings.sinks.replies import ReplySender, deliver

# A reply to send, with the time of its message and its failed attempts so far.
WAITING_SCHEMA = T.StructType(
    REPLY_SCHEMA.fields + [T.StructField("event_time", T.TimestampType()), T.StructField("failures", T.LongType())]
)


class ReplyLedger:
    """The rounds under one folder; give every platform, and every rehearsal, a folder of its own."""

    def __init__(self, spark: SparkSession, path: str, max_failures: int = MAX_FAILURES):
        self.spark, self.path, self.max_failures = spark, path.rstrip("/"), max_failures

    def _rounds(self, table: str) -> dict[int, str]:
        """The committed rounds of a table, in order, with their folders."""
        found = committed_folders(self.spark, f"{self.path}/{table}")
        return dict(sorted((int(name.removeprefix("round=")), folder) for name, folder in found.items()))

    def _read(self, folders: list[str], schema: T.StructType = WAITING_SCHEMA) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, rows: DataFrame, table: str, number: int) -> DataFrame:
        """Write the rows of a round unless they are written already; returns those that count."""
        write_parquet_once(rows, f"{self.path}/{table}/round={number}")
        return self._read([self._rounds(table)[number]], rows.schema)

    def attempts(self) -> DataFrame:
        """Every logged attempt of all rounds."""
        return self._read(list(self._rounds("attempts").values()), REPLY_ATTEMPT_SCHEMA)

    def dead_letters(self) -> DataFrame:
        """The replies that were given up, with their number of failures."""
        return self._read(list(self._rounds("dead_letters").values()))

    def waiting(self, before: int | None = None) -> DataFrame:
        """The replies that the last round, or the last one before round ``before``, left for the next."""
        rounds = [folder for number, folder in self._rounds("waiting").items() if before is None or number < before]
        return self._read(rounds[-1:])

    def next_round(self) -> int:
        """The number of the first round that is not finished."""
        return max(self._rounds("waiting"), default=-1) + 1

    def interrupted(self) -> bool:
        """True if a round was begun and not finished; running :meth:`next_round` finishes it."""
        return self.next_round() in self._rounds("to_send")

    def send(
        self,
        replies: DataFrame,
        number: int,
        sender_factory: Callable[[], ReplySender],
        tries: int | None = None,
        backoff_seconds: float = 1.0,
    ) -> None:
        """Run round ``number``: send ``replies`` (``WAITING_SCHEMA``), oldest first.

        A reply refused for a passing reason is tried again at once, up to ``tries`` times in all; by default until it has
        failed ``max_failures`` times. A round that was begun before sends the replies it wrote down then.
        """
        todo = self._write(replies.select(WAITING_SCHEMA.names), "to_send", number)
        oldest_first = F.coalesce(F.unix_micros("event_time"), F.lit(0))
        feed = todo.select(*REPLY_KEY, "text", "failures", oldest_first.alias("seq"))
        logged = self._write(deliver(feed, sender_factory, backoff_seconds, self.max_failures, tries), "attempts", number)
        outcome = logged.groupBy(*REPLY_KEY).agg(F.count_if("ok").alias("sends"), F.count_if(~F.col("ok")).alias("refused"))
        open_ = todo.join(outcome, REPLY_KEY, "left").where(F.coalesce("sends", F.lit(0)) == 0)
        failures = (F.col("failures") + F.coalesce("refused", F.lit(0))).alias("failures")
        left = open_.select(*REPLY_KEY, "text", "event_time", failures)
        self._write(left.where(F.col("failures") >= self.max_failures), "dead_letters", number)
        self._write(left.where(F.col("failures") < self.max_failures), "waiting", number)


def retry_until_settled(earlier: DataFrame, ledger: ReplyLedger, sender_factory: Callable[[], ReplySender]) -> None:
    """Send replies that have failed again, once a round, until each is delivered or has failed too often.

    ``earlier`` holds attempts logged elsewhere; those of the ledger count as well, so a further run sends nothing.
    """
    while True:
        every = earlier.unionByName(ledger.attempts())
        failures = attempt_summary(every).select(*REPLY_KEY, "failures")
        owed = unsettled_replies(every, ledger.max_failures).join(failures, REPLY_KEY)
        owed = owed.withColumn("event_time", F.lit(None).cast(T.TimestampType()))
        if not ledger.interrupted() and owed.isEmpty():
            return
        ledger.send(owed, ledger.next_round(), sender_factory, tries=1)
