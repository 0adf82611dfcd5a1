"""Tail the index and emit one reply per newly indexed message into an outbox table.

Replies go out in arrival order rather than behind a time cursor, so late and tied messages are all
answered. Streaming de-duplication on ``(id_chat, id_message)`` plus the file sink's commit log mean a
restart never emits a key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.replies import build_replies
from tidings.schemas import REPLY_SCHEMA

# A reply with the time of its message, by which replies are sent oldest first.
OUTBOX_SCHEMA = T.StructType(REPLY_SCHEMA.fields + [T.StructField("event_time", T.TimestampType())])


def new_replies(index_stream: DataFrame) -> DataFrame:
    keyed = index_stream.where(F.col("id_chat").isNotNull() & F.col("id_message").isNotNull())
    once = keyed.dropDuplicates(["id_chat", "id_message"])
    return build_replies(once, "event_time")


def start_outbox(index_stream: DataFrame, outbox_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    writer = (
        new_replies(index_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", outbox_path)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
