"""Publish bot updates to the message topic continuously.

Updates without a message or text are dropped, a redelivered update (same ``update_id``) is published once
(streaming de-duplication on the id), and published records are flushed every three seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.ingest import encode_messages, filter_text_updates, shape_updates
from tidings.sinks.topic import publish_stream


def shaped_update_stream(updates: DataFrame) -> DataFrame:
    """Message records with their JSON ``value`` from a stream of bot updates, each update id once."""
    return encode_messages(shape_updates(filter_text_updates(updates).dropDuplicates(["update_id"])))


def start_publish_updates(
    updates: DataFrame,
    checkpoint: str,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each new text update as one JSON record; Kafka by default, JSON lines under ``path`` offline."""
    writer = publish_stream(shaped_update_stream(updates), checkpoint, fmt=fmt, options=options, path=path)
    if trigger is not None:
        writer = writer.trigger(**trigger)
    return writer.start()
