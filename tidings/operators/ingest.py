"""From raw bot updates to JSON message records, and from message-log records back to typed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.payload import decode_payload, encode_message, parse_message


def filter_text_updates(updates: DataFrame) -> DataFrame:
    """Keep updates that carry a message with text (edits, joins and photos have none)."""
    return updates.where(F.col("message").isNotNull() & F.col("message.text").isNotNull())


def chat_display_name() -> Column:
    """A chat's display name: its title, else the first name followed by the last name when present."""
    first = F.col("message.chat.first_name")
    person = F.when(first.isNotNull(), F.concat_ws(" ", first, F.col("message.chat.last_name")))
    return F.coalesce(F.col("message.chat.title"), person)


def shape_updates(updates: DataFrame) -> DataFrame:
    """Flat message records (``update_id`` plus the six message fields) from bot updates with text."""
    return updates.select(
        "update_id",
        F.col("message.message_id").alias("id_message"),
        F.col("message.text").alias("text"),
        F.col("message.from.username").alias("username"),
        F.col("message.from.id").alias("id_sender"),
        chat_display_name().alias("chat"),
        F.col("message.chat.id").alias("id_chat"),
        F.col("message.date").cast("double").alias("timestamp"),
    )


def normalize_updates(updates: DataFrame) -> DataFrame:
    """Shape bot updates into flat message records, one per distinct ``update_id``.

    A redelivered update repeats its ``update_id`` with identical content, so de-duplicating on the id
    (a map-side-combined aggregation) keeps each message once.
    """
    return shape_updates(filter_text_updates(updates)).dropDuplicates(["update_id"])


def sender_struct(username: str = "username", id_sender: str = "id_sender") -> Column:
    return F.struct(F.col(username).alias("username"), F.col(id_sender).alias("id_sender"))


def encode_messages(messages: DataFrame) -> DataFrame:
    """Add ``value``: the record as one JSON object (flat ``username``/``id_sender`` columns)."""
    return messages.withColumn(
        "value",
        encode_message(
            F.col("id_message"),
            F.col("text"),
            sender_struct(),
            F.col("chat"),
            F.col("id_chat"),
            F.col("timestamp"),
        ),
    )


def encode_index_rows(index: DataFrame) -> DataFrame:
    """Serialise index rows back into six-field JSON message records (``value``)."""
    return index.select(
        encode_message(
            F.col("id_message"),
            F.col("text"),
            F.col("sender"),
            F.col("chat"),
            F.col("id_chat"),
            F.unix_seconds(F.col("event_time")).cast("double"),
        ).alias("value")
    )


def parse_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode and parse message-log records; one row per record, corrupt ones flagged, never dropped.

    Output: ``keep`` columns, then ``id_message, text, sender, chat, id_chat, timestamp, corrupt``.

    The parsed struct is unpacked by a generator (``inline`` of a one-element array). A filter on parsed
    fields then stays above the parse instead of being pushed below it, where it would run the JSON parser a
    second time for every record.
    """
    return records.select(*keep, F.inline(F.array(parse_message(decode_payload(F.col("value"))))))


def flatten_sender(df: DataFrame) -> DataFrame:
    """Replace the ``sender`` struct by ``username`` and ``id_sender`` columns, keeping column order."""
    cols = []
    for c in df.columns:
        if c == "sender":
            cols += [F.col("sender.username").alias("username"), F.col("sender.id_sender").alias("id_sender")]
        else:
            cols.append(F.col(c))
    return df.select(*cols)
