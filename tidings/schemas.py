"""Schemas of the message record, the enriched index row, the message log and the reply ledger.

All schemas are declared by hand: nothing is inferred from the data.
"""

from pyspark.sql import types as T

SENDER_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("id_sender", T.LongType()),
    ]
)

# The six-field message record the producer publishes and the enrich job consumes.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id_message", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("sender", SENDER_SCHEMA),
        T.StructField("chat", T.StringType()),
        T.StructField("id_chat", T.LongType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

# An enriched message as stored in the index.
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("id_message", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("sender", SENDER_SCHEMA),
        T.StructField("chat", T.StringType()),
        T.StructField("id_chat", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("Summary", T.StringType()),
        T.StructField("text_length", T.IntegerType()),
        T.StructField("summary_length", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)
INDEX_COLUMNS = [f.name for f in INDEX_SCHEMA.fields]

# A record as a Kafka source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A raw update polled from the chat platform.
BOT_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("message_id", T.IntegerType()),
                    T.StructField("date", T.LongType()),
                    T.StructField("text", T.StringType()),
                    T.StructField(
                        "from",
                        T.StructType(
                            [T.StructField("id", T.LongType()), T.StructField("username", T.StringType())]
                        ),
                    ),
                    T.StructField(
                        "chat",
                        T.StructType(
                            [
                                T.StructField("id", T.LongType()),
                                T.StructField("type", T.StringType()),
                                T.StructField("title", T.StringType()),
                                T.StructField("first_name", T.StringType()),
                                T.StructField("last_name", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# A reply to post: the summary, addressed to the message it summarises.
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("chat_id", T.LongType()),
        T.StructField("reply_to_message_id", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

# One attempt to post a reply, as the delivery job logs it.
REPLY_ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("reply_to_message_id", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error_code", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)
