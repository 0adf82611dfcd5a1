"""Reports over the stored index: per-sender and per-chat statistics, name conflicts, repeated texts,
de-duplication, exports, term tables and keyset paging."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.timefmt import local_date
from tidings.operators.ingest import encode_index_rows
from tidings.operators.paging import page_after, page_through
from tidings.operators.terms import term_rows, token_lists
from tidings.operators.topk import top_k_long_values
from tidings.plans.dashboard import in_time_range
from tidings.plans.duck_sql import DUCK_STOP_LIST, duck_terms, duck_tokens
from tidings.schemas import INDEX_COLUMNS, INDEX_SCHEMA
from tidings.session import run_dir
from tidings.sinks.text_log import write_text_log
from tidings.sources.tables import read_index


def messages_per_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per sender id, and the number of distinct chats the sender wrote in."""
    index = read_index(spark, base_dir).where(F.col("sender.id_sender").isNotNull())
    return index.groupBy(F.col("sender.id_sender").alias("id_sender")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id_chat").alias("chats")
    )


MESSAGES_PER_SENDER_SQL = """
SELECT sender.id_sender AS id_sender, count(*) AS n, count(DISTINCT id_chat) AS chats
FROM message_index WHERE sender.id_sender IS NOT NULL GROUP BY 1
"""


def mean_lengths_per_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per chat id with the mean text and summary length, ignoring missing lengths."""
    index = read_index(spark, base_dir).where(F.col("id_chat").isNotNull())
    return index.groupBy("id_chat").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("text_length").alias("avg_text_length"),
        F.avg("summary_length").alias("avg_summary_length"),
    )


MEAN_LENGTHS_PER_CHAT_SQL = """
SELECT id_chat, count(*) AS n, avg(text_length) AS avg_text_length, avg(summary_length) AS avg_summary_length
FROM message_index WHERE id_chat IS NOT NULL GROUP BY id_chat
"""


def messages_in_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The index rows of the picker month, unchanged (the range filter reaches the Parquet scan)."""
    return in_time_range(read_index(spark, base_dir)).select(*INDEX_COLUMNS)


MESSAGES_IN_TIME_RANGE_SQL = """
SELECT * REPLACE (timezone('UTC', event_time) AS event_time) FROM message_index
WHERE event_time >= TIMESTAMPTZ '2024-03-31 22:00:00+00:00' AND event_time < TIMESTAMPTZ '2024-04-30 22:00:00+00:00'
"""


def chat_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(name, id) pairs where a name maps to several chat ids or an id to several names."""
    pairs = (
        read_index(spark, base_dir)
        .where(F.col("chat").isNotNull() & F.col("id_chat").isNotNull())
        .groupBy("chat", "id_chat")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_name = pairs.groupBy("chat").agg(F.count(F.lit(1)).alias("ids_for_name"))
    per_id = pairs.groupBy("id_chat").agg(F.count(F.lit(1)).alias("names_for_id"))
    return (
        pairs.join(per_name, "chat")
        .join(per_id, "id_chat")
        .where((F.col("ids_for_name") > 1) | (F.col("names_for_id") > 1))
        .select("chat", "id_chat", "n", "ids_for_name", "names_for_id")
    )


CHAT_NAME_CONFLICTS_SQL = """
WITH p AS (
  SELECT chat, id_chat, count(*) AS n FROM message_index WHERE chat IS NOT NULL AND id_chat IS NOT NULL GROUP BY 1, 2
),
q AS (
  SELECT chat, id_chat, n, count(*) OVER (PARTITION BY chat) AS ids_for_name,
         count(*) OVER (PARTITION BY id_chat) AS names_for_id FROM p
)
SELECT * FROM q WHERE ids_for_name > 1 OR names_for_id > 1
"""


def daily_group_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per chat id per Rome calendar day."""
    index = read_index(spark, base_dir).where(F.col("event_time").isNotNull() & F.col("id_chat").isNotNull())
    return index.groupBy(local_date(F.col("event_time")).alias("day"), "id_chat").agg(F.count(F.lit(1)).alias("n"))


DAILY_GROUP_ACTIVITY_SQL = """
SELECT CAST(timezone('Europe/Rome', event_time) AS DATE) AS day, id_chat, count(*) AS n
FROM message_index WHERE event_time IS NOT NULL AND id_chat IS NOT NULL GROUP BY 1, 2
"""


def top_repeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 exact texts stored most often, with the number of chats they appear in.

    Texts are ranked through their hashes first, so only the leading candidates are shuffled whole.
    """
    index = read_index(spark, base_dir).where(F.col("text").isNotNull() & (F.col("text") != ""))
    return top_k_long_values(index.select("text", "id_chat"), "text", 10, [F.count_distinct("id_chat").alias("chats")])


TOP_REPEATED_TEXTS_SQL = """
SELECT text, count(*) AS n, count(DISTINCT id_chat) AS chats FROM message_index
WHERE text IS NOT NULL AND text <> '' GROUP BY text ORDER BY n DESC, text LIMIT 10
"""


def dedupe_index_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (id_chat, id_message): the number of copies and the fields of one of them."""
    index = read_index(spark, base_dir).where(F.col("id_chat").isNotNull() & F.col("id_message").isNotNull())
    one = F.min(F.struct("event_time", "chat", "Summary"))
    return (
        index.groupBy("id_chat", "id_message")
        .agg(F.count(F.lit(1)).alias("n"), one.alias("_one"))
        .select("id_chat", "id_message", "n", "_one.event_time", "_one.chat", "_one.Summary")
    )


def text_log_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the debugging text-log line of every index row to a text folder; returns the lines in it."""
    folder = f"{run_dir(spark, 'text-log')}/lines"
    write_text_log(read_index(spark, base_dir), folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


def export_index_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every index row as one JSON document of its nine message fields; returns the documents read back."""
    folder = f"{run_dir(spark, 'documents')}/messages"
    fields = [f for f in INDEX_SCHEMA.fields if f.name not in ("event_time", "event_date")]
    read_index(spark, base_dir).select(*[f.name for f in fields]).write.json(folder)
    return spark.read.schema(T.StructType(fields)).json(folder)


def encode_index_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every index row as a six-field JSON message record."""
    return encode_index_rows(read_index(spark, base_dir))


def summary_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per index row and distinct analysed term of its summary."""
    return term_rows(read_index(spark, base_dir), "Summary")


SUMMARY_TERMS_SQL = f"SELECT id_chat, id_message, unnest({duck_terms('Summary')}) AS term FROM message_index"


def text_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per index row and distinct analysed term of its text."""
    return term_rows(read_index(spark, base_dir), "text")


TEXT_TERMS_SQL = f"SELECT id_chat, id_message, unnest({duck_terms('text')}) AS term FROM message_index"


def analysed_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per index row: every token of the text in order, and the same without stop words."""
    return token_lists(read_index(spark, base_dir), "text")


def page_after_cursor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten index rows after the cursor (2024-06-15T10:00:00Z, -1001987654321, 0), oldest first."""
    cursor = (_dt.datetime(2024, 6, 15, 10, tzinfo=_dt.timezone.utc), -1001987654321, 0)
    page = page_after(read_index(spark, base_dir), cursor, size=10)
    return page.select("event_time", "id_chat", "id_message", "Summary")


def page_through_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct (event_time, id_chat, id_message) with its page of ten and its position."""
    return page_through(read_index(spark, base_dir), size=10)


PAGE_THROUGH_INDEX_SQL = """
WITH k AS (
  SELECT DISTINCT event_time, id_chat, id_message FROM message_index
  WHERE event_time IS NOT NULL AND id_chat IS NOT NULL AND id_message IS NOT NULL
),
r AS (SELECT *, row_number() OVER (ORDER BY event_time, id_chat, id_message) AS pos FROM k)
SELECT (pos - 1) // 10 + 1 AS page, pos, timezone('UTC', event_time) AS event_time, id_chat, id_message FROM r
"""

ANALYSED_TOKENS_SQL = f"""
SELECT id_chat, id_message, {duck_tokens('text')} AS tokens,
  list_filter({duck_tokens('text')}, lambda t: NOT list_contains({DUCK_STOP_LIST}, t)) AS content
FROM message_index
"""


def summary_compression_per_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chat id: mean text and summary length, and total summary length over total text length for rows
    with both lengths and some text - above 1 where summaries are longer than the messages."""
    index = read_index(spark, base_dir).where(F.col("id_chat").isNotNull())
    both = (F.col("text_length") > 0) & F.col("summary_length").isNotNull()
    return index.groupBy("id_chat").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("text_length").alias("avg_text_length"),
        F.avg("summary_length").alias("avg_summary_length"),
        F.try_divide(
            F.sum(F.when(both, F.col("summary_length"))), F.sum(F.when(both, F.col("text_length")))
        ).cast("double").alias("compression"),
    )


SUMMARY_COMPRESSION_PER_CHAT_SQL = """
SELECT id_chat, count(*) AS n, avg(text_length) AS avg_text_length, avg(summary_length) AS avg_summary_length,
       CAST(sum(summary_length) FILTER (WHERE text_length > 0 AND summary_length IS NOT NULL) AS DOUBLE)
         / sum(text_length) FILTER (WHERE text_length > 0 AND summary_length IS NOT NULL) AS compression
FROM message_index WHERE id_chat IS NOT NULL GROUP BY id_chat
"""
