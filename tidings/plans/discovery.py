"""Find messages and catch up on chats: full-text search, daily digests and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.digest import chat_digest
from tidings.operators.search import search, write_search_index
from tidings.operators.topics import message_topics as sorted_into_topics
from tidings.plans.duck_sql import DUCK_STOP_LIST, duck_terms, duck_tokens
from tidings.session import run_dir
from tidings.sources.tables import read_index

SEARCH_TEXT = "Friday PLANS"


def search_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored message that holds a word of the search text, with its relevance."""
    path = run_dir(spark, "search-index")
    write_search_index(read_index(spark, base_dir), path)
    return search(spark, path, SEARCH_TEXT)


SEARCH_MESSAGES_SQL = f"""
WITH a AS (
  SELECT id_chat, id_message, text, list_filter({duck_tokens('text')}, lambda t: NOT list_contains({DUCK_STOP_LIST}, t)) AS w
  FROM message_index
),
d AS (SELECT *, len(w) AS l, len(list_filter(w, lambda t: t = 'friday')) AS f1, len(list_filter(w, lambda t: t = 'plans')) AS f2
      FROM a WHERE len(w) > 0),
s AS (SELECT count(*) AS n, avg(l) AS m, count(*) FILTER (WHERE f1 > 0) AS d1, count(*) FILTER (WHERE f2 > 0) AS d2 FROM d)
SELECT id_chat, id_message, text,
  ln(1 + (n - d1 + 0.5::DOUBLE) / (d1 + 0.5::DOUBLE)) * 2.2::DOUBLE * f1 / (f1 + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * l / m))
  + ln(1 + (n - d2 + 0.5::DOUBLE) / (d2 + 0.5::DOUBLE)) * 2.2::DOUBLE * f2 / (f2 + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * l / m)) AS score
FROM d, s WHERE f1 + f2 > 0
"""


def daily_chat_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three summaries of each chat and Rome day that share most terms with the others."""
    return chat_digest(read_index(spark, base_dir))


DAILY_CHAT_DIGEST_SQL = f"""
WITH s AS (
  SELECT CAST(timezone('Europe/Rome', event_time) AS DATE) AS day, id_chat, Summary, min(event_time) AS event_time, {duck_terms('Summary')} AS terms
  FROM message_index WHERE id_chat IS NOT NULL AND event_time IS NOT NULL AND text IS NOT NULL AND text <> '' GROUP BY ALL
),
t AS (SELECT day, id_chat, Summary, unnest(terms) AS term FROM s),
c AS (SELECT *, count(*) OVER (PARTITION BY day, id_chat, term) - 1 AS others FROM t),
p AS (SELECT day, id_chat, Summary, sum(others) AS score FROM c GROUP BY ALL),
r AS (
  SELECT day, id_chat, event_time, Summary, score,
         row_number() OVER (PARTITION BY day, id_chat ORDER BY score DESC, event_time, Summary) AS rank
  FROM p JOIN s USING (day, id_chat, Summary)
)
SELECT day, id_chat, CAST(rank AS INT) AS rank, timezone('UTC', event_time) AS event_time, Summary, CAST(score AS BIGINT) AS score
FROM r WHERE rank <= 3
"""


def message_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct message with one of ten topics and the topic's foremost word."""
    return sorted_into_topics(read_index(spark, base_dir))
