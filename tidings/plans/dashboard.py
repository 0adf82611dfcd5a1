"""The dashboard panels over the message index, whole-index and time-picker versions.

Panels group by the chat *display name* and by bare ``id_message``, as the dashboard does, so namesake chats
merge and a renamed chat counts under each name (:func:`group_activity_by_chat_id` keys by id instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.aggregates import filter_time_range
from tidings.functions.timefmt import local_hour, local_iso_weekday, zone_month_bounds
from tidings.operators.terms import approx_top_terms, top_terms, top_terms_per_group, word_cloud
from tidings.operators.topk import count_top_k, nested_top_k, top_k, with_share
from tidings.plans.duck_sql import (
    duck_group_activity,
    duck_in_range,
    duck_length_comparison,
    duck_nested_counts,
    duck_share,
    duck_terms,
    duck_top_terms,
    duck_word_cloud,
)
from tidings.sources.tables import read_index

# The month the time-picker panels show: April 2024 in Rome time.
PICKER_YEAR, PICKER_MONTH = 2024, 4

SUMMARY_TABLE_LEVELS = ["event_time", "chat", "id_message", "text", "Summary"]


def in_time_range(index: DataFrame, year: int = PICKER_YEAR, month: int = PICKER_MONTH) -> DataFrame:
    """Index rows whose ``event_time`` falls in the Rome calendar month (a pushed-down range filter)."""
    start, end = zone_month_bounds(year, month)
    return filter_time_range(index, start, end)


def _picker_where() -> str:
    start, end = zone_month_bounds(PICKER_YEAR, PICKER_MONTH)
    return duck_in_range(start.isoformat(), end.isoformat())


# ---- group activity -------------------------------------------------------------------------------------


def group_activity_panel(index: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` chat names by row count with their share of the shown slices."""
    return with_share(count_top_k(index, "chat", k)).select("chat", "n", "pct")


def group_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pie panel: the 10 chat names with the most messages and their percentage of the slices shown."""
    return group_activity_panel(read_index(spark, base_dir))


GROUP_ACTIVITY_SQL = duck_group_activity()


def group_activity_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pie panel over the picker month only."""
    return group_activity_panel(in_time_range(read_index(spark, base_dir)))


GROUP_ACTIVITY_IN_RANGE_SQL = duck_group_activity(_picker_where())


def group_activity_by_chat_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity keyed by chat id (renamed chats stay whole), with the number of names seen per id."""
    index = read_index(spark, base_dir).where(F.col("id_chat").isNotNull())
    per_id = index.groupBy("id_chat").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("chat").alias("names")
    )
    return with_share(top_k(per_id, "id_chat", "n", 10)).select("id_chat", "n", "pct", "names")


GROUP_ACTIVITY_BY_CHAT_ID_SQL = f"""
WITH top AS (
  SELECT id_chat, count(*) AS n, count(DISTINCT chat) AS names FROM message_index WHERE id_chat IS NOT NULL
  GROUP BY id_chat ORDER BY n DESC, id_chat LIMIT 10
)
SELECT id_chat, n, {duck_share()} AS pct, names FROM top
"""


# ---- nested summary table -------------------------------------------------------------------------------


def summary_table_panel(index: DataFrame, k: int = 10) -> DataFrame:
    """Five nested top-``k`` levels by row count: time, chat, message id, exact text, exact summary."""
    leaves = nested_top_k(index, SUMMARY_TABLE_LEVELS, k, F.count(F.lit(1)), score_name="n")
    return leaves.select(*SUMMARY_TABLE_LEVELS, F.col("n").cast("bigint"))


def summary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table panel: the busiest instants, then chats, message ids, texts and summaries within each."""
    return summary_table_panel(read_index(spark, base_dir))


SUMMARY_TABLE_SQL = duck_nested_counts(SUMMARY_TABLE_LEVELS, 10)


def summary_table_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested table over the picker month only."""
    return summary_table_panel(in_time_range(read_index(spark, base_dir)))


SUMMARY_TABLE_IN_RANGE_SQL = duck_nested_counts(SUMMARY_TABLE_LEVELS, 10, _picker_where())


# ---- length comparison ----------------------------------------------------------------------------------


def length_comparison_panel(index: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` message ids by mean text length, then top ``k`` chats within each, with both mean lengths."""
    leaves = nested_top_k(
        index,
        ["id_message", "chat"],
        k,
        F.avg("text_length"),
        leaf_aggs=[F.avg("summary_length").alias("avg_summary_length")],
        score_name="avg_text_length",
    )
    return leaves.select("id_message", "chat", "avg_text_length", "avg_summary_length")


def length_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar panel comparing text and summary lengths for the longest messages."""
    return length_comparison_panel(read_index(spark, base_dir))


LENGTH_COMPARISON_SQL = duck_length_comparison()


def length_comparison_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The length panel over the picker month only."""
    return length_comparison_panel(in_time_range(read_index(spark, base_dir)))


LENGTH_COMPARISON_IN_RANGE_SQL = duck_length_comparison(_picker_where())


# ---- term panels ----------------------------------------------------------------------------------------


def summary_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 words found in the most summaries (document frequency; ``No text`` counts as ``text``)."""
    return top_terms(read_index(spark, base_dir), "Summary", 20)


SUMMARY_TERM_FREQUENCY_SQL = duck_top_terms("Summary", 20)


def summary_term_frequency_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary word panel over the picker month only."""
    return top_terms(in_time_range(read_index(spark, base_dir)), "Summary", 20)


SUMMARY_TERM_FREQUENCY_IN_RANGE_SQL = duck_top_terms("Summary", 20, _picker_where())


def text_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 words found in the most message texts."""
    return top_terms(read_index(spark, base_dir), "text", 20)


TEXT_TERM_FREQUENCY_SQL = duck_top_terms("text", 20)


def word_cloud_40(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word cloud: 40 summary words with font weights from 18 to 72."""
    return word_cloud(read_index(spark, base_dir), "Summary", 40)


WORD_CLOUD_40_SQL = duck_word_cloud(40)


def word_cloud_200(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 200-word version of the word cloud."""
    return word_cloud(read_index(spark, base_dir), "Summary", 200)


WORD_CLOUD_200_SQL = duck_word_cloud(200)


def word_cloud_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 40-word cloud over the picker month only."""
    return word_cloud(in_time_range(read_index(spark, base_dir)), "Summary", 40)


WORD_CLOUD_IN_RANGE_SQL = duck_word_cloud(40, _picker_where())


def approx_summary_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 summary words from a bounded-memory frequent-items sketch, verified by exact candidate counts."""
    return approx_top_terms(read_index(spark, base_dir), "Summary", 20)


def approx_text_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 message-text words from a bounded-memory frequent-items sketch."""
    return approx_top_terms(read_index(spark, base_dir), "text", 20)


def top_terms_per_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the 10 busiest chat names, the 10 summary words in the most of that chat's summaries."""
    return top_terms_per_group(read_index(spark, base_dir), "chat", "Summary", 10, 10)


TOP_TERMS_PER_CHAT_SQL = f"""
WITH chats AS (
  SELECT chat, count(*) AS chat_n FROM message_index WHERE chat IS NOT NULL
  GROUP BY chat ORDER BY chat_n DESC, chat LIMIT 10
),
t AS (
  SELECT chat, unnest({duck_terms('Summary')}) AS term FROM message_index WHERE chat IN (SELECT chat FROM chats)
),
c AS (
  SELECT chat, term, count(*) AS n, row_number() OVER (PARTITION BY chat ORDER BY count(*) DESC, term) AS rk
  FROM t GROUP BY chat, term
)
SELECT c.chat, chats.chat_n, c.term, c.n FROM c JOIN chats USING (chat) WHERE rk <= 10
"""


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per Rome weekday (1 = Monday) and hour of day: when the chats are busiest."""
    index = read_index(spark, base_dir).where(F.col("event_time").isNotNull())
    return index.groupBy(
        local_iso_weekday(F.col("event_time")).alias("weekday"), local_hour(F.col("event_time")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))


HOURLY_ACTIVITY_SQL = """
SELECT CAST(isodow(timezone('Europe/Rome', event_time)) AS INTEGER) AS weekday,
       CAST(hour(timezone('Europe/Rome', event_time)) AS INTEGER) AS hour, count(*) AS n
FROM message_index WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def top_senders_per_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the 10 busiest chat names, the 5 sender ids with the most messages there (who drives each group)."""
    index = read_index(spark, base_dir).select("chat", F.col("sender.id_sender").alias("id_sender"))
    leaves = nested_top_k(index, ["chat", "id_sender"], [10, 5], F.count(F.lit(1)), score_name="n")
    top = count_top_k(index, "chat", 10, name="chat_n")
    chats = spark.createDataFrame(top.collect(), top.schema)
    return leaves.join(F.broadcast(chats), "chat").select("chat", "chat_n", "id_sender", F.col("n").cast("bigint"))


TOP_SENDERS_PER_CHAT_SQL = """
WITH r AS (SELECT chat, sender.id_sender AS id_sender FROM message_index),
chats AS (
  SELECT chat, count(*) AS chat_n FROM r WHERE chat IS NOT NULL GROUP BY chat ORDER BY chat_n DESC, chat LIMIT 10
),
s AS (
  SELECT chat, id_sender, count(*) AS n,
         row_number() OVER (PARTITION BY chat ORDER BY count(*) DESC, id_sender) AS rk
  FROM r WHERE id_sender IS NOT NULL AND chat IN (SELECT chat FROM chats) GROUP BY chat, id_sender
)
SELECT s.chat, chats.chat_n, s.id_sender, s.n FROM s JOIN chats USING (chat) WHERE rk <= 5
"""
