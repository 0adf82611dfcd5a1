"""Full-text search over messages, ranked by relevance.

``write_search_index`` analyses every text once and stores two tables: the documents with their lengths, and the postings,
one row for each document and distinct word with the word's number of occurrences. Postings are sorted by word, so a search
reads the parts of the file that hold its own words, and then the documents that they name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import content_tokens, word_tokens
from tidings.session import kept

# The usual constants of the BM25 ranking: how soon repeats of a word stop counting, and how much length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def write_search_index(messages: DataFrame, path: str) -> None:
    """Store the search tables of ``id_chat, id_message, text`` at ``path``, a new location.

    Rows whose text has no words besides stop words can't be found and are left out; repeated rows stay.
    """
    spark = messages.sparkSession
    analysed = messages.select("id_chat", "id_message", "text", content_tokens(word_tokens(F.col("text"))).alias("words"))
    found = analysed.where(F.size("words") > 0).select(F.monotonically_increasing_id().alias("doc"), "*", F.size("words").alias("length"))
    found.write.mode("errorifexists").parquet(f"{path}/documents")  # from here on the numbers of documents are fixed
    documents = spark.read.parquet(f"{path}/documents")
    words = documents.select("doc", "length", F.explode("words").alias("word"))
    postings = words.groupBy("word", "doc", "length").agg(F.count(F.lit(1)).cast("int").alias("n"))
    with kept(postings) as rows:
        rows.repartitionByRange("word", "doc").sortWithinPartitions("word", "doc").write.mode("errorifexists").parquet(f"{path}/postings")


def search_words(spark: SparkSession, query: str) -> list[str]:
    """The distinct words that a search text is looked up by, analysed like the messages."""
    found = spark.range(1).select(F.array_distinct(content_tokens(word_tokens(F.lit(query)))).alias("words"))
    return found.first()["words"]


def search(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Every stored message that holds a word of ``query``: id_chat, id_message, text and score.

    The score is BM25: rare words count more, repeats ever less, and long texts less than short ones. A query without words
    finds nothing.
    """
    documents, postings = spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/postings")
    words = search_words(spark, query)
    totals = documents.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("length")).first()
    hits = postings.where(F.col("word").isin(words))
    holders = {r["word"]: r["count"] for r in hits.groupBy("word").count().collect()}  # one row for each word of the query
    if not holders:
        return documents.select("id_chat", "id_message", "text", F.lit(0.0).alias("score")).limit(0)
    rarity = reduce(
        lambda column, word: column.when(F.col("word") == word, F.log(F.lit(1 + (totals["documents"] - holders[word] + 0.5) / (holders[word] + 0.5)))),
        sorted(holders),
        F,
    )
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / totals["length"])
    weights = hits.select("doc", (rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + norm)).alias("weight"))
    scores = weights.groupBy("doc").agg(F.sum("weight").alias("score"))
    return documents.select("doc", "id_chat", "id_message", "text").join(scores, "doc").drop("doc")
