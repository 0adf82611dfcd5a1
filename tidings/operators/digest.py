"""Pick the summaries that best show what each chat talked about on a day.

A summary scores a point for every other summary of its day and chat that shares a term with it, once for each shared term.
That is a sum over its terms of how many other summaries hold them, so terms are counted once and no pair of summaries is
ever formed. Terms that only one summary holds add nothing and leave before the counts are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import analysed_terms, has_text
from tidings.functions.timefmt import local_date
from tidings.session import ensure_checkpoint_dir

_CHAT_DAY = ["day", "id_chat"]


def chat_digest(index: DataFrame, size: int = 3) -> DataFrame:
    """The ``size`` best summaries of every chat and local day: day, id_chat, rank, event_time, Summary, score.

    Equal summaries count once, with their earliest time; messages without text and summaries without terms are left out.
    Ties go to the earlier summary, then to the first in code-point order.
    """
    ensure_checkpoint_dir(index.sparkSession)
    rows = index.where(F.col("id_chat").isNotNull() & F.col("event_time").isNotNull() & has_text(F.col("text")))
    summaries = (
        rows.groupBy(local_date(F.col("event_time")).alias("day"), "id_chat", "Summary")
        .agg(F.min("event_time").alias("event_time"))
        .withColumn("terms", analysed_terms(F.col("Summary")))
        .where(F.size("terms") > 0)
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint()  # fixes the ids
    )
    terms = summaries.select(*_CHAT_DAY, "id", F.explode("terms").alias("term"))
    shared = terms.groupBy(*_CHAT_DAY, "term").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > 1)
    scores = terms.join(shared, [*_CHAT_DAY, "term"]).groupBy("id").agg(F.sum(F.col("held") - 1).alias("score"))
    scored = summaries.drop("terms").join(scores, "id", "left").withColumn("score", F.coalesce("score", F.lit(0)))
    best = Window.partitionBy(*_CHAT_DAY).orderBy(F.desc("score"), "event_time", "Summary")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    return ranked.select(*_CHAT_DAY, "rank", "event_time", "Summary", "score")
