"""Term tables and term document frequencies over analysed text.

A term counts once per row ("document frequency"): rows are exploded to their distinct analysed terms,
then counted with a partially aggregated ``groupBy`` - hot terms are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import analysed_terms, content_tokens, word_tokens
from tidings.operators.topk import count_top_k, restrict_to_keys, top_k, with_font_weight


def term_rows(df: DataFrame, field: str, keep: Sequence[str] = ("id_chat", "id_message")) -> DataFrame:
    """One row per row and distinct analysed term of ``field``: ``keep`` columns plus ``term``."""
    return df.select(*keep, F.explode(analysed_terms(F.col(field))).alias("term"))


def token_lists(df: DataFrame, field: str = "text", keep: Sequence[str] = ("id_chat", "id_message")) -> DataFrame:
    """Per row: every token in order (``tokens``) and the same list without stop words (``content``)."""
    toks = word_tokens(F.col(field))
    return df.select(*keep, toks.alias("tokens")).withColumn("content", content_tokens(F.col("tokens")))


def term_document_frequency(df: DataFrame, field: str) -> DataFrame:
    """``term, n``: number of rows whose ``field`` contains the term."""
    return term_rows(df, field, keep=()).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_terms(df: DataFrame, field: str, k: int = 20) -> DataFrame:
    """The ``k`` terms in the most rows, ties by term ascending."""
    return top_k(term_document_frequency(df, field), "term", "n", k)


def word_cloud(df: DataFrame, field: str = "Summary", k: int = 40) -> DataFrame:
    """Top ``k`` terms with a font weight scaled from 18 to 72 over the returned terms."""
    return with_font_weight(top_terms(df, field, k)).select("term", "n", "weight")


def top_terms_per_group(df: DataFrame, group: str, field: str, k_groups: int = 10, k_terms: int = 10) -> DataFrame:
    """For the ``k_groups`` busiest non-null ``group`` values, their ``k_terms`` most frequent terms.

    Output ``group, <group>_n, term, n``. The surviving groups (at most ``k_groups`` rows) are collected once
    and restrict the rows before terms are exploded; terms are ranked within a group by a limited window.
    """
    spark = df.sparkSession
    top = count_top_k(df, group, k_groups, name=f"{group}_n")
    groups = spark.createDataFrame(top.collect(), top.schema)
    rows = restrict_to_keys(df, groups, [group], k_groups)
    counts = term_rows(rows, field, keep=(group,)).groupBy(group, "term").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc("term"))
    best = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k_terms).drop("_r")
    return best.join(F.broadcast(groups), on=group).select(group, f"{group}_n", "term", "n")


def approx_top_terms(
    df: DataFrame,
    field: str,
    k: int = 20,
    support: float = 1e-4,
) -> DataFrame:
    """Top ``k`` terms by document frequency using a bounded-memory frequent-items summary.

    Pass 1 finds candidate heavy hitters with Spark's mergeable frequent-items sketch (each partition keeps
    at most ``1/support`` counters). Pass 2 marks candidates with a broadcast join (at most ``1/support``
    keys) and counts, in one aggregation, each candidate exactly and all other term rows together. Any term
    missing from the candidates occurs in at most ``support * N`` rows (N = term rows), so when the k-th
    candidate count exceeds that bound the answer equals the exact top k; otherwise the exact count over all
    terms is returned instead.
    """
    spark = df.sparkSession
    terms = term_rows(df, field, keep=())
    sketch = terms.stat.freqItems(["term"], support)
    candidates = sketch.select(F.explode(F.col("term_freqItems")).alias("term"), F.lit(True).alias("_candidate"))
    max_keys = int(1 / support) + 1
    marked = terms.join(F.broadcast(candidates) if max_keys <= 100_000 else candidates, "term", "left")
    counts = marked.groupBy(F.when(F.col("_candidate"), F.col("term")).alias("term")).agg(
        F.count(F.lit(1)).alias("n")
    ).collect()
    total = sum(r["n"] for r in counts)
    best = sorted((r for r in counts if r["term"] is not None), key=lambda r: (-r["n"], r["term"]))[:k]
    if len(best) == k and best[-1]["n"] > support * total:
        return spark.createDataFrame(best, "term string, n bigint")
    return top_k(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term", "n", k)
