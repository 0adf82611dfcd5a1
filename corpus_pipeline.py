"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes the documents that its predecessor kept, as ``(spark, docs, folder)``, and returns a DataFrame; all but
the last return the columns that they got. ``run`` applies the stages to a folder's documents and writes every result
to the shared folder before the next stage reads it, so a lost executor never costs more than the stage at work.

Extra columns pass through under their own names. Empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.bpe import RANK_FILE, encoded
from tidings.llm.languages import UNKNOWN, identified
from tidings.llm.line_dedup import without_shared_lines
from tidings.llm.mixing import mixed_documents
from tidings.llm.near_duplicates import near_duplicates
from tidings.session import run_dir
from tidings.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Texts that a stage has changed get their new length."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that can be told; null texts and texts without a letter go."""
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    return identified(docs.select(row, "text"), docs, ("row",)).filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete blocks of lines that earlier documents hold too; documents that lose all their text go."""
    return _with_length(without_shared_lines(docs).filter("text is null or text != ''"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near-duplicates.

    Documents without a doc_id stay, and rows that repeat a doc_id count as one document and stay together.
    """
    copies = near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents until each source fills its share of the mix; a document drawn twice appears twice."""
    return _with_length(mixed_documents(docs))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to.

    The rank file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    rows = encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), ("doc_id", "lang", "source"))
    return rows.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last one's table."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
