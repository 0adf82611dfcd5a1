"""Model jobs: build the summariser's prompts and summarise stored messages on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import code_points
from tidings.operators.prompts import model_prompts as build_prompts
from tidings.operators.summarize import ExtractiveSummarizer, T5_MODEL, model_summarizer, t5_available
from tidings.sources.tables import read_index


def model_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored message's model prompt: ``summarize: `` + text within 512 model tokens."""
    return build_prompts(read_index(spark, base_dir))


def summarise_messages_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise every stored message with the pretrained model on the executors.

    The ``summariser`` column names the backend: the pretrained model when its libraries are installed,
    otherwise the extractive stand-in, so a stand-in result is never mistaken for a model summary.
    """
    index = read_index(spark, base_dir)
    if t5_available():
        summarizer, name = model_summarizer(), T5_MODEL
    else:
        summarizer, name = ExtractiveSummarizer(), "extractive"
    summary = summarizer.summarize(F.col("text"))
    return summarizer.prepare(index).select(
        "id_chat",
        "id_message",
        "text",
        summary.alias("Summary"),
        F.lit(name).alias("summariser"),
    ).withColumn("summary_length", code_points(F.col("Summary")))
