"""Streams read the whole of a stored table, whatever its layout and the age of its files."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.oracle import norm
from tidings.functions.payload import parse_message
from tidings.sources.tables import read_index, read_table, stream_stored_table


@pytest.fixture()
def folder_table(spark, sf0001, scratch_dir):
    """The message log as a folder of files, the first of them a year old."""
    path = os.path.join(scratch_dir, "topic_records.parquet")
    read_table(spark, sf0001, "topic_records").repartition(3).write.parquet(path)
    old = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))[0]
    os.utime(os.path.join(path, old), (1.6e9, 1.6e9))
    return scratch_dir


@pytest.mark.parametrize("text,corrupt", [("\n null\t", False), ("{'text': 'a'}", True), ('{"text": "a"}', False), ("{}", False)])
def test_payload_blanks_and_quotes(spark, text, corrupt):
    row = spark.createDataFrame([(text,)], "value string").select(parse_message(F.col("value")).alias("m")).first()
    assert row.m.corrupt is corrupt


@pytest.fixture()
def many_files(spark, sf0001, scratch_dir):
    """The index as a folder of eight small files."""
    read_index(spark, sf0001).repartition(8).write.parquet(f"{scratch_dir}/tables/message_index.parquet")
    return f"{scratch_dir}/tables"


def as_set(df):
    return {tuple(norm(v) for v in r) for r in df.collect()}


def test_micro_batches_are_bounded_by_size(spark, many_files, scratch_dir):
    folder = f"{many_files}/message_index.parquet"
    largest = max(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder))
    sizes = []
    stream = stream_stored_table(spark, many_files, "message_index", max_bytes=3 * largest)
    writer = stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    writer.option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert 1 < len(sizes) < 8 and sum(sizes) == read_index(spark, many_files).count()
