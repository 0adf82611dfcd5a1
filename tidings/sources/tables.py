"""Read the stored tables of a folder, in batch or as file streams.

Every reader takes the folder as an argument and reads one Parquet table ``<folder>/<name>.parquet``.
Streams use the Parquet file source with a fixed schema; ``max_files`` or ``max_bytes`` bounds each micro-batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.schemas import (
    BOT_UPDATE_SCHEMA,
    INDEX_COLUMNS,
    INDEX_SCHEMA,
    REPLY_ATTEMPT_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)

_SCHEMAS = {
    "message_index": INDEX_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "bot_updates": BOT_UPDATE_SCHEMA,
    "reply_attempts": REPLY_ATTEMPT_SCHEMA,
}


# Spark's file source skips files that are a week older than the newest one unless told otherwise.
ANY_AGE = "36500d"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table; the project's own tables are read with their declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "message_index")


def scan_messages(spark: SparkSession, *paths: str) -> DataFrame:
    """Read several index locations as one table (the ``messages*`` view of the dashboards).

    Each location is read on its own (each may carry its own partition folders) and the index columns are
    unioned; filters and column pruning still reach every scan.
    """
    frames = [spark.read.parquet(p).select(*[F.col(c).cast(INDEX_SCHEMA[c].dataType) for c in INDEX_COLUMNS]) for p in paths]
    return reduce(DataFrame.unionByName, frames)


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` whose names match ``file_glob``, however old.

    A micro-batch holds at most ``max_files`` files, or files of ``max_bytes`` together (but always one); give one of the two.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(folder)


def stream_location(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream a stored table from, and the names of its files: a table is one file or a folder of them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(base_dir, name), "*.parquet"
    return base_dir, f"{name}.parquet"


def stream_stored_table(
    spark: SparkSession, base_dir: str, name: str, max_files: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Stream the whole of one stored table of ``base_dir``."""
    folder, file_glob = stream_location(spark, base_dir, name)
    return stream_table(spark, folder, _SCHEMAS[name], file_glob, max_files, max_bytes)
