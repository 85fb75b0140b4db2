"""Streaming and batch sources: Kafka topics, CSV and text folders, sockets, envelope replays.

Every trade source yields the same message-envelope schema as a Kafka read, so
the jobs in :mod:`tickwise.streaming` run unchanged on a live topic, on a
recorded dump of one, or on files in tests.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.csv_trades import read_csv_trades

# The columns of a Kafka read, in Spark's order.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The declared six-field record of a landed CSV trade file; the time stays a number.
CSV_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("stockName", T.StringType()),
        T.StructField("tradeType", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("eventTimeReadable", T.StringType()),
    ]
)


def _topic_option(topics: str | Iterable[str]) -> str:
    return topics if isinstance(topics, str) else ",".join(topics)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one or more topics as a stream of envelopes.

    Several topics in one subscription merge their feeds, keeping every
    message. ``minPartitions`` or ``maxOffsetsPerTrigger`` can be passed in
    ``options`` to spread a hot partition or bound a batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", _topic_option(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_batch(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Read a bounded offset range of one or more topics as a table of envelopes."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", _topic_option(topics))
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
    )


def envelope_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream envelope records landed as Parquet files in a folder.

    This replays a recorded topic dump through the same jobs as a live topic.
    Files may sit in nested subfolders; folder names are not read as columns.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def csv_trade_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Pick up new headerless CSV trade files under the declared schema.

    Lines go through the same parser as a table of landed lines, so both give the
    same rows: blank lines are left out, a field that doesn't fit its type becomes null
    and the line is kept. Files may sit in nested (e.g. dated) subfolders.
    """
    lines = text_line_stream(spark, folder).select(F.lit(None).alias("file_path"), F.lit(None).alias("line_no"), F.col("value").alias("line"))
    return read_csv_trades(lines).select(*CSV_TRADE_SCHEMA.names)


def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new text files of a folder (nested subfolders included), one row per line.

    Lines end at ``\n`` only, so a carriage return stays part of the line.
    """
    return (
        spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    )


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP peer, one row per line in a ``value`` column.

    The socket source keeps no replayable offsets, so a restart loses lines in
    flight; use a file or Kafka source where that matters.
    """
    return (
        spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    )
