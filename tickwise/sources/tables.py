"""Batch readers for the feed tables kept as Parquet.

``trade_messages`` holds message envelopes exactly as a topic read returns them
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), ``trade_csv_lines`` the lines of landed CSV files,
``text_lines`` the lines of a word feed and ``search_queries`` the lookup words.
Reads are lazy and columnar: Catalyst prunes the columns a job does not use and
pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_messages")


def trade_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_csv_lines")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def search_queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_queries")
