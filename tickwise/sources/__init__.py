"""Sources: Parquet tables, Kafka topics, CSV and text folders, sockets."""

from tickwise.sources.streams import (
    CSV_TRADE_SCHEMA,
    ENVELOPE_SCHEMA,
    csv_trade_stream,
    envelope_file_stream,
    kafka_batch,
    kafka_stream,
    socket_line_stream,
    text_line_stream,
)
from tickwise.sources.tables import (
    read_table,
    search_queries,
    text_lines,
    trade_csv_lines,
    trade_messages,
)

__all__ = [
    "CSV_TRADE_SCHEMA",
    "ENVELOPE_SCHEMA",
    "csv_trade_stream",
    "envelope_file_stream",
    "kafka_batch",
    "kafka_stream",
    "read_table",
    "search_queries",
    "socket_line_stream",
    "text_line_stream",
    "text_lines",
    "trade_csv_lines",
    "trade_messages",
]
