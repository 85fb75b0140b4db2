"""Landed CSV trade files, read line by line.

The input is one row per physical line (``file_path``, ``line_no``, ``line``),
as a landing folder of headerless CSV files yields it. Reading is lenient: a
field that does not fit the declared six-field record becomes null and the
line is kept; :func:`csv_rejects` reports which lines did not fit and why.
Each file counts, so a file landed again under another name counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parsing import (
    millis_to_timestamp,
    nonempty,
    split_csv_fields,
    to_double,
    to_int,
    to_long,
)

CSV_REJECT_REASONS = ["field_count", "bad_price", "bad_quantity", "bad_timestamp"]


def _line_body(line: Column) -> Column:
    """The line without its line end: one trailing carriage return belongs to the end."""
    return F.regexp_replace(line, r"\r\z", "")


def _split(lines: DataFrame) -> DataFrame:
    body = _line_body(F.col("line"))
    # A one-row generator holds the split fields, so filters on them are not
    # pushed below it and inlined (which would split the line again per field).
    return lines.select(
        F.inline(F.array(F.struct(
            F.col("file_path"), F.col("line_no"), body.alias("body"),
            split_csv_fields(body).alias("f"),
        )))
    ).where(F.trim(F.col("body")) != "")


def read_csv_trades(lines: DataFrame) -> DataFrame:
    """One typed row per non-blank line, identified by ``file_path`` and ``line_no``.

    Missing, empty or invalid fields are null; fields after the sixth are
    ignored; text is kept as written. ``timestamp`` stays epoch milliseconds.
    """
    f = F.col("f")
    return _split(lines).select(
        "file_path",
        "line_no",
        nonempty(F.get(f, 0)).alias("stockName"),
        nonempty(F.get(f, 1)).alias("tradeType"),
        to_double(F.get(f, 2)).alias("price"),
        to_int(F.get(f, 3)).alias("quantity"),
        to_long(F.get(f, 4)).alias("timestamp"),
        nonempty(F.get(f, 5)).alias("eventTimeReadable"),
    )


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not fit the record, with the first reason each fails.

    Empty fields alone do not reject a line; a non-empty field that is not
    valid for its type does.
    """
    f = F.col("f")

    def bad(i: int, parsed: Column) -> Column:
        text = F.get(f, i)
        return (text != "") & parsed.isNull()

    reason = (
        F.when(F.size(f) != 6, F.lit("field_count"))
        .when(bad(2, to_double(F.get(f, 2))), F.lit("bad_price"))
        .when(bad(3, to_int(F.get(f, 3))), F.lit("bad_quantity"))
        .when(bad(4, to_long(F.get(f, 4))), F.lit("bad_timestamp"))
    )
    return (
        _split(lines)
        .select("file_path", "line_no", F.col("body").alias("line"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def with_event_time(rows: DataFrame, millis: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add the exact UTC timestamp of an epoch-millisecond column (null stays null)."""
    return rows.withColumn(name, millis_to_timestamp(F.col(millis)))


def event_times(csv_rows: DataFrame) -> DataFrame:
    """``file_path``, ``line_no`` and the exact event time of each CSV trade row."""
    return with_event_time(csv_rows).select("file_path", "line_no", "event_time")
