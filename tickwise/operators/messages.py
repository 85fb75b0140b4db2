"""Trade message ingest and the outbound message formats.

A trade message carries six comma-separated fields in its payload:
``stockName,tradeType,price,quantity,epochMillis,eventTimeReadable``. The
ingest job turns envelopes into typed trades, sets aside the ones that do not
parse together with the first reason, and counts each message identity
``(topic, partition, offset)`` once, because a topic dump may hold the same
stretch of messages twice.

Parsing is a few projections of built-in expressions, after the one exchange that
drops the copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.parsing import (
    is_decimal,
    millis_to_timestamp,
    split_fields_dropping_trailing_empty,
    to_double,
    to_int,
    to_long,
    utf8_text,
)

IDENTITY = ["topic", "partition", "offset"]

TRADE_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "stockName",
    "tradeType",
    "price",
    "quantity",
    "timestamp",
    "eventTimeReadable",
]

# Reasons a message is rejected, in the order they are checked.
REJECT_REASONS = ["null_value", "too_few_fields", "bad_price", "bad_quantity", "bad_timestamp"]


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message identity, keeping the columns the parser reads.

    Rows sharing an identity are copies of one message, identical in every
    column, so a hash ``distinct`` over these columns counts each message once.
    Its one exchange spreads evenly, as identities are nearly all different.
    """
    return envelopes.select(*IDENTITY, "timestamp", "value").distinct()


def parse_messages(envelopes: DataFrame, *, continuous: bool = False) -> DataFrame:
    """Every envelope with its decoded payload, typed fields and first reject reason.

    ``reason`` is null for a message that parses. No rows are removed and no
    identity is deduplicated here. The payload is decoded and split once; the
    typed fields and the verdict are computed from that array. The continuous
    trigger takes projections only; for it, ``continuous`` leaves the generator
    out and gives the same rows.
    """
    payload = utf8_text(F.col("value"))
    # The decode and split sit in a one-row generator: a filter on the parsed
    # fields cannot be pushed below it and inlined, which would repeat the
    # split once per field it checks.
    message = F.struct(
        *[F.col(c) for c in IDENTITY],
        F.col("timestamp").alias("arrival_time"),
        F.col("value").isNull().alias("_null"),
        payload.alias("payload"),
        split_fields_dropping_trailing_empty(payload).alias("_f"),
    )
    decoded = envelopes.select(message.alias("m")).select("m.*") if continuous else envelopes.select(F.inline(F.array(message)))
    f = F.col("_f")
    typed = decoded.select(
        *IDENTITY, "arrival_time", "_null", "payload",
        F.size(f).alias("_n"),
        _field(f, 0).alias("stockName"),
        _field(f, 1).alias("tradeType"),
        is_decimal(_field(f, 2)).alias("_price_ok"),
        to_double(_field(f, 2)).alias("price"),
        to_int(_field(f, 3)).alias("quantity"),
        # A time that fits 64 bits but no timestamp (beyond year 294,000) is
        # left null and rejected, as it cannot be placed in any window.
        millis_to_timestamp(to_long(_field(f, 4))).alias("timestamp"),
        _field(f, 5).alias("eventTimeReadable"),
    )
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(F.col("_n") < 6, F.lit("too_few_fields"))
        .when(~F.col("_price_ok"), F.lit("bad_price"))
        .when(F.col("quantity").isNull(), F.lit("bad_quantity"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
    )
    return typed.select(
        *IDENTITY, "arrival_time", "payload", "stockName", "tradeType", "price", "quantity",
        "timestamp", "eventTimeReadable", reason.alias("reason"),
    )


def accepted_trades(envelopes: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed trades, one per accepted message identity.

    ``stockName`` and ``tradeType`` are kept exactly as sent. With
    ``dedup=False`` the caller guarantees each identity arrives once (a live
    topic read does).
    """
    source = distinct_messages(envelopes) if dedup else envelopes
    return parse_messages(source).where(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def rejected_messages(envelopes: DataFrame, dedup: bool = True) -> DataFrame:
    """The quarantine: each message identity that does not parse, with its first reason."""
    source = distinct_messages(envelopes) if dedup else envelopes
    return (
        parse_messages(source)
        .where(F.col("reason").isNotNull())
        .select(*IDENTITY, "payload", "reason")
    )


def reject_counts(envelopes: DataFrame) -> DataFrame:
    """Number of rejected messages per topic and reason, to watch feed quality."""
    return (
        rejected_messages(envelopes)
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def strict_trades(envelopes: DataFrame) -> DataFrame:
    """Typed trades, failing the whole job at the first message that does not parse.

    The check is a filter over every message, so column pruning cannot drop
    it; the error names the message identity and its payload.
    """
    checked = parse_messages(distinct_messages(envelopes)).where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("rejected trade message topic="),
                    F.coalesce(F.col("topic"), F.lit("null")),
                    F.lit(" partition="),
                    F.coalesce(F.col("partition").cast("string"), F.lit("null")),
                    F.lit(" offset="),
                    F.coalesce(F.col("offset").cast("string"), F.lit("null")),
                    F.lit(" reason="),
                    F.col("reason"),
                    F.lit(" payload="),
                    F.coalesce(F.col("payload"), F.lit("<null>")),
                )
            ).cast("boolean")
        )
    )
    return checked.select(*TRADE_COLUMNS)


def feeds(envelopes: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Accepted trades of several topics merged into one feed.

    A trade carried by two topics gives two rows; the topic filter reaches the
    Parquet scan as a pushed filter.
    """
    return accepted_trades(envelopes.where(F.col("topic").isin(list(topics))))


def price_screen(trades: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Trades priced strictly above the threshold; NaN and Infinity pass, as NaN sorts above all numbers."""
    return trades.where(F.col("price") > F.lit(threshold))


def json_messages(stats: DataFrame, key: str = "stockName") -> DataFrame:
    """One message per row: key is the symbol, value the whole row as JSON.

    Timestamps are ISO-8601 UTC text with milliseconds; null fields are left
    out. Spark's JSON writer quotes NaN and Infinity, which would turn them
    into strings; for the floating-point fields they are unquoted again, so
    they stay numbers for readers that accept them (quotes inside string values
    are escaped, so text fields cannot match).
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in stats.columns]),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"},
    )
    floats = [f.name for f in stats.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if floats:
        names = "|".join(re.escape(n) for n in floats)
        value = F.regexp_replace(value, f'"({names})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return stats.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def value_messages(df: DataFrame, column: str = "stockName") -> DataFrame:
    """One keyless message per row whose value is one column as text."""
    return df.select(F.col(column).cast("string").alias("value"))


def export_trades(trades: DataFrame) -> DataFrame:
    """Accepted trades back as comma-separated wire messages keyed by symbol.

    The inverse of :func:`accepted_trades`: the price is written with two
    decimals rounded half up (NaN and Infinity spelt out), quantity and epoch
    milliseconds as decimal integers, text fields as sent.
    """
    value = F.concat_ws(
        ",",
        F.col("stockName"),
        F.col("tradeType"),
        F.format_string("%.2f", F.col("price")),
        F.col("quantity").cast("string"),
        F.unix_millis(F.col("timestamp")).cast("string"),
        F.col("eventTimeReadable"),
    )
    return trades.select(*IDENTITY, F.col("stockName").alias("key"), value.alias("value"))
