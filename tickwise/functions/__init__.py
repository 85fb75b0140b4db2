"""Column-level building blocks: field parsing, number rules and tokenizing."""

from tickwise.functions.parsing import (
    is_decimal,
    millis_to_timestamp,
    nonempty,
    split_csv_fields,
    split_fields_dropping_trailing_empty,
    to_double,
    to_int,
    to_long,
    utf8_text,
)
from tickwise.functions.tokens import split_tokens

__all__ = [
    "is_decimal",
    "millis_to_timestamp",
    "nonempty",
    "split_csv_fields",
    "split_fields_dropping_trailing_empty",
    "split_tokens",
    "to_double",
    "to_int",
    "to_long",
    "utf8_text",
]
