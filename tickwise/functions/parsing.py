"""Column expressions that validate and convert the text fields of a trade record.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's own
functions, so parsing stays inside whole-stage code generation and is pushed
wherever Catalyst wants it. Spark's casts are deliberately not used on their own
to decide validity: ``try_cast`` accepts ``"1.5d"``, ``"inf"`` or ``" 7"``,
which the record format rejects, so every number is matched against an explicit
pattern first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, not $: in Java regular expressions $ also matches before
# a final line terminator, which would let "12\n" pass as a number.

# Characters a decimal field may carry around its number: everything up to and
# including U+0020, the set Java's number parser trims.
_PAD = r"[\x00-\x20]"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; NaN and Infinity are spelt out.
DECIMAL_PATTERN = (
    rf"^{_PAD}*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_PAD}*\z"
)

# An integer: optional sign followed by ASCII digits only, nothing around it.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Largest magnitude of epoch milliseconds that fits a Spark timestamp
# (microseconds in a signed 64-bit long).
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def split_fields_dropping_trailing_empty(text: Column) -> Column:
    """Split at every comma and drop empty fields at the end; inner empty fields stay.

    This is the field rule of the wire format: ``"a,,b,,"`` gives
    ``["a", "", "b"]``. An empty string gives one empty field.
    """
    return F.split(F.rtrim(text, F.lit(",")), ",", -1)


def is_decimal(text: Column) -> Column:
    """True when the text is a decimal number under the record's number rules."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """The double value of a field, or null when it is not a valid decimal. The cast trims the padding itself."""
    return F.when(is_decimal(text), text.try_cast("double"))


def to_int(text: Column) -> Column:
    """The 32-bit value of a field, or null when it is not sign-plus-digits or overflows."""
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("int"))


def to_long(text: Column) -> Column:
    """The 64-bit value of a field, or null when it is not sign-plus-digits or overflows."""
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("bigint"))


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp, exactly (no floating point), null if out of range."""
    return F.when(
        millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )


def nonempty(text: Column) -> Column:
    """The field itself, or null when it is empty or missing."""
    return F.when(text != "", text)


# One field after each comma: a whole field in double quotes, or else all up to the
# next comma. Both parts are possessive, so a long line never needs backtracking.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields; a field in double quotes loses them and may hold commas.

    A doubled quote inside a quoted field stands for one quote character; a quote
    anywhere else is an ordinary character. All fields are kept, including empty
    ones at the end.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'(?s)^".*"\z') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
