"""Binding rows to a declared record type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder, cast and check columns against a declared schema.

    Every declared column must be present (by name); extra columns are
    dropped. Casting follows Spark's ``DataFrame.to`` rules, so a value that
    cannot be represented fails the job instead of silently becoming null.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the declared record: {missing}")
    return df.select(*[f.name for f in schema.fields]).to(schema)
