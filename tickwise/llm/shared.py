"""Small helpers the operators share: table reading, written intermediates, hold-out folds, text slices."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import new_run_folder
from tickwise.sources.tables import read_table

__all__ = ["fold", "read_table", "slices", "small_batches", "worker_state", "written"]

_STATES: dict[str, dict] = {}

BATCH_BYTES = 4_000_000
#: A task holds back one row group when it writes. By default Parquet looks at its size only after 100 rows.
ROW_GROUP = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def written(df: DataFrame, label: str, *, compression: str = "zstd", together: int | None = None) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so an executor lost later costs a file read, not a
    recomputation, and non-deterministic columns keep their values. Row groups are
    small, so large rows don't pile up in a task. Rows of many megabytes may shrink on disk
    to little: for them, ``together`` is how many are read at once.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, label)}/table"
    most = {"parquet.block.row.count.limit": together} if together else {}
    df.write.options(compression=compression, **ROW_GROUP, **most).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, parts: int) -> Column:
    """``crc32`` of the key's decimal text modulo ``parts``: a stable fold number; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after bounding the Arrow batches of its session to ``BATCH_BYTES``.

    Whole texts and index blocks are large rows; by Spark's own bound a worker
    would hold many times what it works on. The setting stays for later queries.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def worker_state(owner: str) -> dict:
    """What a Python worker keeps between tasks for one operator, such as caches and indexes.

    Workers outlive a job. What other operators kept goes first, so that the stages of a
    pipeline don't add up in memory.
    """
    others = [n for n in _STATES if n != owner]
    for name in others:
        _STATES.pop(name).clear()
    if others:
        gc.collect()
        pa.default_memory_pool().release_unused()
    return _STATES.setdefault(owner, {})


def slices(column: pa.Array, most: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string, binary or list column, each of about ``most`` bytes (list values: a
    quarter as many); one longer value is a slice alone. Keeps what a task holds at once bounded."""
    lists = pa.types.is_list(column.type)
    sizes = pc.list_value_length(column) if lists else pc.binary_length(column)
    sizes = sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) * (4 if lists else 1)
    start = held = 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > most:
            yield column.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(column) or not len(column):
        yield column.slice(start)
