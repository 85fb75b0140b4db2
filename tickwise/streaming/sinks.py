"""Sinks for streaming jobs: files written once per micro-batch, console, Kafka.

A job hands each micro-batch to a list of sinks from ``foreachBatch``. File
output is exactly-once per batch: the batch is written to a hidden staging
folder and then renamed to ``batch_id=N``; a batch that Spark replays after a
failure finds its folder already there and is skipped. Hidden folders (``_``)
are ignored by Spark readers, so a reader never sees half a batch.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Sink = Callable[[DataFrame, int], None]


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within one file system; atomic on HDFS and local disks."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only folders that they wrote themselves in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def published_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches published under ``root``, ascending."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("batch_id="))


def write_batch_once(
    df: DataFrame, root: str, batch_id: int, partition_by: Iterable[str] = (), fmt: str = "parquet",
    partitions: int | None = None, ready: Callable[[], object] | None = None,
) -> bool:
    """Write one micro-batch under ``root/batch_id=N`` unless it is already there.

    ``partitions`` spreads (or gathers) the batch over that many files with a
    round-robin shuffle first; off by default. ``ready`` is called once all is written and
    before readers can see it. Returns False when the batch had been published before (a replay).
    """
    spark = df.sparkSession
    if partitions:
        df = df.repartition(partitions)
    target = f"{root}/batch_id={batch_id}"
    if path_exists(spark, target):
        return False
    staging = f"{root}/_staging/batch_id={batch_id}-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(staging)
    if ready:
        ready()
    rename(spark, staging, target)
    return True


def file_sink(root: str, partition_by: Iterable[str] = (), partitions: int | None = None) -> Sink:
    """Publish each micro-batch once as Parquet under ``root``."""
    cols = tuple(partition_by)
    return lambda df, batch_id: write_batch_once(df, root, batch_id, cols, partitions=partitions) and None


def current_sink(root: str, partition_by: Iterable[str] = ()) -> Sink:
    """Publish a result that every micro-batch replaces whole, as a complete-mode job does.

    A new result appears under its final name at once, and readers take the newest
    (:func:`latest_batch`). The one before stays for readers that have it open; older ones
    that this sink wrote are deleted, so storage doesn't grow with the number of batches. Rows of
    one partition folder are gathered first, so that it gets about one file.
    """
    cols, made = tuple(partition_by), []

    def publish(df: DataFrame, batch_id: int) -> None:
        if write_batch_once(df.hint("rebalance", *cols) if cols else df, root, batch_id, cols):
            made.append(f"{root}/batch_id={batch_id}")
        while len(made) > 2:
            remove(df.sparkSession, made.pop(0))

    return publish


def _print_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sys.stdout.write("".join(f"{line}\n" for line in batch.column(0).to_pylist()))
        sys.stdout.flush()
        yield pa.record_batch([pa.array([batch.num_rows])], ["printed"])


def console_sink(rows: int | None = 20, truncate: bool = False) -> Sink:
    """Print up to ``rows`` rows of each micro-batch on the driver; with None all of them, one line each.

    All rows can be more than one process takes, so each task prints its own: on a cluster
    they stand in the output of the executors, under the driver's heading with their number.
    """

    def show(df: DataFrame, batch_id: int) -> None:
        if rows is not None:
            print(f"-------- batch {batch_id} --------")
            df.show(rows, truncate=truncate)
            return
        line = F.concat_ws(" | ", *(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("None")) for c in df.columns))
        printed = df.select(line.alias("line")).mapInArrow(_print_rows, "printed long").agg(F.sum("printed")).first()[0]
        print(f"-------- batch {batch_id}: {printed or 0} rows of", " | ".join(df.columns), "--------")

    return show


def kafka_sink(bootstrap_servers: str, topic: str, options: Mapping[str, str] | None = None) -> Sink:
    """Publish each micro-batch to a Kafka topic; the frame must hold ``value`` and may hold ``key``.

    Kafka delivery is at least once: a replayed batch is sent again.
    """

    def publish(df: DataFrame, batch_id: int) -> None:
        writer = (
            df.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()

    return publish


def mapped(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """A sink that first reshapes the batch, e.g. into messages."""
    return lambda df, batch_id: sink(transform(df), batch_id)


def run_all(tasks: Iterable[Callable[[], object]]) -> None:
    """Run independent Spark jobs of a batch side by side; raises the first failure once all have ended."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


def fan_out(sinks: Iterable[Sink], whole: bool = False) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` function writing each batch to every sink, side by side, from one computation.

    With several sinks a batch without rows is passed on only if it is the ``whole`` result, which it then replaces.
    """
    sinks = list(sinks)

    def each(df: DataFrame, batch_id: int) -> None:
        if len(sinks) == 1:
            sinks[0](df, batch_id)
            return
        df.persist()
        try:
            # Computed before the sinks start: side by side, executors would each work it out and commit its state.
            if df.count() or whole:
                run_all(partial(sink, df, batch_id) for sink in sinks)
        finally:
            df.unpersist()

    return each


def read_published(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Every batch published under ``root`` (with ``batch_id``); empty if nothing was published yet.

    Give ``schema`` (without ``batch_id``) to read a folder that may still be empty.
    """
    if schema is None:
        return spark.read.parquet(root)
    make_dirs(spark, root)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(root)


def latest_batch(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The rows of the newest published batch under ``root`` (a complete-mode result); no other batch is read."""
    batches = published_batches(spark, root)
    if not batches:
        return read_published(spark, root, schema)
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    return reader.parquet(f"{root}/batch_id={batches[-1]}")


def start(
    df: DataFrame,
    each_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
):
    """Start a streaming query that hands every micro-batch to ``each_batch``.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``,
    e.g. ``{"availableNow": True}`` or ``{"processingTime": "5 seconds"}``;
    by default batches run back to back.
    """
    writer = (
        df.writeStream.foreachBatch(each_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_memory(
    df: DataFrame,
    name: str,
    *,
    output_mode: str = "append",
    trigger: Mapping[str, object] | None = None,
    checkpoint: str | None = None,
):
    """Expose a stream's output as the in-memory table ``name`` for SQL.

    The table lives on the driver, so this is for small results: inspection,
    tests and dashboards over aggregates, never raw feeds.
    """
    writer = df.writeStream.format("memory").queryName(name).outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


PROGRESS_SCHEMA = (
    "run_id string, batch_id bigint, input_rows bigint, watermark string, "
    "dropped_by_watermark bigint, state_rows bigint"
)


def progress_rows(query) -> list[tuple]:
    """One tuple per micro-batch the query ran: inputs, watermark, rows dropped as late, state rows.

    Read from the query's own progress reports (a few numbers per batch).
    """
    out = []
    for p in query.recentProgress:
        ops = p.get("stateOperators") or []
        out.append((
            p.get("runId"),
            p.get("batchId"),
            p.get("numInputRows"),
            (p.get("eventTime") or {}).get("watermark"),
            sum(o.get("numRowsDroppedByWatermark", 0) for o in ops),
            sum(o.get("numRowsTotal", 0) for o in ops),
        ))
    return out
