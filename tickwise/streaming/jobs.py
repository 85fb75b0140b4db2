"""The streaming jobs: trade ingest, moving statistics, screens, archive, summaries, word counts.

Trade jobs run in two stages. The ingest stage reads message envelopes (a
Kafka subscription or a replayed dump), counts each message identity once per
micro-batch, parses, and publishes accepted trades and the quarantine of
rejected messages, one folder per batch. Downstream jobs read the accepted
trades as a file stream and keep their own state and checkpoint.

The ingest stage remembers what it has taken in as ranges of offsets
(:mod:`tickwise.streaming.identities`), so a copy counts once however late it comes. A
streaming ``dropDuplicates`` would hold every identity ever seen in state, or, tied
to the event-time watermark, discard late trades that still belong in open windows.

Every job takes its checkpoint location, sinks and trigger as arguments, so the
same code runs continuously against Kafka or as bounded ``availableNow`` runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.parsing import millis_to_timestamp
from tickwise.functions.tokens import split_tokens
from tickwise.operators import messages, summary, windows
from tickwise.session import settings
from tickwise.streaming import corrections, progress
from tickwise.streaming import sinks as S
from tickwise.streaming.identities import OffsetLog

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("stockName", T.StringType()),
        T.StructField("tradeType", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("eventTimeReadable", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

#: For state that only grows: kept on local disks instead of the heap, and saved as changes only.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# ---------------------------------------------------------------- ingest


class RejectedMessage(ValueError):
    """A message that does not parse, met by a job that must stop there."""


def _stop_at_rejected(rejected: DataFrame, ready: Callable[[], object] | None) -> None:
    first = rejected.orderBy(*messages.IDENTITY).first()
    if first is not None:
        if ready:
            ready()  # the jobs behind finish what was published before
        raise RejectedMessage(
            f"topic={first.topic} partition={first.partition} offset={first.offset} "
            f"reason={first.reason} payload={first.payload}")


def ingest_batch(
    trades_root: str, rejects_root: str, *, strict: bool = False, counts_root: str | None = None, ready: Callable[[], object] | None = None,
):
    """The ``foreachBatch`` body of the ingest stage.

    With ``strict`` a batch is checked whole before anything of it is published, and a
    message that does not parse stops the job there; a restart meets the same batch again.
    ``counts_root`` takes one row of counts for each batch that holds a new message.

    ``ready`` is called before the trades of a batch can be seen. If it waits until the jobs
    behind are through what they have, each batch here is one batch there too, and is
    parsed and written while they work on the one before.
    """
    log = OffsetLog(f"{trades_root}/_identities")

    def each(batch: DataFrame, batch_id: int) -> None:
        seen = log.seen(batch.sparkSession, batch_id)
        parsed = messages.parse_messages(log.unseen(messages.distinct_messages(batch), seen)).persist()
        try:
            accepted = parsed.where(F.col("reason").isNull()).select(*messages.TRADE_COLUMNS)
            rejected = parsed.where(F.col("reason").isNotNull()).select(
                *messages.IDENTITY, "payload", "reason", F.col("arrival_time")
            )
            parsed.count()  # parses once, before the writers below start side by side
            if strict:
                _stop_at_rejected(rejected, ready)
            # A batch that is run again skips what it had published, so the order doesn't matter.
            outputs = [(rejected, rejects_root)]
            if counts_root:
                outputs.append((progress.message_counts(parsed), counts_root))
            S.run_all([
                partial(S.write_batch_once, accepted, trades_root, batch_id, ready=ready),
                *(partial(S.write_batch_once, df, root, batch_id) for df, root in outputs),
                partial(log.add, parsed.select(*messages.IDENTITY), seen, batch_id),
            ])
        finally:
            parsed.unpersist()

    return each


def start_ingest(
    envelopes: DataFrame,
    trades_root: str,
    rejects_root: str,
    checkpoint: str,
    *,
    topics: Iterable[str] | None = None,
    strict: bool = False,
    counts_root: str | None = None,
    ready: Callable[[], object] | None = None,
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
):
    """Start the ingest stage: accepted trades to ``trades_root``, rejects to ``rejects_root``.

    ``topics`` narrows a stream carrying several topics to those the job subscribes to. For
    ``ready`` see :func:`ingest_batch`.
    """
    source = envelopes.where(F.col("topic").isin(list(topics))) if topics else envelopes
    each = ingest_batch(trades_root, rejects_root, strict=strict, counts_root=counts_root, ready=ready)
    return S.start(source, each, checkpoint, trigger=trigger, name=name)


def trade_stream(spark: SparkSession, trades_root: str) -> DataFrame:
    """Accepted trades published by the ingest stage, as a stream (the folder may still be empty)."""
    S.make_dirs(spark, trades_root)
    return spark.readStream.schema(TRADE_SCHEMA).parquet(trades_root)


def published(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Everything published under ``root`` so far, as a table (``batch_id`` included)."""
    return S.read_published(spark, root, schema)


# ---------------------------------------------------------------- moving statistics


def moving_stats(
    trades: DataFrame,
    size: str = "3 seconds",
    slide: str = "1 second",
    delay: str = "5 seconds",
    mean_name: str = "price",
) -> DataFrame:
    """Watermarked sliding-window statistics per symbol (append mode emits closed windows once)."""
    return windows.window_stats(trades.withWatermark("timestamp", delay), size, slide, mean_name=mean_name)


def statistics_sinks(
    out_root: str | None = None,
    *,
    console_rows: int | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
) -> list[S.Sink]:
    """Console, keyed JSON messages on Kafka and Parquet files, as requested."""
    out: list[S.Sink] = []
    if console_rows:
        out.append(S.console_sink(console_rows))
    if kafka_servers and kafka_topic:
        out.append(S.mapped(messages.json_messages, S.kafka_sink(kafka_servers, kafka_topic)))
    if out_root:
        out.append(S.file_sink(out_root))
    return out


def start_moving_stats(
    trades: DataFrame,
    checkpoint: str,
    sinks: Iterable[S.Sink],
    *,
    size: str = "3 seconds",
    slide: str = "1 second",
    delay: str = "5 seconds",
    mean_name: str = "price",
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
):
    """Start the moving-statistics job: each closed window published once to every sink."""
    stats = moving_stats(trades, size, slide, delay, mean_name)
    return S.start(stats, S.fan_out(sinks), checkpoint, output_mode="append", trigger=trigger, name=name)


def start_window_stats_complete(
    trades: DataFrame,
    checkpoint: str,
    sinks: Iterable[S.Sink],
    *,
    size: str = "10 seconds",
    slide: str = "5 seconds",
    mean_name: str = "avgPrice",
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
):
    """Window statistics re-emitted whole after every batch (complete mode).

    Complete mode keeps every window and never drops a late trade, so no
    watermark is applied; state grows with the number of windows, so it is kept on disk.
    """
    stats = windows.window_stats(trades, size, slide, mean_name=mean_name)
    with settings(trades.sparkSession, DISK_STATE):
        return S.start(stats, S.fan_out(sinks, whole=True), checkpoint, output_mode="complete", trigger=trigger, name=name)


def start_symbol_stats(
    trades: DataFrame, checkpoint: str, sinks: Iterable[S.Sink], *,
    trigger: Mapping[str, object] | None = None, name: str | None = None,
):
    """Running all-time price statistics per symbol, re-emitted whole after every batch."""
    return S.start(windows.symbol_stats(trades), S.fan_out(sinks, whole=True), checkpoint, output_mode="complete",
                   trigger=trigger, name=name)


class RunningJob:
    """The queries of one job, in the order in which data passes through them."""

    def __init__(self, queries: Iterable):
        self.queries = list(queries)

    def drain(self) -> None:
        """Process everything that has arrived; raises what stopped a query."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Wait until the job ends; raises what stopped a query."""
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def run_moving_stats(
    envelopes: DataFrame,
    topics: Iterable[str],
    sinks: Iterable[S.Sink],
    folder: str,
    *,
    strict: bool = False,
    bounded: bool = False,
    in_step: bool = False,
    size: str = "3 seconds",
    slide: str = "1 second",
    delay: str = "5 seconds",
    mean_name: str = "price",
) -> RunningJob:
    """The main job in one call: messages of ``topics`` in, each closed window once to every sink.

    ``folder`` keeps offsets, window state, accepted trades and the quarantine; starting again
    with the same one resumes the job. With ``strict`` the first message that does not parse stops
    it instead. A ``bounded`` run takes what has arrived, reports on it (:func:`run_reports`) and ends.
    ``in_step`` lets the windows take one batch of messages at a time, so that the watermark moves
    after each, while the next is being parsed; otherwise they take all that is there.
    """
    spark, trigger = envelopes.sparkSession, {"availableNow": True} if bounded else None
    behind: list = []
    ready = (lambda: RunningJob(behind).drain()) if in_step else None
    start_messages = lambda: start_ingest(envelopes, f"{folder}/trades", f"{folder}/rejects", f"{folder}/checkpoints/ingest", topics=topics,
                                          strict=strict, counts_root=f"{folder}/counts" if bounded else None, ready=ready, trigger=trigger)
    if bounded:
        ingest = start_messages()
        ingest.awaitTermination()
    emitted = [lambda df, batch_id: S.write_batch_once(df.agg(F.count("*").alias("emitted")), f"{folder}/emitted", batch_id)] if bounded else []
    stats = start_moving_stats(trade_stream(spark, f"{folder}/trades"), f"{folder}/checkpoints/stats", [*sinks, *emitted],
                               size=size, slide=slide, delay=delay, mean_name=mean_name, trigger=trigger)
    if bounded:
        stats.awaitTermination()
        progress.report_run(spark, folder, size, slide, delay)
        return RunningJob([ingest, stats])
    behind.append(stats)
    return RunningJob([start_messages(), stats])


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each bounded run of the main job on ``folder`` that took in messages."""
    return S.read_published(spark, f"{folder}/reports", progress.REPORT).drop("batch_id")


def raw_vs_moving(trades: DataFrame, size: str = "3 seconds", slide: str = "1 second", delay: str = "5 seconds") -> DataFrame:
    """Each trade beside the mean price of its symbol's window that closes next after it.

    Trades wait in state for their own window: both sides carry the time at which the
    window closes, so one watermark closes the window, joins its trades and drops them from
    state. A trade too late for its window has no row, as the window doesn't count it.
    """
    timed = trades.withWatermark("timestamp", delay)
    stats = timed.groupBy(F.window("timestamp", size, slide).alias("window"), "stockName").agg(F.avg("price").alias("movingPrice"))
    stats = stats.select(F.window_time("window").alias("closes"), F.col("window.end").alias("end"), "stockName", "movingPrice").alias("stats")
    # A copy of the trade's time: only ``closes`` may carry the watermark into the join.
    time = F.timestamp_micros(F.unix_micros("timestamp")).alias("timestamp")
    own = timed.select(*messages.IDENTITY, "stockName", time, "price", F.window_time(F.window("timestamp", slide)).alias("closes")).alias("own")
    same = (F.col("own.closes") == F.col("stats.closes")) & (F.col("own.stockName") == F.col("stats.stockName"))
    return own.join(stats, same).select(*(f"own.{c}" for c in [*messages.IDENTITY, "stockName", "timestamp", "price"]), "end", "movingPrice")


def start_raw_vs_moving(
    trades: DataFrame, checkpoint: str, sinks: Iterable[S.Sink], *, delay: str = "5 seconds",
    trigger: Mapping[str, object] | None = None, name: str | None = None,
):
    """Start the feed of a live price chart: every trade once, with its moving average."""
    return S.start(raw_vs_moving(trades, delay=delay), S.fan_out(sinks), checkpoint, trigger=trigger, name=name)


def start_late_corrections(
    trades: DataFrame, folder: str, checkpoint: str, *, size: str = "3 seconds", slide: str = "1 second", delay: str = "5 seconds",
    trigger: Mapping[str, object] | None = None, name: str | None = None,
):
    """Publish windows again whenever trades come too late for them; see :func:`late_corrections`."""
    return S.start(trades, corrections.correct_batch(folder, size, slide, delay), checkpoint, trigger=trigger, name=name)


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The last correction of each window and symbol."""
    return last_update_per_key(spark, f"{folder}/corrections", ["start", "end", "stockName"], corrections.CORRECTION)


def start_processing_time_stats(
    spark: SparkSession, trades_root: str, checkpoint: str, sinks: Iterable[S.Sink], *, size: str = "4 seconds",
    trigger: Mapping[str, object] | None = None, name: str | None = None,
):
    """Statistics per symbol over windows of the time at which the ingest stage published each trade.

    That time is the file's own, so a batch that is run again counts its trades in the
    same windows. Each batch publishes the windows it changed, the last one included; the newest row
    of a window holds (:func:`last_update_per_key`). Windows leave the state once they are a minute old.
    """
    S.make_dirs(spark, trades_root)
    stream = spark.readStream.schema(TRADE_SCHEMA).parquet(trades_root).select("*", F.col("_metadata.file_modification_time").alias("processed_at"))
    stats = windows.window_stats(stream.withWatermark("processed_at", "1 minute"), size, time="processed_at", mean_name="price")
    return S.start(stats, S.fan_out(sinks), checkpoint, output_mode="update", trigger=trigger, name=name)


# ---------------------------------------------------------------- screens and archive


def start_price_screen(
    trades: DataFrame,
    checkpoint: str,
    sinks: Iterable[S.Sink],
    *,
    threshold: float = 70.0,
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
):
    """Pass on each trade priced above the threshold, with no window and no state."""
    return S.start(messages.price_screen(trades, threshold), S.fan_out(sinks), checkpoint,
                   trigger=trigger, name=name)


def start_continuous_price_screen(
    envelopes: DataFrame,
    kafka_servers: str,
    screened_topic: str,
    quarantine_topic: str,
    checkpoint_root: str,
    *,
    threshold: float = 70.0,
    console_interval: str = "1 second",
    publish_interval: str = "10 seconds",
):
    """The screen on a live Kafka subscription under the continuous trigger.

    Records are projected and filtered as they arrive; the trigger interval
    only sets how often offsets are checkpointed. Continuous processing allows
    no shuffle, so the quarantine goes to its own topic and each query keeps its
    own checkpoint: the console every ``console_interval``, the symbol messages
    and the quarantine every ``publish_interval``.
    """
    parsed = messages.parse_messages(envelopes, continuous=True)
    screened = messages.price_screen(
        parsed.where(F.col("reason").isNull()).select(*messages.TRADE_COLUMNS), threshold
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        F.to_json(F.struct(*messages.IDENTITY, "payload", "reason")).alias("value")
    )
    console = (
        screened.writeStream.format("console").option("truncate", "false")
        .option("checkpointLocation", f"{checkpoint_root}/console")
        .trigger(continuous=console_interval).start()
    )
    publish = (
        messages.value_messages(screened).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", kafka_servers).option("topic", screened_topic)
        .option("checkpointLocation", f"{checkpoint_root}/publish")
        .outputMode("update").trigger(continuous=publish_interval).start()
    )
    quarantine = (
        rejected.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", kafka_servers).option("topic", quarantine_topic)
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(continuous=publish_interval).start()
    )
    return console, publish, quarantine


def archive_sink(root: str) -> S.Sink:
    """Append each batch once to Parquet files laid out by symbol.

    Rows are gathered by symbol before they are written, so a batch leaves about one file for each
    symbol in it; the rows of a hot symbol are spread over several tasks and files of even size.
    """
    return lambda df, batch_id: S.write_batch_once(df.drop("batch_id").hint("rebalance", "stockName"), root, batch_id, ["stockName"]) and None


def start_trade_archive(
    trades: DataFrame, out_root: str, checkpoint: str, *,
    trigger: Mapping[str, object] | None = None, name: str | None = None,
):
    """Append every accepted trade once to the archive; a restart neither loses nor repeats one.

    The ingest stage leaves many small files. This job can run on a slower trigger, such as
    an hour or one bounded run a day, and merges all that arrived since its last run.
    """
    return S.start(trades, archive_sink(out_root), checkpoint, trigger=trigger, name=name)


def quarantine(spark: SparkSession, rejects_root: str) -> DataFrame:
    """All messages that did not parse so far, with the hour in which they arrived."""
    rows = S.read_published(spark, rejects_root, "topic string, partition int, offset bigint, payload string, reason string, arrival_time timestamp")
    return rows.select(F.date_trunc("hour", "arrival_time").alias("batch_start"), *messages.IDENTITY, "payload", "reason")


# ---------------------------------------------------------------- landed CSV files


def start_trade_summary(
    csv_rows: DataFrame,
    checkpoint: str,
    sinks: Iterable[S.Sink],
    *,
    price_threshold: float = 70.0,
    quantity_threshold: float = 10.0,
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
):
    """Screened max price and mean quantity per symbol and side, whole after every batch.

    A group can leave the result when its mean falls, which only complete mode
    can show.
    """
    screened = summary.summary_screen(summary.trade_summary(csv_rows), price_threshold, quantity_threshold)
    return S.start(screened, S.fan_out(sinks, whole=True), checkpoint, output_mode="complete", trigger=trigger, name=name)


def csv_trades_with_event_time(csv_rows: DataFrame) -> DataFrame:
    """CSV trade rows with an exact event time; rows without a time are left out."""
    return csv_rows.withColumn("event_time", millis_to_timestamp(F.col("timestamp"))).where(
        F.col("event_time").isNotNull()
    )


def start_csv_moving_stats(
    csv_rows: DataFrame,
    checkpoint: str,
    sinks: Iterable[S.Sink],
    *,
    size: str = "3 seconds",
    slide: str = "1 second",
    delay: str = "5 seconds",
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
):
    """Watermarked 3 s/1 s statistics over landed CSV files, each closed window once."""
    rows = csv_trades_with_event_time(csv_rows).withWatermark("event_time", delay)
    stats = windows.window_stats(rows, size, slide, time="event_time", mean_name="price")
    return S.start(stats, S.fan_out(sinks), checkpoint, output_mode="append", trigger=trigger, name=name)


# ---------------------------------------------------------------- word counts


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Running count per token of a line stream (single-space token rule)."""
    return (
        lines.select(F.explode(split_tokens(F.col("value"))).alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def start_word_count(
    lines: DataFrame,
    checkpoint: str,
    sinks: Iterable[S.Sink],
    *,
    output_mode: str = "complete",
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
):
    """Word counts of a line stream: ``complete`` re-emits all counts, ``update`` only changed ones."""
    return S.start(running_word_counts(lines), S.fan_out(sinks, whole=output_mode == "complete"), checkpoint, output_mode=output_mode,
                   trigger=trigger, name=name)


def last_update_per_key(spark: SparkSession, root: str, keys: str | Iterable[str] = "value",
                        schema: str | None = "value string, count bigint") -> DataFrame:
    """From update-mode batches published under ``root``, each key's most recent row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = S.read_published(spark, root, schema)
    rest = F.struct("batch_id", *(c for c in rows.columns if c not in (*keys, "batch_id")))
    return rows.groupBy(*keys).agg(F.max_by(rest, "batch_id").alias("_last")).select(*keys, "_last.*").drop("batch_id")
