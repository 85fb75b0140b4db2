"""The streaming jobs on hand-worked messages, released batch by batch. All trades are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tickwise.operators import csv_trades
from tickwise.sources import streams
from tickwise.streaming import jobs
from tickwise.streaming import sinks as S

DAY = datetime(2026, 3, 2, tzinfo=timezone.utc)
STATS = "start timestamp, end timestamp, stockName string, price double, minPrice double, maxPrice double, count bigint"


class Topic:
    """A folder of message files that a job watches; every ``send`` is one batch."""

    def __init__(self, spark, root):
        self.spark, self.root, self.offset, self.sent = spark, root, 0, 0
        os.makedirs(f"{root}/incoming")

    def send(self, *trades, at: int | None = None) -> None:
        """Trades as (symbol, second, price); text is sent as it is. ``at`` repeats offsets from there on."""
        rows, first = [], self.offset if at is None else at
        for i, t in enumerate(trades):
            value = t if isinstance(t, str) else f"{t[0]},BUY ,{t[2]},1,{round((DAY.timestamp() + t[1]) * 1000)},x"
            rows.append((None, value.encode(), "t", 0, first + i, DAY + timedelta(hours=self.sent), 0))
        self.offset = max(self.offset, first + len(trades))
        self.sent += 1
        path = f"{self.root}/staged-{self.sent}"
        self.spark.createDataFrame(rows, streams.ENVELOPE_SCHEMA).coalesce(1).write.parquet(path)
        os.rename(path, f"{self.root}/incoming/{self.sent}")

    def stream(self):
        return streams.envelope_file_stream(self.spark, f"{self.root}/incoming")


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, str(tmp_path))


def second(t) -> float:
    return (t.replace(tzinfo=timezone.utc) - DAY).total_seconds()


def test_every_trade_stands_beside_its_closed_window_once(spark, topic):
    root = topic.root
    ingest = jobs.start_ingest(topic.stream(), f"{root}/trades", f"{root}/rejects", f"{root}/c1")
    chart = jobs.start_raw_vs_moving(jobs.trade_stream(spark, f"{root}/trades"), f"{root}/c2", [S.file_sink(f"{root}/out")])
    job = jobs.RunningJob([ingest, chart])
    try:
        topic.send(("A", 10.5, 1.0), ("A", 11.0, 3.0), ("B", 11.2, 8.0), ("A", 20.0, 5.0))  # watermark 15 s
        job.drain()
        # The first is too late for its window, the second isn't, and the third closes all before 95 s.
        topic.send(("A", 14.1, 9.0), ("A", 17.9, 7.0), ("A", 100.0, 1.0))
        job.drain()
    finally:
        job.stop()
    found = sorted((r.stockName, second(r.timestamp), second(r.end), r.movingPrice) for r in jobs.published(spark, f"{root}/out").collect())
    assert found == [("A", 10.5, 11.0, 1.0), ("A", 11.0, 12.0, 2.0), ("A", 17.9, 18.0, 7.0), ("A", 20.0, 21.0, 5.0), ("B", 11.2, 12.0, 8.0)]


def test_late_trades_correct_their_closed_windows(spark, topic):
    root = topic.root
    ingest = jobs.start_ingest(topic.stream(), f"{root}/trades", f"{root}/rejects", f"{root}/c1")
    start = lambda: jobs.start_late_corrections(jobs.trade_stream(spark, f"{root}/trades"), f"{root}/late", f"{root}/c2")
    job = jobs.RunningJob([ingest, start()])
    topic.send(("A", 10.0, 2.0), ("A", 30.0, 1.0))  # watermark 25 s
    job.drain()
    topic.send(("A", 10.5, 4.0), ("B", 23.5, 7.0))  # B is late for two of its three windows
    job.drain()
    job.queries[1].stop()
    job = jobs.RunningJob([ingest, start()])  # resumes on its checkpoint
    topic.send(("A", 12.0, 9.0))
    job.drain()
    job.stop()
    found = sorted((r.stockName, second(r.start), r.publishedPrice, r.price, r.maxPrice, r["count"], r.late) for r in jobs.late_corrections(spark, f"{root}/late").collect())
    assert found == [
        ("A", 8.0, 2.0, 3.0, 4.0, 2, 1), ("A", 9.0, 2.0, 3.0, 4.0, 2, 1), ("A", 10.0, 2.0, 5.0, 9.0, 3, 2),
        ("A", 11.0, None, 9.0, 9.0, 1, 1), ("A", 12.0, None, 9.0, 9.0, 1, 1), ("B", 21.0, None, 7.0, 7.0, 1, 1), ("B", 22.0, None, 7.0, 7.0, 1, 1),
    ]


def test_strict_job_stops_at_the_same_batch_again(spark, topic):
    root = topic.root
    start = lambda: jobs.run_moving_stats(topic.stream(), ["t"], [S.file_sink(f"{root}/out")], f"{root}/job", strict=True)
    job = start()
    topic.send(("A", 1.0, 1.0), ("A", 60.0, 2.0))
    job.drain()
    published = lambda: sorted((second(r.start), r.stockName, r["count"]) for r in jobs.published(spark, f"{root}/out", STATS).collect())
    before = published()
    assert before == [(-1.0, "A", 1), (0.0, "A", 1), (1.0, "A", 1)]
    topic.send(("A", 200.0, 1.0), "broken")
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="offset=3 reason=too_few_fields payload=broken"):
            job.drain()
        job.stop()
        assert published() == before and S.published_batches(spark, f"{root}/job/trades") == [0]
        job = start()
    job.stop()


def test_windows_take_one_batch_at_a_time_in_step(spark, topic):
    """All has arrived before the job starts, yet the trade at 20 s is late, as the batch before it closed its windows."""
    root = topic.root
    topic.send(("A", 10.0, 1.0), ("A", 60.0, 1.0))
    topic.send(("A", 20.0, 1.0), ("A", 100.0, 1.0))
    topic.send(("A", 70.0, 1.0), ("A", 200.0, 1.0))
    one_by_one = streams.envelope_file_stream(spark, f"{root}/incoming", max_files_per_trigger=1)
    job = jobs.run_moving_stats(one_by_one, ["t"], [S.file_sink(f"{root}/out")], f"{root}/job", in_step=True)
    try:
        job.drain()
    finally:
        job.stop()
    found = sorted(second(r.start) for r in jobs.published(spark, f"{root}/out", STATS).collect())
    assert found == [8.0, 9.0, 10.0, 58.0, 59.0, 60.0, 98.0, 99.0, 100.0]


def test_complete_windows_keep_their_state_on_disk(spark, topic):
    root, before = topic.root, spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    ingest = jobs.start_ingest(topic.stream(), f"{root}/trades", f"{root}/rejects", f"{root}/c1")
    stats = jobs.start_window_stats_complete(jobs.trade_stream(spark, f"{root}/trades"), f"{root}/c2", [S.current_sink(f"{root}/out")])
    job = jobs.RunningJob([ingest, stats])
    try:
        for price in (1.0, 3.0):
            topic.send(("A", 12.0, price))
            job.drain()
        assert any("rocksdb" in name.lower() for name in stats.lastProgress["stateOperators"][0]["customMetrics"])
    finally:
        job.stop()
    assert sorted((second(r.start), r.avgPrice) for r in S.latest_batch(spark, f"{root}/out").collect()) == [(5.0, 2.0), (10.0, 2.0)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_bounded_runs_report_what_they_lost_and_published(spark, topic):
    root = topic.root
    run = lambda: jobs.run_moving_stats(topic.stream(), ["t"], [S.file_sink(f"{root}/out")], f"{root}/job", bounded=True)
    topic.send(("A", 10.0, 1.0), "broken", ("A", 30.0, 1.0))  # watermark 25 s: three windows of the first trade
    run()
    run()  # nothing has arrived: no report
    topic.send(("A", 24.0, 1.0), ("B", 27.0, 1.0), at=2)  # offset 2 is a copy; one of B's windows is open at 28 to 30 s
    run()
    topic.send(("B", 23.5, 1.0), ("A", 60.0, 1.0))
    run()
    rows = [(r.messages, r.accepted, r.rejected, r.dropped, second(r.watermark), r.emitted) for r in jobs.run_reports(spark, f"{root}/job").orderBy("batch_start").collect()]
    assert rows == [(3, 2, 1, 0, 25.0, 3), (1, 1, 0, 0, 25.0, 0), (2, 2, 0, 2, 55.0, 7)]


def test_clock_windows_count_every_trade_once(spark, topic):
    root = topic.root
    ingest = jobs.start_ingest(topic.stream(), f"{root}/trades", f"{root}/rejects", f"{root}/c1")
    stats = jobs.start_processing_time_stats(spark, f"{root}/trades", f"{root}/c2", [S.file_sink(f"{root}/out")], size="1 second")
    job = jobs.RunningJob([ingest, stats])
    try:
        for i in range(3):
            topic.send(("A", 1000.0 - i * 400, 1.0 + i), ("B", 5.0, 2.0))  # trade times don't matter
            job.drain()
    finally:
        job.stop()
    rows = jobs.last_update_per_key(spark, f"{root}/out", ["start", "end", "stockName"], STATS)
    assert rows.select("start").distinct().count() > 1
    totals = {r.stockName: (r.n, r.high) for r in rows.groupBy("stockName").agg(F.sum("count").alias("n"), F.max("maxPrice").alias("high")).collect()}
    assert totals == {"A": (3, 3.0), "B": (3, 2.0)}


def test_complete_results_keep_two_folders_and_archives_few_files(spark, topic):
    root = topic.root
    ingest = jobs.start_ingest(topic.stream(), f"{root}/trades", f"{root}/rejects", f"{root}/c1")
    start = lambda: [
        jobs.start_symbol_stats(jobs.trade_stream(spark, f"{root}/trades"), f"{root}/c2", [S.current_sink(f"{root}/stats")]),
        jobs.start_trade_archive(jobs.trade_stream(spark, f"{root}/trades"), f"{root}/archive", f"{root}/c3"),
    ]
    job = jobs.RunningJob([ingest, *start()])
    for i in range(4):
        topic.send(*((s, float(i), 1.0) for s in "AAAABC"))
        job.drain()
        if i == 1:  # both resume on their checkpoints
            jobs.RunningJob(job.queries[1:]).stop()
            job = jobs.RunningJob([ingest, *start()])
    job.stop()
    assert len(S.published_batches(spark, f"{root}/stats")) <= 4  # two of each run
    assert {r.stockName: r["count"] for r in S.latest_batch(spark, f"{root}/stats").collect()} == {"A": 16, "B": 4, "C": 4}
    archive = spark.read.parquet(f"{root}/archive")
    assert archive.count() == archive.select("offset").distinct().count() == 24
    assert len(archive.inputFiles()) == 12  # one for each symbol and batch


# Deliberately damaged lines, made up for the test.
CSV_FILES = [
    ["A,BUY ,1.5d,1,1000,x", "A,BUY ,Inf,2,2000,x", "A,BUY ,2.5,3,3000,x\r", "", " ", "stockName,tradeType,price,quantity,timestamp,eventTimeReadable"],
    ['"A",SELL, 7.0,+4,3500,"x, y"', "A,SELL,1e2,5.0,60000,x,more", "B", "A,BUY ,NaN,6,99999999999999999999,x"],
]


def test_csv_streams_parse_as_tables_and_resume(spark, tmp_path):
    root = str(tmp_path)
    os.makedirs(f"{root}/in")
    start = lambda: jobs.RunningJob([
        S.start(streams.csv_trade_stream(spark, f"{root}/in"), S.fan_out([S.file_sink(f"{root}/rows")]), f"{root}/c1"),
        jobs.start_csv_moving_stats(streams.csv_trade_stream(spark, f"{root}/in"), f"{root}/c2", [S.file_sink(f"{root}/stats")]),
        jobs.start_trade_summary(streams.csv_trade_stream(spark, f"{root}/in"), f"{root}/c3", [S.current_sink(f"{root}/summary", ["stockName"])], price_threshold=1.0, quantity_threshold=1.0),
    ])
    for i, lines in enumerate(CSV_FILES):
        with open(f"{root}/staged", "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
        os.rename(f"{root}/staged", f"{root}/in/{i}.csv")
        job = start()  # every file meets a restarted job
        job.drain()
        job.stop()
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(sum(CSV_FILES, []))], "file_path string, line_no int, line string")
    rows = lambda df: sorted(map(repr, df.select(*streams.CSV_TRADE_SCHEMA.names).collect()))
    assert rows(S.read_published(spark, f"{root}/rows")) == rows(csv_trades.read_csv_trades(table))
    # Windows up to 55 s: the first two trades have no price, but the row at 3.5 s has one.
    stats = {(r.start.second, r["count"], r.maxPrice) for r in jobs.published(spark, f"{root}/stats", STATS).where("end >= timestamp'1970-01-01 00:00:04'").collect()}
    assert stats == {(2, 2, 7.0), (3, 2, 7.0), (1, 2, 7.0)}
    summary = {(r.tradeType, r.maxPrice, r.avgQuantity) for r in S.latest_batch(spark, f"{root}/summary").collect()}
    assert summary == {("SELL", 100.0, 4.0)}


def test_console_rows_are_printed_in_tasks(spark, capsys):
    """All rows of a batch can be more than the driver takes: it prints only their number."""
    S.console_sink(None)(spark.createDataFrame([("AAA", 1.5), (None, 2.0)], "stockName string, price double"), 3)
    printed = capsys.readouterr().out
    assert "batch 3: 2 rows of stockName | price" in printed
    assert "AAA" not in printed


def test_a_batch_is_worked_out_once_before_its_sinks_start(spark):
    worked = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        worked.add(1)
        return x

    seen = []
    sink = lambda df, batch_id: seen.append((batch_id, worked.value))
    S.fan_out([sink, sink])(spark.range(10, numPartitions=4).select(counted("id").alias("id")), 0)
    assert seen == [(0, 10), (0, 10)]
    S.fan_out([sink, sink])(spark.range(0), 1)
    assert len(seen) == 2
    S.fan_out([sink, sink], whole=True)(spark.range(0), 2)  # an empty whole result replaces the one before
    assert [batch_id for batch_id, _ in seen[2:]] == [2, 2]


def test_a_partitioned_result_has_one_file_for_each_folder(spark, tmp_path):
    rows = spark.range(40, numPartitions=8).select((F.col("id") % 2).cast("string").alias("stockName"), "id")
    S.current_sink(str(tmp_path), ["stockName"])(rows, 0)
    assert S.latest_batch(spark, str(tmp_path)).count() == 40
    assert len(S.latest_batch(spark, str(tmp_path)).inputFiles()) == 2
