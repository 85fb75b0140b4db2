"""Record rules, window statistics and text rules on small rows built here.

All rows in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.parsing import split_csv_fields
from tickwise.operators import csv_trades, messages, summary, text, timeseries, windows
from tickwise.sources.streams import ENVELOPE_SCHEMA

UTC = dt.timezone.utc


def envelopes(spark, payloads, topic="t", start_offset=0, arrival=None):
    arrival = arrival or dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append((b"k", value, topic, 0, start_offset + i, arrival, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


WIRE_CASES = [
    ("AAA,BUY ,10.50,3,1700000000123,t", None),
    ("AAA,SELL,75,3,1700000000123,t", None),
    ("AAA,SELL,10.50,3,1700000000123,t,extra", None),
    (",SELL,10.50,3,1700000000123,t", None),
    ("AAA,SELL, 10.50 ,3,1700000000123,t", None),
    ("AAA,SELL,NaN,3,1700000000123,t", None),
    ("AAA,SELL,-Infinity,3,1700000000123,t", None),
    ("AAA,SELL,1e2,-3,1700000000,t", None),
    ("AAA,SELL,10.50,3,1700000000123,t\r", None),
    ("AAA,SELL,10.50,3,1700000000123", "too_few_fields"),
    ("AAA,SELL,10.50,3,1700000000123,", "too_few_fields"),
    ("AAA,SELL,10.50,3,1700000000123,,,", "too_few_fields"),
    ("AAA,SELL,,3,1700000000123,t", "bad_price"),
    ("AAA,SELL,N/A,3,1700000000123,t", "bad_price"),
    ("AAA,SELL,1.5d,3,1700000000123,t", "bad_price"),
    ("AAA,SELL,inf,3,1700000000123,t", "bad_price"),
    ("AAA,SELL,10,50,3,1700000000123,t", None),  # a comma decimal shifts the fields
    ("AAA,SELL,10.50,3.0,1700000000123,t", "bad_quantity"),
    ("AAA,SELL,10.50, 3,1700000000123,t", "bad_quantity"),
    ("AAA,SELL,10.50,3\n,1700000000123,t", "bad_quantity"),
    ("AAA,SELL,10.50,99999999999,1700000000123,t", "bad_quantity"),
    ("AAA,SELL,10.50,3,1700000000123.0,t", "bad_timestamp"),
    ("AAA,SELL,10.50,3,99999999999999999999,t", "bad_timestamp"),
    (None, "null_value"),
    (b"AAA,SELL,\xc3(\xff,3,1700000000123,t", "bad_price"),
]


def test_wire_records_accept_and_reject_by_rule(spark):
    env = envelopes(spark, [p for p, _ in WIRE_CASES])
    parsed = {r["offset"]: r for r in messages.parse_messages(env).collect()}
    for i, (payload, reason) in enumerate(WIRE_CASES):
        assert parsed[i]["reason"] == reason, (payload, parsed[i]["reason"])
    assert parsed[0]["tradeType"] == "BUY "
    assert parsed[1]["price"] == 75.0
    assert parsed[3]["stockName"] == ""
    assert parsed[4]["price"] == 10.5
    assert math.isnan(parsed[5]["price"])
    assert parsed[6]["price"] == float("-inf")
    assert parsed[7]["quantity"] == -3
    assert parsed[7]["timestamp"] == dt.datetime(1970, 1, 20, 16, 13, 20)
    assert parsed[8]["eventTimeReadable"] == "t\r"
    assert parsed[0]["timestamp"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert parsed[len(WIRE_CASES) - 1]["payload"] == "AAA,SELL,�(�,3,1700000000123,t"


def test_copies_count_once_and_rejects_are_disjoint(spark):
    payloads = ["A,BUY ,1.00,1,1700000000000,x", "bad", "B,SELL,2.00,2,1700000001000,y"]
    env = envelopes(spark, payloads).unionByName(envelopes(spark, payloads))
    # A producer retry: same bytes under a new offset is a separate message.
    env = env.unionByName(envelopes(spark, payloads[:1], start_offset=10))
    accepted = messages.accepted_trades(env).collect()
    rejected = messages.rejected_messages(env).collect()
    assert sorted(r["offset"] for r in accepted) == [0, 2, 10]
    assert [(r["offset"], r["reason"]) for r in rejected] == [(1, "too_few_fields")]
    counts = messages.reject_counts(env).collect()
    assert [(r["reason"], r["count"]) for r in counts] == [("too_few_fields", 1)]


def test_strict_parse_fails_on_a_bad_message_and_passes_clean_input(spark):
    clean = envelopes(spark, ["A,BUY ,1.00,1,1700000000000,x"])
    assert messages.strict_trades(clean).count() == 1
    with pytest.raises(Exception, match="rejected trade message"):
        messages.strict_trades(envelopes(spark, ["A,BUY ,1.00,1,1700000000000,x", "oops"])).collect()


def test_export_then_parse_round_trips(spark):
    payloads = ["A,BUY ,1.005,7,1700000000123,x", "B,SELL,NaN,0,-5,y z", "C,SELL,1e3,-2,42,w",
                " d,Sell,0.125,1,1700000000999,t\r", "E,BUY,Infinity,3,1,q"]
    trades = messages.accepted_trades(envelopes(spark, payloads))
    exported = messages.export_trades(trades)
    back = messages.accepted_trades(
        exported.select(F.lit(b"k").alias("key"), F.col("value").cast("binary").alias("value"),
                        "topic", "partition", "offset",
                        F.lit(dt.datetime(2026, 3, 2)).cast("timestamp").alias("timestamp"),
                        F.lit(0).alias("timestampType"))
    )
    original = {r["offset"]: r for r in trades.collect()}
    again = {r["offset"]: r for r in back.collect()}
    assert set(original) == set(again)
    for k, r in original.items():
        a = again[k]
        for c in ("stockName", "tradeType", "quantity", "timestamp", "eventTimeReadable"):
            assert r[c] == a[c]
        if math.isnan(r["price"]):
            assert math.isnan(a["price"])
        elif math.isinf(r["price"]):
            assert a["price"] == r["price"]
        else:
            assert abs(a["price"] - r["price"]) <= 0.005 + 1e-12
    values = {r["offset"]: r["value"] for r in exported.collect()}
    assert values[0].split(",")[2] == "1.01"  # half up on the written decimal
    assert values[2].split(",")[2] == "1000.00"


# Trades made up for the tests: offsets in milliseconds from 2026-01-05 09:00:00 UTC.
EXAMPLE = [
    (1000, "KVX", "BUY ", 10.0, 5), (2000, "QRN", "SELL", 40.0, 10), (4000, "KVX", "SELL", 20.0, 20),
    (6000, "KVX", "BUY ", 60.0, 15), (8000, "QRN", "SELL", 80.0, 30), (11000, "KVX", "SELL", 30.0, 40),
]


def example_trades(spark):
    base = dt.datetime(2026, 1, 5, 9, tzinfo=UTC)
    rows = [("t", 0, i, s, side, p, q, base + dt.timedelta(milliseconds=ms), "x")
            for i, (ms, s, side, p, q) in enumerate(EXAMPLE)]
    schema = ("topic string, partition int, offset bigint, stockName string, tradeType string, "
              "price double, quantity int, timestamp timestamp, eventTimeReadable string")
    return spark.createDataFrame(rows, schema)


def test_ten_second_windows_of_the_example(spark):
    got = {(r["start"].strftime("%H:%M:%S"), r["stockName"]): r
           for r in windows.window_stats(example_trades(spark), "10 seconds", "5 seconds").collect()}
    expected = {
        ("08:59:55", "KVX"): (15.0, 10.0, 20.0, 2), ("08:59:55", "QRN"): (40.0, 40.0, 40.0, 1),
        ("09:00:00", "KVX"): (30.0, 10.0, 60.0, 3), ("09:00:00", "QRN"): (60.0, 40.0, 80.0, 2),
        ("09:00:05", "KVX"): (45.0, 30.0, 60.0, 2), ("09:00:05", "QRN"): (80.0, 80.0, 80.0, 1),
        ("09:00:10", "KVX"): (30.0, 30.0, 30.0, 1),
    }
    assert set(got) == set(expected)
    for k, (mean, lo, hi, n) in expected.items():
        r = got[k]
        assert abs(r["avgPrice"] - mean) < 1e-9 and r["minPrice"] == lo and r["maxPrice"] == hi and r["count"] == n


def test_window_counts_follow_size_over_slide(spark):
    trades = example_trades(spark)
    for size, slide, k in [("3 seconds", "1 second", 3), ("6 hours", "1 hour", 6), ("6 seconds", None, 1)]:
        total = windows.window_stats(trades, size, slide).agg(F.sum("count")).first()[0]
        assert total == k * len(EXAMPLE)


def test_trade_summary_and_screen(spark):
    s = summary.trade_summary(example_trades(spark))
    rows = {(r["stockName"], r["tradeType"]): r for r in s.collect()}
    assert rows[("KVX", "SELL")]["maxPrice"] == 30.0
    assert rows[("KVX", "SELL")]["avgQuantity"] == 30.0
    screened = {(r["stockName"], r["tradeType"]) for r in summary.summary_screen(s, 70, 10).collect()}
    assert screened == {("QRN", "SELL")}


def test_csv_fields_with_stray_and_many_quotes(spark):
    # Damaged lines, made up for the test.
    lines = ['A,BUY ,1.5,2,1700000000000,5"x', ",a,", '"' * 4001 + ",b", '"' + '""' * 3000 + '",b', '"a,""b""",c', '"a"b,c']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").select("i", split_csv_fields(F.col("line")).alias("f")).collect()
    got = [r.f for r in sorted(rows, key=lambda r: r.i)]
    assert got[0] == ["A", "BUY ", "1.5", "2", "1700000000000", '5"x'] and got[1] == ["", "a", ""]
    assert [len(f) for f in got[2:4]] == [2, 2] and got[3][0] == '"' * 3000
    assert got[4:] == [['a,"b"', "c"], ['"a"b', "c"]]


def test_csv_lines_quotes_headers_and_line_ends(spark):
    lines = spark.createDataFrame([
        ("f.csv", 1, "stockName,tradeType,price,quantity,timestamp,eventTimeReadable\r"),
        ("f.csv", 2, '"KVX",BUY ,724.53,121,1772430525113,"2026-03-02 15:48:45.113, AEST"'),
        ("f.csv", 3, ""),
        ("f.csv", 4, "QRN,BUY ,399.05, 147,1772598997021,x\r\r"),
        ("f.csv", 5, "QRN,BUY ,406.52,28,1772771422831"),
        ("f.csv", 6, "A,B,,,,"),
    ], "file_path string, line_no int, line string")
    rows = {r["line_no"]: r for r in csv_trades.read_csv_trades(lines).collect()}
    assert sorted(rows) == [1, 2, 4, 5, 6]
    assert rows[1]["price"] is None and rows[1]["stockName"] == "stockName"
    assert rows[2]["stockName"] == "KVX" and rows[2]["eventTimeReadable"] == "2026-03-02 15:48:45.113, AEST"
    assert rows[4]["quantity"] is None and rows[4]["eventTimeReadable"] == "x\r"
    assert rows[5]["eventTimeReadable"] is None and rows[5]["timestamp"] == 1772771422831
    rejects = {r["line_no"]: r["reason"] for r in csv_trades.csv_rejects(lines).collect()}
    assert rejects == {1: "bad_price", 4: "bad_quantity", 5: "field_count"}


TOKEN_CASES = [
    ("To be, to be", ["To", "be,", "to", "be"]),
    (" a  b  ", ["", "a", "", "b"]),
    ("", [""]),
    ("  ", []),
    ("tab\there nbsp", ["tab\there nbsp"]),
]


def test_tokens_split_at_single_spaces(spark):
    lines = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKEN_CASES)], "line_id bigint, value string")
    got = {}
    for r in text.tokenize(lines).orderBy("line_id", "token_index").collect():
        got.setdefault(r["line_id"], []).append(r["token"])
    for i, (_, tokens) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == tokens
    counts = {r["value"]: r["count"] for r in text.word_count(lines).collect()}
    assert counts["be"] == 1 and counts["be,"] == 1 and counts[""] == 3


def test_term_positions_and_all_terms(spark):
    lines = spark.createDataFrame([(1, "red fish red"), (2, "blue fish"), (3, "Red  fish")],
                                  "line_id bigint, value string")
    queries = spark.createDataFrame([(10, "red fish"), (11, "fish fish"), (12, None), (13, "a  b")],
                                    "query_id bigint, query string")
    got = sorted(tuple(r) for r in text.term_positions(lines, queries).collect())
    assert (10, 0, "red", 1, 0) in got and (10, 1, "fish", 1, 1) in got and (10, 1, "fish", 2, 1) in got
    assert (11, 0, "fish", 3, 2) in got and (11, 1, "fish", 3, 2) in got
    assert not [g for g in got if g[0] == 12]
    all_terms = sorted(tuple(r) for r in text.query_all_terms(lines, queries).collect())
    assert all_terms == [(10, 1), (11, 1), (11, 2), (11, 3)]


def _late_scenario(spark):
    # symbol, event second, price, arrival hour; each hour is one arrival batch.
    steps = [[("A", 100, 10.0), ("B", 101, 20.0), ("B", 102, 30.0)], [("B", 110, 40.0)],
             [("A", 101, 50.0), ("A", 104, 60.0)], [("Z", 200, 1.0)]]
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    payloads, rows = [], []
    offset = 0
    for hour, step in enumerate(steps):
        for sym, sec, price in step:
            ms = int((base + dt.timedelta(seconds=sec)).timestamp() * 1000)
            rows.append((b"k", f"{sym},BUY ,{price},1,{ms},x".encode(), "late", 0, offset,
                         base + dt.timedelta(hours=hour), 0))
            offset += 1
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


LATE_EXPECTED = {("A", 98): (10, 1), ("A", 99): (10, 1), ("A", 100): (10, 1), ("B", 99): (20, 1),
                 ("B", 100): (25, 2), ("B", 101): (25, 2), ("B", 102): (30, 1), ("A", 103): (60, 1),
                 ("A", 104): (60, 1), ("B", 108): (40, 1), ("B", 109): (40, 1), ("B", 110): (40, 1)}


def _as_seconds(rows):
    base = dt.datetime(2026, 1, 1)
    return {(r["stockName"], int((r["start"] - base).total_seconds())): (r["price"], r["count"]) for r in rows}


def test_streaming_jobs_match_the_late_scenario(spark, tmp_path):
    from tickwise.sources.streams import envelope_file_stream
    from tickwise.streaming import jobs
    from tickwise.streaming import sinks as S

    env = _late_scenario(spark)
    run = str(tmp_path)
    hours = sorted({r[0] for r in env.select(F.hour("timestamp")).collect()})
    for h in hours:
        env.where(F.hour("timestamp") == h).write.parquet(f"{run}/in/h{h}")
        for start in (
            lambda: jobs.start_ingest(envelope_file_stream(spark, f"{run}/in"), f"{run}/trades",
                                      f"{run}/rejects", f"{run}/ck/ingest", trigger={"availableNow": True}),
            lambda: jobs.start_moving_stats(jobs.trade_stream(spark, f"{run}/trades"), f"{run}/ck/stats",
                                            [S.file_sink(f"{run}/out")], trigger={"availableNow": True}),
        ):
            q = start()
            assert q.awaitTermination(300)
    assert _as_seconds(spark.read.parquet(f"{run}/out").collect()) == LATE_EXPECTED


def test_moving_average_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        sym = rnd.choice(["A", "B", "C", "KVX", "KVX", "KVX"])
        ts = dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(milliseconds=rnd.randrange(0, 600_000))
        rows.append(("t", rnd.randrange(2), i, sym, float(rnd.randrange(100)) / 4, ts))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, stockName string, price double, timestamp timestamp")
    got = {r["offset"]: r["moving_avg"] for r in windows.moving_average(df, 3, bucket_seconds=7).collect()}
    by_sym = {}
    for r in sorted(rows, key=lambda r: (r[5], r[0], r[1], r[2])):
        by_sym.setdefault(r[3], []).append(r)
    for seq in by_sym.values():
        for j, r in enumerate(seq):
            want = None if j < 2 else sum(x[4] for x in seq[j - 2 : j + 1]) / 3
            assert (got[r[2]] is None) == (want is None)
            if want is not None:
                assert abs(got[r[2]] - want) < 1e-9


def test_ks_distance_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        sym = rnd.choice(["A", "B", "C"])
        ts = dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=rnd.randrange(0, 7200))
        rows.append(("t", 0, i, sym, float(rnd.randrange(20)), ts))
    rows.append(("t", 0, 999, "solo", 1.0, dt.datetime(2026, 3, 2, tzinfo=UTC)))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, stockName string, price double, timestamp timestamp")
    got = {r["stockName"]: (r["n"], r["ks_d"]) for r in timeseries.ks_stationarity(df).collect()}
    assert "solo" not in got
    for sym in ("A", "B", "C"):
        seq = [r[4] for r in sorted((r for r in rows if r[3] == sym), key=lambda r: (r[5], r[0], r[1], r[2]))]
        early, late = seq[: len(seq) // 2], seq[len(seq) // 2 :]
        d = max(abs(sum(v <= x for v in early) / len(early) - sum(v <= x for v in late) / len(late)) for x in seq)
        assert got[sym][0] == len(seq) and abs(got[sym][1] - d) < 1e-12


def test_json_messages_carry_the_whole_row(spark):
    import json

    stats = windows.window_stats(example_trades(spark), "3 seconds", "1 second", mean_name="price")
    msgs = messages.json_messages(stats).collect()
    assert len(msgs) == stats.count()
    first = json.loads(msgs[0]["value"])
    assert set(first) == {"start", "end", "stockName", "price", "minPrice", "maxPrice", "count"}
    assert first["start"].endswith(".000Z") and msgs[0]["key"] == first["stockName"]


def test_adf_flags_a_stationary_series_and_not_a_random_walk():
    rnd = random.Random(1)
    noise = [rnd.gauss(0, 1) for _ in range(500)]
    walk = [sum(noise[: i + 1]) for i in range(500)]
    stat_noise, _, n1 = timeseries.adf_statistic(noise)
    stat_walk, _, n2 = timeseries.adf_statistic(walk)
    crit = lambda n: sum(c / n**i for i, c in enumerate(timeseries.ADF_CRITICAL_COEFFS["5%"]))
    assert stat_noise < crit(n1)
    assert stat_walk > crit(n2)


def test_forecast_of_a_linear_trend_continues_it():
    y = [10.0 + 0.5 * i for i in range(50)]
    beta, _ = timeseries.fit_ar_on_differences(y, 2)
    path = timeseries.forecast_ar_on_differences(y, beta, 3)
    assert [round(v, 6) for v in path] == [35.0, 35.5, 36.0]


def test_decomposition_recovers_a_pure_season():
    season = [1.0, -1.0, 2.0, -2.0]
    x = [100.0 + season[i % 4] for i in range(40)]
    trend, seasonal, resid = timeseries.decompose(x, 4, "additive")
    assert all(abs(seasonal[i] - season[i % 4]) < 1e-9 for i in range(40))
    assert all(abs(r) < 1e-9 for r in resid if not math.isnan(r))


def test_conform_binds_to_the_declared_record(spark):
    from tickwise.operators.schema import conform
    from tickwise.sources.streams import CSV_TRADE_SCHEMA

    df = spark.createDataFrame([(1, "A", "BUY ", 2.5, 3, 4, "x")],
                               "extra int, stockName string, tradeType string, price double, quantity int, timestamp bigint, eventTimeReadable string")
    out = conform(df, CSV_TRADE_SCHEMA)
    assert out.schema == CSV_TRADE_SCHEMA
    with pytest.raises(ValueError):
        conform(df.drop("price"), CSV_TRADE_SCHEMA)


def test_each_message_identity_counts_once(spark):
    payloads = ["A,BUY ,1.00,1,1700000000000,x", "bad", "B,SELL,2.00,2,1700000001000,y"]
    env = envelopes(spark, payloads).unionByName(envelopes(spark, payloads[:2]))
    found = messages.distinct_messages(env).collect()
    assert sorted((r["offset"], bytes(r["value"]).decode()) for r in found) == list(enumerate(payloads))


def test_ingest_drops_copies_however_many_batches_later(spark, tmp_path):
    from tickwise.sources.streams import envelope_file_stream
    from tickwise.streaming import jobs

    run = str(tmp_path)
    first = envelopes(spark, ["A,BUY ,1.00,1,1700000000000,x", "oops"])
    second = envelopes(spark, ["A,BUY ,1.00,1,1700000000000,x", "oops", "B,SELL,2.00,2,1700000001000,y"])
    others = [envelopes(spark, ["C,SELL,3.00,3,1700000002000,z"]).withColumn("offset", F.lit(10 + i).cast("bigint")) for i in range(4)]
    for i, batch in enumerate([first, *others, second]):
        batch.write.parquet(f"{run}/in/b{i}")
        q = jobs.start_ingest(envelope_file_stream(spark, f"{run}/in"), f"{run}/trades", f"{run}/rejects",
                              f"{run}/ck", trigger={"availableNow": True})
        assert q.awaitTermination(300)
    trades = spark.read.parquet(f"{run}/trades").select("offset").collect()
    rejects = spark.read.parquet(f"{run}/rejects").select("offset").collect()
    assert sorted(r[0] for r in trades) == [0, 2, 10, 11, 12, 13]
    assert sorted(r[0] for r in rejects) == [1]


def test_json_messages_keep_nan_and_infinity_as_numbers(spark):
    import json

    stats = spark.createDataFrame(
        [("NaN", float("nan"), float("inf"), float("-inf"), 1)],
        "stockName string, price double, minPrice double, maxPrice double, count bigint")
    value = json.loads(messages.json_messages(stats).first()["value"])
    assert value["stockName"] == "NaN"
    assert math.isnan(value["price"]) and value["minPrice"] == float("inf") and value["maxPrice"] == float("-inf")


def test_progress_rows_report_rows_dropped_by_the_watermark(spark, tmp_path):
    from tickwise.sources.streams import envelope_file_stream
    from tickwise.streaming import jobs
    from tickwise.streaming import sinks as S

    env = _late_scenario(spark)
    run = str(tmp_path)
    dropped = []
    for h in range(4):
        env.where(F.hour("timestamp") == h).write.parquet(f"{run}/in/h{h}")
        q = jobs.start_ingest(envelope_file_stream(spark, f"{run}/in"), f"{run}/trades", f"{run}/rejects",
                              f"{run}/ck/ingest", trigger={"availableNow": True})
        assert q.awaitTermination(300)
        q = jobs.start_moving_stats(jobs.trade_stream(spark, f"{run}/trades"), f"{run}/ck/stats",
                                    [S.file_sink(f"{run}/out")], trigger={"availableNow": True})
        assert q.awaitTermination(300)
        dropped.append(sum(r[4] for r in S.progress_rows(q)))
    assert dropped == [0, 0, 4, 0]


def test_processing_time_windows_hold_each_symbol_once_on_a_table(spark):
    trades = example_trades(spark)
    got = {r["stockName"]: r for r in windows.processing_time_stats(trades).collect()}
    whole = {r["stockName"]: r for r in windows.symbol_stats(trades).collect()}
    assert set(got) == set(whole)
    for sym, r in got.items():
        assert (r["end"] - r["start"]).total_seconds() == 4
        assert r["count"] == whole[sym]["count"] and abs(r["avgPrice"] - whole[sym]["avgPrice"]) < 1e-9


def test_forecast_beats_the_last_value_on_held_out_bars():
    rnd = random.Random(11)
    wins = 0
    for trial in range(20):
        # A drifting series with autocorrelated steps, made up for the test.
        y, d = [100.0], 0.0
        for _ in range(300):
            d = 0.3 + 0.6 * (d - 0.3) + rnd.gauss(0, 0.05)
            y.append(y[-1] + d)
        train, held_out = y[:-1], y[-1]
        beta, _ = timeseries.fit_ar_on_differences(train, 2)
        forecast = timeseries.forecast_ar_on_differences(train, beta, 1)[0]
        wins += abs(forecast - held_out) < abs(train[-1] - held_out)
    assert wins >= 17
