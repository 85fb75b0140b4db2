"""Plan shape: the operators stay in the JVM and shuffle only where they must.

Rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tickwise.operators import messages, windows
from tickwise.sources.streams import ENVELOPE_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _trades(spark):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("t", 0, i, "KVX" if i % 3 else "ABC", "BUY ", float(i), 1, t + dt.timedelta(milliseconds=137 * i), "x")
            for i in range(50)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, stockName string, "
                                       "tradeType string, price double, quantity int, timestamp timestamp, "
                                       "eventTimeReadable string")


def test_window_statistics_use_one_exchange_and_no_python(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(windows.window_stats(_trades(spark), "3 seconds", "1 second"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan and "HashAggregate" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_parse_splits_each_payload_once(spark):
    env = spark.createDataFrame(
        [(b"k", b"A,BUY ,1.0,1,1700000000000,x", "t", 0, 1, dt.datetime(2026, 3, 2), 0)], ENVELOPE_SCHEMA)
    plan = _plan(messages.accepted_trades(env))
    assert plan.count("split(") == 1
    assert "SortAggregate" not in plan
    assert "EvalPython" not in plan


def test_parse_rewrites_no_text_by_pattern(spark):
    values = [b"A,BUY, 1.5\t,3,1772410609844,x,,", b"A,,\x00NaN,3,1772410609844,x", b",,,"]
    sent = spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(values)], "topic string, partition int, offset long, timestamp timestamp, value binary")
    parsed = messages.parse_messages(sent)
    assert "regexp_replace" not in parsed._jdf.queryExecution().toString()
    assert [(str(r.price), r.reason) for r in parsed.orderBy("offset").collect()] == [("1.5", None), ("nan", None), ("None", "too_few_fields")]


def test_dedup_and_window_aggregate_use_one_exchange_each(spark):
    from pyspark.sql import functions as F

    t = dt.datetime(2026, 3, 2)
    rows = [(b"k", f"A,BUY ,{i}.0,1,{1772409600000 + 100 * i},x".encode(), "t", 0, i, t, 0) for i in range(20)]
    env = spark.createDataFrame(rows + rows[:3], ENVELOPE_SCHEMA)
    source = messages.distinct_messages(env)
    trades = messages.parse_messages(source).where(F.col("reason").isNull()).select(*messages.TRADE_COLUMNS)
    stats = windows.window_stats(trades, "3 seconds", "1 second")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(stats)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortAggregate" not in plan and "Join" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and any("window" in line for line in exchanges)
    assert stats.agg(F.sum("count")).first()[0] == 3 * 20


def test_term_lookup_broadcasts_the_checked_query_side(spark):
    from tickwise.operators import text

    lines = spark.createDataFrame([(1, "red fish red"), (2, "blue fish")], "line_id bigint, value string")
    queries = spark.createDataFrame([(10, "red fish")], "query_id bigint, query string")
    plan = _plan(text.term_positions(lines, queries))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_price_shifts_share_the_shuffled_groups(spark):
    trades = _trades(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(windows.shifted_window_stats(trades, [2.0, -2.0], "3 seconds", "1 second"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "shift" not in exchanges[0]
