"""Signal and report jobs against DuckDB statements, and carried values against a plain loop."""

from __future__ import annotations

import os
import random

import pytest

from compare import assert_same_rows, duckdb_frame
from tickwise.operators import signals
from tickwise.plans import batch
from tickwise.plans import signal_sql as sql

CASES = [
    (batch.trend_changes, sql.TREND_CHANGES_SQL, ["topic", "partition", "offset"]),
    (batch.crossover_backtest, sql.CROSSOVER_BACKTEST_SQL, ["stockName"]),
    (batch.symbol_volatility, sql.SYMBOL_VOLATILITY_SQL, ["stockName", "day"]),
    (batch.daily_market_report, sql.DAILY_MARKET_REPORT_SQL, ["day", "stockName"]),
    (batch.watermark_sizing, sql.WATERMARK_SIZING_SQL, ["topic", "delay_seconds"]),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, statement, key):
    for folder in (f for f in (os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")) if os.path.isdir(f)):
        assert_same_rows(job(spark, folder).toPandas(), duckdb_frame(statement, folder), key)


@pytest.mark.parametrize("job,key", [(signals.trend_changes, ["topic", "partition", "offset"]), (signals.symbol_volatility, ["stockName", "day"])])
def test_busy_symbols_give_the_same_signals(spark, job, key):
    # Trades made up for this test: a busy symbol and two quiet ones, several trades at the same time.
    trades = spark.range(0, 600, 1, 1).selectExpr(
        "'t' AS topic", "0 AS partition", "id AS offset", "IF(id % 3 = 0, IF(id % 2 = 0, 'B', 'C'), 'A') AS stockName",
        "100D + id * id % 97 AS price", "timestamp_seconds(1772400000 + id * 7919 % 3000 * 40) AS timestamp")
    plain, mixed = (job(trades, busy=n).toPandas() for n in (1000, 300))
    assert len(plain) > 5
    assert_same_rows(mixed, plain, key)
