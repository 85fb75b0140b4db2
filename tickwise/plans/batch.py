"""Batch jobs over the feed tables, one function per job.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing is collected. They compose the operators in
:mod:`tickwise.operators` and are what a scheduled backfill or an ad-hoc
analysis runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import csv_trades, messages, replay, signals, summary, text, timeseries, windows
from tickwise.session import ensure_utc
from tickwise.sources import tables

MAIN_TOPIC = "md.trades"
DEFAULT_FEEDS = ("md.trades", "md.trades.replay")


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.trade_messages(spark, folder)


def trades(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trades of all topics, one per message identity."""
    return messages.accepted_trades(_envelopes(spark, folder))


def parse_trades(spark: SparkSession, folder: str) -> DataFrame:
    return trades(spark, folder)


def parse_trades_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return messages.rejected_messages(_envelopes(spark, folder))


def parse_trades_strict(spark: SparkSession, folder: str) -> DataFrame:
    return messages.strict_trades(_envelopes(spark, folder))


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    return messages.reject_counts(_envelopes(spark, folder))


def union_feeds(spark: SparkSession, folder: str, topics: tuple[str, ...] = DEFAULT_FEEDS) -> DataFrame:
    return messages.feeds(_envelopes(spark, folder), topics)


def price_screen(spark: SparkSession, folder: str, threshold: float = 70.0) -> DataFrame:
    return messages.price_screen(trades(spark, folder), threshold)


def symbol_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.value_messages(price_screen(spark, folder), "stockName")


def export_trades(spark: SparkSession, folder: str) -> DataFrame:
    return messages.export_trades(trades(spark, folder))


def symbol_stats(spark: SparkSession, folder: str) -> DataFrame:
    return windows.symbol_stats(trades(spark, folder))


def sliding_stats_3s_1s(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_stats(trades(spark, folder), "3 seconds", "1 second", mean_name="price")


def sliding_stats_10s_5s(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_stats(trades(spark, folder), "10 seconds", "5 seconds")


def sliding_stats_6h_1h(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_stats(trades(spark, folder), "6 hours", "1 hour")


def tumbling_stats_6s(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_stats(trades(spark, folder), "6 seconds")


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return windows.calendar_stats(trades(spark, folder), "day")


def weekly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return windows.calendar_stats(trades(spark, folder), "week")


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return windows.calendar_stats(trades(spark, folder), "month")


def processing_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    return windows.processing_time_stats(trades(spark, folder))


def what_if_price_shift(spark: SparkSession, folder: str, shifts: tuple[float, ...] = (2.0, -2.0)) -> DataFrame:
    return windows.shifted_window_stats(trades(spark, folder), list(shifts), "3 seconds", "1 second")


def first_windows(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return windows.first_rows(sliding_stats_10s_5s(spark, folder), k)


def windows_for_symbol(spark: SparkSession, folder: str, symbol: str = "KVX") -> DataFrame:
    return windows.rows_for_key(sliding_stats_10s_5s(spark, folder), symbol)


def json_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.json_messages(sliding_stats_3s_1s(spark, folder))


def moving_average_rows(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return windows.moving_average(trades(spark, folder), k).select(
        "topic", "partition", "offset", "stockName", "timestamp", "price", "moving_avg"
    )


def _csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.trade_csv_lines(spark, folder)


def read_trade_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv_trades.read_csv_trades(_csv_lines(spark, folder))


def trade_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return csv_trades.csv_rejects(_csv_lines(spark, folder))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    return csv_trades.event_times(read_trade_csv(spark, folder))


def trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.trade_summary(read_trade_csv(spark, folder))


def trade_summary_screen(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary_screen(trade_summary(spark, folder))


def csv_sliding_stats_3s_1s(spark: SparkSession, folder: str) -> DataFrame:
    rows = csv_trades.with_event_time(read_trade_csv(spark, folder)).where(F.col("event_time").isNotNull())
    return windows.window_stats(rows, "3 seconds", "1 second", time="event_time", mean_name="price")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(tables.text_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(tables.text_lines(spark, folder))


def term_positions(spark: SparkSession, folder: str) -> DataFrame:
    return text.term_positions(tables.text_lines(spark, folder), tables.search_queries(spark, folder))


def query_all_terms(spark: SparkSession, folder: str) -> DataFrame:
    return text.query_all_terms(tables.text_lines(spark, folder), tables.search_queries(spark, folder))


def _main_topic(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC) -> DataFrame:
    return _envelopes(spark, folder).where(F.col("topic") == topic)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Main-topic trades the 3 s/1 s stream (5 s watermark, hourly arrival batches) left out of some windows."""
    return replay.late_arrivals(_main_topic(spark, folder), "3 seconds", "1 second", "5 seconds")


def stream_batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per-hour progress of the main moving-statistics stream, replayed from the table."""
    return replay.batch_progress(_main_topic(spark, folder), "3 seconds", "1 second", "5 seconds")


def replayed_moving_stats(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """What the 3 s/1 s append-mode stream emits over hourly arrival batches, as a batch job."""
    return replay.replay_window_stats(_main_topic(spark, folder, topic), "3 seconds", "1 second", "5 seconds")


def ks_stationarity(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.ks_stationarity(trades(spark, folder))


def adf_stationarity(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.adf_stationarity(trades(spark, folder))


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.seasonal_decomposition(trades(spark, folder))


def arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.arima_forecast(trades(spark, folder))


def price_bars_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Mean finite price and trade count per symbol and UTC minute."""
    return timeseries.price_bars(trades(spark, folder), "1 minute")


def trend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Trades at which a symbol's 3-trade average crosses its 20-trade one."""
    return signals.trend_changes(trades(spark, folder)).drop("price")


def crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per symbol from following those trend changes."""
    return signals.crossover_backtest(trades(spark, folder))


def symbol_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return signals.symbol_volatility(trades(spark, folder))


def daily_market_report(spark: SparkSession, folder: str) -> DataFrame:
    return signals.daily_market_report(trades(spark, folder))


def watermark_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Late trades per topic under watermark delays from none to half an hour."""
    return replay.late_by_delay(_envelopes(spark, folder))
