"""Each batch job against an independent DuckDB statement of its result."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_frame
from tickwise.plans import batch
from tickwise.plans import batch_sql as sql

CASES = [
    ("parse_trades", batch.parse_trades, sql.PARSE_TRADES_SQL, ["topic", "partition", "offset"]),
    ("parse_trades_rejects", batch.parse_trades_rejects, sql.PARSE_TRADES_REJECTS_SQL, ["topic", "partition", "offset"]),
    ("reject_counts", batch.reject_counts, sql.REJECT_COUNTS_SQL, ["topic", "reason"]),
    ("union_feeds", batch.union_feeds, sql.UNION_FEEDS_SQL, ["topic", "partition", "offset"]),
    ("price_screen", batch.price_screen, sql.PRICE_SCREEN_SQL, ["topic", "partition", "offset"]),
    ("symbol_messages", batch.symbol_messages, sql.SYMBOL_MESSAGES_SQL, None),
    ("symbol_stats", batch.symbol_stats, sql.SYMBOL_STATS_SQL, ["stockName"]),
    ("sliding_stats_3s_1s", batch.sliding_stats_3s_1s, sql.SLIDING_STATS_3S_1S_SQL, ["start", "stockName"]),
    ("sliding_stats_10s_5s", batch.sliding_stats_10s_5s, sql.SLIDING_STATS_10S_5S_SQL, ["start", "stockName"]),
    ("sliding_stats_6h_1h", batch.sliding_stats_6h_1h, sql.SLIDING_STATS_6H_1H_SQL, ["start", "stockName"]),
    ("tumbling_stats_6s", batch.tumbling_stats_6s, sql.TUMBLING_STATS_6S_SQL, ["start", "stockName"]),
    ("first_windows", batch.first_windows, sql.FIRST_WINDOWS_SQL, ["start", "stockName"]),
    ("windows_for_symbol", batch.windows_for_symbol, sql.WINDOWS_FOR_SYMBOL_SQL, ["start", "stockName"]),
    ("what_if_price_shift", batch.what_if_price_shift, sql.WHAT_IF_PRICE_SHIFT_SQL, ["shift", "start", "stockName"]),
    ("daily_stats", batch.daily_stats, sql.DAILY_STATS_SQL, ["start", "stockName"]),
    ("weekly_stats", batch.weekly_stats, sql.WEEKLY_STATS_SQL, ["start", "stockName"]),
    ("monthly_stats", batch.monthly_stats, sql.MONTHLY_STATS_SQL, ["start", "stockName"]),
    ("moving_average_rows", batch.moving_average_rows, sql.MOVING_AVERAGE_ROWS_SQL, ["topic", "partition", "offset"]),
    ("export_trades", batch.export_trades, sql.EXPORT_TRADES_SQL, ["topic", "partition", "offset"]),
    ("read_trade_csv", batch.read_trade_csv, sql.READ_TRADE_CSV_SQL, ["file_path", "line_no"]),
    ("event_time", batch.event_time, sql.EVENT_TIME_SQL, ["file_path", "line_no"]),
    ("trade_csv_rejects", batch.trade_csv_rejects, sql.TRADE_CSV_REJECTS_SQL, ["file_path", "line_no"]),
    ("trade_summary", batch.trade_summary, sql.TRADE_SUMMARY_SQL, ["stockName", "tradeType"]),
    ("trade_summary_screen", batch.trade_summary_screen, sql.TRADE_SUMMARY_SCREEN_SQL, ["stockName", "tradeType"]),
    ("csv_sliding_stats_3s_1s", batch.csv_sliding_stats_3s_1s, sql.CSV_SLIDING_STATS_3S_1S_SQL, ["start", "stockName"]),
    ("tokenize", batch.tokenize, sql.TOKENIZE_SQL, ["line_id", "token_index"]),
    ("word_count", batch.word_count, sql.WORD_COUNT_SQL, ["value"]),
    ("term_positions", batch.term_positions, sql.TERM_POSITIONS_SQL, ["query_id", "word_index", "line_id"]),
    ("query_all_terms", batch.query_all_terms, sql.QUERY_ALL_TERMS_SQL, ["query_id", "line_id"]),
]


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name,job,statement,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, job, statement, key):
    for folder in _folders(data_dir):
        actual = job(spark, folder).toPandas()
        expected = duckdb_frame(statement, folder)
        assert_same_rows(actual, expected, key)


REPLAY_CASES = [
    ("late_arrivals", batch.late_arrivals, sql.LATE_ARRIVALS_SQL, ["topic", "partition", "offset"]),
    ("stream_batch_progress", batch.stream_batch_progress, sql.STREAM_BATCH_PROGRESS_SQL, ["batch_start"]),
    ("replayed_moving_stats", batch.replayed_moving_stats, sql.MOVING_STATS_STREAM_SQL, ["start", "stockName"]),
    ("ks_stationarity", batch.ks_stationarity, sql.KS_STATIONARITY_SQL, ["stockName"]),
    ("price_bars_1m", batch.price_bars_1m, sql.PRICE_BARS_1M_SQL, ["stockName", "bar_start"]),
]


@pytest.mark.parametrize("name,job,statement,key", REPLAY_CASES, ids=[c[0] for c in REPLAY_CASES])
def test_replay_and_ks_match_sql(spark, data_dir, name, job, statement, key):
    for folder in _folders(data_dir):
        actual = job(spark, folder).toPandas()
        expected = duckdb_frame(statement, folder)
        assert_same_rows(actual, expected, key)
