"""DuckDB SQL stating what the streaming jobs have published after their last batch."""

from __future__ import annotations

from tickwise.plans.batch_sql import PARSED_MESSAGES_CTE, STREAM_BATCH_PROGRESS_SQL, replay_ctes, replay_stats

_MAIN = "topic = 'md.trades'"
_MAIN_CTES = f"{PARSED_MESSAGES_CTE}, {replay_ctes(_MAIN, 3_000_000, 1_000_000, 5_000_000)}"

# Each trade with its window that ends at the next whole second.
RAW_VS_MOVING_STREAM_SQL = f"""WITH {_MAIN_CTES}
SELECT t.topic, t."partition", t."offset", t.stockName, t."timestamp", t.price, make_timestamp(c.s + 3000000) AS "end", w.mean AS movingPrice
FROM ttrades t JOIN counted c USING (topic, "partition", "offset") JOIN emitted_windows w ON w.s = c.s AND w.stockName = c.stockName
WHERE epoch_us(t."timestamp") >= c.s + 2000000"""

LATE_CORRECTIONS_STREAM_SQL = f"""WITH {_MAIN_CTES},
missed AS (SELECT s, stockName, count(*) AS late FROM pairs WHERE s + 3000000 <= wm_before_us GROUP BY s, stockName),
whole AS (SELECT s, stockName, avg(price) AS price, min(price) AS minPrice, max(price) AS maxPrice, count(*) AS "count" FROM pairs GROUP BY s, stockName)
SELECT make_timestamp(s) AS "start", make_timestamp(s + 3000000) AS "end", stockName, e.mean AS publishedPrice,
       w.price, w.minPrice, w.maxPrice, w."count", late
FROM missed JOIN whole w USING (s, stockName) LEFT JOIN emitted_windows e USING (s, stockName)"""

LATE_TOPIC_PROGRESS_SQL = STREAM_BATCH_PROGRESS_SQL.replace(_MAIN, "topic = 'md.trades.late'")

# Batches are minutes, and the one with the first rejected message ends the job.
_BEFORE_REJECTED = f"""{_MAIN} AND date_trunc('minute', "timestamp") < (
  SELECT coalesce(min(date_trunc('minute', m."timestamp")), TIMESTAMPTZ 'infinity')
  FROM trade_messages m JOIN parsed USING (topic, "partition", "offset") WHERE m.{_MAIN} AND reason IS NOT NULL)"""
STRICT_STREAM_SQL = replay_stats(_BEFORE_REJECTED, 3_000_000, 1_000_000, "price").replace("date_trunc('hour', \"timestamp\")", "date_trunc('minute', \"timestamp\")")

REJECTS_QUARANTINE_STREAM_SQL = f"""WITH {PARSED_MESSAGES_CTE},
arrived AS (SELECT DISTINCT topic, "partition", "offset", date_trunc('hour', "timestamp") AS batch_start FROM trade_messages)
SELECT batch_start, topic, "partition", "offset", payload, reason FROM parsed JOIN arrived USING (topic, "partition", "offset") WHERE reason IS NOT NULL"""
