"""DuckDB SQL stating what the batch jobs in :mod:`tickwise.plans.batch` return.

These are independent restatements of the record rules, written against the
same tables registered as views under their own names (``trade_messages``,
``trade_csv_lines``, ``text_lines``, ``search_queries``). The tests run them in
DuckDB and compare with the Spark jobs. DuckDB cannot decode invalid UTF-8
leniently, so a payload that fails to decode has each escaped byte replaced by
U+FFFD, which agrees with the Spark decoding when the bad bytes stand alone.
"""

from __future__ import annotations

# Decimal, integer and padding rules of a trade record, as RE2 patterns.
_DECIMAL = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*"
_INTEGER = r"[+-]?[0-9]+"
_PAD_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _dbl(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '{_DECIMAL}') "
        f"THEN TRY_CAST(regexp_replace({x}, '{_PAD_EDGES}', '', 'g') AS DOUBLE) END"
    )


def _int(x: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{_INTEGER}') THEN TRY_CAST({x} AS {t}) END"


# Every distinct message identity with its decoded payload, fields and first reject reason.
PARSED_MESSAGES_CTE = f"""
dedup AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM trade_messages
),
decoded AS (
  SELECT topic, "partition", "offset", value IS NULL AS null_value,
         CASE WHEN value IS NOT NULL THEN coalesce(try(decode(value)),
              regexp_replace(value::VARCHAR, '\\\\x[0-9A-F][0-9A-F]', chr(65533), 'g')) END AS payload
  FROM dedup
),
fields AS (
  SELECT *, string_split(regexp_replace(payload, ',+$', ''), ',') AS f FROM decoded
),
typed AS (
  SELECT topic, "partition", "offset", payload, null_value, len(f) AS n_fields,
         f[1] AS stockName, f[2] AS tradeType,
         regexp_full_match(f[3], '{_DECIMAL}') AS price_ok,
         {_dbl("f[3]")} AS price,
         {_int("f[4]", "INTEGER")} AS quantity,
         {_int("f[5]", "BIGINT")} AS millis,
         f[6] AS eventTimeReadable
  FROM fields
),
parsed AS (
  SELECT *, make_timestamp(millis * 1000) AS "timestamp",
         CASE WHEN null_value THEN 'null_value'
              WHEN n_fields < 6 THEN 'too_few_fields'
              WHEN NOT coalesce(price_ok, false) THEN 'bad_price'
              WHEN quantity IS NULL THEN 'bad_quantity'
              WHEN millis IS NULL THEN 'bad_timestamp' END AS reason
  FROM typed
),
trades AS (
  SELECT topic, "partition", "offset", stockName, tradeType, price, quantity, "timestamp", eventTimeReadable
  FROM parsed WHERE reason IS NULL
)"""

PARSE_TRADES_SQL = f"WITH {PARSED_MESSAGES_CTE} SELECT * FROM trades"

PARSE_TRADES_REJECTS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT topic, "partition", "offset", payload, reason FROM parsed WHERE reason IS NOT NULL"""

REJECT_COUNTS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT topic, reason, count(*) AS "count" FROM parsed WHERE reason IS NOT NULL GROUP BY topic, reason"""

UNION_FEEDS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT * FROM trades WHERE topic IN ('md.trades', 'md.trades.replay')"""

PRICE_SCREEN_SQL = f"WITH {PARSED_MESSAGES_CTE} SELECT * FROM trades WHERE price > 70 OR isnan(price)"

SYMBOL_MESSAGES_SQL = (
    f"WITH {PARSED_MESSAGES_CTE} SELECT stockName AS value FROM trades WHERE price > 70 OR isnan(price)"
)

# DuckDB orders NaN above every number for min and max, as Spark does.
_STATS = 'min(price) AS minPrice, max(price) AS maxPrice, count(price) AS "count"'

SYMBOL_STATS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT stockName, avg(price) AS avgPrice, {_STATS} FROM trades GROUP BY stockName"""


def _sliding_ctes(name: str, size_us: int, slide_us: int, mean: str, source: str = "trades", time: str = '"timestamp"') -> str:
    """Two CTEs: ``{name}_rows`` (one copy of a row per window) and ``{name}`` (the statistics)."""
    k = size_us // slide_us
    return f"""
{name}_rows AS (
  SELECT stockName, price,
         (epoch_us({time}) - (((epoch_us({time}) % {slide_us}) + {slide_us}) % {slide_us})) - i * {slide_us} AS s
  FROM {source}, range({k}) r(i)
),
{name} AS (
  SELECT make_timestamp(s) AS "start", make_timestamp(s + {size_us}) AS "end", stockName,
         avg(price) AS {mean}, {_STATS}
  FROM {name}_rows GROUP BY s, stockName
)"""


SLIDING_STATS_3S_1S_SQL = f"WITH {PARSED_MESSAGES_CTE}, {_sliding_ctes('win', 3_000_000, 1_000_000, 'price')} SELECT * FROM win"
SLIDING_STATS_10S_5S_SQL = f"WITH {PARSED_MESSAGES_CTE}, {_sliding_ctes('win', 10_000_000, 5_000_000, 'avgPrice')} SELECT * FROM win"
SLIDING_STATS_6H_1H_SQL = f"WITH {PARSED_MESSAGES_CTE}, {_sliding_ctes('win', 21_600_000_000, 3_600_000_000, 'avgPrice')} SELECT * FROM win"
TUMBLING_STATS_6S_SQL = f"WITH {PARSED_MESSAGES_CTE}, {_sliding_ctes('win', 6_000_000, 6_000_000, 'avgPrice')} SELECT * FROM win"

FIRST_WINDOWS_SQL = f"""WITH {PARSED_MESSAGES_CTE}, {_sliding_ctes('win', 10_000_000, 5_000_000, 'avgPrice')}
SELECT * FROM win ORDER BY "start", stockName LIMIT 5"""

WINDOWS_FOR_SYMBOL_SQL = f"""WITH {PARSED_MESSAGES_CTE}, {_sliding_ctes('win', 10_000_000, 5_000_000, 'avgPrice')}
SELECT * FROM win WHERE stockName = 'KVX'"""

WHAT_IF_PRICE_SHIFT_SQL = f"""WITH {PARSED_MESSAGES_CTE},
shifted AS (
  SELECT shift, stockName, price + shift AS price, "timestamp"
  FROM trades, (VALUES (2.0::DOUBLE), (-2.0::DOUBLE)) v(shift)
),
w AS (
  SELECT shift, stockName, price,
         (epoch_us("timestamp") - (((epoch_us("timestamp") % 1000000) + 1000000) % 1000000)) - i * 1000000 AS s
  FROM shifted, range(3) r(i)
)
SELECT shift, make_timestamp(s) AS "start", make_timestamp(s + 3000000) AS "end", stockName,
       avg(price) AS price, {_STATS}
FROM w GROUP BY shift, s, stockName"""


def _calendar(unit: str, step: str) -> str:
    return f"""WITH {PARSED_MESSAGES_CTE}
SELECT date_trunc('{unit}', "timestamp") AS "start", date_trunc('{unit}', "timestamp") + INTERVAL {step} AS "end",
       stockName, avg(price) AS avgPrice, {_STATS}
FROM trades GROUP BY 1, 2, stockName"""


DAILY_STATS_SQL = _calendar("day", "1 DAY")
WEEKLY_STATS_SQL = _calendar("week", "7 DAY")
MONTHLY_STATS_SQL = _calendar("month", "1 MONTH")

MOVING_AVERAGE_ROWS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT topic, "partition", "offset", stockName, "timestamp", price,
       CASE WHEN count(*) OVER w = 3 THEN avg(price) OVER w END AS moving_avg
FROM trades
WINDOW w AS (PARTITION BY stockName ORDER BY "timestamp", topic, "partition", "offset"
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

EXPORT_TRADES_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT topic, "partition", "offset", stockName AS key,
       concat_ws(',', stockName, tradeType,
                 CASE WHEN isnan(price) THEN 'NaN' WHEN isinf(price) AND price > 0 THEN 'Infinity'
                      WHEN isinf(price) THEN '-Infinity' ELSE printf('%.2f', price) END,
                 quantity::VARCHAR, epoch_ms("timestamp")::VARCHAR, eventTimeReadable) AS value
FROM trades"""

# Landed CSV lines: commas inside double quotes are protected before splitting.
CSV_ROWS_CTE = f"""
bodies AS (
  SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS body FROM trade_csv_lines
),
nonblank AS (SELECT * FROM bodies WHERE trim(body) <> ''),
protected AS (
  SELECT file_path, line_no, body,
         array_to_string(list_transform(string_split(body, '"'),
             lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '"') AS guarded
  FROM nonblank
),
split AS (
  SELECT file_path, line_no, body,
         list_transform(string_split(guarded, ','), lambda x: replace(
             CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                  THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, chr(1), ',')) AS f
  FROM protected
),
csv_rows AS (
  SELECT file_path, line_no, body, len(f) AS n_fields, f,
         nullif(f[1], '') AS stockName, nullif(f[2], '') AS tradeType,
         {_dbl("f[3]")} AS price, {_int("f[4]", "INTEGER")} AS quantity,
         {_int("f[5]", "BIGINT")} AS "timestamp", nullif(f[6], '') AS eventTimeReadable
  FROM split
)"""

READ_TRADE_CSV_SQL = f"""WITH {CSV_ROWS_CTE}
SELECT file_path, line_no, stockName, tradeType, price, quantity, "timestamp", eventTimeReadable FROM csv_rows"""

EVENT_TIME_SQL = f"""WITH {CSV_ROWS_CTE}
SELECT file_path, line_no, make_timestamp("timestamp" * 1000) AS event_time FROM csv_rows"""

TRADE_CSV_REJECTS_SQL = f"""WITH {CSV_ROWS_CTE}, judged AS (
  SELECT file_path, line_no, body AS line,
         CASE WHEN n_fields <> 6 THEN 'field_count'
              WHEN f[3] <> '' AND price IS NULL THEN 'bad_price'
              WHEN f[4] <> '' AND quantity IS NULL THEN 'bad_quantity'
              WHEN f[5] <> '' AND "timestamp" IS NULL THEN 'bad_timestamp' END AS reason
  FROM csv_rows)
SELECT * FROM judged WHERE reason IS NOT NULL"""

TRADE_SUMMARY_SQL = f"""WITH {CSV_ROWS_CTE}
SELECT stockName, tradeType, max(price) AS maxPrice, avg(quantity)::DOUBLE AS avgQuantity
FROM csv_rows GROUP BY stockName, tradeType"""

TRADE_SUMMARY_SCREEN_SQL = f"""WITH {CSV_ROWS_CTE}, s AS (
  SELECT stockName, tradeType, max(price) AS maxPrice, avg(quantity)::DOUBLE AS avgQuantity
  FROM csv_rows GROUP BY stockName, tradeType)
SELECT * FROM s WHERE maxPrice > 70 AND NOT isnan(maxPrice) AND avgQuantity > 10"""

CSV_SLIDING_STATS_3S_1S_SQL = f"""WITH {CSV_ROWS_CTE},
timed AS (SELECT stockName, price, make_timestamp("timestamp" * 1000) AS et FROM csv_rows WHERE "timestamp" IS NOT NULL),
{_sliding_ctes('win', 3_000_000, 1_000_000, 'price', source='timed', time='et')}
SELECT * FROM win"""

# Tokens split at single spaces; trailing empty tokens dropped; '' gives one empty token.
TOKENS_CTE = """
tokens AS (
  SELECT line_id, (i - 1)::INTEGER AS token_index, t AS token
  FROM (
    SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM text_lines) l,
  unnest(toks) WITH ORDINALITY AS u(t, i)
),
words AS (
  SELECT query_id, (i - 1)::INTEGER AS word_index, w AS word
  FROM (
    SELECT query_id, CASE WHEN query = '' THEN [''] WHEN rtrim(query, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(query, ' '), ' ') END AS ws
    FROM search_queries WHERE query IS NOT NULL) q,
  unnest(ws) WITH ORDINALITY AS u(w, i)
),
firsts AS (
  SELECT line_id, token, min(token_index) AS position FROM tokens
  WHERE token IN (SELECT word FROM words) GROUP BY line_id, token
)"""

TOKENIZE_SQL = f"WITH {TOKENS_CTE} SELECT line_id, token_index, token FROM tokens"

WORD_COUNT_SQL = f'WITH {TOKENS_CTE} SELECT token AS value, count(*) AS "count" FROM tokens GROUP BY token'

TERM_POSITIONS_SQL = f"""WITH {TOKENS_CTE}
SELECT w.query_id, w.word_index, w.word, f.line_id, f.position::INTEGER AS position
FROM words w JOIN firsts f ON f.token = w.word"""

QUERY_ALL_TERMS_SQL = f"""WITH {TOKENS_CTE},
qw AS (SELECT DISTINCT query_id, word FROM words),
need AS (SELECT query_id, count(*) AS n FROM qw GROUP BY query_id)
SELECT qw.query_id, f.line_id
FROM qw JOIN firsts f ON f.token = qw.word JOIN need USING (query_id)
GROUP BY qw.query_id, f.line_id, need.n HAVING count(*) = need.n"""


def replay_ctes(topic_filter: str, size_us: int, slide_us: int, delay_us: int) -> str:
    """Arrival batches by broker hour, per-batch watermarks and counted trade-window pairs."""
    k = size_us // slide_us
    return f"""
msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value,
         date_trunc('hour', "timestamp") AS batch_start
  FROM trade_messages WHERE {topic_filter}
),
per_msg AS (
  SELECT m.batch_start, p.*
  FROM msgs m JOIN parsed p USING (topic, "partition", "offset")
),
batches AS (
  SELECT batch_start, count(*) AS messages,
         count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         max(epoch_us("timestamp")) FILTER (WHERE reason IS NULL) AS max_us
  FROM per_msg GROUP BY batch_start
),
marks AS (
  SELECT batch_start, messages, accepted, rejected,
         max(max_us) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - {delay_us} AS wm_us
  FROM batches
),
marks2 AS (
  SELECT *, lag(wm_us) OVER (ORDER BY batch_start) AS wm_before_us,
         last(wm_us) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_us
  FROM marks
),
ttrades AS (
  SELECT t.*, m.wm_before_us, m.final_us, m.batch_start
  FROM per_msg t JOIN marks2 m USING (batch_start) WHERE t.reason IS NULL
),
pairs AS (
  SELECT topic, "partition", "offset", batch_start, stockName, price, wm_before_us, final_us,
         (epoch_us("timestamp") - (((epoch_us("timestamp") % {slide_us}) + {slide_us}) % {slide_us})) - i * {slide_us} AS s
  FROM ttrades, range({k}) r(i)
),
counted AS (
  SELECT * FROM pairs WHERE wm_before_us IS NULL OR s + {size_us} > wm_before_us
),
emitted_windows AS (
  SELECT s, stockName, avg(price) AS mean, min(price) AS minPrice, max(price) AS maxPrice,
         count(price) AS "count", max(final_us) AS final_us
  FROM counted GROUP BY s, stockName HAVING s + {size_us} <= max(final_us)
)"""



def replay_stats(topic_filter: str, size_us: int, slide_us: int, mean: str) -> str:
    return f"""WITH {PARSED_MESSAGES_CTE}, {replay_ctes(topic_filter, size_us, slide_us, 5_000_000)}
SELECT make_timestamp(s) AS "start", make_timestamp(s + {size_us}) AS "end", stockName,
       mean AS {mean}, minPrice, maxPrice, "count"
FROM emitted_windows"""


MOVING_STATS_STREAM_SQL = replay_stats("topic = 'md.trades'", 3_000_000, 1_000_000, "price")
LATE_TOPIC_STREAM_SQL = replay_stats("topic = 'md.trades.late'", 3_000_000, 1_000_000, "price")
SLIDING_APPEND_STREAM_SQL = replay_stats("true", 10_000_000, 5_000_000, "avgPrice")

LATE_ARRIVALS_SQL = f"""WITH {PARSED_MESSAGES_CTE}, {replay_ctes("topic = 'md.trades'", 3_000_000, 1_000_000, 5_000_000)},
lost AS (
  SELECT topic, "partition", "offset", count(*) FILTER (WHERE wm_before_us IS NOT NULL AND s + 3000000 <= wm_before_us) AS n
  FROM pairs GROUP BY topic, "partition", "offset"
)
SELECT t.topic, t."partition", t."offset", t.stockName, t."timestamp",
       make_timestamp(t.wm_before_us) AS watermark_before, l.n::INTEGER AS lost_windows
FROM ttrades t JOIN lost l USING (topic, "partition", "offset") WHERE l.n >= 1"""

STREAM_BATCH_PROGRESS_SQL = f"""WITH {PARSED_MESSAGES_CTE}, {replay_ctes("topic = 'md.trades'", 3_000_000, 1_000_000, 5_000_000)},
dropped AS (
  SELECT batch_start, count(*) AS n FROM pairs
  WHERE wm_before_us IS NOT NULL AND s + 3000000 <= wm_before_us GROUP BY batch_start
),
emits AS (
  SELECT m.batch_start, count(*) AS n
  FROM emitted_windows w JOIN marks2 m
    ON w.s + 3000000 <= m.wm_us AND (m.wm_before_us IS NULL OR w.s + 3000000 > m.wm_before_us)
  GROUP BY m.batch_start
)
SELECT m.batch_start, m.messages::BIGINT AS messages, m.accepted::BIGINT AS accepted,
       m.rejected::BIGINT AS rejected, coalesce(d.n, 0)::BIGINT AS dropped,
       make_timestamp(m.wm_us) AS watermark, coalesce(e.n, 0)::BIGINT AS emitted
FROM marks2 m LEFT JOIN dropped d USING (batch_start) LEFT JOIN emits e USING (batch_start)"""

KS_STATIONARITY_SQL = f"""WITH {PARSED_MESSAGES_CTE},
ranked AS (
  SELECT stockName, price,
         row_number() OVER (PARTITION BY stockName ORDER BY "timestamp", topic, "partition", "offset") AS r,
         count(*) OVER (PARTITION BY stockName) AS n
  FROM trades WHERE NOT isnan(price)
),
per_price AS (
  SELECT stockName, price, any_value(n) AS n,
         count(*) FILTER (WHERE r <= n // 2) AS c1, count(*) FILTER (WHERE r > n // 2) AS c2
  FROM ranked WHERE n >= 2 GROUP BY stockName, price
),
cdf AS (
  SELECT stockName, n,
         abs(sum(c1) OVER w / (n // 2) - sum(c2) OVER w / (n - n // 2)) AS gap
  FROM per_price WINDOW w AS (PARTITION BY stockName ORDER BY price ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT stockName, any_value(n)::BIGINT AS n, max(gap) AS ks_d FROM cdf GROUP BY stockName"""

FILE_WORD_COUNT_SQL = WORD_COUNT_SQL.replace("FROM text_lines)", "FROM text_lines WHERE source = 'file')", 1)
SOCKET_WORD_COUNT_SQL = WORD_COUNT_SQL.replace("FROM text_lines)", "FROM text_lines WHERE source = 'socket')", 1)

# Trades read back from a folder laid out by symbol: an empty symbol comes back null.
ARCHIVED_TRADES_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT topic, "partition", "offset", nullif(stockName, '') AS stockName, tradeType, price, quantity,
       "timestamp", eventTimeReadable FROM trades"""

# The 3 s/1 s watermarked stream over landed CSV files, arriving by hour of file time.
CSV_MOVING_STATS_STREAM_SQL = f"""WITH {CSV_ROWS_CTE},
landed AS (SELECT file_path, any_value(date_trunc('hour', file_mtime)) AS batch_start FROM trade_csv_lines GROUP BY file_path),
timed AS (
  SELECT c.stockName, c.price, epoch_us(make_timestamp(c."timestamp" * 1000)) AS t, l.batch_start
  FROM csv_rows c JOIN landed l USING (file_path) WHERE c."timestamp" IS NOT NULL
),
marks AS (
  SELECT batch_start, max(max(t)) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5000000 AS wm
  FROM timed GROUP BY batch_start
),
marks2 AS (
  SELECT batch_start, lag(wm) OVER (ORDER BY batch_start) AS wm_before,
         last(wm) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_wm
  FROM marks
),
pairs AS (
  SELECT stockName, price, wm_before, final_wm, (t - (((t % 1000000) + 1000000) % 1000000)) - i * 1000000 AS s
  FROM timed JOIN marks2 USING (batch_start), range(3) r(i)
)
SELECT make_timestamp(s) AS "start", make_timestamp(s + 3000000) AS "end", stockName,
       avg(price) AS price, min(price) AS minPrice, max(price) AS maxPrice, count(price) AS "count"
FROM pairs
WHERE (wm_before IS NULL OR s + 3000000 > wm_before) AND s + 3000000 <= final_wm
GROUP BY s, stockName"""

PRICE_BARS_1M_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT stockName, date_trunc('minute', "timestamp") AS bar_start, avg(price) AS price, count(*) AS trades
FROM trades WHERE NOT isnan(price) AND NOT isinf(price) GROUP BY stockName, bar_start"""
