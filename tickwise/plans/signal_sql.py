"""DuckDB SQL stating what the signal and report jobs of :mod:`tickwise.plans.batch` return."""

from __future__ import annotations

from tickwise.plans.batch_sql import PARSED_MESSAGES_CTE

_ORDER = '"timestamp", topic, "partition", "offset"'

_TURNS_CTE = f"""{PARSED_MESSAGES_CTE},
finite AS (SELECT * FROM trades WHERE isfinite(price)),
averages AS (
  SELECT *, avg(price) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS shortAvg,
         avg(price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS longAvg, row_number() OVER w AS n
  FROM finite WINDOW w AS (PARTITION BY stockName ORDER BY {_ORDER})
),
signs AS (SELECT *, nullif(sign(round(shortAvg - longAvg, 6)), 0) AS trend FROM averages WHERE n >= 20),
befores AS (
  SELECT *, last_value(trend IGNORE NULLS) OVER (PARTITION BY stockName ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was
  FROM signs
),
turns AS (SELECT *, CASE WHEN trend > 0 THEN 'up' ELSE 'down' END AS direction FROM befores WHERE trend <> was)"""

TREND_CHANGES_SQL = f"""WITH {_TURNS_CTE}
SELECT topic, "partition", "offset", stockName, "timestamp", shortAvg, longAvg, direction FROM turns"""

# Every upward turn with the downward one that follows it, if any.
CROSSOVER_BACKTEST_SQL = f"""WITH {_TURNS_CTE},
deals AS (SELECT *, lead(price) OVER (PARTITION BY stockName ORDER BY {_ORDER}) AS sold FROM turns),
finals AS (SELECT stockName, last(price ORDER BY {_ORDER}) AS final FROM finite GROUP BY stockName)
SELECT stockName, count(*) AS purchases, round(sum(coalesce(sold, final) - price), 6) AS profit,
       round(any_value(final) - first(price ORDER BY {_ORDER}), 6) AS holdProfit
FROM deals JOIN finals USING (stockName) WHERE direction = 'up' GROUP BY stockName"""

SYMBOL_VOLATILITY_SQL = f"""WITH {PARSED_MESSAGES_CTE},
returns AS (
  SELECT stockName, "timestamp"::DATE AS day,
         ln(price / lag(price) OVER (PARTITION BY stockName, "timestamp"::DATE ORDER BY {_ORDER})) AS r
  FROM trades WHERE isfinite(price) AND price > 0
)
SELECT stockName, day, count(r) AS "returns", round(stddev_samp(r), 12) AS volatility FROM returns GROUP BY stockName, day"""

DAILY_MARKET_REPORT_SQL = f"""WITH {PARSED_MESSAGES_CTE},
days AS (
  SELECT "timestamp"::DATE AS day, stockName, first(price ORDER BY {_ORDER}) AS "open", last(price ORDER BY {_ORDER}) AS "close",
         sum(quantity)::BIGINT AS volume, sum(price * quantity) AS exact
  FROM trades WHERE isfinite(price) AND price > 0 AND quantity >= 0 GROUP BY ALL
)
SELECT day, stockName, "open", "close", "close" / "open" - 1 AS change, volume, round(exact, 2) AS turnover,
       CASE WHEN volume > 0 THEN exact / volume END AS vwap,
       row_number() OVER (PARTITION BY day ORDER BY round(exact, 2) DESC, stockName) AS turnoverRank
FROM days"""

WATERMARK_SIZING_SQL = f"""WITH {PARSED_MESSAGES_CTE},
arrivals AS (
  SELECT t.topic, epoch_us(t."timestamp") AS us, m.arrived, t."partition", t."offset"
  FROM trades t JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS arrived FROM trade_messages) m USING (topic, "partition", "offset")
),
lags AS (
  SELECT topic, coalesce(max(us) OVER (PARTITION BY topic ORDER BY arrived, "partition", "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us, 0) AS lag FROM arrivals
)
SELECT topic, d::INTEGER AS delay_seconds, count(*) AS trades, count(*) FILTER (lag > d * 1000000) AS late
FROM lags, unnest([0, 5, 10, 30, 60, 300, 1800]) u(d) GROUP BY topic, d"""
