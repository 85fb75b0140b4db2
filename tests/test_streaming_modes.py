"""Triggers and sinks of the streaming jobs on Spark's built-in rate source.

The rate source emits made-up rows (a counter and a clock) for the test.
"""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tickwise.operators import messages
from tickwise.streaming import sinks as S


def _trades_from_rate(spark):
    rate = spark.readStream.format("rate").option("rowsPerSecond", "50").option("numPartitions", "1").load()
    return rate.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("value").alias("offset"),
        F.concat(F.lit("S"), (F.col("value") % 3).cast("string")).alias("stockName"),
        F.lit("BUY ").alias("tradeType"), (F.col("value") % 100).cast("double").alias("price"),
        F.lit(1).alias("quantity"), F.col("timestamp"), F.lit("x").alias("eventTimeReadable"),
    )


def test_price_screen_runs_under_the_continuous_trigger(spark, tmp_path):
    trades = _trades_from_rate(spark)
    payload = F.concat_ws(",", "stockName", "tradeType", F.col("price").cast("string"), "quantity", F.unix_millis("timestamp"), "eventTimeReadable")
    envelopes = trades.select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.col("offset") % 5 > 0, payload).otherwise("damaged").cast("binary").alias("value"),
    )
    parsed = messages.parse_messages(envelopes, continuous=True).where("reason is null").select(*messages.TRADE_COLUMNS)
    screened = messages.price_screen(parsed, 70.0)
    q = S.start_memory(screened, "screened_continuous", trigger={"continuous": "1 second"},
                       checkpoint=str(tmp_path / "ck"))
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("screened_continuous").count() == 0:
            time.sleep(1)
        rows = spark.sql("SELECT min(price) AS lo, count(*) AS n FROM screened_continuous").first()
        assert rows["n"] > 0 and rows["lo"] > 70
    finally:
        q.stop()


def test_complete_mode_to_memory_and_sql_over_the_result(spark, tmp_path):
    counts = _trades_from_rate(spark).groupBy("stockName").agg(F.count(F.lit(1)).alias("n"))
    q = S.start_memory(counts, "rate_counts", output_mode="complete", trigger={"processingTime": "1 second"},
                       checkpoint=str(tmp_path / "ck"))
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("rate_counts").count() < 3:
            time.sleep(1)
        got = {r["stockName"] for r in spark.sql("SELECT stockName FROM rate_counts WHERE n > 0").collect()}
        assert got == {"S0", "S1", "S2"}
    finally:
        q.stop()
