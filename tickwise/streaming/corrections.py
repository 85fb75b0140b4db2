"""Corrections of published window statistics for trades that came after their window had closed.

The moving-statistics job leaves such trades out. This job reads the same trades and
keeps a small total for each batch, window and symbol, in folders by hour of the window's start. When
a batch brings late trades, only the hours that they fall in are read again, and each of
their windows is published anew with all its trades. A batch that is run again after
a failure writes the same totals in the same place, so no late trade is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.replay import duration_micros
from tickwise.streaming import sinks as S

CORRECTION = (
    "start timestamp, end timestamp, stockName string, publishedPrice double, price double, minPrice double, maxPrice double, count bigint, late bigint"
)
_TOTALS = "start timestamp, end timestamp, stockName string, counted double, n bigint, late double, late_n bigint, low double, high double, hour bigint, batch bigint"


def _totals(trades: DataFrame, watermark: int | None, size: str, slide: str) -> DataFrame:
    """Sums over the trades of each window and symbol, on-time ones apart from late ones."""
    pairs = trades.select("stockName", "price", F.window("timestamp", size, slide).alias("w"))
    late = F.lit(False) if watermark is None else F.unix_micros("w.end") <= watermark
    part = lambda is_late: F.when(late if is_late else ~late, F.col("price"))
    totals = pairs.groupBy("w", "stockName").agg(
        F.sum(part(False)).alias("counted"), F.count(part(False)).alias("n"), F.sum(part(True)).alias("late"), F.count(part(True)).alias("late_n"),
        F.min("price").alias("low"), F.max("price").alias("high"),
    )
    return totals.select("w.start", "w.end", "stockName", "counted", "n", "late", "late_n", "low", "high", F.floor(F.unix_seconds("w.start") / 3600).alias("hour"))


def correct_batch(folder: str, size: str = "3 seconds", slide: str = "1 second", delay: str = "5 seconds"):
    """The ``foreachBatch`` body: totals and newest trade times under ``folder``, corrections in ``folder/corrections``."""

    def each(trades: DataFrame, batch_id: int) -> None:
        spark = trades.sparkSession
        times, totals_root = f"{folder}/newest", f"{folder}/totals"
        before = [n for n in S.published_batches(spark, times) if n < batch_id]
        newest = spark.read.schema("newest bigint").parquet(f"{times}/batch_id={before[-1]}").first()[0] if before else None
        watermark = None if newest is None else newest - duration_micros(delay)
        own = _totals(trades, watermark, size, slide).withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        try:
            own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(totals_root)
            missed = own.where("late_n > 0")
            hours = [r[0] for r in missed.select("hour").distinct().collect()]  # hours that late trades fall in
            if hours:
                seen = spark.read.schema(_TOTALS).option("basePath", totals_root).parquet(*(f"{totals_root}/hour={h}" for h in hours))
                keys = ["start", "end", "stockName"]
                whole = seen.where(F.col("batch") <= batch_id).join(missed.select(*keys), keys, "left_semi").groupBy(*keys).agg(
                    *(F.sum(c).alias(c) for c in ("counted", "n", "late", "late_n")), F.min("low").alias("low"), F.max("high").alias("high")
                )
                every = F.coalesce("counted", F.lit(0.0)) + F.col("late")
                rows = whole.select(
                    *keys, (F.col("counted") / F.col("n")).alias("publishedPrice"), (every / (F.col("n") + F.col("late_n"))).alias("price"),
                    F.col("low").alias("minPrice"), F.col("high").alias("maxPrice"), (F.col("n") + F.col("late_n")).alias("count"), F.col("late_n").alias("late"),
                )
                S.write_batch_once(rows, f"{folder}/corrections", batch_id)
        finally:
            own.unpersist()
        latest = trades.agg(F.greatest(F.max(F.unix_micros("timestamp")), F.lit(newest).cast("bigint")).alias("newest"))
        S.write_batch_once(latest, times, batch_id)

    return each
