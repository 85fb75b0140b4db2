"""Market signals and reports worked out from accepted trades.

Trades of a symbol are ordered by time, then topic, partition and offset. Messages
that a producer sent again are trades of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.carry import BUSY, by_size, time_bucket, value_before
from tickwise.operators.windows import mean_of, recent_values

ORDER = ["timestamp", "topic", "partition", "offset"]


def finite_prices(trades: DataFrame) -> DataFrame:
    """Trades whose price is neither NaN nor infinite."""
    return trades.where(~F.isnan("price") & (F.abs("price") < float("inf")))


def trend_changes(trades: DataFrame, short: int = 3, long: int = 20, busy: int = BUSY) -> DataFrame:
    """Trades at which the trend of their symbol turns: the short moving average crosses the long one.

    The trend is up while the short average is above the long one and down while it is
    below, compared to six decimals; where they are equal it stays as it was. The
    first trend of a symbol is no turn. Prices that are no finite numbers are left out.
    Symbols with more than ``busy`` trades are worked out in time buckets.
    """

    def turns(part: DataFrame, is_busy: bool) -> DataFrame:
        rows = recent_values(part, long, bucket_seconds=60 if is_busy else None).where(F.size("recent") == long)
        averages = rows.withColumn("shortAvg", mean_of(F.slice("recent", -short, short))).withColumn("longAvg", mean_of(F.col("recent")))
        sign = F.signum(F.round(F.col("shortAvg") - F.col("longAvg"), 6))
        trends = averages.drop("recent").withColumn("_trend", F.when(sign != 0, sign))
        turned = value_before(trends, ["stockName"], "bucket" if is_busy else None, ORDER, "_trend", "_was").where(F.col("_trend") != F.col("_was"))
        direction = F.when(F.col("_trend") > 0, "up").otherwise("down").alias("direction")
        return turned.select("topic", "partition", "offset", "stockName", "timestamp", "price", "shortAvg", "longAvg", direction)

    return by_size(finite_prices(trades), "stockName", turns, busy)


def crossover_backtest(trades: DataFrame, short: int = 3, long: int = 20) -> DataFrame:
    """What one share bought at each upward turn and sold at the next downward one would have earned per symbol.

    Turns alternate, so sums over them are enough: a first turn down sells nothing, and a
    share still held at the end is worth the symbol's last price. ``holdProfit`` is the gain from never selling.
    """
    place, up = F.struct(*ORDER), F.col("direction") == "up"
    turns = trend_changes(trades, short, long).groupBy("stockName").agg(
        F.count_if(up).alias("purchases"),
        F.count_if(~up).alias("_downs"),
        F.sum(F.when(up, -F.col("price")).otherwise(F.col("price"))).alias("_sum"),
        F.min_by(F.struct("direction", "price"), place).alias("_first"),
        F.min_by("price", F.when(up, place)).alias("_bought"),
    )
    last = finite_prices(trades).groupBy("stockName").agg(F.max_by("price", place).alias("_last"))
    early = F.col("_first.direction") == "down"
    sales = F.col("_downs") - early.cast("int")
    profit = F.col("_sum") - F.when(early, F.col("_first.price")).otherwise(0) + F.when(F.col("purchases") > sales, F.col("_last")).otherwise(0)
    return turns.where("purchases > 0").join(last, "stockName").select(
        "stockName", "purchases", F.round(profit, 6).alias("profit"), F.round(F.col("_last") - F.col("_bought"), 6).alias("holdProfit")
    )


def symbol_volatility(trades: DataFrame, busy: int = BUSY) -> DataFrame:
    """Sample standard deviation of the logarithmic returns from trade to trade, per symbol and UTC day.

    Prices that aren't finite and above zero are passed over. A day with fewer than two returns has no volatility.
    Symbols with more than ``busy`` trades are worked out in time buckets.
    """

    def returns(part: DataFrame, is_busy: bool) -> DataFrame:
        days = part.withColumn("day", F.to_date("timestamp")).withColumn("bucket", time_bucket("timestamp", 60))
        rows = value_before(days, ["stockName", "day"], "bucket" if is_busy else None, ORDER, "price", "previous")
        change = F.log(F.col("price") / F.col("previous"))
        return rows.groupBy("stockName", "day").agg(F.count("previous").alias("returns"), F.round(F.stddev_samp(change), 12).alias("volatility"))

    return by_size(finite_prices(trades).where("price > 0"), "stockName", returns, busy)


def daily_market_report(trades: DataFrame) -> DataFrame:
    """Opening and closing price, change, volume, mean price by volume and turnover rank of every symbol and UTC day.

    Trades without a finite price above zero or with a negative quantity are passed over.
    """
    priced = finite_prices(trades).where("price > 0 and quantity >= 0").withColumn("day", F.to_date("timestamp"))
    place = F.struct(*ORDER)
    turnover = F.sum(F.col("price") * F.col("quantity"))
    days = priced.groupBy("day", "stockName").agg(
        F.min_by("price", place).alias("open"), F.max_by("price", place).alias("close"), F.sum("quantity").alias("volume"), turnover.alias("_turnover")
    ).withColumn("turnover", F.round("_turnover", 2))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("turnover"), "stockName"))
    change: Column = F.col("close") / F.col("open") - 1
    vwap = F.when(F.col("volume") > 0, F.col("_turnover") / F.col("volume"))
    return days.select("day", "stockName", "open", "close", change.alias("change"), "volume", "turnover", vwap.alias("vwap"), rank.cast("long").alias("turnoverRank"))
