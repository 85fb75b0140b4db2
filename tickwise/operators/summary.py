"""Trade summaries per symbol and side, and the screen applied to them.

The screen is a HAVING-style filter above the aggregate; filtering prices
before aggregating would change the mean quantity, so it is never pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trade_summary(rows: DataFrame, keys: tuple[str, ...] = ("stockName", "tradeType")) -> DataFrame:
    """Largest price and mean quantity per key group; null is a group value of its own.

    One hash aggregate with a partial step before the shuffle, so a hot symbol
    is combined on the map side.
    """
    return rows.groupBy(*keys).agg(
        F.max("price").alias("maxPrice"), F.avg("quantity").cast("double").alias("avgQuantity")
    )


def summary_screen(
    summary: DataFrame, price_threshold: float = 70.0, quantity_threshold: float = 10.0
) -> DataFrame:
    """Groups with maxPrice and avgQuantity both strictly above their thresholds.

    A null or NaN maximum fails, as does a null mean; Spark would rank NaN
    above every number, so it is excluded explicitly.
    """
    return summary.where(
        (F.col("maxPrice") > F.lit(price_threshold))
        & ~F.isnan(F.col("maxPrice"))
        & (F.col("avgQuantity") > F.lit(quantity_threshold))
    )
