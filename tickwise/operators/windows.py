"""Price statistics over time windows, and per-row moving averages.

Windows are ``[start, end)``, aligned to the UTC epoch; a window with no trade
gives no row. All statistics come from one aggregate, so Spark plans one
``Expand`` (one copy of a row per window it falls in), a partial aggregate
before the shuffle and one exchange on ``(window, key)``. Min and max treat NaN
as larger than every number and a NaN makes the mean NaN, which is Spark's own
ordering of doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.carry import time_bucket


def _stats(value: str, mean_name: str) -> list[Column]:
    return [
        F.avg(value).alias(mean_name),
        F.min(value).alias("minPrice"),
        F.max(value).alias("maxPrice"),
        F.count(value).alias("count"),
    ]


def window_stats(
    trades: DataFrame,
    size: str,
    slide: str | None = None,
    *,
    key: str = "stockName",
    value: str = "price",
    time: str = "timestamp",
    mean_name: str = "avgPrice",
    start_time: str | None = None,
) -> DataFrame:
    """Mean, min, max and non-null count of ``value`` per time window and key.

    ``slide`` defaults to ``size`` (tumbling windows). On a stream with a
    watermark this is the moving-statistics operator; on a table it is the
    same result in one pass. ``count`` counts non-null values, so a window of
    null prices has count 0 and null statistics.
    """
    if slide is None:
        w = F.window(time, size, startTime=start_time) if start_time else F.window(time, size)
    else:
        w = (
            F.window(time, size, slide, start_time) if start_time else F.window(time, size, slide)
        )
    return (
        trades.groupBy(w.alias("window"), F.col(key))
        .agg(*_stats(value, mean_name))
        .select(
            F.col("window.start").alias("start"),
            F.col("window.end").alias("end"),
            key,
            mean_name,
            "minPrice",
            "maxPrice",
            "count",
        )
    )


def symbol_stats(trades: DataFrame, key: str = "stockName", value: str = "price") -> DataFrame:
    """Mean, min, max and count of prices per symbol over all time."""
    return trades.groupBy(key).agg(*_stats(value, "avgPrice"))


def calendar_stats(trades: DataFrame, unit: str, key: str = "stockName") -> DataFrame:
    """Price statistics per UTC calendar ``day``, ISO ``week`` (from Monday) or ``month``."""
    ts = F.col("timestamp")
    start = F.col("start")
    if unit == "day":
        bucket, end = F.date_trunc("day", ts), start + F.expr("INTERVAL 1 DAY")
    elif unit == "week":
        bucket, end = F.date_trunc("week", ts), start + F.expr("INTERVAL 7 DAYS")
    elif unit == "month":
        bucket, end = F.date_trunc("month", ts), F.add_months(start, 1).cast("timestamp")
    else:
        raise ValueError(f"unknown calendar unit {unit!r}; use day, week or month")
    return (
        trades.groupBy(bucket.alias("start"), F.col(key))
        .agg(*_stats("price", "avgPrice"))
        .select("start", end.alias("end"), key, "avgPrice", "minPrice", "maxPrice", "count")
    )


def shifted_window_stats(
    trades: DataFrame,
    shifts: list[float],
    size: str,
    slide: str,
    mean_name: str = "price",
) -> DataFrame:
    """What-if analysis: window statistics recomputed with every price moved by each shift.

    All scenarios share one group for each window and key, so the trades are shuffled once, not
    once per shift; a row for each scenario is made from the group's result. The least and the greatest
    price stay the same trade's when all prices move alike.
    """
    w = F.window("timestamp", size, slide).alias("window")
    means = [F.avg(F.col("price") + F.lit(float(s))).alias(f"_mean{i}") for i, s in enumerate(shifts)]
    groups = trades.groupBy(w, "stockName").agg(*means, *_stats("price", mean_name)[1:])
    scenarios = F.array(*[
        F.struct(
            F.lit(float(s)).alias("shift"),
            F.col("window.start").alias("start"),
            F.col("window.end").alias("end"),
            F.col("stockName"),
            F.col(f"_mean{i}").alias(mean_name),
            (F.col("minPrice") + F.lit(float(s))).alias("minPrice"),
            (F.col("maxPrice") + F.lit(float(s))).alias("maxPrice"),
            F.col("count"),
        )
        for i, s in enumerate(shifts)
    ])
    return groups.select(F.inline(scenarios))


def processing_time_stats(trades: DataFrame, size: str = "4 seconds", key: str = "stockName") -> DataFrame:
    """Price statistics per key over windows of processing time instead of event time.

    Each row is stamped with the clock when it is processed. On a table the
    whole query shares one instant, so every key falls in a single window; on a
    stream each micro-batch lands in the window of its processing time.
    """
    return window_stats(
        trades.withColumn("processed_at", F.current_timestamp()), size, key=key, time="processed_at"
    )


def first_rows(stats: DataFrame, k: int = 5, order: tuple[str, ...] = ("start", "stockName")) -> DataFrame:
    """The ``k`` rows that come first by window start, then symbol (a top-k, not a full sort)."""
    return stats.orderBy(*order).limit(k)


def rows_for_key(stats: DataFrame, value: str, key: str = "stockName") -> DataFrame:
    """Rows whose key equals ``value`` exactly; the filter is pushed below the aggregate."""
    return stats.where(F.col(key) == F.lit(value))


def recent_values(
    trades: DataFrame,
    k: int,
    *,
    key: str = "stockName",
    value: str = "price",
    order: tuple[str, ...] = ("timestamp", "topic", "partition", "offset"),
    bucket_seconds: int | None = 60,
    name: str = "recent",
) -> DataFrame:
    """The values of each row and of up to ``k - 1`` rows of the same key just before it, oldest first.

    ``key`` must not be null. The result also holds each row's time bucket, ``bucket``.
    A plain window over ``partitionBy(key)`` would sort every row of a hot key
    in one task, so rows are windowed per ``(key, time bucket)`` instead, and
    the first rows of a bucket borrow their predecessors from the tails of
    earlier buckets. The tails table holds at most ``k - 1`` rows per bucket,
    so its per-key size is bounded by the time span, not by the number of
    trades. Choose ``bucket_seconds`` so a hot key's bucket fits one task. With None
    there are no buckets, for keys whose rows all fit one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ordering = [F.col(c) for c in order]
    if bucket_seconds is None:
        last = Window.partitionBy(key).orderBy(*ordering).rowsBetween(-(k - 1), 0)
        return trades.withColumn(name, F.collect_list(value).over(last).cast("array<double>"))
    rows = trades.withColumn("bucket", time_bucket(order[0], bucket_seconds))
    in_bucket = Window.partitionBy(key, "bucket").orderBy(*ordering)
    rows = rows.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_recent", F.collect_list(value).over(in_bucket.rowsBetween(-(k - 1), 0)).cast("array<double>")
    )
    if k == 1:
        return rows.withColumnRenamed("_recent", name).drop("_rn")

    # The last k - 1 rows of each bucket, and for each bucket the k - 1 rows
    # that precede it across earlier buckets of the same key. Positions from
    # the end come from the bucket's row count, so no second sort is needed.
    rows = rows.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(key, "bucket")))
    tails = (
        rows.select(key, "bucket", *order, value, "_cnt", (F.col("_cnt") - F.col("_rn") + 1).alias("_rev"))
        .where(F.col("_rev") <= k - 1)
    )
    across = Window.partitionBy(key).orderBy("bucket", *ordering)
    before = (
        tails.withColumn("_prior", F.collect_list(value).over(across.rowsBetween(-(k - 1), -1)))
        # The bucket's first tail row is the (k-1)-th from its end, or its first row.
        .where(F.col("_rev") == F.least(F.lit(k - 1), F.col("_cnt")))
        .select(F.col(key).alias("_pkey"), F.col("bucket").alias("_pbucket"), "_prior")
    )
    empty = F.array().cast("array<double>")
    need = F.greatest(F.lit(k) - F.col("_rn"), F.lit(0))
    prior = F.coalesce(F.col("_prior").cast("array<double>"), empty)
    borrowed = F.slice(prior, F.greatest(F.size(prior) - need + 1, F.lit(1)), need)
    whole = F.when(F.col("_rn") >= k, F.col("_recent")).otherwise(
        F.concat(F.when(need > 0, borrowed).otherwise(empty), F.col("_recent"))
    )
    # Plain equality on (key, bucket) matches the window's partitioning, so
    # the rows are not shuffled again; keys are never null for parsed trades.
    joined = rows.join(
        before, (F.col(key) == F.col("_pkey")) & (F.col("bucket") == F.col("_pbucket")), "left"
    )
    return joined.withColumn(name, whole).drop("_rn", "_recent", "_prior", "_pkey", "_pbucket", "_cnt")


def mean_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def moving_average(trades: DataFrame, k: int = 3, *, name: str = "moving_avg", **options) -> DataFrame:
    """Mean of each row's value and the ``k - 1`` rows of the same key just before it.

    Null while fewer than ``k`` rows exist up to it. ``options`` are those of :func:`recent_values`.
    """
    rows = recent_values(trades, k, name="_values", **options)
    return rows.withColumn(name, F.when(F.size("_values") >= k, mean_of(F.col("_values")))).drop("bucket", "_values")
