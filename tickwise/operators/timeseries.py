"""Per-symbol time-series checks: stationarity, seasonal decomposition, forecasting.

Trades are first reduced in Spark to regular price bars (the mean trade price
per symbol and bar interval), so each symbol's series has at most one point
per bar over the traded span, however many trades the symbol has. Only that
bounded bar series reaches a grouped pandas function, where the small matrix
algebra of each model runs with numpy.

The Kolmogorov-Smirnov check needs no bars: it is exact over all trades and
uses only Spark aggregates and windows keyed finely enough that a hot symbol
is never sorted in one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The grouped functions below run in Python workers; shipping this module with
# them means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ("timestamp", "topic", "partition", "offset")


def _finite(trades: DataFrame) -> DataFrame:
    return trades.where(~F.isnan("price") & (F.abs("price") != F.lit(float("inf"))))


def ordinal_in_key(rows: DataFrame, key: str, order: tuple[str, ...] = ORDER, bucket_seconds: int = 60) -> DataFrame:
    """Add ``_ord`` (1-based position of the row in its key's order) and ``_n`` (rows in the key).

    Rows are numbered inside ``(key, time bucket)`` and each bucket is offset
    by the rows of earlier buckets; the per-bucket count table has one row per
    non-empty bucket, so no task holds all rows of a hot key.
    """
    bucket = F.floor(F.unix_micros(F.col(order[0])) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    rows = rows.withColumn("_b", bucket)
    counts = rows.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    offsets = (
        counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(key)))
        .select(F.col(key).alias("_k"), F.col("_b").alias("_kb"), "_before", "_n")
    )
    numbered = rows.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(key, "_b").orderBy(*[F.col(c) for c in order]))
    )
    return (
        numbered.join(offsets, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_b") == F.col("_kb")))
        .withColumn("_ord", F.col("_before") + F.col("_rn"))
        .drop("_b", "_k", "_kb", "_before", "_rn")
    )


def ks_stationarity(trades: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance between each symbol's earlier and later prices.

    Per symbol with n >= 2 non-NaN prices, the first floor(n/2) trades in time
    order form the early sample. The distance is the largest gap between the
    two empirical distribution functions, evaluated at every distinct price.
    """
    rows = ordinal_in_key(trades.where(~F.isnan("price")), "stockName").where(F.col("_n") >= 2)
    half = F.floor(F.col("_n") / 2)
    per_price = rows.groupBy("stockName", "price").agg(
        F.count(F.when(F.col("_ord") <= half, 1)).alias("c1"),
        F.count(F.when(F.col("_ord") > half, 1)).alias("c2"),
        F.first("_n").alias("n"),
    )
    # Distinct prices per symbol are bounded by tick size and price range.
    by_price = Window.partitionBy("stockName").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    n1 = F.floor(F.col("n") / 2)
    n2 = F.col("n") - n1
    gaps = per_price.select(
        "stockName", "n",
        F.abs(F.sum("c1").over(by_price) / n1 - F.sum("c2").over(by_price) / n2).alias("gap"),
    )
    return gaps.groupBy("stockName").agg(F.first("n").cast("bigint").alias("n"), F.max("gap").alias("ks_d"))


def price_bars(trades: DataFrame, bar: str = "1 minute") -> DataFrame:
    """Mean finite trade price per symbol and bar interval."""
    return (
        _finite(trades)
        .groupBy("stockName", F.window("timestamp", bar).alias("w"))
        .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias("trades"))
        .select("stockName", F.col("w.start").alias("bar_start"), "price", "trades")
    )


# A session ends where a symbol has no trade for more bars than this, such as overnight.
SESSION_GAP = 60


def sessions(bars: DataFrame, bar_seconds: int, gap: int = SESSION_GAP) -> DataFrame:
    """``bars`` with ``session``: the number of pauses of over ``gap`` bars before each bar of its symbol.

    A symbol has one row for each bar with a trade, however many trades there are.
    """
    in_order = Window.partitionBy("stockName").orderBy("bar_start")
    pause = F.unix_seconds("bar_start") - F.lag(F.unix_seconds("bar_start")).over(in_order)
    return bars.withColumn("_new", F.when(pause > gap * bar_seconds, 1).otherwise(0)).withColumn("session", F.sum("_new").over(in_order)).drop("_new")


def _regular(pdf: pd.DataFrame, bar_seconds: int) -> list[pd.Series]:
    """Each session's prices on a regular grid from its first to its last bar, short gaps carried forward."""
    out = []
    for _, own in pdf.sort_values("bar_start").groupby("session"):
        grid = pd.date_range(own["bar_start"].iloc[0], own["bar_start"].iloc[-1], freq=f"{bar_seconds}s")
        out.append(own.set_index("bar_start")["price"].reindex(grid).ffill())
    return out


def _parts(y) -> list[np.ndarray]:
    """One series of numbers, or a list of several, as a list of arrays."""
    several = isinstance(y, list) and len(y) > 0 and np.ndim(y[0]) > 0
    return [np.asarray(x, dtype=float) for x in (y if several else [y])]


def _unfit(columns: list[str], **known) -> pd.DataFrame:
    """One row with what is known of a symbol that the model doesn't suit, and nulls elsewhere."""
    return pd.DataFrame([{c: known.get(c) for c in columns}], dtype=object)


def _ols(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    dof = max(len(y) - x.shape[1], 1)
    sigma2 = float(resid @ resid) / dof
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    return beta, np.sqrt(np.clip(np.diag(cov), 0, None)), float(resid @ resid)


# Response-surface coefficients for the Dickey-Fuller critical values with a
# constant and no trend, one regressor (MacKinnon 2010): value at sample size
# N is b0 + b1/N + b2/N^2 + b3/N^3, for the 1%, 5% and 10% levels.
ADF_CRITICAL_COEFFS = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def adf_statistic(y, max_lag: int | None = None) -> tuple[float, int, int]:
    """Augmented Dickey-Fuller t statistic with a constant; lag order chosen by AIC.

    ``y`` is a series, or a list of sessions that share one model; no difference or lag
    reaches over a pause. Returns (statistic, lags used, observations used).
    """
    parts = _parts(y)
    n = sum(map(len, parts))
    if max_lag is None:
        max_lag = int(np.floor(12 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 2))
    centre = np.mean(np.concatenate(parts)) if n else 0.0  # the constant takes it up
    blocks = []
    for part in (x - centre for x in parts if len(x) > max_lag + 1):
        dy = np.diff(part)
        lags = [dy[max_lag - i : len(dy) - i] for i in range(1, max_lag + 1)]
        blocks.append(np.column_stack([dy[max_lag:], np.ones(len(dy) - max_lag), part[max_lag:-1], *lags]))
    rows = sum(map(len, blocks))
    if rows <= 2:
        return float("nan"), 0, 0
    # One table of products serves the regressions of all lag orders.
    whole = np.concatenate(blocks)
    products = whole.T @ whole
    best = None
    for p in range(max_lag + 1):
        k = 3 + p
        if rows <= k - 1:
            break
        inverse = np.linalg.pinv(products[1:k, 1:k])
        beta = inverse @ products[1:k, 0]
        ssr = max(products[0, 0] - beta @ products[1:k, 0], 0.0)
        aic = rows * np.log(max(ssr, 1e-300) / rows) + 2 * (k - 1)
        if best is None or aic < best[0]:
            error = np.sqrt(max(ssr / max(rows - k + 1, 1) * inverse[1, 1], 0.0))
            best = (aic, float(beta[1] / error) if error > 0 else float("nan"), p, rows)
    return best[1:] if best else (float("nan"), 0, 0)


def adf_stationarity(trades: DataFrame, bar: str = "1 minute", bar_seconds: int = 60, min_bars: int = 20) -> DataFrame:
    """ADF test per symbol on its regular price bars.

    A statistic below the 5% critical value rejects a unit root, so the series
    is called stationary. Sessions share one model. A symbol that can't be tested has no
    results, and ``reason`` says why.
    """

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        symbol = pdf["stockName"].iloc[0]
        parts = _regular(pdf, bar_seconds)
        series = np.concatenate(parts)
        stat, lags, nobs = adf_statistic(parts) if len(series) >= min_bars and np.std(series) > 0 else (float("nan"), 0, 0)
        if np.isnan(stat):
            reason = "too_few_bars" if len(series) < min_bars else "constant_price" if np.std(series) == 0 else "sessions_too_short"
            return _unfit(_ADF_COLUMNS, stockName=symbol, n_bars=len(series), reason=reason)
        crit = {k: b0 + b1 / nobs + b2 / nobs**2 + b3 / nobs**3 for k, (b0, b1, b2, b3) in ADF_CRITICAL_COEFFS.items()}
        return pd.DataFrame([{
            "stockName": symbol, "n_bars": len(series), "lags": lags, "adf_stat": stat,
            "crit_1pct": crit["1%"], "crit_5pct": crit["5%"], "crit_10pct": crit["10%"],
            "stationary": bool(stat < crit["5%"]), "reason": None,
        }])

    return sessions(price_bars(trades, bar), bar_seconds).groupBy("stockName").applyInPandas(test, ADF_SCHEMA)


_ADF_COLUMNS = ["stockName", "n_bars", "lags", "adf_stat", "crit_1pct", "crit_5pct", "crit_10pct", "stationary", "reason"]
ADF_SCHEMA = (
    "stockName string, n_bars long, lags long, adf_stat double, crit_1pct double, "
    "crit_5pct double, crit_10pct double, stationary boolean, reason string"
)


def decompose(values, period: int, model: str, phases=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classical decomposition: centred moving-average trend, per-phase seasonal means, remainder.

    ``values`` is a series, or a list of sessions with the season in common: each has its
    own trend. ``phases`` gives each value's place in the period; by default they count up.
    """
    parts = _parts(values)
    x = np.concatenate(parts)
    phase = (np.arange(len(x)) if phases is None else np.concatenate(_parts(phases)).astype(int)) % period
    weights = np.r_[0.5, np.ones(period - 1), 0.5] / period if period % 2 == 0 else np.ones(period) / period
    half, trends = len(weights) // 2, []
    for part in parts:
        trend = np.full(len(part), np.nan)
        if len(part) >= len(weights):
            trend[half : len(part) - half] = np.convolve(part, weights, mode="valid")
        trends.append(trend)
    trend = np.concatenate(trends)
    detrended = x / trend if model == "multiplicative" else x - trend
    real = ~np.isnan(detrended)
    counts = np.bincount(phase[real], minlength=period)
    means = np.where(counts > 0, np.bincount(phase[real], detrended[real], period) / np.maximum(counts, 1), np.nan)
    if counts.any():
        means = means / np.nanmean(means) if model == "multiplicative" else means - np.nanmean(means)
    seasonal = means[phase]
    resid = x / (trend * seasonal) if model == "multiplicative" else x - trend - seasonal
    return trend, seasonal, resid


DECOMPOSITION_SCHEMA = (
    "stockName string, model string, bar_start timestamp, observed double, trend double, "
    "seasonal double, resid double, reason string"
)


def seasonal_decomposition(
    trades: DataFrame, period: int = 60, bar: str = "1 minute", bar_seconds: int = 60,
    models: tuple[str, ...] = ("additive", "multiplicative"),
) -> DataFrame:
    """Seasonal, trend and remainder parts of each symbol's price bars, for each model.

    ``period`` is in bars (60 one-minute bars: an hourly cycle), counted from 1970, so a phase
    means the same time of the hour in every session. Each session has its own trend, and all share the
    season. A symbol without a session longer than the period, or for the multiplicative model with a
    price that isn't positive, has one row without results, and ``reason`` says why.
    """

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        symbol, parts = pdf["stockName"].iloc[0], _regular(pdf, bar_seconds)
        starts = pd.DatetimeIndex(np.concatenate([x.index for x in parts]))
        phases = [x.index.as_unit("s").asi8 // bar_seconds for x in parts]
        out = []
        for model in models:
            too_short = max(map(len, parts)) <= period
            if too_short or model == "multiplicative" and (pdf["price"] <= 0).any():
                reason = "too_few_bars" if too_short else "price_not_positive"
                out.append(_unfit(_DECOMP_COLUMNS, stockName=symbol, model=model, reason=reason))
                continue
            trend, seasonal, resid = decompose(parts, period, model, phases)
            out.append(pd.DataFrame({
                "stockName": symbol, "model": model, "bar_start": starts,
                "observed": np.concatenate(parts), "trend": trend, "seasonal": seasonal, "resid": resid, "reason": None,
            }))
        return pd.concat(out)

    return sessions(price_bars(trades, bar), bar_seconds).groupBy("stockName").applyInPandas(split, DECOMPOSITION_SCHEMA)


_DECOMP_COLUMNS = ["stockName", "model", "bar_start", "observed", "trend", "seasonal", "resid", "reason"]


def fit_ar_on_differences(y, p: int) -> tuple[np.ndarray, float]:
    """Least-squares ARIMA(p, 1, 0) with drift: AR(p) with a constant on first differences.

    ``y`` is a series, or a list of sessions that share the model.
    """
    target, x = [], []
    for dy in (np.diff(part) for part in _parts(y) if len(part) > p + 1):
        target.append(dy[p:])
        x.append(np.column_stack([np.ones(len(dy) - p)] + [dy[p - i : len(dy) - i] for i in range(1, p + 1)]))
    rows = sum(map(len, target))
    beta, _, ssr = _ols(np.concatenate(target), np.concatenate(x))
    return beta, ssr / max(rows - p - 1, 1)


def forecast_ar_on_differences(y: np.ndarray, beta: np.ndarray, steps: int) -> np.ndarray:
    """Iterate the fitted difference model forward and integrate back to price levels."""
    p = len(beta) - 1
    dy = list(np.diff(np.asarray(y, dtype=float))[-p:]) if p else []
    dy = [0.0] * (p - len(dy)) + dy  # before a short session the price stood still
    level = float(y[-1])
    out = []
    for _ in range(steps):
        d = beta[0] + sum(beta[i] * dy[-i] for i in range(1, p + 1))
        dy.append(d)
        level += d
        out.append(level)
    return np.array(out)


FORECAST_SCHEMA = (
    "stockName string, step int, bar_start timestamp, forecast double, p int, sigma double, n_bars long, reason string"
)


def arima_forecast(
    trades: DataFrame, steps: int = 5, p: int = 2, bar: str = "1 minute", bar_seconds: int = 60, min_bars: int = 30
) -> DataFrame:
    """Forecast each symbol's next ``steps`` bar prices with an ARIMA(p, 1, 0) model.

    The model is fitted by conditional least squares on all sessions together and goes on from the
    last one; ``sigma`` is the residual standard deviation of the differences. A symbol with too few
    bars has one row without a forecast, and ``reason`` says why.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        symbol, parts = pdf["stockName"].iloc[0], _regular(pdf, bar_seconds)
        n = sum(map(len, parts))
        if n < min_bars or sum(max(len(x) - p - 1, 0) for x in parts) < p + 2:
            return _unfit(_FORECAST_COLUMNS, stockName=symbol, n_bars=n, reason="too_few_bars")
        beta, var = fit_ar_on_differences(parts, p)
        last = parts[-1].index[-1]
        return pd.DataFrame({
            "stockName": symbol,
            "step": np.arange(1, steps + 1, dtype="int32"),
            "bar_start": [last + pd.Timedelta(seconds=bar_seconds * i) for i in range(1, steps + 1)],
            "forecast": forecast_ar_on_differences(parts[-1].to_numpy(), beta, steps),
            "p": np.int32(p),
            "sigma": float(np.sqrt(var)),
            "n_bars": n,
            "reason": None,
        })

    return sessions(price_bars(trades, bar), bar_seconds).groupBy("stockName").applyInPandas(fit, FORECAST_SCHEMA)


_FORECAST_COLUMNS = ["stockName", "step", "bar_start", "forecast", "p", "sigma", "n_bars", "reason"]
