"""Time-series models over trading sessions: pauses, stray dates and short series. All prices are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from tickwise.operators import timeseries


@pytest.fixture(scope="module")
def trades(spark):
    """Two six-hour days with an hourly season, one trade from 1970, a symbol of few trades and one of a constant price."""
    rng = np.random.default_rng(5)
    rows = [("SEA", datetime(1970, 1, 1, 0, 20), 50.0)]
    for day in (2, 3):
        for minute in range(360):
            if minute % 7:  # gaps of one minute
                price = 100 + 10 * day + 5 * np.sin(2 * np.pi * minute / 60) + rng.normal(0, 0.1)
                rows.append(("SEA", datetime(2026, 3, day) + timedelta(minutes=minute), float(price)))
    rows += [("FEW", datetime(2026, 3, 2, 1, i), 10.0 + i) for i in range(5)]
    rows += [("SAME", datetime(2026, 3, 2) + timedelta(minutes=i), 7.0) for i in range(90)]
    return spark.createDataFrame(rows, "stockName string, timestamp timestamp, price double")


def test_hourly_season_is_found_despite_pauses_and_a_stray_date(trades):
    rows = timeseries.seasonal_decomposition(trades, models=("additive",)).collect()
    season = {r.bar_start.minute: r.seasonal for r in rows if r.stockName == "SEA" and r.seasonal is not None}
    assert len(season) == 60
    assert all(abs(v - 5 * np.sin(2 * np.pi * m / 60)) < 0.6 for m, v in season.items())
    # Only short gaps are filled: two days of six hours, less the last minute's gap, and one bar in 1970.
    assert 700 < sum(r.stockName == "SEA" for r in rows) <= 721
    assert [r.reason for r in rows if r.stockName == "FEW"] == ["too_few_bars"]


def test_every_symbol_has_a_row_or_a_reason(trades):
    found = {r.stockName: r for r in timeseries.adf_stationarity(trades).collect()}
    assert {k: r.reason for k, r in found.items()} == {"SEA": None, "FEW": "too_few_bars", "SAME": "constant_price"}
    assert found["FEW"].n_bars == 5 and found["FEW"].adf_stat is None
    forecasts = timeseries.arima_forecast(trades, steps=2).collect()
    assert sorted((r.stockName, r.reason) for r in forecasts if r.reason) == [("FEW", "too_few_bars")]
    nexts = sorted(r.bar_start for r in forecasts if r.stockName == "SEA")
    assert nexts == [datetime(2026, 3, 3, 6, 0), datetime(2026, 3, 3, 6, 1)]


def test_lag_orders_share_one_table_of_products():
    """The statistic equals a separate regression for the chosen lag order, over two sessions."""
    rng = np.random.default_rng(1)
    parts = [np.cumsum(rng.normal(size=80)) + 50, np.cumsum(rng.normal(size=60)) + 90]
    stat, lags, rows = timeseries.adf_statistic(parts, max_lag=4)
    y, x = [], []
    for part in parts:
        dy = np.diff(part)
        for t in range(4, len(dy)):
            y.append(dy[t])
            x.append([1.0, part[t], *(dy[t - i] for i in range(1, lags + 1))])
    y, x = np.array(y), np.array(x)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    error = np.sqrt(((y - x @ beta) ** 2).sum() / (len(y) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])
    assert rows == len(y) and stat == pytest.approx(beta[1] / error, rel=1e-6)
