"""Window statistics against a brute-force computation on generated trades.

The trades are made up by Hypothesis for the test: a few symbols, times
spread over seconds around the epoch and in 2026, prices including NaN and
infinities, in any row order.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.operators import windows

UTC = dt.timezone.utc
BASES = [dt.datetime(1969, 12, 31, 23, 59, 50, tzinfo=UTC), dt.datetime(2026, 3, 2, tzinfo=UTC)]

trade = st.tuples(
    st.sampled_from(["KVX", "kvx", " KVX", "AB"]),
    st.sampled_from(BASES),
    st.integers(min_value=0, max_value=20_000),
    st.one_of(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
              st.sampled_from([float("nan"), float("inf"), float("-inf")])),
)


def brute_force(rows, size_ms, slide_ms):
    out = {}
    for sym, base, ms, price in rows:
        t = int(base.timestamp() * 1000) + ms
        last = (t // slide_ms) * slide_ms
        for start in range(last - size_ms + slide_ms, last + 1, slide_ms):
            out.setdefault((start, sym), []).append(price)
    return out


def _same(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=40), st.sampled_from([(3000, 1000), (10000, 5000), (6000, 6000)]))
def test_window_stats_equal_brute_force(spark, rows, shape):
    size_ms, slide_ms = shape
    df = spark.createDataFrame(
        [(s, b + dt.timedelta(milliseconds=ms), p) for s, b, ms, p in rows],
        "stockName string, timestamp timestamp, price double",
    )
    got = windows.window_stats(df, f"{size_ms // 1000} seconds", f"{slide_ms // 1000} seconds").collect()
    expected = brute_force(rows, size_ms, slide_ms)
    by_key = {(int(r["start"].replace(tzinfo=UTC).timestamp() * 1000), r["stockName"]): r for r in got}
    assert set(by_key) == set(expected)
    for k, prices in expected.items():
        r = by_key[k]
        assert r["count"] == len(prices)
        assert r["end"].replace(tzinfo=UTC) - r["start"].replace(tzinfo=UTC) == dt.timedelta(milliseconds=size_ms)
        nan = any(math.isnan(p) for p in prices)
        assert _same(r["maxPrice"], float("nan") if nan else max(prices))
        finite = [p for p in prices if not math.isnan(p)]
        assert _same(r["minPrice"], min(finite) if finite else float("nan"))
        if nan or (float("inf") in prices and float("-inf") in prices):
            assert math.isnan(r["avgPrice"])
        elif any(math.isinf(p) for p in prices):
            assert r["avgPrice"] == next(p for p in prices if math.isinf(p))
        else:
            assert _same(r["avgPrice"], sum(prices) / len(prices))
