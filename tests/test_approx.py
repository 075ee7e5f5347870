"""Approximate quote statistics stay within their stated error bounds of the exact values."""

import os

import numpy as np
import pandas as pd
import pytest

from macrocast.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tickers_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    quotes = pd.read_parquet(os.path.join(path, "quotes.parquet"))
    quotes["period"] = quotes["ts"].dt.to_period("M").dt.to_timestamp().dt.date
    exact = quotes.groupby("period")["ticker"].nunique()
    got = {r.period: r.n_tickers for r in jobs.approx_distinct_tickers(spark, path).collect()}
    assert set(got) == set(exact.index)
    for period, n in exact.items():
        assert abs(got[period] - n) <= 0.05 * n


def _exact_quantile(sorted_values, p):
    pos = (len(sorted_values) - 1) * p
    lo = int(np.floor(pos))
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (pos - lo) * (sorted_values[hi] - sorted_values[lo])


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_quartile_fences_within_rank_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    deduped = jobs.dedupe_quotes(spark, path).toPandas()
    closes = deduped[deduped["close"].notna()].groupby("ticker")["close"].apply(lambda s: np.sort(s.to_numpy()))
    for r in jobs.approx_iqr_bounds(spark, path).collect():
        values = closes[r.ticker]
        assert r.n == len(values)
        assert _exact_quantile(values, 0.24) - 1e-9 <= r.q1 <= _exact_quantile(values, 0.26) + 1e-9
        assert _exact_quantile(values, 0.74) - 1e-9 <= r.q3 <= _exact_quantile(values, 0.76) + 1e-9
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
        assert r.upper == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))
