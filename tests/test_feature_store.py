"""The refreshed feature store and quote outliers against pandas, on whole tables and small rows."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from macrocast.operators.outliers import approx_iqr_bounds, monthly_outliers
from macrocast.plans import jobs
from macrocast.plans.features import refreshed_features


def expected_features(collection):
    """All feature rows, series by series, from the monthly collection."""
    collection = collection.assign(period=pd.to_datetime(collection["period"]))
    shared = collection[collection["entity_code"].isna() & collection["series_code"].isin(["OIL", "GOLD"])]
    found = {}
    for market, own in collection[collection["entity_code"].notna()].groupby("entity_code"):
        months = pd.date_range(own["period"].min(), own["period"].max(), freq="MS")
        for code, rows in pd.concat([own, shared]).groupby("series_code"):
            values = rows.set_index("period")["value"].astype(float).reindex(months).ffill().bfill()
            if values.isna().all():
                continue
            q1, q3 = np.quantile(values, [0.25, 0.75])
            values = values.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            columns = [values, *(values.shift(k) for k in (1, 3, 6, 12))]
            for n in (3, 6, 12):
                columns.append(values.rolling(n).apply(np.mean, raw=True))
                columns.append(values.rolling(n).apply(lambda w: np.std(w - w[0], ddof=1), raw=True))
            table = pd.concat(columns, axis=1)[12:]
            found |= {(market, month.date(), code): list(row) for month, row in zip(table.index, table.to_numpy())}
    return found


def compare(features, collection):
    want = expected_features(collection)
    got = {(r.entity_code, r.period, r.series_code): r for r in features.collect()}
    names = ["value", *(f"lag_{k}" for k in (1, 3, 6, 12)), *(f"rolling_{s}_{n}" for n in (3, 6, 12) for s in ("mean", "std"))]
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert [got[key][name] for name in names] == pytest.approx(values, rel=1e-9, abs=1e-9)
    return got


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_feature_store_equals_pandas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert len(compare(jobs.refresh_feature_store(spark, data_dir), jobs.ingest_catalog(spark, data_dir).toPandas())) > 500


def test_feature_store_edges(spark):
    def month(m):
        return datetime.date(2001 + m // 12, m % 12 + 1, 1)

    rows = [("M", "M2", month(m), float(m)) for m in (0, 5, 20)]  # gaps
    rows += [("M", "CPI_INDEX", month(m), None) for m in range(15)]  # never a value
    rows += [(None, "OIL", month(m), 5.0) for m in range(-6, 40)] + [(None, "GOLD", month(-3), 1.0)]  # GOLD ends too early
    rows += [(None, "OTHER", month(3), 1.0), ("SHORT", "M2", month(0), 1.0)]
    table = spark.createDataFrame(rows, "entity_code string, series_code string, period date, value double")
    got = compare(refreshed_features(table), table.toPandas())
    assert {key[2] for key in got} == {"M2", "OIL"} and {key[0] for key in got} == {"M"}
    assert got["M", month(14), "OIL"].rolling_std_12 == 0
    assert refreshed_features(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_outliers_are_exact_for_the_fences_returned(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    closes = jobs.dedupe_quotes(spark, data_dir).toPandas().dropna(subset=["close"])
    closes["period"] = closes["ts"].dt.to_period("M").dt.to_timestamp().dt.date
    found = jobs.quote_close_outliers(spark, data_dir).collect()
    # Merging summaries in another order moves the fences a little, so each run is judged by its own.
    fences = {r.ticker: (r.lower, r.upper) for r in found}
    assert len({(r.ticker, r.lower, r.upper) for r in found}) == len(fences) > 0
    want = {}
    for (ticker, period), rows in closes[closes["ticker"].isin(fences)].groupby(["ticker", "period"]):
        lower, upper = fences[ticker]
        v = rows["close"]
        out = v[(v < lower) | (v > upper)]
        if len(out):
            want[ticker, period] = (len(v), (v < lower).sum(), (v > upper).sum(), out.min(), out.max(), lower, upper)
    assert {(r.ticker, r.period): tuple(r)[2:] for r in found} == want


@pytest.mark.parametrize("n", [1, 2, 3, 5, 10, 50, 399, 401, 20_000])
def test_fences_of_groups_of_any_size(spark, n):
    values = np.random.default_rng(n).lognormal(size=n).round(3)
    rows = [("a", datetime.datetime(2020, 1, 1), float(v)) for v in values] + [("a", datetime.datetime(2020, 1, 1), None)]
    table = spark.createDataFrame(rows, "ticker string, ts timestamp_ntz, close double").repartition(7)
    bounds = approx_iqr_bounds(table, ["ticker"], "close")
    row = bounds.first()
    assert row.n == n
    for found, p in ((row.q1, 0.25), (row.q3, 0.75)):
        assert np.quantile(values, p - 0.01) - 1e-9 <= found <= np.quantile(values, p + 0.01) + 1e-9
        if n < 400:
            assert found == pytest.approx(np.quantile(values, p))
    outside = int(((values < row.lower) | (values > row.upper)).sum())
    assert sum(r.n_low + r.n_high for r in monthly_outliers(table, bounds, ["ticker"], "ts", "close").collect()) == outside
