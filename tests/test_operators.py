"""Edge cases of the time-series operators on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from macrocast.operators import fill, outliers, resample, splits, windows
from macrocast.operators.align import align_panel

K = ["entity_code", "series_code"]


def d(y, m, day=1):
    return dt.date(y, m, day)


def series(spark, values, start=(2020, 1)):
    """One series of monthly values starting at ``start``; None is a missing value."""
    y, m = start
    rows = []
    for i, v in enumerate(values):
        mm = m - 1 + i
        rows.append(("E1", "S", d(y + mm // 12, mm % 12 + 1), None if v is None else float(v)))
    return spark.createDataFrame(rows, "entity_code string, series_code string, period date, value double")


def col(df, name):
    return [r[name] for r in df.orderBy("period").collect()]


def test_resample_last_fills_empty_month_and_skips_trailing_null(spark):
    obs = spark.createDataFrame(
        [
            ("E1", "S", dt.datetime(2020, 1, 5), 1.0, 1),
            ("E1", "S", dt.datetime(2020, 1, 20), None, 2),
            ("E1", "S", dt.datetime(2020, 3, 1), 3.0, 3),
        ],
        "entity_code string, series_code string, stamp timestamp_ntz, value double, obs_id long",
    )
    out = resample.resample_last(obs, K, tie=["obs_id"]).orderBy("period").collect()
    assert [(r.period, r.value, r.n_obs) for r in out] == [(d(2020, 1), 1.0, 2), (d(2020, 2), None, 0), (d(2020, 3), 3.0, 1)]


def test_month_start_and_month_end_stamps_meet(spark):
    obs = spark.createDataFrame(
        [("E1", "A", dt.datetime(2020, 1, 1), 1.0, 1), ("E1", "B", dt.datetime(2020, 1, 31), 2.0, 2)],
        "entity_code string, series_code string, stamp timestamp_ntz, value double, obs_id long",
    )
    monthly = resample.resample_last(obs, K, tie=["obs_id"])
    panel = align_panel(monthly, ["A", "B"], ["entity_code"], how="inner").collect()
    assert [(r.period, r.A, r.B) for r in panel] == [(d(2020, 1), 1.0, 2.0)]


def test_inner_alignment_keeps_null_value_rows_and_drops_missing_rows(spark):
    rows = [
        ("E1", "A", d(2020, 1), 1.0), ("E1", "B", d(2020, 1), None),
        ("E1", "A", d(2020, 2), 2.0),
    ]
    long = spark.createDataFrame(rows, "entity_code string, series_code string, period date, value double")
    inner = align_panel(long, ["A", "B"], ["entity_code"], how="inner").collect()
    outer = align_panel(long, ["A", "B"], ["entity_code"], how="outer").orderBy("period").collect()
    assert [(r.period, r.A, r.B) for r in inner] == [(d(2020, 1), 1.0, None)]
    assert [(r.period, r.A, r.B) for r in outer] == [(d(2020, 1), 1.0, None), (d(2020, 2), 2.0, None)]


def test_forward_and_backward_fill(spark):
    s = series(spark, [None, 2, None, 4])
    assert col(fill.forward_fill(s, K), "filled") == [None, 2.0, 2.0, 4.0]
    assert col(fill.backward_fill(s, K), "filled") == [2.0, 2.0, 2.0, 4.0]
    assert col(fill.backward_fill(series(spark, [None, None]), K), "filled") == [None, None]


def test_iqr_bounds_and_clip(spark):
    s = series(spark, [1, 2, 3, 10])
    b = outliers.iqr_bounds(s, K).collect()[0]
    assert (b.q1, b.q3, b.upper) == (1.75, 4.75, 9.25)
    clipped = outliers.iqr_clip(s, K).orderBy("period").collect()
    assert [r.clipped for r in clipped] == [1.0, 2.0, 3.0, 9.25]
    assert [r.was_clipped for r in clipped] == [False, False, False, True]


def test_zero_fill_flags(spark):
    panel = spark.createDataFrame(
        [("E1", d(2020, 1), None), ("E1", d(2020, 2), 0.0), ("E1", d(2020, 3), 5.0)],
        "entity_code string, period date, A double",
    )
    plain = fill.zero_fill_long(panel, ["entity_code"], ["A"]).orderBy("period").collect()
    zeros = fill.zero_fill_long(panel, ["entity_code"], ["A"], flag_zeros=True).orderBy("period").collect()
    assert [r.naflag for r in plain] == [True, False, False]
    assert [r.value for r in plain] == [0.0, 0.0, 5.0]
    assert [r.naflag for r in zeros] == [True, True, False]


def test_rolling_prior_and_diff(spark):
    s = series(spark, [1, 2, 3, 4])
    assert col(windows.rolling_stats(s, K, sizes=(3,)), "rolling_mean_3") == [None, None, 2.0, 3.0]
    assert col(windows.prior_rolling_stats(s, K), "roll_mean3") == [None, None, None, 2.0]
    assert col(windows.lagged_diff(series(spark, [1, 3, 6, 10]), K), "diff") == [None, None, 2.0, 3.0]
    gap = series(spark, [1, None, 3, 4])
    assert col(windows.rolling_stats(gap, K, sizes=(3,)), "rolling_mean_3") == [None, None, None, None]


def _numbered(spark, n):
    df = spark.createDataFrame([("E1", d(2000 + i // 12, i % 12 + 1)) for i in range(n)], "entity_code string, period date")
    return splits.number_rows(df, ["entity_code"])


def test_blocked_folds_sizes(spark):
    folds = splits.blocked_folds(_numbered(spark, 12), ["entity_code"], 5)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [3, 3, 2, 2, 2]


def test_expanding_folds(spark):
    folds = splits.expanding_folds(_numbered(spark, 10), ["entity_code"], 3)
    got = {}
    for r in folds.collect():
        got.setdefault(r.fold, {}).setdefault(r.role, 0)
        got[r.fold][r.role] += 1
    assert got == {0: {"train": 4, "test": 2}, 1: {"train": 6, "test": 2}, 2: {"train": 8, "test": 2}}


def test_chronological_split_and_report(spark):
    df = spark.createDataFrame(
        [("E1", d(2000, m)) for m in range(1, 11)] + [("E2", d(2000, 1))], "entity_code string, period date"
    )
    out = splits.chronological_split(df, ["entity_code"], 0.2)
    assert out.where(F.col("entity_code") == "E2").count() == 0
    assert [r.split for r in out.orderBy("period").collect()] == ["train"] * 8 + ["test"] * 2
    assert [r.entity_code for r in splits.split_report(df, ["entity_code"]).collect()] == ["E2"]
