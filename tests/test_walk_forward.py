"""Walk-forward forecasts and the point-in-time panel: nothing that comes later may change an earlier month."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from macrocast.models.walk_forward import walk_forward
from macrocast.plans import jobs
from macrocast.sources.point_in_time import point_in_time_panel
from macrocast.sources.tables import read_table

TARGETS = ["EQ_INDEX", "FX_RATE"]


def refitted(table, target, alpha=1.0, least=12):
    """Every forecast from scratch: all pairs known by then, standardised and fitted in one piece."""
    found = {}
    for market, rows in table.groupby("entity_code"):
        rows = rows.sort_values("period").reset_index(drop=True)
        months = pd.to_datetime(rows["period"]).dt.to_period("M")
        place = {month: i for i, month in enumerate(months)}
        x = rows.drop(columns=["entity_code", "period"]).to_numpy(float)
        y = rows[target].to_numpy(float)
        pairs = [(i, place[m + 1]) for i, m in enumerate(months) if m + 1 in place]
        for i, month in enumerate(months):
            known = [(a, b) for a, b in pairs if b <= i]
            if len(known) < least:
                continue
            a, b = map(list, zip(*known))
            used = (x[a] != x[a][0]).any(axis=0)
            mean, scale = x[a][:, used].mean(axis=0), x[a][:, used].std(axis=0)
            z = np.column_stack([(x[a][:, used] - mean) / scale, np.ones(len(a))])
            penalty = np.diag([alpha] * used.sum() + [0.0])
            w = np.linalg.solve(z.T @ z + penalty, z.T @ y[b])
            actual = y[place[month + 1]] if month + 1 in place else None
            predicted = np.append((x[i, used] - mean) / scale, 1) @ w
            found[market, target, (month + 1).start_time.date()] = (len(a), y[i], predicted, actual)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_walk_forward_equals_refitting_from_scratch(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = jobs.macro_features_inner(spark, data_dir, write=False).toPandas()
    want = {**refitted(table, "EQ_INDEX"), **refitted(table, "FX_RATE")}
    got = {(r.entity_code, r.target, r.period): r for r in jobs.walk_forward_forecast(spark, data_dir).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    for key, (n, last, predicted, actual) in want.items():
        row = got[key]
        assert (row.n_train, row.last_actual, row.actual) == (n, last, actual)
        assert row.predicted == pytest.approx(predicted, rel=1e-6)


def small_table(spark, months):
    rng = np.random.default_rng(4)
    rows = [("M", datetime.date(2001 + m // 12, m % 12 + 1, 1), *map(float, rng.normal(size=2)), 5.0) for m in range(40)]
    return spark.createDataFrame([rows[m] for m in months], "entity_code string, period date, EQ_INDEX double, FX_RATE double, same double")


def test_later_months_and_gaps(spark):
    def forecasts(months):
        table = small_table(spark, months)
        return {(r.target, r.period): r for r in walk_forward(table, ["entity_code"], [*TARGETS, "same"], TARGETS).collect()}

    whole, early = forecasts(range(40)), forecasts(range(25))
    assert len(whole) == 2 * 28 and len(early) == 2 * 13
    for key, row in early.items():
        assert row.predicted == whole[key].predicted
    gap = forecasts([m for m in range(40) if m != 20])
    after = datetime.date(2002, 9, 1)  # the month that is missing
    assert gap["FX_RATE", after].actual is None
    assert ("FX_RATE", datetime.date(2002, 10, 1)) not in gap
    assert forecasts(range(12)) == {}


def observed(spark, rows):
    schema = "obs_id long, entity_code string, series_code string, stamp timestamp_ntz, value double, revision int, published_at timestamp"
    at = datetime.datetime.fromisoformat
    rows = [(i, "M", series, at(stamp), value, revision, at(f"{published}+00:00")) for i, (series, stamp, value, revision, published) in enumerate(rows)]
    return spark.createDataFrame(rows, schema)


def test_panel_shows_what_was_known(spark):
    rows = [
        ("M2", "2020-01-31", 1.0, 0, "2020-02-10"),
        ("M2", "2020-01-31", 1.5, 1, "2020-04-01"),
        ("M2", "2020-02-29", 2.0, 0, "2020-03-10"),
        ("M2", "2020-02-29", None, 1, "2020-04-30"),
        ("M2", "2020-01-31", 9.0, 0, "2020-05-02"),  # a late repeat of the first version
        ("M2", "2020-05-31", float("nan"), 0, "2020-05-31"),
        ("OIL", "2020-06-30", 7.0, 0, "2020-07-01"),  # published after the last month end
    ]
    panel = {(r.series_code, r.as_of.month): (r.value, r.revision, r.age_months) for r in point_in_time_panel(observed(spark, rows)).collect()}
    assert panel == {
        ("M2", 2): (1.0, 0, 1), ("M2", 3): (2.0, 0, 1), ("M2", 4): (1.5, 1, 3), ("M2", 5): (1.5, 1, 4), ("M2", 6): (1.5, 1, 5)
    }


def test_later_publications_change_no_earlier_month(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.01"), "observations")
    cut = datetime.date(2010, 1, 1)
    known = rows.where(F.col("published_at") < F.lit("2010-01-01 00:00:00+00:00").cast("timestamp"))

    def before(panel):
        return set(map(tuple, panel.where(F.col("as_of") < F.lit(cut)).drop("revision").collect()))

    assert before(point_in_time_panel(known)) == before(point_in_time_panel(rows)) != set()
