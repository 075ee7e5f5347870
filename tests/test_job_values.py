"""Jobs without reference SQL against pandas over the same tables."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from macrocast.models import persistence
from macrocast.plans import jobs
from macrocast.sources import observations
from macrocast.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def table(spark, data_dir):
    """The index feature table with its split, as pandas."""
    return jobs.index_design(spark, data_dir).rows.toPandas().sort_values(["entity_code", "period"])


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_catalogued_collection(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    codes = read_table(spark, path, "series_catalog").toPandas()
    kinds = dict(codes[codes["alias_of"].isna()][["series_code", "source_kind"]].itertuples(index=False))
    quotes = jobs.ingest_quote_series(spark, path).toPandas().rename(columns={"month_end": "date", "close": "value"})
    payloads = jobs.ingest_sdmx_series(spark, path).toPandas().rename(columns={"period": "date"})
    files = jobs.ingest_landed_series(spark, path).toPandas()
    want = {}
    for kind, rows in (("quote", quotes), ("sdmx", payloads), ("file", files)):
        for r in rows.sort_values("date").itertuples():
            if kinds.get(r.series) == kind:
                market = r.entity_code if isinstance(r.entity_code, str) else None
                want[market, r.series, r.date.replace(day=1)] = (None if pd.isna(r.value) else r.value, kind)
    got = {(r.entity_code, r.series_code, r.period): (r.value, r.source_kind) for r in jobs.ingest_catalog(spark, path).collect()}
    assert got == want and len(want) > 500


def test_features_are_scaled_on_training_rows(spark, data_dir, table):
    got = jobs.standard_scale(spark, data_dir).toPandas().pivot(index=["entity_code", "period"], columns="feature", values="scaled")
    for market, rows in table.groupby("entity_code"):
        values = rows[got.columns].astype(float)
        train = values[rows["split"] == "train"]
        scale = train.std(ddof=0).where(train.nunique() > 1, 1.0)
        np.testing.assert_allclose(got.loc[market].to_numpy(), ((values - train.mean()) / scale).to_numpy(), atol=1e-6)


def test_reloaded_ridge_models_give_the_fitted_values(spark, data_dir, table):
    coefs = jobs.ridge_fit(spark, data_dir).toPandas().pivot(index="entity_code", columns="feature", values="coef")
    test = table[table["split"] == "test"].set_index(["entity_code", "period"])
    features = [c for c in coefs.columns if c in test]
    own = coefs.loc[test.index.get_level_values(0)]
    want = (test[features].to_numpy(float) * own[features].to_numpy()).sum(axis=1) + own["(intercept)"].to_numpy()
    got = jobs.model_roundtrip(spark, data_dir).toPandas().set_index(["entity_code", "period"]).loc[test.index]
    np.testing.assert_allclose(got["predicted"], want, rtol=1e-6)


def test_reloaded_support_vector_models(spark, data_dir, table, tmp_path):
    rows = jobs.svr_roundtrip(spark, data_dir, out_dir=str(tmp_path)).collect()
    assert len(rows) == (table["split"] == "test").sum()
    for row in rows:
        assert row.predicted == pytest.approx(row.before_saving, rel=1e-9, abs=1e-6)
    saved = persistence.load_models(spark, str(tmp_path / "svr_models" / "weights"))
    design = jobs.index_design(spark, data_dir)
    with pytest.raises(ValueError, match="features"):
        persistence.score_saved(design.rows, design.features[1:], saved)
    with pytest.raises(ValueError, match="features"):
        persistence.score_saved(design.rows.withColumn("entity_code", F.lit("unknown")), design.features, saved)


def test_selected_features_follow_their_coefficients(spark, data_dir):
    ranked = jobs.lasso_select(spark, data_dir).toPandas()
    for _, rows in ranked.groupby("entity_code"):
        rows = rows.sort_values("rank")
        size = rows["coef"].abs().to_numpy()
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1)) and (np.diff(size) <= 0).all()
        nonzero = int((size > 0).sum())
        assert int(rows["selected"].sum()) == (nonzero if nonzero >= 10 else min(20, len(rows)))


def test_batches_in_any_order_give_one_current_table(spark, data_root, tmp_path):
    table = read_table(spark, os.path.join(data_root, "sf0.01"), "observations")
    want = set(map(tuple, observations.current_observations(table).collect()))
    root = str(tmp_path / "current")
    for part in (2, 0, 1, 0):
        current = observations.upsert_current(spark, table.where(F.col("obs_id") % 3 == part), root)
    assert set(map(tuple, current.select("entity_code", "series_code", "stamp", "value", "revision", "published_at", "obs_id").collect())) == want
    compact = observations.compact_current(spark, root, str(tmp_path / "compact"))
    assert compact.exceptAll(current).isEmpty() and compact.count() == len(want)
    stored = spark.read.parquet(str(tmp_path / "compact"))
    assert stored.count() == len(want)
