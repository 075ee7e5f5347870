"""Exports read back equal to what was written, and re-writing replaces rather than appends."""

import os
import tempfile

from pyspark.sql import functions as F

from macrocast.plans import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_panel_csv_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="csv-")
    back = _rows(jobs.export_series_csv(spark, data_dir, out_dir=out))
    again = _rows(jobs.export_series_csv(spark, data_dir, out_dir=out))
    panel = jobs.merge_monthly_panel(spark, data_dir, write=False)
    want = panel.select("entity_code", F.last_day("period").alias("DATE"), *[c for c in panel.columns if c not in ("entity_code", "period")])
    assert back == _rows(want)
    assert again == back


def test_metrics_json_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="json-")
    back = _rows(jobs.export_model_comparison_json(spark, data_dir, out_dir=out))
    jobs.export_model_comparison_json(spark, data_dir, out_dir=out)
    want = jobs.regression_metrics(spark, data_dir, write=False)
    assert back == _rows(want)
    assert spark.read.schema(want.schema).json(os.path.join(out, "model_metrics_json")).count() == want.count()


def test_current_table_is_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="current-")
    first = _rows(jobs.current_observations(spark, data_dir, out_dir=out))
    second = _rows(jobs.current_observations(spark, data_dir, out_dir=out))
    assert first == second
