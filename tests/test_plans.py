"""Plan properties: feature plans stay on the JVM, windows are always partitioned, results ignore partitioning."""

import os
import re

from macrocast.plans import features, jobs
from macrocast.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_have_no_python(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for df in (
        jobs.macro_features_inner(spark, data_dir, write=False),
        jobs.macro_features_outer(spark, data_dir, write=False),
        jobs.ingest_quote_series(spark, data_dir),
        jobs.clean_feature_table(spark, data_dir),
    ):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_every_window_is_partitioned(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    plan = _plan(jobs.macro_features_inner(spark, data_dir, write=False))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows), plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    obs = read_table(spark, os.path.join(data_root, "sf0.01"), "observations")
    one = features.macro_features_inner(obs.coalesce(1))
    many = features.macro_features_inner(obs.repartition(13))
    assert one.exceptAll(many).count() == 0
    assert many.exceptAll(one).count() == 0
