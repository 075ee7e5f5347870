"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import os

import pytest

from macrocast.plans import jobs
from macrocast.sql import ORACLES
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, data_dir)
    want = duck(data_dir, ORACLES[name])
    assert_same(got, want)
