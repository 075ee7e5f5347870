"""SDMX ingestion equals a plain-Python reading of the same payloads."""

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from macrocast.plans import jobs
from macrocast.sources.sdmx import payload_verdicts


def _period(text):
    m = re.match(r"^(\d{4})-Q([1-4])$", text)
    if m:
        return dt.date(int(m[1]), (int(m[2]) - 1) * 3 + 1, 1)
    if re.match(r"^\d{4}-\d{2}$", text):
        return dt.date(int(text[:4]), int(text[5:7]), 1)
    return dt.date(int(text), 1, 1)


def _reference(folder):
    payloads = pd.read_parquet(os.path.join(folder, "sdmx_payloads.parquet"))
    catalog = pd.read_parquet(os.path.join(folder, "series_catalog.parquet"))
    names = dict(zip(catalog.source_ref, catalog.series_code))
    counts, best = {}, {}
    for r in payloads.itertuples():
        try:
            series = json.loads(r.body)["CompactData"]["DataSet"]["Series"]
        except (ValueError, KeyError, TypeError):
            counts[r.payload_id] = None
            continue
        series = [series] if isinstance(series, dict) else series
        obs = [o for s in series for o in (s.get("Obs") or []) if o.get("@OBS_VALUE") is not None]
        counts[r.payload_id] = len(obs)
        key = (r.entity_code, r.indicator_id)
        if len(obs) >= 12 and (key not in best or (r.fetched_at, r.payload_id) > (best[key][0].fetched_at, best[key][0].payload_id)):
            best[key] = (r, obs)
    rows = set()
    for (entity, indicator), (r, obs) in best.items():
        last = {}
        for o in obs:
            last[_period(o["@TIME_PERIOD"])] = float(o["@OBS_VALUE"])
        for period, value in last.items():
            rows.add((entity, indicator, names.get(indicator, indicator), r.frequency, period, round(value, 9), r.payload_id))
    return rows, counts


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_sdmx_matches_python_reading(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want_rows, want_counts = _reference(path)
    got = {
        (r.entity_code, r.indicator_id, r.series, r.frequency, r.period, round(r.value, 9), r.payload_id)
        for r in jobs.ingest_sdmx_series(spark, path).collect()
    }
    assert got == want_rows
    counts = {int(r.source_key): r.n_rows for r in jobs.series_history_check(spark, path).collect() if r.source == "sdmx"}
    assert counts == want_counts


def test_text_after_the_object_is_invalid(spark):
    obs = ", ".join(f'{{"@TIME_PERIOD": "2020-{m:02d}", "@OBS_VALUE": "1"}}' for m in range(1, 13))
    body = f'{{"CompactData": {{"DataSet": {{"Series": {{"Obs": [{obs}]}}}}}}}}'
    bodies = [body, f" {body}\n", f"{body} oops", f"{body}, {body}", body[:-1], "", "[]"]
    rows = [(i, "M", "CPI_LVL_M", "M", text) for i, text in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, "payload_id long, entity_code string, indicator_id string, frequency string, body string")
    verdicts = {r.payload_id: r.verdict for r in payload_verdicts(payloads).collect()}
    assert verdicts == {0: "ok", 1: "ok", 2: "invalid", 3: "invalid", 4: "invalid", 5: "invalid", 6: "invalid"}
