"""Landed CSV files read from a folder give the same series as the stored line table."""

import os
import tempfile

from macrocast.sources import landed
from macrocast.sources.tables import read_table


def test_folder_reader_round_trip(spark, data_root):
    table = read_table(spark, os.path.join(data_root, "sf0.01"), "landed_files")
    root = tempfile.mkdtemp(prefix="landed-")
    pdf = table.dropDuplicates(["file_path", "line_no"]).toPandas().sort_values(["file_path", "line_no"])
    for path, g in pdf.groupby("file_path"):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as fh:
            fh.write("\n".join(g["line"].tolist()) + "\n")
    from_files = landed.ingest_landed_series(landed.read_landed_dir(spark, root))
    from_table = landed.ingest_landed_series(table)
    assert from_files.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_files).count() == 0


def test_tasks_share_a_large_file(spark, tmp_path):
    lines = ["DATE,LONG", *(f"2001-01-01,{i}" for i in range(5000)), "", "2002-01-01,7\r"]
    folder = tmp_path / "landing" / "E1"
    folder.mkdir(parents=True)
    (folder / "LONG.csv").write_bytes("\n".join(lines).encode())
    (folder / "SHORT.csv").write_bytes(b"DATE,SHORT\n2001-01-01,1\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        rows = landed.read_landed_dir(spark, str(tmp_path))
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 5
        found = {(r.file_path, r.line_no): r.line for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("landing/E1/LONG.csv", i + 1): line for i, line in enumerate(lines)}
    assert found == want | {("landing/E1/SHORT.csv", 1): "DATE,SHORT", ("landing/E1/SHORT.csv", 2): "2001-01-01,1"}


def test_detect_monthly_gap_rule(spark):
    # Made-up landed lines: one file per first gap of 27, 28, 31 and 32 days, and a single-line file.
    rows = []
    for stem, second in [("G27", "2020-01-28"), ("G28", "2020-01-29"), ("G31", "2020-02-01"), ("G32", "2020-02-02")]:
        path = f"landing/E1/{stem}.csv"
        rows += [(path, 1, f"DATE,{stem}"), (path, 2, "2020-01-01,1"), (path, 3, f"{second},2")]
    rows += [("landing/E1/ONE.csv", 1, "DATE,ONE"), ("landing/E1/ONE.csv", 2, "2020-01-01,1")]
    files = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = {r.series: r.is_monthly for r in landed.detect_monthly(landed.landed_lines(files)).collect()}
    assert got == {"G27": False, "G28": True, "G31": True, "G32": False, "ONE": False}
