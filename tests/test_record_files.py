"""Reading run files from storage: the record-range source and the
binaryFile reader give the records that cutting the file table gives."""

from __future__ import annotations

import os

from orbitflow.plans.tables import run_files
from orbitflow.sources.record_files import read_run_file_records
from orbitflow.sources.run_files import file_records, read_run_files
from tests.conftest import spark_rows, tables_dir


def _stage(spark, folder):
    files = run_files(spark, tables_dir("odd")).collect()
    for f in files:
        target = os.path.join(folder, f["path"].lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(f["content"])
    return files


def test_record_ranges_match_cut_files(spark, scratch):
    files = _stage(spark, scratch)
    expected = sorted(
        (f["path"], i, f["content"][i * 1024 : (i + 1) * 1024].hex())
        for f in files
        if f["length"] % 1024 == 0
        for i in range(f["length"] // 1024)
    )
    # Small splits put several ranges in each file.
    got = read_run_file_records(spark, scratch, split_bytes=3 * 1024)
    rows = sorted((r["path"].split(scratch, 1)[1], r["record_index"], r["value"].hex()) for r in got.collect())
    assert rows == expected
    assert got.rdd.getNumPartitions() > len(files)


def test_binary_file_reader_matches(spark, scratch):
    _stage(spark, scratch)
    on_disk = file_records(read_run_files(spark, scratch))
    from_source = read_run_file_records(spark, scratch)
    assert spark_rows(on_disk) == spark_rows(from_source.selectExpr("concat('file:', path) as path", "record_index", "value"))
