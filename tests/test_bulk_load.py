"""Bulk files: pairing, typed documents, replaced and rejected lines, and search in nested fields."""

import datetime

import pytest
from tributary.sources.files import scan_numbered_lines

LINES = "file_name string, line_no long, value string"


def numbered(*files):
    return [(f"f{i}.json", n, value) for i, lines in enumerate(files) for n, value in enumerate(lines, 1) if value is not None]


def test_lines_are_numbered_across_the_splits_of_a_file(spark, tmp_path):
    for name, n in (("a.json", 500), ("b.json", 3)):
        (tmp_path / name).write_text("".join(f"{name} line {i}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = scan_numbered_lines(spark, str(tmp_path))
        assert {(r.file_name, r.line_no, r.value) for r in lines.collect()} == {
            (name, i, f"{name} line {i}") for name, n in (("a.json", 500), ("b.json", 3)) for i in range(1, n + 1)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
