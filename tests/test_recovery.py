"""Jobs give whole results when splits change, and after a stop between any two writes."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from linkrank.sources.text import read_text_lines, scan_text, write_files_by_name


def test_text_lines_survive_other_splits(spark, scratch):
    for i in range(4):
        with open(f"{scratch}/{i:03d}.txt", "w") as f:
            f.write("".join(f"line {i} {j}\n" for j in range(500)))
    changed = {"spark.sql.files.minPartitionNum": "64", "spark.sql.files.openCostInBytes": "1"}
    numbered, plain = read_text_lines(spark, scratch), scan_text(spark, scratch)
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        got = {(r.source_file, r.line_no, r.line) for r in numbered.collect()}
        assert got == {(f"{i:03d}.txt", j + 1, f"line {i} {j}") for i in range(4) for j in range(500)}
        assert sorted(r.line for r in plain.collect()) == sorted(x[2] for x in got)
    finally:
        for k in changed:
            spark.conf.unset(k)


def test_files_of_one_name_stay_apart(spark, scratch):
    for year in (1, 2):
        os.makedirs(f"{scratch}/y={year}")
        with open(f"{scratch}/y={year}/a.txt", "w") as f:
            f.write(f"first {year}\nlast {year}\n")
    got = {(r.source_file, r.line_no, r.line) for r in read_text_lines(spark, scratch).collect()}
    assert len({name for name, *_ in got}) == 2
    assert {(n, line) for _, n, line in got} == {(1, "first 1"), (2, "last 1"), (1, "first 2"), (2, "last 2")}


def test_text_files_are_named_after_their_source(spark, scratch):
    rows = [(name, i, f"{name} {i}") for name in ("a.txt", "b c: 1.txt", "007") for i in range(3)]
    path = f"{scratch}/texts"
    write_files_by_name(spark.createDataFrame(rows, "source_file string, line_no bigint, line string"), path)
    files = {f: os.path.join(d, f) for d, _, names in os.walk(path) for f in names if not f.startswith((".", "_"))}
    assert set(files) == {"a.txt", "b c%3A 1.txt", "007"}
    with open(files["a.txt"]) as f:
        assert f.read() == "a.txt 0\na.txt 1\na.txt 2\n"
    assert {tuple(r) for r in read_text_lines(spark, path).collect()} == {(n, i + 1, line) for n, i, line in rows}
    hidden = spark.createDataFrame([("_x", 1, "y")], "source_file string, line_no bigint, line string")
    with pytest.raises(ValueError, match="_x"):
        write_files_by_name(hidden, f"{scratch}/hidden")


class Stopped(Exception):
    """Stands for a job that dies between two writes."""


def _feed(spark, rows):
    return spark.createDataFrame(rows, "title string, rev_id bigint, ts_ms bigint, links array<string>, batch string")


def test_programs_run_without_a_checkpoint_setting(scratch):
    with open(f"{scratch}/words.txt", "w") as f:
        f.write("a b a\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "linkrank", "wordcount", f"{scratch}/words.txt", f"{scratch}/out"],
                          cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
