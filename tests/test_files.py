"""Raw file readers: lines keep their file order and numbering; CSV columns bind by header name."""

from __future__ import annotations

import os
import tempfile

import pytest

from lodestar.sources.files import read_csv_with_header, read_lines, read_mixed_csv
from lodestar.sources.linkage import load_pairs


def test_read_lines_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up pair files, each with a header line
    files = {"block_1.csv": ['"id_1","id_2"'] + [f"{i},{i + 1},1,?,1,?,1,1,1,1,1,TRUE" for i in range(3000)],
             "block_2.csv": ['"id_1","id_2"'] + [f"{i},{i + 2},0,?,0,?,0,0,0,0,0,FALSE" for i in range(2000)]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    df = read_lines(spark.newSession(), folder)
    rows = sorted(df.collect(), key=lambda r: r.line_id)
    expected = [(n, i + 1, l) for n in sorted(files) for i, l in enumerate(files[n])]
    assert [(r.file_name, r.line_no, r.line) for r in rows] == expected
    assert [r.line_id for r in rows] == list(range(len(expected)))
    pairs = load_pairs(df).good
    assert pairs.count() == 5000


def test_read_lines_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [f"line {i:07d}" for i in range(200_000)]
    with open(os.path.join(folder, "big.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    s = spark.newSession()
    s.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    df = read_lines(s, folder)
    assert df.rdd.getNumPartitions() > 1
    got = [r.line for r in df.orderBy("line_id").collect()]
    assert got == lines


def test_csv_by_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "trips.csv"), "w") as fh:
        fh.write("medallion,hack_license,pickup_datetime\nM1,L1,2024-03-01 00:00:00\nM2,,\n")
    df = read_csv_with_header(spark, folder)
    assert df.columns == ["medallion", "hack_license", "pickup_datetime"]
    assert [tuple(r) for r in df.collect()] == [("M1", "L1", "2024-03-01 00:00:00"), ("M2", None, None)]


def test_read_lines_many_small_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k in range(12):
        with open(os.path.join(folder, f"part_{k:02d}.txt"), "w") as fh:
            fh.write("".join(f"{k} {i}\n" for i in range(5)))
    rows = sorted(read_lines(spark, folder).collect(), key=lambda r: r.line_id)
    assert [(r.line_id, r.line_no, r.line) for r in rows] == [(5 * k + i, i + 1, f"{k} {i}") for k in range(12) for i in range(5)]


def _write(folder: str, files: dict) -> None:
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)


def test_mixed_csv_binds_by_name(spark, scratch_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, {"a.csv": "id,name,size\n1,x,\n2,\"y, z\",7\n", "b.csv": '\n "Size" ,extra, ID,"NAME","a, b"\n8,?,3, w ,q\n9,?,4\n',
                    "c.csv": "name,id,size\n", "d.csv": ""})
    rows = read_mixed_csv(spark, folder, ["id", "name", "size"], scratch_dir).collect()
    assert sorted(map(tuple, rows)) == [("a.csv", "1", "x", None), ("a.csv", "2", "y, z", "7"), ("b.csv", "3", " w ", "8"), ("b.csv", "4", None, "9")]


def test_mixed_csv_names_file_and_column(spark, scratch_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, {"a.csv": "id,name\n1,x\n", "b.csv": "name,number\nx,1\n"})
    with pytest.raises(ValueError, match="b.csv lacks the column id"):
        read_mixed_csv(spark, folder, ["id", "name"], scratch_dir)
