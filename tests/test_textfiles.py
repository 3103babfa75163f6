"""Numbering lines of real text files must not depend on how files are split into tasks."""

import os

import pytest
from pyspark.sql import functions as F

from dropline.sources.textfiles import read_lines, read_text_lines, stamp_text_lines
from helpers import header


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 26])
def test_line_numbers_survive_small_splits(spark, tmp_path, whole_file_bytes):
    folder = tmp_path / "drop"
    folder.mkdir()
    for i, end in enumerate(["\n", "\r\n", "\r"]):
        (folder / f"f{i}.txt").write_bytes(end.join(str(n) for n in range(1, 50001)).encode())
    (folder / "_hidden").write_text("x\n")
    (folder / ".hidden").write_text("x\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        lines = read_lines(spark, str(folder), whole_file_bytes)
        if whole_file_bytes == 0:
            assert spark.read.text(str(folder)).rdd.getNumPartitions() > 3
        bad = lines.where(F.col("line_no") != F.col("value").cast("long")).count()
        assert bad == 0
        assert lines.count() == 150000
        assert {r.n_lines for r in lines.select("n_lines").distinct().collect()} == {50000}
        assert {r.file_name for r in lines.select("file_name").distinct().collect()} == {"f0.txt", "f1.txt", "f2.txt"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_header_and_rejects_on_files(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    names = {"s p+%é.txt": b"a\r\nb", "a" * 33: b"x\n", "bad.txt": b"\xe9x\n", "one.txt": b"\n"}
    for name, data in names.items():
        (folder / name).write_bytes(data)
    msgs, rejects = stamp_text_lines(read_lines(spark, str(folder)), "requests")
    got = {(r.file_name, r.line_no): r.value for r in msgs.collect()}
    assert got == {("s p+%é.txt", 1): header(2, "s p+%é.txt") + "a", ("s p+%é.txt", 2): "b",
                   ("one.txt", 1): header(1, "one.txt")}
    assert {(r.file_name, r.reason) for r in rejects.collect()} == {("a" * 33, "name_too_long"),
                                                                    ("bad.txt", "invalid_utf8")}
    assert os.path.exists(folder / "bad.txt")


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 26])
def test_both_read_paths_drop_a_byte_order_mark(spark, tmp_path, whole_file_bytes):
    folder = tmp_path / "bom"
    folder.mkdir()
    (folder / "b.txt").write_bytes(b"\xef\xbb\xbfD1\r\n\r\nD3\rD4\n")
    got = sorted((r.line_no, r.value, r.n_lines) for r in read_lines(spark, str(folder), whole_file_bytes).collect())
    assert got == [(1, "D1", 4), (2, "", 4), (3, "D3", 4), (4, "D4", 4)]


def test_splits_that_change_after_the_job_is_built_lose_no_line(spark, tmp_path):
    (tmp_path / "big.txt").write_text("\n".join(str(n) for n in range(1, 50001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        lines = read_lines(spark, str(tmp_path / "big.txt"), 0)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        spark.conf.set("spark.sql.files.minPartitionNum", "7")
        assert lines.where(F.col("line_no") == F.col("value").cast("long")).count() == 50000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_texts_cut_at_line_feeds_are_restored(spark, tmp_path):
    texts = {"cr.txt": "a\rb\r\nc", "end.txt": "a\n", "ends.txt": "\n\n", "mark.txt": "\ufeffa\nb", "empty.txt": "", "plain.txt": "one line", "a+b %.txt": "é\u2028x\x0by\n "}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = read_text_lines(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    found = {}
    for r in rows:
        found.setdefault(r.file_name, []).append(r.value)
        assert r.line_no == len(found[r.file_name])
    assert {name: "\n".join(lines) for name, lines in found.items()} == {name: text for name, text in texts.items() if text}
