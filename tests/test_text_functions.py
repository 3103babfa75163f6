"""Line splitting, counting, widths and headers on small rows that include the awkward cases."""

import pytest
from pyspark.sql import functions as F

from dropline.functions import text as T
from dropline.operators import files as FO
from helpers import header, py_line_count, py_lines, utf16_units

# Made-up file contents covering every line-ending rule.
CASES = [
    b"a\r\nb", b"a\nb\n", b"a\rb\n", b"a\n\nb\n\n", b"\n", b"", b"x  \nx  \n", b"\xef\xbb\xbfa\n",
    b"\xe9x\n", b"a\r\n\r\nb\r", b"\r\r\n\n", "é😀\r\nЖ".encode(), b"\xef\xbb\xbf", b"\xef\xbb\xbf\r\n",
    b"no break at end", b"\xed\xa0\x80\n", b"\xc0\xaf\n", b"a\x80b\rc",
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(i, "inbound", f"f{i}.txt", False, c) for i, c in enumerate(CASES)]
    rows.append((99, "inbound", "sub", True, None))
    rows.append((100, "inbound", "nullbytes.txt", False, None))
    return spark.createDataFrame(rows, "file_id long, zone string, file_name string, is_dir boolean, content binary")


def test_line_count_matches_rule(files):
    got = {r.file_id: r.line_count for r in FO.line_counts(files).collect()}
    for i, c in enumerate(CASES):
        assert got[i] == py_line_count(c), (i, c)
    assert got[100] == 0
    assert 99 not in got


def test_numbered_lines_match_rule(files):
    got = {}
    for r in FO.numbered_lines(files).collect():
        got.setdefault(r.file_id, []).append((r.line_no, r.value))
    for i, c in enumerate(CASES):
        expected = py_lines(c)
        rows = sorted(got.get(i, []))
        if expected is None:
            assert rows == [], (i, c)
        else:
            assert [v for _, v in rows] == expected, (i, c)
            assert [n for n, _ in rows] == list(range(1, len(expected) + 1))


def test_specific_examples(files):
    counts = {r.file_id: r.line_count for r in FO.line_counts(files).collect()}
    assert counts[0] == 2 and counts[1] == 2 and counts[3] == 4 and counts[4] == 1 and counts[5] == 0
    lines = {(r.file_id, r.line_no): r.value for r in FO.numbered_lines(files).collect()}
    assert lines[(4, 1)] == ""
    assert lines[(7, 1)] == "a"
    assert not any(k[0] == 8 for k in lines)


def test_utf16_width_and_padding(spark):
    names = ["a" * 32, "a" * 33, "😀" + "a" * 30, "😀" + "a" * 31, "s p+%é.txt", " lead", "Жж"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    out = {r.file_name: r for r in df.select(
        "file_name", T.utf16_width("file_name").alias("w"),
        T.pad_to_width("file_name", T.utf16_width("file_name"), 32).alias("p")).collect()}
    for n in names:
        assert out[n].w == utf16_units(n)
        if utf16_units(n) <= 32:
            assert out[n].p == n + " " * (32 - utf16_units(n))
        else:
            assert out[n].p is None


def test_header_prefix_lengths(spark):
    df = spark.createDataFrame([(9, "f.txt"), (10, "f.txt")], "n long, file_name string")
    got = [r.h for r in df.select(T.header_prefix("n", T.pad_to_width(
        "file_name", T.utf16_width("file_name"), 32)).alias("h")).orderBy("n").collect()]
    assert got == [header(9, "f.txt"), header(10, "f.txt")]
    assert [len(h) for h in got] == [37, 38]


def test_hidden_names(spark):
    names = ["_h", ".h", "x._COPYING_", " _h", "ok.txt", "_SUCCESS"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.h for r in df.select("n", T.hidden_or_temporary("n").alias("h")).collect()}
    assert got == {"_h": True, ".h": True, "x._COPYING_": True, " _h": False, "ok.txt": False, "_SUCCESS": True}


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1_775_001_599_000_000,)], "us long").select(
            T.utc_day(F.timestamp_micros("us")).alias("d"))
        assert str(df.collect()[0].d) == "2026-03-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_charset_round_trips(spark):
    from dropline.operators.messages import decode_charset, encode_charset

    texts = ["plain", "é€Ž‘quoted’", "Жж😀"]
    df = spark.createDataFrame([(t, cs) for t in texts for cs in ("UTF-8", "UTF-16BE", "windows-1252")],
                               "t string, cs string")
    got = {(r.t, r.cs): r.back for r in df.select(
        "t", "cs", decode_charset(encode_charset("t", "cs"), "cs").alias("back")).collect()}
    for t in texts:
        assert got[(t, "UTF-8")] == t and got[(t, "UTF-16BE")] == t
    assert got[("é€Ž‘quoted’", "windows-1252")] == "é€Ž‘quoted’"
    assert got[("Жж😀", "windows-1252")] == "???"


def test_unkeyed_messages(spark):
    from dropline.operators.messages import to_messages

    lines = spark.createDataFrame([("requests", 1, "a.txt", 1, "x")],
                                  "topic string, file_id long, file_name string, line_no long, value string")
    assert to_messages(lines, keyed=False).collect()[0].msg_key is None
    assert bytes(to_messages(lines).collect()[0].msg_key) == b"a.txt"
