"""Property tests: random contents and names, checked against plain-Python statements of the rules.

Each property draws many examples with hypothesis, then checks them all in one Spark job.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dropline.functions import text as T
from dropline.operators import files as FO
from helpers import py_line_count, py_lines

PIECES = st.sampled_from([b"\r", b"\n", b"\r\n", b"a", b" ", b"\xef\xbb\xbf", "é".encode(), "😀".encode(),
                          b"\xe9", b"\x80", b"\xed\xa0\x80", b"x" * 5, b""])
CONTENT = st.lists(PIECES, max_size=12).map(b"".join)
NAMES = st.text(alphabet=st.sampled_from(list("ab +%._-Жé") + ["😀"]), min_size=1, max_size=40)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(CONTENT, min_size=50, max_size=80))
def test_lines_and_counts_follow_the_rules(spark, contents):
    rows = [(i, "z", f"f{i}", False, c) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "file_id long, zone string, file_name string, is_dir boolean, content binary")
    counts = {r.file_id: r.line_count for r in FO.line_counts(df).collect()}
    lines = {}
    for r in FO.numbered_lines(df).collect():
        lines.setdefault(r.file_id, []).append((r.line_no, r.value))
    for i, c in enumerate(contents):
        assert counts[i] == py_line_count(c)
        expected = py_lines(c)
        got = [v for _, v in sorted(lines.get(i, []))]
        assert got == (expected or [])
        if expected is not None:
            # Messages equal lines in number, and lines joined with LF restore the content
            # with endings normalised, minus the BOM and a final terminator.
            assert len(got) == counts[i]
            body = c[3:] if c.startswith(b"\xef\xbb\xbf") else c
            text = body.decode("utf-8").replace("\r\n", "\n").replace("\r", "\n")
            assert "\n".join(got) == (text[:-1] if text.endswith("\n") else text)


@SETTINGS
@given(st.lists(CONTENT, min_size=30, max_size=40), st.integers(min_value=1, max_value=7))
def test_numbering_does_not_depend_on_partitioning(spark, contents, parts):
    rows = [(i, "z", f"f{i}", False, c) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "file_id long, zone string, file_name string, is_dir boolean, content binary")
    a = FO.numbered_lines(df.repartition(parts)).collect()
    b = FO.numbered_lines(df.coalesce(1)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
