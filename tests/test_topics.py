"""Topic read-back checks against plain Python: decoding, headers, completeness, charsets."""

import os
from collections import Counter

import pytest

from dropline.plans import reports, routes
from helpers import py_lines

FOLDERS = ["sf0.01", "odd"]


def load(data_dir, folder, table):
    import duckdb

    return duckdb.connect().execute(
        f"SELECT * FROM read_parquet('{os.path.join(data_dir, folder, table + '.parquet')}')").fetchall()


def unique_messages(rows, topic=None):
    seen = {}
    for r in rows:
        if topic is None or r[0] == topic:
            seen.setdefault((r[0], r[1], r[2]), r)
    return list(seen.values())


def parse_header(text):
    """(count, name field, record) when text starts with a request header, else None."""
    if not text.startswith("H"):
        return None
    i = 1
    while i < len(text) and text[i] in "0123456789":
        i += 1
    if i == 1 or i >= len(text) or text[i] != "|":
        return None
    units = text[i + 1:].encode("utf-16-be")
    if len(units) < 68 or units[64:68] != "##".encode("utf-16-be"):
        return None
    return int(text[1:i]), units[:64].decode("utf-16-be"), units[68:].decode("utf-16-be")


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_decode(spark, data_dir, folder):
    got = Counter((r.topic, r.topic_partition, r.msg_offset, r.file_name, r.value, r.valid)
                  for r in reports.message_decode(spark, os.path.join(data_dir, folder)).collect())
    exp = Counter()
    for t, p, o, k, v, _ in load(data_dir, folder, "topic_messages"):
        try:
            bytes(v).decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        exp[(t, p, o, None if k is None else bytes(k).decode("utf-8", "replace"),
             bytes(v).decode("utf-8", "replace"), valid)] += 1
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_parse_and_strip(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    msgs = unique_messages(load(data_dir, folder, "topic_messages"), "requests")
    exp_parse, exp_strip = set(), set()
    for t, p, o, k, v, _ in msgs:
        text = bytes(v).decode("utf-8", "replace")
        h = parse_header(text)
        key = None if k is None else bytes(k).decode("utf-8", "replace")
        if h:
            exp_parse.add((p, o, key, h[0], h[1].rstrip(" "), h[2]))
        exp_strip.add((p, o, h[2] if h else text, h is not None))
    got_parse = {tuple(r) for r in reports.header_parse(spark, path).collect()}
    got_strip = {tuple(r) for r in reports.header_strip(spark, path).collect()}
    assert got_parse == exp_parse
    assert got_strip == exp_strip


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_completeness(spark, data_dir, folder):
    msgs = unique_messages(load(data_dir, folder, "topic_messages"), "requests")
    per = {}
    for t, p, o, k, v, _ in msgs:
        if k is None:
            continue
        h = parse_header(bytes(v).decode("utf-8", "replace"))
        e = per.setdefault(bytes(k), [0, 0, 0])
        e[2] += 1
        if h:
            e[0] += 1
            e[1] += h[0]

    def status(h, s, r):
        return "no_header" if h == 0 else ("complete" if r == s else ("short" if r < s else "over"))

    exp = {(k.decode("utf-8", "replace"), h, s, r, status(h, s, r)) for k, (h, s, r) in per.items()}
    got = {tuple(r) for r in reports.file_completeness_check(spark, os.path.join(data_dir, folder)).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_invalid_payloads(spark, data_dir, folder):
    exp = set()
    for t, p, o, k, v, _ in unique_messages(load(data_dir, folder, "topic_messages")):
        try:
            bytes(v).decode("utf-8")
        except UnicodeDecodeError as err:
            exp.add((t, p, o, None if k is None else bytes(k).decode("utf-8", "replace"), err.start + 1))
    got = {tuple(r) for r in reports.invalid_payloads(spark, os.path.join(data_dir, folder)).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_legacy_charset_encode(spark, data_dir, folder):
    got = {(r.file_id, r.line_no): (bytes(r.payload), r.replaced)
           for r in routes.legacy_charset_encode(spark, os.path.join(data_dir, folder)).collect()}
    exp = {}
    for row in load(data_dir, folder, "drop_files"):
        file_id, is_dir, content = row[0], row[4], row[7]
        if is_dir:
            continue
        lines = py_lines(None if content is None else bytes(content))
        for i, line in enumerate(lines or [], start=1):
            out, bad = bytearray(), 0
            for ch in line:
                try:
                    out += ch.encode("cp1252")
                except UnicodeEncodeError:
                    out += b"?"
                    bad += 1
            exp[(file_id, i)] = (bytes(out), bad)
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_reports_within_bounds(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    msgs = unique_messages(load(data_dir, folder, "topic_messages"))
    exact_keys = {}
    for t, p, o, k, v, ts in msgs:
        if k is not None:
            exact_keys.setdefault((t, ts.date()), set()).add(bytes(k))
    days = {(t, ts.date()) for t, p, o, k, v, ts in msgs}
    got = {(r.topic, r.day): r.approx_keys for r in reports.approx_distinct_keys_daily(spark, path).collect()}
    assert set(got) == days
    for key, est in got.items():
        n = len(exact_keys.get(key, ()))
        assert abs(est - n) <= 0.05 * n, (key, est, n)

    per_topic = {}
    for t, p, o, k, v, ts in msgs:
        if k is not None:
            per_topic.setdefault(t, Counter())[bytes(k)] += 1
    heavy = {(r.topic, r.file_key): r.est_messages for r in reports.approx_heavy_keys(spark, path).collect()}
    for t, c in per_topic.items():
        total = sum(c.values())
        for k, n in c.items():
            share, name = n / total, k.decode("utf-8", "replace")
            if share >= 0.05:
                assert (t, name) in heavy
            if share < 0.04:
                assert (t, name) not in heavy
            if (t, name) in heavy:
                assert abs(heavy[(t, name)] - n) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_width_quantiles_within_rank_bounds(spark, data_dir, folder):
    widths = {}
    for row in load(data_dir, folder, "drop_files"):
        zone, is_dir, content = row[1], row[4], row[7]
        if is_dir:
            continue
        for line in py_lines(None if content is None else bytes(content)) or []:
            widths.setdefault(zone, []).append(len(line.encode("utf-8")))
    got = {r.zone: r for r in reports.approx_line_width_quantiles(spark, os.path.join(data_dir, folder)).collect()}
    assert set(got) == set(widths)
    for zone, ws in widths.items():
        ws.sort()
        n = len(ws)
        assert got[zone].lines == n
        for q, v in ((0.5, got[zone].p50), (0.99, got[zone].p99)):
            lo = sum(1 for w in ws if w < v)
            hi = sum(1 for w in ws if w <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (zone, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_reassembly(spark, data_dir, folder):
    msgs = sorted(unique_messages(load(data_dir, folder, "topic_messages")), key=lambda r: (r[0], r[1], r[2]))
    exp = set()
    state = {}
    for t, p, o, k, v, _ in sorted(msgs, key=lambda r: (r[0], r[3] or b"", r[1], r[2])):
        if k is None:
            continue
        key = (t, bytes(k).decode("utf-8", "replace"))
        text = bytes(v).decode("utf-8", "replace")
        h = parse_header(text) if t == "requests" else None
        file_no, line_no = state.get(key, (0 if t == "requests" else 1, 0))
        if h:
            file_no, line_no = file_no + 1, 0
        line_no += 1
        state[key] = (file_no, line_no)
        exp.add((t, key[1], file_no, line_no, h[2] if h else text))
    got = {tuple(r) for r in reports.file_reassembly(spark, os.path.join(data_dir, folder)).collect()}
    assert got == exp
