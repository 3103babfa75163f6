"""The folder service over real folders that change between runs, against plain Python."""

import os
import tracemalloc

import pandas as pd
import pytest

from dropline.operators import messages as M

from helpers import header, py_lines

START = 1_775_000_000


@pytest.fixture
def folders(tmp_path):
    for zone in ("in", "shared"):
        (tmp_path / zone).mkdir()
    return tmp_path


def routes(spark, folder):
    return spark.createDataFrame([("request", "in", f"{folder}/in", "requests", True, False, 32, "UTF-8"),
                                  ("replay", "shared", f"{folder}/shared", "outbound", False, True, 32, "UTF-8"),
                                  ("once", "shared", f"{folder}/shared", "responses", False, False, 32, "UTF-8")],
                                 "route string, zone string, dir_path string, topic string, stamp_header boolean, replay_on_modify boolean, name_width int, charset string")


def put(folder, name, content, at):
    path = folder / name
    path.write_bytes(content)
    os.utime(path, (START + at, START + at))


def got(route):
    return sorted((r.batch_id, bytes(r.msg_key).decode(), r.line_no, bytes(r.msg_value).decode()) for r in route.messages().collect())


def lines(batch, name, content, stamped=False):
    found = py_lines(content)
    return [(batch, name, k, header(len(found), name) + v if stamped and k == 1 else v) for k, v in enumerate(found, 1)]


def test_files_are_not_interleaved_within_a_partition(spark, tmp_path):
    rows = [("t" if f % 2 else "u", f, line, None if f == 3 else f"f{f % 7}".encode(), b"v") for line in range(1, 40) for f in range(12)]
    messages = spark.createDataFrame(rows, "topic string, file_id long, line_no long, msg_key binary, msg_value binary").repartition(8)
    sink = M.FolderSink(str(tmp_path / "topics"))
    sink.write(M.unbroken_files(messages, 3))
    stored = sink.read_with_position(spark).collect()
    assert len(stored) == len(rows)
    places = {}
    for r in sorted(stored, key=lambda r: (r._sink_file, r._sink_row)):
        places.setdefault((r.topic, r.topic_partition), []).append((r._sink_file, r.file_id, r.line_no))
    assert len(places) > 2
    for found in places.values():
        assert len({file for file, _, _ in found}) == 1  # one task wrote the partition
        order = [(f, line) for _, f, line in found]
        assert order == [(f, line) for f in dict.fromkeys(f for f, _ in order) for line in range(1, 40)]
