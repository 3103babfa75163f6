"""A real drop folder that changes between runs of the continuous routes.

A first run sees fourteen request files; before the second, two are moved away, two get a line
appended and two new ones arrive; a third run sees no change; before a fourth, a file moved away comes back.  Creation-only routes publish each new file once;
the replaying route republishes the two appended files in whole.
"""

import os
import shutil

from dropline.streaming import folder_source
from dropline.streaming.ingest import RouteStream

ROUTES = [("request", "inbound", "requests", True, False, 32, "UTF-8"),
          ("transformed", "inbound", "bank_outbound", False, True, 32, "UTF-8")]
SCHEMA = ("route string, zone string, topic string, stamp_header boolean, replay_on_modify boolean, "
          "name_width int, charset string")


def write(folder, n, lines, mtime_s):
    path = os.path.join(folder, f"REQ_{n:02d}.txt")
    with open(path, "wb") as fh:
        fh.write("\r\n".join(lines).encode())
    os.utime(path, (mtime_s, mtime_s))


def run(spark, folder, out_base):
    folder_source.register(spark)
    routes = spark.createDataFrame(ROUTES, SCHEMA)
    result = {}
    for route in ("request", "transformed"):
        src = spark.readStream.format(folder_source.FORMAT).option("path", folder).option("zone", "inbound").load()
        rs = RouteStream(spark, route, routes, None, os.path.join(out_base, route))
        q = rs.start(src, available_now=False, processing_time="1 second")
        q.processAllAvailable()
        q.stop()
        result[route] = rs
    return result


def published(rs):
    return sorted((r.file_name, r.line_no, r.value) for r in rs.messages().collect())


def test_folder_rounds(spark, tmp_path):
    folder = str(tmp_path / "inbound")
    away = str(tmp_path / "away")
    os.makedirs(folder)
    os.makedirs(away)
    out = str(tmp_path / "out")
    base = 1_775_001_600
    content = {n: [f"D{n:02d}-{i}" for i in range(1, 4)] for n in range(16)}
    for n in range(14):
        write(folder, n, content[n], base + n)
    r1 = run(spark, folder, out)
    assert len(published(r1["request"])) == 14 * 3
    assert len(published(r1["transformed"])) == 14 * 3
    first = {(f, n): v for f, n, v in published(r1["request"]) if n == 1}
    assert first[("REQ_00.txt", 1)] == "H3|REQ_00.txt" + " " * 22 + "##D00-1"

    for n in (0, 1):
        shutil.move(os.path.join(folder, f"REQ_{n:02d}.txt"), away)
    for n in (2, 3):
        write(folder, n, content[n] + ["APPENDED"], base + 1000 + n)
    for n in (14, 15):
        write(folder, n, content[n], base + 2000 + n)
    r2 = run(spark, folder, out)
    req = published(r2["request"])
    assert len(req) == 16 * 3
    assert {f for f, _, _ in req} == {f"REQ_{n:02d}.txt" for n in range(16)}
    trf = published(r2["transformed"])
    assert len(trf) == 16 * 3 + 2 * 4
    assert sum(1 for f, _, v in trf if v == "APPENDED") == 2

    r3 = run(spark, folder, out)
    assert published(r3["request"]) == req and published(r3["transformed"]) == trf

    # A file moved away earlier comes back: it is a creation again and publishes again.
    shutil.move(os.path.join(away, "REQ_00.txt"), folder)
    os.utime(os.path.join(folder, "REQ_00.txt"), (base + 3000, base + 3000))
    r4 = run(spark, folder, out)
    again = [x for x in published(r4["request"]) if x[0] == "REQ_00.txt"]
    assert len(again) == 2 * 3
    kinds = {(r.file_name, r.kind) for r in r4["request"].audit().collect() if r.file_name == "REQ_00.txt"}
    assert kinds == {("REQ_00.txt", "CREATE")}
