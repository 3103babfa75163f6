"""A real folder watched by version: a modified file is republished whole on the replaying route."""

import os

from pyspark.sql import functions as F

from dropline.streaming import folder_source
from dropline.streaming.ingest import RouteStream


def run_once(spark, folder, out, routes):
    folder_source.register(spark)
    src = (spark.readStream.format(folder_source.FORMAT).option("path", folder).option("zone", "transformed")
           .load())
    rs = RouteStream(spark, "transformed", routes, None, out)
    q = rs.start(src, available_now=False, processing_time="1 second")
    q.processAllAvailable()
    q.stop()
    return rs


def test_modified_file_is_replayed(spark, tmp_path):
    folder = tmp_path / "transformed"
    folder.mkdir()
    out = str(tmp_path / "out")
    routes = spark.createDataFrame(
        [("transformed", "transformed", "bank_outbound", False, True, 32, "UTF-8")],
        "route string, zone string, topic string, stamp_header boolean, replay_on_modify boolean, "
        "name_width int, charset string")
    f = folder / "batch.txt"
    f.write_bytes(b"a\r\nb\r\n")
    os.utime(f, ns=(1_775_001_600_000_000_000, 1_775_001_600_000_000_000))
    (folder / "_tmp").write_bytes(b"hidden\n")
    rs = run_once(spark, str(folder), out, routes)
    assert sorted((r.line_no, r.value) for r in rs.messages().collect()) == [(1, "a"), (2, "b")]

    f.write_bytes(b"a\r\nb\r\nc\r\n")
    os.utime(f, ns=(1_775_001_700_000_000_000, 1_775_001_700_000_000_000))
    rs = run_once(spark, str(folder), out, routes)
    rows = rs.messages().groupBy("file_id").agg(F.collect_list("value").alias("v")).collect()
    assert sorted(sorted(r.v) for r in rows) == [["a", "b"], ["a", "b", "c"]]

    rs = run_once(spark, str(folder), out, routes)
    assert rs.messages().count() == 5
    kinds = sorted((r.kind, r.line_count) for r in rs.audit().collect())
    assert kinds == [("CREATE", 2), ("MODIFY", 3)]
