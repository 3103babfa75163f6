"""The command-line entry points run a batch job and a route once over a folder."""

import os

from dropline import cli


def test_batch_and_stream_entry_points(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "lines")
    assert cli.main(["batch", "file_line_count", "--tables", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(folder, "drop_files.parquet")).where(
        "NOT is_dir").count()
    route_out = str(tmp_path / "route")
    ckpt = str(tmp_path / "ckpt")
    assert cli.main(["stream", "request", "--tables", folder, "--out", route_out, "--checkpoint", ckpt,
                     "--topic", "requests_copy", "--once"]) == 0
    msgs = spark.read.parquet(os.path.join(route_out, "messages"))
    assert {r.topic for r in msgs.select("topic").distinct().collect()} <= {"requests_copy"}
    assert os.path.isdir(ckpt)


def test_batch_jobs_are_the_registered_reports_and_routes():
    jobs = cli.batch_jobs()
    assert "request_ingest" in jobs and "directory_snapshot" in jobs and "ingest" not in jobs


def test_serve_publishes_a_folder_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"1\n2\n")
    spark.createDataFrame([("r", "in", str(tmp_path / "in"), "t", False, False, 32, "UTF-8")],
                          "route string, zone string, dir_path string, topic string, stamp_header boolean, replay_on_modify boolean, name_width int, charset string") \
        .write.parquet(str(tmp_path / "routes"))
    for _ in range(2):
        assert cli.main(["serve", "--routes", str(tmp_path / "routes"), "--out", str(tmp_path / "out"), "--once"]) == 0
    assert spark.read.parquet(str(tmp_path / "out" / "r" / "topics")).count() == 2
