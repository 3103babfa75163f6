"""Streaming routes resume from their checkpoint and never duplicate a retried batch."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from dropline.sources import tables as S
from dropline.streaming import monitors as MON
from dropline.streaming.ingest import RouteStream
from dropline.streaming.sources import stream_table


def split_copy(spark, src, dst, parts):
    """Copy drop_files into ``parts`` Parquet files by file_id range, plus the other tables."""
    df = spark.read.parquet(S.table_path(src, "drop_files"))
    ids = sorted(r.file_id for r in df.select("file_id").collect())
    edges = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    for t in ("fs_events", "ingest_routes", "topic_messages"):
        spark.read.parquet(S.table_path(src, t)).write.parquet(os.path.join(dst, "tables", f"{t}.parquet"))
    chunks = []
    for i in range(parts):
        chunk = df.where((F.col("file_id") >= edges[i]) & (F.col("file_id") < edges[i + 1]))
        chunks.append((os.path.join(dst, "stage", f"drop_files_{i:02d}.parquet"), chunk))
    for path, chunk in chunks:
        chunk.coalesce(1).write.parquet(path)
    return [p for p, _ in chunks]


def move_in(spark, staged, folder):
    """Publish a staged Parquet folder's single data file into the watched folder."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(staged)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().startswith("part-")][0]
    fs.rename(part, jvm.org.apache.hadoop.fs.Path(folder, os.path.basename(staged)))


def test_missing_folder_fails_at_start(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path / "absent"), S.DROP_FILES)
    f = tmp_path / "plain"
    f.write_text("x")
    with pytest.raises(NotADirectoryError):
        stream_table(spark, str(f), S.DROP_FILES)


def test_event_dedupe_keeps_first_delivery_across_batches(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    events = spark.read.parquet(S.table_path(src, "fs_events"))
    watched = str(tmp_path / "events")
    # Deliveries split by arrival time into two files, so repeats cross a batch boundary.
    cut = events.selectExpr("percentile_approx(received_at, 0.5)").collect()[0][0]
    stage = str(tmp_path / "stage")
    for suffix, part in (("a", events.where(F.col("received_at") <= F.lit(cut))),
                         ("b", events.where(F.col("received_at") > F.lit(cut)))):
        staged = os.path.join(stage, f"fs_events_{suffix}.parquet")
        part.coalesce(1).write.parquet(staged)
        os.makedirs(watched, exist_ok=True)
        move_in(spark, staged, watched)
    out = str(tmp_path / "dedupe")
    MON.event_dedupe_stream(stream_table(spark, watched, "fs_events", 1), out).awaitTermination()
    got = MON.first_deliveries(spark, out)
    problem = oracle.diff(got, src, oracle.reference_sql("event_stream_dedupe"))
    assert problem == "", problem


def test_watcher_start_skips_existing_files_across_restarts(spark, data_dir, tmp_path):
    from dropline.plans.routes import skip_existing_at_start

    src = os.path.join(data_dir, "sf0.01")
    base = str(tmp_path)
    staged = split_copy(spark, src, base, 2)
    tables = os.path.join(base, "tables")
    out = os.path.join(base, "out")
    routes = S.ingest_routes(spark, tables)
    events = S.fs_events(spark, tables)
    start = 1_775_001_600_000_000
    for i, part in enumerate(staged):
        move_in(spark, part, tables)
        # The second start passes no start time: the saved one must be used.
        rs = RouteStream(spark, "request", routes, events, out, start_us=start if i == 0 else None)
        assert rs.start_us == start
        rs.start(stream_table(spark, tables, S.DROP_FILES, max_files_per_trigger=1)).awaitTermination()
    expected = skip_existing_at_start(spark, src)
    got = rs.messages()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_watching_an_empty_folder_with_a_schema(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.01")
    schema = spark.read.parquet(S.table_path(src, "drop_files")).schema
    watched = tmp_path / "empty"
    watched.mkdir()
    out = str(tmp_path / "out")
    rs = RouteStream(spark, "bank_response", S.ingest_routes(spark, src), S.fs_events(spark, src), out)
    rs.start(stream_table(spark, str(watched), S.DROP_FILES, schema=schema)).awaitTermination()
    assert rs.messages().count() == 0


@pytest.fixture
def versions(spark, tmp_path):
    """A made-up folder of tables whose versions and events arrive in the order a test gives."""
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    spark.createDataFrame([("r", "in", "t", False, False, 32, "UTF-8")], "route string, zone string, topic string, stamp_header boolean, "
                          "replay_on_modify boolean, name_width int, charset string").write.parquet(f"{folder}/ingest_routes.parquet")

    def event(k, kind, hour, received):
        spark.createDataFrame([("in", "a.txt", kind, 1, hour * 3600, received * 3600)], "zone string, file_name string, kind string, event_count int, o long, r long") \
            .selectExpr("zone", "file_name", "kind", "event_count", "timestamp_seconds(o) observed_at", "timestamp_seconds(r) received_at", "'w' watcher") \
            .write.parquet(f"{folder}/fs_events_{k}.parquet")

    def version(k, hour, name="a.txt", content=None):
        rows = [(k, "in", "/in", name, False, 1, hour * 3600, content or f"v{hour}".encode())]
        df = spark.createDataFrame(rows, "file_id long, zone string, dir_path string, file_name string, is_dir boolean, size_bytes long, m long, content binary") \
            .selectExpr("file_id", "zone", "dir_path", "file_name", "is_dir", "size_bytes", "timestamp_seconds(m) modified_at", "content")
        df.write.parquet(f"{folder}/drop_files_{k}.parquet")
        return df

    event(0, "ENTRY_CREATE", 0, 0)
    return folder, event, version


def stream_of(spark, folder, out):
    from dropline.streaming.ingest import table_stream

    return table_stream(spark, folder, "r", S.ingest_routes(spark, folder), out)


def test_late_versions_end_as_the_batch_job_has_them(spark, versions, tmp_path):
    folder, _, version = versions
    rs = stream_of(spark, folder, str(tmp_path / "out"))
    rs.process(version(1, 2).union(version(2, 4)), 0)
    assert [r.value for r in rs.messages().collect()] == ["v2"]
    rs.process(version(3, 3), 1)  # between the two: a modification
    assert [r.value for r in rs.messages().collect()] == ["v2"]
    rs.process(version(4, 1), 2)  # before both: the true creation
    assert [r.value for r in rs.messages().collect()] == ["v1"]
    assert {r.file_id: r.kind for r in rs.audit().collect()} == {1: "MODIFY", 2: "MODIFY", 3: "MODIFY", 4: "CREATE"}


def test_a_late_delete_event_publishes_the_file_created_again(spark, versions, tmp_path):
    folder, event, version = versions
    rs = stream_of(spark, folder, str(tmp_path / "out"))
    rs.process(version(1, 1).union(version(2, 5)), 0)
    assert [r.value for r in rs.messages().collect()] == ["v1"]
    event(1, "ENTRY_DELETE", 3, 9)
    rs.process(version(3, 6, "b.txt"), 1)
    assert sorted(r.value for r in rs.messages().collect()) == ["v1", "v5", "v6"]


def test_a_retried_batch_leaves_nothing_of_its_first_attempt(spark, versions, tmp_path):
    folder, _, version = versions
    rs = stream_of(spark, folder, str(tmp_path / "out"))
    rs.process(version(1, 1), 0)
    assert rs.messages().count() == 1
    rs.process(version(2, 1, content=b"\xff"), 0)  # the same batch, but the file is no longer readable
    assert rs.messages().count() == 0 and [r.file_id for r in rs.rejects().collect()] == [2]


def test_a_delete_event_after_the_last_file_starts_a_batch(spark, versions, tmp_path):
    """The event comes between two runs of the stream, and no file after it."""
    from dropline.streaming.sources import capture_stream

    folder, event, version = versions
    version(1, 1), version(2, 5)

    def run():
        rs = stream_of(spark, folder, str(tmp_path / "out"))
        rs.start(capture_stream(spark, folder)).awaitTermination()
        return sorted(r.value for r in rs.messages().collect())

    assert run() == ["v1"]
    event(1, "ENTRY_DELETE", 3, 9)
    assert run() == ["v1", "v5"]
    assert run() == ["v1", "v5"]
