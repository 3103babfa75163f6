"""Physical-plan checks: the properties that keep these jobs fast at scale."""

import os

from dropline.plans import reports, routes


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_ingest_stays_in_the_jvm(spark, data_dir):
    p = plan(routes.request_ingest(spark, os.path.join(data_dir, "sf0.01")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_routes_and_decisions_are_broadcast(spark, data_dir):
    p = plan(routes.all_routes_ingest(spark, os.path.join(data_dir, "sf0.01")))
    assert "BroadcastHashJoin" in p
    # The bytes are never shuffled: no exchange sits above the scan that reads content.
    assert "SortMergeJoin" not in p


def test_light_reports_do_not_read_file_bytes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for df in (reports.directory_snapshot(spark, folder), reports.file_change_feed(spark, folder),
               reports.top_versioned_names(spark, folder), reports.skipped_entries(spark, folder)):
        p = plan(df)
        assert "ReadSchema: " in p
        for part in p.split("ReadSchema: ")[1:]:
            assert "content" not in part.split("\n")[0]


def test_version_windows_are_bucketed(spark, data_dir):
    p = plan(reports.file_version_history(spark, os.path.join(data_dir, "sf0.01")))
    windows = [ln for ln in p.split("\n") if "windowspecdefinition" in ln]
    assert windows
    # Per-version windows are partitioned by (zone, file_name, bucket); the only window per
    # name runs over per-bucket summaries, ordered by bucket.
    assert all("bucket" in w for w in windows)


def test_zone_filter_reaches_the_scan(spark, data_dir):
    p = plan(routes.request_ingest(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters" in p and "zone" in p.split("PushedFilters")[1].split("]")[0]


def test_fail_mode_stops_before_publishing(spark, data_dir, tmp_path):
    import pytest

    from dropline.operators.messages import FolderSink

    sink = FolderSink(str(tmp_path / "sink"))
    with pytest.raises(routes.RejectedFiles):
        routes.publish_all_routes(spark, os.path.join(data_dir, "sf0.01"), sink, on_error="fail")
    assert not (tmp_path / "sink").exists()


def test_publishing_reads_file_bytes_once(spark, data_dir):
    facts, lines = routes.ingest(spark, os.path.join(data_dir, "sf0.01"), ["request"])

    def scans_with_content(df):
        return sum("content" in ln for ln in plan(df).split("\n") if "FileScan" in ln)

    assert scans_with_content(facts) == 0
    assert scans_with_content(lines) == 1


def test_a_long_routes_table_changes_no_result(spark, data_dir, monkeypatch):
    from dropline.plans import ingest

    folder = os.path.join(data_dir, "sf0.001")
    count = lambda: {(r.route, r["count"]) for r in routes.all_routes_ingest(spark, folder).groupBy("route").count().collect()}
    expected = count()
    monkeypatch.setattr(ingest, "MAX_ROUTES", 1)
    assert count() == expected and len(expected) == 4
