"""Streaming jobs over a folder of operational tables, each taking ``(spark, folder)``.

Each job starts its streaming query on the folder's tables with a fresh output and
checkpoint folder under the session's checkpoint root, lets it consume everything available
(``availableNow``), and returns its output read back as a DataFrame.  Restarting a job on the
same output folder resumes from its checkpoint; :class:`dropline.streaming.ingest.RouteStream` and the monitor
functions are the pieces to use for a long-running deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropline.session import scratch_path
from dropline.sources import tables as S
from dropline.streaming import monitors as MON
from dropline.streaming.ingest import run_route_stream, table_stream
from dropline.streaming.sources import capture_stream, stream_table

# A name width no real name reaches, for readers that accept every name.
UNLIMITED_WIDTH = 2_147_483_647


def request_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound files to 'requests' with headers, continuously, resumable from a checkpoint."""
    return run_route_stream(spark, folder, "request", scratch_path(spark, "request-stream")).messages()


def transformed_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every transformed version to 'bank_outbound', continuously, versions tracked across restarts."""
    return run_route_stream(spark, folder, "transformed", scratch_path(spark, "transformed-stream")).messages()


def bank_response_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New bank files to 'bank_responses', continuously."""
    return run_route_stream(spark, folder, "bank_response", scratch_path(spark, "bank-stream")).messages()


def il_response_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New transformed files to 'il_responses', with progress kept apart from the transformed route."""
    return run_route_stream(spark, folder, "il_response", scratch_path(spark, "il-stream")).messages()


def audit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest audit maintained continuously: one stream over every route of the routes table,
    appending one audit row per route and processed version at each batch, idempotently."""
    rs = table_stream(spark, folder, None, S.ingest_routes(spark, folder), scratch_path(spark, "audit-stream"), lines=False)
    rs.start(capture_stream(spark, folder)).awaitTermination()
    return rs.audit()


def file_arrival_stream(spark: SparkSession, folder: str, zone: str = "bank") -> DataFrame:
    """Watch one zone and read each newly created, readable file as numbered lines.

    The watcher is a route with no header, no replay and no name limit; the source folder
    must exist and be a folder, or the job fails at start.
    """
    watch = spark.createDataFrame(
        [("arrivals", zone, "arrivals", False, False, UNLIMITED_WIDTH, "UTF-8")],
        "route string, zone string, topic string, stamp_header boolean, replay_on_modify boolean, "
        "name_width int, charset string")
    rs = table_stream(spark, folder, "arrivals", watch, scratch_path(spark, "arrivals"))
    rs.start(capture_stream(spark, folder)).awaitTermination()
    return rs.messages().select("file_id", "file_name", "line_no", "value")


def event_stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """First delivery of every file-system event, with the earliest delivery per event in checkpointed state."""
    out = scratch_path(spark, "event-dedupe")
    MON.event_dedupe_stream(stream_table(spark, folder, S.FS_EVENTS), out).awaitTermination()
    return MON.first_deliveries(spark, out)


def topic_dedupe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages passed on with redeliveries removed."""
    out = scratch_path(spark, "topic-dedupe")
    MON.topic_dedupe_stream(stream_table(spark, folder, S.TOPIC_MESSAGES), out).awaitTermination()
    return MON.read_rows(spark, out, "topic string, topic_partition int, msg_offset long, msg_key binary, "
                                     "msg_value binary, msg_time timestamp").select(
        "topic", "topic_partition", "msg_offset", "msg_key", "msg_value", "msg_time")


def topic_window_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per topic in ten-minute windows of message time."""
    out = scratch_path(spark, "topic-windows")
    MON.topic_window_counts_stream(stream_table(spark, folder, S.TOPIC_MESSAGES), out).awaitTermination()
    rows = MON.read_rows(spark, out, "topic string, window_start timestamp, window_end timestamp, "
                                     "messages long, bytes long")
    return MON.latest_per_key(rows, ["topic", "window_start"]).select(
        "topic", "window_start", "window_end", "messages", "bytes")


def completeness_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per request file key, messages received against the header's count, continuously."""
    out = scratch_path(spark, "completeness")
    MON.completeness_stream(stream_table(spark, folder, S.TOPIC_MESSAGES), out).awaitTermination()
    rows = MON.read_rows(spark, out, "msg_key binary, headers long, stated long, received long")
    return MON.completeness_result(rows)


def overdue_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Payment requests that the bank has not answered within 24 hours, tracked continuously."""
    out = scratch_path(spark, "overdue-requests")
    MON.overdue_requests_stream(stream_table(spark, folder, S.BANK_EXCHANGE), out).awaitTermination()
    return MON.overdue_requests(MON.read_rows(spark, out, MON.OVERDUE_STATE))
