"""Route jobs over a folder of operational tables: ingest, audit, rejects, replays, sinks.

Each public function takes ``(spark, folder)``, where ``folder`` holds ``drop_files``,
``fs_events`` and ``ingest_routes`` as Parquet, and returns a DataFrame.  The work itself
lives in :mod:`dropline.plans.ingest` and the operators; these functions choose the routes
and shape the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions import text as T
from dropline.operators import files as FO
from dropline.operators import messages as M
from dropline.operators.events import publishing_events
from dropline.plans import ingest as I
from dropline.session import scratch_path
from dropline.sources import tables as S

REQUEST, TRANSFORMED, BANK_RESPONSE, IL_RESPONSE = "request", "transformed", "bank_response", "il_response"


def _routes(spark: SparkSession, folder: str, only: list[str] | None = None) -> DataFrame:
    r = S.ingest_routes(spark, folder)
    return r.where(F.col("route").isin(only)) if only else r


def _routed_files(spark: SparkSession, folder: str, only: list[str] | None = None,
                  with_content: bool = True) -> tuple[DataFrame, DataFrame]:
    """(checked routes, drop_files of their zones): the zone list prunes the Parquet scan."""
    routes, zones = I.checked_routes(_routes(spark, folder, only))
    return routes, S.drop_files(spark, folder, with_content).where(I.in_zones(zones))


def ingest(spark: SparkSession, folder: str, only: list[str] | None = None,
           with_events: bool = True) -> tuple[DataFrame, DataFrame]:
    """(decisions, lines) for the chosen routes.

    Decisions come from metadata only (creations, eligibility, name width), so the file
    bytes are read once: by the pass that checks UTF-8 and splits published files.
    """
    routes, zones = I.checked_routes(_routes(spark, folder, only))
    in_zones = I.in_zones(zones)
    events = S.fs_events(spark, folder) if with_events else None
    facts = I.decide(I.meta_facts(S.drop_files(spark, folder, with_content=False).where(in_zones)), events, routes)
    return facts, I.published_lines(S.drop_files(spark, folder).where(in_zones), facts)


def _route_result(spark: SparkSession, folder: str, route: str) -> DataFrame:
    _, lines = ingest(spark, folder, [route])
    return I.route_messages(lines, route)


def request_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Created inbound files to 'requests', line 1 stamped with the count-and-name header."""
    return _route_result(spark, folder, REQUEST)


def transformed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every created or modified transformed file to 'bank_outbound', whole, unchanged."""
    return _route_result(spark, folder, TRANSFORMED)


def bank_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Created bank files to 'bank_responses' unchanged."""
    return _route_result(spark, folder, BANK_RESPONSE)


def il_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Created transformed files to 'il_responses' unchanged (modifications are not replayed)."""
    return _route_result(spark, folder, IL_RESPONSE)


def all_routes_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every route of the routes table in one job: route, topic, file_id, line_no, value."""
    _, lines = ingest(spark, folder)
    return lines.select("route", "topic", "file_id", "line_no", "value")


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per route and eligible version: kind, line count, messages published."""
    routes, files = _routed_files(spark, folder)
    return I.audit(I.route_facts(files, S.fs_events(spark, folder), routes))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible routed versions that cannot be published, with the reason."""
    routes, files = _routed_files(spark, folder)
    return I.rejects(I.route_facts(files, None, routes))


def modify_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every non-creation version on the replaying route, republished whole."""
    facts, lines = ingest(spark, folder, [TRANSFORMED])
    replays = facts.where(F.col("kind") == "MODIFY").select("file_id")
    return lines.join(replays, "file_id", "left_semi").select("file_id", "file_name", "line_no",
                                                               F.col("value"))


def replay_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per name on the replaying route: versions, replays, replayed lines and their share."""
    routes, files = _routed_files(spark, folder, [TRANSFORMED])
    facts = I.route_facts(files, S.fs_events(spark, folder), routes)
    ok = facts.where(F.col("eligible") & F.col("reject_reason").isNull())
    per = ok.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("kind") == "MODIFY", F.lit(1))).alias("replays"),
        F.coalesce(F.sum(F.when(F.col("kind") == "MODIFY", F.col("line_count"))), F.lit(0)).cast("long")
        .alias("replayed_lines"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("long").alias("_all"))
    share = F.when(F.col("_all") > 0, F.col("replayed_lines") / F.col("_all")).otherwise(F.lit(0.0))
    return per.where(F.col("replays") > 0).select("file_name", "versions", "replays", "replayed_lines",
                                                  share.cast("double").alias("share"))


def route_daily_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Files and messages published per route and UTC day of the published version."""
    routes, files = _routed_files(spark, folder)
    pub = I.to_publish(I.route_facts(files, S.fs_events(spark, folder), routes))
    return pub.groupBy("route", "topic", T.utc_day("modified_at").alias("day")).agg(
        F.countDistinct("file_id").alias("files"), F.sum("published").cast("long").alias("messages"))


def topic_route(spark: SparkSession, folder: str) -> DataFrame:
    """Every file version paired with each route watching its zone."""
    files = S.drop_files(spark, folder, with_content=False).where(~F.col("is_dir"))
    routes = I.small_routes(_routes(spark, folder))
    return M.route_versions(files, routes).select("file_id", "zone", "route", "topic", "stamp_header",
                                                  "replay_on_modify")


def message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every readable routed version as message bytes in the route's charset."""
    routes, files = _routed_files(spark, folder)
    lines = FO.numbered_lines(files, ("file_id", "zone", "file_name"))
    routed = lines.join(routes, "zone")
    return routed.select("route", "file_id", "line_no",
                         M.encode_charset(F.col("file_name"), F.col("charset")).alias("msg_key"),
                         M.encode_charset(F.col("value"), F.col("charset")).alias("msg_value"))


def legacy_charset_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every line in windows-1252 with '?' for characters it lacks, and how many were replaced."""
    lines = FO.numbered_lines(S.drop_files(spark, folder))
    return lines.select("file_id", "line_no", M.encode_cp1252("value").alias("payload"),
                        M.cp1252_replacements("value").alias("replaced"))


def change_event_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events that lead to publishing, per route."""
    return publishing_events(S.fs_events(spark, folder), I.small_routes(_routes(spark, folder)))


class RejectedFiles(Exception):
    """Raised by ``on_error="fail"`` when some routed file cannot be published."""


def publish_all_routes(spark: SparkSession, folder: str, sink, batch_id: int = 0, keyed: bool = True,
                       on_error: str = "quarantine") -> DataFrame:
    """Run every route and write its messages to ``sink`` (folder or broker); returns the facts.

    With ``on_error="quarantine"`` (the default) rejected files are left out and listed by
    :func:`ingest_rejects`; with ``"fail"`` any reject stops the job before anything is sent.
    """
    facts, lines = ingest(spark, folder)
    if on_error == "fail":
        routes, files = _routed_files(spark, folder)
        bad = I.rejects(I.route_facts(files, None, routes)).limit(10).collect()
        if bad:
            raise RejectedFiles(f"{len(bad)}+ files cannot be published, e.g. {[tuple(r) for r in bad[:3]]}")
    msgs = M.in_file_order(M.to_messages(lines, keyed=keyed))
    sink.write(msgs, batch_id)
    return facts


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """All routes published to a folder per topic and batch, read back as the sink holds them."""
    sink = M.FolderSink(scratch_path(spark, "topic-sink"))
    publish_all_routes(spark, folder, sink)
    return sink.read(spark).select("topic", "file_id", "line_no", "msg_key", "msg_value")


def ordered_delivery(spark: SparkSession, folder: str, unbroken: int | None = None) -> DataFrame:
    """Request messages as the sink received them: seq is the position among the file's messages.

    With ``unbroken``, the number of the topic's partitions, no two files are interleaved within a partition.
    """
    from pyspark.sql import Window

    sink = M.FolderSink(scratch_path(spark, "ordered-delivery"))
    _, lines = ingest(spark, folder, [REQUEST])
    messages = M.to_messages(lines)
    sink.write(M.unbroken_files(messages, unbroken) if unbroken else M.in_file_order(messages))
    got = sink.read_with_position(spark)
    w = Window.partitionBy("file_id").orderBy("_sink_file", "_sink_row")
    return got.select("topic", "file_id", "line_no", F.row_number().over(w).cast("long").alias("seq"))


def skip_existing_at_start(spark: SparkSession, folder: str, start_us: int = 1_775_001_600_000_000) -> DataFrame:
    """The request route as a watcher started at ``start_us`` (default 2026-04-01 00:00 UTC):
    only versions written after the start publish; creations are still judged on full history."""
    _, lines = ingest(spark, folder, [REQUEST])
    after = lines.where(F.col("modified_at") > F.timestamp_micros(F.lit(start_us)))
    return I.route_messages(after, REQUEST)


def topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and file key: messages the routes publish against messages the topic holds.

    expected sums the published line counts of every accepted version of that name on the
    topic's routes; received counts the topic's distinct messages keyed by that name.
    status: 'complete', 'short' or 'over' when both sides exist, 'missing' when nothing
    arrived, 'unexpected' when the topic holds messages no route publishes.  Both sides
    are aggregated to one row per key before they meet, so a hot key costs one row.
    """
    from dropline.operators import topics as TP

    routes, files = _routed_files(spark, folder)
    facts = I.to_publish(I.route_facts(files, S.fs_events(spark, folder), routes))
    expected = facts.groupBy("topic", F.col("file_name").alias("file_key")).agg(
        F.sum("published").cast("long").alias("expected"))
    msgs = TP.dedupe(S.topic_messages(spark, folder).where(F.col("msg_key").isNotNull()), ("msg_key",))
    received = msgs.groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("received")).select(
        "topic", TP.decode_utf8("msg_key").alias("file_key"), "received")
    both = expected.join(received, ["topic", "file_key"], "full")
    e = F.coalesce(F.col("expected"), F.lit(0)).cast("long")
    r = F.coalesce(F.col("received"), F.lit(0)).cast("long")
    status = (F.when(F.col("expected").isNull(), F.lit("unexpected"))
              .when(F.col("received").isNull(), F.lit("missing"))
              .when(e == r, F.lit("complete"))
              .when(r < e, F.lit("short"))
              .otherwise(F.lit("over")))
    return both.select("topic", "file_key", e.alias("expected"), r.alias("received"), status.alias("status"))
