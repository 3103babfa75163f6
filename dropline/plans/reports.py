"""Report jobs over a folder of operational tables.

Each public function takes ``(spark, folder)`` and returns a DataFrame.  They cover the
captured files (lines, names, endings, sizes), their history (snapshots, change feeds,
versions, latency), the event feed, remote listings and topics read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators import events as E
from dropline.operators import files as FO
from dropline.operators import history as H
from dropline.operators import remote as R
from dropline.operators import topics as TP
from dropline.sources import tables as S


def utc_micros(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> int:
    """Microseconds since the epoch of a UTC wall-clock time."""
    t = _dt.datetime(year, month, day, hour, minute, tzinfo=_dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


# ---- captured files and their lines -------------------------------------------------------

def text_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every readable file version, exactly as in the file."""
    return FO.scanned_lines(S.drop_files(spark, folder)).select("file_id", "value")


def line_number(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its 1-based position in its file version."""
    return FO.numbered_lines(S.drop_files(spark, folder))


def file_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file version, blank lines included, for any bytes."""
    return FO.line_counts(S.drop_files(spark, folder))


def file_name_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Every line tied to its file's zone and stored base name."""
    return FO.scanned_lines(S.drop_files(spark, folder), ("file_id", "zone", "file_name")).select(
        "file_id", "zone", "file_name", "value")


def fixed_width_name(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct file names padded to 32 UTF-16 units, or rejected when wider."""
    return FO.fixed_width_names(S.drop_files(spark, folder, with_content=False))


def header_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every readable file whose name fits, line 1 with the count-and-name header."""
    return FO.header_stamped(S.drop_files(spark, folder))


def skipped_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Subfolders, temporaries and hidden names the ingest never reads."""
    return FO.skipped_entries(S.drop_files(spark, folder, with_content=False))


def partial_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose listed size differs from the captured bytes."""
    return FO.partial_captures(S.drop_files(spark, folder))


def line_ending_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Line terminators, byte order mark and final break per version."""
    return FO.line_ending_profile(S.drop_files(spark, folder))


def record_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose width is not the 97-character record width."""
    return FO.record_width_check(S.drop_files(spark, folder))


def name_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Names that clash on a case-insensitive, blank-trimming file system."""
    return FO.name_case_collisions(S.drop_files(spark, folder, with_content=False))


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that occur more than once within one version."""
    return FO.repeated_lines(S.drop_files(spark, folder))


def largest_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ten versions with the most lines."""
    return FO.largest_files(S.drop_files(spark, folder))


def daily_ingest_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Versions, lines and bytes per zone and day."""
    return FO.daily_ingest_volume(S.drop_files(spark, folder))


def approx_line_width_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of line widths per zone."""
    return FO.line_width_quantiles(S.drop_files(spark, folder))


# ---- history --------------------------------------------------------------------------------

def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each name numbered in time order, with the change from the one before."""
    return H.version_history(S.drop_files(spark, folder))


def directory_snapshot(spark: SparkSession, folder: str, at_us: int = utc_micros(2026, 5, 1)) -> DataFrame:
    """What each folder held at ``at_us`` (default 2026-05-01 00:00 UTC)."""
    files = S.drop_files(spark, folder, with_content=False)
    return H.listing_at(files, S.fs_events(spark, folder), at_us).select(
        "zone", "file_name", "file_id", "is_dir", "size_bytes", "modified_at")


def file_change_feed(spark: SparkSession, folder: str, t1_us: int = utc_micros(2026, 4, 1),
                     t2_us: int = utc_micros(2026, 4, 15)) -> DataFrame:
    """Entries created, deleted or modified between two listings (default 1 and 15 April 2026)."""
    return H.change_feed(S.drop_files(spark, folder, with_content=False), S.fs_events(spark, folder),
                         t1_us, t2_us)


def arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from a version's write to the watcher's first report of it."""
    return H.arrival_latency(S.drop_files(spark, folder, with_content=False), S.fs_events(spark, folder))


def unchanged_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Modifications on the replaying zone whose bytes equal the previous version's."""
    return H.unchanged_replays(S.drop_files(spark, folder))


def top_versioned_names(spark: SparkSession, folder: str) -> DataFrame:
    """The five most rewritten names per zone."""
    return H.top_versioned_names(S.drop_files(spark, folder, with_content=False))


def vanished_files(spark: SparkSession, folder: str) -> DataFrame:
    """Names seen created that were never captured."""
    return H.vanished_files(S.drop_files(spark, folder, with_content=False), S.fs_events(spark, folder))


# ---- events ---------------------------------------------------------------------------------

def event_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct event with its delivery count."""
    return E.dedupe_events(S.fs_events(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events first delivered more than an hour after they were observed."""
    return E.late_events(S.fs_events(spark, folder), 3600)


def overflow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overflow events and lost file events per zone and day."""
    return E.overflow_report(S.fs_events(spark, folder))


def recreated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Names deleted and created again."""
    return E.recreated_files(S.fs_events(spark, folder))


# ---- remote listings ------------------------------------------------------------------------

def file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of each remote directory's latest listing, unfiltered."""
    return R.latest_listing(S.remote_entries(spark, folder))


def remote_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Entries new, gone or changed between consecutive listings of a directory."""
    return R.change_feed(S.remote_entries(spark, folder))


def remote_stable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Remote files unchanged across a directory's last two listings."""
    return R.stable_files(S.remote_entries(spark, folder))


def remote_dir_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Entry counts, bytes and newest time per directory at its latest listing."""
    return R.dir_usage(S.remote_entries(spark, folder))


def remote_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Remote files to download next, per feed: stable, and not yet stored in this state."""
    return R.fetch_plan(S.remote_entries(spark, folder), S.read_table(spark, folder, "remote_feeds"),
                        S.read_table(spark, folder, "remote_fetches"))


def remote_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Remote outbound files not yet captured in the bank drop folder."""
    return R.pending_files(S.remote_entries(spark, folder), S.drop_files(spark, folder, with_content=False))


# ---- topics read back -----------------------------------------------------------------------

def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic row decoded as UTF-8 with replacement characters, and whether it was valid."""
    return TP.decoded(S.topic_messages(spark, folder))


def topic_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic message, redeliveries removed."""
    return TP.dedupe(S.topic_messages(spark, folder)).select(
        "topic", "topic_partition", "msg_offset", "msg_key", "msg_value", "msg_time")


def header_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Control headers on the requests topic: stated count, name and first record."""
    return TP.header_messages(S.topic_messages(spark, folder))


def header_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Requests-topic records with any header prefix removed."""
    return TP.strip_headers(S.topic_messages(spark, folder))


def file_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per request file key: messages received against the count its header stated."""
    return TP.completeness(S.topic_messages(spark, folder))


def topic_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and keys per topic and day."""
    return TP.volume_daily(S.topic_messages(spark, folder))


def invalid_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value is not valid UTF-8, with the first bad byte."""
    return TP.invalid_payloads(S.topic_messages(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Message spread over topic partitions and each partition's top key."""
    return TP.partition_skew(S.topic_messages(spark, folder))


def approx_distinct_keys_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct file keys per topic and day."""
    return TP.approx_keys_daily(S.topic_messages(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carrying a large share of a topic's messages."""
    return TP.heavy_keys(S.topic_messages(spark, folder))


def file_reassembly(spark: SparkSession, folder: str) -> DataFrame:
    """Files rebuilt from topics, one row per line in order."""
    return TP.reassemble(S.topic_messages(spark, folder))
