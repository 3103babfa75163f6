"""Continuous monitors over the event feed and the topics.

* :func:`event_dedupe_stream` keeps the first delivery of each file-system event: a
  streaming aggregation holds, per event, the earliest delivery seen so far in
  checkpointed state, so a repeat days later finds its event and cannot change it.
* :func:`topic_dedupe_stream` drops redelivered messages with streaming ``dropDuplicates``
  on (topic, partition, offset).
* :func:`topic_window_counts_stream` counts deduplicated messages in ten-minute tumbling
  windows and :func:`completeness_stream` tracks header counts per file key; both run in
  update mode and write only the keys a batch changed.

Nothing here uses a watermark to drop data: late rows must still be counted, so state is
kept for every key.  On a cluster the RocksDB state store keeps that state off the heap.

Outputs go to ``batch_id=<n>`` folders that a retried batch overwrites; update-mode outputs
are read back as the latest row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators import records as R
from dropline.operators import topics as TP
from dropline.operators.events import EVENT_KEY
from dropline.session import checkpoint_root
from dropline.streaming.ingest import _read_output, _write_batch


def _run(df: DataFrame, out: str, mode: str, available_now: bool = True):
    checkpoint_root(df.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, os.path.join(out, "rows"), batch_id)

    q = (df.writeStream.outputMode(mode).foreachBatch(write)
         .option("checkpointLocation", os.path.join(out, "checkpoint")))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """Latest written row per key from an update-mode output (highest batch_id wins).

    A ``max_by`` aggregate, so each task keeps one row per key before the shuffle.
    """
    values = [c for c in rows.columns if c not in key and c != "batch_id"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*key, *[F.col("_row")[c].alias(c) for c in values])


EVENT_OUT = "zone string, file_name string, kind string, observed_at timestamp, event_count int, received_at timestamp"


def event_dedupe_stream(events: DataFrame, out: str):
    """Start the first-delivery filter over a stream of fs_events rows; returns the query.

    Per event, ``min_by`` keeps the delivery with the earliest received_at; update mode
    writes only the events a batch touched, and :func:`first_deliveries` reads the result.
    """
    first = events.groupBy(*EVENT_KEY).agg(
        F.min_by(F.struct("event_count", "received_at"), F.col("received_at")).alias("_first"))
    shaped = first.select(*EVENT_KEY, F.col("_first.event_count").alias("event_count"),
                          F.col("_first.received_at").alias("received_at"))
    return _run(shaped, out, "update")


def first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """One row per event from :func:`event_dedupe_stream`'s output (null names group together)."""
    return latest_per_key(read_rows(spark, out, EVENT_OUT), list(EVENT_KEY)).select(
        *EVENT_KEY, "event_count", "received_at")


def topic_dedupe_stream(messages: DataFrame, out: str):
    """Start redelivery removal over a stream of topic_messages rows; returns the query."""
    return _run(messages.dropDuplicates(TP.MSG_ID), out, "append")


def topic_window_counts_stream(messages: DataFrame, out: str, minutes: int = 10):
    """Start ten-minute window counts (messages, bytes) per topic, redeliveries counted once."""
    m = messages.dropDuplicates(TP.MSG_ID)
    counts = m.groupBy("topic", F.window("msg_time", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("msg_value")).cast("long").alias("bytes"))
    shaped = counts.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "messages", "bytes")
    return _run(shaped, out, "update")


def completeness_stream(messages: DataFrame, out: str, topic: str = "requests"):
    """Start per-key header/received tracking on the requests topic."""
    m = messages.where((F.col("topic") == topic) & F.col("msg_key").isNotNull()).dropDuplicates(TP.MSG_ID)
    is_header, digits, _, _ = TP._header_parts(TP.decode_utf8("msg_value"))
    per = m.select("msg_key", is_header.alias("_h"), digits.alias("_d")).groupBy("msg_key").agg(
        F.count(F.when(F.col("_h"), F.lit(1))).alias("headers"),
        F.sum(F.when(F.col("_h"), F.col("_d").cast("decimal(38,0)"))).cast("long").alias("stated"),
        F.count(F.lit(1)).alias("received"))
    return _run(per, out, "update")


def read_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return _read_output(spark, os.path.join(out, "rows"), schema + ", batch_id long")


def completeness_result(rows: DataFrame) -> DataFrame:
    """Shape the latest per-key counts like the batch completeness check."""
    per = latest_per_key(rows, ["msg_key"])
    status = (F.when(F.col("headers") == 0, F.lit("no_header"))
              .when(F.col("received") == F.col("stated"), F.lit("complete"))
              .when(F.col("received") < F.col("stated"), F.lit("short"))
              .otherwise(F.lit("over")))
    return per.select(TP.decode_utf8("msg_key").alias("file_key"), "headers",
                      F.coalesce(F.col("stated"), F.lit(0)).cast("long").alias("stated"), "received",
                      status.alias("status"))


OVERDUE_STATE = "reference string, sent_at timestamp, answered_at timestamp, newest timestamp"


def overdue_requests_stream(exchange: DataFrame, out: str):
    """Start tracking when each payment request was sent and first answered, over a stream of bank_exchange rows.

    The state of a reference is three times that only move in one direction, so messages may arrive in any
    order and more than once.  Messages without a reference share one row, which only tells the newest time.
    """
    when = lambda topic: F.min(F.when(F.col("topic") == topic, F.col("msg_time")))
    per = exchange.select(R.reference().alias("reference"), "topic", "msg_time").groupBy("reference").agg(
        when(R.REQUESTS).alias("sent_at"), when(R.RESPONSES).alias("answered_at"), F.max("msg_time").alias("newest"))
    return _run(per, out, "update")


def overdue_requests(rows: DataFrame, hours: int = 24) -> DataFrame:
    """(reference, sent_at) of requests that no answer reached within ``hours``, judged at the newest message's time.

    An answer that arrives later but bears an early enough time takes its request off the list.
    """
    per = latest_per_key(rows, ["reference"])
    due = F.col("sent_at") + F.make_dt_interval(hours=F.lit(hours))
    open_ = F.col("answered_at").isNull() | (F.col("answered_at") > due)
    now = rows.agg(F.max("newest")).first()[0]
    return per.where(F.col("reference").isNotNull() & open_ & (due <= F.lit(now).cast("timestamp"))).select("reference", "sent_at")
