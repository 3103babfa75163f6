"""Continuous ingest: captured file versions arrive as a stream and are published per route.

Each route runs as its own streaming query with its own checkpoint, so two routes watching
one folder keep separate progress.  Every micro-batch goes through ``foreachBatch``:

1. the batch's versions are reduced to light facts (ids, names, times, line count, UTF-8
   validity) counted from the bytes actually read - never from a second read;
2. creation and replay decisions are made for the whole known history of the batch's names,
   from a log of light version rows partitioned by name bucket, and the delete events of
   those names, read anew for each batch;
3. an earlier version may turn out to be decided wrongly, because a version written before it
   or a delete event arrived late.  It is decided again: its lines are taken back, or read
   again from the captured table and published;
4. messages, rejects, audit rows and new log rows are written under ``batch_id=<n>`` folders.

Every write replaces its own ``batch_id`` folder as a whole, so a batch that Spark retries
after a failure rewrites its output instead of duplicating it, also when its input has changed
since, and a restart resumes from the checkpoint with nothing lost or repeated.  Reading the
outputs back gives the same rows as the batch job in :mod:`dropline.plans.routes`.  A sink
receives corrections as further messages; what it has taken it keeps.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators import messages as M
from dropline.plans import ingest as I
from dropline.session import checkpoint_root
from dropline.sources import tables as S
from dropline.streaming.sources import capture_stream

# The version log is partitioned by a hash of (zone, file_name) into this many buckets, so a
# batch reads its own names' buckets only.
NAME_BUCKETS = 256
LOG = ("file_id long, zone string, file_name string, modified_at timestamp, size_bytes long, line_count long, "
       "valid_utf8 boolean, change_kind string, created boolean, name_bucket int, batch_id long")
LOG_COLUMNS = ["zone", "file_name", "modified_at", "size_bytes", "line_count", "valid_utf8", "change_kind", "created"]


def name_bucket() -> "F.Column":
    return F.pmod(F.xxhash64("zone", "file_name"), F.lit(NAME_BUCKETS)).cast("int")


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace all that ``path`` holds of this batch (idempotent under retries)."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(path, f"batch_id={int(batch_id)}"))


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written so far under ``path``; empty with ``schema`` when nothing was written."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class RouteStream:
    """One route's continuous ingest (or every route's, with ``route=None``), with outputs and
    checkpoint under ``out``.

    ``events`` is the ``fs_events`` table or a function that opens it, called for every batch so
    that later events count (``None`` decides without delete events).  ``routes`` is the routes
    table; only the row named ``route`` is used.  ``captured`` opens the table of captured files,
    from which a version is read again if a late event makes it a creation.  With
    ``lines=False`` only audit and rejects are written.
    """

    def __init__(self, spark: SparkSession, route: str | None, routes: DataFrame, events: DataFrame | Callable[[], DataFrame] | None,
                 out: str, sink=None, bucket_seconds: int = 3600, start_us: int | None = None,
                 topic: str | None = None, checkpoint: str | None = None,
                 captured: Callable[[], DataFrame] | None = None, lines: bool = True):
        self.spark = spark
        self.route = route
        self.routes = routes if route is None else routes.where(F.col("route") == route)
        if topic is not None:
            self.routes = self.routes.withColumn("topic", F.lit(topic))
        self.checkpoint = checkpoint
        self.events = events if events is None or callable(events) else lambda: events
        self.captured = captured
        self.lines = lines
        self.out = out
        self.sink = sink
        self.bucket_seconds = bucket_seconds
        checkpoint_root(spark)
        # Routes are configuration: checked and collected once per stream, not per batch.
        self.checked_routes, self.zones = I.checked_routes(self.routes)
        self.start_us = self._watcher_start(start_us)

    def _watcher_start(self, start_us: int | None) -> int | None:
        """The watcher's start time: saved at first start, read back on every restart.

        Versions written at or before it were already in the folder when the watcher began,
        so they are kept in the version history but never published, before or after a
        restart (the original watcher ignored files present at start-up).
        """
        path = self.path("watcher_start")
        saved = _read_output(self.spark, path, "start_us long")
        rows = saved.collect()
        if rows:
            return rows[0]["start_us"]
        if start_us is None:
            return None
        self.spark.createDataFrame([(int(start_us),)], "start_us long").coalesce(1).write.parquet(path)
        return int(start_us)

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _new_deletes(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Names with a delete event that reached the table after the batch before this one read it."""
        seen = _read_output(self.spark, self.path("events_read"), "received_at timestamp, batch_id long")
        last = seen.where(F.col("batch_id") < int(batch_id)).agg(F.max("received_at")).first()[0]
        _write_batch(events.agg(F.max("received_at").alias("received_at")), self.path("events_read"), batch_id)
        late = (F.col("kind") == "ENTRY_DELETE") & F.col("file_name").isNotNull()
        return events.where(late & (F.col("received_at") > F.lit(last)) if last else F.lit(False)).select("zone", "file_name").distinct()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read more than once (facts, lines): keep its rows for the batch's
        # duration, spread over the cores when the source gave few splits.
        # Rows without an id only say that delete events arrived.
        files = S.spread(batch.where(F.col("file_id").isNotNull() & I.in_zones(self.zones)), "file_id").persist()
        now = I.file_facts(files).persist()
        try:
            events = self.events() if self.events else None
            names = now.select("zone", "file_name").distinct()
            if events is not None:
                names = names.union(self._new_deletes(events, batch_id)).distinct()
            names = names.withColumn("name_bucket", name_bucket()).checkpoint(eager=True)
            touched = [r[0] for r in names.select("name_bucket").distinct().collect()]
            earlier = _read_output(self.spark, self.path("versions"), LOG) \
                .where((F.col("batch_id") < int(batch_id)) & F.col("name_bucket").isin(touched)) \
                .join(names.select("zone", "file_name"), ["zone", "file_name"], "left_semi") \
                .groupBy("file_id").agg(F.max_by(F.struct(*LOG_COLUMNS), "batch_id").alias("v")).select("file_id", "v.*")
            earlier = earlier.join(now.select("file_id"), "file_id", "left_anti").checkpoint(eager=True)
            if events is not None:
                events = events.join(names.select("zone", "file_name"), ["zone", "file_name"], "left_semi")
            history = now.unionByName(earlier.drop("created"))
            # New versions, and earlier ones that are now seen differently.
            decided = I.decide(history, events, self.checked_routes, self.bucket_seconds) \
                .join(earlier.select("file_id", "created"), "file_id", "left") \
                .where(F.col("created").isNull() | (F.col("created") != (F.col("kind") == "CREATE"))).checkpoint(eager=True)
            facts = decided
            if self.start_us is not None:
                facts = decided.where(F.col("modified_at") > F.timestamp_micros(F.lit(self.start_us)))
            revised = facts.where(F.col("created").isNotNull())
            _write_batch(I.rejects(facts.where(F.col("created").isNull())), self.path("rejects"), batch_id)
            _write_batch(I.audit(facts), self.path("audit"), batch_id)
            _write_batch(revised.where(~F.col("publishes")).select("topic", "file_id"), self.path("retracted"), batch_id)
            if self.lines:
                self._publish(files, facts, revised, batch_id)
            kinds = decided.select("file_id", (F.col("kind") == "CREATE").alias("created")).distinct()
            seen = history.join(kinds, "file_id").withColumn("name_bucket", name_bucket())
            _write_batch(seen.repartition("name_bucket"), self.path("versions"), batch_id, ("name_bucket",))
        finally:
            now.unpersist()
            files.unpersist()

    def _publish(self, files: DataFrame, facts: DataFrame, revised: DataFrame, batch_id: int) -> None:
        """Write the lines of the batch's published versions and of earlier ones that must be published after all."""
        late = revised.where("publishes").select("file_id").distinct()
        if self.captured is not None and not late.isEmpty():
            again = self.captured().join(late, "file_id", "left_semi")
            files = files.select("file_id", "is_dir", "content").unionByName(again.select("file_id", "is_dir", "content"))
        lines = I.published_lines(files, facts, facts_stored=True)
        msgs = (lines.select("topic", "file_id", "file_name", "line_no", "value") if self.route is None
                else I.route_messages(lines, self.route))
        _write_batch(M.in_file_order(msgs), self.path("messages"), batch_id, ("topic",))
        if self.sink is not None:
            self.sink.write(M.in_file_order(M.to_messages(lines)), batch_id)

    def start(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None):
        writer = (source.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint or self.path("checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        return writer.start()

    def messages(self) -> DataFrame:
        """All lines published so far, without those taken back."""
        lines = _read_output(self.spark, self.path("messages"),
                             "file_id long, file_name string, line_no long, value string, topic string, batch_id long")
        back = _read_output(self.spark, self.path("retracted"), "topic string, file_id long, batch_id long") \
            .groupBy("topic", "file_id").agg(F.max("batch_id").alias("taken_back"))
        return lines.join(back, ["topic", "file_id"], "left").where(F.col("taken_back").isNull() | (F.col("batch_id") > F.col("taken_back"))) \
            .select("topic", "file_id", "file_name", "line_no", "value")

    def audit(self) -> DataFrame:
        """One row per route and version: the latest decision."""
        columns = ["file_name", "kind", "line_count", "published"]
        rows = _read_output(self.spark, self.path("audit"),
                            "route string, file_id long, file_name string, kind string, line_count long, "
                            "published long, batch_id long")
        return rows.groupBy("route", "file_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("v")).select("route", "file_id", "v.*")

    def rejects(self) -> DataFrame:
        return _read_output(self.spark, self.path("rejects"),
                            "route string, file_id long, file_name string, reason string, batch_id long"
                            ).drop("batch_id")


def table_stream(spark: SparkSession, folder: str, route: str | None, routes: DataFrame, out: str, **options) -> RouteStream:
    """A route stream over the tables of ``folder``, which are opened again for every batch."""
    return RouteStream(spark, route, routes, lambda: S.all_fs_events(spark, folder), out,
                       captured=lambda: S.all_drop_files(spark, folder), **options)


def start_route_streams(spark: SparkSession, folder: str, outs: dict[str, str],
                        max_files_per_trigger: int | None = None, sink=None) -> list[tuple[RouteStream, object]]:
    """Start one streaming query per route (``outs`` maps route to its output folder).

    The queries run side by side, each with its own checkpoint, over one shared source.
    """
    routes = S.ingest_routes(spark, folder)
    started = []
    for route, out in outs.items():
        rs = table_stream(spark, folder, route, routes, out, sink=sink)
        started.append((rs, rs.start(capture_stream(spark, folder, max_files_per_trigger))))
    return started


def run_route_stream(spark: SparkSession, folder: str, route: str, out: str,
                     max_files_per_trigger: int | None = None, sink=None) -> RouteStream:
    """Run one route over ``folder``'s drop_files stream until all available rows are in."""
    [(rs, query)] = start_route_streams(spark, folder, {route: out}, max_files_per_trigger, sink)
    query.awaitTermination()
    return rs
