"""What the drop folders held over time: snapshots, change feeds, version history, latency.

All of these reason about versions of a (zone, file_name) in time order, so they build on
:func:`dropline.operators.versions.version_chain` (skew-safe) or on per-name aggregates.
None of them reads file bytes except through a 32-byte digest computed in the scan task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropline.functions import text as T
from dropline.operators.events import distinct_events
from dropline.operators.versions import delete_times, version_chain

NAME = ["zone", "file_name"]


def with_digest(drop_files: DataFrame) -> DataFrame:
    """Light version columns plus a SHA-256 digest of the bytes (null bytes keep a null digest)."""
    return drop_files.select("file_id", "zone", "file_name", "is_dir", "size_bytes", "modified_at",
                             F.unhex(F.sha2("content", 256)).alias("digest"),
                             F.octet_length("content").alias("_len"))


def _same_bytes(digest: str, prev_digest: str) -> F.Column:
    d, p = F.col(digest), F.col(prev_digest)
    return F.when(d.isNull() & p.isNull(), F.lit(True)).otherwise(F.coalesce(d == p, F.lit(False)))


def version_history(drop_files: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every row with its version number, previous id, size change and whether bytes are unchanged."""
    v = with_digest(drop_files).drop("_len")
    chain = version_chain(v, None, bucket_seconds)
    first = F.col("version_no") == 1
    return chain.select(
        "file_id", "zone", "file_name", "version_no", "prev_file_id",
        F.when(~first, F.col("size_bytes") - F.col("prev_size_bytes")).alias("size_delta"),
        F.when(~first, _same_bytes("digest", "prev_digest")).alias("same_bytes"),
    )


def listing_at(drop_files: DataFrame, events: DataFrame, at_us: int) -> DataFrame:
    """What each folder listed at an instant: latest version per name at or before it, minus deletes.

    The latest version per name is a ``max`` of a (modified_at, file_id, ...) struct: a
    partial aggregate, so a hot name costs one row per task before the shuffle.
    """
    at = F.timestamp_micros(F.lit(at_us))
    rows = drop_files.where(F.col("modified_at") <= at)
    latest = rows.groupBy(*NAME).agg(F.max(F.struct(
        "modified_at", "file_id", "is_dir", "size_bytes")).alias("_v")).select(
        *NAME, F.col("_v.file_id").alias("file_id"), F.col("_v.is_dir").alias("is_dir"),
        F.col("_v.size_bytes").alias("size_bytes"), F.col("_v.modified_at").alias("modified_at"))
    dels = delete_times(events).where(F.col("deleted_at") <= at).groupBy(*NAME).agg(
        F.max("deleted_at").alias("_last_delete"))
    listed = latest.join(dels, NAME, "left")
    return listed.where(F.col("_last_delete").isNull() | (F.col("_last_delete") <= F.col("modified_at"))).drop(
        "_last_delete")


def change_feed(drop_files: DataFrame, events: DataFrame, t1_us: int, t2_us: int) -> DataFrame:
    """Entries created, deleted or modified between the listings at two instants."""
    meta = drop_files.select("file_id", "zone", "file_name", "is_dir", "size_bytes", "modified_at")
    a = listing_at(meta, events, t1_us).select(*NAME, F.col("file_id").alias("before_file_id"),
                                               F.col("size_bytes").alias("_s1"),
                                               F.col("modified_at").alias("_m1"))
    b = listing_at(meta, events, t2_us).select(*NAME, F.col("file_id").alias("after_file_id"),
                                               F.col("size_bytes").alias("_s2"),
                                               F.col("modified_at").alias("_m2"))
    both = a.join(b, NAME, "full")
    kind = (F.when(F.col("before_file_id").isNull(), F.lit("CREATE"))
            .when(F.col("after_file_id").isNull(), F.lit("DELETE"))
            .when(~F.col("_s1").eqNullSafe(F.col("_s2")) | ~F.col("_m1").eqNullSafe(F.col("_m2")),
                  F.lit("MODIFY")))
    return both.select(*NAME, kind.alias("kind"), "before_file_id", "after_file_id").where(
        F.col("kind").isNotNull())


def arrival_latency(drop_files: DataFrame, events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """For each file version, the first create/modify event seen at or after its write and
    before the next version's write, and the delay in milliseconds.

    The interval join is expressed as an as-of lookup: events and versions of a name are
    merged in time order per (name, time bucket) and each event is credited to the latest
    version written at or before it; the per-version minimum follows from a group-by.
    """
    files = drop_files.where(~F.col("is_dir")).select("file_id", "zone", "file_name", "modified_at")
    chain = version_chain(files, None, bucket_seconds).select(
        "file_id", "zone", "file_name", "modified_at", "next_modified_at")
    ev = distinct_events(events.where(F.col("kind").isin("ENTRY_CREATE", "ENTRY_MODIFY")
                                      & F.col("file_name").isNotNull())).select(*NAME, "observed_at")
    owner = _owning_version(chain, ev, bucket_seconds)
    first = owner.groupBy("file_id").agg(F.min("observed_at").alias("first_event_at"))
    out = chain.join(first, "file_id", "left")
    lat = F.floor((F.unix_micros("first_event_at") - F.unix_micros("modified_at")) / F.lit(1000)).cast("long")
    return out.select("file_id", "zone", "file_name", "first_event_at", lat.alias("latency_ms"))


def _owning_version(chain: DataFrame, ev: DataFrame, bucket_seconds: int) -> DataFrame:
    """(file_id, observed_at): each event paired with the version whose interval
    [modified_at, next_modified_at) holds it.

    Each event looks up the latest version of its name written at or before it (ties by
    file_id, whose interval is the non-empty one) and keeps the pair when the event comes
    before that version's successor.  The as-of lookup runs per (name, time bucket): inside
    a bucket, versions and events are merged in time order; across buckets, the latest
    version of earlier buckets is carried forward from one summary row per bucket.
    """
    bucket_us = F.lit(int(bucket_seconds) * 1_000_000)
    vb = chain.withColumn("bucket", F.floor(F.unix_micros("modified_at") / bucket_us))
    eb = ev.withColumn("bucket", F.floor(F.unix_micros("observed_at") / bucket_us))
    # Latest version per (name, bucket), carried forward to later buckets of the same name.
    last_in_bucket = vb.groupBy(*NAME, "bucket").agg(F.max(F.struct(
        "modified_at", "file_id", "next_modified_at")).alias("_last"))
    event_buckets = eb.select(*NAME, "bucket").distinct()
    keys = last_in_bucket.select(*NAME, "bucket", "_last").unionByName(
        event_buckets.withColumn("_last", F.lit(None).cast(last_in_bucket.schema["_last"].dataType)))
    wb = Window.partitionBy(*NAME).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = keys.groupBy(*NAME, "bucket").agg(F.max("_last").alias("_last")).select(
        *NAME, "bucket", F.max("_last").over(wb).alias("_carry"))
    # Inside a bucket: versions (tag 0) sort before events (tag 1) at the same instant,
    # because an event at exactly modified_at belongs to that version.
    rows = vb.select(*NAME, "bucket", F.col("modified_at").alias("_t"), F.lit(0).alias("_tag"),
                     F.struct("modified_at", "file_id", "next_modified_at").alias("_v")).unionByName(
        eb.select(*NAME, "bucket", F.col("observed_at").alias("_t"), F.lit(1).alias("_tag"),
                  F.lit(None).cast(last_in_bucket.schema["_last"].dataType).alias("_v")))
    wl = Window.partitionBy(*NAME, "bucket").orderBy("_t", "_tag").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select(*NAME, "bucket", "_t", "_tag", F.max("_v").over(wl).alias("_local")).where("_tag = 1")
    paired = local.join(carry, [*NAME, "bucket"], "left").select(
        F.col("_t").alias("observed_at"), F.coalesce("_local", "_carry").alias("_v"))
    return paired.where(F.col("_v").isNotNull() & (F.col("_v.next_modified_at").isNull()
                                                   | (F.col("observed_at") < F.col("_v.next_modified_at")))
                        ).select(F.col("_v.file_id").alias("file_id"), "observed_at")


def unchanged_replays(drop_files: DataFrame, zone: str = "transformed", bucket_seconds: int = 3600) -> DataFrame:
    """Versions in the replaying zone whose bytes equal the previous version's."""
    files = drop_files.where((F.col("zone") == zone) & ~F.col("is_dir"))
    light = files.select("file_id", "zone", "file_name", "size_bytes", "modified_at",
                         F.unhex(F.sha2("content", 256)).alias("digest"),
                         T.line_count("content").alias("lines"),
                         F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("bytes"))
    chain = version_chain(light, None, bucket_seconds)
    return chain.where((F.col("version_no") > 1) & _same_bytes("digest", "prev_digest")).select(
        "file_id", "file_name", "prev_file_id", "lines", "bytes")


def top_versioned_names(drop_files: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` names with most versions per zone (ties by name bytes), ranked from 1.

    Counting per name is a partial aggregate; the ranking window then sees one row per
    name, not per version.
    """
    counts = drop_files.groupBy("zone", "file_name").agg(F.count(F.lit(1)).alias("versions"))
    w = Window.partitionBy("zone").orderBy(F.col("versions").desc(), F.col("file_name").cast("binary").asc())
    return counts.select("zone", F.row_number().over(w).cast("int").alias("rank"), "file_name",
                         "versions").where(F.col("rank") <= top)


def vanished_files(drop_files: DataFrame, events: DataFrame) -> DataFrame:
    """Names the watcher saw created that were never captured."""
    ev = distinct_events(events.where(F.col("file_name").isNotNull()))
    per = ev.groupBy(*NAME).agg(
        F.count(F.when(F.col("kind") == "ENTRY_CREATE", F.lit(1))).alias("creates"),
        F.count(F.when(F.col("kind") == "ENTRY_DELETE", F.lit(1))).alias("deletes"),
        F.min("observed_at").alias("first_seen"))
    captured = drop_files.select(*NAME).distinct()
    return per.where(F.col("creates") > 0).join(captured, NAME, "left_anti").select(
        *NAME, F.col("creates").cast("long"), F.col("deletes").cast("long"), "first_seen")
