"""Version chains: order each name's captured versions in time and link neighbours.

Many jobs need, per captured version of a (zone, file_name): its position, the version
before it, the next version's time, and whether a delete event fell between the previous
version and this one (which makes the version a *creation* again).

A plain ``Window.partitionBy(zone, file_name)`` would send every version of a name to one
task.  In the drop folders one name (a daily batch file rewritten all day) can hold a large
share of all versions, so the chain is built as a two-level prefix scan instead:

1. versions and delete events are cut into time buckets per name (``bucket_seconds``);
2. one row per (name, bucket) carries the bucket's count, first and last version and
   latest delete - a partial aggregate that is tiny next to the versions;
3. a window over those bucket rows gives every bucket what came before it (counts,
   latest version, latest delete) and the first version after it;
4. a window per (name, bucket) finishes the job locally and falls back to the carried
   values at bucket edges.

Only light columns take part: callers pass no file bytes, so shuffles move a few dozen
bytes per version.  The result is exact for any bucket width; the width only bounds how
many rows one task sees for a hot name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropline.operators.events import distinct_events

KEY = ["zone", "file_name"]
DEFAULT_BUCKET_SECONDS = 3600


def delete_times(events: DataFrame) -> DataFrame:
    """Distinct ENTRY_DELETE events as (zone, file_name, deleted_at)."""
    return (
        distinct_events(events.where((F.col("kind") == "ENTRY_DELETE") & F.col("file_name").isNotNull()))
        .select("zone", "file_name", F.col("observed_at").alias("deleted_at"))
    )


def version_chain(versions: DataFrame, deletes: DataFrame | None = None,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Link each version to its neighbours within its (zone, file_name).

    ``versions`` needs zone, file_name, file_id, modified_at and may carry size_bytes and
    digest (any light columns are kept).  ``deletes`` is (zone, file_name, deleted_at), as
    from :func:`delete_times`.  Versions are ordered by (modified_at, file_id).

    Adds: version_no, prev_file_id, prev_modified_at, prev_size_bytes, prev_digest,
    next_modified_at, last_delete_at (latest delete at or before this version) and
    is_creation (first version, or a delete observed after the previous version's
    modified_at and not after its own).
    """
    has_size = "size_bytes" in versions.columns
    has_digest = "digest" in versions.columns
    bucket_us = F.lit(int(bucket_seconds) * 1_000_000)

    def bucket_of(ts):
        return F.floor(F.unix_micros(ts) / bucket_us)

    order_fields = [F.col("modified_at"), F.col("file_id"),
                    (F.col("size_bytes") if has_size else F.lit(None).cast("long")).alias("size_bytes"),
                    (F.col("digest") if has_digest else F.lit(None).cast("binary")).alias("digest")]
    ver = versions.withColumn("bucket", bucket_of(F.col("modified_at"))).withColumn(
        "_v", F.struct(*order_fields))

    # 2. per (name, bucket) summaries
    vb = ver.groupBy(*KEY, "bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_first"), F.max("_v").alias("_last"))
    if deletes is not None:
        d = deletes.select(*KEY, F.col("deleted_at")).withColumn("bucket", bucket_of(F.col("deleted_at")))
        db = d.groupBy(*KEY, "bucket").agg(F.max("deleted_at").alias("_del"))
        buckets = vb.join(db, [*KEY, "bucket"], "full")
    else:
        d = None
        buckets = vb.withColumn("_del", F.lit(None).cast("timestamp"))

    # 3. carry values across buckets (rows here are per name and bucket, not per version)
    wb = Window.partitionBy(*KEY).orderBy("bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    after = wb.rowsBetween(1, Window.unboundedFollowing)
    carry = buckets.select(
        *KEY, "bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.max("_last").over(before).alias("_last_before"),
        F.max("_del").over(before).alias("_del_before"),
        F.min("_first").over(after).alias("_first_after"),
    )

    # 4. local scan per (name, bucket): versions and deletes interleaved by time; a delete
    # at the same instant as a version sorts first, since "not after its own" includes it.
    # Version rows carry their own columns through, so no join back to the input is needed.
    extra = [c for c in versions.columns if c not in ("zone", "file_name")]
    v_type = ver.schema["_v"].dataType
    rows = ver.select(*KEY, "bucket", F.col("modified_at").alias("_t"), F.lit(1).alias("_tag"),
                      F.col("file_id").alias("_fid"), "_v", *extra)
    if d is not None:
        nulls = [F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in extra]
        rows = rows.unionByName(d.select(*KEY, "bucket", F.col("deleted_at").alias("_t"),
                                         F.lit(0).alias("_tag"), F.lit(None).cast("long").alias("_fid"),
                                         F.lit(None).cast(v_type).alias("_v"), *nulls))
    wl = Window.partitionBy(*KEY, "bucket").orderBy("_t", "_tag", "_fid")
    upto_prev = wl.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = wl.rowsBetween(1, Window.unboundedFollowing)
    is_version = F.col("_tag") == 1
    local = rows.select(
        *KEY, "bucket", "_tag", *extra,
        F.max(F.when(is_version, F.col("_v"))).over(upto_prev).alias("_prev_local"),
        F.count(F.when(is_version, F.lit(1))).over(upto_here).alias("_no_local"),
        F.max(F.when(~is_version, F.col("_t"))).over(upto_here).alias("_del_local"),
        F.min(F.when(is_version, F.col("_v"))).over(following).alias("_next_local"),
    ).where(is_version).drop("_tag")

    linked = local.join(carry, [*KEY, "bucket"], "left")
    prev = F.coalesce(F.col("_prev_local"), F.col("_last_before"))
    nxt = F.coalesce(F.col("_next_local"), F.col("_first_after"))
    last_del = F.greatest(F.col("_del_local"), F.col("_del_before"))
    return linked.select(
        *versions.columns,
        (F.col("_n_before") + F.col("_no_local")).cast("int").alias("version_no"),
        prev.getField("file_id").alias("prev_file_id"),
        prev.getField("modified_at").alias("prev_modified_at"),
        prev.getField("size_bytes").alias("prev_size_bytes"),
        prev.getField("digest").alias("prev_digest"),
        nxt.getField("modified_at").alias("next_modified_at"),
        last_del.alias("last_delete_at"),
        (prev.isNull() | (last_del.isNotNull() & (last_del > prev.getField("modified_at")))).alias("is_creation"),
    )
