"""Remote directory listings: latest runs, changes between runs, stable and pending files.

A listing *run* is one ``listing_id`` of one (host, remote_dir); runs are always keyed by
all three, so an id reused by another directory never mixes two directories.  Runs are ordered by
(listed_at, listing_id).  Run-level facts are computed on one row per run (a partial
aggregate of the entries), so a large directory never puts its entries in one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIR = ["host", "remote_dir"]
ATTRS = ["entry_type", "size_bytes", "modified_at"]


def runs(entries: DataFrame) -> DataFrame:
    """One row per run: host, remote_dir, listing_id, listed_at, and its rank from the newest (1)."""
    r = entries.groupBy(*DIR, "listing_id").agg(F.max("listed_at").alias("listed_at"))
    w = Window.partitionBy(*DIR).orderBy(F.col("listed_at").desc(), F.col("listing_id").desc())
    return r.withColumn("recency", F.row_number().over(w))


RUN = [*DIR, "listing_id"]


def latest_runs(entries: DataFrame) -> DataFrame:
    """(host, remote_dir, listing_id) of each directory's most recent run."""
    return runs(entries).where("recency = 1").select(*RUN)


def latest_listing(entries: DataFrame) -> DataFrame:
    """Every entry of each directory's most recent run, exactly as returned."""
    return entries.join(latest_runs(entries), RUN, "left_semi").select(*RUN, "entry_name", "entry_type")


def _real_entries(entries: DataFrame) -> DataFrame:
    """Entries other than '.' and '..', one row per (run, name)."""
    e = entries.where(~F.col("entry_name").isin(".", ".."))
    return e.groupBy("listing_id", *DIR, "entry_name").agg(
        *[F.first(c).alias(c) for c in ATTRS])


def change_feed(entries: DataFrame) -> DataFrame:
    """NEW, GONE and CHANGED entries between each run and the run before it."""
    r = runs(entries)
    w = Window.partitionBy(*DIR).orderBy("listed_at", "listing_id")
    pairs = r.select(*RUN, F.lag("listing_id").over(w).alias("prev_listing_id")).where(
        F.col("prev_listing_id").isNotNull())
    ent = _real_entries(entries)
    later = ent.join(pairs, RUN)
    earlier = ent.join(pairs.select(*DIR, F.col("listing_id").alias("_next"),
                                    F.col("prev_listing_id").alias("listing_id")), RUN).select(
        *DIR, F.col("_next").alias("listing_id"), "entry_name", *[F.col(c).alias(f"_p_{c}") for c in ATTRS])
    both = later.select(*RUN, "entry_name", *ATTRS, F.lit(True).alias("_in_new")).join(
        earlier.withColumn("_in_old", F.lit(True)), [*RUN, "entry_name"], "full")
    changed = None
    for c in ATTRS:
        diff = ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        changed = diff if changed is None else (changed | diff)
    change = (F.when(F.col("_in_old").isNull(), F.lit("NEW"))
              .when(F.col("_in_new").isNull(), F.lit("GONE"))
              .when(changed, F.lit("CHANGED")))
    return both.select("listing_id", *DIR, "entry_name", change.alias("change")).where(
        F.col("change").isNotNull())


def stable_files(entries: DataFrame) -> DataFrame:
    """Files with equal non-null size and time in each directory's last two runs."""
    r = runs(entries).where("recency <= 2")
    ent = _real_entries(entries).where(F.col("entry_type") == "file").join(
        r.select(*RUN, "recency"), RUN)
    last = ent.where("recency = 1").select(*DIR, "entry_name", "size_bytes", "modified_at")
    prev = ent.where("recency = 2").select(*DIR, "entry_name", F.col("size_bytes").alias("_ps"),
                                           F.col("modified_at").alias("_pm"))
    j = last.join(prev, [*DIR, "entry_name"])
    return j.where(F.col("size_bytes").isNotNull() & F.col("modified_at").isNotNull()
                   & (F.col("size_bytes") == F.col("_ps")) & (F.col("modified_at") == F.col("_pm"))).select(
        *DIR, "entry_name", "size_bytes", "modified_at")


def dir_usage(entries: DataFrame) -> DataFrame:
    """Per directory at its latest run: counts by type, file bytes and newest entry time."""
    latest = latest_runs(entries)
    ent = _real_entries(entries).join(latest, RUN, "left_semi")
    agg = ent.groupBy(*DIR).agg(
        F.count(F.when(F.col("entry_type") == "file", F.lit(1))).alias("files"),
        F.count(F.when(F.col("entry_type") == "dir", F.lit(1))).alias("dirs"),
        F.count(F.when(F.col("entry_type") == "link", F.lit(1))).alias("links"),
        F.sum(F.when(F.col("entry_type") == "file", F.col("size_bytes"))).alias("file_bytes"),
        F.max("modified_at").alias("newest"))
    out = latest.select(*DIR).join(agg, DIR, "left")
    return out.select(*DIR, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ("files", "dirs", "links", "file_bytes")], "newest")


def pending_files(entries: DataFrame, drop_files: DataFrame, remote_dir: str = "/outbound",
                  zone: str = "bank") -> DataFrame:
    """Files in each host's latest ``remote_dir`` run that no captured version in ``zone`` names."""
    e = entries.where(F.col("remote_dir") == remote_dir)
    files = _real_entries(e.join(latest_runs(e), RUN, "left_semi")).where(F.col("entry_type") == "file")
    local = drop_files.where(F.col("zone") == zone).select(F.col("file_name").alias("entry_name")).distinct()
    return files.join(local, "entry_name", "left_anti").select("host", "entry_name", "size_bytes", "modified_at")


def fetch_plan(entries: DataFrame, feeds: DataFrame, fetches: DataFrame) -> DataFrame:
    """Files to download next: complete on the server, fed to a drop folder and not yet stored in this state.

    A file is complete if a directory's last two runs return it as a file with one size and one time.
    """
    last_two = runs(entries).where("recency <= 2").select(*RUN, "recency")
    seen = entries.join(last_two, RUN).groupBy(*DIR, "entry_name").agg(
        F.countDistinct("recency").alias("runs"), F.count(F.lit(1)).alias("rows"),
        *[F.min(c).alias(c) for c in ATTRS], *[F.max(c).alias(f"max_{c}") for c in ATTRS], *[F.count(c).alias(f"n_{c}") for c in ATTRS])
    complete = (F.col("runs") == 2) & (F.col("entry_type") == "file")
    for c in ATTRS:
        complete = complete & (F.col(c) == F.col(f"max_{c}")) & (F.col(f"n_{c}") == F.col("rows"))
    state = [*DIR, "entry_name", "size_bytes", "modified_at"]
    stored = fetches.where(F.col("outcome") == "done").select(*state)
    due = seen.where(complete).select(*state).join(stored, state, "left_anti")
    return due.join(feeds, DIR).select("feed", *DIR, "entry_name", "zone", "size_bytes", "modified_at")
