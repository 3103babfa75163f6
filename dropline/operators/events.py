"""File-system event cleanup: repeated deliveries, late arrivals, overflows, recreations.

A watcher may deliver one event several times.  An *event* is a distinct
(zone, file_name, kind, observed_at); OVERFLOW events carry a null name, and null names
group together.  Grouping on all four keys spreads a hot file's events over many tasks
(its instants differ), and Spark's partial aggregation collapses repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_KEY = ["zone", "file_name", "kind", "observed_at"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct (zone, file_name, kind, observed_at)."""
    return events.select(*EVENT_KEY).distinct()


def dedupe_events(events: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: deliveries, largest event_count, earliest received_at."""
    return events.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("event_count").alias("event_count"),
        F.min("received_at").alias("first_received_at"),
    )


def late_events(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Events whose first delivery came more than ``threshold_seconds`` after observation."""
    first = events.groupBy(*EVENT_KEY).agg(F.min("received_at").alias("received_at"))
    lag_us = F.unix_micros("received_at") - F.unix_micros("observed_at")
    return first.where(lag_us > F.lit(threshold_seconds * 1_000_000)).select(
        *EVENT_KEY, "received_at", F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lateness_s"))


def overflow_report(events: DataFrame) -> DataFrame:
    """Distinct OVERFLOW events and the file events they lost, per zone and UTC day."""
    from dropline.functions.text import utc_day

    ov = events.where(F.col("kind") == "OVERFLOW").select("zone", "kind", "observed_at", "event_count").distinct()
    return ov.groupBy("zone", utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("overflows"), F.sum("event_count").cast("long").alias("lost_events"))


def recreated_files(events: DataFrame) -> DataFrame:
    """Names deleted and created again: creates observed after the name's first delete."""
    ev = distinct_events(events.where(F.col("file_name").isNotNull()))
    per_name = ev.groupBy("zone", "file_name").agg(
        F.min(F.when(F.col("kind") == "ENTRY_DELETE", F.col("observed_at"))).alias("first_delete_at"),
        F.max(F.when(F.col("kind") == "ENTRY_CREATE", F.col("observed_at"))).alias("last_create_at"),
    )
    # A create counts when some delete precedes it, i.e. when it is later than the first delete.
    creates = ev.where(F.col("kind") == "ENTRY_CREATE").join(
        per_name.where(F.col("first_delete_at").isNotNull()).select("zone", "file_name", "first_delete_at"),
        ["zone", "file_name"])
    recre = creates.where(F.col("observed_at") > F.col("first_delete_at")).groupBy("zone", "file_name").agg(
        F.count(F.lit(1)).alias("recreations"))
    return recre.join(per_name, ["zone", "file_name"]).select(
        "zone", "file_name", "recreations", "first_delete_at", "last_create_at")


def publishing_events(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Events that lead to publishing, per route: creates always, modifies on replaying routes.

    ``routes`` is joined as given; pass it through a size check to have it broadcast.
    """
    ev = distinct_events(events.where(F.col("file_name").isNotNull()))
    joined = ev.join(routes.select("route", "zone", "replay_on_modify"), "zone")
    keep = (F.col("kind") == "ENTRY_CREATE") | ((F.col("kind") == "ENTRY_MODIFY") & F.col("replay_on_modify"))
    return joined.where(keep).select("route", "zone", "file_name", "kind", "observed_at")
