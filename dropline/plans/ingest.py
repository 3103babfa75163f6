"""The ingest job: captured file versions to routed, numbered, stamped messages.

Routes come from the ``ingest_routes`` table (route, zone, topic, stamp_header,
replay_on_modify, name_width, charset).  For every route and every version captured in its
zone the job decides:

* eligibility - files only; hidden names (leading '_' or '.') and '._COPYING_' temporaries
  are never read;
* kind - CREATE for the first version of a name, or the first after a delete event;
  MODIFY otherwise;
* whether the route publishes it - creations always, modifications on replaying routes;
* rejects - a name wider than ``name_width`` UTF-16 units ('name_too_long') or bytes that
  are not UTF-8 ('invalid_utf8'); a rejected file is quarantined, the rest go on.

The decision uses light columns only: metadata (:func:`meta_facts`) when only lines are
wanted, plus a line count and a validity flag computed from the bytes in the scan task
(:func:`file_facts`) for audit and rejects.  Lines come from one pass over the bytes of the
published versions, turned into lines with ``posexplode``: each file's lines are produced
by one task, in file order, with no shuffle and no window, and the header's line count is
the size of the split array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropline.functions import text as T
from dropline.operators.joins import checked_broadcast
from dropline.operators.versions import delete_times, version_chain

# A routes table is configuration; beyond this many rows it is not treated as small.
MAX_ROUTES = 10_000
ROUTE_COLUMNS = ["route", "zone", "topic", "stamp_header", "replay_on_modify", "name_width", "charset"]


def small_routes(routes: DataFrame) -> DataFrame:
    """The routes table, broadcast after checking it is a small configuration table."""
    return checked_broadcast(routes.select(*ROUTE_COLUMNS), MAX_ROUTES, materialize=False)


def checked_routes(routes: DataFrame) -> tuple[DataFrame, list[str] | None]:
    """(routes ready to join, zones they watch) from one bounded read of the routes table.

    The zones prune the drop_files scan to the folders that have a route (see
    :func:`in_zones`).  The routes are broadcast only when the read proved they are a small
    table; otherwise they join by shuffle like any other table, and the zones are None: the
    join alone then leaves out files without a route.
    """
    rows = routes.select("zone").limit(MAX_ROUTES + 1).collect()
    chosen = routes.select(*ROUTE_COLUMNS)
    if len(rows) > MAX_ROUTES:
        return chosen, None
    return F.broadcast(chosen), sorted({r["zone"] for r in rows})


def in_zones(zones: list[str] | None) -> Column:
    """Whether a file lies in one of the watched zones; every file may when they are not listed."""
    return F.lit(True) if zones is None else F.col("zone").isin(zones)


def _observed_kind(df: DataFrame) -> Column:
    """CREATE/MODIFY when the source observed it (a folder watcher), else null."""
    return (F.col("change_kind") if "change_kind" in df.columns else F.lit(None)).cast("string").alias("change_kind")


def file_facts(drop_files: DataFrame) -> DataFrame:
    """Light per-version columns, with line count and UTF-8 validity computed from the bytes.

    The bytes are reduced to two numbers in the scan's own task, so nothing heavy is
    shuffled by the jobs that follow.
    """
    valid = T.is_valid_utf8(T.content_or_empty("content"))
    return drop_files.where(~F.col("is_dir")).select(
        "file_id", "zone", "file_name", "modified_at", "size_bytes",
        F.when(valid, T.line_count("content")).alias("line_count"),
        valid.alias("valid_utf8"), _observed_kind(drop_files),
    )


def meta_facts(drop_files_meta: DataFrame) -> DataFrame:
    """Version facts from metadata alone (no bytes read): line count and validity unknown.

    Enough to decide what a route publishes - creations, eligibility and name width; the
    UTF-8 check then happens in the single pass that splits the published files into lines.
    """
    return drop_files_meta.where(~F.col("is_dir")).select(
        "file_id", "zone", "file_name", "modified_at", "size_bytes",
        F.lit(None).cast("long").alias("line_count"), F.lit(None).cast("boolean").alias("valid_utf8"),
        _observed_kind(drop_files_meta))


def route_facts(drop_files: DataFrame, events: DataFrame | None, routes: DataFrame,
                bucket_seconds: int = 3600) -> DataFrame:
    """One row per (route, version captured in the route's zone) with the publish decision.

    ``events`` supplies delete events for creation detection; with ``None`` every version
    after the first of its name counts as a modification.  ``routes`` is joined as given
    (see :func:`checked_routes`).
    """
    return decide(file_facts(drop_files), events, routes, bucket_seconds)


def decide(facts: DataFrame, events: DataFrame | None, routes: DataFrame,
           bucket_seconds: int = 3600) -> DataFrame:
    """Publish decisions from light version facts (as made by :func:`file_facts`).

    A creation is inferred from the version chain and delete events, unless the source
    observed the change itself (``change_kind``), which then decides.
    """
    deletes = delete_times(events) if events is not None else None
    if "change_kind" not in facts.columns:
        facts = facts.withColumn("change_kind", F.lit(None).cast("string"))
    chain = version_chain(facts, deletes, bucket_seconds)
    chain = chain.withColumn("is_creation", F.coalesce(F.col("change_kind") == "CREATE", F.col("is_creation")))
    routed = chain.join(routes.select(*ROUTE_COLUMNS), "zone")
    kind = F.when(F.col("is_creation"), F.lit("CREATE")).otherwise(F.lit("MODIFY"))
    units = T.utf16_width(F.col("file_name"))
    reject = (F.when(units > F.col("name_width"), F.lit("name_too_long"))
              .when(~F.col("valid_utf8"), F.lit("invalid_utf8")))
    publishes = F.col("is_creation") | F.col("replay_on_modify")
    out = routed.select(
        "route", "topic", "zone", "file_id", "file_name", "modified_at", "size_bytes",
        kind.alias("kind"), "stamp_header", "replay_on_modify", "name_width", "charset",
        "line_count", "valid_utf8", units.alias("name_units"),
        (~T.hidden_or_temporary("file_name")).alias("eligible"),
        reject.alias("reject_reason"), publishes.alias("publishes"),
    )
    return out.withColumn(
        "published",
        F.when(F.col("publishes") & F.col("reject_reason").isNull(), F.col("line_count")).otherwise(F.lit(0))
        .cast("long"))


def audit(facts: DataFrame) -> DataFrame:
    """Audit rows: every eligible routed version with its line count and messages published."""
    return facts.where("eligible").select("route", "file_id", "file_name", "kind", "line_count", "published")


def rejects(facts: DataFrame) -> DataFrame:
    """Eligible routed versions that fail a check, whether or not the route would publish them."""
    return facts.where(F.col("eligible") & F.col("reject_reason").isNotNull()).select(
        "route", "file_id", "file_name", F.col("reject_reason").alias("reason"))


def to_publish(facts: DataFrame) -> DataFrame:
    """Route decisions for the versions that are published (eligible, wanted, accepted)."""
    return facts.where(F.col("eligible") & F.col("publishes") & F.col("reject_reason").isNull())


def explode_lines(with_content: DataFrame, keep: list[str]) -> DataFrame:
    """One row per line of each row's ``content``: ``keep`` columns, line_no, line, n_lines.

    ``posexplode`` numbers lines inside the task that holds the file, so numbering needs
    no shuffle and cannot depend on how files are spread over tasks.
    """
    body = T.split_lines(T.body_text("content"))
    arrays = with_content.select(*keep, body.alias("_arr")).withColumn(
        "n_lines", F.size("_arr").cast("long"))
    lines = T.explode_lines(arrays, [*keep, "n_lines"], F.col("_arr"), value="line")
    return lines.select(*keep, "n_lines", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def stamped_value(stamp_col: str = "stamp_header", width_col: str = "name_width") -> Column:
    """Line 1 of a stamped route gets 'H' + count + '|' + padded name + '##' as prefix."""
    padded = T.pad_to_width(F.col("file_name"), T.utf16_width(F.col("file_name")), F.col(width_col))
    header = T.header_prefix(F.col("n_lines"), padded)
    return F.when(F.col(stamp_col) & (F.col("line_no") == 1), F.concat(header, F.col("line"))).otherwise(
        F.col("line"))


def published_lines(drop_files: DataFrame, facts: DataFrame, facts_stored: bool = False) -> DataFrame:
    """Lines of every published (route, version), header applied on stamped routes.

    ``facts`` may come from :func:`meta_facts` (no bytes read yet): files whose bytes are
    not UTF-8 are dropped here, in the same pass that splits the others.  The decisions are
    checkpointed (unless ``facts_stored`` says they already are) and counted, then broadcast
    to the scan of the bytes when small enough.
    Columns: route, topic, file_id, file_name, modified_at, line_no, value.
    """
    chosen = to_publish(facts).select("file_id", "route", "topic", "file_name", "modified_at",
                                      "stamp_header", "name_width")
    bytes_side = drop_files.where(~F.col("is_dir") & T.is_valid_utf8(T.content_or_empty("content"))).select(
        "file_id", "content")
    joined = bytes_side.join(checked_broadcast(chosen, materialize=not facts_stored), "file_id")
    lines = explode_lines(joined, ["route", "topic", "file_id", "file_name", "modified_at",
                                   "stamp_header", "name_width"])
    return lines.select("route", "topic", "file_id", "file_name", "modified_at", "line_no",
                        stamped_value().alias("value"))


def route_messages(lines: DataFrame, route: str) -> DataFrame:
    """One route's messages as published: topic, file_id, file_name, line_no, value."""
    return lines.where(F.col("route") == route).select("topic", "file_id", "file_name", "line_no", "value")
