"""Per-file and per-line operators over captured drop-folder versions.

All of these work row-locally on ``drop_files``: a version's bytes live in one row, so
splitting, counting and profiling happen inside the scan's task.  Only the reports that
group across files (name collisions, repeated lines, quantiles, daily volumes) shuffle,
and they shuffle small aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropline.functions import text as T


def files_only(drop_files: DataFrame) -> DataFrame:
    return drop_files.where(~F.col("is_dir"))


def valid_files(drop_files: DataFrame) -> DataFrame:
    """File versions whose bytes are well-formed UTF-8 (the only ones that have lines)."""
    return files_only(drop_files).where(T.is_valid_utf8("content"))


def numbered_lines(drop_files: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """(keep..., line_no, value): every line of every valid file version, numbered from 1."""
    body = T.split_lines(T.body_text("content"))
    return (T.explode_lines(valid_files(drop_files), keep, body)
            .select(*keep, (F.col("_pos") + 1).cast("long").alias("line_no"), "value"))


def scanned_lines(drop_files: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """(keep..., value): every line of every valid file version, in no particular order."""
    body = T.split_lines(T.body_text("content"))
    return T.explode_lines(valid_files(drop_files), keep, body).select(*keep, "value")


def line_counts(drop_files: DataFrame) -> DataFrame:
    """(file_id, zone, file_name, line_count) for every file version; bytes need not be UTF-8."""
    return files_only(drop_files).select("file_id", "zone", "file_name",
                                         T.line_count("content").alias("line_count"))


def fixed_width_names(drop_files: DataFrame, size: int = T.HEADER_NAME_WIDTH) -> DataFrame:
    """Distinct file names with their UTF-16 width, padded form and whether they fit."""
    names = files_only(drop_files).select("file_name").distinct()
    width = T.utf16_width("file_name")
    return names.select("file_name", width.alias("width"),
                        T.pad_to_width("file_name", width, size).alias("padded"),
                        (width <= F.lit(size)).alias("fits"))


def header_stamped(drop_files: DataFrame, size: int = T.HEADER_NAME_WIDTH) -> DataFrame:
    """Lines with the count-and-name header on line 1 of every file whose name fits."""
    body = T.split_lines(T.body_text("content"))
    width = T.utf16_width("file_name")
    src = valid_files(drop_files).where(width <= F.lit(size))
    rows = src.select("file_id", T.pad_to_width("file_name", width, size).alias("_padded"),
                      body.alias("_arr")).withColumn("_n", F.size("_arr"))
    rows = T.explode_lines(rows, ["file_id", "_padded", "_n"], F.col("_arr"), value="_line")
    head = T.header_prefix(F.col("_n"), F.col("_padded"))
    return rows.select("file_id", (F.col("_pos") + 1).cast("long").alias("line_no"),
                       F.when(F.col("_pos") == 0, F.concat(head, F.col("_line")))
                       .otherwise(F.col("_line")).alias("value"))


def skipped_entries(drop_files: DataFrame) -> DataFrame:
    """Entries the ingest never reads: subfolders, '._COPYING_' temporaries, hidden names."""
    name = F.col("file_name")
    reason = (F.when(F.col("is_dir"), F.lit("directory"))
              .when(name.endswith("._COPYING_"), F.lit("temporary"))
              .when(name.startswith("_") | name.startswith("."), F.lit("hidden")))
    return drop_files.select("file_id", "zone", "file_name", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def partial_captures(drop_files: DataFrame) -> DataFrame:
    """Versions whose listed size differs from the bytes actually captured."""
    got = F.coalesce(F.octet_length("content"), F.lit(0)).cast("long")
    return files_only(drop_files).select(
        "file_id", "zone", "file_name", "size_bytes", got.alias("content_bytes"),
        (F.col("size_bytes") - got).alias("missing_bytes")).where(F.col("missing_bytes") != 0)


def line_ending_profile(drop_files: DataFrame) -> DataFrame:
    """Per version: CRLF, LF and CR counts, byte order mark, final break and overall style."""
    t = F.coalesce(F.col("content"), F.lit(b"")).cast("string")
    crlf, lf, cr = T.break_counts(t)
    final_break = (F.octet_length(t) > 0) & T.ends_with_break(t)
    counts = files_only(drop_files).select(
        "file_id", crlf.alias("crlf"), lf.alias("lf"), cr.alias("cr"),
        T.has_bom("content").alias("has_bom"), final_break.alias("final_break"))
    positive = [F.col(c) > 0 for c in ("crlf", "lf", "cr")]
    kinds = sum(F.when(p, F.lit(1)).otherwise(F.lit(0)) for p in positive)
    style = (F.when(kinds == 0, F.lit("none"))
             .when(kinds > 1, F.lit("mixed"))
             .when(positive[0], F.lit("crlf"))
             .when(positive[1], F.lit("lf"))
             .otherwise(F.lit("cr")))
    return counts.withColumn("style", style)


def record_width_check(drop_files: DataFrame, width: int = 97) -> DataFrame:
    """Lines of readable files whose width in code points is not the record width."""
    src = drop_files.where(~T.hidden_or_temporary("file_name"))
    lines = numbered_lines(src)
    return lines.select("file_id", "line_no", F.char_length("value").cast("int").alias("width")).where(
        F.col("width") != F.lit(width))


def name_case_collisions(drop_files: DataFrame) -> DataFrame:
    """(zone, folded name) groups holding two or more exact names on a case-blind file system."""
    folded = F.lower(F.btrim(F.col("file_name"), F.lit(" ")))
    return drop_files.groupBy("zone", folded.alias("folded")).agg(
        F.countDistinct("file_name").alias("names"), F.count(F.lit(1)).alias("versions")).where(
        F.col("names") >= 2)


def repeated_lines(drop_files: DataFrame) -> DataFrame:
    """(file_id, value) pairs occurring at least twice in one version, with the first line number."""
    lines = numbered_lines(drop_files)
    return lines.groupBy("file_id", "value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no")).where(
        F.col("occurrences") >= 2)


def largest_files(drop_files: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` versions with the most lines (ties by file_id), ranked from 1.

    A global top-k: each task keeps its own best ``top`` rows before the single final merge,
    so only ``top`` rows per task travel.
    """
    counted = files_only(drop_files).select(
        "file_id", "zone", "file_name", T.line_count("content").alias("line_count"),
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("bytes"))
    best = counted.orderBy(F.col("line_count").desc(), F.col("file_id").asc()).limit(top)
    w = Window.orderBy(F.col("line_count").desc(), F.col("file_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "file_id", "zone", "file_name",
                       "line_count", "bytes")


def daily_ingest_volume(drop_files: DataFrame) -> DataFrame:
    """Versions, lines and bytes per zone and UTC day of modification."""
    return files_only(drop_files).groupBy("zone", T.utc_day("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(T.line_count("content")).cast("long").alias("lines"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("long").alias("bytes"))


def line_width_quantiles(drop_files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact line count and approximate median and 99th percentile of line widths in bytes, per zone."""
    lines = scanned_lines(drop_files, ("zone",))
    q = F.percentile_approx(F.octet_length("value"), [0.5, 0.99], accuracy)
    return lines.groupBy("zone").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "zone", "lines", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p99"))
