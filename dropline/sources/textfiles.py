"""Reading real drop folders: text files as numbered lines.

Files up to ``whole_file_bytes`` are read whole, one row per file, and split into lines
inside the reading task with the same expressions used for captured content: one scan, no
shuffle, positions from ``posexplode``.

Larger files are split by ``spark.read.text`` across tasks, so a line's position in its file
is not known inside one task.  :func:`read_lines` restores it without sending a file's lines
to one task:

1. every line gets ``monotonically_increasing_id()`` right at the scan; inside one split
   (a contiguous byte range of one file, ``_metadata.file_block_start``) the ids are
   consecutive and in file order.  The scanned lines are stored, so that the counts and the
   lines below come from the same splits (a second scan may split the files differently);
2. one row per split carries its line count and first id - a tiny aggregate;
3. a window over the splits of each file (one row per split, not per line) turns counts
   into offsets and the file's total;
4. the offsets, bounded by the number of splits, are joined back (broadcast after a size
   check), and ``line_no = offset + id - first id + 1``.

Spark's line reader ends lines at LF, CRLF or a lone CR and drops them, like the rules in
:mod:`dropline.functions.text`; it skips names starting with '_' or '.', so hidden files in
a folder are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.functions import text as T
from dropline.operators.joins import checked_broadcast
from dropline.session import scratch_path

# Offsets rows are one per file split; this bounds what is broadcast back to the lines.
MAX_SPLIT_ROWS = 5_000_000
# Files up to this size are read as one row each (half the default split size).
WHOLE_FILE_BYTES = 64 * 1024 * 1024


def stored_name(raw_name) -> F.Column:
    """Base name as the folder shows it: ``_metadata.file_name`` is percent-encoded except '+'."""
    c = F.col(raw_name) if isinstance(raw_name, str) else raw_name
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, paths: str | list[str], whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Lines of every text file under ``paths``.

    Columns: file_path, file_name, line_no (from 1, in file order), n_lines (the file's
    line count), valid_file (every line of the file is valid UTF-8) and value.
    """
    size = F.col("_metadata.file_size")
    whole = spark.read.text(paths, wholetext=True).where(size <= F.lit(whole_file_bytes)).select(
        F.col("_metadata.file_path").alias("file_path"),
        stored_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("value").cast("binary").alias("content"))
    arrays = whole.select("file_path", "file_name", T.is_valid_utf8("content").alias("valid_file"),
                          T.split_lines(T.body_text("content")).alias("_arr")).withColumn(
        "n_lines", F.size("_arr").cast("long"))
    small = T.explode_lines(arrays, ["file_path", "file_name", "n_lines", "valid_file"], F.col("_arr")).select(
        "file_path", "file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "n_lines", "valid_file", "value")
    if not _has_files_over(spark, paths, whole_file_bytes):
        return small
    return small.unionByName(_read_split_lines(spark, paths, size > F.lit(whole_file_bytes)))


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, value) of UTF-8 text files, cut at line feeds only.

    Unlike :func:`read_lines` nothing is taken for a line end or a mark but the line feed: carriage returns and a
    byte order mark stay, and a final line feed is followed by one more, empty line.  So the values of a file joined
    by line feeds are its text.  An empty file has no lines.  A file is read whole and must be smaller than 2 GB.
    """
    files = spark.read.format("binaryFile").load(paths).select(stored_name(F.col("_metadata.file_name")).alias("file_name"), "content")
    return T.explode_lines(files, ["file_name"], F.split(F.col("content").cast("string"), "\n", -1), value="value") \
        .select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "value")


def _has_files_over(spark: SparkSession, paths: str | list[str], size: int) -> bool:
    """Whether any file under ``paths`` is larger than ``size``, from file metadata only.

    The binary-file source lists the same files as the text source and reads no bytes
    when its content column is not selected.
    """
    listed = spark.read.format("binaryFile").load(paths).select("length")
    return listed.where(F.col("length") > F.lit(size)).limit(1).count() > 0


def _read_split_lines(spark: SparkSession, paths: str | list[str], file_filter) -> DataFrame:
    """Split-aware numbering for the files selected by ``file_filter`` (see module notes)."""
    scanned = spark.read.text(paths).where(file_filter).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("_raw_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    stored = scratch_path(spark, "text-lines")
    scanned.write.parquet(stored)
    raw = spark.read.schema(scanned.schema).parquet(stored)
    splits = raw.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"),
        F.min(F.is_valid_utf8("value").cast("int")).alias("_valid"))
    per_file = Window.partitionBy("file_path")
    before = per_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(per_file).alias("n_lines"),
        (F.min("_valid").over(per_file) == 1).alias("valid_file"),
    )
    lines = raw.join(checked_broadcast(offsets, MAX_SPLIT_ROWS), ["file_path", "_block"])
    return lines.select(
        "file_path", stored_name("_raw_name").alias("file_name"),
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long").alias("line_no"),
        F.col("n_lines").cast("long").alias("n_lines"), "valid_file", "value")


def stamp_text_lines(lines: DataFrame, topic: str, stamp_header: bool = True,
                     name_width: int = T.HEADER_NAME_WIDTH) -> tuple[DataFrame, DataFrame]:
    """(messages, rejects) for lines from :func:`read_lines` published on one topic.

    Files with a name wider than ``name_width`` UTF-16 units or with invalid UTF-8 are
    rejected whole; the others become (topic, file_name, line_no, value) rows, line 1
    carrying the header when ``stamp_header``.
    """
    width = T.utf16_width("file_name")
    reason = (F.when(width > F.lit(name_width), F.lit("name_too_long"))
              .when(~F.col("valid_file"), F.lit("invalid_utf8")))
    tagged = lines.withColumn("_reason", reason)
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "file_path", "file_name", F.col("_reason").alias("reason")).distinct()
    ok = tagged.where(F.col("_reason").isNull())
    value = F.col("value")
    if stamp_header:
        header = T.header_prefix(F.col("n_lines"), T.pad_to_width("file_name", width, name_width))
        value = F.when(F.col("line_no") == 1, F.concat(header, value)).otherwise(value)
    return ok.select(F.lit(topic).alias("topic"), "file_name", "line_no", value.alias("value")), rejects
