"""What rewritten and resubmitted files have in common with files that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropline.functions import text as T
from dropline.operators.records import LATIN, byte_lines
from dropline.operators.versions import version_chain


def line_changes(files: DataFrame) -> DataFrame:
    """(file_id, previous_file_id, line, change): lines that a version has more or less often than the one before it.

    Each version's lines count once for itself and once, negatively, for its successor, so no two versions
    are brought together: all that meets is one distinct line of two neighbours.  First versions give nothing.
    """
    chain = version_chain(files.select("file_id", "zone", "file_name", "modified_at")).where("prev_file_id is not null") \
        .select("file_id", F.col("prev_file_id").alias("previous_file_id")).checkpoint(eager=True)
    own = chain.select(F.col("file_id").alias("source"), F.struct("file_id", "previous_file_id", F.lit(1).alias("sign")).alias("part"))
    earlier = chain.select(F.col("previous_file_id").alias("source"), F.struct("file_id", "previous_file_id", F.lit(-1).alias("sign")).alias("part"))
    parts = own.unionByName(earlier).groupBy("source").agg(F.collect_list("part").alias("parts"))  # two at most
    lines = byte_lines(files.select(F.col("file_id").alias("source"), "content").join(parts, "source"), ["parts"])
    return lines.select(F.explode("parts").alias("part"), "line").groupBy("part.file_id", "part.previous_file_id", "line") \
        .agg(F.sum("part.sign").alias("change")).where("change <> 0") \
        .select("file_id", "previous_file_id", F.encode("line", LATIN).alias("line"), "change")


def resubmitted_records(files: DataFrame) -> DataFrame:
    """Versions with records that an earlier version under another name in the same zone has too.

    A record is a distinct line that is not blank, without trailing spaces.  The index keeps, for each record,
    its earliest version and its earliest one under another name: one of the two answers for every file.
    Columns: file_id, zone, file_name, records, resubmitted and first_file_id.
    """
    lines = byte_lines(files, ["file_id", "zone", "file_name", "modified_at"]).withColumn("line", F.rtrim("line")).where("line <> ''")
    version = F.struct("modified_at", "file_id", "file_name")
    held = lines.select("zone", version.alias("version"), F.unhex(F.md5(F.encode("line", LATIN))).alias("record")).distinct()
    by_name = held.groupBy("zone", "record", "version.file_name").agg(F.min("version").alias("version"))
    # Spark keeps two rows for each record before it shuffles them, however many names have it.
    order = F.row_number().over(Window.partitionBy("zone", "record").orderBy("version"))
    index = by_name.withColumn("place", order).where("place <= 2").groupBy("zone", "record") \
        .agg(F.min("version").alias("first"), F.max(F.when(F.col("place") == 2, F.col("version"))).alias("second")).where("second is not null")
    other = F.when(F.col("first.file_name") != F.col("version.file_name"), F.col("first")).otherwise(F.col("second"))
    found = held.join(index, ["zone", "record"]).select("zone", "version", other.alias("other")).where(
        F.struct("other.modified_at", "other.file_id") < F.struct("version.modified_at", "version.file_id"))
    again = found.groupBy("zone", "version").agg(F.count("*").alias("resubmitted"), F.min("other").alias("other"))
    records = held.groupBy("version.file_id").agg(F.count("*").alias("records"))
    return again.select(F.col("version.file_id").alias("file_id"), "zone", "version.file_name", "resubmitted", F.col("other.file_id").alias("first_file_id")) \
        .join(records, "file_id").select("file_id", "zone", "file_name", "records", "resubmitted", "first_file_id")


def readable(files: DataFrame) -> DataFrame:
    """Files only, without hidden and temporary names."""
    return files.where(~F.col("is_dir") & ~T.hidden_or_temporary("file_name"))
