"""Streaming readers for the operational tables and drop folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.sources import tables as S


def require_folder(spark: SparkSession, path: str) -> None:
    """Fail early unless ``path`` exists and is a folder (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"drop folder does not exist: {path}")
    if not fs.getFileStatus(hpath).isDirectory():
        raise NotADirectoryError(f"drop folder is not a folder: {path}")


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """A table of ``folder`` read as a stream: its Parquet files, or folders of them, named ``<name>*.parquet``.

    New files matching the name that appear in the folder later are picked up by later
    micro-batches.  The schema is taken from the files present at start unless given, so a
    folder that is still empty needs ``schema``.
    """
    require_folder(spark, folder)
    if schema is None:
        schema = spark.read.parquet(os.path.join(folder, f"{name}*.parquet")).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))


def capture_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured file versions as a stream, with an otherwise empty row for each delete event.

    A delete event can change how versions already published are judged, so its arrival alone must
    start a batch.
    """
    files = stream_table(spark, folder, S.DROP_FILES, max_files_per_trigger)
    deletes = stream_table(spark, folder, S.FS_EVENTS, max_files_per_trigger).where(F.col("kind") == "ENTRY_DELETE")
    return files.unionByName(deletes.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in files.schema)))
