"""Readers for the operational tables, by folder.

Every reader selects only the columns its callers need, so the Parquet scan prunes the
rest; in particular the ``content`` column of ``drop_files`` (the file bytes, by far the
widest) is only read by jobs that look at bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DROP_FILES = "drop_files"
FS_EVENTS = "fs_events"
INGEST_ROUTES = "ingest_routes"
REMOTE_ENTRIES = "remote_entries"
TOPIC_MESSAGES = "topic_messages"
BANK_EXCHANGE = "bank_exchange"

DROP_FILE_META = ["file_id", "zone", "dir_path", "file_name", "is_dir", "size_bytes", "modified_at"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` over the cluster's cores when its scan has fewer splits.

    A table stored as one or two large row groups is read by one or two tasks, and every
    per-row step after the scan (splitting, counting, encoding) would run on those few
    cores.  A large table already has at least as many splits as cores; then nothing is
    added and no shuffle happens.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def drop_files(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Captured versions; with ``content``, spread over the cores before any per-file work."""
    df = read_table(spark, folder, DROP_FILES)
    return spread(df, "file_id") if with_content else df.select(*DROP_FILE_META)


def fs_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FS_EVENTS)


def ingest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INGEST_ROUTES)


def remote_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REMOTE_ENTRIES)


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_MESSAGES)


def all_fs_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every file named ``fs_events*.parquet``, as a stream of the table reads them."""
    return spark.read.parquet(os.path.join(folder, f"{FS_EVENTS}*.parquet"))


def all_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """Captured versions of every file named ``drop_files*.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{DROP_FILES}*.parquet"))
