"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.session import scratch_path


#: Keys sent to every executor at most; a larger set of keys is joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``keys``; the wide side stays in place if the keys are few."""
    return df.join(sendable(keys.distinct()), key, "left_semi")


def without_ids(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not among ``keys``; rows without a key stay."""
    return df.join(sendable(keys.distinct()), key, "left_anti")


def sendable(keys: DataFrame) -> DataFrame:
    """A table of narrow rows, broadcast if there are at most BROADCAST_KEYS of them."""
    keys = stored(keys, "keys")
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither repeat its work nor need its executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
