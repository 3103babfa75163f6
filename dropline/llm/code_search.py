"""Exact nearest neighbours of binary codes with multi-index hashing.

A 64-bit code is cut into segments, and every code is listed under each of its segments.  If two codes
differ in ``d`` bits, one of ``m`` segments differs in at most ``d // m``.  So probing all segment values
within radius ``r`` finds every code within ``m * (r + 1) - 1`` bits.  The radius grows until a query has
enough neighbours within that distance; queries that are done drop out.  Those with no near neighbours,
for which probing would cost more than looking at every code, are compared with every code in blocks.

Equal codes are searched once, as one entry with its first ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropline.llm.storage import stored

BITS = 64
#: Most values probed in a segment, and queries compared with every code at once.
PROBES, BLOCK = 3_000, 2_000
#: Up to so many codes (some 40 MB with their segments) every executor gets the whole index.
SENT_CODES = 200_000


def _code(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    planes = np.random.default_rng(7).standard_normal((len(centre), BITS))
    for batch in batches:
        codes = []
        for value in batch.column(1):
            vector = np.array(value.as_py() or [], dtype=np.float64)  # missing elements are not numbers
            good = len(vector) == len(centre) and np.isfinite(vector).all()
            codes.append(int(np.packbits((vector - centre) @ planes > 0).view(np.int64)[0]) if good else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["id", "code"])


def binary_codes(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, code): on which side of 64 random planes through the mean each vector lies.

    Vectors that are null, hold a missing or infinite number, or differ in length from most have a null code.
    """
    values = vectors.select(F.posexplode(vector).alias("place", "value")).where("value is not null and not isnan(value) and abs(value) < 1e300")
    means = values.groupBy("place").agg(F.avg("value").alias("mean"))
    length = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    size = length[0].n if length else 0
    mean = {r.place: r["mean"] for r in means.where(F.col("place") < size).collect()}  # one row a dimension
    centre = np.array([mean.get(k, 0.0) for k in range(size)])
    return vectors.select(F.col(id_column).cast("long"), F.col(vector).cast("array<double>")) \
        .mapInArrow(partial(_code, centre=centre), "id long, code long")


def _masks(width: int, radius: int) -> list[int]:
    """All segment differences of at most ``radius`` bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def segment_count(n: int) -> int:
    """Into how many segments codes are cut if there are ``n``.

    Four let probing reach 19 differing bits; fewer and longer ones would stop at 5, short of most neighbours.
    """
    return 8 if n < 1 << 12 else 4


def _segments(code: str, m: int) -> Column:
    """The segments of a code, each as one number that also tells its place."""
    width = BITS // m
    return F.explode(F.array(*[F.shiftrightunsigned(code, k * width).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(k << width) for k in range(m)]))


def _enough(found: DataFrame, k: int) -> DataFrame:
    """Queries with at least ``k`` neighbours, with the nearest entries only."""
    by_distance = Window.partitionBy("query").orderBy("distance", F.col("ids")[0])
    counted = found.withColumn("order", F.row_number().over(by_distance)).where(F.col("order") <= k)
    total = counted.groupBy("query").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") >= k)
    return counted.join(total.select("query"), "query", "left_semi").select("query", "distance", "ids")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, segments: int | None = None) -> DataFrame:
    """(id, rank, neighbour, distance): for each query the ``k`` rows of ``codes`` with the fewest differing bits.

    Both tables hold ``id`` and ``code``.  Of equal distances the smallest ids come first; a row is not its
    own neighbour.  Rows without id or code neither search nor are found.  Fewer than ``k`` other rows are all
    returned.
    """
    codes = codes.select("id", "code").dropna()
    first = Window.partitionBy("code").orderBy("id")
    entries = stored(codes.withColumn("order", F.row_number().over(first)).where(F.col("order") <= k + 1)
                     .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "codes")
    n = max(2, entries.count())
    m = segments or segment_count(n)
    width = BITS // m
    index = entries.select("code", _segments("code", m).alias("segment"))
    index = F.broadcast(index) if n <= SENT_CODES else index
    queries = stored(queries.select("id", "code").dropna(), "queries")
    pending = queries.select(F.col("code").alias("query")).distinct()
    wanted, done, radius = k + 1, None, 0
    tasks = 4 * codes.sparkSession.sparkContext.defaultParallelism
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance")
    while sum(math.comb(width, r) for r in range(radius + 1)) <= min(PROBES, n):
        probes = pending.repartition(tasks, "query").select("query", _segments("query", m).alias("own")) \
            .select("query", F.explode(F.lit(_masks(width, radius))).alias("mask"), "own") \
            .select("query", F.col("own").bitwiseXOR(F.col("mask")).alias("segment"))
        near = probes.join(index, "segment").select("query", "code", distance) \
            .where(F.col("distance") < m * (radius + 1)).distinct().join(entries, "code")
        found = stored(_enough(near, wanted), "near")
        done = found if done is None else done.unionByName(found)
        pending = stored(pending.join(found.select("query").distinct(), "query", "left_anti"), "pending")
        radius += 1
        if pending.isEmpty():
            break
    left = pending.count()
    blocks = -(-left // BLOCK)
    nearest = Window.partitionBy("query").orderBy("distance", F.col("ids")[0])
    for block in range(blocks):
        part = pending.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).agg(F.collect_list("query").alias("all"))
        every = entries.join(F.broadcast(part)).select("code", "ids", F.explode("all").alias("query")).select("query", "ids", distance)
        far = every.withColumn("order", F.row_number().over(nearest)).where(F.col("order") <= wanted).select("query", "distance", "ids")
        done = far if done is None else done.unionByName(far)
    rank = Window.partitionBy("id").orderBy("distance", "neighbour")
    return queries.join(done.withColumnRenamed("query", "code"), "code").select("id", "distance", F.explode("ids").alias("neighbour")) \
        .where("id <> neighbour").withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k).select("id", "rank", "neighbour", "distance")
