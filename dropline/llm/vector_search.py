"""Exact nearest neighbours of vectors by angle.

Every query is compared with every row, as products of matrices inside the tasks that read the rows.
Short codes or an index would be quicker where neighbours are much closer than other rows, but lose most
neighbours of embeddings that spread over all directions.

A task keeps only the best of its rows for each query and hands them on packed, so what is shuffled
depends on queries and tasks, not on pairs.  Equal vectors are compared once, as one entry with its first ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropline.llm.storage import stored

#: Queries and rows in one product, and bytes of queries that are sent to the executors at once.
GROUP, ROWS, SENT_BYTES = 256, 8_192, 1 << 24


def _unit(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for value in batch.column(1):
            vector = np.array(value.as_py() or [], dtype=np.float64)  # missing elements are not numbers
            good = size > 0 and len(vector) == size and np.isfinite(vector).all()
            if good:
                vector = vector / (np.abs(vector).max() or 1)  # squares of large numbers stay finite
                vector = (vector / (np.linalg.norm(vector) or 1) + 0.0).astype("<f4")
            out.append(vector.tobytes() if good else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "unit"])


def unit_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, unit): each vector scaled to length one, as packed 32-bit numbers; a zero vector stays zero.

    Vectors that are null, hold a missing or infinite number, or differ in length from most have a null unit.
    """
    length = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return vectors.select(F.col(id_column).cast("long"), F.col(vector).cast("array<double>")) \
        .mapInArrow(partial(_unit, size=length[0].n if length else 0), "id long, unit binary")


def _matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), "<f4").reshape(len(units), -1)


def _best(keys: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query (a row of both arrays) the ``k`` entries with the largest cosines."""
    if near.shape[1] > k:
        top = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
        keys, near = np.take_along_axis(keys, top, 1), np.take_along_axis(near, top, 1)
    return keys, near


def _compare(batches: Iterator[pa.RecordBatch], queries, k: int) -> Iterator[pa.RecordBatch]:
    """The best entries of this task for each group of queries."""
    all_queries, best = queries.value[1], {}
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            rows, keys = _matrix(part.column(1).to_pylist()), part.column(0).to_numpy()
            for g in range(0, len(all_queries), GROUP):
                near = all_queries[g:g + GROUP] @ rows.T
                found = _best(np.broadcast_to(keys, near.shape), near, k)
                if g in best:
                    found = _best(*(np.concatenate(x, axis=1) for x in zip(best[g], found)), k)
                best[g] = found
    yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.int64()), pa.array([x.tobytes() for x, _ in best.values()], pa.binary()),
                                      pa.array([x.tobytes() for _, x in best.values()], pa.binary())], ["part", "keys", "near"])


def _merge(batches: Iterator[pa.RecordBatch], queries, k: int) -> Iterator[pa.RecordBatch]:
    """One row for each query and entry from the best of all tasks."""
    names, best = queries.value[0], {}
    for batch in batches:
        for g, keys, near in zip(*(c.to_pylist() for c in batch.columns)):
            n = len(names[g:g + GROUP])
            found = np.frombuffer(keys, np.int64).reshape(n, -1), np.frombuffer(near, np.float32).reshape(n, -1)
            best[g] = _best(*(np.concatenate(x, axis=1) for x in zip(best[g], found)), k) if g in best else found
    for g, (keys, near) in best.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names[g:g + GROUP], keys.shape[1])), pa.array(keys.ravel()),
                                          pa.array(np.round(1 - near.ravel().astype(np.float64), 6))], ["query", "key", "distance"])


def nearest_vectors(units: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(id, rank, neighbour, distance): for each query the ``k`` rows of ``units`` at the smallest angle.

    Both tables are made by ``unit_vectors``.  The distance is one less the cosine, to six places; of equal
    distances the smallest ids come first.  A row is not its own neighbour.  Rows without id or unit neither
    search nor are found.  Fewer than ``k`` other rows are all returned.
    """
    spark, wanted = units.sparkSession, k + 1
    first = Window.partitionBy("unit").orderBy("id")
    entries = stored(units.dropna().withColumn("order", F.row_number().over(first)).where(F.col("order") <= wanted)
                     .groupBy("unit").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("key", F.col("ids")[0]), "entries")
    queries = stored(queries.dropna(), "queries")
    different = stored(queries.groupBy("unit").agg(F.min("id").alias("query")), "different")
    size = different.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("unit")), F.lit(0)).alias("bytes")).first()
    passes = max(1, -(-size.bytes // SENT_BYTES))
    found = None
    for p in range(passes):
        part = different.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == p).select("query", "unit").collect()
        if not part:
            continue
        sent = spark.sparkContext.broadcast((np.array([r["query"] for r in part], np.int64), _matrix([r.unit for r in part])))
        near = entries.select("key", "unit").mapInArrow(partial(_compare, queries=sent, k=wanted), "part long, keys binary, near binary") \
            .repartition("part").mapInArrow(partial(_merge, queries=sent, k=wanted), "query long, key long, distance double")
        near = stored(near, "near")
        found = near if found is None else found.unionByName(near)
    if found is None:
        return spark.createDataFrame([], "id long, rank int, neighbour long, distance double")
    lists = found.join(entries.select("key", "ids"), "key").select("query", "distance", F.explode("ids").alias("neighbour")) \
        .groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbour"))), 1, wanted).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["neighbour"] != F.col("id")), 1, k)
    return queries.join(different.join(lists, "query").select("unit", "near"), "unit").select("id", F.posexplode(others).alias("place", "x")) \
        .select("id", (F.col("place") + 1).alias("rank"), "x.neighbour", "x.distance")
