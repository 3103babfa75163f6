"""The bucketed version chain against a direct per-name computation, for several bucket widths."""

import random

import pytest

from dropline.operators.versions import version_chain

BASE_US = 1_775_001_600_000_000


def make_rows(seed=7):
    rnd = random.Random(seed)
    versions, deletes = [], []
    fid = 0
    for name in ["hot.txt"] * 1 + [f"n{i}.txt" for i in range(12)]:
        n = 150 if name == "hot.txt" else rnd.randint(1, 6)
        for _ in range(n):
            fid += 1
            # Coarse times force ties between versions and deletes.
            t = BASE_US + rnd.randint(0, 40) * 600_000_000
            versions.append((fid, "z", name, t, rnd.randint(0, 5)))
        for _ in range(rnd.randint(0, 4)):
            deletes.append(("z", name, BASE_US + rnd.randint(0, 40) * 600_000_000))
    return versions, deletes


def brute(versions, deletes):
    out = {}
    by_name = {}
    for v in versions:
        by_name.setdefault(v[2], []).append(v)
    for name, vs in by_name.items():
        vs.sort(key=lambda v: (v[3], v[0]))
        dts = [d[2] for d in deletes if d[1] == name]
        for i, v in enumerate(vs):
            prev = vs[i - 1] if i else None
            nxt = vs[i + 1] if i + 1 < len(vs) else None
            creation = prev is None or any(prev[3] < d <= v[3] for d in dts)
            out[v[0]] = (i + 1, prev[0] if prev else None, nxt[3] if nxt else None, creation)
    return out


@pytest.mark.parametrize("bucket_seconds", [1, 600, 3600, 86400])
def test_chain_matches_direct_computation(spark, bucket_seconds):
    versions, deletes = make_rows()
    v = spark.createDataFrame(versions, "file_id long, zone string, file_name string, us long, size_bytes long")
    v = v.selectExpr("file_id", "zone", "file_name", "timestamp_micros(us) AS modified_at", "size_bytes")
    d = spark.createDataFrame(deletes, "zone string, file_name string, us long").selectExpr(
        "zone", "file_name", "timestamp_micros(us) AS deleted_at")
    got = {r.file_id: (r.version_no, r.prev_file_id, r.is_creation)
           for r in version_chain(v, d, bucket_seconds).collect()}
    nxt = {r.file_id: r.n for r in version_chain(v, d, bucket_seconds).selectExpr(
        "file_id", "unix_micros(next_modified_at) AS n").collect()}
    exp = brute(versions, deletes)
    assert set(got) == set(exp)
    for fid, (no, prev, n, creation) in exp.items():
        assert got[fid] == (no, prev, creation), fid
        assert nxt[fid] == n, fid


def test_first_version_is_creation_without_events(spark):
    v = spark.createDataFrame([(1, "z", "a", 5), (2, "z", "a", 5), (3, "z", "b", 1)],
                              "file_id long, zone string, file_name string, us long").selectExpr(
        "file_id", "zone", "file_name", "timestamp_micros(us) AS modified_at")
    got = {r.file_id: (r.version_no, r.is_creation) for r in version_chain(v, None).collect()}
    assert got == {1: (1, True), 2: (2, False), 3: (1, True)}


def test_chain_with_a_hot_name_matches_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # 60,000 versions over thirty days; a third of them belong to one name.
    n = 60_000
    base = spark.range(n).select(
        F.col("id").alias("file_id"), F.lit("z").alias("zone"),
        F.when(F.col("id") % 3 == 0, F.lit("hot.txt")).otherwise(F.concat(F.lit("n"), (F.col("id") % 997).cast("string")))
        .alias("file_name"),
        F.timestamp_micros(F.lit(BASE_US) + (F.hash("id") % (30 * 86400)).cast("long") * 1_000_000).alias("modified_at"))
    got = version_chain(base, None, 3600).select("file_id", "version_no", "prev_file_id")
    w = Window.partitionBy("zone", "file_name").orderBy("modified_at", "file_id")
    exp = base.select("file_id", F.row_number().over(w).cast("int").alias("version_no"),
                      F.lag("file_id").over(w).alias("prev_file_id"))
    assert got.count() == n
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
