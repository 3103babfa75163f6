import math
import random

import pytest

from dropline.llm.code_search import BITS, PROBES, binary_codes, nearest_codes, segment_count


def brute(rows, queries, k):
    out = {}
    for key, code in queries:
        if key is not None and code is not None:
            near = sorted(((code ^ c) & (1 << 64) - 1).bit_count() * 10**9 + i for i, c in rows if i is not None and c is not None and i != key)
            out[key] = [(x % 10**9, x // 10**9) for x in near[:k]]
    return out


def made_up():
    """Clusters, many equal codes, far codes and rows without a code."""
    rng = random.Random(9)
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    rows = []
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(40):
            code = base
            for _ in range(rng.randint(0, 14)):
                code ^= 1 << rng.randrange(64)
            rows.append(code)
    rows += [rows[0]] * 60 + [rng.getrandbits(64) for _ in range(60)]
    rng.shuffle(rows)
    return [(k, signed(c)) for k, c in enumerate(rows)] + [(9000, None), (None, 5)]


@pytest.mark.parametrize("segments", [4, 8])
def test_against_all_codes(spark, segments):
    rows = made_up()
    queries = [r for r in rows if r[0] is None or r[0] % 5 == 0]
    table = lambda x: spark.createDataFrame(x, "id long, code long").repartition(4)
    got = {}
    for r in nearest_codes(table(rows), table(queries), 7, segments).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.neighbour, r.distance))
    assert got == brute(rows, queries, 7)


def test_few_rows(spark):
    table = spark.createDataFrame([(1, 0), (2, -1), (3, 0)], "id long, code long")
    got = {(r.id, r["rank"]): (r.neighbour, r.distance) for r in nearest_codes(table, table, 5).collect()}
    assert got == {(1, 1): (3, 0), (1, 2): (2, 64), (2, 1): (1, 64), (2, 2): (3, 64), (3, 1): (1, 0), (3, 2): (2, 64)}
    assert nearest_codes(table.limit(0), table, 5).count() == 0 == nearest_codes(table, table.limit(0), 5).count()


def test_codes_of_near_vectors_are_near(spark):
    rng = random.Random(1)
    base = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(30)]
    rows = [(k, v) for k, v in enumerate(base)] + [(100 + k, [x + rng.gauss(0, 0.05) for x in v]) for k, v in enumerate(base)]
    rows += [(500, None), (501, [1.0]), (502, [float("nan")] * 20), (503, [None] * 20), (504, [])]
    codes = binary_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert codes.where("code is null").count() == 5
    near = {r.id: r.neighbour for r in nearest_codes(codes, codes.where("id < 100"), 1).collect()}
    assert sum(near[k] == 100 + k for k in range(30)) >= 28
    assert binary_codes(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_probing_reaches_neighbours_among_many_codes():
    for n in (1 << 20, 1 << 24, 1 << 30):
        m, radius = segment_count(n), 0
        while sum(math.comb(BITS // m, r) for r in range(radius + 2)) <= PROBES:
            radius += 1
        assert m * (radius + 1) - 1 >= 16
