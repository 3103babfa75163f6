"""Connected components: names, long chains and the number of steps they take."""

import random

from dropline.llm import components as C


def test_a_long_chain_of_ascending_ids_takes_few_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr(C, "stored", lambda df, name, keep=C.stored: written.append(name) or keep(df, name))
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 1000)], "a long, b long")
    rows = C.components(links).collect()
    assert sorted(map(tuple, rows)) == [(k, 1) for k in range(1, 1001)]
    assert written.count("links") <= 20


def test_random_links(spark):
    rng = random.Random(4)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(5, 5), (7, 9), (9, 7)]
    name = {k: k for pair in links for k in pair if pair[0] != pair[1]}
    for _ in name:
        for a, b in links:
            if a != b:
                name[a] = name[b] = min(name[a], name[b])
    assert {r.id: r.component for r in C.components(spark.createDataFrame(links, "a long, b long")).collect()} == name


def test_no_links(spark):
    assert C.components(spark.createDataFrame([], "a long, b long")).collect() == []
