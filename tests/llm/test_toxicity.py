"""The tagger against all label sequences of short chains, and on texts it has not seen.  All words are made up."""

import itertools
import random

import numpy as np

from dropline.llm.toxicity import drop_toxic, learn_tagger, marginals, score_documents


def test_marginals_against_all_label_sequences():
    rng = np.random.default_rng(1)
    lengths, width = [1, 2, 4, 5], 5
    emit, move = rng.normal(0, 2, (len(lengths), width)), rng.normal(0, 1, (2, 2))
    real = np.arange(width) < np.array(lengths)[:, None]
    p, moves = marginals(np.where(real, emit, 0), real, move)
    expected_moves = np.zeros((2, 2))
    for row, n in enumerate(lengths):
        total, toxic, taken = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=n):
            steps = list(zip(labels[:-1], labels[1:]))
            weight = np.exp(emit[row, :n] @ labels + sum(move[s] for s in steps))
            total += weight
            toxic += weight * np.array(labels)
            for s in steps:
                taken[s] += weight
        assert np.allclose(p[row, :n], toxic / total)
        expected_moves += taken / total
    assert np.allclose(moves, expected_moves)


def made_up(rng, toxic):
    words = [rng.choice("bcdfgklm") + rng.choice("aeiou") + rng.choice("nrst") + str(rng.randint(0, 20)) for _ in range(rng.randint(20, 90))]
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["Grimblefoul", "snorkrot", "vexwarts"]))
    return " ".join(words)


def test_held_out_documents_and_odd_ones(spark):
    rng = random.Random(5)
    rows = [(k, made_up(rng, k % 4 == 0), k) for k in range(800)]
    odd = [(900, None, 0), (901, "", 0), (902, "x " * 9_000 + "é snorkrot vexwarts snorkrot", 0), (None, rows[1][1], 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score int").repartition(4)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(800) if k % 3] + [(3, None), (None, 1)], "doc_id long, toxic int")
    tagger = learn_tagger(docs, labels)
    got = {r.doc_id: r for r in score_documents(docs, tagger).collect()}
    assert all((got[k].score >= 0.7) == (k % 4 == 0) for k in range(0, 800, 3))
    assert got[900].score == got[901].score < 0.5 and got[900].spans == []
    assert [odd[2][1][s.start:s.end] for s in got[902].spans] == ["snorkrot vexwarts snorkrot"]
    kept = {r.doc_id: r.score for r in drop_toxic(docs, tagger).collect()}
    assert {k for k in range(800) if k not in kept} == {k for k in range(0, 800, 4)} and kept[5] == 5


def test_without_labels_of_both_classes(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert all(r.score <= 0.5 for r in score_documents(docs, learn_tagger(docs, labels)).collect())
