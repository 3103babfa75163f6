import random
import re

import numpy as np
import pytest

from dropline.llm import near_dedup
from dropline.llm.components import components
from dropline.llm.near_dedup import most_bits, near_duplicates, odd_sketch, samples


def brute(docs, n, percent):
    sets = {}
    for key, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (len(sets[k]), root(k)) for k in keys}


def made_up():
    """Originals with copies, chains of edits, large groups without a centre, and odd texts."""
    rng = random.Random(8)
    say = lambda k: [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 60)) for _ in range(k)]
    texts = []
    for size in (3, 5, 40, 80):
        base = say(rng.choice([30, 200]))
        for _ in range(size):
            copy = base[:]
            for _ in range(rng.randint(0, max(1, len(base) // 45))):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randint(0, 9999))
            texts.append(" ".join(copy))
    step = say(150)
    for k in range(12):
        step = step[:]
        step[rng.randrange(150)] = f"step{k}"
        step[rng.randrange(150)] = f"then{k}"
        texts.append("\t".join(step))
    texts += [" ".join(say(rng.randint(1, 60))) for _ in range(60)]
    texts += ["one two", "ONE  two", "one two three", "", None, "  ", "one", "É one", "é one", texts[0], texts[0]]
    rng.shuffle(texts)
    return [(7 * k % 1009 - 3, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("n", [4, 5])
def test_against_all_pairs(spark, n):
    docs = made_up()
    table = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, id int").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, n).collect()}
    assert got == brute(docs, n, 80)


def test_classes_still_apart_are_compared_in_small_parts(spark, monkeypatch):
    """Texts that share a long passage but are not alike, with some that are, cut into parts of three."""
    monkeypatch.setattr(near_dedup, "PART_CLASSES", 3)
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 900)
    rng = random.Random(12)
    passage = [f"p{k}" for k in range(100)]
    docs = []
    for k in range(30):
        own = [f"o{k}x{j}" for j in range(18)]
        docs.append((k, " ".join(passage + own)))
        if k % 4 == 0:
            docs.append((100 - k, " ".join(passage + own[:-rng.randint(1, 9)])))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, 4).collect()}
    assert got == brute(docs, 4, 80) and len({c for _, c in got.values()}) > 10


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_of_similar_sets_stay_below_the_limit():
    rng = np.random.default_rng(3)
    for _ in range(200):
        both, rest = rng.integers(0, 2**63, 400).astype(np.uint64), rng.integers(0, 2**63, 100).astype(np.uint64)
        a, b = (odd_sketch(samples(np.concatenate([both, x]))) for x in (rest[:50], rest[50:]))
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= most_bits(0.8)


def test_components_of_paths_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(0, 50)] + [(200, k) for k in range(100, 130)] + [(300 + k, 300 + (k + 1) % 9) for k in range(9)] + [(5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(51)}, **{k: 100 for k in [*range(100, 130), 200]}, **{k: 300 for k in range(300, 309)}}
