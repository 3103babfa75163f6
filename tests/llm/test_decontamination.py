import random
import re

from dropline.llm.decontamination import find_passages


def py_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, n):
    out = {}
    for key, text in docs:
        words, hit, names = py_words(text), set(), set()
        for name, item in items:
            own = py_words(item)
            width = min(n, len(own))
            for k in range(len(own) - width + 1 if own else 0):
                for at in range(len(words) - width + 1):
                    if words[at:at + width] == own[k:k + width]:
                        hit |= set(range(at, at + width))
                        names |= {name} - {None}
        out[key] = (len(words), hit, sorted(names))
    return out


def made_up():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ünd", "a1", "run", "X", "q"]
    say = lambda k: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(k))
    items = [(f"i{k}", say(rng.randint(1, 9) if k < 3 else rng.randint(5, 30))) for k in range(12)]
    items += [("i10", items[5][1]), (None, items[6][1]), ("blank", " .. "), ("none", None)]
    docs = [(k, say(rng.randint(0, 200))) for k in range(30)]
    docs += [(100 + k, say(20) + " " + t + ". " + say(300)) for k, (_, t) in enumerate(items) if t]
    return docs + [(900, None), (901, ""), (902, "run-" * 3000)], items


def check(spark, limit):
    docs, items = made_up()
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, items string").repartition(4)
    tests = spark.createDataFrame(items, "item_id string, text string")
    expected = brute(docs, items, 5)
    got = find_passages(table, tests, 5, patterns_a_pass=limit).collect()
    assert len(got) == len(docs)
    for r in got:
        hit = {k for h in r.hits for k in range(h.start, h.end)}
        assert (r.n_words, hit, r["items"]) == expected[r.doc_id]
        assert all(a.end < b.start for a, b in zip(r.hits, r.hits[1:]))


def test_against_brute_force(spark):
    check(spark, 10**6)


def test_several_passes_give_the_same(spark):
    check(spark, 60)


def test_rows_of_one_id_stay_apart_in_several_passes(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "x y"), (None, "a b c d e"), (None, "z")], "key long, text string")
    tests = spark.createDataFrame([("i", "a b c d e"), ("k", "x y")], "item_id string, text string")
    for limit in (2, 10**6):
        got = sorted((r.key or 0, r.n_words, len(r.hits), r["items"]) for r in find_passages(docs, tests, 5, "key", patterns_a_pass=limit).collect())
        assert got == [(0, 1, 0, []), (0, 5, 1, ["i"]), (1, 2, 1, ["k"]), (1, 6, 1, ["i"])]


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, none).collect()] == [(1, 2, [], [])]
