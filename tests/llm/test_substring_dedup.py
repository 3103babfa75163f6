import random
import re

import numpy as np

from dropline.llm import substring_dedup
from dropline.llm.substring_dedup import remove_repeats


def brute(docs, width):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in docs}
    first = {}
    for k in sorted(words):
        for at in range(len(words[k]) - width + 1):
            first.setdefault(tuple(words[k][at:at + width]), k)
    out = {}
    for k, own in words.items():
        gone = {p for at in range(len(own) - width + 1) if first[tuple(own[at:at + width])] < k for p in range(at, at + width)}
        out[k] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    return out


def made_up():
    """Passages shared by many documents, repeats within one document, copies and odd texts."""
    rng = random.Random(6)
    say = lambda k: [rng.choice("abcdefgh") + str(rng.randint(0, 30)) for _ in range(k)]
    passages = [say(k) for k in (11, 12, 13, 20, 40)]
    docs = []
    for _ in range(150):
        text = say(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            text += rng.choice(passages) * rng.choice([1, 1, 3]) + say(rng.randint(0, 15))
        docs.append(rng.choice([" ", "\n", "\t "]).join(text))
    docs += [docs[3], docs[3], "same " * 500, "same " * 12, "same " * 30, "", None, "É " * 11, "é " * 40, "É " * 13]
    rng.shuffle(docs)
    return [(11 * k % 1013 - 7, t) for k, t in enumerate(docs)]


def check(spark, **sizes):
    docs = made_up()
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, places string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(table, 12, 4).collect()}
    assert got == brute(docs, 12)


def test_against_all_windows(spark):
    check(spark)


def test_marks_are_equal_for_equal_windows():
    words = substring_dedup.split_words(substring_dedup.pa.array(["a b c d e f g h i j", "x c d e f g h y"]))
    at, text = substring_dedup.windows(words, 6)
    mark = dict(zip(zip(text.tolist(), (at - words.first[text]).tolist()), substring_dedup.marks(words, at, 6, 3).tolist()))
    assert mark[0, 2] == mark[1, 1] and len(mark) == 5 + 3
    assert len(substring_dedup.windows(words, 60)[0]) == 0 and np.all(np.diff(at) > 0)


def test_no_documents_and_no_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(none).count() == 0
    docs = spark.createDataFrame([(None, "a " * 60), (4, "a " * 60), (None, None)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (60, 0), (60, 0)]


def test_rows_of_one_id(spark):
    passage = " ".join(f"w{k}" for k in range(12))
    docs = spark.createDataFrame([(1, passage), (2, "a b " * 30 + passage), (2, passage + " end"), (2, "short")], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeats(docs, 12, 4).collect()) == [(1, 0), (12, 0), (13, 12), (72, 12)]
