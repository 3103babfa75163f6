import math
import random
from collections import Counter

import pyarrow as pa

from dropline.llm.lm_scoring import ADDED, ANY_WORD, ngrams, score_documents


def grams(text):
    words = (text or "").split()
    return Counter([(w,) for w in [*words, None]] + list(zip([None, *words], [*words, None]))) if words else Counter()


def brute(text, texts, size, scale):
    """Mean loss of a text under plain counts of words and pairs."""
    counts, loss = sum(map(grams, texts), Counter()), 0.0
    words = text.split()
    for before, word in zip([None, *words], [*words, None]):
        alone = (scale * counts[(word,)] + ADDED * ANY_WORD) / (size + ADDED)
        after = (scale * counts[(before, word)] + ADDED * ANY_WORD) / (scale * counts[(before,)] + ADDED)
        loss -= (math.log(alone) + math.log(after)) / 2
    return loss / (len(words) + 1)


def test_losses_against_plain_counts(spark):
    good, bad = ["the cat sat", "a cat ran é", "the end"], ["CAT!! THE!!", "", None, "x" * 30, " ", "x x x"]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in score_documents(docs, spark.createDataFrame([(0,), (1,), (2,), (2,)], "doc_id long")).collect()}
    assert len(got) == len(good + bad)
    size = [sum(grams(t).total() // 2 for t in x) for x in (good, good + bad)]
    for k, text in enumerate(good + bad):
        if (text or "").split():
            assert got[k].n_tokens == len(text.split())
            assert abs(got[k].target_loss - brute(text, good, size[0], 1)) < 1e-4
            assert abs(got[k].background_loss - brute(text, good + bad, size[0], size[0] / size[1])) < 1e-4
            assert abs(got[k].difference - (got[k].target_loss - got[k].background_loss)) < 1e-9
        else:
            assert (got[k].n_tokens, got[k].difference) == (0, None)
    assert max(got[k].difference for k in range(3)) < min(got[k].difference for k in (3, 6))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    say = lambda good: " ".join(rng.choice(["then", "other", "while"]) for _ in range(20)) if good else " | ".join(rng.choice(["THEN!!", "other&&", "while"]) for _ in range(20))
    rows = [(k, say(k % 2 == 0)) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.difference for r in score_documents(docs, docs.where("doc_id % 2 = 0 and doc_id < 100").select("doc_id")).collect()}
    assert max(got[k] for k in range(100, 200, 2)) < min(got[k] for k in range(101, 200, 2))


def test_many_different_words_stay_apart(spark):
    """A word's counts do not depend on how many other words there are."""
    many = [(k, " ".join(f"w{k}_{j}" for j in range(20_000))) for k in range(2, 60)]
    docs = spark.createDataFrame([(0, "one two"), (1, "three four"), *many], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in score_documents(docs, docs.where("doc_id > 1").select("doc_id")).where("doc_id < 2").collect()}
    assert abs(got[0].target_loss - got[1].target_loss) < 1e-4 and abs(got[0].background_loss - got[1].background_loss) < 1e-4


def test_ngrams_do_not_cross_texts_and_no_documents(spark):
    text, keys, times = ngrams(pa.array(["a b", None, "b", "b b b"]))
    alone = ngrams(pa.array(["b"]))
    assert keys[text == 2].tolist() == alone[1].tolist() and 1 not in text and times[text == 3].tolist().count(3) == 1
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(none, none.select("doc_id")).count() == 0
