import random
import tracemalloc

import numpy as np

from dropline.llm.language_id import Profiles, identify_languages, learn_profiles, text_vectors

# Made-up languages: each joins its own syllables.
SYLLABLES = {"aa": ["tho", "ing", "er", "wha"], "bb": ["ción", "ño", "mente", "la"], "cc": ["日本", "の", "です", "語"]}


def say(rng, lang, k):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(k))


def test_held_out_texts_and_odd_ones(spark):
    rng = random.Random(1)
    rows = [(k, say(rng, lang, rng.randint(3, 60)), lang) for k, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, None, "aa"), (901, "", None), (902, "12 !? \n", "bb"), (903, say(rng, "bb", 9).upper(), None), (904, say(rng, "cc", 20000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    profiles = learn_profiles(docs.where("doc_id % 3 <> 0 or doc_id % 2 = 0"))
    got = {r.doc_id: r for r in identify_languages(docs, profiles).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[k].lang_pred == lang for k, _, lang in rows[:180])
    assert [got[k].lang_pred for k in range(900, 905)] == ["und", "und", "und", "bb", "cc"]


def test_text_vectors_are_sums_of_rotated_products():
    from dropline.llm.language_id import letter_vectors

    blank, a, b = (letter_vectors(np.array([ord(c)]))[0].astype(int) for c in " ab")
    expected = np.roll(blank, 2) * np.roll(a, 1) * b + np.roll(a, 2) * np.roll(b, 1) * blank
    got = text_vectors(["x", "Ab1", None])
    assert np.allclose(got[1], expected / np.linalg.norm(expected), atol=1e-5) and not got[2].any()


def test_many_short_texts_need_little_memory():
    """Random Chinese characters: nearly every trigram is new."""
    rng = random.Random(2)
    texts = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(25)) for _ in range(5_000)]
    tracemalloc.start()
    got = text_vectors(texts)
    assert tracemalloc.get_traced_memory()[1] < 600 << 20
    tracemalloc.stop()
    assert np.allclose(got[4_321], text_vectors(texts[4_321:4_322])[0], atol=1e-6)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert Profiles({}).names == [] and identify_languages(docs, learn_profiles(docs)).first().lang_pred == "und"
