"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from dropline.llm.spelling_variants import gram_prefix, keys, pivots, spelling_variants, text_words


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(occurrences, min_length, ratio):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= min_length and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in best.items()}
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


def misspell(word, rng):
    at, letter = rng.randrange(len(word)), rng.choice("abeé")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


@pytest.mark.parametrize("letters, ratio", [("ab", 3), ("abcdeéü", 2), ("a", 2)])
def test_variants_match_a_comparison_of_all_pairs(spark, letters, ratio):
    """Few letters make many repeated bigrams, whose order decides which of them a word is found by."""
    rng = random.Random(len(letters))
    words = ["".join(rng.choices(letters, k=rng.randint(5, 11))) for _ in range(60)]
    for _ in range(3):
        words += [misspell(w, rng) for w in words[:60]]
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 3, 9, 40, 300]))] + [None, "", "a"]
    rows = spelling_variants(spark.createDataFrame([(w,) for w in occurrences], "word string"), min_length=6, ratio=ratio).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == expected(occurrences, 6, ratio)
    assert len({r.word for r in rows}) == len(rows)


def test_a_pivot_of_one_word_meets_the_prefix_of_every_near_word():
    rng = random.Random(5)
    for _ in range(3000):
        a = "".join(rng.choices("abc", k=rng.randint(7, 12)))
        b = misspell(a, rng)
        if len(b) < 7 or a == b:
            continue
        frequency = {x + y: rng.randint(1, 4) for x in "abceé" for y in "abceé"}
        entry = {}
        for w in (a, b):
            prefix = gram_prefix(w, frequency)
            chosen = pivots(w, prefix, frequency)
            assert len(chosen) == 2 and chosen[1] - chosen[0] >= 2
            entry[w] = [set().union(*(keys(w, k) for k in places)) for places in (chosen, prefix)]
        assert entry[a][0] & entry[b][1] or entry[b][0] & entry[a][1]


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen, ÀRBEITEN9abcdefg short", 0), (2, None, 0), (None, "", 0)], "doc_id long, text string, word int")
    assert {tuple(r) for r in text_words(docs).collect()} == {(1, "straßen"), (1, "Àrbeiten"), (1, "abcdefg")}


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
