import re

import numpy as np
import pyarrow as pa

from dropline.llm.words import ALNUM, SPACED, sequence_hashes, slices, split_words

TEXTS = ["", None, "  a  bb\tÉa\x0bx ", "end", "start Ünd", "\x1ca b", "A-b c'd 9é", "x" * 70000 + " y", " ", "Zz"]


def check(table, lower, pattern):
    words = split_words(pa.array(TEXTS), table, lower)
    seen = {}
    for i, text in enumerate(TEXTS):
        text = text or ""
        if lower:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        expected = [w.encode() for w in re.findall(pattern, text)]
        own = range(words.first[i], words.first[i + 1])
        assert [words.data[words.start[k]:words.end[k]].tobytes() for k in own] == expected
        for k, w in zip(own, expected):
            assert seen.setdefault(w, words.hashes[k]) == words.hashes[k]
    assert len(set(seen.values())) == len(seen)


def test_words_match_patterns():
    check(SPACED, False, r"[^\x20\x09-\x0D]+")
    check(ALNUM, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_slices_cover_all_rows_of_an_offset_array():
    texts = pa.array(["skip"] + TEXTS).slice(1)
    spans = list(slices(texts, 10))
    assert [i for a, b in spans for i in range(a, b)] == list(range(len(TEXTS)))
    assert list(slices(pa.array([], pa.string()))) == []


def test_sequence_hashes_depend_on_the_run_alone():
    h = np.random.default_rng(1).integers(0, 2**63, 40).astype(np.uint64)
    for n in (1, 2, 3, 13, 40):
        runs = sequence_hashes(h, n)
        assert len(runs) == 41 - n
        assert all(runs[i] == sequence_hashes(h[i:i + n], n)[0] for i in range(len(runs)))
        swapped = h[:n][::-1].copy()
        assert n == 1 or sequence_hashes(swapped, n)[0] != runs[0]
    assert len(sequence_hashes(h, 41)) == 0
