"""Token counts against the tokenizer library itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from dropline.llm import token_counts
from dropline.llm.token_counts import TokenCounter, states_before, _THEN, token_counts as count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Invented texts with everything the tokenizer cuts at.
TEXTS = [
    None, "", " ", "  ", "\n", " \n ", "a", " a", "  a", "a  ", "a \n\n b", "\t\tx", "it's we're I'll 's 're 'x don''t '' 'S", "'", "a'", "a're'", "!'s", " 's", "12'd34",
    "x'r", "'l", "price: $5.00!!", "naïve café ÀÉ", "ß１２٣", "日本語 テキスト", "👩‍👩‍👧 ok", " x  y　z", "\x1c a\x1fb \x85c", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
    "<|endoftext", "=" * 300, " " * 200 + "x", "aaaaaaaaaaaaaaaaaaaaaaaaaaab" * 5, "﻿x​", "ab" * 900, "x\r\ny", "𝒳𝟙 𞤀", "ᲊ ꟑ 𐵊",
]


def library(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_every_kind_of_text(spark):
    docs = spark.createDataFrame([(k % 7 or None, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    rows = count_tokens(docs, PATH).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == sorted((k % 7, len((t or "").encode()), n) for k, (t, n) in enumerate(zip(TEXTS, library(TEXTS))))


def test_an_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id string, text string"), PATH).collect() == []


def test_random_texts():
    rng = random.Random(1)
    alphabets = ["ab '", "the inrs", "'stmdrevl x", " \n\t a!", "aéß日👩1٣ ", "".join(map(chr, range(1, 0x250)))]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 60))) for _ in range(20_000)]
    assert TokenCounter.of(PATH).count(texts).tolist() == library(texts)


def test_long_texts_and_forgotten_states(monkeypatch):
    """Texts cut into stretches and a counter that forgets its states give the same numbers."""
    monkeypatch.setattr(token_counts, "MOST_CHARACTERS", 50)
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 100)
    rng = random.Random(2)
    texts = ["".join(rng.choices(["the", " ", "  ", "\n", "'s", "x1", "straße", " (", "<|endoftext|>"], k=300)) for _ in range(50)]
    assert TokenCounter(PATH).count(texts).tolist() == library(texts)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 5000])
def test_composed_state_maps_agree_with_reading_symbol_by_symbol(n):
    rng = random.Random(n)
    symbols, state, expected = [rng.choice(range(16)) for _ in range(n)], 0, []
    for s in symbols:
        expected.append(state)
        state = int(_THEN[state, s])
    import numpy as np
    assert states_before(np.array(symbols, np.uint8)).tolist() == expected
