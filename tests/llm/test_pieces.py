import itertools
import random

from sentencepiece import SentencePieceProcessor

from dropline.llm.pieces import Vocabulary, decode_pieces, encode_and_verify, encode_pieces
from dropline.llm.queries import tokenizer_file

# Made-up texts with runs of spaces, unknown letters, control characters and very long words.
TEXTS = ["", None, " ", "  a  b\n c ", "日本 x\0y", "🎉 ﬁÅ x̀ e", "token" * 2000, "the the   the", "words " * 5000, "ſ\t\r\n"]


def random_texts():
    rng = random.Random(1)
    bits = ["th", "e", "ing", " ", "  ", "é", "🎉", "ß", "\n", "A", "1", "ation", "..", "x"]
    return ["".join(rng.choice(bits) for _ in range(rng.randint(1, 60))) for _ in range(500)]


def test_ids_equal_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = TEXTS + random_texts()
    for text, ids in zip(texts, Vocabulary.load(path).encode(texts)):
        assert list(ids) == library.encode(text or "")


def test_scored_pieces_against_all_segmentations():
    pieces = {p: (k, s) for k, (p, s) in enumerate({"a": -2.1, "b": -2.3, "ab": -3.7, "ba": -3.9, "aab": -5.2, "bb": -5.5, "abba": -7.3}.items())}
    vocabulary = Vocabulary(pieces, [], merges=False)
    words = ["".join(w) for n in range(1, 8) for w in itertools.product("ab", repeat=n)]
    score = lambda parts: sum(pieces[p][1] for p in parts)

    def best(word):
        return max((score([word[:k]]) + (best(word[k:]) if word[k:] else 0) for k in range(1, 5) if word[:k] in pieces and k <= len(word)))

    for word, parts in vocabulary.solve(words):
        assert "".join(parts) == word and abs(score(parts) - best(word)) < 1e-9


def test_round_trip_keeps_rows_and_columns(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    rows = [(i, t, "x", [1]) for i, t in enumerate(TEXTS)] + [(None, "a▁b", None, None), (1, "again", "", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, piece_ids array<int>").repartition(3)
    both = decode_pieces(encode_pieces(docs, path), path).collect()
    assert len(both) == len(rows) and set(both[0].asDict()) == {"doc_id", "text", "piece_ids", "decoded"}
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in both)
    assert all(r.restored for r in encode_and_verify(docs, path).collect())
    assert encode_pieces(docs.limit(0), path).count() == 0
