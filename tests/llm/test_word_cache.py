from dropline.llm.word_cache import WordCache


def test_latest_words_stay():
    cache = WordCache(3)
    for words in ("ab", "cd", "ae", "fg", "ah", "ab"):
        new = cache.missing(set(words))
        cache.known.update((w, w.encode()) for w in new)
        assert all(cache.known[w] == w.encode() for w in words)
        assert len(cache.known) <= 3 + 2
    assert cache.missing({"a", "b"}) == set() and cache.missing({"z"}) == {"z"}
