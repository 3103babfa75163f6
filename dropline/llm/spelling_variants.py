"""Group words that differ by one letter, and point rare spellings to the common one.

Comparing all words with each other is out of the question, so pairs are found through their rare
letter pairs.  All bigrams are ordered by how many words have them:

1. A word's gram prefix is its three rarest bigrams.  Among these, dynamic programming picks two pivots
   that do not overlap and are in the fewest words.
2. One edit can damage only one of two disjoint pivots.  So of two words that differ by one edit, one
   has a pivot that stands undamaged in the gram prefix of the other: the one whose prefix ends with the
   rarer bigram.  Pivots of all words are looked up among the gram prefixes of all words.
3. Position limits: the edit lies on one side of the shared bigram, so the other side is the same in both
   words, as is one half of the side with the edit.  All that must agree is part of the key that words
   meet by, so a bigram that very many words have does not bring them all together.
4. Words that meet are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import stored

PREFIX, PIVOTS = 3, 2
#: A stretch that holds the edit is halved if it is longer than this.
SHORT = 2
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame, min_length: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word) for each run of Latin letters, A-Z in small letters; shorter runs and null texts give nothing."""
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    small = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _CAPITALS, _CAPITALS.lower())).otherwise(F.col("word"))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word")).select("doc_id", small.alias("word"))


def gram_prefix(word: str, frequency: dict[str, int]) -> list[int]:
    """Places of the rarest bigrams: PREFIX of them, and all others equal to the last of these."""
    rank = sorted((frequency[word[k:k + 2]], word[k:k + 2], k) for k in range(len(word) - 1))
    return [k for f, gram, k in rank if (f, gram) <= rank[PREFIX - 1][:2]] if len(rank) > PREFIX else [k for _, _, k in rank]


def pivots(word: str, prefix: list[int], frequency: dict[str, int]) -> list[int]:
    """The PIVOTS places among the first PREFIX of a gram prefix that do not overlap and are in the fewest words together."""
    # best[n]: cheapest choice of n bigrams among the places seen so far.
    best: list[tuple[int, list[int]]] = [(0, [])]
    seen: list[tuple[int, list[tuple[int, list[int]]]]] = []
    for at in sorted(prefix[:PREFIX]):
        before = next((b for end, b in reversed(seen) if end <= at - 2), [(0, [])])
        taken = [(cost + frequency[word[at:at + 2]], chosen + [at]) for cost, chosen in before[:PIVOTS]]
        best = [best[0], *(min(best[n:n + 1] + taken[n - 1:n]) for n in range(1, max(len(best), len(taken) + 1)))]
        seen.append((at, best))
    return best[-1][1]


def keys(word: str, at: int) -> set[str]:
    """What another word must have in common with ``word`` if one edit separates them and spares the bigram at ``at``.

    Two words with such a bigram share a key.  The edit is before or after it; ``least`` is the length of the
    shorter word, which is this one or one letter shorter.
    """
    found, n = set(), len(word)
    for least in (n, n - 1):
        after, before = least - at - 2, least - (n - at)
        if 0 <= after <= SHORT:
            found.add(f"{word[:at + 2]}>")
        elif after > SHORT:
            half = after // 2
            found.add(f"{word[:at + 2 + half]}>{least}")
            found.add(f"{word[:at + 2]}>{word[n - after + half:]}>{least}")
        if 0 <= before <= SHORT:
            found.add(f"<{word[at:]}")
        elif before > SHORT:
            half = before // 2
            found.add(f"{least}<{word[at - before + half:]}")
            found.add(f"{least}<{word[:half]}<{word[at:]}")
    return found


def _entries(batches: Iterator[pd.DataFrame], frequency: dict[str, int]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pivotal, others = [], []
        for word in batch["word"]:
            prefix = gram_prefix(word, frequency)
            chosen = pivots(word, prefix, frequency)
            own = set().union(*(keys(word, at) for at in chosen))
            pivotal.append(list(own))
            others.append(list(set().union(*(keys(word, at) for at in prefix)) - own))
        yield batch.assign(pivotal=pivotal, others=others)


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b), once for each pair of ``words`` (word, n) that one inserted, deleted or replaced letter separates.

    Words must be distinct and have at least four letters.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda k: F.col("word").substr(k, F.lit(2)))).alias("gram"))
    # As many rows as the alphabet has pairs of letters.
    frequency = {r.gram: r.n for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}
    entries = words.mapInPandas(partial(_entries, frequency=frequency), "word string, n long, pivotal array<string>, others array<string>")
    listed = lambda column, pivotal: F.transform(column, lambda k: F.struct(F.xxhash64(k).alias("key"), F.lit(pivotal).alias("pivotal")))
    entries = stored(entries.select("word", "n", F.explode(F.concat(listed("pivotal", True), listed("others", False))).alias("entry"))
                     .select("entry.*", "word", "n"), "spelling-keys")
    left = entries.where("pivotal").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = entries.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), "pivotal")
    # Two pivots would bring a pair together twice.
    met = left.join(right, "key").where((~F.col("pivotal") & (F.col("a") != F.col("b"))) | (F.col("a") < F.col("b"))) \
        .where(F.levenshtein("a", "b", 1) == 1)
    turned = F.col("a") > F.col("b")
    pick = lambda x, y: F.when(turned, F.col(y)).otherwise(F.col(x))
    return met.select(pick("a", "b").alias("a"), pick("n_a", "n_b").alias("n_a"), pick("b", "a").alias("b"), pick("n_b", "n_a").alias("n_b")).distinct()


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, word: str = "word") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of at least ``min_length`` letters that occurs ``min_count`` times.

    ``occurrences`` has a row for each occurrence of a word; null and short words count for nothing.
    ``n_near`` is the number of words one edit away.  A word's form is the most frequent of these (the
    first in code-point order if several are), if it is at least ``ratio`` times as frequent as the word,
    and null otherwise.  Its root is where the forms of forms end, or the word itself.
    """
    counts = occurrences.select(F.col(word).alias("word")).where(F.char_length("word") >= min_length) \
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    words = stored(counts, "spelling-words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("form"), F.col("n_b").alias("form_n")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("form"), F.col("n_a").alias("form_n")))).alias("near")).select("near.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    common = lambda column: F.when(-F.col("best.rank") >= ratio * F.col("n"), column)
    found = stored(words.join(best, "word", "left").select(
        "word", common(F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), common(-F.col("best.rank")).alias("form_n")), "spelling-forms")
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the one before, which bounds the way; every turn doubles the steps taken.
    steps, most = 1, found.agg(F.max("n")).first()[0] or 0
    while min_count * ratio ** (steps + 1) <= most:
        links = links.join(links.select(F.col("word").alias("root"), F.col("root").alias("further")), "root", "left") \
            .select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
