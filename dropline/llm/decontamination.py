"""Find passages of test items in documents with the Wu-Manber multi-pattern search.

The alphabet is words, not letters: a pattern is a run of ``n`` consecutive item words.  The search
looks at the last ``block`` words of a window.  A shift table says how far the window can move
before that block could end any pattern; only a shift of zero leads to the bucket of patterns with
that ending, and there the words themselves are compared.  Many windows advance side by side as
arrays, so the skipping works at array speed.

Test items are searched in blocks of a fixed size, which bounds what a task holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import stored
from dropline.llm.words import ALNUM, mix, slices, split_words

WINDOW = 13
#: Patterns searched in one pass over the documents; more items take more passes.
PATTERNS_A_PASS = 250_000
_TABLE = 1 << 18
_STRIDE = 128
_SCHEMA = "doc_id {kind}, n_words long, hits array<struct<start:long,end:long>>, items array<string>"


class PatternSet:
    """Patterns of one length with their shift table and suffix buckets."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], hashes: dict[bytes, int]):
        self.patterns = patterns
        self.length = len(next(iter(patterns)))
        self.block = min(3, self.length)
        words = np.array([[hashes[w] for w in p] for p in patterns], dtype=np.uint64)
        self.shift = np.full(_TABLE, self.length - self.block + 1, np.int64)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self._slot(words[:, end - self.block:end].T), self.length - end)
        self.endings = np.unique(self._ending(words[:, -self.block:].T))

    @staticmethod
    def _ending(words: np.ndarray) -> np.ndarray:
        """One number for each column of consecutive words."""
        out = words[0]
        for w in words[1:]:
            out = out * np.uint64(0x9E3779B97F4A7C15) + w
        return mix(out)

    def _slot(self, words: np.ndarray) -> np.ndarray:
        return (self._ending(words) & np.uint64(_TABLE - 1)).astype(np.int64)

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Last words of the windows whose ending is that of a pattern."""
        # Stretches of window ends, at most _STRIDE long, searched side by side.
        begin, stop = first[:-1] + self.length - 1, first[1:]
        some = begin < stop
        begin, stop = begin[some], stop[some]
        parts = -(-(stop - begin) // _STRIDE)
        text = np.repeat(np.arange(len(begin)), parts)
        at = begin[text] + _STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        limit = np.minimum(at + _STRIDE, stop[text])
        found = []
        while len(at):
            ending = self._ending(np.stack([hashes[at - k] for k in range(self.block - 1, -1, -1)]))
            shift = self.shift[(ending & np.uint64(_TABLE - 1)).astype(np.int64)]
            zero = shift == 0
            if zero.any():
                place = np.searchsorted(self.endings, ending[zero])
                known = self.endings[np.minimum(place, len(self.endings) - 1)] == ending[zero]
                found.append(at[zero][known])
            at = at + np.maximum(shift, 1)
            more = at < limit
            at, limit = at[more], limit[more]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def pattern_sets(items: list[tuple[str | None, str | None]], n: int = WINDOW) -> list[PatternSet]:
    """Every run of ``n`` words of each item, or all words of a shorter one, by pattern length."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    hashes: dict[bytes, int] = {}
    words = split_words(pa.array([t for _, t in items], pa.string()), ALNUM, lower=True)
    for i, (name, _) in enumerate(items):
        own = range(words.first[i], words.first[i + 1])
        texts = [words.data[words.start[k]:words.end[k]].tobytes() for k in own]
        hashes.update(zip(texts, (int(words.hashes[k]) for k in own)))
        width = min(n, len(texts))
        for k in range(len(texts) - width + 1 if texts else 0):
            by_length[width][tuple(texts[k:k + width])] |= set() if name is None else {name}
    return [PatternSet(dict(p), hashes) for _, p in sorted(by_length.items())]


def _search(batches: Iterator[pa.RecordBatch], sets) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1)):
            words = split_words(batch.column(1).slice(a, b - a), ALNUM, lower=True)
            covered = np.zeros(len(words.start) + 1, np.int64)
            items: dict[int, set[str]] = defaultdict(set)
            for patterns in sets.value:
                m = patterns.length
                for last in patterns.candidates(words.hashes, words.first).tolist():
                    window = tuple(words.data[words.start[k]:words.end[k]].tobytes() for k in range(last - m + 1, last + 1))
                    if (names := patterns.patterns.get(window)) is not None:
                        covered[last - m + 1] += 1
                        covered[last + 1] -= 1
                        items[int(np.searchsorted(words.first, last, side="right")) - 1] |= names
            hit = np.cumsum(covered)[:-1] > 0
            hits: list[list] = [[] for _ in range(b - a)]
            if hit.any():
                text = words.text_of()
                change = np.ones(len(hit) + 1, dtype=bool)
                change[1:-1] = (hit[1:] != hit[:-1]) | (text[1:] != text[:-1])
                edges = np.flatnonzero(change)
                for begin, end in zip(edges[:-1], edges[1:]):
                    if hit[begin]:
                        own = text[begin]
                        hits[own].append({"start": int(begin - words.first[own]), "end": int(end - words.first[own])})
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(a, b - a), pa.array(np.diff(words.first), pa.int64()),
                pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array([sorted(items.get(i, ())) for i in range(b - a)], pa.list_(pa.string())),
            ], ["doc_id", "n_words", "hits", "items"])


def find_passages(docs: DataFrame, items: DataFrame, n: int = WINDOW, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", patterns_a_pass: int = PATTERNS_A_PASS) -> DataFrame:
    """For each document: its id, n_words, hits (word spans inside item passages) and items (their ids).

    A-Z count as a-z; words are runs of ASCII letters, digits and characters beyond ASCII.  An item of
    fewer than ``n`` words is one passage; one without words is never found.  Null texts have no
    words; an item without an id marks words but is not listed.  Every row is judged by itself, also if
    its id is null or repeated.  The documents are read once, and once more for every further
    ``patterns_a_pass`` item words.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[doc_id]
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("string")).where(F.col(item_text).isNotNull())
    # An item word takes at least two bytes with its delimiter.
    size = items.agg(F.coalesce(F.sum(F.length(item_text) / 2 + 1), F.lit(0))).first()[0]
    passes = int(size // patterns_a_pass) + 1
    if passes > 1:
        # Passes meet again by row; numbers of rows last only where the rows are written down.
        docs = stored(docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("doc_id"), "text"), "numbered-documents")
        kind = f"struct<doc_id:{kind},row:long>"
    parts = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(passes)) == k)
        sets = spark.sparkContext.broadcast(pattern_sets([tuple(r) for r in part.toLocalIterator()], n))
        parts.append(docs.mapInArrow(partial(_search, sets=sets), _SCHEMA.format(kind=kind)))
    if passes == 1:
        return parts[0].withColumnRenamed("doc_id", doc_id)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    merged = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
                                       F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    joined = F.expr("""aggregate(hits, cast(array() as array<struct<start:bigint,end:bigint>>), (done, x) ->
        if(size(done) > 0 and element_at(done, -1).end >= x.start,
           concat(slice(done, 1, size(done) - 1),
                  array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
           concat(done, array(x))))""")
    return merged.select(F.col("doc_id.doc_id").alias(doc_id), "n_words", joined.alias("hits"), "items")
